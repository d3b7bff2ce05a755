"""Reference SQL (DuckDB) for the score jobs."""

from aeroloom.plans.sql_common import STORED_AIR_CTE, STORED_TRAFFIC_CTE, with_ctes

_TARGETS = ["aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# Persistence pairs: each air reading with the site's previous reading.
PAIRS_CTE = STORED_AIR_CTE + """,
lagged AS (
  SELECT site_code, measurement_datetime, """ + ", ".join(
    f"CAST({t} AS DOUBLE) AS a_{t}, CAST(lag({t}) OVER w AS DOUBLE) AS p_{t}" for t in _TARGETS) + """,
         row_number() OVER w AS rn
  FROM air_s WINDOW w AS (PARTITION BY site_code ORDER BY measurement_datetime)),
pairs AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS model, site_code, measurement_datetime, a_{t} AS actual, p_{t} AS predicted "
    f"FROM lagged WHERE rn > 1 AND a_{t} IS NOT NULL AND p_{t} IS NOT NULL" for t in _TARGETS) + ")"

_METRICS = """sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       avg(abs(actual - predicted)) AS mae,
       CASE WHEN var_pop(actual) > 0
            THEN 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2,
       count(*) AS n"""

REGRESSION_METRICS_SQL = with_ctes(PAIRS_CTE, f"""
SELECT model, {_METRICS} FROM pairs GROUP BY model""")

REGRESSION_METRICS_BY_SITE_SQL = with_ctes(PAIRS_CTE, f"""
SELECT site_code, model, {_METRICS} FROM pairs GROUP BY site_code, model""")

REGRESSION_RESIDUALS_SQL = with_ctes(PAIRS_CTE, """
SELECT model, site_code, measurement_datetime, actual, predicted, actual - predicted AS residual,
       min(actual) OVER (PARTITION BY model) AS actual_min,
       max(actual) OVER (PARTITION BY model) AS actual_max
FROM pairs""")

CLASS_PAIRS_CTE = STORED_TRAFFIC_CTE + """,
coded AS (
  SELECT latitude, longitude, measurement_datetime,
         CASE lower(regexp_replace(traffic_flow, '^\\s+|\\s+$', '', 'g'))
           WHEN 'low' THEN 0 WHEN 'moderate_low' THEN 1 WHEN 'moderate' THEN 2
           WHEN 'moderate_high' THEN 3 WHEN 'high' THEN 4 END AS c
  FROM traffic_s),
cl AS (
  SELECT c AS label, lag(c) OVER (PARTITION BY latitude, longitude
                                  ORDER BY measurement_datetime) AS predicted,
         row_number() OVER (PARTITION BY latitude, longitude ORDER BY measurement_datetime) AS rn
  FROM coded WHERE c IS NOT NULL),
scored AS (SELECT label, predicted FROM cl WHERE rn > 1)"""

CLASSIFIER_METRICS_SQL = with_ctes(CLASS_PAIRS_CTE, """
SELECT count(*) AS n, avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN label = predicted THEN -ln(0.6) ELSE -ln(0.1) END) AS loss
FROM scored""")

CLASSIFICATION_REPORT_SQL = with_ctes(CLASS_PAIRS_CTE, """,
k AS (SELECT label AS k FROM scored UNION SELECT predicted FROM scored),
per AS (
  SELECT k.k,
         (SELECT count(*) FROM scored WHERE label = k.k AND predicted = k.k) AS tp,
         (SELECT count(*) FROM scored WHERE label = k.k) AS support,
         (SELECT count(*) FROM scored WHERE predicted = k.k) AS npred
  FROM k),
m AS (
  SELECT k, support,
         CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT ['low', 'moderate_low', 'moderate', 'moderate_high', 'high'][k + 1] AS class,
       precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
FROM f""")

METRICS_DASHBOARD_SQL = """
SELECT 'classifier' AS log, run_id, model_name AS model, CAST(NULL AS VARCHAR) AS split,
       created_at, round_even(test_loss, 4) AS test_loss,
       round_even(test_accuracy, 4) AS test_accuracy, CAST(NULL AS DOUBLE) AS rmse,
       CAST(NULL AS DOUBLE) AS mae, CAST(NULL AS DOUBLE) AS r2
FROM classifier_runs WHERE created_at >= TIMESTAMPTZ '2024-12-22 00:00:00+00'
UNION ALL
SELECT 'regressor', run_id, model, split, created_at, NULL, NULL, round_even(rmse, 4),
       round_even(mae, 4), round_even(r2, 4)
FROM regressor_runs WHERE created_at >= TIMESTAMPTZ '2024-12-22 00:00:00+00'"""

METRIC_TREND_SQL = """
SELECT run_id, created_at, split, metric, value FROM (
  SELECT run_id, created_at, split, 0 AS o, 'r2' AS metric, r2 AS value FROM regressor_runs
  WHERE model = 'no2'
  UNION ALL SELECT run_id, created_at, split, 1, 'rmse', rmse FROM regressor_runs
  WHERE model = 'no2'
  UNION ALL SELECT run_id, created_at, split, 2, 'mae', mae FROM regressor_runs
  WHERE model = 'no2')
ORDER BY created_at, run_id, o"""


METRIC_TREND_CLASSIFIER_SQL = """
SELECT run_id, created_at, model_name, metric, value FROM (
  SELECT run_id, created_at, model_name, 0 AS o, 'test_accuracy' AS metric,
         test_accuracy AS value FROM classifier_runs
  UNION ALL
  SELECT run_id, created_at, model_name, 1, 'test_loss', test_loss FROM classifier_runs)
ORDER BY created_at, run_id, o"""
