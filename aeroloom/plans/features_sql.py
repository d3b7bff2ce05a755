"""Reference SQL (DuckDB) for the stores, gaps and feature jobs."""

from aeroloom.plans.sql_common import (CURRENT_SITES_CTE, HISTORY_CTE, STORED_AIR_CTE,
                                       STORED_TRAFFIC_CTE, STORED_WEATHER_CTE, with_ctes)

AIR_BATCH_STORE_SQL = with_ctes(STORED_AIR_CTE, "SELECT * FROM air_s")
WEATHER_BATCH_STORE_SQL = with_ctes(STORED_WEATHER_CTE, "SELECT * FROM weather_s")
TRAFFIC_BATCH_STORE_SQL = with_ctes(STORED_TRAFFIC_CTE, "SELECT * FROM traffic_s")

INVERT_LEVELS_SQL = with_ctes(STORED_TRAFFIC_CTE, """
SELECT measurement_datetime, latitude, longitude, traffic_flow,
       CASE traffic_flow WHEN 'low' THEN 'high' WHEN 'moderate_low' THEN 'moderate_high'
            WHEN 'moderate' THEN 'moderate' WHEN 'moderate_high' THEN 'moderate_low'
            WHEN 'high' THEN 'low' ELSE 'moderate' END AS mirrored_flow
FROM traffic_s""")

_CODE = """CAST(CASE lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))
       WHEN 'low' THEN 0 WHEN 'moderate_low' THEN 1 WHEN 'moderate' THEN 2
       WHEN 'moderate_high' THEN 3 WHEN 'high' THEN 4 END AS INTEGER)"""

ENCODE_LEVELS_SQL = with_ctes(STORED_TRAFFIC_CTE, f"""
SELECT measurement_datetime, latitude, longitude,
       {_CODE.format(c='traffic_flow')} AS flow_code,
       {_CODE.format(c='traffic_density')} AS density_code
FROM traffic_s""")

CALENDAR_FEATURES_SQL = with_ctes(STORED_AIR_CTE, """
SELECT site_code, measurement_datetime,
       CAST(hour(measurement_datetime) AS INTEGER) AS hour,
       CAST(day(measurement_datetime) AS INTEGER) AS day,
       CAST(month(measurement_datetime) AS INTEGER) AS month,
       CAST(epoch(measurement_datetime) AS BIGINT) AS epoch_seconds,
       CAST(isodow(measurement_datetime) - 1 AS INTEGER) AS weekday,
       CAST(isodow(measurement_datetime) AS INTEGER) AS day_of_week
FROM air_s""")

# Nearest stored weather within 30 minutes at identical coordinates.
ASOF_CTE = STORED_AIR_CTE + "," + STORED_WEATHER_CTE + """,
matched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.site_code, a.latitude, a.longitude, a.measurement_datetime, a.aqi, a.co, a.no,
           a.no2, a.o3, a.so2, a.pm2_5, a.pm10, a.nh3, w."timestamp" AS weather_time,
           w.temp, w.feels_like, w.pressure, w.humidity, w.dew_point, w.uvi, w.clouds,
           w.visibility, w.wind_speed, w.wind_deg, w.weather_main, w.weather_description,
           row_number() OVER (PARTITION BY a.site_code, a.measurement_datetime
             ORDER BY abs(epoch_us(w."timestamp") - epoch_us(a.measurement_datetime)),
                      w."timestamp") AS rn
    FROM air_s a LEFT JOIN weather_s w
      ON w.latitude = a.latitude AND w.longitude = a.longitude
     AND abs(epoch_us(w."timestamp") - epoch_us(a.measurement_datetime)) <= 1800000000)
  WHERE rn = 1),
complete AS (
  SELECT * FROM matched WHERE COLUMNS(*) IS NOT NULL
    AND NOT isnan(co) AND NOT isnan(no) AND NOT isnan(no2) AND NOT isnan(o3)
    AND NOT isnan(so2) AND NOT isnan(pm2_5) AND NOT isnan(pm10) AND NOT isnan(nh3)
    AND NOT isnan(temp) AND NOT isnan(feels_like) AND NOT isnan(dew_point)
    AND NOT isnan(uvi) AND NOT isnan(wind_speed)
    AND NOT isnan(latitude) AND NOT isnan(longitude)),
scored AS (
  SELECT *, ((((4 * no2 + 3 * pm2_5) + 2 * pm10) + (100 - 10 * wind_speed)) + clouds)
            AS aqi_score FROM complete),
cuts AS (SELECT quantile_cont(aqi_score, [0.2, 0.4, 0.6, 0.8]) AS q FROM scored),
labelled AS (
  SELECT s.*, CASE WHEN aqi_score IS NULL THEN NULL
              WHEN aqi_score < q[1] THEN 'low' WHEN aqi_score < q[2] THEN 'moderate_low'
              WHEN aqi_score < q[3] THEN 'moderate' WHEN aqi_score < q[4] THEN 'moderate_high'
              ELSE 'high' END AS traffic_flow
  FROM scored s, cuts)"""

ASOF_WEATHER_MATCH_SQL = with_ctes(ASOF_CTE, "SELECT * FROM matched")
COMPLETE_CASES_SQL = with_ctes(ASOF_CTE, "SELECT * FROM complete")
POLLUTION_SCORE_SQL = with_ctes(ASOF_CTE,
                                "SELECT site_code, measurement_datetime, aqi_score FROM scored")
QUINTILE_LABELS_SQL = with_ctes(ASOF_CTE, """
SELECT site_code, measurement_datetime, aqi_score, traffic_flow FROM labelled""")

QUINTILE_LABELS_BY_LOCATION_SQL = with_ctes(ASOF_CTE, """,
lc AS (SELECT latitude, longitude, quantile_cont(aqi_score, [0.2, 0.4, 0.6, 0.8]) AS q
       FROM scored GROUP BY latitude, longitude)
SELECT s.site_code, s.latitude, s.longitude, s.measurement_datetime, s.aqi_score,
       CASE WHEN aqi_score IS NULL THEN NULL
            WHEN aqi_score < q[1] THEN 'low' WHEN aqi_score < q[2] THEN 'moderate_low'
            WHEN aqi_score < q[3] THEN 'moderate' WHEN aqi_score < q[4] THEN 'moderate_high'
            ELSE 'high' END AS traffic_flow
FROM scored s JOIN lc ON lc.latitude = s.latitude AND lc.longitude = s.longitude""")

# Training rows of the traffic imputation model.
TRAINING_SET_CTE = ASOF_CTE + """,
tset AS (
  SELECT site_code, measurement_datetime, latitude, longitude, pm2_5, pm10, no2, so2, co, o3,
         temp, pressure, humidity, wind_speed, clouds, visibility,
         CAST(hour(measurement_datetime) AS INTEGER) AS hour,
         CAST(isodow(measurement_datetime) - 1 AS INTEGER) AS weekday,
         CAST(epoch(measurement_datetime) AS BIGINT) AS epoch_seconds, aqi_score, traffic_flow,
         CASE traffic_flow WHEN 'low' THEN 'high' WHEN 'moderate_low' THEN 'moderate_high'
              WHEN 'moderate' THEN 'moderate' WHEN 'moderate_high' THEN 'moderate_low'
              WHEN 'high' THEN 'low' ELSE 'moderate' END AS traffic_density,
         CAST(CASE traffic_flow WHEN 'high' THEN 0 WHEN 'low' THEN 1 WHEN 'moderate' THEN 2
              WHEN 'moderate_high' THEN 3 WHEN 'moderate_low' THEN 4 END AS INTEGER) AS flow_index
  FROM labelled)"""

TRAFFIC_TRAINING_SET_SQL = with_ctes(TRAINING_SET_CTE, "SELECT * FROM tset")

SEQUENCE_WINDOWS_SQL = with_ctes(TRAINING_SET_CTE, """,
w AS (
  SELECT site_code, measurement_datetime, flow_index AS label,
         list([CAST(pm2_5 AS DOUBLE), pm10, no2, so2, co, o3, temp, pressure, humidity,
               wind_speed, clouds, visibility, latitude, longitude, epoch_seconds, hour,
               weekday]) OVER (PARTITION BY latitude, longitude
                               ORDER BY measurement_datetime, site_code
                               ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS features
  FROM tset)
SELECT * FROM w WHERE len(features) = 24""")

LABEL_ENCODE_SQL = with_ctes(HISTORY_CTE, """,
v AS (SELECT DISTINCT 'site_code' AS "column", site_code AS value FROM history
      WHERE site_code IS NOT NULL
      UNION ALL SELECT DISTINCT 'site_type', site_type FROM history WHERE site_type IS NOT NULL
      UNION ALL SELECT DISTINCT 'traffic_flow', traffic_flow FROM history
      WHERE traffic_flow IS NOT NULL)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "binary") - 1
            AS INTEGER) AS code
FROM v""")

_LOCATION_SITES = CURRENT_SITES_CTE + """,
picked AS (
  SELECT latitude, longitude, site_code FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude
              ORDER BY date_closed IS NOT NULL, date_closed, site_code) AS rn
    FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1),
locs AS (SELECT DISTINCT latitude, longitude FROM cur
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

AIR_GAPS_CTE = _LOCATION_SITES + """,
air_gaps AS (
  SELECT p.site_code, p.latitude, p.longitude, g.h AS hour_start
  FROM picked p, generate_series(TIMESTAMPTZ '2024-01-02 00:00:00+00',
                                 TIMESTAMPTZ '2025-01-01 00:00:00+00', INTERVAL 1 HOUR) g(h)
  WHERE NOT EXISTS (SELECT 1 FROM air_readings a
                    WHERE a.measurement_datetime IS NOT NULL AND a.latitude = p.latitude
                      AND a.longitude = p.longitude
                      AND date_trunc('hour', a.measurement_datetime) = g.h)),
traffic_gaps AS (
  SELECT l.latitude, l.longitude, g.h AS hour_start
  FROM locs l, generate_series(TIMESTAMPTZ '2024-01-02 00:00:00+00',
                               TIMESTAMPTZ '2025-01-01 01:00:00+00', INTERVAL 1 HOUR) g(h)
  WHERE NOT EXISTS (SELECT 1 FROM traffic_readings t
                    WHERE t.measurement_datetime IS NOT NULL AND t.latitude = l.latitude
                      AND t.longitude = l.longitude
                      AND date_trunc('hour', t.measurement_datetime) = g.h))"""

AIR_GAP_PLAN_SQL = with_ctes(AIR_GAPS_CTE, """
SELECT site_code, latitude, longitude, hour_start,
       CAST(epoch(hour_start) AS BIGINT) AS fetch_from,
       CAST(epoch(hour_start) AS BIGINT) + 3600 AS fetch_to FROM air_gaps""")

TRAFFIC_GAP_PLAN_SQL = with_ctes(AIR_GAPS_CTE, "SELECT * FROM traffic_gaps")

WEATHER_GAPS_CTE = CURRENT_SITES_CTE + "," + STORED_AIR_CTE + """,
weather_gaps AS (
  SELECT DISTINCT a.measurement_datetime, a.latitude, a.longitude, s.site_code
  FROM air_s a JOIN cur s ON s.latitude = a.latitude AND s.longitude = a.longitude
  WHERE NOT EXISTS (SELECT 1 FROM weather_readings w
                    WHERE w."timestamp" IS NOT NULL AND w.latitude = a.latitude
                      AND w.longitude = a.longitude
                      AND w."timestamp" = a.measurement_datetime))"""

WEATHER_GAP_PLAN_SQL = with_ctes(WEATHER_GAPS_CTE, """
SELECT * FROM weather_gaps ORDER BY measurement_datetime, latitude, longitude DESC,
         site_code""")

FEED_GAP_SUMMARY_SQL = with_ctes(AIR_GAPS_CTE + "," + WEATHER_GAPS_CTE.replace(
    CURRENT_SITES_CTE + ",", ""), """
SELECT p.site_code, p.latitude, p.longitude,
       (SELECT count(*) FROM air_gaps g WHERE g.latitude = p.latitude
          AND g.longitude = p.longitude) AS missing_air,
       (SELECT count(*) FROM traffic_gaps g WHERE g.latitude = p.latitude
          AND g.longitude = p.longitude) AS missing_traffic,
       (SELECT count(DISTINCT measurement_datetime) FROM weather_gaps g
          WHERE g.latitude = p.latitude AND g.longitude = p.longitude) AS missing_weather
FROM picked p""")

_REG = ["site_code_enc", "latitude", "longitude", "hour", "day", "month", "weekday",
        "traffic_flow", "traffic_density", "temp", "feels_like", "pressure", "humidity",
        "dew_point", "clouds", "wind_speed", "wind_deg"]
_FEATURE_EXPR = {
    "site_code_enc": "c.enc", "latitude": "h.latitude", "longitude": "h.longitude",
    "hour": "hour(h.datetime)", "day": "day(h.datetime)", "month": "month(h.datetime)",
    "weekday": "isodow(h.datetime) - 1",
    "traffic_flow": _CODE.format(c="h.traffic_flow"),
    "traffic_density": _CODE.format(c="h.traffic_density"),
}

STANDARDIZE_SQL = with_ctes(HISTORY_CTE, """,
codes AS (SELECT site_code, row_number() OVER (ORDER BY site_code COLLATE "binary") - 1 AS enc
          FROM (SELECT DISTINCT site_code FROM history WHERE site_code IS NOT NULL)),
f AS (SELECT h.site_code, h.latitude AS latitude_raw, h.longitude AS longitude_raw, h.datetime,
             """ + ",\n             ".join(
    f"CAST({_FEATURE_EXPR.get(c, 'h.' + c)} AS DOUBLE) AS {c}" for c in _REG) + """
      FROM history h LEFT JOIN codes c ON c.site_code = h.site_code),
s AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _REG) + """
      FROM f)
SELECT site_code, latitude_raw, longitude_raw, datetime, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END "
    f"AS z_{c}" for c in _REG) + "\nFROM f, s")
