"""Reference SQL (DuckDB) for the what-if request jobs."""

from aeroloom.plans.sql_common import CURRENT_SITES_CTE

_PARSED = ("CAST(try_strptime(target_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) "
           "AS TIMESTAMPTZ)")

VALID_CTE = f"""
v AS (
  SELECT scenario_id, date_trunc('hour', {_PARSED}) AS target_hour,
         CASE WHEN {_PARSED} IS NULL THEN 'bad_time'
              WHEN {_PARSED} < requested_at THEN 'past' ELSE 'ok' END AS status,
         CAST(len(traffic_data) AS INTEGER) AS n_points
  FROM forecast_requests)"""

VALIDATE_REQUESTS_SQL = "WITH " + VALID_CTE + "\nSELECT * FROM v"

DEDUPE_CTE = """
pts AS (
  SELECT scenario_id, generate_subscripts(traffic_data, 1) - 1 AS pos,
         unnest(traffic_data) AS p FROM forecast_requests),
per AS (
  SELECT scenario_id, p.latitude AS latitude, p.longitude AS longitude, min(pos) AS first,
         arg_max(p.traffic_density, pos) AS traffic_density
  FROM pts GROUP BY scenario_id, p.latitude, p.longitude),
dd AS (
  SELECT scenario_id,
         CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY first) - 1 AS INTEGER)
           AS position, latitude, longitude, traffic_density
  FROM per)"""

DEDUPE_SCENARIO_SQL = "WITH " + DEDUPE_CTE + "\nSELECT * FROM dd"

MATCH_CTE = DEDUPE_CTE + "," + CURRENT_SITES_CTE + """,
sk AS (
  SELECT round_even(latitude, 4) AS rlat, round_even(longitude, 4) AS rlon,
         arg_min(site_code, site_code) AS site_code,
         arg_min(latitude, site_code) AS site_latitude,
         arg_min(longitude, site_code) AS site_longitude
  FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2),
matched AS (
  SELECT d.scenario_id, d.position, d.latitude, d.longitude, s.site_code, s.site_latitude,
         s.site_longitude, d.traffic_density
  FROM dd d JOIN sk s ON s.rlat = round_even(d.latitude, 4)
                     AND s.rlon = round_even(d.longitude, 4))"""

MATCH_SCENARIO_SITES_SQL = "WITH " + MATCH_CTE + "\nSELECT * FROM matched"


def _num(k: str) -> str:
    return f"coalesce(TRY_CAST(json_extract(rec, '$.{k}') AS DOUBLE), 0.0) AS {k}"


ATTACH_FORECAST_WEATHER_SQL = "WITH " + VALID_CTE + "," + MATCH_CTE + """,
lr AS (
  SELECT * FROM (
    SELECT latitude, longitude, window_start, body,
           row_number() OVER (PARTITION BY latitude, longitude, window_start
                              ORDER BY seq DESC) AS rn
    FROM feed_responses WHERE feed = 'weather' AND status = 200) WHERE rn = 1),
rec AS (
  SELECT latitude, longitude, window_start,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.data[0]') END AS rec
  FROM lr)
SELECT m.scenario_id, m.position, m.site_code, v.target_hour, """ + ", ".join(
    _num(k) for k in ["temp", "feels_like", "pressure", "humidity", "dew_point", "clouds",
                      "wind_speed", "wind_deg"]) + """,
       coalesce(json_extract_string(rec, '$.weather[0].main'), '') AS weather_main,
       coalesce(json_extract_string(rec, '$.weather[0].description'), '') AS weather_description
FROM matched m JOIN v ON v.scenario_id = m.scenario_id AND v.status = 'ok'
JOIN rec r ON r.latitude = m.latitude AND r.longitude = m.longitude
          AND r.window_start = v.target_hour
WHERE r.rec IS NOT NULL"""
