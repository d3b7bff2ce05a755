"""Reference SQL (DuckDB) for the site and history jobs."""

from aeroloom.plans.sql_common import (CURRENT_SITES_CTE, HISTORY_CTE, PRUNED_SITES_CTE,
                                       SITE_COLUMNS_SQL, STORED_AIR_CTE,
                                       STORED_WEATHER_CTE, with_ctes)

SITE_HISTORY_SQL = with_ctes(HISTORY_CTE, "SELECT * FROM history")

HOURLY_SNAPSHOT_SQL = with_ctes(HISTORY_CTE, """
SELECT * EXCLUDE (day_of_week, uvi, visibility) FROM history
WHERE datetime = TIMESTAMPTZ '2024-06-12 08:00:00+00'""")

CHRONOLOGICAL_HISTORY_SQL = with_ctes(HISTORY_CTE, """
SELECT * FROM history ORDER BY datetime, site_code, latitude, longitude LIMIT 5""")

TRAINING_FRAME_SQL = with_ctes(HISTORY_CTE, """
SELECT site_code, site_type, datetime, latitude, longitude, traffic_flow, traffic_density,
       temp, feels_like, pressure, humidity, dew_point, clouds, wind_speed, wind_deg,
       aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3 FROM history""")

SNAPSHOT_MAP_LAYERS_SQL = with_ctes(HISTORY_CTE, """
SELECT site_code, latitude, longitude,
       round(temp - 273.15, 1) AS temp_c, round(feels_like - 273.15, 1) AS feels_like_c,
       longitude - 0.0025 * wind_speed * sin(radians(wind_deg)) AS wind_from_lon,
       latitude - 0.0025 * wind_speed * cos(radians(wind_deg)) AS wind_from_lat,
       longitude + 0.0025 * wind_speed * sin(radians(wind_deg)) AS wind_to_lon,
       latitude + 0.0025 * wind_speed * cos(radians(wind_deg)) AS wind_to_lat,
       CASE aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
                WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' END AS air_label,
       CASE aqi WHEN 1 THEN 'lime' WHEN 2 THEN 'cyan' WHEN 3 THEN 'yellow'
                WHEN 4 THEN 'orange' WHEN 5 THEN 'red' ELSE 'cyan' END AS air_color,
       CAST(CASE traffic_density WHEN 'low' THEN 1 WHEN 'moderate_low' THEN 3
            WHEN 'moderate' THEN 5 WHEN 'moderate_high' THEN 7 WHEN 'high' THEN 10
            ELSE 1 END AS INTEGER) AS traffic_weight,
       CASE traffic_flow WHEN 'low' THEN 'red' WHEN 'moderate_low' THEN 'orange'
            WHEN 'moderate' THEN 'yellow' WHEN 'moderate_high' THEN 'cyan'
            WHEN 'high' THEN 'lime' ELSE 'blue' END AS flow_color
FROM history WHERE datetime = TIMESTAMPTZ '2024-06-12 08:00:00+00'""")

PRUNE_COLOCATED_SITES_SQL = with_ctes(PRUNED_SITES_CTE,
                                      f"SELECT {SITE_COLUMNS_SQL} FROM pruned")

SITE_BATCH_UPSERT_SQL = PRUNE_COLOCATED_SITES_SQL

PRUNE_COLOCATED_LITERAL_SQL = with_ctes(CURRENT_SITES_CTE, f"""
SELECT {SITE_COLUMNS_SQL} FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM cur o WHERE o.site_code <> c.site_code
                  AND o.latitude = c.latitude AND o.longitude = c.longitude
                  AND o.date_closed IS NULL)""")

AUTHORITY_SITES_SQL = with_ctes(CURRENT_SITES_CTE, f"""
SELECT {SITE_COLUMNS_SQL} FROM cur WHERE local_authority_name = 'Ashbury'""")

SITE_PER_LOCATION_SQL = with_ctes(CURRENT_SITES_CTE, """
SELECT latitude, longitude, site_code, date_closed FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude
            ORDER BY date_closed IS NOT NULL, date_closed, site_code) AS rn
  FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1""")

DISPLAY_SITES_SQL = with_ctes(CURRENT_SITES_CTE, f"""
SELECT {SITE_COLUMNS_SQL} FROM (
  SELECT *, count(date_closed) OVER (PARTITION BY
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL ELSE latitude END,
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL ELSE longitude END) AS n_closed
  FROM cur) WHERE n_closed = 0 OR date_closed IS NOT NULL""")

DISTINCT_LOCATIONS_SQL = with_ctes(CURRENT_SITES_CTE, """
SELECT DISTINCT latitude, longitude FROM cur
WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")

SITE_MAP_CENTER_SQL = with_ctes(CURRENT_SITES_CTE, """,
v AS (SELECT avg(cos(radians(latitude)) * cos(radians(longitude))) AS x,
             avg(cos(radians(latitude)) * sin(radians(longitude))) AS y,
             avg(sin(radians(latitude))) AS z, count(*) AS n
      FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT degrees(atan2(z, sqrt(x * x + y * y))) AS latitude, degrees(atan2(y, x)) AS longitude,
       n AS n_sites FROM v""")

DEFAULT_SCENARIO_SQL = with_ctes(CURRENT_SITES_CTE, """
SELECT site_code, coalesce(latitude, 0.0) AS latitude, coalesce(longitude, 0.0) AS longitude,
       'moderate_low' AS traffic_density FROM cur""")

AIR_WITH_SITE_SQL = with_ctes(CURRENT_SITES_CTE + "," + STORED_AIR_CTE, """
SELECT DISTINCT a.site_code, s.site_name, s.site_type, s.local_authority_name,
       a.latitude, a.longitude, a.measurement_datetime, a.aqi,
       a.no AS nitric_oxide, a.no2 AS nitrogen_dioxide,
       CAST(NULL AS DOUBLE) AS oxides_of_nitrogen, a.pm10, a.pm2_5 AS pm25,
       a.co, a.o3, a.so2, a.nh3
FROM air_s a JOIN cur s ON s.site_code = a.site_code
ORDER BY a.measurement_datetime DESC""")

WEATHER_WITH_SITE_LOCAL_SQL = with_ctes(CURRENT_SITES_CTE + "," + STORED_WEATHER_CTE, """
SELECT s.site_code, s.site_name, s.site_type, w.latitude, w.longitude, w."timestamp",
       w.temp, w.feels_like, w.pressure, w.humidity, w.dew_point, w.uvi, w.clouds,
       w.visibility, w.wind_speed, w.wind_deg, w.weather_main, w.weather_description,
       timezone('Europe/London', w."timestamp") AS local_datetime
FROM weather_s w JOIN cur s ON s.latitude = w.latitude AND s.longitude = w.longitude""")

HISTORY_NULL_PROFILE_SQL = with_ctes(HISTORY_CTE, """,
prof AS (SELECT
    count_if(site_code IS NULL) AS site_code, count_if(site_name IS NULL) AS site_name,
    count_if(site_type IS NULL) AS site_type,
    count_if(latitude IS NULL OR isnan(latitude)) AS latitude,
    count_if(longitude IS NULL OR isnan(longitude)) AS longitude,
    count_if(datetime IS NULL) AS datetime, count_if(day_of_week IS NULL) AS day_of_week,
    count_if(aqi IS NULL) AS aqi, count_if(co IS NULL OR isnan(co)) AS co,
    count_if(no IS NULL OR isnan(no)) AS no, count_if(no2 IS NULL OR isnan(no2)) AS no2,
    count_if(o3 IS NULL OR isnan(o3)) AS o3, count_if(so2 IS NULL OR isnan(so2)) AS so2,
    count_if(pm2_5 IS NULL OR isnan(pm2_5)) AS pm2_5,
    count_if(pm10 IS NULL OR isnan(pm10)) AS pm10, count_if(nh3 IS NULL OR isnan(nh3)) AS nh3,
    count_if(temp IS NULL OR isnan(temp)) AS temp,
    count_if(feels_like IS NULL OR isnan(feels_like)) AS feels_like,
    count_if(pressure IS NULL) AS pressure, count_if(humidity IS NULL) AS humidity,
    count_if(dew_point IS NULL OR isnan(dew_point)) AS dew_point,
    count_if(uvi IS NULL OR isnan(uvi)) AS uvi, count_if(clouds IS NULL) AS clouds,
    count_if(visibility IS NULL) AS visibility,
    count_if(wind_speed IS NULL OR isnan(wind_speed)) AS wind_speed,
    count_if(wind_deg IS NULL) AS wind_deg, count_if(weather_main IS NULL) AS weather_main,
    count_if(weather_description IS NULL) AS weather_description,
    count_if(traffic_flow IS NULL) AS traffic_flow,
    count_if(traffic_density IS NULL) AS traffic_density
  FROM history)
SELECT "column", n_missing, (SELECT count(*) FROM history) AS n_rows
FROM (UNPIVOT prof ON COLUMNS(*) INTO NAME "column" VALUE n_missing)""")

_PROFILE = ["temp", "feels_like", "pressure", "humidity", "dew_point", "clouds", "wind_speed",
            "wind_deg", "aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3",
            "latitude", "longitude", "datetime", "traffic_flow", "traffic_density"]
_LEVEL_CODE = ("CAST(CASE lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) WHEN 'low' THEN 0 "
               "WHEN 'moderate_low' THEN 1 WHEN 'moderate' THEN 2 WHEN 'moderate_high' THEN 3 "
               "WHEN 'high' THEN 4 END AS DOUBLE)")


def _profile_expr(c: str) -> str:
    if c in ("traffic_flow", "traffic_density"):
        return _LEVEL_CODE.format(c=c) + f" AS {c}"
    if c == "datetime":
        return "CAST(epoch(datetime) AS DOUBLE) AS datetime"
    return f"CAST({c} AS DOUBLE) AS {c}"


_PROFILED_CTE = HISTORY_CTE + ",\nprof AS (SELECT site_code, " + ", ".join(
    _profile_expr(c) for c in _PROFILE) + " FROM history)"


def _pair_select(x: str, y: str, group: str = "") -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    var_ok = (f"var_pop({x}) FILTER (WHERE {both}) > 0 AND "
              f"var_pop({y}) FILTER (WHERE {both}) > 0")
    r = "1.0" if x == y else f"greatest(-1.0, least(1.0, corr({y}, {x})))"
    g = f"{group}, " if group else ""
    return (f"SELECT {g}'{x}' AS x, '{y}' AS y, CASE WHEN {n} >= 2 AND {var_ok} THEN {r} END "
            f"AS r, {n} AS n FROM prof" + (f" GROUP BY {group}" if group else ""))


HISTORY_CORRELATIONS_SQL = with_ctes(_PROFILED_CTE, "\nUNION ALL\n".join(
    _pair_select(x, y) for x in _PROFILE for y in _PROFILE))

_TARGETS = ["aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
_WEATHER = ["temp", "feels_like", "pressure", "humidity", "dew_point", "clouds", "wind_speed",
            "wind_deg"]

CORRELATIONS_BY_SITE_SQL = with_ctes(_PROFILED_CTE, "\nUNION ALL\n".join(
    _pair_select(x, y, "site_code") for x in _TARGETS for y in _WEATHER))


def _hist_select(c: str) -> str:
    return f"""SELECT '{c}' AS "column", v FROM (SELECT {c} AS v FROM prof) WHERE v IS NOT NULL
      AND NOT isnan(v)"""


HISTORY_HISTOGRAMS_SQL = with_ctes(_PROFILED_CTE, """,
vals AS (""" + "\nUNION ALL ".join(_hist_select(c) for c in _PROFILE) + """),
rng AS (SELECT "column", CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM vals GROUP BY 1),
bins AS (SELECT "column", CAST(b AS INTEGER) AS bin, lo + b * (hi - lo) / 30.0 AS lower,
                CASE WHEN b = 29 THEN hi ELSE lo + (b + 1) * (hi - lo) / 30.0 END AS upper
         FROM rng, range(30) t(b))
SELECT b."column", b.bin, b.lower, b.upper,
       (SELECT count(*) FROM vals v WHERE v."column" = b."column" AND v.v >= b.lower
          AND (v.v < b.upper OR (b.bin = 29 AND v.v <= b.upper))) AS count
FROM bins b""")

SITE_DAILY_SUMMARY_SQL = with_ctes(HISTORY_CTE, """
SELECT site_code, CAST(datetime AS DATE) AS date, count(*) AS n_hours, avg(aqi) AS mean_aqi,
       max(aqi) AS max_aqi, avg(no2) AS mean_no2, avg(pm2_5) AS mean_pm2_5,
       avg(pm10) AS mean_pm10
FROM history GROUP BY 1, 2""")

_HISTORY_COLS = ["site_code", "site_name", "site_type", "latitude", "longitude", "datetime",
                 "day_of_week", "aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3",
                 "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds",
                 "visibility", "wind_speed", "wind_deg", "weather_main", "weather_description",
                 "traffic_flow", "traffic_density"]
_FLOATING = {"latitude", "longitude", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3",
             "temp", "feels_like", "dew_point", "uvi", "wind_speed"}


def _missing(c: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if c in _FLOATING else f"{c} IS NULL"


NULL_PROFILE_BY_SITE_SQL = with_ctes(HISTORY_CTE, "\nUNION ALL\n".join(
    f"SELECT site_code, '{c}' AS \"column\", count_if({_missing(c)}) AS n_missing, "
    f"count(*) AS n_rows FROM history GROUP BY site_code" for c in _HISTORY_COLS))


SITE_HISTORY_RANGE_SQL = with_ctes(HISTORY_CTE, """
SELECT * FROM history WHERE site_code = 'QZZ001'
  AND datetime >= TIMESTAMPTZ '2024-06-01 06:00:00+00'
  AND datetime < TIMESTAMPTZ '2024-06-30 18:00:00+00' ORDER BY datetime""")

POLLUTION_EPISODES_SQL = """
WITH stored AS (
  SELECT * FROM air_readings WHERE site_code IS NOT NULL AND measurement_datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code, measurement_datetime ORDER BY seq) = 1),
hours AS (
  SELECT site_code, date_trunc('hour', measurement_datetime) AS hour,
         max(CASE WHEN aqi IN (4, 5) THEN aqi END) AS worst,
         max(CASE WHEN NOT isnan(no2) THEN no2 END) AS no2,
         max(CASE WHEN NOT isnan(pm2_5) THEN pm2_5 END) AS pm2_5,
         max(CASE WHEN NOT isnan(pm10) THEN pm10 END) AS pm10
  FROM stored GROUP BY ALL),
runs AS (
  SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY site_code ORDER BY hour) AS run
  FROM hours WHERE worst IS NOT NULL)
SELECT site_code, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS n_hours,
       max(worst) AS worst_aqi, max(no2) AS peak_no2, max(pm2_5) AS peak_pm2_5,
       max(pm10) AS peak_pm10
FROM runs GROUP BY site_code, run"""
