"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference
queries. Each fragment is a list of CTEs over the landed tables, named for
the relation it computes; the jobs' own tests run the full queries in DuckDB
and compare them with the Spark results."""

# Latest arrival per site code.
CURRENT_SITES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY seq DESC) AS rn
    FROM monitor_sites WHERE site_code IS NOT NULL) WHERE rn = 1)"""

# Current sites without those shadowed by an active co-located site.
PRUNED_SITES_CTE = CURRENT_SITES_CTE + """,
pruned AS (
  SELECT c.* FROM cur c
  WHERE c.latitude IS NULL OR c.longitude IS NULL OR NOT EXISTS (
    SELECT 1 FROM cur o
    WHERE o.latitude = c.latitude AND o.longitude = c.longitude
      AND o.date_closed IS NULL
      AND (o.seq > c.seq OR c.date_closed IS NOT NULL)))"""

# First arrival per key of each fact.
STORED_AIR_CTE = """
air_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_code, measurement_datetime
                                 ORDER BY seq) AS rn
    FROM air_readings
    WHERE site_code IS NOT NULL AND measurement_datetime IS NOT NULL) WHERE rn = 1)"""

STORED_WEATHER_CTE = """
weather_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, "timestamp"
                                 ORDER BY seq) AS rn
    FROM weather_readings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND "timestamp" IS NOT NULL) WHERE rn = 1)"""

STORED_TRAFFIC_CTE = """
traffic_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY measurement_datetime, latitude, longitude
                                 ORDER BY seq) AS rn
    FROM traffic_readings
    WHERE measurement_datetime IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL) WHERE rn = 1)"""

# The hourly wide history over pruned sites and stored facts.
HISTORY_CTE = PRUNED_SITES_CTE + "," + STORED_AIR_CTE + "," + STORED_WEATHER_CTE + "," \
    + STORED_TRAFFIC_CTE + """,
a1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY measurement_datetime, latitude, longitude
                                 ORDER BY seq DESC) AS rn
    FROM air_s WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1),
w1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", latitude, longitude
                                 ORDER BY seq DESC) AS rn
    FROM weather_s) WHERE rn = 1),
t1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY measurement_datetime, latitude, longitude
                                 ORDER BY seq DESC) AS rn
    FROM traffic_s) WHERE rn = 1),
history AS (
  SELECT s.site_code, s.site_name, s.site_type, s.latitude, s.longitude,
         a.measurement_datetime AS datetime, CAST(isodow(a.measurement_datetime) AS INTEGER) AS day_of_week,
         a.aqi, a.co, a.no, a.no2, a.o3, a.so2, a.pm2_5, a.pm10, a.nh3,
         w.temp, w.feels_like, w.pressure, w.humidity, w.dew_point, w.uvi, w.clouds,
         w.visibility, w.wind_speed, w.wind_deg, w.weather_main, w.weather_description,
         t.traffic_flow, t.traffic_density
  FROM a1 a
  JOIN w1 w ON w."timestamp" = a.measurement_datetime AND w.latitude = a.latitude
           AND w.longitude = a.longitude
  JOIN t1 t ON t.measurement_datetime = a.measurement_datetime
           AND t.latitude = a.latitude AND t.longitude = a.longitude
  JOIN pruned s ON s.latitude = a.latitude AND s.longitude = a.longitude)"""

SITE_COLUMNS_SQL = ("site_code, site_name, site_type, local_authority_name, latitude, "
                    "longitude, latitudewgs84, longitudewgs84, date_opened, date_closed, "
                    "site_link")


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body
