"""Reference SQL (DuckDB) for the streaming store jobs: one pass over the
whole message table gives the stored tables the streams must converge to."""

from aeroloom.plans.feeds_sql import (AIR_ELEMENTS_CTE, SITE_ROWS_CTE, TRAFFIC_ROWS_CTE,
                                      WEATHER_ROWS_CTE)


def _first_per_key(rows_cte: str, name: str, keys: str, order: str, drop: str) -> str:
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", "))
    return (f"WITH {rows_cte.strip()},\nstored_{name} AS (SELECT * EXCLUDE (rn) FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) rn "
            f"FROM {name} WHERE {nonnull}) WHERE rn = 1)\n"
            f"SELECT * EXCLUDE ({drop}) FROM stored_{name}")


AIR_STREAM_STORE_SQL = _first_per_key(AIR_ELEMENTS_CTE, "air_el",
                                      "site_code, measurement_datetime", "seq, position",
                                      "seq, position")
WEATHER_STREAM_STORE_SQL = _first_per_key(WEATHER_ROWS_CTE, "weather_el",
                                          'latitude, longitude, "timestamp"', "seq", "seq")
TRAFFIC_STREAM_STORE_SQL = _first_per_key(TRAFFIC_ROWS_CTE, "traffic_el",
                                          "measurement_datetime, latitude, longitude", "seq",
                                          "seq")

SITE_STREAM_UPSERT_SQL = f"""WITH {SITE_ROWS_CTE.strip()},
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY seq DESC) AS rn
  FROM site_el WHERE site_code IS NOT NULL) WHERE rn = 1)
SELECT site_code, site_name, site_type, local_authority_name, latitude, longitude,
       latitudewgs84, longitudewgs84, date_opened, date_closed, site_link
FROM cur c
WHERE c.latitude IS NULL OR c.longitude IS NULL OR NOT EXISTS (
  SELECT 1 FROM cur o WHERE o.latitude = c.latitude AND o.longitude = c.longitude
    AND o.date_closed IS NULL AND (o.seq > c.seq OR c.date_closed IS NOT NULL))"""

TOPIC_READ_RESTART_SQL = "SELECT seq, topic, value FROM feed_messages"


def _count(sql: str, name: str) -> str:
    return f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM ({sql})) AS n_rows"


YEAR_BACKFILL_REPLAY_SQL = "\nUNION ALL\n".join([
    _count(SITE_STREAM_UPSERT_SQL, "sites"), _count(AIR_STREAM_STORE_SQL, "air"),
    _count(WEATHER_STREAM_STORE_SQL, "weather"), _count(TRAFFIC_STREAM_STORE_SQL, "traffic")])
