"""Reference SQL (DuckDB) for the response and message jobs."""

_TS = "CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ)"
_WS = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _WS.format(x=x)
    return f"CASE WHEN {t} = '' THEN NULL ELSE TRY_CAST({t} AS DOUBLE) END"


def _date(x: str) -> str:
    t = _WS.format(x=x)
    return f"CASE WHEN {t} = '' THEN NULL ELSE {_TS.format(x=t)} END"


def _attr(name: str) -> str:
    return f"json_extract_string(e, '$.\"@{name}\"')"


# One row per registry record of successful site responses.
SITE_RECORDS_CTE = f"""
r AS (SELECT seq, body FROM feed_responses
      WHERE feed = 'sites' AND status = 200 AND json_valid(body)
        AND json_type(body) = 'OBJECT'),
idx AS (SELECT seq, body, unnest(range(CAST(coalesce(
          json_array_length(body, '$.Sites.Site'), 0) AS BIGINT))) AS position FROM r),
el AS (SELECT seq, position, json_extract(body, '$.Sites.Site[' || position || ']') AS e
       FROM idx),
recs AS (
  SELECT seq, CAST(position AS INTEGER) AS position, {_attr('SiteCode')} AS site_code,
         {_attr('SiteName')} AS site_name, {_attr('SiteType')} AS site_type,
         {_attr('LocalAuthorityName')} AS local_authority_name,
         {_num(_attr('Latitude'))} AS latitude, {_num(_attr('Longitude'))} AS longitude,
         {_num(_attr('LatitudeWGS84'))} AS latitudewgs84,
         {_num(_attr('LongitudeWGS84'))} AS longitudewgs84,
         {_date(_attr('DateOpened'))} AS date_opened,
         {_date(_attr('DateClosed'))} AS date_closed,
         coalesce({_attr('SiteLink')}, '') AS site_link
  FROM el)"""

SITE_FEED_PARSE_SQL = "WITH " + SITE_RECORDS_CTE + "\nSELECT * FROM recs"

SITE_FEED_TO_MESSAGES_SQL = "WITH " + SITE_RECORDS_CTE + """
SELECT * FROM recs WHERE local_authority_name = 'Ashbury'"""

SITE_FEED_TO_REGISTRY_SQL = "WITH " + SITE_RECORDS_CTE + """,
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY seq DESC, position DESC) AS rn
  FROM recs WHERE local_authority_name = 'Ashbury' AND site_code IS NOT NULL) WHERE rn = 1)
SELECT site_code, site_name, site_type, local_authority_name, latitude, longitude,
       latitudewgs84, longitudewgs84, date_opened, date_closed, site_link
FROM cur c
WHERE c.latitude IS NULL OR c.longitude IS NULL OR NOT EXISTS (
  SELECT 1 FROM cur o WHERE o.latitude = c.latitude AND o.longitude = c.longitude
    AND o.date_closed IS NULL
    AND ((o.seq, o.position) > (c.seq, c.position) OR c.date_closed IS NOT NULL))"""

_OBJ = ("coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)")

AIR_ELEMENTS_CTE = f"""
am AS (SELECT seq, value FROM feed_messages WHERE topic = 'aqi_data' AND {_OBJ}),
ai AS (SELECT seq, value, unnest(range(CAST(coalesce(json_array_length(value, '$.data'), 0)
       AS BIGINT))) AS position FROM am),
air_el AS (
  SELECT seq, CAST(position AS INTEGER) AS position,
         json_extract_string(value, '$.site_code') AS site_code,
         TRY_CAST(json_extract(value, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(value, '$.longitude') AS DOUBLE) AS longitude,
         {_TS.format(x="json_extract_string(value, '$.data[' || position || '].measurement_datetime')")}
           AS measurement_datetime,
         TRY_CAST(json_extract(value, '$.data[' || position || '].aqi') AS INTEGER) AS aqi,
         """ + ",\n         ".join(
    f"TRY_CAST(json_extract(value, '$.data[' || position || '].components.{c}') AS DOUBLE) AS {c}"
    for c in ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]) + """
  FROM ai)"""

AIR_MESSAGE_DECODE_SQL = "WITH " + AIR_ELEMENTS_CTE + "\nSELECT * FROM air_el"


def _rec(k: str) -> str:
    return f"TRY_CAST(json_extract(value, '$.record.{k}') AS DOUBLE)"


def _rint(k: str) -> str:
    return f"CAST(round({_rec(k)}) AS INTEGER)"


WEATHER_ROWS_CTE = f"""
wm AS (SELECT seq, value FROM feed_messages WHERE topic = 'weather_data' AND {_OBJ}),
weather_el AS (
  SELECT seq, TRY_CAST(json_extract(value, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(value, '$.longitude') AS DOUBLE) AS longitude,
         CASE WHEN CAST({_rec('dt')} AS BIGINT) <> 0
              THEN to_timestamp(CAST({_rec('dt')} AS BIGINT)) END AS "timestamp",
         {_rec('temp')} AS temp, {_rec('feels_like')} AS feels_like,
         {_rint('pressure')} AS pressure, {_rint('humidity')} AS humidity,
         {_rec('dew_point')} AS dew_point, {_rec('uvi')} AS uvi, {_rint('clouds')} AS clouds,
         {_rint('visibility')} AS visibility, {_rec('wind_speed')} AS wind_speed,
         {_rint('wind_deg')} AS wind_deg,
         json_extract_string(value, '$.record.weather[0].main') AS weather_main,
         json_extract_string(value, '$.record.weather[0].description') AS weather_description
  FROM wm)"""

WEATHER_MESSAGE_DECODE_SQL = "WITH " + WEATHER_ROWS_CTE + "\nSELECT * FROM weather_el"

_SITE_KEYS = ["site_code", "site_name", "site_type", "local_authority_name", "latitude",
              "longitude", "latitudeWGS84", "longitudeWGS84", "date_opened", "date_closed",
              "site_link"]
_TRAFFIC_KEYS = ["measurement_datetime", "latitude", "longitude", "traffic_flow",
                 "traffic_density"]


def _has_all(keys: list[str]) -> str:
    ks = ", ".join(f"'{k}'" for k in keys)
    return (f"coalesce(CASE WHEN {_OBJ} THEN list_has_all(json_keys(value), [{ks}]) END, "
            "false)")


def _s(k: str) -> str:
    return f"json_extract_string(value, '$.{k}')"


def _d(k: str) -> str:
    return f"TRY_CAST(json_extract(value, '$.{k}') AS DOUBLE)"


SITE_ROWS_CTE = f"""
sm AS (SELECT seq, value FROM feed_messages WHERE topic = 'site_data' AND {_OBJ}
       AND {_has_all(_SITE_KEYS)}),
site_el AS (
  SELECT seq, {_s('site_code')} AS site_code, {_s('site_name')} AS site_name,
         {_s('site_type')} AS site_type, {_s('local_authority_name')} AS local_authority_name,
         {_d('latitude')} AS latitude, {_d('longitude')} AS longitude,
         {_d('latitudeWGS84')} AS latitudewgs84, {_d('longitudeWGS84')} AS longitudewgs84,
         {_TS.format(x=_s('date_opened'))} AS date_opened,
         {_TS.format(x=_s('date_closed'))} AS date_closed, {_s('site_link')} AS site_link
  FROM sm)"""

SITE_MESSAGE_DECODE_SQL = "WITH " + SITE_ROWS_CTE + "\nSELECT * FROM site_el"

TRAFFIC_ROWS_CTE = f"""
tm AS (SELECT seq, value FROM feed_messages WHERE topic = 'traffic_data' AND {_OBJ}
       AND {_has_all(_TRAFFIC_KEYS)}),
traffic_el AS (
  SELECT seq, {_TS.format(x=_s('measurement_datetime'))} AS measurement_datetime,
         {_d('latitude')} AS latitude, {_d('longitude')} AS longitude,
         {_s('traffic_flow')} AS traffic_flow, {_s('traffic_density')} AS traffic_density
  FROM tm)"""

TRAFFIC_MESSAGE_DECODE_SQL = "WITH " + TRAFFIC_ROWS_CTE + "\nSELECT * FROM traffic_el"

MESSAGE_REJECTS_SQL = "WITH " + ",".join(
    [AIR_ELEMENTS_CTE, WEATHER_ROWS_CTE, SITE_ROWS_CTE, TRAFFIC_ROWS_CTE]) + f"""
SELECT seq, topic, CAST(NULL AS INTEGER) AS position, 'unparseable' AS reason
FROM feed_messages WHERE topic IN ('aqi_data', 'weather_data', 'site_data', 'traffic_data')
  AND NOT ({_OBJ})
UNION ALL
SELECT seq, topic, NULL, 'missing_key' FROM feed_messages
WHERE topic = 'site_data' AND {_OBJ} AND NOT {_has_all(_SITE_KEYS)}
UNION ALL
SELECT seq, topic, NULL, 'missing_key' FROM feed_messages
WHERE topic = 'traffic_data' AND {_OBJ} AND NOT {_has_all(_TRAFFIC_KEYS)}
UNION ALL
SELECT seq, 'site_data', NULL, 'null_key' FROM site_el WHERE site_code IS NULL
UNION ALL
SELECT seq, 'traffic_data', NULL, 'null_key' FROM traffic_el
WHERE measurement_datetime IS NULL OR latitude IS NULL OR longitude IS NULL
UNION ALL
SELECT seq, 'weather_data', NULL, 'null_key' FROM weather_el
WHERE "timestamp" IS NULL OR latitude IS NULL OR longitude IS NULL
UNION ALL
SELECT seq, 'aqi_data', position, 'null_key' FROM air_el
WHERE site_code IS NULL OR measurement_datetime IS NULL"""
