"""Table schemas, column lists and the fixed vocabularies of the domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Traffic levels in ordinal order; their codes are the positions 0..4.
LEVELS = ["low", "moderate_low", "moderate", "moderate_high", "high"]

# Mirror of a traffic level between flow and density (low <-> high,
# moderate_low <-> moderate_high, moderate stays).
MIRROR = {
    "low": "high",
    "moderate_low": "moderate_high",
    "moderate": "moderate",
    "moderate_high": "moderate_low",
    "high": "low",
}

# The nine pollutant targets, in model order.
TARGETS = ["aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# The eight measured components of an air reading.
COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# The 17 features of the pollutant regressors, in order.
REG_FEATURES = [
    "site_code_enc", "latitude", "longitude", "hour", "day", "month", "weekday",
    "traffic_flow", "traffic_density", "temp", "feels_like", "pressure",
    "humidity", "dew_point", "clouds", "wind_speed", "wind_deg",
]

# The 17 per-row features of a traffic sequence, in order.
SEQ_FEATURES = [
    "pm2_5", "pm10", "no2", "so2", "co", "o3", "temp", "pressure", "humidity",
    "wind_speed", "clouds", "visibility", "latitude", "longitude",
    "epoch_seconds", "hour", "weekday",
]

# Weather measures carried into the wide history.
WEATHER_MEASURES = [
    "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds",
    "visibility", "wind_speed", "wind_deg", "weather_main", "weather_description",
]

# Weather variables correlated against pollutants per site.
WEATHER_VARIABLES = [
    "temp", "feels_like", "pressure", "humidity", "dew_point", "clouds",
    "wind_speed", "wind_deg",
]

# Columns profiled by histograms and the correlation matrix.
PROFILE_COLUMNS = [
    "temp", "feels_like", "pressure", "humidity", "dew_point", "clouds",
    "wind_speed", "wind_deg", "aqi", "co", "no", "no2", "o3", "so2", "pm2_5",
    "pm10", "nh3", "latitude", "longitude", "datetime", "traffic_flow",
    "traffic_density",
]

SITE_COLUMNS = [
    "site_code", "site_name", "site_type", "local_authority_name", "latitude",
    "longitude", "latitudewgs84", "longitudewgs84", "date_opened",
    "date_closed", "site_link",
]

AIR_COLUMNS = [
    "seq", "site_code", "latitude", "longitude", "measurement_datetime", "aqi",
    *COMPONENTS,
]

WEATHER_COLUMNS = ["seq", "latitude", "longitude", "timestamp", *WEATHER_MEASURES]

TRAFFIC_COLUMNS = [
    "seq", "measurement_datetime", "latitude", "longitude", "traffic_flow",
    "traffic_density",
]

HISTORY_COLUMNS = [
    "site_code", "site_name", "site_type", "latitude", "longitude", "datetime",
    "day_of_week", *TARGETS, *WEATHER_MEASURES, "traffic_flow", "traffic_density",
]

SNAPSHOT_COLUMNS = [c for c in HISTORY_COLUMNS
                    if c not in ("day_of_week", "uvi", "visibility")]

TRAINING_COLUMNS = [
    "site_code", "site_type", "datetime", "latitude", "longitude",
    "traffic_flow", "traffic_density", "temp", "feels_like", "pressure",
    "humidity", "dew_point", "clouds", "wind_speed", "wind_deg", *TARGETS,
]

SITE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("site_type", T.StringType()),
    T.StructField("local_authority_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitudewgs84", T.DoubleType()),
    T.StructField("longitudewgs84", T.DoubleType()),
    T.StructField("date_opened", T.TimestampType()),
    T.StructField("date_closed", T.TimestampType()),
    T.StructField("site_link", T.StringType()),
])

AIR_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("measurement_datetime", T.TimestampType()),
    T.StructField("aqi", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in COMPONENTS],
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("dew_point", T.DoubleType()),
    T.StructField("uvi", T.DoubleType()),
    T.StructField("clouds", T.IntegerType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
])

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("measurement_datetime", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("traffic_flow", T.StringType()),
    T.StructField("traffic_density", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("site_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("aqi", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in COMPONENTS],
    *[f for f in WEATHER_SCHEMA.fields if f.name in WEATHER_MEASURES],
    T.StructField("traffic_flow", T.StringType()),
    T.StructField("traffic_density", T.StringType()),
])
