"""Landed provider responses: the site registry, air and weather feeds.

Responses land as rows (seq, feed, site_code, latitude, longitude,
requested_at, window_start, window_end, status, body) with the raw JSON
body. Parsing uses explicit schemas with ``from_json``; a body that is not a
JSON object gives nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Registry attributes and the site columns they fill, in column order.
SITE_ATTRIBUTES = [
    ("@SiteCode", "site_code"), ("@SiteName", "site_name"), ("@SiteType", "site_type"),
    ("@LocalAuthorityName", "local_authority_name"), ("@Latitude", "latitude"),
    ("@Longitude", "longitude"), ("@LatitudeWGS84", "latitudewgs84"),
    ("@LongitudeWGS84", "longitudewgs84"), ("@DateOpened", "date_opened"),
    ("@DateClosed", "date_closed"), ("@SiteLink", "site_link"),
]

SITE_FEED_SCHEMA = T.StructType([T.StructField("Sites", T.StructType([
    T.StructField("Site", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]))])

AIR_FEED_SCHEMA = T.StructType([
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.DoubleType()),
        T.StructField("main", T.StructType([T.StructField("aqi", T.DoubleType())])),
        T.StructField("components", T.MapType(T.StringType(), T.DoubleType())),
    ])))])

# Weather records kept as raw JSON text, so every key survives.
WEATHER_FEED_TEXT_SCHEMA = T.StructType([
    T.StructField("hourly", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.StringType())),
])

WEATHER_RECORD_SCHEMA = T.StructType([
    T.StructField("dt", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds",
        "visibility", "wind_speed", "wind_deg")],
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType())]))),
])


def is_json_object(c: str | Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(c).isNotNull()


def _number(c: Column) -> Column:
    """Absent, empty or whitespace-only text gives NULL, else the number."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t == "", F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def _time(c: Column) -> Column:
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t == "", F.lit(None).cast("timestamp")).otherwise(
        F.try_to_timestamp(t, F.lit(TIME_FORMAT)))


def parse_site_feed(responses: DataFrame) -> DataFrame:
    """One typed row per ``Sites.Site`` element of successful registry
    responses: response seq, 0-based position and the 11 site columns."""
    ok = responses.filter((F.col("feed") == "sites") & (F.col("status") == 200)
                          & is_json_object("body"))
    parsed = ok.select("seq", F.from_json("body", SITE_FEED_SCHEMA).alias("j"))
    items = parsed.select("seq", F.posexplode("j.Sites.Site").alias("position", "a"))
    cols = []
    for attr, name in SITE_ATTRIBUTES:
        v = F.col("a").getItem(attr)
        if name in ("latitude", "longitude", "latitudewgs84", "longitudewgs84"):
            v = _number(v)
        elif name in ("date_opened", "date_closed"):
            v = _time(v)
        elif name == "site_link":
            v = F.coalesce(v, F.lit(""))
        cols.append(v.alias(name))
    return items.select("seq", F.col("position").cast("int"), *cols)


def parse_air_feed(responses: DataFrame) -> DataFrame:
    """One air message per successful response with a non-empty list:
    site and coordinates from the request row, readings in list order."""
    ok = responses.filter((F.col("feed") == "air") & (F.col("status") == 200)
                          & is_json_object("body"))
    parsed = ok.select("seq", "site_code", "latitude", "longitude",
                       F.from_json("body", AIR_FEED_SCHEMA).alias("j"))
    data = F.transform("j.list", lambda e: F.struct(
        F.date_format(F.timestamp_seconds(e["dt"].cast("long")), TIME_FORMAT).alias("measurement_datetime"),
        F.round(e["main"]["aqi"]).cast("int").alias("aqi"),
        e["components"].alias("components")))
    return (parsed.filter(F.size("j.list") > 0)
            .select("seq", "site_code", "latitude", "longitude", data.alias("data")))


def parse_weather_feed(responses: DataFrame) -> DataFrame:
    """One weather message per record of successful responses: ``hourly``
    when present and non-empty, else ``data``. The record stays JSON text."""
    ok = responses.filter((F.col("feed") == "weather") & (F.col("status") == 200)
                          & is_json_object("body"))
    parsed = ok.select("seq", "site_code", "latitude", "longitude",
                       F.from_json("body", WEATHER_FEED_TEXT_SCHEMA).alias("j"))
    records = F.when(F.size(F.coalesce("j.hourly", F.array())) > 0, F.col("j.hourly")) \
        .otherwise(F.col("j.data"))
    return (parsed.select("seq", "site_code", "latitude", "longitude",
                          F.posexplode(records).alias("position", "record"))
            .select("seq", F.col("position").cast("int"), "site_code", "latitude",
                    "longitude", "record"))


def first_data_record(responses: DataFrame) -> DataFrame:
    """The first ``data`` record of each successful weather response, typed;
    responses with an empty or absent ``data`` give nothing."""
    ok = responses.filter((F.col("feed") == "weather") & (F.col("status") == 200)
                          & is_json_object("body"))
    schema = T.StructType([T.StructField("data", T.ArrayType(WEATHER_RECORD_SCHEMA))])
    parsed = ok.withColumn("_j", F.from_json("body", schema))
    return (parsed.filter(F.size(F.coalesce("_j.data", F.array())) > 0)
            .withColumn("record", F.get(F.col("_j.data"), 0)).drop("_j"))
