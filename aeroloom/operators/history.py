"""The hourly wide history and the read paths built on it.

The history joins stored air, weather and traffic on exact time and place and
attaches every kept site at those coordinates. Each fact ends in an
aggregation keyed on the same string location key and time that the joins
use, so that hash partitioning is reused by both joins. Weather and traffic
are stored per exact (place, time) already, so one aggregation each does both
jobs; air is stored per (site code, time) and then reduced to its latest row
per (place, time). The small site table is broadcast when adaptive execution
sees its size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroloom.functions.columns import iso_day_of_week, location_key
from aeroloom.operators.stores import first_arrival, last_arrival
from aeroloom.schemas import (COMPONENTS, HISTORY_COLUMNS, SNAPSHOT_COLUMNS,
                              WEATHER_MEASURES)


def _latest_per_place_time(df: DataFrame, time_col: str, cols: list[str]) -> DataFrame:
    keyed = (df.filter(F.col(time_col).isNotNull())
             .select(location_key().alias("_loc"), F.col(time_col).alias("datetime"),
                     "seq", *cols))
    return last_arrival(keyed, ["_loc", "datetime"])


def first_arrival_keyed(df: DataFrame, time_col: str, cols: list[str]) -> DataFrame:
    """Store raw weather or traffic arrivals per exact (place, time) with the
    aggregation keyed on the string location key. That key is the history's
    join key, so the joins reuse this partitioning and no second
    aggregation or shuffle is needed."""
    keyed = (df.filter(F.col(time_col).isNotNull())
             .select(location_key().alias("_loc"), F.col(time_col).alias("datetime"),
                     "seq", *cols))
    return first_arrival(keyed.filter(F.col("_loc").isNotNull()),
                         ["_loc", "datetime"]).drop("seq")


def site_history(sites: DataFrame, air: DataFrame, weather: DataFrame,
                 traffic: DataFrame, raw_place_keyed: bool = False) -> DataFrame:
    """One row per kept site and hour where stored air, weather and traffic
    all exist at the site's exact coordinates.

    ``sites`` is the pruned site table; the facts are stored tables. When
    several stored rows of one fact share a time and place, the latest
    arrival is used. Site attributes come from the site, so co-located kept
    sites each get a row. With ``raw_place_keyed`` the weather and traffic
    arguments are raw arrivals, stored here by one first-arrival aggregation
    keyed on (location, time).
    """
    a = _latest_per_place_time(air, "measurement_datetime", ["aqi", *COMPONENTS]).drop("seq")
    if raw_place_keyed:
        w = first_arrival_keyed(weather, "timestamp", WEATHER_MEASURES)
        t = first_arrival_keyed(traffic, "measurement_datetime",
                                ["traffic_flow", "traffic_density"])
    else:
        w = _latest_per_place_time(weather, "timestamp", WEATHER_MEASURES).drop("seq")
        t = _latest_per_place_time(traffic, "measurement_datetime",
                                   ["traffic_flow", "traffic_density"]).drop("seq")
    facts = a.join(w, ["_loc", "datetime"]).join(t, ["_loc", "datetime"])
    s = (sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
         .select(location_key().alias("_loc"), "site_code", "site_name", "site_type",
                 "latitude", "longitude"))
    joined = facts.join(s, "_loc")
    return joined.select(*[iso_day_of_week("datetime").alias(c) if c == "day_of_week"
                           else F.col(c) for c in HISTORY_COLUMNS])


def snapshot(history: DataFrame, at: datetime | str,
             site_code: str | None = None) -> DataFrame:
    """All sites at one hour (already floored), without day of week, uvi and
    visibility. No match gives no rows."""
    df = history.filter(F.col("datetime") == F.lit(at).cast("timestamp"))
    if site_code is not None:
        df = df.filter(F.col("site_code") == F.lit(site_code))
    return df.select(*SNAPSHOT_COLUMNS)


def chronological(history: DataFrame, limit: int | None = None) -> DataFrame:
    """History in time order; the notebook previews the first rows."""
    df = history.orderBy("datetime", "site_code", "latitude", "longitude")
    return df.limit(limit) if limit is not None else df


def air_with_site(air: DataFrame, sites: DataFrame) -> DataFrame:
    """Stored air readings with their site's attributes, joined by site code,
    pollutants under the view's names, newest first."""
    s = sites.select("site_code", "site_name", "site_type", "local_authority_name")
    joined = air.join(s, "site_code")
    out = joined.select(
        "site_code", "site_name", "site_type", "local_authority_name",
        "latitude", "longitude", "measurement_datetime", "aqi",
        F.col("no").alias("nitric_oxide"), F.col("no2").alias("nitrogen_dioxide"),
        F.lit(None).cast("double").alias("oxides_of_nitrogen"), "pm10",
        F.col("pm2_5").alias("pm25"), "co", "o3", "so2", "nh3",
    )
    return out.orderBy(F.col("measurement_datetime").desc())


def weather_with_site(weather: DataFrame, sites: DataFrame,
                      zone: str = "Europe/London") -> DataFrame:
    """Stored weather with site attributes by exact coordinates, plus the
    local wall-clock time. Two instants can share one local hour when clocks
    go back, so never join on ``local_datetime``."""
    s = (sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
         .select(location_key().alias("_loc"), "site_code", "site_name", "site_type"))
    w = weather.withColumn("_loc", location_key())
    joined = w.join(s, "_loc")
    cols = ["latitude", "longitude", "timestamp", *WEATHER_MEASURES]
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone),
                               F.col("timestamp").cast("timestamp_ntz"))
    return joined.select("site_code", "site_name", "site_type", *cols,
                         local.alias("local_datetime"))


def episodes(air: DataFrame, poor: int = 4) -> DataFrame:
    """Longest runs of consecutive hours in which a site has a reading with an
    index of ``poor`` or 5.

    Readings are reduced to hours before anything is numbered, so a site has one
    row per hour at most, however often it reports.
    """
    peaks = ["no2", "pm2_5", "pm10"]
    value = lambda c: F.max(F.when(~F.isnan(c), F.col(c)))
    hours = (air.groupBy("site_code", F.date_trunc("hour", "measurement_datetime").alias("hour"))
             .agg(F.max(F.when(F.col("aqi").between(poor, 5), F.col("aqi"))).alias("worst"),
                  *[value(c).alias(c) for c in peaks]).where("worst IS NOT NULL"))
    number = F.row_number().over(Window.partitionBy("site_code").orderBy("hour"))
    runs = hours.withColumn("run", F.unix_seconds("hour") / 3600 - number)
    return (runs.groupBy("site_code", "run")
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count(F.lit(1)).alias("n_hours"), F.max("worst").cast("int").alias("worst_aqi"),
                 *[F.max(c).alias(f"peak_{c}") for c in peaks]).drop("run"))
