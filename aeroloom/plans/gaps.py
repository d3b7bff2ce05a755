"""Fetch plans: the hours and places each feed is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.functions.columns import location_key
from aeroloom.operators import gaps, stores
from aeroloom.plans.inputs import DEFAULT_NOW, Inputs


def _air_gaps(inp: Inputs, now: str, days: int) -> DataFrame:
    locations = stores.site_per_location(inp.current_sites).drop("date_closed")
    return gaps.missing_hours(locations, inp.raw.air_readings, "measurement_datetime",
                              now, days)


def _traffic_gaps(inp: Inputs, now: str, days: int) -> DataFrame:
    locations = stores.distinct_locations(inp.current_sites)
    return gaps.missing_hours(locations, inp.raw.traffic_readings, "measurement_datetime",
                              now, days, lead_hours=1)


def air_gap_plan(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                 days: int = 365) -> DataFrame:
    """Every hour of the last year with no air reading at each monitored
    location, with the epoch-second range to fetch."""
    inp = Inputs(spark, tables_dir)
    return gaps.with_fetch_range(_air_gaps(inp, now, days)).select(
        "site_code", "latitude", "longitude", "hour_start", "fetch_from", "fetch_to")


def traffic_gap_plan(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                     days: int = 365) -> DataFrame:
    """Every hour from a year back to one hour ahead with no traffic row at
    each distinct site location."""
    inp = Inputs(spark, tables_dir)
    return _traffic_gaps(inp, now, days).select("latitude", "longitude", "hour_start")


def weather_gap_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored air readings at site coordinates that lack weather."""
    inp = Inputs(spark, tables_dir)
    return gaps.missing_weather(inp.air, inp.current_sites, inp.raw.weather_readings)


def feed_gap_summary(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                     days: int = 365) -> DataFrame:
    """Per monitored location, missing air, traffic and weather hours."""
    inp = Inputs(spark, tables_dir)
    locs = (stores.site_per_location(inp.current_sites)
            .select("site_code", "latitude", "longitude",
                    location_key().alias("_loc")))

    def count_by_loc(df: DataFrame, name: str, distinct_col: str | None = None) -> DataFrame:
        keyed = df.select(location_key().alias("_loc"), *([distinct_col] if distinct_col else []))
        agg = (F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1)))
        return keyed.groupBy("_loc").agg(agg.alias(name))

    air = count_by_loc(_air_gaps(inp, now, days), "missing_air")
    traffic = count_by_loc(_traffic_gaps(inp, now, days), "missing_traffic")
    weather = count_by_loc(
        gaps.missing_weather(inp.air, inp.current_sites, inp.raw.weather_readings),
        "missing_weather", "measurement_datetime")
    out = locs.join(air, "_loc", "left").join(traffic, "_loc", "left").join(weather, "_loc", "left")
    return out.select("site_code", "latitude", "longitude",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("missing_air", "missing_traffic", "missing_weather")])
