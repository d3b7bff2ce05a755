"""Jobs over the hourly wide history: materialisation, snapshots, map layers,
views, profiling and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.functions import columns as C
from aeroloom.operators import history as hist
from aeroloom.operators import profiling, scenarios
from aeroloom.plans.inputs import Inputs
from aeroloom.schemas import (HISTORY_COLUMNS, HISTORY_SCHEMA, PROFILE_COLUMNS,
                              SNAPSHOT_COLUMNS, TARGETS, TRAINING_COLUMNS, WEATHER_VARIABLES)
from aeroloom.session import run_dir

SNAPSHOT_AT = "2024-06-12 08:00:00"


def write_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Write the history partitioned by date and read it back.

    Date partitions let time filters prune whole folders; Catalyst does not
    derive the date from a timestamp predicate, so readers filter on both.
    The rebalance hint lets adaptive execution split a large date over
    several files and merge small ones, instead of one task per date.
    """
    (history.withColumn("date", F.to_date("datetime"))
     .hint("rebalance", "date")
     .write.mode("errorifexists").partitionBy("date").parquet(path))
    return spark.read.parquet(path)


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the hourly wide history: one row per kept site and hour
    where air, weather and traffic all exist, as a date-partitioned table."""
    inp = Inputs(spark, tables_dir)
    path = f"{run_dir(spark, 'site_history')}/history"
    return write_history(spark, inp.history, path).select(*HISTORY_COLUMNS)


def history_range(stored: DataFrame, site_code: str, start: str, end: str) -> DataFrame:
    """One site's rows of a stored, date-partitioned history from ``start``
    until before ``end``; only the dates in between are read."""
    first, last = (F.lit(t).cast("timestamp") for t in (start, end))
    return (stored.where(F.col("date").between(F.to_date(first), F.to_date(last)))
            .where((F.col("datetime") >= first) & (F.col("datetime") < last))
            .where(F.col("site_code") == site_code)
            .select(*HISTORY_COLUMNS).orderBy("datetime"))


def site_history_range(spark: SparkSession, tables_dir: str, site_code: str = "QZZ001",
                       start: str = "2024-06-01 06:00:00", end: str = "2024-06-30 18:00:00",
                       stored: str | None = None) -> DataFrame:
    """One site's wide history between two instants, for its charts.

    ``stored`` is the path of a history table that was written before; without
    it the history is written first.
    """
    if stored is None:
        stored = f"{run_dir(spark, 'site_history')}/history"
        write_history(spark, Inputs(spark, tables_dir).history, stored)
    return history_range(spark.read.parquet(stored), site_code, start, end)


def answer_history_requests(spark: SparkSession, tables_dir: str,
                            now: str = "2024-10-01 00:00:00") -> DataFrame:
    """Every site's history at the hour that each request asks for.

    A request that can't be answered gives one row that says why in ``status``.
    The history is joined once per distinct hour asked for.
    """
    inp = Inputs(spark, tables_dir)
    asked = scenarios.history_hours(inp.raw.forecast_requests, now)
    wanted = asked.where(F.col("status").isNull()).select("datetime").distinct()
    found = inp.history.join(wanted, "datetime", "left_semi").select(*SNAPSHOT_COLUMNS)
    right = found.withColumnRenamed("datetime", "_at")
    joined = asked.join(right, asked["status"].isNull() & (asked["datetime"] == right["_at"]), "left")
    status = F.coalesce("status", F.when(F.col("_at").isNull(), "no_data").otherwise("ok"))
    return joined.select("scenario_id", status.alias("status"), *SNAPSHOT_COLUMNS)


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken spell of poor air at each site, with length and peaks."""
    return hist.episodes(Inputs(spark, tables_dir).air)


def hourly_snapshot(spark: SparkSession, tables_dir: str, at: str = SNAPSHOT_AT,
                    site_code: str | None = None) -> DataFrame:
    """All sites' air, weather and traffic at one hour."""
    return hist.snapshot(Inputs(spark, tables_dir).history, at, site_code)


def map_layers(snap: DataFrame) -> DataFrame:
    """Weather, air and traffic layer values of a snapshot."""
    h = F.lit(0.0025) * F.col("wind_speed")
    theta = F.radians(F.col("wind_deg").cast("double"))
    return snap.select(
        "site_code", "latitude", "longitude",
        C.round_tenths_half_away(F.col("temp") - F.lit(273.15)).alias("temp_c"),
        C.round_tenths_half_away(F.col("feels_like") - F.lit(273.15)).alias("feels_like_c"),
        (F.col("longitude") - h * F.sin(theta)).alias("wind_from_lon"),
        (F.col("latitude") - h * F.cos(theta)).alias("wind_from_lat"),
        (F.col("longitude") + h * F.sin(theta)).alias("wind_to_lon"),
        (F.col("latitude") + h * F.cos(theta)).alias("wind_to_lat"),
        C.air_label("aqi").alias("air_label"),
        C.air_color("aqi").alias("air_color"),
        C.traffic_weight("traffic_density").alias("traffic_weight"),
        C.flow_color("traffic_flow").alias("flow_color"),
    )


def snapshot_map_layers(spark: SparkSession, tables_dir: str,
                        at: str = SNAPSHOT_AT) -> DataFrame:
    """Map-ready layer values for every site at one hour."""
    return map_layers(hourly_snapshot(spark, tables_dir, at))


def chronological_history(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n history rows in time order."""
    return hist.chronological(Inputs(spark, tables_dir).history, n)


def air_with_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored air readings with site attributes, newest first."""
    inp = Inputs(spark, tables_dir)
    return hist.air_with_site(inp.air, inp.current_sites)


def weather_with_site_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather with site attributes and London wall-clock time."""
    inp = Inputs(spark, tables_dir)
    return hist.weather_with_site(inp.weather, inp.current_sites)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 modelling columns of the history (no uvi, no visibility)."""
    return Inputs(spark, tables_dir).history.select(*TRAINING_COLUMNS)


def history_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per history column."""
    return profiling.null_counts(Inputs(spark, tables_dir).history)


def null_profile_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per site and history column."""
    return profiling.null_counts(Inputs(spark, tables_dir).history, by=["site_code"])


def history_histograms(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts of the profiled history columns."""
    return profiling.histograms(Inputs(spark, tables_dir).history, PROFILE_COLUMNS, bins)


def history_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the profiled history columns, pairwise complete."""
    return profiling.correlations(Inputs(spark, tables_dir).history, PROFILE_COLUMNS)


def correlations_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of each pollutant with each weather variable, per site."""
    return profiling.correlations(Inputs(spark, tables_dir).history, TARGETS,
                                  WEATHER_VARIABLES, by=["site_code"])


# CSV dialect of the export: RFC 4180 quoting, text kept exactly (no
# trimming), times as UTC instants with an offset, empty fields as NULL.
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": "",
    "emptyValue": '""',
}


def export_history_csv(history: DataFrame, path: str) -> None:
    """CSV export of the history with a header row."""
    history.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Quoted empty fields are read as this marker, then turned back into "",
# so that they stay distinct from empty (NULL) fields.
_EMPTY_MARK = "\u0001empty\u0001"


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a history CSV export by column name with the history types."""
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
           .option("enforceSchema", "false").option("emptyValue", _EMPTY_MARK)
           .schema(HISTORY_SCHEMA).csv(path))
    strings = {f.name for f in HISTORY_SCHEMA.fields if f.dataType.typeName() == "string"}
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                        if c in strings else F.col(c) for c in HISTORY_COLUMNS])


def history_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the history to CSV and load it back with an explicit schema."""
    inp = Inputs(spark, tables_dir)
    path = f"{run_dir(spark, 'history_csv')}/history_csv"
    export_history_csv(inp.history, path)
    return read_history_csv(spark, path)


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day of the wide history: hours covered, mean and
    worst air-quality index, and mean NO2, PM2.5 and PM10."""
    h = Inputs(spark, tables_dir).history
    return (h.groupBy("site_code", F.to_date("datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("aqi").alias("mean_aqi"),
                 F.max("aqi").alias("max_aqi"), F.avg("no2").alias("mean_no2"),
                 F.avg("pm2_5").alias("mean_pm2_5"), F.avg("pm10").alias("mean_pm10")))
