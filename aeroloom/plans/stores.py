"""Jobs that build the stored fact tables and per-row derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.functions import columns as C
from aeroloom.operators import stores
from aeroloom.plans.inputs import Inputs
from aeroloom.schemas import AIR_COLUMNS, TRAFFIC_COLUMNS, WEATHER_COLUMNS
from aeroloom.session import run_dir
from aeroloom.sources.store_tables import merge_first, read_if_exists
from aeroloom.sources.tables import Tables


def merge_in_batches(spark: SparkSession, arrivals: DataFrame, keys: Sequence[str],
                     path: str, date_of: str, quarantine_path: str,
                     seq_bounds: Sequence[int] = ()) -> DataFrame:
    """Merge arrivals into the stored table at ``path``, in consecutive seq
    batches split at ``seq_bounds`` (one batch when empty), each merged into
    the table left by the previous one."""
    edges = [None, *sorted(seq_bounds), None]
    for lo, hi in zip(edges, edges[1:]):
        batch = arrivals
        if lo is not None:
            batch = batch.filter(F.col("seq") >= lo)
        if hi is not None:
            batch = batch.filter(F.col("seq") < hi)
        merge_first(spark, path, batch, keys, date_of=date_of,
                    quarantine_path=quarantine_path)
    return read_if_exists(spark, path)


def _batch_store(spark: SparkSession, tables_dir: str, table: str, keys, cols,
                 date_of: str, name: str) -> DataFrame:
    arrivals = getattr(Tables(spark, tables_dir), table)
    base = run_dir(spark, name)
    stored = merge_in_batches(spark, arrivals, keys, f"{base}/stored", date_of,
                              f"{base}/quarantine")
    return stored.select(*cols)


def air_batch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored air table: first arrival per site and time, NULL keys to
    quarantine, partitioned by date."""
    return _batch_store(spark, tables_dir, "air_readings", stores.AIR_KEY, AIR_COLUMNS,
                        "measurement_datetime", "air_store")


def weather_batch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather table: first arrival per exact place and time."""
    return _batch_store(spark, tables_dir, "weather_readings", stores.WEATHER_KEY,
                        WEATHER_COLUMNS, "timestamp", "weather_store")


def traffic_batch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored traffic table: first arrival per time and exact place."""
    return _batch_store(spark, tables_dir, "traffic_readings", stores.TRAFFIC_KEY,
                        TRAFFIC_COLUMNS, "measurement_datetime", "traffic_store")


def invert_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror of each stored traffic row's flow level."""
    t = Inputs(spark, tables_dir).traffic
    return t.select("measurement_datetime", "latitude", "longitude", "traffic_flow",
                    C.mirror_level("traffic_flow").alias("mirrored_flow"))


def encode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal codes of the normalised flow and density levels."""
    t = Inputs(spark, tables_dir).traffic
    return t.select("measurement_datetime", "latitude", "longitude",
                    C.level_code("traffic_flow").alias("flow_code"),
                    C.level_code("traffic_density").alias("density_code"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features of each stored air reading's time, in UTC."""
    a = Inputs(spark, tables_dir).air
    cal = C.calendar_columns("measurement_datetime")
    return a.select("site_code", "measurement_datetime",
                    *[cal[k].alias(k) for k in ("hour", "day", "month", "epoch_seconds",
                                                "weekday", "day_of_week")])
