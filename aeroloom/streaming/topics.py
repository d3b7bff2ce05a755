"""Topics as Structured Streaming sources and replay-safe stores as sinks.

A topic is a folder (or file) of message rows (seq, topic, sent_at, value),
read with the file stream source; a Kafka topic maps to the same contract
with the offset as ``seq``. A fact stream keeps the earliest arrival of each key
in its state and hands on only keys that are new or got an earlier row, so a
micro-batch appends to the stored table without reading it. The state lives in
RocksDB, on the executors' disks and in the checkpoint. Reading the table picks
the earliest row per key, so a micro-batch that is re-run after a failure, or a
source that is replayed from the start, changes nothing. No watermark is used:
backfill legitimately delivers rows a year late.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroloom.operators import stores
from aeroloom.operators.stores import first_arrival, null_key_reason
from aeroloom.schemas import MESSAGE_SCHEMA, SITE_COLUMNS
from aeroloom.sources import messages
from aeroloom.sources.store_tables import (append_rows, merge_first, read_first,
                                            read_if_exists)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def source_glob(spark: SparkSession, path: str) -> str:
    """The file stream source needs a folder or a glob; a single file is
    turned into a glob that matches only itself."""
    if any(ch in path for ch in "*?[") or _is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_topic(spark: SparkSession, source: str, topic: str | None = None,
               files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the messages under ``source``, optionally of
    one topic. Progress is kept by the query's checkpoint."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.parquet(source_glob(spark, source))
    return df.filter(F.col("topic") == topic) if topic else df


def run_available(stream: DataFrame, checkpoint: str,
                  batch: Callable[[DataFrame, int], None], mode: str = "append"
                  ) -> StreamingQuery:
    """Process everything available now through ``batch`` and stop."""
    q = (stream.writeStream.foreachBatch(batch).outputMode(mode)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def quarantine_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Insert-if-absent the batch's rejects, keyed by (topic, seq, position).

    Only the batch's range of ``seq`` is looked up in the stored rejects, and a
    batch without rejects doesn't touch them.
    """
    rej = messages.rejects(batch).withColumn("unit", F.coalesce("position", F.lit(-1))).persist()
    low, high = rej.agg(F.min("seq"), F.max("seq")).first()
    if low is not None:
        existing = read_if_exists(spark, path)
        new = rej
        if existing is not None:
            own = existing.where(F.col("seq").between(low, high)).select("topic", "seq", "unit")
            new = rej.join(own, ["topic", "seq", "unit"], "left_anti")
        new.write.mode("append").parquet(path)
    rej.unpersist()


#: Keeps the state of streams on disk instead of in the executors' memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_firsts(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of a stream of ``rows``, those that are the earliest arrival of their key so far.

    Run it in update mode. The state remembers in which micro-batch each earliest row
    came; a key that the current one only repeats is dropped.
    """
    known = rows.where(null_key_reason(keys).isNull()).withColumn("_batch", F.current_timestamp())
    return (first_arrival(known, keys, [*order, "_batch"])
            .where(F.col("_batch") == F.current_timestamp()).drop("_batch"))


class FactStore:
    """A first-write-wins store fed by one topic."""

    def __init__(self, spark: SparkSession, base: str, decode, keys, order, date_of,
                 drop=()):
        self.spark, self.base = spark, base
        self.decode, self.keys, self.order = decode, list(keys), list(order)
        self.date_of, self.drop = date_of, list(drop)

    @property
    def table(self) -> str:
        return f"{self.base}/stored"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        batch = batch.persist()
        quarantine_batch(self.spark, batch, self.quarantine)
        rows = self.decode(batch)
        merge_first(self.spark, self.table, rows, self.keys, self.order,
                    date_of=self.date_of, drop=self.drop)
        batch.unpersist()

    def run(self, source: str, checkpoint: str, topic: str,
            files_per_trigger: int | None = None) -> DataFrame | None:
        """Bring all waiting messages of ``topic`` into the store and return it."""
        self.ingest(source, checkpoint, topic, files_per_trigger)
        stream = read_topic(self.spark, source, topic, files_per_trigger)
        run_available(stream, f"{checkpoint}/rejects", lambda batch, _: quarantine_batch(
            self.spark, batch, self.quarantine))
        return self.stored()

    def ingest(self, source: str, checkpoint: str, topic: str,
               files_per_trigger: int | None = None) -> None:
        """Append the first arrivals of all waiting messages to the stored table."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        rows = self.decode(read_topic(self.spark, source, topic, files_per_trigger))
        run_available(new_firsts(rows, self.keys, self.order), checkpoint, self.append, "update")

    def append(self, firsts: DataFrame, batch_id: int | None = None) -> None:
        append_rows(firsts.drop(*self.drop), self.table, self.date_of)

    def stored(self) -> DataFrame | None:
        return read_first(self.spark, self.table, self.keys)


def air_store(spark: SparkSession, base: str) -> FactStore:
    return FactStore(spark, base, messages.decode_air, stores.AIR_KEY, ["seq", "position"],
                     "measurement_datetime", drop=["position"])


def weather_store(spark: SparkSession, base: str) -> FactStore:
    return FactStore(spark, base, messages.decode_weather, stores.WEATHER_KEY, ["seq"],
                     "timestamp")


def traffic_store(spark: SparkSession, base: str) -> FactStore:
    return FactStore(spark, base, messages.decode_traffic, stores.TRAFFIC_KEY, ["seq"],
                     "measurement_datetime")


class SiteStore:
    """Last-write-wins site table: accepted site messages go to a change log
    (insert-if-absent on seq, so replays add nothing) and the pruned site
    table is rebuilt from the log after each micro-batch, as a new version
    folder; readers take the newest version, and no version is ever
    rewritten."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    @property
    def log(self) -> str:
        return f"{self.base}/change_log"

    @property
    def versions(self) -> str:
        return f"{self.base}/site_versions"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        batch = batch.persist()
        quarantine_batch(self.spark, batch, self.quarantine)
        rows = messages.decode_site(batch).filter(F.col("site_code").isNotNull())
        merge_first(self.spark, self.log, rows, ["seq"])
        self.rebuild()
        batch.unpersist()

    def rebuild(self) -> None:
        log = read_if_exists(self.spark, self.log)
        if log is None:
            return
        table = stores.prune_colocated(stores.current_sites(log)).select(*SITE_COLUMNS)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        table.write.mode("errorifexists").parquet(f"{self.versions}/{version}")

    def run(self, source: str, checkpoint: str, files_per_trigger: int | None = None):
        stream = read_topic(self.spark, source, messages.SITE_TOPIC, files_per_trigger)
        run_available(stream, checkpoint, self.merge)
        return self.stored()

    def latest_version(self) -> str | None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.versions)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
        return f"{self.versions}/{names[-1]}" if names else None

    def stored(self) -> DataFrame | None:
        latest = self.latest_version()
        return None if latest is None else read_if_exists(self.spark, latest)


def copy_topic(spark: SparkSession, source: str, sink: str, checkpoint: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Deliver every message of a topic source into a Parquet sink exactly
    once: the file sink commits each micro-batch in its own log, and the
    checkpoint resumes from the last committed offset."""
    stream = read_topic(spark, source, None, files_per_trigger).select("seq", "topic", "value")
    q = (stream.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink)
