"""The stored wide history, brought up to date as readings and sites arrive.

A stored history is a folder of three tables. ``rows`` holds the history, with a
folder per date and update. ``versions`` says what each update changed on which
date; readers take each date from the last update that it names. ``marks`` holds
the last arrival of each landed table that an update has seen. Nothing is ever
overwritten: rows of an update that was cut short are in no version, so nobody
reads them, and the next update does its work again.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.plans.inputs import Inputs
from aeroloom.schemas import HISTORY_COLUMNS
from aeroloom.session import ensure_checkpoint_dir, run_dir
from aeroloom.sources.store_tables import read_if_exists

#: The time column of each table of readings.
READINGS = {"air_readings": "measurement_datetime", "weather_readings": "timestamp",
            "traffic_readings": "measurement_datetime"}
SOURCES = ["monitor_sites", *READINGS]

KEY = ["site_code", "latitude", "longitude", "datetime"]
SITE = ["site_code", "site_name", "site_type", "latitude", "longitude"]

#: The mark of a table of which nothing has been seen.
NOTHING = -(1 << 63)


def arrived(spark: SparkSession, tables_dir: str, marks: dict[str, int],
            dates: DataFrame | None = None) -> Inputs:
    """The inputs as they were when each table had arrived up to its mark.

    With ``dates``, only readings of these dates.
    """
    raw = Inputs(spark, tables_dir).raw
    tables = {t: getattr(raw, t).where(F.col("seq") <= marks[t]) for t in SOURCES}
    if dates is not None:
        for t, time in READINGS.items():
            tables[t] = tables[t].join(dates, F.to_date(time) == dates["date"], "left_semi")
    return Inputs(spark, tables_dir, SimpleNamespace(**tables))


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history at ``path`` with its ``date``, or None before the first update."""
    rows, versions = (read_if_exists(spark, f"{path}/{t}") for t in ("rows", "versions"))
    if rows is None or versions is None:
        return None
    last = versions.groupBy(F.col("history_date").alias("date")).agg(
        F.max_by("run", "number").alias("run"))
    return rows.join(last, ["date", "run"]).drop("run")


def _seen(spark: SparkSession, path: str) -> dict[str, int]:
    """The mark of each landed table, one row for each of the four."""
    marks = read_if_exists(spark, f"{path}/marks")
    found = {} if marks is None else dict(marks.groupBy("source").agg(F.max("seq")).collect())
    return dict.fromkeys(SOURCES, NOTHING) | found


#: Ranges of ``seq`` that are counted at once.
RANGES = 4096


def _seq_at(seq: DataFrame, n: int) -> int | None:
    """The ``n``-th smallest ``seq``, counted from 1; None if there is none.

    Counts in ranges of values are narrowed down to one value, so no row is sorted.
    """
    low, high = seq.agg(F.min("seq"), F.max("seq")).first()
    if low is None or n < 1:
        return None
    while low < high:
        width = (high - low) // RANGES + 1
        place = F.expr(f"(CAST(seq AS DECIMAL(20, 0)) - {low}) DIV {width}")
        counts = seq.where(F.col("seq").between(low, high)).groupBy(place.alias("at")).count()
        for at, count in sorted(counts.collect()):
            if n <= count:
                break
            n -= count
        low, high = low + at * width, min(high, low + (at + 1) * width - 1)
    return low


def last_arrivals(spark: SparkSession, tables_dir: str, share: float = 1.0) -> dict[str, int]:
    """The last ``seq`` of the earliest ``share`` of each table's arrivals, rounded down."""
    raw, marks = Inputs(spark, tables_dir).raw, {}
    for t in SOURCES:
        seq = getattr(raw, t).select("seq").where("seq IS NOT NULL")
        last = (_seq_at(seq, int(seq.count() * share)) if share < 1
                else seq.agg(F.max("seq")).first()[0])
        marks[t] = NOTHING if last is None else last
    return marks


def _digest(rows: DataFrame) -> Column:
    """A digest of all that a history row says besides its key. Adding 0.0 maps -0.0 to 0.0."""
    rest = [(c, kind) for c, kind in rows.dtypes if c in HISTORY_COLUMNS and c not in KEY]
    return F.unhex(F.sha2(F.to_json(F.struct(*[
        (F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).alias(c)
        for c, kind in rest])), 256))


def _differences(after: DataFrame, before: DataFrame) -> DataFrame:
    """Rows added, removed and changed by date. Only keys and digests are shuffled."""
    a, b = (x.select(*KEY, _digest(x).alias("rest")).alias(name)
            for x, name in ((after, "a"), (before, "b")))
    both = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in KEY], "full")
    added, removed = F.col("b.rest").isNull(), F.col("a.rest").isNull()
    changed = F.col("a.rest") != F.col("b.rest")
    return (both.groupBy(F.to_date(F.coalesce("a.datetime", "b.datetime")).alias("history_date"))
            .agg(F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
                 F.count_if(changed).alias("changed"))
            .where("added + removed + changed > 0"))


def update_history(spark: SparkSession, tables_dir: str, path: str,
                   marks: dict[str, int] | None = None) -> DataFrame:
    """Bring the stored history at ``path`` up to ``marks``; rows added, removed and changed by date.

    New readings can change the rows of their own dates only, so just these are
    joined again. A site that is new, renamed, moved or pruned can change all its
    dates; only then is the whole history joined. Dates without a difference are
    neither written nor reported.
    """
    ensure_checkpoint_dir(spark)
    seen, marks = _seen(spark, path), marks or last_arrivals(spark, tables_dir)
    now = arrived(spark, tables_dir, marks)
    dates = reduce(DataFrame.union, [
        getattr(now.raw, t).where(F.col("seq") > seen[t]).select(F.to_date(time).alias("date"))
        for t, time in READINGS.items()]).dropna().distinct().checkpoint()
    old, new = (x.sites.select(*SITE) for x in (arrived(spark, tables_dir, seen), now))
    sites = (old.subtract(new).union(new.subtract(old)).select("site_code").distinct()
             .checkpoint())

    def in_reach(rows: DataFrame, reached: bool = True) -> DataFrame:
        """Rows that the new arrivals can have changed, or all others."""
        marked = (rows.join(dates.withColumn("_date", F.lit(True)), "date", "left")
                  .join(sites.withColumn("_site", F.lit(True)), "site_code", "left"))
        hit = F.coalesce("_date", "_site", F.lit(False))
        return marked.where(hit if reached else ~hit).select("date", *HISTORY_COLUMNS)

    whole = now if not sites.isEmpty() else arrived(spark, tables_dir, marks, dates)
    after = in_reach(whole.history.withColumn("date", F.to_date("datetime")))
    stored, run = read_history(spark, path), f"update-{uuid4().hex}"

    def write(rows: DataFrame) -> None:
        (rows.withColumn("run", F.lit(run)).hint("rebalance", "date")
         .write.mode("append").partitionBy("date", "run").parquet(f"{path}/rows"))

    if stored is None:
        # All rows are new, so there is nothing to compare them with.
        write(after)
        rows = read_if_exists(spark, f"{path}/rows")
        none = F.lit(0).cast("long")
        report = (after.limit(0) if rows is None else rows.where(F.col("run") == run)).groupBy(
            F.col("date").alias("history_date")).agg(
                F.count("*").alias("added"), none.alias("removed"), none.alias("changed"))
    else:
        kept = f"{run_dir(spark, 'history_update')}/after"
        after.write.parquet(kept)
        after = spark.read.schema(after.schema).parquet(kept)
        report = _differences(after, in_reach(stored)).checkpoint()
        # One row per date at most.
        differ = F.broadcast(report.select(F.col("history_date").alias("date")))
        write(after.unionByName(in_reach(stored, False)).join(differ, "date", "left_semi"))
    versions = read_if_exists(spark, f"{path}/versions")
    number = 1 if versions is None else (versions.agg(F.max("number")).first()[0] or 0) + 1
    (report.withColumns({"run": F.lit(run), "number": F.lit(number).cast("long")})
     .write.mode("append").parquet(f"{path}/versions"))
    (spark.createDataFrame(list(marks.items()), "source string, seq long")
     .write.mode("append").parquet(f"{path}/marks"))
    return report


def history_incremental_update(spark: SparkSession, tables_dir: str, stored: str | None = None,
                               share: float = 0.75) -> DataFrame:
    """What the latest arrivals change in the stored history, by date.

    ``stored`` is the path of a stored history. Without it, one is built first
    from the earliest ``share`` of each table's arrivals.
    """
    if stored is None:
        ensure_checkpoint_dir(spark)
        stored = f"{run_dir(spark, 'history')}/history"
        update_history(spark, tables_dir, stored, last_arrivals(spark, tables_dir, share))
    return update_history(spark, tables_dir, stored)
