"""Exact ranks and quantiles without a single-task window.

A window ``row_number()`` with no partition, or partitioned by a key that
holds a third of the rows, runs in one task. Here the rows are range
partitioned on (group, order) instead, sorted within each partition, and
numbered by their position in the partition. Per-partition counts (one row
per partition and group, a table bounded by partitions + groups) give each
partition's offset within its group, so the rank of a row is its offset plus
its position. Every step is spread over all tasks, whatever the skew of the
groups.

The numbered rows are checkpointed to the shared checkpoint folder before the
counts are taken: range bounds are sampled from the input, so two
evaluations of the same plan (or a recomputation after a lost executor) could
place rows differently, and counts and positions must come from one
numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroloom.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def ranks(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
          num_partitions: int | None = None, rank_col: str = "_rank") -> DataFrame:
    """Add the 0-based rank of each row within its ``by`` group in ``order``.

    ``order`` should be total (unique within a group) when the identity of
    the row at a rank matters; with ties, tied rows take consecutive ranks
    in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    sort_cols = [*[F.col(b) for b in by], *order_cols]
    numbered = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
                .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)))
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    counts = (numbered.groupBy("_pid", *by)
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_start")))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    ranked = numbered.join(offsets.select("_pid", *by, "_off", "_start"), ["_pid", *by])
    return (ranked.withColumn(rank_col, F.col("_off") + F.col("_pos") - F.col("_start"))
            .drop("_mid", "_pid", "_pos", "_off", "_start"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Quantiles with linear interpolation between order statistics at
    positions p * (n - 1) of the non-NULL values, per group.

    Returns one row per group with columns ``q0 .. q{k-1}``. Only the rows
    at the needed ranks are kept after ranking, so the result is small.
    """
    vals = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        targets.append(F.struct(F.lit(i).alias("i"), F.floor(pos).cast("long").alias("lo"),
                                F.ceil(pos).cast("long").alias("hi"),
                                (pos - F.floor(pos)).alias("frac")))
    tgt = counts.select(*by, F.explode(F.array(*targets)).alias("t")).select(
        *by, "t.i", "t.lo", "t.hi", "t.frac")
    needed = (tgt.select(*by, F.col("lo").alias("_rank"))
              .union(tgt.select(*by, F.col("hi").alias("_rank"))).distinct())
    ranked = ranks(vals, by, ["_v"])
    at = ranked.join(needed, [*by, "_rank"], "left_semi")
    lo = at.select(*by, F.col("_rank").alias("lo"), F.col("_v").alias("v_lo"))
    hi = at.select(*by, F.col("_rank").alias("hi"), F.col("_v").alias("v_hi"))
    q = (tgt.join(lo, [*by, "lo"]).join(hi, [*by, "hi"])
         .withColumn("q", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")))
    wide = q.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}")
                                for i in range(len(probs))])
    return wide


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Quantiles whose rank is within n / accuracy of the exact ones, from
    mergeable sketches combined map-side."""
    pa = F.percentile_approx(F.col(value), list(probs), accuracy)
    return (df.filter(F.col(value).isNotNull()).groupBy(*by).agg(pa.alias("_q"))
            .select(*by, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]))
