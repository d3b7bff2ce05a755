"""Mix documents of several sources to target weights by weighted fair queueing.

Each source is a queue whose documents stand in shuffled order. A document's
virtual finish time is the number of its source's words up to and including it,
divided by the source's target. All documents are then sorted by that time over
the whole table and taken until the budget is spent, so every source advances
at the pace of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroloom.session import ensure_checkpoint_dir

#: Weights given to the sources in their order, over and over.
WEIGHTS = (3, 1, 2)

#: Words of the mix for each word of the input.
BUDGET = 1.5

#: How often a document may be taken.
PASSES = 2

#: Parts that each source's queue is cut into, so that none is summed in one task.
QUEUE_PARTS = 4096


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
            passes: int = PASSES) -> DataFrame:
    """Add ``target`` to ``sizes``, one row per ``source`` with its ``source_size``.

    The budget is shared by weight. No source gets more than ``passes`` times its
    size; what it can't use goes to the others by weight, until none is above.
    In the order of size to weight, the sources that are full come first, so one
    running sum finds them all.
    """
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_code_point) - 1) % len(weights)
    weighed = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1),
        "_most": F.col("source_size") * float(passes)})
    fuller = Window.orderBy(F.col("_most") / F.col("_weight"), "source")
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    since = fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * budget
              - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / F.sum("_weight").over(since))
    # The first source that stays below its limit sets the level for all after it.
    found = weighed.withColumn("_level", F.when(level * F.col("_weight") < F.col("_most"), level))
    common = F.first("_level", ignorenulls=True).over(
        fuller.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return found.withColumn(
        "target", F.coalesce(F.least(common * F.col("_weight"), F.col("_most")), F.col("_most"))
    ).drop("_weight", "_most", "_level")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
        passes: int = PASSES, queue_parts: int = QUEUE_PARTS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``.

    ``copies`` says how often the mix takes the document, from 0 to ``passes``.
    Null is a source like any other. A document without words costs nothing and is
    taken once, when its turn comes. The shuffle is a hash of the row's id, source
    and text, so reruns agree, and rows that are equal in these are alike.
    Columns of ``docs`` with the names above are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = docs.withColumns({
        "size": n_words(F.col("text").cast("string")),
        "_draw": F.xxhash64("doc_id", "source", "text")})
    drawn = drawn.withColumn("_part", F.pmod("_draw", F.lit(queue_parts)))
    parts = drawn.groupBy("source", "_part").agg(F.sum("size").alias("_words")).checkpoint()
    shared = targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")),
                     weights, budget, passes)
    ahead = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    queues = (parts.withColumn("_ahead", F.coalesce(F.sum("_words").over(ahead), F.lit(0)))
              .alias("p").join(shared.alias("s"), F.expr("p.source <=> s.source"))
              .select(F.col("p.source").alias("_source"), F.col("p._part").alias("_queue"),
                      "_ahead", "source_size", "target"))
    inside = (Window.partitionBy("source", "_part").orderBy("_draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (drawn.drop("source_size", "target", "copies")
              .withColumn("_upto", F.sum("size").over(inside))
              .join(queues, F.expr("source <=> _source AND _part = _queue"))
              .withColumn("_upto", F.col("_upto") + F.col("_ahead")))

    def finish(turn: int) -> Column:
        done = F.col("_upto") + F.col("source_size") * turn
        return F.coalesce(F.try_divide(done.cast("double"), "target"), F.lit(0.0))

    last = _last_taken(queued.where("size > 0").select("size", F.explode(F.array(*[
        F.struct(finish(i).alias("finish"), F.lit(i).alias("turn"), F.col("_draw").alias("draw"))
        for i in range(passes)])).alias("at")), budget / passes)
    copies = F.lit(0)
    for i in range(passes):
        at = F.struct(finish(i), F.lit(i), F.col("_draw"))
        taken = (at <= F.struct(*[F.lit(x) for x in last])) if last else F.lit(False)
        if i == 0:
            taken = taken | (F.col("size") == 0)
        else:
            taken = taken & (F.col("size") > 0)
        copies = copies + taken.cast("int")
    return queued.withColumn("copies", copies).drop(
        "_draw", "_part", "_upto", "_source", "_queue", "_ahead")


def _last_taken(turns: DataFrame, share: float) -> tuple | None:
    """The place in the global order where ``share`` of all words has been taken.

    The turns are sorted over all partitions by range. A sum per partition shows
    in which one the budget ends, and only that one is summed row by row.
    """
    ordered = (turns.select("size", "at.*").repartitionByRange("finish", "turn", "draw")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    sums = ordered.groupBy("part").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("part"))
    budget = F.sum("words").over(Window.partitionBy()) * share
    ends = (sums.withColumns({"upto": upto, "budget": budget}).where("upto >= budget")
            .orderBy("part").select("part", F.expr("budget - (upto - words)").alias("left")).first())
    if ends is None:
        return None
    running = F.sum("size").over(Window.orderBy("finish", "turn", "draw")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (ordered.where(F.col("part") == ends["part"]).withColumn("running", running)
             .where(F.col("running") - F.col("size") < ends["left"])
             .orderBy(F.desc("running")).select("finish", "turn", "draw").first())
    return tuple(found)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes, repeats counted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).alias("taken"))
