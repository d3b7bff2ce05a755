"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroloom.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a table of (a, b) pairs.

    A component is named by its smallest node. Large-star and small-star steps
    alternate: each hangs a node's neighbours on the smallest one it knows, until
    every component is a star. The number of edges never grows, no neighbour list
    is collected, and each round is written to the checkpoint folder, so a lost
    executor costs one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct().checkpoint())
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.u", "e.v").where("u <> v").distinct().checkpoint())
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
