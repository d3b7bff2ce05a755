"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample. Every vector is filed under one leaf. A
query walks the tree best bin first: a priority queue holds the branches seen so
far, nearest centre first, and each leaf that leaves the queue is visited. How
many leaves a query visits is set by calibration: the neighbours of some queries
are found by comparing them with all vectors, and visits are widened until the
leaves visited hold the wanted share of them.

Nearness is the largest inner product. To a tree of distances that is the same
order once each vector has one more component that brings all to equal length.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroloom.llm.workers import share_library
from aeroloom.session import ensure_checkpoint_dir

#: Vectors that the tree is fitted on, at most.
SAMPLE_ROWS = 20_000

#: Branches per node, and levels of them.
BRANCHES, LEVELS = 12, 2

#: Queries that calibrate the number of leaf visits, at most.
CALIBRATION_ROWS = 200

#: Share of true neighbours that the visited leaves must hold for them.
RECALL = 0.97

#: Vectors of a leaf, and queries to it, that are compared in one task at once.
TILE_ROWS = 4096


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else \
        np.zeros((0, 0))


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """``x`` with the component that makes every row ``longest`` long."""
    rest = np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))
    return np.column_stack([x, rest])


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def grow(x: np.ndarray, branches: int = BRANCHES, levels: int = LEVELS, seed: int = 0) -> list:
    """A tree of (centres, children); a child is a tree or the number of a leaf."""
    rng, leaves = np.random.default_rng(seed), [0]

    def split(own: np.ndarray, level: int) -> tuple:
        k = min(branches, len(own))
        centres = own[rng.choice(len(own), k, replace=False)] if k else own
        for _ in range(12):
            nearest = _distances(own, centres).argmin(1)
            filled = np.bincount(nearest, minlength=k) > 0
            centres = np.stack([own[nearest == i].mean(0) for i in np.flatnonzero(filled)])
            k = len(centres)
        nearest, children = _distances(own, centres).argmin(1), []
        for i in range(k):
            part = own[nearest == i]
            if level > 1 and len(part) > branches:
                children.append(split(part, level - 1))
            else:
                children.append(leaves[0])
                leaves[0] += 1
        return centres, children

    return split(x, levels)


def leaf_of(tree: tuple, x: np.ndarray) -> np.ndarray:
    """The leaf that each row belongs to: the nearest centre at each level."""
    centres, children = tree
    nearest, out = _distances(x, centres).argmin(1), np.zeros(len(x), np.int64)
    for i, child in enumerate(children):
        own = nearest == i
        if own.any():
            out[own] = child if isinstance(child, int) else leaf_of(child, x[own])
    return out


def visits(tree: tuple, query: np.ndarray, limit: int | None) -> list[int]:
    """Leaves in the order in which a best-bin-first walk reaches them."""
    queue, order, pushed = [(0.0, 0, tree)], [], 0
    while queue and (limit is None or len(order) < limit):
        _, _, node = heapq.heappop(queue)
        if isinstance(node, int):
            order.append(node)
            continue
        centres, children = node
        for far, child in zip(((centres - query) ** 2).sum(1), children):
            pushed += 1
            heapq.heappush(queue, (far, pushed, child))
    return order


def _best(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, asked: np.ndarray, k: int
          ) -> pd.DataFrame:
    """The ``k`` rows of ``x`` nearest to each row of ``asked``, ties to the smaller id.

    One matrix product finds all rows that can be among them, allowing for its
    rounding. Their scores are then summed in the order of the components, so that
    a pair's score doesn't depend on the rows it is compared with.
    """
    found = [(query_ids[:0], ids[:0], np.zeros(0))]
    longest = np.sqrt((x * x).sum(1).max(initial=0))
    for part in range(0, len(asked), 256):
        block = asked[part:part + 256]
        slack = 1e-14 * (x.shape[1] + 1) * longest * np.sqrt((block * block).sum(1))
        for query, vector, row, off in zip(query_ids[part:], block, block @ x.T, slack):
            row[ids == query] = -np.inf
            at = np.flatnonzero(row > -np.inf)
            if len(at) > k:
                at = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k] - off)
            score = np.cumsum(x[at] * vector, axis=1)[:, -1]
            best = np.lexsort((ids[at], -score))[:k]
            found.append((np.repeat(query, len(best)), ids[at[best]], score[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


_PAIRS = "query_id long, vec_id long, score double"


def _top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrated(vectors: DataFrame, queries: pd.DataFrame, tree: tuple, longest: float, k: int,
                recall: float) -> int:
    """Leaf visits that reach ``recall`` for queries compared with all vectors."""
    asked = _matrix(queries["v"])
    names = queries["id"].to_numpy()

    def compare(batches):
        for batch in batches:
            ids, x = batch["id"].to_numpy(), _matrix(batch["v"])
            for part in range(0, len(ids), TILE_ROWS):
                own = slice(part, part + TILE_ROWS)
                best = _best(ids[own], x[own], names, asked, k)
                leaf = pd.Series(leaf_of(tree, _lifted(x[own], longest)), ids[own])
                yield best.assign(leaf=leaf[best["vec_id"]].to_numpy())

    truth = _top(vectors.select("id", "v").mapInPandas(compare, _PAIRS + ", leaf long"), k)
    truth = truth.select("query_id", "leaf").toPandas()
    reached = []
    for name, own in truth.groupby("query_id")["leaf"]:
        query = asked[np.flatnonzero(names == name)[0]]
        order = visits(tree, np.append(query, 0.0), None)
        place = {leaf: i + 1 for i, leaf in enumerate(order)}
        reached += [place[leaf] for leaf in own]
    return int(np.quantile(reached, recall, method="higher")) if reached else 1


def search(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20,
           sample_rows: int = SAMPLE_ROWS, recall: float = RECALL,
           tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` that ``is_query`` marks.

    ``vectors`` has ``id`` and ``v``. Null, zero and non-finite vectors, and rows
    without an id, take no part. An id that occurs more than once is several rows
    with one name, none of which is its own neighbour. Vectors that differ in length
    have no inner product and raise a ``ValueError``. The result has
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product.
    """
    share_library(spark)
    ensure_checkpoint_dir(spark)
    size = F.size("v")
    sound = (vectors.where(usable(F.col("v")) & F.col("id").isNotNull())
             .select("id", F.col("v").cast("array<double>").alias("v"),
                     F.coalesce(is_query, F.lit(False)).alias("asks")).checkpoint())
    common = sound.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sound.where(size != common["n"]).limit(1).count():
        raise ValueError("the vectors differ in length")
    longest = sound.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
                        ).first()[0]
    # Equal vectors tie, so only those with the smallest ids can be among the k nearest.
    alike = Window.partitionBy("v").orderBy("id")
    kept = (sound.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= k + 1)
            .select("id", "v").checkpoint())
    drawn = F.xxhash64("id")
    sample = kept.orderBy(drawn, "id").limit(sample_rows).toPandas()
    tree = grow(_lifted(_matrix(sample["v"]), longest))
    asked = (sound.where("asks").orderBy(drawn, "id").limit(CALIBRATION_ROWS)
             .select("id", "v").toPandas())
    wide = _calibrated(kept, asked, tree, longest, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("long")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(shared.value, _lifted(_matrix(v), longest)))

    @F.pandas_udf("array<long>")
    def walk(v: pd.Series) -> pd.Series:
        return pd.Series([visits(shared.value, np.append(np.asarray(x), 0.0), wide) for x in v])

    # Large leaves, and leaves that many queries visit, are cut into tiles.
    filed = kept.withColumn("leaf", leaf("v"))
    routed = (sound.where("asks").select("id", "v", F.explode(walk("v")).alias("leaf")))
    tiles = (filed.groupBy("leaf").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
             .join(routed.groupBy("leaf").agg(
                 F.ceil(F.count("*") / tile_rows).cast("int").alias("turns")), "leaf").checkpoint())

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        at = F.pmod(F.xxhash64("id", F.lit(own)), F.col(own)).cast("int")
        return (rows.join(F.broadcast(tiles), "leaf").withColumn(own, at)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("leaf", "parts", "turns", "id", "v"))

    def compare(stored: pa.Table, queries: pa.Table) -> pa.Table:
        x, q = (v.combine_chunks().flatten().to_numpy().reshape(len(v), -1) if len(v) else
                np.zeros((0, 1)) for v in (stored["v"], queries["q_v"]))
        if not len(x):
            q = q[:0]
        best = _best(stored["id"].to_numpy(), x, queries["q_id"].to_numpy(), q, k)
        return pa.Table.from_pandas(best, pa.schema([
            ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]),
            preserve_index=False)

    stored = spread(filed, "parts", "turns")
    queries = spread(routed, "turns", "parts").toDF("q_leaf", "q_part", "q_turn", "q_id", "q_v")
    pairs = (stored.groupBy("leaf", "parts", "turns")
             .cogroup(queries.groupBy("q_leaf", "q_part", "q_turn"))
             .applyInArrow(compare, _PAIRS))
    return _top(pairs, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of every twentieth one, by inner product."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(spark, rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("v")),
                  F.col("id") % 20 == 0, k)
