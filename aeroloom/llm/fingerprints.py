"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit for each bit position of its shingles' hashes: 1 if more
than half of them have it set. Texts link if their fingerprints differ in few
bits, and linked texts form classes.

Equal fingerprints are merged before anything is compared. Each distinct one
keeps its Hamming distances to a list of reference fingerprints, the pivots. By
the triangle inequality two fingerprints differ by at least as much as their
distances to any pivot do, so most candidate pairs fall out by looking at these
tables alone, and only the rest is compared bit by bit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm.components import components
from aeroloom.llm.workers import share_library
from aeroloom.session import ensure_checkpoint_dir

#: Reference fingerprints: alternating runs of set bits, of eight run lengths.
#: Neighbours in this list differ in half of all bits.
PIVOTS = [sum(1 << bit for bit in range(64) if bit // run % 2) for run in (1, 2, 4, 8, 16, 32)] + [
    sum(1 << bit for bit in range(64) if (bit // 2 + bit // 8) % 2),
    sum(1 << bit for bit in range(64) if (bit + bit // 4 + bit // 16) % 2)]

#: Distinct fingerprints that may share a candidate key before their links are
#: found through common neighbours instead of pairs.
CROWD = 64


def _bits_of(text: str | None, shingle: int) -> int:
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(len(words) - shingle + 1, 1)
    stops = ends[min(shingle, len(words)) - 1:] - 1
    hashed = b"".join([xxhash.xxh64_digest(joined[i:j], 42)
                       for i, j in zip(starts[:n].tolist(), stops.tolist())])
    ones = np.zeros(64, np.int64)
    hashes = np.frombuffer(hashed, np.uint8).reshape(n, 8)
    for part in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(spark: SparkSession, text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of the word shingles of ``text``, as a signed long.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is hashed whole; one without words, or null, gives 0.
    """
    share_library(spark)

    @F.pandas_udf("long")
    def run(texts):
        return type(texts)([_bits_of(t, shingle) for t in texts], dtype="int64")

    return run(text.cast("string"))


def _near(max_bits: int, a: str, b: str) -> Column:
    """The pivot tables allow the pair, and its bits confirm it."""
    allowed = [F.abs(F.col(f"{a}.d{i}") - F.col(f"{b}.d{i}")) <= max_bits
               for i in range(len(PIVOTS))]
    return reduce(Column.__and__, allowed) & (
        F.bit_count(F.col(f"{a}.fp").bitwiseXOR(F.col(f"{b}.fp"))) <= max_bits)


def links(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) that connect all values of ``fp`` within ``max_bits`` of each other.

    ``prints`` has distinct values. The 64 bits are cut into ``max_bits + 2``
    blocks. Two near values agree in at least two blocks, so each value is filed
    under every two of its blocks, and pairs are sought under equal keys.

    Where more than ``crowd`` values share a key, pairs would grow with the
    square of their number. These values are filed once more under every value
    within half the allowed distance. Two values are near exactly if they meet
    there, and linking each to the smallest one it meets connects them all.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges[:-1], edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [signed(a | b) for a, b in combinations(masks, 2)]
    table = prints.select("fp", *[
        F.bit_count(F.col("fp").bitwiseXOR(F.lit(signed(p)))).cast("byte").alias(f"d{i}")
        for i, p in enumerate(PIVOTS)])
    filed = table.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(k)).alias("part"))
        for i, k in enumerate(keys)])).alias("key")).select("*", "key.*").drop("key")
    shared = filed.groupBy("table", "part").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(shared, ["table", "part"]).checkpoint()
    few = filed.where(F.col("n") <= crowd)
    pairs = (few.alias("x").join(few.alias("y"), ["table", "part"])
             .where((F.col("x.fp") < F.col("y.fp")) & _near(max_bits, "x", "y"))
             .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))
    many = filed.where(F.col("n") > crowd).select("fp").distinct()
    flips = [0, *(signed(1 << bit) for bit in range(64))] if max_bits else [0]
    met = many.select("fp", F.explode(F.array(*[
        F.col("fp").bitwiseXOR(F.lit(x)) for x in flips])).alias("at"))
    if max_bits == 1:  # a value and its neighbour, but not two neighbours of one value
        return pairs.union(met.join(many.select(F.col("fp").alias("at")), "at", "left_semi")
                           .select("fp", "at"))
    first = met.groupBy("at").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(met.join(first, "at").where("fp <> b").select("fp", "b").distinct())


def classes(docs: DataFrame, max_bits: int = 2) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` of its class, to rows with ``fp``.

    A row with a null ``doc_id`` takes part by its text; its class is named by
    the smallest id there is, or null.
    """
    prints = docs.groupBy("fp").agg(F.min("doc_id").alias("least"))
    found = components(links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    named = prints.join(found, "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return docs.join(named.select("fp", "component").join(least, "component")
                     .select("fp", "component_id"), "fp")


def keep_one(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2
             ) -> DataFrame:
    """The rows of ``docs`` without near copies of another: one of each class stays.

    That is the row with the smallest ``doc_id``; of rows that share this id, the
    one whose text hashes lowest. A class without any id keeps one row too. Only
    fingerprints are compared and shuffled; the texts are joined once, at the end.
    """
    ensure_checkpoint_dir(spark)
    named = docs.withColumn("_text", F.xxhash64("text"))
    prints = named.select("doc_id", "_text", fingerprint(spark, F.col("text"), shingle).alias("fp")
                          ).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_text"))
    by_print = prints.groupBy("fp").agg(first.alias("first"))
    found = components(links(by_print.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    stay = (by_print.join(found, "fp", "left").groupBy(F.coalesce("component", "fp"))
            .agg(F.min("first").alias("first")).select("first.doc_id", "first._text").alias("stay"))
    kept = named.alias("all").join(stay, F.expr(
        "all._text = stay._text AND all.doc_id <=> stay.doc_id"), "left_semi")
    return kept.drop("_text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    One row per row of ``documents``: ``doc_id``, ``fingerprint`` in 16
    hexadecimal digits and ``component_id``.
    """
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prints = docs.select("doc_id", fingerprint(spark, F.col("text")).alias("fp")).checkpoint()
    return classes(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
