"""Pack tokenised documents into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full pieces, whose first one may be
shorter. Pieces are then placed in rounds, longest first. A round takes all pieces
of one length: each looks for the smallest gap that still holds it, the pieces that
want the same gap are told apart by their rank, and the gaps shrink before the next
round. That is best-fit decreasing.

Pieces of one length are alike, and so are sequences with the same gap, so a round
works on runs of them: as many numbers as there are lengths, whatever the number of
documents. The pieces themselves are sorted by length over the cluster, and each
finds its place among the runs by its rank.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.operators.ranks import ranks
from aeroloom.session import run_dir
from aeroloom.workers import share_library

#: Tokens of a sequence, and the id that ends each document.
CAPACITY, END_ID = 1024, 2

#: Bits for the rank in a number that holds a length and a rank.
_RANK_BITS = 48

#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, all others for the letters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to their token ids, for a ``tokenizers`` file.

    Plain byte-level pair encodings run in ``tiktoken``, which gives the same ids
    several times faster; all others in ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    merged = [model["vocab"].get("".join(pair), -1) for pair in pairs]
    plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel"
             and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not spec.get("normalizer") and not model.get("dropout")
             and not model.get("ignore_merges")
             and all(a < b for a, b in zip(merged, merged[1:])))
    if not plain:
        from tokenizers import Tokenizer
        own = Tokenizer.from_file(path)
        return lambda texts: [x.ids for x in own.encode_batch(texts, add_special_tokens=False)]
    import tiktoken
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    letters = _byte_letters()
    order = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items()
             if piece not in special}
    coder = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL, mergeable_ranks=order,
                              special_tokens=special)
    return lambda texts: [coder.encode(text, allowed_special="all") for text in texts]


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                     end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, tokens, ids_crc32) of every document, cut where it must be.

    ``tokens`` are the ids of the whole text and ``end_id``. A null text is an empty
    one, which leaves ``end_id`` alone. ``start`` counts the document's ids before the
    piece; ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    """
    share_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [text or "" for text in some.column("text").to_pylist()]
                row, piece, start, parts = [], [], [], []
                for i, ids in enumerate(encode(texts)):
                    ids = np.array([*ids, end_id], "<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                    row += [i] * len(cuts)
                    piece += range(len(cuts))
                    start += cuts
                    parts += np.split(ids, cuts[1:])
                if parts:
                    ends = np.cumsum([0, *map(len, parts)])
                    yield pa.record_batch({
                        "doc_id": some.column("doc_id").take(pa.array(row)),
                        "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                        "tokens": pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()),
                            pa.array(np.concatenate(parts).astype(np.int32))),
                        "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, tokens array<int>, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs (key, sequence, per sequence, offset).

    ``counts`` has the number of pieces of each length. A run begins with the piece
    whose length and rank ``key`` holds. It fills neighbouring sequences from
    ``sequence`` on, each with so many pieces from ``offset`` on, and ends where the
    next run begins.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        for gap in range(length, capacity + 1):
            each = gap // length
            if gap == capacity and rank < total:
                new = -(-(total - rank) // each)
                gaps[gap].append((opened, new))
                opened += new
            while gaps[gap] and rank < total:
                first, size = gaps[gap].pop()
                runs.append((length << _RANK_BITS | rank, first, each, capacity - gap))
                taken = min(total - rank, size * each)
                full, rest = divmod(taken, each)
                rank += taken
                if full:
                    gaps[gap - each * length].append((first, full))
                if rest:
                    gaps[gap - rest * length].append((first + full, 1))
                if full + (rest > 0) < size:
                    gaps[gap].append((first + full + (rest > 0), size - full - (rest > 0)))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in the fewest sequences.

    Their ``length`` must lie between 1 and ``capacity``. ``order`` names columns that
    rank pieces of equal length. Sequences are filled from offset 0 without gaps.
    Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    share_library(spark)
    # At most one row per length.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = best_fit(counts, capacity)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        key = length << _RANK_BITS | rank
        first, sequence, each, offset = runs[np.searchsorted(runs[:, 0], key, "right") - 1].T
        nth = key - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
            ["sequence_id", "offset"])

    ranked = ranks(pieces, ["length"], order, rank_col="_nth").withColumn(
        "_place", place("length", "_nth"))
    return ranked.withColumns({c: F.col(f"_place.{c}") for c in ("sequence_id", "offset")}
                              ).drop("_place", "_nth")


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None
                       ) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens.

    ``tokenizer`` defaults to the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = run_dir(spark, "packing")
    tokenised_pieces(docs, tokenizer).select(
        "doc_id", "piece", "start", F.size("tokens").cast("long").alias("length"), "ids_crc32"
    ).write.mode("append").parquet(path)
    return pack(spark.read.parquet(path), ["doc_id", "start"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
