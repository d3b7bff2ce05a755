"""Words that belong together, from stripes of what follows each prefix.

A stripe belongs to a prefix of one or two words and counts the words that come
next; the entry for no word counts the prefix itself. Tasks make stripes of large
parts of the corpus, and stripes of one prefix are merged entry by entry. The merged
table then holds everything that a score needs: the totals of words and pairs, their
extensions, and the commonest extension of each pair.

Most phrases are rare, so a first pass over the texts counts words and phrases in a
table of fixed size, several to a slot. A phrase can't be frequent unless its slot and
those of its parts are full, and only such phrases get into stripes. In corpora of
far more words than slots the table rules out little; the results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroloom.llm import spans
from aeroloom.session import run_dir
from aeroloom.workers import share_library

#: Occurrences that a phrase needs.
MIN_COUNT = 10

#: Per cent of a phrase's occurrences that a longer phrase must reach to replace it.
REPLACED_AT = 50

#: Phrases returned per language, and what scores are multiplied by.
TOP, SCALE = 2000, 1_000_000

#: Bytes of text whose phrases a task counts together.
PART_BYTES = 10 << 20

#: Bits of a slot number, and how many of them number the slots of one row.
SLOT_BITS, ROW_BITS = 28, 16

#: Bytes that end a piece of text, which no phrase crosses.
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True

_INSIDE = ~_BREAKS
_INSIDE[[0x20, 0x09]] = False

_PAIR = np.uint64(0x9E3779B97F4A7C15)

#: One language's words in a part of the corpus: their hashes, whether the next word
#: belongs to the same piece, and a function that gives the words at some places.
Words = tuple[str, np.ndarray, np.ndarray, Callable[[np.ndarray], pa.Array]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of each language in texts of about ``PART_BYTES`` together."""
    held, size, codes = [], 0, {}
    for batch in batches:
        langs = np.array([codes.setdefault(lang, len(codes))
                          for lang in batch.column("lang").to_pylist()], np.int32)
        for row, data, bounds in spans.blocks(batch.column("text")):
            start, stop, text = spans.words(data, bounds, _INSIDE)
            if not len(start):
                continue
            data = spans.LOWER[data]
            broken = np.concatenate([[0], np.cumsum(_BREAKS[data])])
            joined = np.zeros(len(start), bool)
            joined[:-1] = (text[1:] == text[:-1]) & (broken[start[1:]] == broken[stop[:-1]])
            held.append((langs[row + text], spans.SpanHashes(data)(start, stop), joined,
                         start + size, stop + size, data))
            size += len(data)
            if size >= PART_BYTES:
                yield from _by_language(held, list(codes))
                held, size = [], 0
    if held:
        yield from _by_language(held, list(codes))


def _by_language(held: list[tuple], names: list[str]) -> Iterator[Words]:
    langs, word, joined, start, stop, data = (np.concatenate(x) for x in zip(*held))
    held.clear()
    # No word has the hash that stands for none.
    word = np.maximum(word, np.uint64(1))

    def letters(at: np.ndarray) -> pa.Array:
        size = stop[at] - start[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        picked = data[np.arange(ends[-1]) + np.repeat(start[at] - ends[:-1], size)]
        return pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(picked)).cast(pa.string())

    for lang in np.unique(langs):
        own = np.flatnonzero(langs == lang)
        # Words of a text lie side by side, so neighbours stay neighbours.
        yield names[lang], word[own], joined[own], lambda at, own=own: letters(own[at])


def _slots(lang: str, word: np.ndarray) -> list[np.ndarray]:
    """The slots of the one, two and three words that begin at each word."""
    seed = np.array([int.from_bytes(lang.encode()[:8], "little")], np.uint64)
    one = spans.mixed(word + seed * _PAIR)
    two = spans.mixed(one * _PAIR + np.roll(word, -1))
    three = spans.mixed(two * _PAIR + np.roll(word, -2))
    return [(x >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for x in (one, two, three)]


def full_slots(texts: DataFrame, min_count: int = MIN_COUNT) -> np.ndarray:
    """A bit for each slot: whether its phrases occur ``min_count`` times in all.

    The counts are added up over the cluster; only the bits reach the driver, which
    are 32 MB for any corpus.
    """
    width = 1 << ROW_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, word, joined, _ in _parts(batches):
            one, two, three = _slots(lang, word)
            both = joined & np.append(joined[1:], False)
            slot, n = np.unique(np.concatenate([one, two[joined], three[both]]), return_counts=True)
            row, first = np.unique(slot >> ROW_BITS, return_index=True)
            ends = [*first[1:], len(slot)]
            place, n = (slot & (width - 1)).astype("<u2"), np.minimum(n, min_count).astype(np.uint8)
            yield pa.record_batch({
                "row": pa.array(row.astype(np.int32)),
                "places": pa.array([place[i:j].tobytes() for i, j in zip(first, ends)], pa.binary()),
                "counts": pa.array([n[i:j].tobytes() for i, j in zip(first, ends)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(width, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.record_batch({"row": pa.array([last], pa.int32()), "bits": pa.array(
                [np.packbits(total >= min_count).tobytes()], pa.binary())})

        for batch in batches:
            for row, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if row != last and last is not None:
                    yield bits()
                    total[:] = 0
                last = row
                total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, np.uint8)
        if last is not None:
            yield bits()

    found = (texts.mapInArrow(count, "row int, places binary, counts binary")
             .repartition("row").sortWithinPartitions("row")
             .mapInArrow(add, "row int, bits binary").collect())
    out = np.zeros((1 << (SLOT_BITS - ROW_BITS), width // 8), np.uint8)
    for row, own in found:
        out[row] = np.frombuffer(own, np.uint8)
    return out.ravel()


def stripes(texts: DataFrame, full: np.ndarray) -> DataFrame:
    """(lang, first, second, word, next, n): stripes of parts of the corpus.

    Words are named by 64-bit hashes, with 0 for none. ``second`` is 0 in the stripes
    of single words, which also have the ``word`` itself. The row without a ``first``
    counts all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value

        def is_full(slot: np.ndarray) -> np.ndarray:
            return (bits[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)

        for lang, word, joined, letters in _parts(batches):
            one, two, three = _slots(lang, word)
            # A pair may have a full slot although one of its words hasn't.
            known = is_full(one)
            pair = joined & is_full(two) & known & np.append(known[1:], False)
            names, at, number = np.unique(word[known], return_index=True, return_inverse=True)
            yield _rows(lang, [0], [0], None, [0, 1], [0], [len(word)])
            if not len(names):
                continue
            ids = np.zeros(len(word) + 2, np.int64)
            ids[:-2][known] = number + 1
            names = np.concatenate([[0], names]).astype(np.uint64)
            triple = pair & np.append(pair[1:], False) & is_full(three)
            here = np.arange(len(word))
            zero = np.zeros(len(word), np.int64)
            for kept, second, after in ((known, zero, zero), (pair, zero, ids[here + 1]),
                                        (triple, ids[here + 1], ids[here + 2])):
                yield from _counted(lang, names, ids[:-2][kept], second[kept], after[kept],
                                    letters(np.flatnonzero(known)[at]) if kept is known else None)

    return texts.mapInArrow(run, "lang string, first long, second long, word string, "
                                 "next array<long>, n array<long>")


def _counted(lang: str, names: np.ndarray, first: np.ndarray, second: np.ndarray,
             after: np.ndarray, letters: pa.Array | None) -> Iterator[pa.RecordBatch]:
    """The stripes of some phrases, given by the numbers of their words."""
    if not len(first):
        return
    # Three numbers below 2**21 share one sortable number; a part has fewer words than that
    # in nearly all texts, and others are sorted by columns.
    if len(names) < 1 << 21:
        key, n = np.unique(first << 42 | second << 21 | after, return_counts=True)
        first, second, after = key >> 42, key >> 21 & 0x1FFFFF, key & 0x1FFFFF
    else:
        (first, second, after), n = np.unique(np.stack([first, second, after]), axis=1,
                                              return_counts=True)
    own = np.flatnonzero(np.diff(first, prepend=-1) | np.diff(second, prepend=-1))
    word = None if letters is None else letters.take(pa.array(first[own] - 1))
    yield _rows(lang, names[first[own]], names[second[own]], word, np.append(own, len(n)),
                names[after], n)


def _rows(lang, first, second, word, ends, after, n) -> pa.RecordBatch:
    whole = lambda x: pa.array(np.asarray(x, np.uint64).view(np.int64))
    ends = pa.array(np.asarray(ends), pa.int32())
    return pa.record_batch({
        "lang": pa.array([lang] * len(first), pa.string()), "first": whole(first),
        "second": whole(second), "word": pa.nulls(len(first), pa.string()) if word is None else word,
        "next": pa.ListArray.from_arrays(ends, whole(after)),
        "n": pa.ListArray.from_arrays(ends, pa.array(np.asarray(n, np.int64)))})


def merged(parts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, first, second, word, next, n): all entries that reach ``min_count``."""
    return (parts.repartition("lang", "first", "second")
            .select("lang", "first", "second", "word", F.explode(F.arrays_zip("next", "n")).alias("e"))
            .groupBy("lang", "first", "second", "word", F.col("e.next").alias("next"))
            .agg(F.sum("e.n").alias("n")).where((F.col("n") >= min_count) | (F.col("first") == 0)))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, replaced_at: int = REPLACED_AT,
                 top: int = TOP) -> DataFrame:
    """The phrases of two or three words that are most typical of each language.

    Texts are compared without the case of A-Z and cut into pieces at punctuation and
    line ends. A phrase occurs ``a`` times, its first part ``l`` and its rest ``r`` times;
    it is cut where ``score``, ``a * a / (l * r)`` in millionths, is lowest (then after
    fewer words). A phrase is left out if one longer phrase around it has
    ``replaced_at`` per cent of its occurrences. ``n`` counts all words of the
    language. A null language is ``und``, a null text is empty, and rows that occur
    again count again. Ties in score and ``a`` go to the smaller phrase.
    """
    spark = docs.sparkSession
    share_library(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    path = run_dir(spark, "phrases")
    merged(stripes(texts, full_slots(texts, min_count)), min_count).write.mode("append").parquet(path)
    found = spark.read.parquet(path)
    totals = found.where("first = 0").select("lang", F.col("n").alias("n_words"))
    words = found.where("first <> 0 AND second = 0 AND next = 0").select("lang", "first", "word", "n")
    pairs = found.where("second = 0 AND next <> 0").select("lang", "first", F.col("next").alias(
        "second"), "n")
    triples = found.where("second <> 0").select("lang", "first", "second", F.col("next").alias(
        "third"), "n")

    def named(rows: DataFrame, place: str) -> DataFrame:
        own = words.select("lang", F.col("first").alias(place), F.col("word").alias(f"{place}_word"),
                           F.col("n").alias(f"{place}_n"))
        return rows.join(own, ["lang", place])

    longer = triples.select("lang", F.explode(F.array(
        F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias(
            "second")))).alias("p"), "n").groupBy("lang", "p.first", "p.second").agg(
        F.max("n").alias("longest"))
    two = named(named(pairs, "first"), "second").join(longer, ["lang", "first", "second"], "left")
    two = two.where(F.coalesce(100 * F.col("longest") < replaced_at * F.col("n"), F.lit(True))).select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
        F.array(F.struct(F.col("first_n").alias("l"), F.col("second_n").alias("r"))).alias("cuts"))
    ends = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"),
                        F.col("n").alias("end_n"))
    three = (named(named(named(triples, "first"), "second"), "third")
             .join(pairs.withColumnRenamed("n", "begin_n"), ["lang", "first", "second"])
             .join(ends, ["lang", "second", "third"])
             .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word"), "n", F.array(
                 F.struct(F.col("first_n").alias("l"), F.col("end_n").alias("r")),
                 F.struct(F.col("begin_n").alias("l"), F.col("third_n").alias("r")))))
    # Products of counts outgrow 64 bits, and whole division of decimals is exact.
    score = lambda c: F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * F.col("a").cast(
        "decimal(14,0)") * F.col("a").cast("decimal(14,0)"), c["l"].cast("decimal(19,0)") * c[
            "r"].cast("decimal(19,0)"))
    best = F.array_min(F.transform("cuts", lambda c, k: F.struct(
        score(c).alias("score"), k.alias("k"), c["l"].alias("l"), c["r"].alias("r"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (two.union(three).withColumn("best", best)
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("n_words").alias("n"), "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most typical phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
