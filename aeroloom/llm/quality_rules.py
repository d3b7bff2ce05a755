"""Rules of text quality: plain counts first, then a calibrated classifier.

A document that is too short or repeats itself fails on the counts. The rest is
judged by logistic regression on the shares of hashed word and character
n-grams, trained on labelled rows, calibrated on rows kept out of the fit and
applied in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm import fitting, ngrams, spans
from aeroloom.llm.workers import share_library

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 8_000

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_LINE = np.ones(256, bool)
_LINE[ord("\n")] = False


def _repeated(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Flags of the keys that some other row of the same text has too."""
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the rules, for every text of a block.

    Words and lines are compared by 64-bit hashes.
    """
    n = len(bounds) - 1
    start, stop, text = spans.words(data, bounds, spans.NOT_SPACE)
    code_points = ((data & 0xC0) != 0x80) & spans.NOT_SPACE[data]
    out = {"n_words": np.bincount(text, minlength=n),
           "word_chars": spans.count_between(code_points, bounds),
           "n_symbols": spans.count_between(_SYMBOL[data], bounds),
           "n_dup_lines": np.zeros(n, np.int64), "n_repeat_words": np.zeros(n, np.int64)}
    if not len(start):
        return out
    hashes = spans.SpanHashes(data)
    first, last, of = spans.words(data, bounds, _LINE)
    full = np.searchsorted(start, last) > np.searchsorted(start, first)
    lines, of = hashes(first, last)[full], of[full]
    order = np.lexsort((lines, of))
    again = (lines[order][1:] == lines[order][:-1]) & (of[order][1:] == of[order][:-1])
    out["n_dup_lines"] = np.bincount(of[order][1:][again], minlength=n)
    if len(start) >= WINDOW:
        word = hashes(start, stop)
        window = np.zeros(len(start) - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            window = spans.mixed(window * np.uint64(3) + word[i:len(window) + i])
        whole = np.flatnonzero(text[:len(window)] == text[WINDOW - 1:])
        begins = whole[_repeated(window[whole], text[whole])]
        change = np.zeros(len(start) + 1, np.int64)
        change[begins] += 1
        change[begins + WINDOW] -= 1
        out["n_repeat_words"] = np.bincount(text[np.cumsum(change)[:-1] > 0], minlength=n)
    return out


def _shares(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of each character n-gram, and the same for words."""
    return [ngrams.char_ngrams(data, bounds), ngrams.word_ngrams(data, bounds)]


def _margin(weight: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum over both kinds of n-gram of the mean weight of a text's n-grams."""
    total = np.zeros(len(bounds) - 1)
    for text, bucket in _shares(data, bounds):
        n = np.bincount(text, minlength=len(total))
        total += np.bincount(text, weight[bucket], len(total)) / np.maximum(n, 1)
    return total


def fit(table: pa.Table, steps: int = 120, rate: float = 4.0, decay: float = 1e-6
        ) -> dict[str, np.ndarray]:
    """Weights per n-gram and calibration from rows of (text, label 0 or 1)."""
    good = table["label"].to_numpy() > 0
    rows, cols, values, done = [], [], [], 0
    for chunk in table["text"].chunks:
        for _, data, bounds in spans.blocks(chunk):
            for text, bucket in _shares(data, bounds):
                n = np.bincount(text, minlength=len(bounds) - 1)
                key, count = np.unique(text * ngrams.SIZE + bucket, return_counts=True)
                rows.append((key // ngrams.SIZE + done).astype(np.int32))
                cols.append((key % ngrams.SIZE).astype(np.int32))
                values.append((count / n[key // ngrams.SIZE]).astype(np.float32))
            done += len(bounds) - 1
    weight, bias = np.zeros(ngrams.SIZE), 0.0
    if not good.any() or good.all():
        return {"weight": weight.astype(np.float32),
                "calibration": fitting.calibration(np.zeros(len(good)), good)}
    row, col, value = map(np.concatenate, (rows, cols, values))
    aside = np.arange(len(good)) % 4 == 0
    if not (good[~aside].any() and (~good[~aside]).any()):
        aside[:] = False
    balance = np.where(good, 0.5 / good[~aside].mean(), 0.5 / (~good[~aside]).mean())
    balance = np.where(aside, 0.0, balance) / (~aside).sum()
    slopes = np.full(ngrams.SIZE, 1e-8)
    for _ in range(steps):  # gradient steps of a length of their own for each n-gram
        margin = np.bincount(row, value * weight[col], len(good)) + bias
        error = balance * (fitting.sigmoid(margin) - good)
        slope = np.bincount(col, value * error[row], ngrams.SIZE) + decay * weight
        slopes += slope * slope
        weight -= rate * slope / np.sqrt(slopes)
        bias -= error.sum()
    margin = np.bincount(row, value * weight[col], len(good))
    judged = aside if aside.any() else ~aside
    return {"weight": weight.astype(np.float32),
            "calibration": fitting.calibration(margin[judged], good[judged])}


def judge(spark: SparkSession, docs: DataFrame, model: dict[str, np.ndarray],
          threshold: float = 0.5) -> DataFrame:
    """Counts, ``base_failed``, ``score`` and ``kept`` for every row of ``docs``.

    The result has ``doc_id`` and the columns named here; other columns of
    ``docs`` are left out. A null text has no words and fails.
    """
    share_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        weight = shared.value["weight"].astype(np.float64)
        slope, shift = shared.value["calibration"]
        for batch in batches:
            counts = {name: np.zeros(batch.num_rows, np.int64) for name in _COUNTS}
            margin = np.zeros(batch.num_rows)
            for row, data, bounds in spans.blocks(batch.column("text")):
                here = slice(row, row + len(bounds) - 1)
                for name, found in text_counts(data, bounds).items():
                    counts[name][here] = found
                margin[here] = _margin(weight, data, bounds)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **counts,
                                   "score": fitting.sigmoid(slope * margin + shift)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, score double")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the keep-or-drop verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fitting.fit_once(fitting.labelled_sample(docs, labels, "quality", SAMPLE_ROWS), fit)
    return judge(spark, docs, model).select("doc_id", *_COUNTS, "base_failed", "kept", "score")
