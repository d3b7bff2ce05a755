"""Toxicity as an ordered severity, by cumulative-link regression.

One weight per text feature serves all severity thresholds: the chance that a
text is at least as severe as grade k is ``sigmoid(features . weights - cut[k])``
with cuts in ascending order. The expected severity is the sum of these chances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm import fitting, spans
from aeroloom.llm.workers import share_library

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 12_000

#: Word stems of these lengths in bytes are features, besides whole words.
STEMS = (4, 5, 6)

#: Features that the model keeps: those that tell most about the label.
FEATURES = 4096

#: A feature must occur in this many sampled texts.
MIN_TEXTS = 4


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each lower-cased word and word stem, with repeats."""
    start, stop, text = spans.words(data, bounds, spans.LETTERS)
    hashes = spans.SpanHashes(spans.LOWER[data])
    found = [(text, hashes(start, stop))]
    for i, n in enumerate(STEMS):
        long = stop - start > n
        found.append((text[long], hashes(start[long], start[long] + n) + np.uint64(i + 1)))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def _known(keys: np.ndarray, data: np.ndarray, bounds: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Text number and position in the sorted ``keys`` of each one that a text holds, once."""
    text, h = _features(data, bounds)
    if not len(keys) or not len(h):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(keys, h)
    at[at == len(keys)] = 0
    hit = keys[at] == h
    pair = np.unique(text[hit] * len(keys) + at[hit])
    return pair // len(keys), pair % len(keys)


def _blocks(texts: pa.ChunkedArray):
    done = 0
    for chunk in texts.chunks:
        for row, data, bounds in spans.blocks(chunk):
            yield done + row, data, bounds
        done += len(chunk)


def severity_grades(toxic: np.ndarray, text: np.ndarray, marker: np.ndarray,
                    n_words: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from labels that only say whether a text is toxic.

    ``text`` lists, for each marker of toxic texts that occurs, the text that
    holds it. A toxic text is severe if markers make up at least the median
    share of its words.
    """
    share = np.bincount(text, marker.astype(float), len(toxic)) / np.maximum(n_words, 1)
    grade = toxic.astype(np.int64)
    if toxic.any():
        grade[toxic & (share >= np.median(share[toxic]))] = 2
    return grade


def fit_ordinal(row: np.ndarray, col: np.ndarray, grade: np.ndarray, n_features: int,
                steps: int = 200, rate: float = 0.1, decay: float = 1e-4
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending cuts of the cumulative-link model.

    ``row`` and ``col`` say which feature occurs in which text. The cuts are a
    first cut plus positive gaps, so that they stay in order.
    """
    levels = max(int(grade.max(initial=0)), 1)
    reached = grade[:, None] >= np.arange(1, levels + 1)
    size = np.array([n_features, 1, levels - 1])
    at = np.zeros(size.sum())
    at[n_features] = 2.0
    mean, square = np.zeros(len(at)), np.zeros(len(at))
    each = 1 / max(len(grade), 1)
    for step in range(1, steps + 1):
        weight, cut, gap = np.split(at, np.cumsum(size)[:-1])
        cuts = np.concatenate([cut, cut + np.cumsum(np.exp(gap))])
        margin = np.bincount(row, weight[col], len(grade))
        error = (fitting.sigmoid(margin[:, None] - cuts) - reached) * each
        by_cut = -error.sum(0)
        slope = np.concatenate([
            np.bincount(col, error.sum(1)[row], n_features) + decay * weight,
            [by_cut.sum()], np.exp(gap) * np.cumsum(by_cut[1:][::-1])[::-1]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weight, cut, gap = np.split(at, np.cumsum(size)[:-1])
    return weight, np.concatenate([cut, cut + np.cumsum(np.exp(gap))])


def fit(table: pa.Table) -> dict[str, np.ndarray]:
    """Feature hashes, weights and cuts from rows of (text, label).

    Labels above 1 are taken as severity grades. If there are none, the toxic
    rows are graded by ``severity_grades``.
    """
    label = table["label"].to_numpy().astype(np.int64)
    toxic = label > 0
    if not toxic.any() or toxic.all():
        share = np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
        return {"keys": np.zeros(0, np.uint64), "weight": np.zeros(0), "cuts": np.array([-share])}
    held, of, n_words = [], [], np.zeros(len(label), np.int64)
    for row, data, bounds in _blocks(table["text"]):
        text, h = _features(data, bounds)
        n_words[row:row + len(bounds) - 1] = np.bincount(text, minlength=len(bounds) - 1)
        order = np.lexsort((h, text))
        text, h = text[order], h[order]
        new = np.concatenate([[True], (h[1:] != h[:-1]) | (text[1:] != text[:-1])])[:len(h)]
        held.append(h[new])
        of.append((text[new] + row).astype(np.int32))
    held, of = np.concatenate(held), np.concatenate(of)
    keys, at, n = np.unique(held, return_inverse=True, return_counts=True)
    bad = np.bincount(at, toxic[of], len(keys))
    # Chi-square of each feature's presence against the label.
    expected = n * toxic.mean()
    tells = (bad - expected) ** 2 / (expected * (1 - n / (len(label) + 1)))
    tells[n < MIN_TEXTS] = 0
    best = np.sort(np.argsort(-tells, kind="stable")[:FEATURES])
    best = best[tells[best] > 0]
    place = np.full(len(keys), -1)
    place[best] = np.arange(len(best))
    used = place[at] >= 0
    row, col = of[used], place[at[used]]
    grade = label
    if label.max() == 1:
        odds = (bad[best] + 0.5) / (n[best] - bad[best] + 0.5) / (toxic.sum() / (~toxic).sum())
        grade = severity_grades(toxic, row, odds[col] > 8, n_words)
    weight, cuts = fit_ordinal(row, col, grade, len(best))
    return {"keys": keys[best], "weight": weight, "cuts": cuts}


def score(spark: SparkSession, docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``severity``, the expected grade, and ``p_toxic``, the chance of any, to ``docs``.

    A null or empty text has no features and gets what the cuts alone give.
    Columns of ``docs`` with these names are replaced.
    """
    share_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity double, p_toxic double>")
    def judge(texts):
        import pandas as pd

        known = shared.value
        margin = np.zeros(len(texts))
        for row, data, bounds in spans.blocks(pa.array(texts, pa.large_string(), from_pandas=True)):
            text, col = _known(known["keys"], data, bounds)
            margin[row:row + len(bounds) - 1] = np.bincount(text, known["weight"][col],
                                                            len(bounds) - 1)
        chance = fitting.sigmoid(margin[:, None] - known["cuts"])
        return pd.DataFrame({"severity": chance.sum(1), "p_toxic": chance[:, 0]})

    judged = docs.withColumn("_judged", judge(F.col("text").cast("string")))
    return judged.withColumns({"severity": F.col("_judged.severity"),
                               "p_toxic": F.col("_judged.p_toxic")}).drop("_judged")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Expected severity of every document, and whether it is toxic at all.

    One row per row of ``documents``: ``doc_id``, ``severity`` from 0 to 2,
    ``p_toxic`` and ``toxic``, which is true from ``threshold`` on.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fitting.fit_once(fitting.labelled_sample(docs, labels, "toxic", SAMPLE_ROWS), fit)
    return (score(spark, docs, model)
            .select("doc_id", "severity", "p_toxic",
                    (F.col("p_toxic") >= threshold).alias("toxic")))
