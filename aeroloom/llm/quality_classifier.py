"""Text quality from naive Bayes features and a support vector machine.

Each n-gram that a text holds counts once, scaled by how much likelier it is in
good texts than in bad ones (its log-count ratio). A linear hinge-loss model is
then fitted to these scaled indicators by dual coordinate descent, and its
margins are turned into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm import fitting, ngrams, spans
from aeroloom.llm.workers import share_library

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 10_000

#: Every this many sampled rows, one is left out of the fit and calibrates it.
CALIBRATION_FOLD = 4


def _indicators(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each n-gram that occurs in a text, once per text."""
    found_text, found_bucket = [], []
    held = np.zeros((64, ngrams.SIZE), bool)
    for first in range(0, len(bounds) - 1, len(held)):
        part = bounds[first:first + len(held) + 1]
        own, part = data[part[0]:part[-1]], part - part[0]
        held[:] = False
        for text, bucket in (ngrams.char_ngrams(own, part), ngrams.word_ngrams(own, part)):
            held[text, bucket] = True
        text, bucket = np.nonzero(held)
        found_text.append(text + first)
        found_bucket.append(bucket.astype(np.int32))
    return np.concatenate(found_text), np.concatenate(found_bucket)


def _rows(texts: pa.ChunkedArray) -> list[np.ndarray]:
    rows = []
    for chunk in texts.chunks:
        for _, data, bounds in spans.blocks(chunk):
            text, bucket = _indicators(data, bounds)
            rows += np.split(bucket, np.searchsorted(text, np.arange(1, len(bounds) - 1)))
    return rows


def _dual_descent(rows: list[np.ndarray], ratio: np.ndarray, sign: np.ndarray,
                  cost: np.ndarray, passes: int) -> np.ndarray:
    """Weights of the linear hinge-loss model, with the bias last."""
    weight, dual = np.zeros(len(ratio) + 1), np.zeros(len(rows))
    scaled = [np.append(ratio[r], 1.0) for r in rows]
    rows = [np.append(r, len(ratio)) for r in rows]
    norm = np.array([x @ x for x in scaled])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weight[rows[i]] @ scaled[i]) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), cost[i])
            if new != dual[i]:
                weight[rows[i]] += (new - dual[i]) * sign[i] * scaled[i]
                dual[i] = new
    return weight


def fit(table: pa.Table, passes: int = 8, cost: float = 0.01) -> dict[str, np.ndarray]:
    """Weights per n-gram, bias and calibration from rows of (text, label 0 or 1)."""
    good = table["label"].to_numpy() > 0
    rows = _rows(table["text"])
    if good.all() or not good.any():
        return {"weight": np.zeros(ngrams.SIZE, np.float32), "bias": np.zeros(1),
                "calibration": fitting.calibration(np.zeros(len(good)), good)}
    aside = np.arange(len(rows)) % CALIBRATION_FOLD == 0
    if not (good[~aside].any() and (~good[~aside]).any()):
        aside[:] = False

    def share(of: np.ndarray) -> np.ndarray:
        counts = np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(of)]),
                             minlength=ngrams.SIZE) + 1.0
        return counts / counts.sum()

    ratio = np.log(share(good & ~aside) / share(~good & ~aside))
    used = np.flatnonzero(~aside)
    ups = good[used].mean()
    weight = _dual_descent([rows[i] for i in used], ratio, np.where(good[used], 1.0, -1.0),
                           cost * np.where(good[used], 0.5 / ups, 0.5 / (1 - ups)), passes)
    total = weight[:-1] * ratio
    margin = np.array([total[r].sum() for r in rows]) + weight[-1]
    judged = aside if aside.any() else ~aside
    return {"weight": total.astype(np.float32), "bias": weight[-1:],
            "calibration": fitting.calibration(margin[judged], good[judged])}


def score(spark: SparkSession, docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``score``, the probability that the text is good, to ``docs``.

    A null or empty text holds no n-gram and gets the score of the bias alone. A
    column of ``docs`` named ``score`` is replaced.
    """
    share_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts):
        known = shared.value
        weight, (slope, shift) = known["weight"].astype(np.float64), known["calibration"]
        margin = np.full(len(texts), float(known["bias"][0]))
        for row, data, bounds in spans.blocks(pa.array(texts, pa.large_string(), from_pandas=True)):
            text, bucket = _indicators(data, bounds)
            margin[row:row + len(bounds) - 1] += np.bincount(text, weight[bucket],
                                                             len(bounds) - 1)
        return type(texts)(fitting.sigmoid(slope * margin + shift))

    return docs.withColumn("score", judge(F.col("text").cast("string")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of all documents whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Fit on labelled documents outside the held-out fifth."""
    return fitting.fit_once(
        fitting.labelled_sample(docs, labels.where(~held_out()), "quality", rows), fit)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and verdict of every document, with the rows kept for testing marked.

    One row per row of ``documents``: ``doc_id``, ``held_out``, ``score`` from 0
    to 1 and ``predicted``, which is 1 from ``threshold`` on.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (score(spark, docs, model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
