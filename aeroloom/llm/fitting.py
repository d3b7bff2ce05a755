"""Fit a small model once, on a bounded sample of labelled documents."""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroloom.llm.workers import share_library


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents.

    The rows are those whose hashed ids are smallest, so reruns take the same
    ones. Rows without an id or a label are left out; an id that is labelled
    more than once counts once, with its largest label. The chosen ids are at
    most ``rows``, which bounds what is broadcast to the scan of the texts.
    """
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
              .dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_once(sample: DataFrame, fit: Callable[[pa.Table], dict[str, np.ndarray]]
             ) -> dict[str, np.ndarray]:
    """Run ``fit`` on the whole sample in one task and return its arrays.

    The sample must be bounded. It is put in the order of its ids first, so that
    the result doesn't depend on how the rows were spread.
    """
    def task(batches):
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            packed = io.BytesIO()
            np.savez(packed, **fit(table.sort_by([("doc_id", "ascending"),
                                                  ("text", "ascending")])))
            yield pa.record_batch({"model": pa.array([packed.getvalue()], pa.binary())})

    share_library(sample.sparkSession)
    one = sample.select("doc_id", "text", "label").repartition(1)
    found = one.mapInArrow(task, "model binary").first()
    if found is None:
        return fit(pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()),
                             "label": pa.array([], pa.int32())}))
    with np.load(io.BytesIO(found["model"])) as arrays:
        return {name: arrays[name] for name in arrays.files}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


def calibration(margin: np.ndarray, positive: np.ndarray, steps: int = 60) -> np.ndarray:
    """Slope and intercept that turn margins into probabilities of ``positive``.

    Platt's method: logistic regression on the margin by Newton steps, with
    targets drawn in from 0 and 1 so that separable classes keep finite slopes.
    With one class only, the probability is that class's smoothed share.
    """
    up, down = positive.sum(), (~positive).sum()
    if not up or not down:
        return np.array([0.0, np.log((up + 1) / (down + 1))])
    target = np.where(positive, (up + 1) / (up + 2), 1 / (down + 2))
    scale = margin.std() or 1.0
    x = np.stack([margin / scale, np.ones(len(margin))], 1)
    fitted = np.array([0.0, np.log((up + 1) / (down + 1))])
    for _ in range(steps):
        p = sigmoid(x @ fitted)
        slope = x.T @ (p - target) + 1e-6 * fitted
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fitted = fitted - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
    return np.array([fitted[0] / scale, fitted[1]])
