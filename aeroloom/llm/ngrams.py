"""Hashed word and character n-grams of texts, as the quality classifiers use them."""

from __future__ import annotations

import numpy as np

from aeroloom.llm import spans

#: Number of hash buckets that all n-grams share, besides those of word runs.
BUCKETS = 1 << 16

#: A word that repeats the one before it makes no new n-gram of words but a
#: longer run; a run's length up to this many is a feature of its own.
LONGEST_RUN = 8

SIZE = BUCKETS + LONGEST_RUN + 1


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(48)).astype(np.int32)


def char_ngrams(data: np.ndarray, bounds: np.ndarray, n: int = 3
                ) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every run of ``n`` bytes within a text."""
    if len(data) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    packed = np.zeros(len(data) - n + 1, np.uint32)
    for i in range(n):
        packed |= data[i:len(data) - n + 1 + i].astype(np.uint32) << np.uint32(8 * i)
    bucket = ((packed * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:len(bucket)] == text[n - 1:]
    return text[:len(bucket)][whole], bucket[whole]


def word_ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word, pair of words and run of equal words."""
    start, stop, text = spans.words(data, bounds, spans.NOT_SPACE)
    if not len(start):
        return text, np.zeros(0, np.int32)
    h = spans.SpanHashes(data)(start, stop)
    joined = text[1:] == text[:-1]
    same = np.concatenate([[False], (h[1:] == h[:-1]) & joined])
    at = np.arange(len(h))
    run = at - np.maximum.accumulate(np.where(same, 0, at))
    pairs = spans.mixed(h[:-1] * np.uint64(3) + h[1:])[joined & ~same[1:]]
    return (np.concatenate([text, text[1:][joined & ~same[1:]], text]),
            np.concatenate([_bucket(h), _bucket(pairs),
                            (BUCKETS + np.minimum(run, LONGEST_RUN)).astype(np.int32)]))
