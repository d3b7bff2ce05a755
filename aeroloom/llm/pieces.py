"""Encode texts to SentencePiece ids and back, by a batched Viterbi search.

A text is the sequence of vocabulary pieces with the largest total score. Pieces
never reach from one word into the next, so a batch is reduced to its distinct
words, and words of equal length advance together: at each position the hashes
of all substrings that end there are looked up in the sorted keys of the pieces,
and one vectorised maximum over them gives score and backpointer for every word.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm import spans
from aeroloom.llm.workers import share_library

#: Distinct words whose ids a worker remembers between batches.
KEPT_WORDS = 300_000

#: Substrings looked up at once.
LOOKUPS = 1 << 20

#: Score of a byte that stands for itself: worse than any sequence of pieces.
BYTE_SCORE = -60.0


def vocabulary(path: str) -> dict[str, np.ndarray]:
    """Pieces, scores and byte ids of a SentencePiece model file.

    Scores of a unigram model are log-probabilities and stay as they are. A
    byte-pair model only has the ranks of its merges; a piece of rank r gets
    ``-log(r + 100)``, as frequencies fall with the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, scores, own = [], [], np.zeros(256, np.int32)
    for i in range(model.vocab_size()):
        text = b""
        if model.is_byte(i):
            text = bytes([int(model.id_to_piece(i)[3:-1], 16)])
            own[text[0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " in text.lstrip(b" "):
                raise ValueError("the model has pieces that hold more than one word")
        texts.append(text)
        scores.append(model.get_score(i))
    if not own.any():
        raise ValueError("the model has no pieces for single bytes")
    scores = np.array(scores)
    plain = np.array([bool(t) and not model.is_byte(i) for i, t in enumerate(texts)])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.maximum(-scores, 0) + 100)
    bounds = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    keys = spans.SpanHashes(data)(bounds[:-1], bounds[1:])
    ids = np.flatnonzero(plain)
    ids = ids[np.argsort(keys[ids])]
    starts = np.zeros(1 << 20, bool)  # the first 20 bits that keys have
    starts[keys[ids] >> np.uint64(44)] = True
    joined = np.zeros(256, bool)  # bytes that occur in a piece beside other bytes
    for i in ids[np.diff(bounds)[ids] > 1]:
        joined[data[bounds[i]:bounds[i + 1]]] = True
    return {"keys": keys[ids], "ids": ids.astype(np.int32), "scores": scores[ids],
            "lengths": np.unique(np.diff(bounds)[ids]), "bytes": own, "joined": joined, "starts": starts,
            "data": data, "bounds": bounds}


def _best_pieces(words: np.ndarray, vocab: dict[str, np.ndarray]
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best pieces of equally long ``words``, end to end, and how many each has."""
    n, length = words.shape
    best = np.full((length + 1, n), -np.inf)
    best[0] = 0
    back = np.ones((length + 1, n), np.int32)
    piece = np.zeros((length + 1, n), np.int32)
    sizes = vocab["lengths"][vocab["lengths"] <= length]
    hashes = spans.SpanHashes(words.ravel())
    row = np.arange(n)[:, None] * length
    ahead = max(1, LOOKUPS // max(n * len(sizes), 1))
    for first in range(1, length + 1, ahead):
        ends = np.arange(first, min(first + ahead, length + 1))
        found = []
        for size in sizes:
            inside = ends[ends >= size]
            h = hashes((row + inside - size).ravel(), (row + inside).ravel())
            at, known = np.zeros(len(h), np.int64), vocab["starts"][h >> np.uint64(44)]
            likely = np.flatnonzero(known)
            place = np.searchsorted(vocab["keys"], h[likely])
            place[place == len(vocab["keys"])] = 0
            at[likely], known[likely] = place, vocab["keys"][place] == h[likely]
            found.append((size, len(ends) - len(inside), known.reshape(n, -1), at.reshape(n, -1)))
        for i, end in enumerate(ends):
            top = best[end - 1] + BYTE_SCORE
            piece[end] = vocab["bytes"][words[:, end - 1]]
            for size, skipped, known, at in found:
                if i < skipped:
                    continue
                here = at[:, i - skipped]
                total = np.where(known[:, i - skipped], best[end - size] + vocab["scores"][here],
                                 -np.inf)
                better = total > top
                top = np.where(better, total, top)
                back[end][better] = size
                piece[end][better] = vocab["ids"][here[better]]
            best[end] = top
    used = np.zeros((length, n), bool)
    end, rows = np.full(n, length), np.arange(n)
    while len(rows):
        used[end - 1, rows] = True
        end = end - back[end, rows]
        rows, end = rows[end > 0], end[end > 0]
    return piece[1:].T[used.T], used.sum(0)


def _expand(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``flat[start[i]:start[i] + size[i]]`` for all i, end to end."""
    stops = np.cumsum(size)
    return flat[np.arange(stops[-1] if len(stops) else 0) + np.repeat(start - stops + size, size)]


class Encoder:
    """Encodes Arrow batches and remembers words between them."""

    def __init__(self, vocab: dict[str, np.ndarray]):
        self.vocab = vocab
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.start = self.size = np.zeros(0, np.int64)

    def _learn(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray,
               keys: np.ndarray) -> None:
        flat, sizes, order = [self.flat], [self.size], np.argsort(stop - start, kind="stable")
        lengths = (stop - start)[order]
        for own in np.split(order, np.flatnonzero(np.diff(lengths)) + 1):
            words = data[start[own][:, None] + np.arange(stop[own[0]] - start[own[0]])]
            ids, size = _best_pieces(words, self.vocab)
            flat.append(ids)
            sizes.append(size)
        self.place.update(zip(keys[order].tolist(),
                              range(len(self.size), len(self.size) + len(order))))
        self.flat, self.size = np.concatenate(flat), np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size

    def block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, end to end, and how many each text has."""
        n = len(bounds) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(n, np.int64)
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 0x20)  # every text begins with a space
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        alone = ~self.vocab["joined"][data]
        begins = (data == 0x20) | alone
        begins[1:] &= (data[:-1] != 0x20) | alone[1:]
        begins[1:] |= alone[:-1]
        begins[bounds[:-1][filled]] = True
        start = np.flatnonzero(begins)
        stop = np.append(start[1:], len(data))
        h = spans.SpanHashes(data)(start, stop)
        keys, first, which = np.unique(h, return_index=True, return_inverse=True)
        if len(self.place) > KEPT_WORDS:
            self._forget()
        at = np.array([self.place.get(k, -1) for k in keys.tolist()])
        if (new := at < 0).any():
            self._learn(data, start[first[new]], stop[first[new]], keys[new])
            at[new] = [self.place[k] for k in keys[new].tolist()]
        words = at[which]
        text = np.searchsorted(bounds, start, "right") - 1
        size = np.bincount(text, self.size[words], n).astype(np.int64)
        return _expand(self.flat, self.start[words], self.size[words]), size

    def __call__(self, texts: pa.Array) -> pa.Array:
        found = [self.block(data, bounds) for _, data, bounds in spans.blocks(texts)]
        sizes = np.concatenate([[0], *(size for _, size in found)])
        ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(ids))


def _decoded(tokens: pa.ListArray, vocab: dict[str, np.ndarray]) -> pa.Array:
    out = []
    size = np.diff(vocab["bounds"])
    for ids in tokens:
        if not ids.is_valid:
            out.append(None)
            continue
        ids = ids.values.drop_null().to_numpy(zero_copy_only=False)
        ids = ids[(ids >= 0) & (ids < len(size))]
        text = _expand(vocab["data"], vocab["bounds"][ids], size[ids]).tobytes()
        out.append(text.removeprefix(b" ").decode("utf-8", "replace"))
    return pa.array(out, pa.string())


@lru_cache(maxsize=1)
def _encoder(shared) -> Encoder:
    return Encoder(shared.value)


def encode(spark: SparkSession, docs: DataFrame, model: str) -> DataFrame:
    """Add ``tokens``, the ids of the best pieces of ``text``, to ``docs``.

    ``model`` is the path of a SentencePiece file with byte pieces, read on the
    driver. A null or empty text has no ids. Characters that no piece covers are
    spelled in bytes, so every text can be decoded exactly. A column of ``docs``
    named ``tokens`` is replaced.
    """
    share_library(spark)
    shared = spark.sparkContext.broadcast(vocabulary(model))

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _encoder(shared)(texts)

    return docs.withColumn("tokens", run(F.col("text").cast("string")))


def decode(spark: SparkSession, docs: DataFrame, model: str, to: str = "decoded") -> DataFrame:
    """Add the text that ``tokens`` stand for to ``docs``, as column ``to``.

    Control ids and ids outside the vocabulary stand for nothing. Null stays null.
    """
    share_library(spark)
    shared = spark.sparkContext.broadcast(vocabulary(model))

    @F.arrow_udf("string")
    def run(tokens: pa.Array) -> pa.Array:
        return _decoded(tokens, shared.value)

    return docs.withColumn(to, run("tokens"))


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = model or default_model()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    both = decode(spark, encode(spark, docs, model), model)
    return both.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))
