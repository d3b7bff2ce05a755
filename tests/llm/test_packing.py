"""Packing against a plain best-fit loop and the ids that were put in.

All texts here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aeroloom.llm import packing

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def check_places(rows, capacity):
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in held.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


@pytest.mark.parametrize("seed", range(4))
def test_as_few_sequences_as_best_fit(spark, seed):
    rng = random.Random(seed)
    # A third of all pieces share one length.
    lengths = [rng.choice([7, rng.randint(1, 64), rng.randint(1, 20)]) for _ in range(400)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack(pieces, ["doc_id"], 64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    assert check_places(rows, 64) == plain_best_fit(lengths, 64)


def test_pieces_hold_the_ids_of_their_documents(spark):
    texts = [None, "", "a", "Straße <|endoftext|> 12ab\r\n\t x", "word " * 3000, "x" * 9000, "a", "a"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, tokens string")
    rows = packing.tokenised_pieces(docs, BYTES, 100).collect()
    own = Tokenizer.from_file(BYTES)
    want = sorted((i // 2, [*own.encode(t or "", add_special_tokens=False).ids, 2])
                  for i, t in enumerate(texts))
    got, ids = [], None
    for r in rows:
        if r.piece == 0:
            ids = []
            got.append((r.doc_id, ids))
        assert r.start == len(ids) and (r.piece == 0 or len(r.tokens) == 100)
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        ids.extend(r.tokens)
    assert sorted(got) == want


def test_both_libraries_give_the_same_ids():
    own, fast = Tokenizer.from_file(BYTES), packing.encoder(BYTES)
    rng = random.Random(3)
    letters = [chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD800), 10, 32, 0x1F600]))
               for _ in range(30_000)]
    texts = ["".join(rng.choices(letters, k=60)) for _ in range(1500)]
    assert fast(texts) == [x.ids for x in own.encode_batch(texts, add_special_tokens=False)]


def test_all_documents_of_a_folder(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert packing.document_sequences(spark, f"{tmp_path}/none").count() == 0
    texts = [(i, "some words " * (i * 37 % 900), 1) for i in range(60)] + [(3, None, 1)]
    spark.createDataFrame(texts, "doc_id long, text string, length int").write.parquet(
        f"{tmp_path}/some/documents.parquet")
    rows = packing.document_sequences(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in rows} == set(range(60))
    assert check_places(rows, 1024) <= 1.1 * sum(r.length for r in rows) / 1024 + 1
