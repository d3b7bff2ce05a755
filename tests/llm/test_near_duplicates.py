"""Fingerprint classes, line dedup and components against brute force.

All texts here are made up for the tests.
"""

import random
import re

import pytest
import xxhash

from aeroloom.llm import fingerprints
from aeroloom.llm.components import components

WORDS = "alder birch cedar elder hazel larch maple olive poplar rowan spruce willow".split()


def brute_classes(values, max_bits):
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {v: root(v) for v in values}


def brute_print(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [2, 64])
@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_all_near_values(spark, max_bits, crowd):
    rng = random.Random(5)
    centres = [rng.getrandbits(63) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3)))
                     for c in centres for _ in range(25)})
    edges = fingerprints.links(spark.createDataFrame([(v,) for v in values], "fp long"),
                               max_bits, crowd)
    got = {v: v for v in values} | {r.node: r.component for r in components(edges).collect()}
    assert got == brute_classes(values, max_bits)


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "One", "one TWO", "É é É é", "a b c d e", "x " * 5000,
             "the same text twice here", "The same text twice here"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.fp & (1 << 64) - 1 for r in rows.select(
        "doc_id", fingerprints.fingerprint(spark, rows.text).alias("fp")).collect()}
    assert found == {i: brute_print(t) for i, t in enumerate(texts)}


def test_one_row_of_each_class_stays(spark):
    rows = spark.createDataFrame(
        [(3, "b c d e"), (1, "b c d e"), (None, "b c d e"), (2, ""), (5, None), (2, "q r s t u"),
         (None, "z y x w")], "doc_id long, text string")
    kept = fingerprints.keep_one(spark, rows).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "z y x w"), (1, "b c d e"), (2, ""), (2, "q r s t u")]
    assert fingerprints.keep_one(spark, rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(101)} | {200: 200, 201: 200}
