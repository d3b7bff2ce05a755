"""Mixing, tokenising, licences, vector search and URL rules against plain versions.

All rows are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from aeroloom.llm import licences, mixing, pieces, url_filter, vector_search


def shared_out(sizes, weights=(3, 1, 2), budget=1.5, most=2):
    """Targets by giving out the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = {}
    while True:
        left = budget * sum(sizes.values()) - sum(full.values())
        rest = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = {s: most * sizes[s] for s in rest if part[s] > most * sizes[s]}
        if not over:
            return part | full
        full |= over


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    sources = ["a"] * 300 + ["b"] * 40 + ["Z"] * 60 + [None] * 80 + ["é"] * 20
    rows = [(i, s, "w " * rng.randint(0, 30)) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, text string")
    found = mixing.mix(docs, queue_parts=8).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = shared_out(sizes)
    assert {r.source: r.source_size for r in found} == sizes
    for r in found:
        assert r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 2
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    again = mixing.mix(docs.repartition(5), queue_parts=8)
    assert sorted((r.doc_id, r.copies) for r in again.collect()) == sorted(
        (r.doc_id, r.copies) for r in found)


def test_mix_of_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "")],
                                 "doc_id long, source string, text string")
    assert {(r.size, r.copies) for r in mixing.mix(docs).collect()} == {(0, 1)}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tokens_decode_to_the_same_text(spark):
    texts = [None, "", " ", "\n", "a  b\n\n\tc ", "▁ kept", "漢字 😀 naïve", "x" * 3000, "Hello world"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pieces.default_model()
    both = pieces.decode(spark, pieces.encode(spark, docs, model), model)
    assert {r.doc_id: r.decoded for r in both.collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_tokens_have_the_best_total_score():
    vocab = pieces.vocabulary(pieces.default_model())
    data, bounds = vocab["data"].tobytes(), vocab["bounds"]
    score = {data[bounds[i]:bounds[i + 1]]: s for i, s in zip(vocab["ids"], vocab["scores"])}
    by_id = dict(zip(vocab["ids"].tolist(), vocab["scores"]))
    texts = ["unbelievably long compounds", "ththe xq~zz é漢", "  two  spaces"]
    for text, ids in zip(texts, pieces.Encoder(vocab)(pa.array(texts)).to_pylist()):
        raw = (" " + text).encode()
        best = [0.0]
        for end in range(1, len(raw) + 1):
            best.append(max([best[-1] + pieces.BYTE_SCORE] + [
                best[i] + score[raw[i:end]] for i in range(max(0, end - 48), end)
                if raw[i:end] in score]))
        assert sum(by_id.get(i, pieces.BYTE_SCORE) for i in ids) == pytest.approx(best[-1])


def test_nearest_neighbours_match_all_comparisons(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] + [1.0] * 7),
           (1060, [float("inf")] + [1.0] * 7), (1080, [None] + [1.0] * 7)]
    vectors = spark.createDataFrame(rows + odd, "id long, v array<double>")
    found = {}
    for r in vector_search.search(spark, vectors, vectors.id % 20 == 0, k=5, sample_rows=400,
                                  tile_rows=50).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for query, near in found.items():
        product = x @ x[query]
        product[query] = -np.inf
        order = np.lexsort((np.arange(900), -np.round(product, 9)))[:5]
        assert [r for r, _, _ in sorted(near)] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(product[v]) for _, v, s in near)
        hits += len({v for _, v, _ in near} & set(order.tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert vector_search.search(spark, vectors.limit(0), vectors.id % 20 == 0).count() == 0


def test_licence_headers_over_several_lines(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.

import os
"""
    files = spark.createDataFrame(
        [("a/x.py", header.format(3)), ("a/y.py", header.format(2)),
         ("a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any\n"
                       "person obtaining a copy of this software and associated\n"
                       "documentation files"), ("a/z.py", "import os")], "path string, text string")
    found = {r.path: (r.licence, r.licence_from) for r in licences.scan(spark, files).collect()}
    assert found == {"a/x.py": ("GPL-3.0", "file"), "a/y.py": ("GPL-2.0", "file"),
                     "a/LICENSE": ("MIT", "file"), "a/z.py": ("MIT", "a")}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain"),
        ("a/b/COPYING.txt", "some words\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/y.txt", None), ("a/b/z.txt", "This work is licensed under the GNU General Public "
                                "License, version 3."), ("q/w.txt", ""), (None, "plain")],
        "path string, text string")
    found = {r.path: (r.licence, r.licence_from) for r in licences.scan(spark, files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "file"), "a/x.txt": ("MIT", "a"),
        "a/b/COPYING.txt": ("Apache-2.0", "file"), "a/b/c/y.txt": ("Apache-2.0", "a/b"),
        "a/b/z.txt": ("GPL-3.0", "file"), "q/w.txt": (None, None), None: (None, None)}


def test_longest_url_rule_decides(spark):
    urls = {"http://www.Example.org/es/1": ("example.org/es/", "block"),
            "https://example.org/en/2": ("org/", "allow"),
            "https://example.org/en/17?x=/es/": ("example.org/en/1", "block"),
            "http://notexample.org/es/": ("org/", "allow"), "http://a.com/de/": ("com/de/", "block"),
            "http://a.net/de/": (None, "allow"), "http://a.org": (None, "allow"),
            "no scheme": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    found = {r.url: (r.rule, r.verdict)
             for r in url_filter.judge(spark, pages, "url", url_filter.RULES).collect()}
    assert found == urls | {None: (None, "allow")}
