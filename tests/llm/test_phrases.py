"""Typical phrases against a count of all phrases in plain Python.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from aeroloom.llm import phrases
from aeroloom.workers import share_library


def plain_phrases(docs, min_count, top=2000):
    count, total = {}, Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own = count.setdefault(lang or "und", Counter())
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items()
                   if len(q) > len(p) and p in (q[:len(p)], q[1:])):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count,top", [(2, 2000), (3, 20), (10, 2000)])
def test_phrases_equal_those_of_a_full_count(spark, min_count, top):
    rng = random.Random(min_count)
    words = ["the", "The", "of", "é", "New", "York", "city", "x1", "\U0001f600", "a-b", "rare"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " "]
    docs = [(rng.choice(["en", "fr", None]), "".join(
        rng.choice(["new york city", rng.choice(words), rng.choice(words)]) + rng.choice(ends)
        for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    docs += [("en", None), ("de", ""), ("en", "again " * 4000), ("en", docs[0][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, first int")
    # Several tasks, so that stripes of one prefix must be merged.
    df = df.repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(df, min_count, top=top).collect())
    want = plain_phrases(docs, min_count, top)
    assert len(want) > 10 and got == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0


def test_slots_that_are_full_by_chance_change_nothing(spark):
    rng = random.Random(1)
    docs = [("en", " ".join(rng.choice(["a", "b", f"rare{rng.randrange(200)}"]) for _ in range(40)))
            for _ in range(60)]
    texts = spark.createDataFrame(docs, "lang string, text string")
    share_library(spark)
    full = phrases.full_slots(texts, 5)
    noise = np.random.default_rng(1).integers(0, 256, len(full), np.uint8)
    want, got = (sorted(phrases.merged(phrases.stripes(texts, bits), 5).collect(), key=str)
                 for bits in (full, full | noise))
    assert len(want) > 5 and got == want
