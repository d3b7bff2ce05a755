"""Text classifiers on held-out rows. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from aeroloom.llm import fitting, quality_classifier, quality_rules, spans, toxicity

WORDS = "river stone cloud light paper green table sound winter garden market copper".split()


def sample(n, bad):
    """Rows (doc_id, text, label), every third spoiled by ``bad``."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(rng.randint(25, 60))]
        rows.append((i, " ".join(bad(rng, words) if i % 3 == 0 else words), i % 3 == 0))
    return rows


def noisy(rng, words):
    return [w + "$$$" for w in words]


def rude(rng, words):
    words[rng.randrange(len(words))] = "grumblefoo" + rng.choice(["", "ish", "ed"])
    return words


def model_of(fit, rows, good_label):
    return fit(pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows],
                         "label": [int(r[2] != good_label) for r in rows]}))


@pytest.fixture(scope="module")
def noisy_rows():
    return sample(600, noisy)


def test_quality_classifier_separates_unseen_rows(spark, noisy_rows):
    model = model_of(quality_classifier.fit, noisy_rows[:400], True)
    docs = spark.createDataFrame(noisy_rows[400:], "doc_id long, text string, score boolean")
    found = {r.doc_id: r.score for r in quality_classifier.score(spark, docs, model).collect()}
    right = sum((found[i] < 0.3) == bad for i, _, bad in noisy_rows[400:])
    assert right >= 0.97 * len(found)


def test_quality_rules_separate_unseen_rows(spark, noisy_rows):
    model = model_of(quality_rules.fit, noisy_rows[:400], True)
    docs = spark.createDataFrame([r[:2] for r in noisy_rows[400:]], "doc_id long, text string")
    found = {r.doc_id: r.kept for r in quality_rules.judge(spark, docs, model).collect()}
    assert sum(found[i] != bad for i, _, bad in noisy_rows[400:]) >= 0.97 * len(found)


def test_toxicity_orders_unseen_rows(spark):
    rows = sample(900, rude)
    model = model_of(toxicity.fit, rows[:600], False)
    assert (model["cuts"][1:] > model["cuts"][:-1]).all()
    docs = spark.createDataFrame([r[:2] for r in rows[600:]] + [(-1, None), (-2, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(spark, docs, model).collect()}
    assert sum((found[i].p_toxic >= 0.5) == bad for i, _, bad in rows[600:]) >= 0.97 * 300
    assert found[-1].severity == found[-2].severity < 0.5


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    again = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated,
            len(again))


def test_text_counts_match_plain_python():
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "é b c", "a b\na b\n a b\na b", "w " * 40,
             *("".join(rng.choice("ab \n#é") for _ in range(rng.randint(1, 200)))
               for _ in range(300))]
    found = []
    for _, data, bounds in spans.blocks(pa.array(texts), 64):
        counts = quality_rules.text_counts(data, bounds)
        found += zip(*(counts[c].tolist() for c in quality_rules._COUNTS))
    assert found == [brute_counts(t) for t in texts]


@pytest.mark.parametrize("fit", [quality_classifier.fit, quality_rules.fit, toxicity.fit])
def test_models_of_no_rows_or_one_class(spark, fit):
    for rows in ([], [(1, "a b c", 1)], [(1, None, 0), (2, "", 0)]):
        docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
        assert fitting.fit_once(docs, fit)


def test_labelled_sample_is_bounded_and_takes_each_id_once(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 40, i % 2) for i in range(80)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    assert fitting.labelled_sample(docs, labels, "quality", 100).count() == 40
    assert fitting.labelled_sample(docs, labels, "quality", 7).count() == 7
