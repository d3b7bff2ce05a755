"""Find the licence of every file of a source tree.

Each text's lines, and runs of lines, as notices are often wrapped, are compared
with the headers, titles and short wordings of known licences by the cosine of
their TF-IDF vectors. A file that names no licence takes that of
the nearest directory above it which has a licence file.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm.workers import share_library
from aeroloom.session import ensure_checkpoint_dir


def _gnu(name: str, version: str) -> list[str]:
    """The file header and the title of a licence of the GNU project."""
    return [f"This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
            f"GNU {name} Version {version}"]


#: Headers, titles and usual wordings of notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache "
                   "License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at",
                   "Apache License Version 2.0, January 2004"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted", "Released under the BSD License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Licensed under the Creative Commons "
                     "Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                *_gnu("General Public License", "3")],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to "
            "any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0", "Mozilla Public License Version 2.0"],
}

#: Least cosine at which a line or a run of lines counts as a notice.
THRESHOLD = 0.75

#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

_TERM = re.compile(rb"[0-9a-z]+")


def _terms(line: str) -> dict[bytes, int]:
    counts: dict[bytes, int] = {}
    for term in _TERM.findall(line.lower().encode("utf-8", "replace")):
        counts[term] = counts.get(term, 0) + 1
    return counts


def document_frequencies(texts: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """In how many rows of ``text`` each of a few terms occurs; ``b""`` counts all rows."""
    wanted = frozenset(terms)

    def run(batches):
        counts = dict.fromkeys([*terms, b""], 0)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts[b""] += 1
                for term in wanted.intersection(
                        _TERM.findall((text or "").lower().encode("utf-8", "replace"))):
                    counts[term] += 1
        yield pa.record_batch({"term": pa.array(list(counts), pa.binary()),
                               "n": pa.array(list(counts.values()), pa.int64())})

    rows = texts.select("text").mapInArrow(run, "term binary, n long").groupBy("term").sum("n")
    return {b"": 0} | {bytes(r[0]): r[1] for r in rows.collect()}


class Matcher:
    """Cosine of lines and runs of lines to the notices, with weights of the corpus at hand."""

    def __init__(self, templates: dict[str, list[str]], found_in: dict[bytes, int]):
        n = found_in[b""]
        self.rarest = float(np.log(n + 1) + 1)  # the weight of words that no notice has
        self.weight = {t: float(np.log((n + 1) / (k + 1)) + 1) for t, k in found_in.items() if t}
        self.notices = []
        for name, wordings in templates.items():
            for wording in wordings:
                vector = {t: c * self.weight.get(t, self.rarest)
                          for t, c in _terms(wording).items()}
                size = sum(x * x for x in vector.values()) ** 0.5
                self.notices.append((name, {t: x / size for t, x in vector.items()}))
        # Lines without any of a notice's heaviest terms, which make up half of it, are unlike it.
        telling = set()
        for _, vector in self.notices:
            share = 0.0
            for term in sorted(vector, key=lambda t: (-vector[t], t)):
                if share <= 0.5:
                    telling.add(term)
                share += vector[term] ** 2
        self.telling = telling
        self.longest = max((sum(_terms(w).values()) for ws in templates.values() for w in ws),
                           default=0) * 3 // 2

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The notice nearest to any line or run of lines of the text, ties to the first name."""
        found: tuple[str | None, float] = (None, 0.0)
        if self.telling.isdisjoint(_TERM.findall((text or "").lower().encode("utf-8", "replace"))):
            return found
        lines = [terms for line in (text or "").split("\n") if (terms := _terms(line))]
        sizes = [sum(terms.values()) for terms in lines]
        tells = [not self.telling.isdisjoint(terms) for terms in lines]
        for first in range(len(lines)):
            run: dict[bytes, float] = {}
            length, told = 0, False
            for at in range(first, len(lines)):
                length += sizes[at]
                if at > first and length > self.longest:
                    break
                for t, c in lines[at].items():
                    run[t] = run.get(t, 0.0) + c * self.weight.get(t, self.rarest)
                told = told or tells[at]
                if not told:
                    continue
                size = sum(x * x for x in run.values()) ** 0.5
                for name, notice in self.notices:
                    cosine = sum(x * run[t] for t, x in notice.items() if t in run) / size
                    if cosine > found[1] + 1e-12:
                        found = name, cosine
        return found


def _parent(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def scan(spark: SparkSession, files: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
         threshold: float = THRESHOLD) -> DataFrame:
    """Add ``licence``, ``score`` and ``licence_from`` to ``files``, which has ``path`` and ``text``.

    ``licence_from`` is ``file`` if the text itself names the licence, the
    directory it was taken from, or null if there is none. ``score`` is the
    cosine behind it. Where a directory has several licence files, the clearest
    one speaks, then the one with the smallest path. A null path lies in no
    directory; a null text names nothing. Columns with these names are replaced.
    """
    share_library(spark)
    ensure_checkpoint_dir(spark)
    terms = sorted({t for wordings in templates.values() for w in wordings for t in _terms(w)})
    matcher = spark.sparkContext.broadcast(
        Matcher(templates, document_frequencies(files, terms)))

    @F.arrow_udf("struct<name string, score double>")
    def match(texts: pa.Array) -> pa.Array:
        found = [matcher.value.best(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())],
                                          ["name", "score"])

    own = (files.drop("licence", "score", "licence_from").withColumn("_own", match("text"))
           .drop("text").withColumn("_own", F.when(F.col("_own.score") >= threshold, F.col("_own")))
           .withColumn("_dir", _parent(F.col("path"))).checkpoint())
    speaks = F.regexp_extract("path", r"(?s)([^/]*)$", 1).rlike(LICENCE_FILE)
    licensed = (own.where(speaks & F.col("_own").isNotNull()).groupBy(F.col("_dir").alias("above"))
                .agg(F.min_by("_own", F.struct(-F.col("_own.score"), F.col("path"))).alias("_its")))
    # Directories are few beside files, so the way up is walked once for each.
    steps = F.split("_dir", "/")
    up = F.transform(F.sequence(F.lit(0), F.size(steps)),
                     lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    near = (own.where(F.col("_own").isNull()).select("_dir").dropna().distinct()
            .select("_dir", F.explode(up).alias("above")).join(licensed, "above")
            .groupBy("_dir").agg(F.max_by(F.struct("above", "_its"), F.length("above")).alias("_up")))
    both = own.join(near, "_dir", "left")
    return (both.withColumns({
        "licence": F.coalesce("_own.name", "_up._its.name"),
        "score": F.coalesce("_own.score", "_up._its.score"),
        "licence_from": F.when(F.col("_own").isNotNull(), "file").otherwise(F.col("_up.above"))})
        .drop("_dir", "_own", "_up"))
