"""Allow or block web addresses by a sorted array of rule digests.

A rule is a host and the start of a path. It fits that host and its subdomains.
The rules' 64-bit xxhash digests are sorted into one file that every executor
maps into memory, so its pages are shared by all workers and read only where a
search touches them. An address is split into the rules that could fit it, their
digests are found by binary search for a whole batch at once, and each hit is
confirmed against the stored rule, since two strings can share a digest.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache
from uuid import uuid4

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm.workers import share_library
from aeroloom.session import run_dir

#: (host, start of path, verdict). The longest rule that fits decides.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_HEAD = np.dtype([("digest", "<u8"), ("at", "<i8"), ("length", "<i4"), ("host", "<i2"),
                  ("block", "<i2")])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://`` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def publish(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write the digest file of ``rules``, send it to the executors and return its name.

    It is written to the shared work folder, with one record of fixed size per rule,
    in the order of the digests, then the rules' strings. Of rules with the same host and path the last counts.
    """
    import xxhash

    texts = {(host.lower(), path): verdict for host, path, verdict in rules}
    heads, strings, at = np.zeros(len(texts), _HEAD), [], 0
    for i, ((host, path), verdict) in enumerate(texts.items()):
        text = (host + path).encode()
        heads[i] = (xxhash.xxh64_intdigest(text), at, len(text), len(host.encode()),
                    verdict == "block")
        strings.append(text)
        at += len(text)
    shape = {"rules": len(texts), "depths": sorted({host.count(".") for host, _ in texts}),
             "paths": sorted({len(path) for _, path in texts})}
    about = json.dumps(shape).encode()
    name = f"url-rules-{uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'url-rules')}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(len(about).to_bytes(8, "little") + about
              + np.sort(heads, order="digest").tobytes() + b"".join(strings))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


@lru_cache(maxsize=4)
def _mapped(name: str) -> tuple[dict, np.ndarray, np.ndarray]:
    data = np.memmap(SparkFiles.get(name), np.uint8, "r")
    size = int.from_bytes(data[:8].tobytes(), "little")
    about = json.loads(data[8:8 + size].tobytes())
    stop = 8 + size + about["rules"] * _HEAD.itemsize
    return about, data[8 + size:stop].view(_HEAD), data[stop:]


def _suffix(host: str, depth: int) -> str | None:
    """The last ``depth`` + 1 labels of a host, if it has so many."""
    labels = host.rsplit(".", depth + 1)
    if len(labels) <= depth:
        return None
    return host if len(labels) == depth + 1 else host[len(labels[0]) + 1:]


def _longest(name: str, hosts: list[str], paths: list[str]) -> tuple[list, np.ndarray]:
    """Per address the longest rule that fits, or None, and whether it blocks."""
    import xxhash

    about, heads, strings = _mapped(name)
    digests = heads["digest"]
    best, length, blocks = [None] * len(hosts), np.full(len(hosts), -1), np.zeros(len(hosts), bool)
    for depth in about["depths"]:
        suffixes = [_suffix(host, depth) for host in hosts]
        for size in about["paths"]:
            rows = [i for i, suffix in enumerate(suffixes)
                    if suffix is not None and len(paths[i]) >= size]
            tried = [(suffixes[i] + paths[i][:size]).encode() for i in rows]
            wanted = np.array([xxhash.xxh64_intdigest(text) for text in tried], np.uint64)
            first = np.searchsorted(digests, wanted)
            last = np.searchsorted(digests, wanted, "right")
            for k in np.flatnonzero(last > first):
                i, own = rows[k], len(suffixes[rows[k]].encode())
                for head in heads[first[k]:last[k]]:
                    stored = strings[head["at"]:head["at"] + head["length"]].tobytes()
                    if stored == tried[k] and head["host"] == own and len(stored) > length[i]:
                        best[i], length[i], blocks[i] = stored.decode(), len(stored), head["block"]
    return best, blocks


def judge(spark: SparkSession, pages: DataFrame, url: str,
          rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    The longest rule that fits decides. An address that no rule fits isn't in the
    array and is allowed. Columns of ``pages`` with these names are replaced.
    """
    share_library(spark)
    name = publish(spark, rules)

    @F.pandas_udf("struct<rule string, verdict string>")
    def look_up(hosts, paths):
        import pandas as pd

        rule, blocks = _longest(name, hosts.tolist(), paths.tolist())
        return pd.DataFrame({"rule": pd.Series(rule, dtype=object),
                             "verdict": np.where(blocks, "block", "allow")})

    host, path = host_and_path(F.col(url).cast("string"))
    split = pages.withColumns({"host": host, "path": path})
    return (split.withColumn("_found", look_up("host", "path"))
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")})
            .drop("_found"))


def page_verdicts(spark: SparkSession, tables_dir: str,
                  rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's address."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(spark, pages, "url", rules).select("page_id", "host", "path", "rule", "verdict")
