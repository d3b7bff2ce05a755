"""The prefix tree of conversations that begin alike, as a burst trie.

Conversations with the same turns are reduced to one sequence of turn ids. All
sequences start in one container below the root. A container that holds too many is
burst: its top becomes a head of the trie, and its sequences are dealt to new
containers by their next turn. What remains are small containers, which are sorted
and swept into nodes, each in one task at a time; the heads' figures follow from
those of the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroloom.session import run_dir
from aeroloom.workers import share_library

#: Different sequences that a container may hold.
CONTAINER = 1000

#: Conversation ids that are joined at once for the checksum of a sequence.
JOINED_IDS = 1000

#: Checksum of no ids.
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is computed once."""
    path = run_dir(df.sparkSession, "prefix_trie")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of each conversation: its turns' digests and word counts, in order.

    Turns are ordered by ``turn``, null first, and equal ones by their digest. A null
    role or text is empty. Rows without a ``conv_id`` are left out. A conversation
    becomes one row of 24 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = _digest(F.length(role).cast("string"), F.lit(":"), role, text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    own = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", name.alias("id"), words.alias("words")).alias("turn"))
    return own.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["words"])).alias("turns"))


def _joined_checksums(members: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): the checksum of each sequence's conversation ids.

    Ids are sorted over the cluster and joined there in parts, so the task that
    hashes the parts of a sequence in order only sees one row for many ids.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(ids)) if not i or names[i] != names[i - 1]
                    or i % JOINED_IDS == 0]
            if cuts:
                yield pa.record_batch({
                    "sequence": pa.array([names[i] for i in cuts], pa.binary()),
                    "conv_id": pa.array([ids[i] for i in cuts], pa.int64()),
                    "part": pa.array([",".join(map(str, ids[i:j]))
                                      for i, j in zip(cuts, [*cuts[1:], len(ids)])])})

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for name, part in zip(batch.column("sequence").to_pylist(),
                                  batch.column("part").to_pylist()):
                if name == last:
                    state.update(b"," + part.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = name, hashlib.sha256(part.encode())
            yield _pairs(done)
        if last is not None:
            yield _pairs([(last, state.hexdigest())])

    def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.record_batch({"sequence": pa.array([r[0] for r in rows], pa.binary()),
                                "ends_sha256": pa.array([r[1] for r in rows], pa.string())})

    parts = (members.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id")
             .sortWithinPartitions("sequence", "conv_id")
             .mapInArrow(join, "sequence binary, conv_id long, part string"))
    return (parts.repartition("sequence").sortWithinPartitions("sequence", "conv_id")
            .mapInArrow(hash_parts, "sequence binary, ends_sha256 string"))


def _burst(rows: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Rows in containers of at most ``limit`` sequences, and the heads above them.

    ``above`` lists the containers that were burst on the way to a row's own.
    """
    rows = rows.withColumns({"container": F.unhex(F.lit("")), "depth": F.lit(0),
                             "above": F.array().cast("array<binary>")})
    settled, heads = [], []
    while True:
        sizes = rows.groupBy("container").agg(F.count("*").alias("_size"))
        sized = _stored(rows.join(sizes, "container"))
        full = sized.where(F.col("_size") > limit).drop("_size")
        settled.append(sized.where(F.col("_size") <= limit).drop("_size"))
        if full.isEmpty():
            break
        ends = F.size("turns") == F.col("depth")
        heads.append(full.groupBy("container", "depth", "above").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.max(F.when(F.col("depth") > 0, F.try_element_at("turns", F.col("depth"))["words"])
                  ).alias("words"),
            F.max(F.when(ends, F.col("ends_sha256"))).alias("ends_sha256")))
        rows = full.where(~ends).select(
            "sequence", "turns", "conv_id", "n_convs", "ends_sha256",
            _digest("container", F.get("turns", "depth")["id"]).alias("container"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("above", F.array("container")).alias("above"))
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.union(part.select(whole.columns))
    return whole, heads


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container, from its sequences in sorted order.

    The top node of a container also gets the container's ``above``.
    """
    def nodes_of(own: list[dict]) -> list[tuple]:
        depth = own[0]["depth"]
        top = own[0]["turns"][depth - 1]["words"] if depth else 0
        # Per node: smallest member, depth, parent, members, children, leaves, saved, ends, words.
        nodes = [[None, depth, None, 0, 0, 0, 0, NO_ENDS, top]]
        path, before = [0], []
        for row in own:
            turns = row["turns"][depth:]
            same = 0
            while same < min(len(turns), len(before)) and turns[same]["id"] == before[same]["id"]:
                same += 1
            del path[same + 1:]
            for turn in turns[same:]:
                nodes.append([None, depth + len(path), path[-1], 0, 0, 0, 0, NO_ENDS, turn["words"]])
                path.append(len(nodes) - 1)
            end = nodes[path[-1]]
            end[0], end[3], end[7] = row["conv_id"], row["n_convs"], row["ends_sha256"]
            before = turns
        for node in reversed(nodes):
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * node[8]
            if node[2] is not None:
                parent = nodes[node[2]]
                parent[0] = node[0] if parent[0] is None else min(parent[0], node[0])
                parent[3] += node[3]
                parent[4] += 1
                parent[5] += node[5]
                parent[6] += node[6]
        return [(n[0], n[1], None if n[2] is None else nodes[n[2]][0], *n[3:8],
                 own[0]["above"] if n[2] is None else None) for n in nodes]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.binary())]
        names = [c.split()[0] for c in _NODE.split(", ")] + ["above"]
        return pa.record_batch([pa.array([r[i] for r in rows], kind)
                                for i, kind in enumerate(kinds)], names)

    own: list[dict] = []
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if own and row["container"] != own[0]["container"]:
                done += nodes_of(own)
                own = []
            own.append(row)
        yield as_batch(done)
    if own:
        yield as_batch(nodes_of(own))


def prefix_trie(lists: DataFrame, limit: int = CONTAINER) -> DataFrame:
    """All nodes of the prefix tree of conversations, one row each.

    ``lists`` has a ``conv_id`` and its ``turns``, as :func:`turn_lists` makes them; a
    conversation may have no turns. Each different sequence of first turns is a node,
    whose members are the conversations that begin with it:

    - ``conv_id``: the smallest member; with ``depth``, the number of turns, it names the node
    - ``parent_conv_id``: the ``conv_id`` of the node without the last turn; null at the root
    - ``n_convs``, ``n_children``: members, and nodes that are one turn longer
    - ``n_leaves``: nodes without children in the node's subtree, itself included
    - ``saved_tokens``: words that needn't be stored again if each node of the subtree
      keeps its last turn once for all members
    - ``ends_sha256``: checksum of the ids of the members that end here, in order

    Without conversations there is no node.
    """
    share_library(lists.sparkSession)
    joined = F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")
    members = _stored(lists.select("conv_id", "turns", _digest(joined).alias("sequence")))
    rows = (members.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .join(_joined_checksums(members), "sequence")
        .join(members.select("sequence", "conv_id", "turns").dropDuplicates(["conv_id"]),
              ["sequence", "conv_id"]))
    settled, heads = _burst(rows.select("sequence", "turns", "conv_id", "n_convs", "ends_sha256"),
                            limit)
    swept = _stored(settled.repartition("container").sortWithinPartitions("container", "turns")
                    .select("container", "depth", "above", "turns", "conv_id", "n_convs",
                            "ends_sha256")
                    .mapInArrow(_sweep, f"{_NODE}, above array<binary>"))
    if not heads:
        return swept.drop("above")
    inner = heads[0]
    for more in heads[1:]:
        inner = inner.union(more)
    inner = _stored(inner.withColumn("own", (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))))
    # What each container and each head adds to the heads above it, and a head to itself.
    tops = swept.where("above IS NOT NULL")
    adds = tops.select("above", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"),
                       F.get("above", F.size("above") - 1).alias("parent"))
    adds = adds.union(inner.select(F.concat("above", F.array("container")), F.lit(0), "own",
                                   F.get("above", F.size("above") - 1)))
    adds = adds.select(F.explode("above").alias("container"), "leaves", "saved", "parent")
    sums = adds.groupBy("container").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.count_if(F.col("parent") == F.col("container")).alias("n_children"))
    parents = inner.select(F.col("container").alias("parent"), F.col("conv_id").alias("_parent_id"))
    inner = inner.join(sums, "container").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.lit(None).cast("long").alias(
            "parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"), "above")
    nodes = swept.union(inner).withColumn("parent", F.get("above", F.size("above") - 1))
    return (nodes.join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent_id"))
            .select([c.split()[0] for c in _NODE.split(", ")]))
