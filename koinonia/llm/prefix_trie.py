"""The trie of conversation prefixes, with figures for every node.

A node is a distinct sequence of first turns; conversations that start with it
are its members. Turns are told apart by 128-bit hashes, so that texts never
leave the machine that read them:

1. A sample of conversations gives splitters, which cut the sorted order of
   all paths into shards of about equal size. Only nodes on a splitter's path
   can have members in two shards. They form the skeleton, a small trie that
   every task gets.
2. Each shard is sorted and read once with a stack of open nodes. Nodes
   outside the skeleton are complete when they close. For skeleton nodes a
   shard gives partial figures.
3. The partial figures are added up, first by node and then towards the root.

Conversations with equal turns are split among shards by id, so one that many
people had is no burden on a single task. Only the digest of its members' ids,
which must be read in order, is made in one place, from ids joined into long
pieces.

Defined cases: a null role or text counts as empty; a conversation whose list
of turns is empty or null is a member of the root alone; repeated turns are
turns; rows that share an id count as two members, rows without one as none; an empty
table has no nodes; other columns are ignored.
"""

from __future__ import annotations

import bisect
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia.llm.common import written

# Splitters keep this many turns: copies of a conversation are split by id only if it is not longer.
SPLITTER_TURNS = 16
# Conversations drawn for each shard to find splitters of even shards.
SAMPLED = 20
# Finished nodes that a task holds before it hands them on, and ids joined in one piece.
TOGETHER = 50_000
IDS_TOGETHER = 10_000

NOBODY = hashlib.sha256(b"").hexdigest()
PARTS = ("place int, above int, conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved bigint, length bigint, ends string, shard int, piece int, ids string")
_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in PARTS.split(", "))])


class Skeleton:
    """The trie of all splitter paths; node 0 is the root, parents come before children."""

    def __init__(self, splitters: list[tuple[list[int], int]]):
        self.splitters = splitters
        self.parents, self.depths, self.children = [-1], [0], {}
        for path, _ in splitters:
            node = 0
            for step in zip(path[::2], path[1::2]):
                if (node, step) not in self.children:
                    self.children[node, step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.children[node, step]

    def rows(self) -> list[tuple[int, int, int, int, list[int]]]:
        """(place, above, depth, children, the node and all nodes above it)."""
        above, counts = [[0]], [0] * len(self.parents)
        for node in range(1, len(self.parents)):
            above.append([node, *above[self.parents[node]]])
            counts[self.parents[node]] += 1
        return [(node, self.parents[node], self.depths[node], counts[node], above[node]) for node in range(len(self.parents))]


class _Shard:
    """Open nodes of one shard, from the root down, and nodes that are not handed on yet."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.out = skeleton, []
        self.open: list[dict] = []
        self.clear()

    def clear(self) -> None:
        # One entry for each node outside the skeleton: its values, and where its parent is.
        self.values = {name: array("q") for name in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved", "parent")}
        self.ends: list[str] = []

    def enter(self, step: tuple[int, int] | None, length: int) -> None:
        node = {"n": 0, "first": None, "children": 0, "leaves": 0, "saved": 0, "length": length, "step": step, "hash": None, "ids": [], "pieces": 0}
        if step is None:
            node["place"] = 0
        else:
            above = self.open[-1]
            node["place"] = self.skeleton.children.get((above["place"], step), -1) if above["place"] >= 0 else -1
        if node["place"] < 0:
            node["row"] = len(self.ends)
            for column in self.values.values():
                column.append(0)
            # A skeleton parent is told by its place, below zero.
            self.values["parent"][-1] = self.open[-1]["row"] if self.open[-1]["place"] < 0 else -1 - self.open[-1]["place"]
            self.ends.append(NOBODY)
        self.open.append(node)

    def end_here(self, ident: int, shard: int) -> None:
        node = self.open[-1]
        node["n"] += 1
        node["first"] = ident if node["first"] is None else min(node["first"], ident)
        if node["place"] >= 0:
            node["ids"].append(ident)
            if len(node["ids"]) == IDS_TOGETHER:
                self.hand_ids(node, shard)
        else:
            if node["hash"] is None:
                node["hash"] = hashlib.sha256(str(ident).encode())
            else:
                node["hash"].update(f",{ident}".encode())

    def hand_ids(self, node: dict, shard: int) -> None:
        self.out.append({"place": node["place"], "shard": shard, "piece": node["pieces"], "ids": ",".join(map(str, node["ids"]))})
        node["ids"], node["pieces"] = [], node["pieces"] + 1

    def leave(self, shard: int) -> None:
        node = self.open.pop()
        if node["place"] >= 0:
            if node["ids"]:
                self.hand_ids(node, shard)
            self.out.append({"place": node["place"], "conv_id": node["first"], "n_convs": node["n"], "n_children": node["children"],
                             "n_leaves": node["leaves"], "saved": node["saved"], "length": node["length"]})
        else:
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["n"] - 1) * node["length"]
            row, values = node["row"], self.values
            for name, value in (("conv_id", node["first"]), ("depth", len(self.open)), ("n_convs", node["n"]), ("n_children", node["children"]),
                                ("n_leaves", node["leaves"]), ("saved", node["saved"])):
                values[name][row] = value
            if node["hash"]:
                self.ends[row] = node["hash"].hexdigest()
        if self.open:
            above = self.open[-1]
            above["n"] += node["n"]
            above["first"] = node["first"] if above["first"] is None else min(above["first"], node["first"])
            if node["place"] < 0:
                above["children"] += 1
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        """Hand on what is complete, if it is enough: no open node may be outside the skeleton."""
        if len(self.ends) + len(self.out) > least and (not self.open or self.open[-1]["place"] >= 0):
            if self.out:
                yield pa.RecordBatch.from_pylist(self.out, SCHEMA)
                self.out = []
            if self.ends:
                columns = {name: np.array(column, np.int64) for name, column in self.values.items()}
                parents = columns.pop("parent")
                inside = parents >= 0
                columns = {name: pa.array(column) for name, column in columns.items()} | {
                    "parent_conv_id": pa.array(columns["conv_id"][parents * inside], mask=~inside)}
                columns["above"] = pa.array(-1 - parents, mask=inside)
                columns["ends"] = pa.array(self.ends)
                yield pa.record_batch([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(self.ends), f.type) for f in SCHEMA], schema=SCHEMA)
                self.clear()


def read_shards(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """All nodes below the skeleton, and partial figures and ids for the skeleton, from sorted conversations."""
    state, path, current = _Shard(skeleton), [], None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            for shard, ident, hashes, lengths in zip(*[part.column(c).to_pylist() for c in ("shard", "id", "path", "lengths")]):
                steps = list(zip(hashes[::2], hashes[1::2]))
                same = 0
                if shard == current:
                    while same < len(path) and same < len(steps) and path[same] == steps[same]:
                        same += 1
                keep = same + 1 if shard == current else 0
                while len(state.open) > keep:
                    state.leave(current)
                if not state.open:
                    state.enter(None, 0)
                for depth in range(same, len(steps)):
                    state.enter(steps[depth], lengths[depth])
                state.end_here(ident, shard)
                path, current = steps, shard
            yield from state.batches(TOGETHER)
    while state.open:
        state.leave(current)
    yield from state.batches(0)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in order and in pieces."""
    current, digest = None, None
    for batch in batches:
        for place, ids in zip(batch.column("place").to_pylist(), batch.column("ids").to_pylist()):
            if place == current:
                digest.update(b",")
            else:
                if digest:
                    yield pa.record_batch([pa.array([current], pa.int32()), pa.array([digest.hexdigest()])], ["place", "ends"])
                current, digest = place, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield pa.record_batch([pa.array([current], pa.int32()), pa.array([digest.hexdigest()])], ["place", "ends"])


def find_splitters(paths: DataFrame, shards: int) -> list[tuple[list[int], int]]:
    """Where to cut the order of (path, id) into shards; at most ``SAMPLED`` short paths a shard reach the driver."""
    short = F.slice("path", 1, 2 * SPLITTER_TURNS)
    drawn = paths.select(short.alias("path"), "id").orderBy(F.xxhash64("id"), "id").limit(SAMPLED * shards).collect()
    ordered = sorted((list(r["path"]), r["id"]) for r in drawn)
    return [ordered[i * len(ordered) // shards] for i in range(1, shards)] if ordered else []


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for every node of the trie of conversations, given as arrays of (role, text).

    ``conv_id`` is the smallest member and tells a node together with its
    ``depth``; ``saved`` is the text that members need not repeat, in
    characters, over the node's subtree; ``ends`` is the digest of the ids of
    members that end here.
    """
    spark = conversations.sparkSession
    said = F.coalesce(F.col(turns), F.array())
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    path = F.flatten(F.transform(said, lambda t: F.array(*[F.xxhash64(F.lit(seed), text(t, "role"), text(t, "text")) for seed in (0, 1)])))
    lengths = F.transform(said, lambda t: F.char_length(text(t, "text")))
    paths = written(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), path.alias("path"), lengths.alias("lengths")), "paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = spark.sparkContext.broadcast(Skeleton(find_splitters(paths, shards)))

    @F.arrow_udf("int")
    def shard(paths: pa.Array, ids: pa.Array) -> pa.Array:
        own = skeleton.value.splitters
        return pa.array([bisect.bisect_right(own, pair) for pair in zip(paths.to_pylist(), ids.to_pylist())], pa.int32())

    def read(batches):
        return read_shards(batches, skeleton.value)

    sharded = paths.withColumn("shard", shard("path", "id")).repartition(shards, "shard").sortWithinPartitions("shard", "path", "id")
    parts = written(sharded.select("shard", "id", "path", "lengths").mapInArrow(read, PARTS), "trie-parts")

    trie = spark.createDataFrame(skeleton.value.rows(), "place int, above int, depth int, inner int, up array<int>")
    sums = parts.where("place is not null and ids is null").groupBy("place").agg(
        F.min("conv_id").alias("conv_id"), F.max("length").alias("length"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    sums = sums.join(F.broadcast(trie), "place").withColumn("n_children", F.col("n_children") + F.col("inner"))
    own = sums.select(F.explode("up").alias("place"), F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"),
                      ((F.col("n_convs") - 1) * F.col("length")).alias("own"))
    own = own.groupBy("place").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    ids = parts.where("ids is not null").select("place", "shard", "piece", "ids").repartition("place").sortWithinPartitions("place", "shard", "piece")
    shared = sums.join(own, "place").join(ids.select("place", "ids").mapInArrow(_digests, "place int, ends string"), "place", "left")
    # At most SPLITTER_TURNS nodes for each shard.
    shared = written(shared.select("place", "above", "conv_id", "depth", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
                                   (F.col("saved") + F.col("own")).alias("saved"), F.coalesce("ends", F.lit(NOBODY)).alias("ends")), "trie-skeleton")
    known = F.broadcast(shared.select(F.col("place").alias("above"), F.col("conv_id").alias("known")))
    columns = ["above", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    nodes = parts.where("place is null").select(*columns).unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns))
    return nodes.join(known, "above", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.coalesce("parent_conv_id", "known").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved", "ends")
