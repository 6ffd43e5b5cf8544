"""Near-copies among embeddings, by counting collisions on sorted projections.

Vectors are projected on many random lines. On each line a window around a
vector holds those close to it, and two similar vectors meet in nearly all of
their windows; only pairs that meet often enough are compared exactly. The
needed count is set from the binomial distribution so that a pair right at the
threshold passes with probability ``RECALL``.

Large label groups are first cut by the windows of a few more lines: a vector
goes to its own stretch of the line and, if its window reaches below, to the
one before. The number of these lines grows with the logarithm of the group.

Defined cases: vectors that are null, zero, or hold null or non-finite
numbers, and those without a label, link with nothing; equal vectors are
compared once and counted each; vectors of different length never link;
repeated rows count as separate vectors; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from koinonia.llm.common import written
from koinonia.llm.components import components

LINES = 32
RECALL = 0.999
# Vectors that a cell should hold, and rows of one block where a cell holds more.
CELL = 4_000
# Half a window on a line that counts, in distances at the threshold, and on a line that cuts.
COUNT_REACH, CUT_REACH = 2.0, 3.5
# A stretch of a cutting line, in windows.
STRETCH = 2.0


def lines(size: int, first: int, count: int) -> np.ndarray:
    """Directions of some numbered lines, the same wherever they are drawn."""
    return np.stack([np.random.default_rng([11, first + i]).standard_normal(size) for i in range(count)], 1) if count else np.zeros((size, 0))


def needed_count(reach: float = COUNT_REACH, count: int = LINES, recall: float = RECALL) -> int:
    """Collisions that a pair at the threshold reaches with the wanted probability."""
    p, total = math.erf(reach / math.sqrt(2)), 0.0
    for k in range(count, -1, -1):
        total += math.comb(count, k) * p**k * (1 - p) ** (count - k)
        if total >= recall:
            return k
    return 0


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all of them zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells(batches, distance: float):
    """Every cell that a vector belongs to, and the lines on which it is a guest there."""
    width = CUT_REACH * distance
    for batch in batches:
        sizes, cuts = batch.column("size").to_numpy(), batch.column("cuts").to_numpy()
        vectors, found = batch.column("vector"), []
        for size, cut in set(zip(sizes.tolist(), cuts.tolist())):
            rows = np.flatnonzero((sizes == size) & (cuts == cut))
            x = unit(vectors.take(pa.array(rows)), size)
            places = x @ lines(size, LINES, cut) / (STRETCH * width)
            own = np.floor(places).astype(np.int64)
            near = places - own < 1 / STRETCH
            cell, guest = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.int64)
            at = np.arange(len(rows))
            for line in range(cut):
                below = near[at, line]
                step = own[at, line]
                cell = np.concatenate([_chained(cell, step), _chained(cell[below], step[below] - 1)])
                guest = np.concatenate([guest, guest[below] | (1 << line)])
                at = np.concatenate([at, at[below]])
            found.append((rows[at], cell, guest))
        if found:
            rows, cell, guest = (np.concatenate(c) for c in zip(*found))
            rows = pa.array(rows)
            yield pa.record_batch([batch.column("id").take(rows), batch.column("label").take(rows), batch.column("size").take(rows),
                                   batch.column("n").take(rows), pa.array(cell.view(np.int64)), pa.array(guest), vectors.take(rows)],
                                  ["id", "label", "size", "n", "cell", "guest", "vector"])


def _chained(cell: np.ndarray, step: np.ndarray) -> np.ndarray:
    mixed = (cell ^ step.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def linked_in_cell(x: np.ndarray, n: np.ndarray, guest: np.ndarray, side: np.ndarray, least: float, across: bool) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many vectors each one links with in this cell, and links that connect them."""
    distance = math.sqrt(2 - 2 * least)
    places = x @ lines(x.shape[1], 0, LINES)
    ordered = np.sort(places, axis=0)
    ranks = np.argsort(np.argsort(places, axis=0, kind="stable"), axis=0).T.astype(np.int32)
    lows = np.stack([np.searchsorted(ordered[:, i], places[:, i] - COUNT_REACH * distance, "left") for i in range(LINES)])
    highs = np.stack([np.searchsorted(ordered[:, i], places[:, i] + COUNT_REACH * distance, "right") for i in range(LINES)])
    counts, links, group = np.zeros(len(x), np.int64), [], np.arange(len(x))
    for start in range(0, len(x), 128):
        rows = slice(start, min(start + 128, len(x)))
        met = np.zeros((rows.stop - start, len(x)), np.int8)
        for i in range(LINES):
            met += (ranks[i] >= lows[i, rows, None]) & (ranks[i] < highs[i, rows, None])
        a, b = np.nonzero(met >= needed_count())
        a += start
        fits = (b > a) & (guest[a] & guest[b] == 0)
        if across:
            fits &= side[a] != side[b]
        a, b = a[fits], b[fits]
        fits = (x[a] * x[b]).sum(1) >= least
        a, b = a[fits], b[fits]
        np.add.at(counts, a, n[b])
        np.add.at(counts, b, n[a])
        for i in np.unique(a):
            others = b[a == i]
            for j in others[group[others] != group[i]]:
                if group[j] != group[i]:
                    links.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
    return counts, links


def near_copies(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """(id, n_links, component) of every vector; links need equal labels and a cosine of at least ``least``."""
    distance = math.sqrt(2 - 2 * least)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("fit", F.col("label").isNotNull() & usable(F.col("vector")))
    rows = rows.select("*", *[F.when(F.col("fit"), F.xxhash64(F.lit(i), "vector")).alias(f"hash{i}") for i in (0, 1)])
    same = ["label", "hash0", "hash1"]
    alike = rows.where("fit").groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("vector").alias("vector"))
    alike = written(alike.withColumn("size", F.size("vector")), "vectors")
    # Each cutting line leaves about a third of the pairs for each copy of a row that it makes.
    cuts = F.greatest(F.ceil(F.log(F.count(F.lit(1)) / CELL) / math.log(3)), F.lit(0)).cast("int")
    groups = alike.groupBy("label", "size").agg(cuts.alias("cuts"))
    placed = alike.join(F.broadcast(groups) if groups.count() <= 100_000 else groups, ["label", "size"])

    def cut(batches):
        return _cells(batches, distance)

    schema = "id bigint, label string, size int, n bigint, cell bigint, guest bigint, vector array<double>"
    cells = written(placed.select(F.col("first").alias("id"), "label", "size", "n", "cuts", "vector").mapInArrow(cut, schema), "cells")
    blocks = cells.groupBy("label", "size", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = cells.join(blocks, ["label", "size", "cell"]).withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other"))

    def compared(tile: pa.Table) -> pa.Table:
        ids, n = tile.column("id").to_numpy(), tile.column("n").to_numpy()
        across = tile.column("i")[0] != tile.column("j")[0]
        counts, links = linked_in_cell(unit(tile.column("vector"), tile.column("size")[0].as_py()), n, tile.column("guest").to_numpy(),
                                       tile.column("side").to_numpy(), least, across)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        some = np.flatnonzero(counts)
        return pa.table({"a": np.concatenate([ids[some], ids[a]]), "b": pa.array(np.concatenate([ids[some], ids[b]])),
                         "n": np.concatenate([counts[some], np.zeros(len(a), np.int64)])})

    found = written(tiles.groupBy("label", "size", "cell", "i", "j").applyInArrow(compared, "a bigint, b bigint, n bigint"), "vector-links")
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    joined = components(found).select(F.col("node").alias("first"), "component")
    known = alike.select(*same, "first", "n").join(linked, "first", "left").join(joined, "first", "left")
    return rows.join(known, same, "left").select(
        "id", F.coalesce(F.col("n") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("component", "first", "id").alias("component"))
