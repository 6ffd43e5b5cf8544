"""Hard negatives for training embeddings: near rows of another label, but not too near.

Every anchor first gets its positives, the rows of its own label that score
best with it. Each positive then sets a range of scores, and the best rows of
other labels within that range are its negatives.

Both searches are exact. Anchors are gathered in clusters, and all other rows
come in blocks. Within a block one list serves a whole cluster: candidates in
the order of the most that any member could score with them, which follows
from their length and their angle to the cluster's centre. Each member walks
that list only until nothing further on can change its result.

Vectors are made of whole numbers first, so scores are exact and ties are real.

Defined cases: rows with a null label or vector, or with null or non-finite
components, take no part; of rows that share an id only the least one counts;
vectors of different length never meet; an anchor without rows of its label,
or a positive without negatives in range, gives no row; ties go to the smaller
id; an empty table gives an empty result; other columns are ignored. Scores
must stay below 2 to the 63.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from koinonia.llm.common import written

# Anchors of one cluster, and other rows of one block.
MEMBERS = 2_000
BLOCK = 20_000
# Candidates that a cluster scores at a time.
STEP = 4_000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def shared_list(members: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which all members visit the others, and what a member of length 1 can score at most from each place on.

    The angle between a member and a candidate is at least the candidate's
    angle to the centre less the widest angle of any member.
    """
    lengths, sizes = np.linalg.norm(members.astype(float), axis=1), np.linalg.norm(others.astype(float), axis=1)
    units = members / np.maximum(lengths, 1e-300)[:, None]
    centre = units.sum(0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    widest = np.arccos(np.clip((units @ centre).min(), -1, 1)) if lengths.min() > 0 else np.pi
    angles = np.arccos(np.clip(others @ centre / np.maximum(sizes, 1e-300), -1, 1))
    # A little more than the bound covers the rounding of angles.
    most = sizes * (np.cos(np.maximum(angles - widest, 0)) + 1e-7)
    order = np.argsort(-most, kind="stable")
    return order, most[order]


def _best(ids: np.ndarray, found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best-scored ids, ties by the smaller one."""
    if len(ids) > count:
        some = found >= np.partition(found, len(found) - count)[len(found) - count]
        ids, found = ids[some], found[some]
    order = np.lexsort([ids, -found])[:count]
    return ids[order], found[order]


def search(members: dict, others: dict, count: int, least: np.ndarray, most: np.ndarray, same: bool) -> list[tuple[int, int, int, int]]:
    """(member, range, other id, score) of the best candidates of every member in each of its score ranges.

    ``least`` and ``most`` hold the ranges of each member; a range whose
    ``least`` is above its ``most`` is void. ``same`` asks for the member's own
    label, otherwise for any other.
    """
    order, ahead = shared_list(members["x"], others["x"])
    ids, labels, x = others["id"][order], others["label"][order], others["x"][order]
    lengths, none = np.linalg.norm(members["x"].astype(float), axis=1), np.zeros(0, np.int64)
    kept = {(m, r): (none, none) for m, r in zip(*np.nonzero(least <= most))}
    walking = set(kept)
    for start in range(0, len(ids), STEP):
        stop = min(start + STEP, len(ids))
        rows = sorted({m for m, _ in walking})
        table = scores(members["x"][rows], x[start:stop])
        fits = (labels[start:stop] == members["label"][rows][:, None]) == same
        if same:
            fits &= ids[start:stop] != members["id"][rows][:, None]
        at = {m: i for i, m in enumerate(rows)}
        for m, r in list(walking):
            row = table[at[m]]
            good = np.flatnonzero(fits[at[m]] & (row >= least[m, r]) & (row <= most[m, r]))
            if len(good):
                had = kept[m, r]
                kept[m, r] = _best(np.concatenate([had[0], ids[start:stop][good]]), np.concatenate([had[1], row[good]]), count)
            if stop < len(ids):
                best = kept[m, r][1]
                needed = best[-1] if len(best) == count else least[m, r]
                if lengths[m] * ahead[stop] < needed:
                    walking.discard((m, r))
        if not walking:
            break
    return [(m, r, int(i), int(s)) for (m, r), (own, found) in kept.items() for i, s in zip(own, found)]


def _clustered(anchors: DataFrame) -> DataFrame:
    """Anchors with the number of their cluster: that of the nearest of a few of them."""
    count = -(-anchors.count() // MEMBERS)
    # One centre for each MEMBERS anchors.
    drawn = [(r["size"], np.array(r["x"], float)) for r in anchors.orderBy(F.xxhash64("id"), "id").limit(count).collect()] if count > 1 else []
    centres = {size: np.stack([x / max(np.linalg.norm(x), 1e-300) for own, x in drawn if own == size]) for size in {size for size, _ in drawn}}

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array([int(np.argmax(centres[len(x)] @ x.values.to_numpy())) if len(x) in centres else 0 for x in vectors], pa.int32())

    near = anchors.withColumn("near", nearest("x") if drawn else F.lit(0))
    sides = near.groupBy("size", "near").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("sides"))
    side = F.pmod(F.xxhash64("id"), F.col("sides"))
    return near.join(sides, ["size", "near"]).withColumn("cluster", F.struct("size", "near", side.alias("side"))).drop("near", "sides")


def _searched(anchors: DataFrame, rows: DataFrame, blocks: int, count: int, same: bool) -> DataFrame:
    """(anchor, range, id, score) of the best rows for every range of every anchor, over all blocks."""
    # One row for each MEMBERS anchors or part of them.
    clusters = F.broadcast(anchors.select("size", F.col("cluster").alias("met_by")).distinct())
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    members = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    others = rows.withColumn("block", block).join(clusters, "size")

    def met(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sides = [{"id": t.column("id").to_numpy(), "label": t.column("label").to_numpy(), "x": _matrix(t.column("x"))} for t in (left, right)]
            found = search(*sides, count, _matrix(left.column("least")), _matrix(left.column("most")), same)
        member, ranges, ids, score = np.array(found, np.int64).reshape(-1, 4).T
        anchor = left.column("id").to_numpy()[member] if len(member) else member
        return pa.table({"anchor": anchor, "range": ranges.astype(np.int32), "id": ids, "score": score})

    left, right = members.groupBy("cluster", "block"), others.groupBy("met_by", "block")
    found = left.cogroup(right).applyInArrow(met, "anchor bigint, range int, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def hundredths(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("bigint")


def mine(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), for anchors whose id ``every`` divides.

    A negative scores at least the first and at most the second ``percent`` of
    its positive.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("x"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*").where(F.size("x") > 0)
    rows = written(rows.withColumn("size", F.size("x")), "vectors")
    blocks = max(1, -(-rows.count() // BLOCK))
    anchors = written(_clustered(rows.where(F.col("id") % every == 0)), "anchors")

    bound = lambda value: F.array(F.lit(value).cast("bigint"))
    wanted = anchors.withColumn("least", bound(-(2**63) + 1)).withColumn("most", bound(2**63 - 1))
    found = _searched(wanted, rows, blocks, positives, same=True)
    chosen = written(found.select(F.col("anchor").alias("id"), (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), "positives")

    low, high = percent
    score = F.col("positive_score")
    ranges = F.sort_array(F.collect_list(F.struct("range", (-hundredths(-score * low)).alias("least"), hundredths(score * high).alias("most"))))
    limits = chosen.groupBy("id").agg(ranges.alias("r"))
    # Every member of a cluster has the same number of ranges; void ones fill up.
    filled = lambda name, void: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("r", i)[name], F.lit(void).cast("bigint")))
    wanted = anchors.join(limits, "id").select(*anchors.columns, filled("least", 1).alias("least"), filled("most", 0).alias("most"))
    found = _searched(wanted, rows, blocks, negatives, same=False)
    return found.select(F.col("anchor").alias("anchor_id"), "range", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        chosen.withColumnRenamed("id", "anchor_id"), ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
