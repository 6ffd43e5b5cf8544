"""Exact similarity join of documents on the Jaccard index of their word shingles.

The join links every two different sets whose similarity reaches a threshold,
without comparing all pairs:

1. Texts with equal shingle sets form one class, told by two 64-bit hashes.
2. Similar sets differ in few shingles. The range of hashes is cut into more
   parts than that number, so at least one part holds exactly the same
   shingles in both sets. Every set deals out one hash for each of its parts,
   and sets that share one fall into the same candidate group. Shingles that
   very many documents have are left out of the parts, as they would chain
   unrelated documents together.
3. Groups are cut into bands of set sizes, since similar sets have similar
   sizes, and large bands into tiles of two blocks each. In a tile, bit counts
   of hashed bitmaps bound every overlap from above; pairs that may still
   reach the threshold are intersected exactly as sorted arrays.

Pairs already connected within a tile are not compared again, so groups of
copies cost about as much as their size.

Defined cases: a null or blank text has an empty set and links with nothing;
fewer words than a shingle make one shingle of the whole sequence; repeated
rows are in one class, and rows that share an id but not a text link through
either text; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia.llm.common import flagged, free_name, written
from koinonia.llm.components import components
from koinonia.llm.word_hashes import mixed, runs, words

# Shingles in a block of a tile; a tile compares two blocks.
BLOCK_SHINGLES = 1_000_000
# Standard deviations between the expected number of empty parts and the largest allowed one.
MARGIN = 5
# Documents drawn to learn which shingles are common: those in ``OFTEN`` or more of them, at most ``MOST_COMMON``.
DRAWN = 20_000
OFTEN = 4
MOST_COMMON = 500_000
# The share of its shingles that a set can lose as common ones without being dealt out whole.
LOST = 0.4
# Up to this many candidates their ids go to every task; beyond it the texts that may be candidates are shuffled.
FEW_CANDIDATES = 500_000
# Texts whose sets a process holds at a time.
ROWS = 500
# Shingles of all sets for each stretch of the hash range, whose parts are compared together.
STRETCH_SHINGLES = 2_000_000
# Bytes that tell the parts of a stretch apart; parts mistaken for equal ones only add candidates.
PART_BYTES = 6


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; letters A to Z count as a to z."""
    for _, hashes, _, _, edges in words(texts, fold=True):
        for a, z in zip(edges, edges[1:]):
            own = hashes[a:z]
            yield np.unique(runs(own, min(length, len(own)))) if len(own) else own


def _summary(rows: list[np.ndarray]) -> tuple[list[int], np.ndarray]:
    """Sizes, and two hashes of each set, as signed numbers."""
    sums = [(int(s.sum(dtype=np.uint64)), int(mixed(s).sum(dtype=np.uint64))) for s in rows]
    hashes = mixed(np.array(sums, np.uint64).reshape(-1, 2) + np.uint64(1))
    return [len(s) for s in rows], hashes.view(np.int64)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, of which a process holds the sets of only ``ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _sized(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        sizes, hashes = _summary(list(shingle_sets(batch.column(1), length)))
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes[:, 0]), pa.array(hashes[:, 1])],
                              ["id", "size", "set", "check"])


def band_width(percent: int) -> float:
    """Logarithmic width of a size band: similar sets are at most one band apart."""
    return math.log(100 / percent) * 1.000001


@functools.cache
def _parts(band: int, percent: int) -> tuple[int, int]:
    """Parts in which sets of a band and the next one are cut, and how many of them may be empty.

    Two similar sets then have at least one part in common that is not empty,
    or each has more empty ones than that. Hashes fall into parts at random,
    so the number of empty parts of the smallest set has a known mean and
    variance; there are so many parts that it stays ``MARGIN`` deviations below the limit.
    """
    smallest = max(1, math.ceil(math.exp(band_width(percent) * band))) * (1 - LOST)
    largest = sum(math.floor(math.exp(band_width(percent) * (band + i))) + 1 for i in (1, 2))
    differ = (100 - percent) * largest // (100 + percent)
    parts = differ + 1
    while differ:
        load = smallest / parts
        empty = math.exp(-load)
        if parts * empty + MARGIN * math.sqrt(parts * empty * (1 - (1 + load) * empty)) <= parts - differ - 1 or parts > 1000 * smallest:
            break
        parts += 1 + parts // 100
    return parts, parts - differ - 1


def part_hashes(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """A hash for every part of a set, as one of its own size band and as one of the band above.

    Parts are made of the shingles that are not common. Only a set with too
    little else also deals out parts of all its shingles.
    """
    band, keys = math.floor(math.log(len(shingles)) / band_width(percent)), []
    at = np.searchsorted(common, shingles)
    rare = shingles[common[np.minimum(at, len(common) - 1)] != shingles] if len(common) else shingles
    for first in (band - 1, band):
        parts, spare = _parts(first, percent)
        for kind, some in enumerate([rare, shingles] if len(common) else [shingles], 1 - min(len(common), 1)):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(some ^ np.uint64(0x5BD1E995)))])
            edges = np.searchsorted(some, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
            edges = np.concatenate([[0], edges, [len(some)]])
            own = mixed((sums[edges[1:]] - sums[edges[:-1]]) ^ (np.arange(parts, dtype=np.uint64) + np.uint64((2 * first + 4 + kind) << 32)))
            full = edges[1:] > edges[:-1]
            enough = parts - full.sum() <= spare
            keys.append(own[full] if enough or not kind else own)
            if enough:
                break
    return np.concatenate(keys)


def common_shingles(texts: DataFrame, count: int, length: int) -> np.ndarray:
    """Shingles that many documents have, learned from about ``DRAWN`` of them; they only steer where sets meet."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in shingle_sets(batch.column(0), length):
                yield pa.record_batch([pa.array(own.view(np.int64))], ["shingle"])

    drawn = texts.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // DRAWN))) == 0).select("text").mapInArrow(single, "shingle bigint")
    often = drawn.groupBy("shingle").count().where(F.col("count") >= OFTEN).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    return np.sort(often.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))


def _dealt(batches: Iterator[pa.RecordBatch], length: int, percent: int, common, bits: int) -> Iterator[pa.RecordBatch]:
    """The part hashes of every set, packed by stretches of the hash range; each set once for a task."""
    seen: set[int] = set()
    for batch in _few(batches):
        rows = [s for s in shingle_sets(batch.column(0), length) if len(s)]
        new = {own: s for own, s in zip(_summary(rows)[1][:, 0].tolist(), rows) if own not in seen}
        seen.update(new)
        if new:
            keys = [part_hashes(s, percent, common.value) for s in new.values()]
            yield packed(np.concatenate(keys), np.repeat(np.fromiter(new, np.int64), [len(k) for k in keys]), bits)


def packed(parts: np.ndarray, sets: np.ndarray, bits: int) -> pa.RecordBatch:
    """Parts and their sets, one row for each stretch; the first ``bits`` bits of a part name its stretch."""
    stretches = (parts >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    order = np.argsort(stretches, kind="stable")
    found, first = np.unique(stretches[order], return_index=True)
    ends = np.append(first, len(order))
    low = parts[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PART_BYTES].tobytes()

    def column(data: bytes, width: int) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(data)])

    return pa.record_batch([pa.array(found), column(low, PART_BYTES), column(sets[order].tobytes(), 8)], ["stretch", "parts", "sets"])


def _meeting(stretch: pa.Table) -> pa.Table:
    """Each set that shares a part with others, beside the least of them."""
    low = np.frombuffer(b"".join(stretch.column("parts").to_pylist()), np.uint8).reshape(-1, PART_BYTES)
    sets = np.frombuffer(b"".join(stretch.column("sets").to_pylist()), np.int64)
    wide = np.zeros((len(low), 8), np.uint8)
    wide[:, :PART_BYTES] = low
    parts = wide.view("<u8").ravel()
    order = np.argsort(parts)
    parts, sets = parts[order], sets[order]
    first = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
    least = np.repeat(np.minimum.reduceat(sets, first), np.diff(np.append(first, len(sets))))
    other = sets != least
    return pa.table({"set": sets[other], "other": least[other]})


def _shingled(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in _few(batches):
        rows = list(shingle_sets(part.column("text"), length))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in rows])]).astype(np.int32)
        flat = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
        yield pa.record_batch([part.column("id"), part.column("size"), part.column("candidates"), part.column("blocks"),
                               pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                              ["id", "size", "candidates", "blocks", "shingles"])


def linked_in_tile(sets: list[np.ndarray], sides: np.ndarray, own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; enough of them, not every pair.

    ``sides`` is the block of each set and ``own`` marks those of the tile's
    own size band. Pairs are compared across the two blocks, or within the
    only one, if at least one set is of the own band.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = 1 << max(8, min(16, int(2 * sizes.max()).bit_length()))
    bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, s in zip(bitmaps, sets):
        place = (s >> np.uint64(20)) & np.uint64(bits - 1)
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    group = np.arange(len(sets))
    across, links = len(np.unique(sides)) > 1, []
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        others = others[(group[others] != group[i]) & (own[others] | own[i])]
        if across:
            others = others[sides[others] != sides[i]]
        if not len(others):
            continue
        # A bit that only one set has stands for a shingle that only this set has.
        only = np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(1, dtype=np.int64)
        theirs = np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - only, sizes[others] - theirs)
        for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)]:
            if group[j] == group[i]:
                continue
            same = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * same >= percent * (sizes[i] + sizes[j] - same):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _links(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.combine_chunks()
    lists = tile.column("shingles").combine_chunks()
    flat, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    sets = [flat[a:z] for a, z in zip(ends, ends[1:])]
    ids = tile.column("id").to_numpy()
    found = linked_in_tile(sets, tile.column("side").to_numpy(), tile.column("own").to_numpy(zero_copy_only=False), percent)
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def similar_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """(id, size, component) of every row: the set's size and the smallest id reachable by links."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sizes = written(texts.mapInArrow(functools.partial(_sized, length=length), "id bigint, size bigint, set bigint, check bigint"), "shingle-sets")
    classes = sizes.where("size > 0").groupBy("set", "check", "size").agg(F.min("id").alias("first"))

    total = sizes.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("shingles")).first()
    common = spark.sparkContext.broadcast(common_shingles(texts, total["rows"], length))
    bits = (total["shingles"] // STRETCH_SHINGLES).bit_length()
    dealt = texts.select("text").mapInArrow(functools.partial(_dealt, length=length, percent=percent, common=common, bits=bits),
                                            "stretch bigint, parts binary, sets binary")
    shared = dealt.groupBy("stretch").applyInArrow(_meeting, "set bigint, other bigint").distinct()
    groups = components(shared, "set", "other").select(F.col("node").alias("set"), F.col("component").alias("candidates"))

    band = F.floor(F.log("size") / band_width(percent)).cast("int")
    members = written(classes.join(groups, "set").select(F.col("first").alias("id"), "size", "candidates"), "candidates")
    # Sets of a band meet their own band and the one below.
    cells = members.select("candidates", "size", F.explode(F.array(band, band + 1)).alias("band"))
    blocks = cells.groupBy("candidates", "band").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    blocks = blocks.groupBy("candidates").agg(F.map_from_entries(F.collect_list(F.struct("band", "n_blocks"))).alias("blocks"))
    placed = members.join(blocks, "candidates").select("id", "size", "candidates", F.array(*[F.element_at("blocks", b) for b in (band, band + 1)]).alias("blocks"))
    candidates = members.count()
    if candidates <= FEW_CANDIDATES:
        placed = F.broadcast(placed)
    else:
        texts = flagged(texts, "id", members.select("id"), candidates, "candidate").where("candidate").drop("candidate")
    sets = texts.join(placed, "id").mapInArrow(functools.partial(_shingled, length=length), "id bigint, size bigint, candidates bigint, blocks array<int>, shingles array<bigint>")

    side = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    tiles = (
        sets.select("*", F.posexplode("blocks").alias("above", "n_blocks"))
        .select("id", "candidates", "shingles", (band + F.col("above")).alias("band"), (F.col("above") == 0).alias("own"), side.alias("side"), "n_blocks")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
        .withColumn("tile", F.struct(F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")))
    )

    def compared(tile: pa.Table) -> pa.Table:
        return _links(tile, percent)

    links = tiles.groupBy("candidates", "band", "tile").applyInArrow(compared, "a bigint, b bigint")
    joined = components(links).select(F.col("node").alias("first"), "component")
    return (
        sizes.join(classes, ["set", "check", "size"], "left").join(joined, "first", "left")
        .select("id", "size", F.coalesce("component", "first", "id").alias("component"))
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of similar ones: the one with the smallest id."""
    found = similar_classes(docs, key, text, length, percent)
    later = written(found.where(F.col("id") != F.col("component")).select("id").distinct(), "later-copies")
    # Most documents stay and are told so without a shuffle of their texts.
    name = free_name(docs, "copy")
    marked = flagged(docs, key, later, later.count(), name)
    unsure = marked.where(F.col(name)).join(later, F.col(key) == later["id"], "left_anti")
    return marked.where(~F.col(name)).unionByName(unsure).drop(name)
