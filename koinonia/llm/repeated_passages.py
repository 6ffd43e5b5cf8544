"""Find and remove long passages that occur in several documents.

A sparse suffix array: of all places where a suffix could start, only those are
kept whose next ``GRAM`` words hash lowest within a stretch of text. The choice
depends on the words alone, so two copies of a passage of ``LENGTH`` words keep
a suffix at the same place. The suffixes are sorted by their words. Neighbours in
that order are compared to see how far they agree, which gives for every length
the stretch of suffixes that share it; within a stretch, matches are extended to
the left. Matches around neighbouring places of a text join into whole passages.

Only suffixes with a partner in another document are sorted. An opening found
very often is split over several groups. Each group then gives the least and the
greatest document of every passage, these are merged over all groups, and the
groups are judged by the merged values, so the split changes no result.

Words are compared by running hashes of 32 bits a word. Two texts that part at
some word can be taken to agree in that one word too, with a chance of one in
four billion.

Defined cases: null and short texts have no passages; rows that share an id
count as one document, so repeats within it are left alone; the document with
the smallest id keeps a passage; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from koinonia.llm.common import SPACES, flagged, free_name, written
from koinonia.llm.word_hashes import mixed, runs, words

# Words in the shortest passage that counts, and words by which suffixes are found.
LENGTH = 50
GRAM = 20
# Words that a passage of this length can extend to either side of a suffix's opening.
SIDE = LENGTH - GRAM
# Suffixes with one opening that are compared at a time.
TOGETHER = 50_000


def openings(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the kept suffixes, and the hashes of their first words."""
    grams = runs(hashes, GRAM)
    if len(grams) <= SIDE:
        return np.zeros(0, np.int64), grams[:0]
    windows = np.lib.stride_tricks.sliding_window_view(grams, SIDE + 1)
    places = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return places, grams[places]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, hashes, _, _, edges in words(batch.column(1)):
            found = [openings(hashes[a:z]) for a, z in zip(edges, edges[1:])]
            counts = [len(places) for places, _ in found]
            yield pa.record_batch([
                pa.array(np.repeat(ids[row : row + len(found)], counts)),
                pa.array(np.concatenate([places for places, _ in found]).astype(np.int32)),
                pa.array(np.concatenate([grams for _, grams in found]).view(np.int64)),
            ], ["id", "place", "opening"])


def contexts(hashes: np.ndarray, places: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hashes of the ``SIDE`` words before and after the opening at each place; 0 outside its text.

    They start from the opening, as rows that share an id are also asked for places of one another.
    """
    sides, whole, opening = [], places + GRAM <= end, np.zeros(len(places), np.uint64)
    for i in range(GRAM):
        opening = mixed(opening + hashes[np.where(whole, places + i, 0)])
    for start, step in ((places - 1, -1), (places + GRAM, 1)):
        total, side = opening, np.zeros((len(places), SIDE), np.uint32)
        for i in range(SIDE):
            at = start + step * i
            inside = whole & (at >= first) & (at < end)
            total = mixed(total + hashes[np.where(inside, at, 0)])
            side[:, i] = np.where(inside, np.maximum(total >> np.uint64(32), np.uint64(1)), 0)
        sides.append(side)
    return sides[0], sides[1]


def _packed(side: np.ndarray) -> pa.Array:
    ends = np.arange(len(side) + 1, dtype=np.int32) * (4 * SIDE)
    return pa.Array.from_buffers(pa.binary(), len(side), [None, pa.py_buffer(ends), pa.py_buffer(side)])


def _side(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint32).reshape(-1, SIDE)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix with a partner, with the words around its opening."""
    for batch in batches:
        ids, lists = batch.column("id").to_numpy(), batch.column("suffixes")
        for row, hashes, _, _, edges in words(batch.column("text")):
            own = lists.slice(row, len(edges) - 1)
            counts, suffixes = pc.list_value_length(own).to_numpy(), own.flatten()
            first, end = np.repeat(edges[:-1], counts), np.repeat(edges[1:], counts)
            before, after = contexts(np.append(hashes, np.uint64(0)), first + suffixes.field("place").to_numpy(), first, end)
            yield pa.record_batch([pa.array(np.repeat(ids[row : row + len(own)], counts)), *(suffixes.field(name) for name in ("place", "group", "common")),
                                   _packed(before), _packed(after)], ["id", "place", "group", "common", "before", "after"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that arrive in the order of their group, cut only between groups."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("group").to_numpy()
        last = int(np.searchsorted(groups, groups[-1]))
        if last or (rest and rest[0].column("group")[0].as_py() != groups[0]):
            if complete := [b for b in (*rest, batch.slice(0, last)) if b.num_rows]:
                yield pa.Table.from_batches(complete)
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def lengths(side: np.ndarray) -> np.ndarray:
    """A hash of the first 0, 1, ... ``SIDE`` words of a side; 0 where the text has fewer."""
    wide = np.ones((len(side), SIDE + 1), np.uint64)
    wide[:, 1:] = side
    # The words up to the one before count once more, so that only the last can be mistaken.
    wide[:, 2:] += side[:, :-1].astype(np.uint64) << np.uint64(32)
    wide[:, 1:][side == 0] = 0
    return wide


def compared(groups: np.ndarray, ids: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sorted suffix, bit sets of the passages that are in another document, and in an earlier one.

    Bit n stands for the passage that ends n words after the opening.
    """
    shared, later = np.zeros((2, len(ids)), np.int64)
    if not len(ids):
        return shared, later
    # Words after the opening in which neighbours agree.
    agree = np.where(groups[1:] == groups[:-1], np.logical_and.accumulate(after[1:] == after[:-1], 1).sum(1), -1)
    left, right = lengths(before)[:, ::-1], lengths(after)
    for n in range(SIDE + 1):
        stretch = np.concatenate([[0], np.cumsum(agree < n)]).astype(np.uint64)
        match = mixed(mixed(stretch) + left[:, n])
        order = np.argsort(match)
        ordered, owners = match[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sizes = np.diff(np.append(first, len(ids)))
        least, most = (np.repeat(f.reduceat(owners, first), sizes) for f in (np.minimum, np.maximum))
        whole = (left[order, n] != 0) & (right[order, n] != 0)
        shared[order] |= (whole & (least != most)).astype(np.int64) << n
        later[order] |= (whole & (least != owners)).astype(np.int64) << n
    return shared, later


_HANDED_ON = ["id", "place", "shared", "later", "group", "common", "before", "after"]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within whole groups; suffixes with a common opening are handed on with their surroundings."""
    for whole in _whole_groups(batches):
        common = whole.filter(whole.column("common").is_valid())
        if common.num_rows:
            none = pa.array(np.zeros(common.num_rows, np.int64))
            yield from pa.table([*common.select(["id", "place"]).columns, none, none, *common.select(_HANDED_ON[4:]).columns], _HANDED_ON).to_batches()
        table = whole.filter(whole.column("common").is_null())
        ids = table.column("id").to_numpy()
        shared, later = compared(table.column("group").to_numpy(), ids, _side(table, "before"), _side(table, "after"))
        found = shared != 0
        columns = [pa.array(c[found]) for c in (ids, table.column("place").to_numpy(), shared, later)]
        nothing = [pa.nulls(int(found.sum()), kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary())]
        yield from pa.table([*columns, *nothing], _HANDED_ON).to_batches()


def _passages(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Hashes of the passages around each common opening, by the words after it; 0 where the text is too short for one."""
    left, right = lengths(_side(table, "before"))[:, ::-1], lengths(_side(table, "after"))
    opening = table.column("common").to_numpy().view(np.uint64)[:, None]
    return np.where((left != 0) & (right != 0), mixed(mixed(mixed(opening) + left) + right), np.uint64(0))


def bounds(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage once, in order, with the least and the greatest document that has it."""
    flat = keys.ravel()
    order = np.argsort(flat, kind="stable")
    order = order[np.searchsorted(flat[order], np.uint64(1)) :]
    flat, owners = flat[order], np.repeat(ids, SIDE + 1)[order]
    if not len(flat):
        return flat, owners, owners
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    return flat[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage of each group with the least and the greatest document; a group may come in several pieces."""
    for batch in batches:
        groups, ids, keys = batch.column("group").to_numpy(), batch.column("id").to_numpy(), _passages(batch)
        for group in np.unique(groups):
            own = groups == group
            passage, least, most = bounds(keys[own], ids[own])
            yield pa.record_batch([pa.array(np.full(len(passage), group)), pa.array(passage.view(np.int64)), pa.array(least), pa.array(most)],
                                  ["group", "passage", "least", "most"])


def _judged(suffixes: pa.Table, known: pa.Table) -> pa.Table:
    """Suffixes of one group by the passages that several documents have, with the first document of each."""
    ids, keys, passage = suffixes.column("id").to_numpy(), _passages(suffixes), known.column("passage").to_numpy().view(np.uint64)
    shared, later = np.zeros((2, len(ids)), np.int64)
    if len(passage):
        order = np.argsort(passage)
        at = np.minimum(np.searchsorted(passage[order], keys), len(passage) - 1)
        found, bits = passage[order][at] == keys, np.int64(1) << np.arange(SIDE + 1)
        shared = (found * bits).sum(1)
        later = ((found & (known.column("least").to_numpy()[order][at] != ids[:, None])) * bits).sum(1)
    kept = shared != 0
    return pa.table([pa.array(c[kept]) for c in (ids, suffixes.column("place").to_numpy(), shared, later)], _HANDED_ON[:4])


def _spans(places: np.ndarray, shifts: np.ndarray) -> list[dict[str, int]]:
    """Passages as first word and end, overlapping ones joined."""
    starts = np.unique((places[:, None] - SIDE + np.arange(SIDE + 1))[(shifts[:, None] >> np.arange(SIDE + 1)) & 1 == 1])
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > LENGTH)
    firsts, lasts = starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])]
    return [{"first": int(a), "end": int(z) + LENGTH} for a, z in zip(firsts, lasts)]


_SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("end", IntegerType())]))


@F.arrow_udf(StructType([StructField("shared", _SPANS), StructField("later", _SPANS)]))
def _joined(found: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    rows = []
    for own in found:
        places = own.values.field("place").to_numpy().astype(np.int64)
        rows.append({name: _spans(places, own.values.field(name).to_numpy()) for name in ("shared", "later")})
    return pa.array(rows, pa.struct([("shared", kind), ("later", kind)]))


_FOUND = "id bigint, place int, shared bigint, later bigint"
# A common opening is named, so that its passages can be told from those of others.
_AROUND = "group bigint, common bigint, before binary, after binary"


def _merged(found: DataFrame) -> DataFrame:
    """Judge the suffixes that were handed on by the passages of all groups."""
    around = found.where("common is not null").select("id", "place", "group", "common", "before", "after")
    bounded = around.mapInArrow(_bounded, "group bigint, passage bigint, least bigint, most bigint")
    merged = bounded.groupBy("passage").agg(F.min("least").alias("least"), F.max("most").alias("most"), F.collect_set("group").alias("groups"))
    known = merged.where("least != most").select("passage", "least", F.explode("groups").alias("group"))
    judged = around.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(_judged, _FOUND)
    return found.where("common is null").select(judged.columns).unionByName(judged)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, shared, later) of every document that shares a passage with another one.

    Both lists hold spans of words: all passages found elsewhere, and those
    that an earlier document has too.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    suffixes = written(texts.mapInArrow(_suffixes, "id bigint, place int, opening bigint"), "suffixes")
    # Written by itself, so that Spark can split a very common opening in the join.
    counted = suffixes.groupBy("opening").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), F.max("id").alias("most"))
    partners = written(counted.where("least != most").select("opening", "n"), "partners")
    common = F.col("n") > TOGETHER
    part = F.pmod(F.xxhash64("id", "place"), F.ceil(F.col("n") / TOGETHER))
    group = F.when(common, F.xxhash64("opening", part)).otherwise(F.col("opening"))
    paired = suffixes.join(partners, "opening").select("id", F.struct("place", group.alias("group"), F.when(common, F.col("opening")).alias("common")).alias("suffix"))
    by_text = paired.groupBy("id").agg(F.collect_list("suffix").alias("suffixes"))
    around = texts.join(by_text, "id").mapInArrow(_surroundings, f"id bigint, place int, {_AROUND}")
    ordered = around.repartition("group").sortWithinPartitions("group", "after")
    found = ordered.mapInArrow(_matched, f"{_FOUND}, {_AROUND}")
    if not partners.where(common).isEmpty():
        found = _merged(written(found, "passages"))
    spans = found.groupBy("id").agg(F.collect_list(F.struct("place", "shared", "later")).alias("found")).select("id", _joined("found").alias("spans"))
    return spans.select("id", "spans.shared", "spans.later")


@F.arrow_udf(StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows, cut = texts.to_pylist(), spans.to_pylist()
    for row, _, starts, _, edges in words(texts):
        for i, (a, z) in enumerate(zip(edges, edges[1:]), row):
            if cut[i]:
                data, places = rows[i].encode(), np.append(starts[a:z], len(rows[i].encode()))
                kept, at = [], 0
                for span in cut[i]:
                    kept.append(data[at : places[span["first"]]])
                    at = places[min(span["end"], z - a)]
                rows[i] = b"".join([*kept, data[at:]]).decode()
    return pa.array(rows, pa.string())


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without passages that an earlier document has too; texts left empty go."""
    name, flag = free_name(docs, "cut"), free_name(docs, "repeats")
    later = written(repeated_passages(docs, key, text).where(F.size("later") > 0).select("id", "later"), "later-passages")
    # Most texts have nothing to cut and are told so without a shuffle; only the others travel to Python.
    marked = flagged(docs, key, later.select("id"), later.count(), flag)
    joined = marked.where(F.col(flag)).join(later.select(F.struct("id", "later").alias(name)), F.col(key) == F.col(name)["id"], "left")
    has = F.col(name).isNotNull()
    cut = joined.withColumn(text, F.when(has, _without(F.when(has, F.col(text)), F.col(name)["later"])).otherwise(F.col(text)))
    kept = cut.where(~has | (F.btrim(F.col(text), F.lit(SPACES)) != ""))
    return marked.where(~F.col(flag)).select(*docs.columns).unionByName(kept.select(*docs.columns))
