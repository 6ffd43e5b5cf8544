import hashlib
import random

import pytest

from koinonia.llm import prefix_trie as pt

SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>, depth string"


def brute_force(rows):
    members = {}
    for ident, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((ident, len(turns) == depth))
    out = set()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(o[:-1] == leaf for o in members if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(i) for i, here in sorted(own) if here)
        parent = min(members[node[:-1]])[0] if node else None
        out.add((min(own)[0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed, count=400):
    """Made-up conversations: many begin alike, one is had by a third of all people, some are long."""
    r = random.Random(seed)
    hot = [("user", "hello"), ("assistant", "good day")]
    rows = [(i, hot if r.random() < 0.33 else [("user", r.choice("ab")), *[(r.choice(["user", None]), r.choice(["x", "yy", None]))] * r.choice([0, 1, 2, 30])][: r.choice([0, 1, 3, 40])])
            for i in r.sample(range(-50, 3000), count)]
    return [*rows, (5000, None), (5001, [("user", "hello")]), (5002, hot * 12), (5003, hot * 12)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(pt, "SPLITTER_TURNS", 3)
    rows = made_up(seed)
    frame = spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in pt.prefix_trie(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_pieces_of_ids_and_nodes_join(monkeypatch):
    """One shard after another, handed on in small pieces, as a task does it."""
    import pyarrow as pa

    monkeypatch.setattr(pt, "IDS_TOGETHER", 3)
    monkeypatch.setattr(pt, "TOGETHER", 5)
    skeleton = pt.Skeleton([([1, 1], 9)])
    rows = [(0, i, [1, 1], [4]) for i in range(8)] + [(1, i, [1, 1], [4]) for i in range(10, 15)] + [(1, 20, [1, 1, 2, 2], [4, 5])]
    batch = pa.RecordBatch.from_pylist([dict(zip(("shard", "id", "path", "lengths"), r)) for r in rows])
    out = [row for part in pt.read_shards(iter([batch]), skeleton) for row in part.to_pylist()]
    ids = sorted((r["place"], r["shard"], r["piece"], r["ids"]) for r in out if r["ids"])
    assert ",".join(i for *_, i in ids) == ",".join(map(str, [*range(8), *range(10, 15)]))
    assert [r["n_convs"] for r in out if r["place"] == 0 and not r["ids"]] == [8, 6]
    assert [(r["conv_id"], r["above"], r["depth"]) for r in out if r["place"] is None] == [(20, 1, 2)]


def test_empty_table(spark):
    assert pt.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
