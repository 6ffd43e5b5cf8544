import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from koinonia.llm import jaccard_join
from koinonia.llm.common import flagged


def brute_force(rows, length, percent):
    """Component of every row, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        w = re.findall("[^ \t-\r]+", low)
        sets[i] = {tuple(w[j : j + length]) for j in range(max(1, len(w) - length + 1))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def near_copies(seed, count=150):
    """Made-up texts: families of a base text with some words replaced, and a passage that most share."""
    random.seed(seed)
    word = lambda: "".join(random.choice("abcdefg") for _ in range(4))
    shared, rows = [word() for _ in range(30)], []
    while len(rows) < count:
        base = [word() for _ in range(random.choice([3, 8, 40, 90]))] + shared * random.randint(0, 1)
        for _ in range(random.choice([1, 1, 4, 12])):
            text = list(base)
            for _ in range(random.randint(0, 4)):
                text[random.randrange(len(text))] = word()
            rows.append(" ".join(text))
    odd = [None, "", " \n", "One", "one", "ONE ", "É a b c", "é a b c", "a b c d", "a  b\tc\nd"]
    return list(enumerate(odd + rows, 10))


@pytest.mark.parametrize("seed,length,percent", [(1, 4, 85), (2, 5, 80), (3, 2, 50)])
def test_equals_brute_force(spark, documents, seed, length, percent):
    rows = near_copies(seed)
    got = jaccard_join.similar_classes(documents(rows), length=length, percent=percent).collect()
    assert {r["id"]: (r["size"], r["component"]) for r in got} == brute_force(rows, length, percent)


def test_large_bands_are_cut_into_tiles(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    rows = near_copies(4)
    got = jaccard_join.similar_classes(documents(rows + rows[:20]), length=4, percent=85).distinct().collect()
    assert {r["id"]: (r["size"], r["component"]) for r in got} == brute_force(rows, 4, 85)


def test_keep_first_keeps_one_of_each_group(spark, documents):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents([(3, text), (1, text + " more"), (2, "something else"), (4, None)])
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4]


def test_empty_table(spark, documents):
    assert jaccard_join.similar_classes(documents([]).limit(0)).count() == 0


def test_many_candidates_are_joined_alike(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW_CANDIDATES", 0)
    monkeypatch.setattr(jaccard_join, "STRETCH_SHINGLES", 500)
    rows = near_copies(5)
    got = jaccard_join.similar_classes(documents(rows), length=4, percent=85).collect()
    assert {r["id"]: (r["size"], r["component"]) for r in got} == brute_force(rows, 4, 85)


def test_parts_take_few_bytes_in_a_shuffle():
    random.seed(6)
    parts = np.array([random.getrandbits(64) for _ in range(5_000)] * 2, np.uint64)
    rows = jaccard_join.packed(parts, np.repeat([7, -3], 5_000), bits=3)
    assert rows.num_rows == 8 and rows.nbytes < 15 * len(parts)
    met = [jaccard_join._meeting(pa.Table.from_batches([rows.slice(i, 1)])).to_pydict() for i in range(8)]
    assert sum(len(m["set"]) for m in met) == 5_000 and {x for m in met for x in m["set"]} == {7} and {x for m in met for x in m["other"]} == {-3}


def test_most_rows_are_told_apart_without_a_shuffle(spark):
    rows, ids = spark.range(20_000).withColumn("text", F.lit("x")), spark.range(0, 40_000, 100).toDF("some")
    marked = flagged(rows, "id", ids, ids.count(), "maybe")
    found = {r["id"] for r in marked.where("maybe").collect()}
    assert marked.columns == ["id", "text", "maybe"] and marked.count() == 20_000
    assert set(range(0, 20_000, 100)) <= found and len(found) < 3_000
