import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from koinonia.llm import repeated_passages as rp


def brute_force(rows):
    """Per document, the words covered by fifty-word windows found elsewhere, and those found earlier."""
    seen, texts = defaultdict(set), {}
    for i, text in rows:
        w = texts[i] = (text or "").split()
        for j in range(len(w) - rp.LENGTH + 1):
            seen[tuple(w[j : j + rp.LENGTH])].add(i)
    out = {}
    for i, w in texts.items():
        shared, later = set(), set()
        for j in range(len(w) - rp.LENGTH + 1):
            owners = seen[tuple(w[j : j + rp.LENGTH])]
            if len(owners) > 1:
                shared |= set(range(j, j + rp.LENGTH))
                if i != min(owners):
                    later |= set(range(j, j + rp.LENGTH))
        if shared:
            out[i] = shared, later
    return out


def covered(spans):
    return {w for s in spans for w in range(s["first"], s["end"])}


def made_up(seed):
    """Made-up texts with passages of 45 to 120 words in common, some cut short at either end."""
    random.seed(seed)
    fresh = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    passages, rows = [fresh(n) for n in (45, 49, 50, 51, 70, 120)], []
    for i in range(120):
        text = fresh(random.choice([0, 5, 60]))
        for _ in range(random.randint(0, 2)):
            p = random.choice(passages)
            a = random.choice([0, 0, 5])
            text += p[a : len(p) - random.choice([0, 0, 7])] + fresh(random.choice([0, 3, 30]))
        rows.append((i, " ".join(text)))
    return rows + [(200, None), (201, ""), (202, "same " * 300), (203, rows[5][1]), (204, "same " * 80)]


def test_equals_brute_force(spark, documents):
    rows = made_up(1)
    got = {r["id"]: (covered(r["shared"]), covered(r["later"])) for r in rp.repeated_passages(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_common_openings_are_compared_with_all_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(rp, "TOGETHER", 5)
    rows = made_up(2)
    got = {r["id"]: (covered(r["shared"]), covered(r["later"])) for r in rp.repeated_passages(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_cut_repeats_leaves_each_passage_once(spark, documents):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"A start.\n{passage}\nan end é"), (2, f"other  words {passage} here"), (3, passage), (4, None), (5, "short"), (6, "")]
    kept = rp.cut_repeats(documents(rows).withColumn("cut", F.lit("mine")))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "cut"]
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: rows[0][1], 2: "other  words here", 4: None, 5: "short", 6: ""}


def test_rows_that_share_an_id(spark, documents):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage), (2, f"{'x ' * 40}{passage}"), (2, "short"), (2, None)]
    assert {r["id"] for r in rp.repeated_passages(documents(rows)).collect()} == {1, 2}


def test_rows_that_share_an_id_keep_their_own_suffixes(spark, documents):
    """Two long rows of one document: places of the one mean nothing in the other."""
    passage, start = " ".join(f"p{i}" for i in range(60)), " ".join(f"s{i}" for i in range(40))
    rows = [(1, f"{start} {passage}"), (2, f"{start} {passage}"), (2, " ".join(f"s{i}" for i in range(49))), (3, f"{start} {' '.join(f'q{i}' for i in range(60))}")]
    assert {r["id"]: covered(r["shared"]) for r in rp.repeated_passages(documents(rows)).collect()} == {1: set(range(100)), 2: set(range(100))}


def test_sorted_suffixes_give_all_partners():
    """The best partners to the left and to the right need not be neighbours in the order."""
    hashes = np.random.default_rng(1).integers(1, 2**63, 500, dtype=np.uint64)
    opening, left, right = hashes[:20], hashes[20:50], hashes[50:80]
    other = iter(np.split(hashes[80:440], 12))
    texts = [np.concatenate(t) for t in ((left, opening, right), (left, opening, next(other)), (next(other), opening, right), (next(other), opening, next(other)))]
    first = np.cumsum([0] + [len(t) for t in texts])
    before, after = rp.contexts(np.concatenate(texts), first[:-1] + 30, first[:-1], first[1:])
    order = np.lexsort(after.T[::-1])
    shared, later = rp.compared(np.zeros(4, np.int64), order, before[order], after[order])
    assert dict(zip(order.tolist(), shared.tolist())) == {0: 1 | 1 << 30, 1: 1, 2: 1 << 30, 3: 0}
    assert dict(zip(order.tolist(), later.tolist())) == {0: 0, 1: 1, 2: 1 << 30, 3: 0}


def test_empty_table(spark, documents):
    assert rp.repeated_passages(documents([(1, "x")]).limit(0)).count() == 0
