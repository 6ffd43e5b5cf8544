import numpy as np
import pytest

from koinonia.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, size string"


def made_up(seed, count=600, size=6):
    """Made-up vectors in clumps, many of them equal, with odd rows among them."""
    r = np.random.default_rng(seed)
    clumps = r.standard_normal((8, size))
    rows = [(i, np.round(clumps[r.integers(8)] + 0.3 * r.standard_normal(size), 1).tolist(), int(r.integers(0, 3))) for i in range(count)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] * size, [float("inf")] * size, [1.0, 2.0], [1.0, 2.1], [2.0, 2.0], []]
    return rows + [(5000 + 10 * i, v, i % 2) for i, v in enumerate(odd)] + [(5200, [1.0] * size, None), (5210, [1.0] * size, 77)]


def brute_force(rows, every, low=50, high=95):
    fit = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), g) for i, v, g in rows if v and g is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for anchor, a, label in fit:
        if anchor % every == 0:
            found = sorted((-int(a @ x), i, g) for i, x, g in fit if len(x) == len(a) and i != anchor)
            for p, positive, _ in [f for f in found if f[2] == label][:5]:
                near = [(i, -s) for s, i, g in found if g != label and -low * p <= -100 * s <= -high * p][:3]
                out |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("seed,members,block,step", [(1, 2000, 20_000, 4000), (2, 7, 150, 20)])
def test_equals_brute_force(spark, monkeypatch, seed, members, block, step):
    for name, value in (("MEMBERS", members), ("BLOCK", block), ("STEP", step)):
        monkeypatch.setattr(hn, name, value)
    rows = made_up(seed)
    got = [tuple(r) for r in hn.mine(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA), every=10).collect()]
    want = brute_force(rows, 10)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_large_scores_are_exact():
    a = np.array([[2**30, 1]])
    assert hn.scores(a, a)[0, 0] == 2**60 + 1


def test_repeated_ids_count_once_and_an_empty_table_passes(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.75, 0.0], 2, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r)[:4] for r in hn.mine(frame).collect()] == [(0, 1, 1, 2)]
    assert hn.mine(frame.limit(0)).count() == 0
