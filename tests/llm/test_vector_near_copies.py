import numpy as np

from koinonia.llm import vector_near_copies as vn


def made_up(seed, n=1200, size=16):
    """Made-up vectors: clusters of near-copies, exact copies, and odd rows."""
    r = np.random.default_rng(seed)
    rows = []
    while len(rows) < n:
        base = r.standard_normal(size)
        for _ in range(r.choice([1, 2, 9])):
            v = base + r.standard_normal(size) * r.choice([0, 0.1, 0.2])
            rows.append((len(rows), (v * r.choice([1, 3])).tolist(), int(r.integers(0, 2))))
    odd = [None, [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0] * size, [1.0] * size, [1.0, 1.0], [], [float("inf")] + [1.0] * (size - 1)]
    return rows + [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(9100, [1.0] * size, None), (9101, [1.0] * size, 0)]


def brute_force(rows, least=0.98):
    links = {i: set() for i, _, _ in rows}
    for size in {len(v) for _, v, _ in rows if v}:
        fit = [(i, v, g) for i, v, g in rows if v and len(v) == size and g is not None and None not in v and np.isfinite(v).all() and np.any(v)]
        x = np.array([v for _, v, _ in fit])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        cosine = x @ x.T
        for a in range(len(fit)):
            links[fit[a][0]] = {fit[b][0] for b in np.flatnonzero(cosine[a] >= least) if b != a and fit[a][2] == fit[b][2]}
    root = {}
    for i in sorted(links):
        todo = [i] if i not in root else []
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += links[j]
    return {i: (len(links[i]), root[i]) for i in links}


def recall(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component"]) for r in vn.near_copies(frame).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert all(got[i] == want[i] for i in want if i >= 9000)
    return sum(n for n, _ in got.values()) / sum(n for n, _ in want.values()), np.mean([got[i] == want[i] for i in want])


def test_finds_the_links_that_comparing_all_pairs_finds(spark):
    links, rows = recall(spark, made_up(1))
    assert links > 0.99 and rows > 0.99


def test_cut_groups_and_blocks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(vn, "CELL", 40)
    links, rows = recall(spark, made_up(2))
    assert links > 0.98 and rows > 0.98


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vn.near_copies(empty).count() == 0
