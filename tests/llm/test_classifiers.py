"""Both classifiers on made-up texts: held-out accuracy, odd rows and gradients."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from koinonia.llm import labelled, passage_quality, toxicity
from koinonia.llm.labelled import sigmoid

ODD = [None, "", " \n ", "one", "x" * 5000, "é 漢字 " * 400]


def made_up(seed, n=700):
    """Made-up texts: a third hold a few insults, a third of them end in strings of symbols."""
    r = random.Random(seed)
    common = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(400)]
    texts, toxic, good = [], [], []
    for _ in range(n):
        text = [r.choice(common) for _ in range(r.choice([20, 90, 300]))]
        toxic.append(r.random() < 0.33)
        good.append(r.random() < 0.67)
        if toxic[-1]:
            for _ in range(3):
                text[r.randrange(len(text))] = r.choice(["Zounds", "varlet,", "KNAVE"])
        if not good[-1]:
            text = [w + r.choice(["###", "%%", "&&&"]) if i % 2 else w for i, w in enumerate(text)]
        texts.append(" ".join(text))
    return pa.array(texts, pa.string()), np.array(toxic, float), np.array(good, float)


@pytest.mark.parametrize("model,label", [(toxicity, 1), (passage_quality, 2)])
def test_held_out_accuracy(model, label):
    seen, fresh = made_up(1), made_up(1, 900)
    network = model.train(seen[0], seen[label])
    scores = sigmoid(network.scores(fresh[0]))[700:]
    assert ((scores >= 0.5) == fresh[label][700:]).mean() > 0.95


@pytest.mark.parametrize("model", [toxicity, passage_quality])
def test_odd_texts_and_batches_score_alike(model):
    texts, toxic, good = made_up(2, 200)
    network = model.train(texts, toxic if model is toxicity else good)
    rows = pa.array(ODD + texts.to_pylist()[:50], pa.string())
    together = network.scores(rows)
    alone = np.concatenate([network.scores(rows[i : i + 1]) for i in range(len(rows))])
    assert np.isfinite(together).all()
    np.testing.assert_allclose(together, alone, atol=1e-3)


@pytest.mark.parametrize("model", [toxicity, passage_quality])
@pytest.mark.parametrize("labels,share", [([], 0.5), ([1.0, 1.0, 1.0], 3.5 / 4)])
def test_without_labels_of_both_kinds(model, labels, share):
    network = model.train(pa.array(["a b"] * len(labels), pa.string()), np.array(labels))
    assert sigmoid(network.scores(pa.array(["x", None], pa.string()))) == pytest.approx([share, share])


def test_quality_gradient():
    texts, _, good = made_up(3, 12)
    (_, features, bounds), = passage_quality.passages(texts)
    net = passage_quality.Network(features.mean(0), features.std(0) + 0.01)
    slopes = net.slopes(features, bounds, good)

    def loss():
        p = sigmoid(net.forward(features, bounds)["score"])
        return -(good * np.log(p) + (1 - good) * np.log(1 - p)).mean()

    for name, value in net.values.items():
        i = tuple(0 for _ in value.shape)
        before = value[i]
        value[i] = before + 1e-4
        up = loss()
        value[i] = before - 1e-4
        down = loss()
        value[i] = before
        assert slopes[name][i] == pytest.approx((up - down) / 2e-4, abs=1e-5)


def test_sample_leaves_out_held_out_rows(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(60)] + [(60, None)])
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(61)] + [(5, None, None)], "doc_id bigint, quality int, toxic int")
    texts, found = labelled.sample(docs, labels, "toxic")
    allowed = docs.where(~labelled.held_out(F.col("doc_id"))).select("text").collect()
    assert sorted(texts.to_pylist()) == sorted(r["text"] or "" for r in allowed)
    assert len(labelled.sample(docs, labels, "toxic", size=7)[1]) == 7
    assert set(found) == {0.0, 1.0}
