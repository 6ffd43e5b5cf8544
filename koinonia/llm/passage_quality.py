"""Document quality by attention over passages (multiple-instance learning).

A label says whether a whole document is good, not which part makes it so.
Every passage of ``PASSAGE`` words is encoded by itself: the mix of its
characters, the length of its words and how often they repeat pass through a
learned layer. Gated attention, learned from the document labels alone, weighs
the passages, and the document is scored by the weighted sum of their codes.
Trained in numpy on a bounded sample of labelled documents.

Defined cases: a null or blank text is one empty passage, scored like any
other; without labels of both kinds every text gets the share of good labels
(one half without any label).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from koinonia.llm.labelled import Adam, calibrated, sigmoid
from koinonia.llm.word_hashes import words

PASSAGE = 64
CODE, GATE = 16, 8
EPOCHS, BATCH = 40, 128

# Kinds of characters: white space, small and capital letters, digits, each other ASCII character, all else.
_KINDS = np.array([
    0 if i in (9, 10, 11, 12, 13, 32) else 1 if chr(i).islower() and i < 128 else 2 if chr(i).isupper() and i < 128
    else 3 if 48 <= i < 58 else 4 + i % 32 if i < 128 else 36
    for i in range(256)
])
N_KINDS = 37
N_FEATURES = N_KINDS + 5


def passages(texts: pa.Array):
    """Features of every passage and the edges of each text's passages, for some texts at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for row, hashes, starts, ends, edges in words(texts):
        sizes = np.diff(edges)
        counts = np.maximum(1, -(-sizes // PASSAGE))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        docs = np.repeat(np.arange(len(sizes)), counts)
        first = edges[docs] + (np.arange(len(docs)) - bounds[docs]) * PASSAGE
        n = np.minimum(edges[docs + 1] - first, PASSAGE)
        # A passage reaches from its first word to the next passage, or to the end of the text.
        begin, shift = offsets[row], offsets[row : row + len(sizes)] - offsets[row]
        at = np.append(starts + np.repeat(shift, sizes), 0)[np.minimum(first, len(starts))]
        opening = np.where(first == edges[docs], shift[docs], at)
        data = whole[begin : offsets[row + len(sizes)]]
        lengths = np.diff(np.append(opening, len(data)))
        kinds = np.bincount(np.repeat(np.arange(len(docs)), lengths) * N_KINDS + _KINDS[data], minlength=len(docs) * N_KINDS).reshape(-1, N_KINDS)

        place = first[:, None] + np.arange(PASSAGE)
        inside = np.arange(PASSAGE) < n[:, None]
        own = np.where(inside, np.append(hashes, 0)[np.minimum(place, len(hashes))], np.arange(PASSAGE, dtype=np.uint64))
        again = (own[:, 1:] == own[:, :-1]).sum(1)
        own.sort(axis=1)
        repeated = (own[:, 1:] == own[:, :-1]).sum(1)
        some = np.maximum(1, n)
        sums = np.concatenate([[0], np.cumsum(ends - starts)])
        extra = np.stack([again / some, repeated / some, (sums[first + n] - sums[first]) / some / 10, n / PASSAGE, (n == 0) * 1.0], 1)
        yield row, np.concatenate([kinds / np.maximum(1, lengths)[:, None], extra], 1).astype(np.float32), bounds


class Network:
    """Encoder, gated attention and scorer."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.standard_normal(shape) / np.sqrt(shape[0])
        self.mean, self.spread = mean, spread
        self.values = {"encode": draw(N_FEATURES, CODE), "base": np.zeros(CODE), "look": draw(CODE, GATE), "gate": draw(CODE, GATE),
                       "weigh": draw(GATE), "out": draw(CODE), "bias": np.zeros(1)}
        self.slope, self.offset = 1.0, 0.0

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        v, docs = self.values, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        code = np.tanh(x @ v["encode"] + v["base"])
        look, gate = np.tanh(code @ v["look"]), sigmoid(code @ v["gate"])
        weight = np.exp((look * gate) @ v["weigh"])
        weight /= np.add.reduceat(weight, bounds[:-1])[docs]
        pooled = np.add.reduceat(weight[:, None] * code, bounds[:-1])
        return {"x": x, "code": code, "look": look, "gate": gate, "weight": weight, "docs": docs, "pooled": pooled, "score": pooled @ v["out"] + v["bias"]}

    def slopes(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log loss over some documents."""
        v, f = self.values, self.forward(features, bounds)
        docs, code, weight = f["docs"], f["code"], f["weight"]
        wrong = (sigmoid(f["score"]) - labels) / len(labels)
        d_pooled = (wrong[:, None] * v["out"])[docs]
        d_weight = (code * d_pooled).sum(1)
        d_log = weight * (d_weight - np.add.reduceat(weight * d_weight, bounds[:-1])[docs])
        d_look = d_log[:, None] * v["weigh"] * f["gate"] * (1 - f["look"] ** 2)
        d_gate = d_log[:, None] * v["weigh"] * f["look"] * f["gate"] * (1 - f["gate"])
        d_code = (weight[:, None] * d_pooled + d_look @ v["look"].T + d_gate @ v["gate"].T) * (1 - code**2)
        return {"encode": f["x"].T @ d_code, "base": d_code.sum(0), "look": code.T @ d_look, "gate": code.T @ d_gate,
                "weigh": (f["look"] * f["gate"]).T @ d_log, "out": f["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True)}

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated log odds that each text is good."""
        out = np.empty(len(texts))
        for row, features, bounds in passages(texts):
            out[row : row + len(bounds) - 1] = self.forward(features, bounds)["score"]
        return self.slope * out + self.offset


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Train on labelled texts; the same input always gives the same network."""
    if len(labels) == 0 or labels.min() == labels.max():
        net = Network(np.zeros(N_FEATURES), np.ones(N_FEATURES))
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        net.slope, net.offset = 0.0, float(np.log(share / (1 - share)))
        return net
    parts = list(passages(texts))
    features = np.concatenate([f for _, f, _ in parts])
    sizes = np.concatenate([np.diff(b) for _, _, b in parts])
    ends = np.cumsum(sizes)
    net = Network(features.mean(0), features.std(0) + 0.01, seed)
    random, steps = np.random.default_rng(seed), Adam(net.values, 0.01)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            some = order[start : start + BATCH]
            rows = np.concatenate([np.arange(ends[d] - sizes[d], ends[d]) for d in some])
            steps.step(net.slopes(features[rows], np.concatenate([[0], np.cumsum(sizes[some])]), labels[some]))
    net.slope, net.offset = calibrated(net.scores(texts), labels)
    return net


def score(text: Column, network: Network, spark: SparkSession) -> Column:
    """Probability that a text is good."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf(DoubleType())
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(shared.value.scores(texts)))

    return probability(text)
