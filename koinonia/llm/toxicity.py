"""Toxicity of whole texts by a bidirectional gated recurrent network.

Every word has two inputs: a vector of its own, for the words that tell toxic
from other training documents best, and the mean of learned vectors of its
characters, which any word has. The network reads overlapping windows of words
in both directions, attention pools the states of a window into one, and a
document scores as its most toxic window. It is trained in numpy on a bounded
sample of labelled documents, each through its most telling window.

Defined cases: a null or empty text is one empty window, scored like any
other; without labels of both kinds every text gets the share of toxic labels
(one half without any label); case and punctuation are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from koinonia.llm.labelled import Adam, calibrated, sigmoid
from koinonia.llm.word_hashes import NOT_LETTERS, words

# Words in a window, and from one window to the next.
WINDOW, STEP = 64, 48
STATE, OWN, CHARS = 8, 4, 4
TOLD_BY = 256
EPOCHS, BATCH = 12, 128
# Bytes of text whose windows are scored together.
TOGETHER = 1 << 20

# Letters without case, other ASCII characters, and 32 kinds of other bytes.
_KINDS = np.array([ord(chr(i).lower()) - 96 if chr(i).isascii() and chr(i).isalpha() else 0 if i < 128 else 32 + i % 32 for i in range(256)])


def _cut(texts: pa.Array):
    return words(texts, fold=True, breaks=NOT_LETTERS, together=TOGETHER)


def windows(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and document of every window; the last one ends with the text."""
    sizes = np.diff(edges)
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
    docs = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.minimum(nth * STEP, np.maximum(0, sizes[docs] - WINDOW))
    return edges[docs] + starts, np.minimum(sizes[docs], WINDOW), docs


class Network:
    """Weights of the network and what it computes."""

    def __init__(self, told_by: np.ndarray, evidence: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.told_by = told_by
        own = draw(len(told_by) + 1, OWN) * 0.1
        own[1:, 0], own[0] = evidence, 0
        self.values = {
            "own": own, "chars": draw(64, CHARS), "inputs": draw(2, OWN + CHARS, 3 * STATE), "offsets": np.zeros((2, 1, 3 * STATE), np.float32),
            "states": draw(2, STATE, 3 * STATE), "look": draw(2 * STATE, STATE), "weigh": draw(STATE), "out": draw(2 * STATE), "bias": np.zeros(1, np.float32),
        }
        self.slope, self.offset = 1.0, 0.0

    def own_rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each word's own vector; 0 for words without one."""
        if not len(self.told_by):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.told_by, hashes), len(self.told_by) - 1)
        return np.where(self.told_by[at] == hashes, at + 1, 0)

    def read(self, gates: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions at every place; ``gates`` is (2, place, window, 3 * STATE), the second reversed."""
        state = np.zeros((2, gates.shape[2], STATE), np.float32)
        out = np.empty((2, gates.shape[1], gates.shape[2], STATE), np.float32)
        for t in range(gates.shape[1]):
            past = state @ self.values["states"]
            both = sigmoid(gates[:, t, :, : 2 * STATE] + past[..., : 2 * STATE])
            stay, reset = both[..., :STATE], both[..., STATE:]
            new = np.tanh(gates[:, t, :, 2 * STATE :] + reset * past[..., 2 * STATE :])
            if keep is not None:
                keep.append((state, stay, reset, new, past[..., 2 * STATE :]))
            change = (1 - stay) * (new - state)
            state = state + (change if inside is None else change * inside[:, t])
            out[:, t] = state
        return out

    def pooled(self, states: np.ndarray, inside: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Attention over the places of a window: joint states, hidden layer, weights, pooled state."""
        joint = np.concatenate([states[0], states[1][::-1]], -1)
        hidden = np.tanh(joint @ self.values["look"])
        weights = hidden @ self.values["weigh"]
        if inside is not None:
            weights = np.where(inside[0, ..., 0] > 0, weights, -30)
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        return joint, hidden, weights, (weights[..., None] * joint).sum(0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log odds of every text: its highest window, calibrated."""
        out = np.empty(len(texts))
        data_of = texts.cast(pa.large_string()).fill_null("")
        for row, hashes, starts, ends, edges in _cut(data_of):
            chars = self.char_means(data_of, row, starts, ends, edges)
            x = np.concatenate([self.values["own"][self.own_rows(hashes)], chars], 1)
            x = np.concatenate([x, np.zeros((1, x.shape[1]), np.float32)])
            gates = np.stack([x @ self.values["inputs"][d] + self.values["offsets"][d] for d in (0, 1)])
            first, sizes, docs = windows(edges)
            best = np.full(len(edges) - 1, -np.inf)
            order = np.argsort(sizes < WINDOW, kind="stable")
            full = int((sizes == WINDOW).sum())
            for a, z in [*_parts(0, full), *_parts(full, len(order))]:
                own = order[a:z]
                places = first[own] + np.arange(WINDOW)[:, None]
                inside = None
                if a >= full:
                    short = np.arange(WINDOW)[:, None] < sizes[own]
                    places = np.where(short, places, len(hashes))
                    inside = np.stack([short, short[::-1]])[..., None].astype(np.float32)
                states = self.read(np.stack([gates[0][places], gates[1][places[::-1]]]), inside)
                np.maximum.at(best, docs[own], self.pooled(states, inside)[3] @ self.values["out"] + self.values["bias"])
            out[row : row + len(best)] = best
        return self.slope * out + self.offset

    def char_means(self, texts: pa.Array, row: int, starts: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Mean vector of the characters of every word."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + row : texts.offset + row + len(edges)]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        shift = np.repeat(offsets[:-1] - offsets[0], np.diff(edges))
        out = np.empty((len(starts), CHARS), np.float32)
        for c in range(CHARS):
            sums = np.concatenate([[0.0], np.cumsum(self.values["chars"][:, c].astype(np.float64)[_KINDS][data])])
            out[:, c] = (sums[ends + shift] - sums[starts + shift]) / (ends - starts)
        return out


def _parts(start: int, end: int, size: int = 1024):
    return [(a, min(a + size, end)) for a in range(start, end, size)]


def telling_words(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words whose presence differs most between the two kinds of documents, and by how much."""
    flat, docs = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    found, inverse = np.unique(flat, return_inverse=True)
    n, toxic = np.bincount(inverse, minlength=len(found)), np.bincount(inverse, labels[docs], len(found))
    share = labels.mean()
    evidence = (toxic - n * share) / np.sqrt(n * share * (1 - share) + 1)
    best = np.argsort(-np.abs(np.where(n >= 3, evidence, 0)), kind="stable")[:TOLD_BY]
    best = np.sort(best[np.abs(evidence[best]) > 3])
    return found[best], np.clip(evidence[best] / 4, -2, 2).astype(np.float32)


def _telling_windows(texts: pa.Array, network: Network) -> tuple[np.ndarray, ...]:
    """Per text, the window with the most evidence: own rows, kinds of characters and number of its words."""
    texts = texts.cast(pa.large_string())
    own, kinds, sizes = (np.zeros((len(texts), WINDOW), np.int64), np.zeros((len(texts), WINDOW, 64), np.float32), np.zeros(len(texts), np.int64))
    for row, hashes, starts, ends, edges in _cut(texts):
        rows = network.own_rows(hashes)
        told = np.concatenate([[0], np.cumsum(network.values["own"][rows, 0], dtype=np.float64)])
        first, size, docs = windows(edges)
        order = np.lexsort([-(told[first + size] - told[first]), docs])
        for w in order[np.searchsorted(docs, np.arange(len(edges) - 1))]:
            doc, span = row + docs[w], slice(first[w], first[w] + size[w])
            data = np.frombuffer(texts[doc].as_py().encode(), np.uint8)
            lengths = ends[span] - starts[span]
            at = np.repeat(np.arange(size[w]), lengths)
            inside = np.repeat(starts[span] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            counts = np.bincount(at * 64 + _KINDS[data[inside]], minlength=64 * WINDOW).reshape(WINDOW, 64)
            own[doc, : size[w]], sizes[doc] = rows[span], size[w]
            kinds[doc] = counts / np.maximum(1, counts.sum(1, keepdims=True))
    return own, kinds, sizes


def _slopes(net: Network, own: np.ndarray, kinds: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the log loss over some windows."""
    v, n = net.values, len(labels)
    own, kinds = own.T, kinds.transpose(1, 0, 2)
    x = np.concatenate([v["own"][own], kinds @ v["chars"]], -1)
    short = np.arange(WINDOW)[:, None] < sizes
    inside = np.stack([short, short[::-1]])[..., None].astype(np.float32)
    both = np.stack([x, x[::-1]])
    keep: list = []
    states = net.read(both @ v["inputs"][:, None] + v["offsets"][:, None], inside, keep)
    joint, hidden, weights, pooled = net.pooled(states, inside)
    wrong = ((sigmoid(pooled @ v["out"] + v["bias"]) - labels) / n).astype(np.float32)
    g = {"out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
    d_pooled = wrong[:, None] * v["out"]
    d_weights = (joint * d_pooled).sum(-1)
    d_weights = weights * (d_weights - (weights * d_weights).sum(0)) * short
    d_hidden = d_weights[..., None] * v["weigh"] * (1 - hidden**2)
    g["weigh"] = (hidden * d_weights[..., None]).sum((0, 1))
    g["look"] = np.einsum("tbi,tbj->ij", joint, d_hidden)
    d_joint = weights[..., None] * d_pooled + d_hidden @ v["look"].T
    d_states = np.stack([d_joint[..., :STATE], d_joint[::-1, :, STATE:]])
    d_gates, carry = np.empty((2, WINDOW, n, 3 * STATE), np.float32), np.zeros((2, n, STATE), np.float32)
    g["states"] = np.zeros_like(v["states"])
    for t in range(WINDOW - 1, -1, -1):
        state, stay, reset, new, past = keep[t]
        d = d_states[:, t] + carry
        moved = d * inside[:, t]
        d_new = moved * (1 - stay) * (1 - new**2)
        d_stay = moved * (state - new) * stay * (1 - stay)
        d_reset = d_new * past * reset * (1 - reset)
        d_past = np.concatenate([d_stay, d_reset, d_new * reset], -1)
        d_gates[:, t] = np.concatenate([d_stay, d_reset, d_new], -1)
        g["states"] += state.transpose(0, 2, 1) @ d_past
        carry = d - moved * (1 - stay) + d_past @ v["states"].transpose(0, 2, 1)
    g["offsets"] = d_gates.sum((1, 2))[:, None]
    g["inputs"] = np.einsum("dtbi,dtbj->dij", both, d_gates)
    d_both = d_gates @ v["inputs"].transpose(0, 2, 1)[:, None]
    d_x = d_both[0] + d_both[1][::-1]
    g["own"] = np.zeros_like(v["own"])
    np.add.at(g["own"], own, d_x[..., :OWN])
    g["own"][0] = 0
    g["chars"] = np.einsum("tbk,tbc->kc", kinds, d_x[..., OWN:])
    return g


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Train on labelled texts; the same input always gives the same network."""
    if len(labels) == 0 or labels.min() == labels.max():
        net = Network(np.zeros(0, np.uint64), np.zeros(0, np.float32))
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        net.slope, net.offset = 0.0, float(np.log(share / (1 - share)))
        return net
    rows = [np.unique(h[a:z]) for _, h, _, _, edges in _cut(texts) for a, z in zip(edges, edges[1:])]
    net = Network(*telling_words(rows, labels), seed)
    own, kinds, sizes = _telling_windows(texts, net)
    random, steps = np.random.default_rng(seed), Adam(net.values, 0.01)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            some = order[start : start + BATCH]
            steps.step(_slopes(net, own[some], kinds[some], sizes[some], labels[some]))
    net.slope, net.offset = calibrated(net.scores(texts), labels)
    return net


def score(text: Column, network: Network, spark: SparkSession) -> Column:
    """Probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf(DoubleType())
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(shared.value.scores(texts)))

    return probability(text)
