"""Document quality by weak supervision.

Simple rules each vote or abstain. Some vote only that a document is bad, at
limits which ordinary prose stays far from; others vote only that it is good.
No single rule decides: expectation-maximisation over the counts of vote
patterns estimates how accurate each rule is, and every document gets the
posterior probability that it is good.

Everything runs as DataFrame expressions. The only rows that reach the
driver are the counts of vote patterns, at most 2 to the number of rules.

Defined cases: a null or blank text has no words and fails the base rule;
repeated rows are judged alike; columns of the input are kept, and measures
are held in one struct column under a name that is free; an empty table
gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from koinonia.llm.common import free_name, let, words, written

# Words in a window, a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_FROM = 0.5

# What each rule votes when it does, and how far it is trusted before any data is seen.
RULES = {
    "symbols": ("bad", 0.95), "marks": ("bad", 0.95), "repeats": ("bad", 0.95), "lines": ("bad", 0.95),
    "capitals": ("bad", 0.95), "word_length": ("bad", 0.95), "monotone": ("bad", 0.95),
    "plain": ("good", 0.7), "varied": ("good", 0.7),
}


def _joined(span: int):
    """Two neighbouring hashes of ``span`` words make one of twice as many."""
    return lambda hashes: F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + span)))


def window_hashes(tokens: Column) -> Column:
    """A hash of the ``WINDOW`` words from each word on, as long as there are so many."""
    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    span = 1
    while span < WINDOW:
        hashes = let(hashes, _joined(span))
        span *= 2
    return F.slice(hashes, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))


def repeated_words(tokens: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def starts_of_repeats(ordered: Column) -> Column:
        same = F.transform(
            ordered,
            lambda x, j: F.when(
                (x["h"] == F.get(ordered, j + 1)["h"]) | (F.when(j > 0, F.get(ordered, j - 1)["h"]) == x["h"]), x["i"]
            ),
        )
        return F.sort_array(F.filter(same, lambda p: p.isNotNull()))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(let(ordered, starts_of_repeats), covered)
        return F.when(F.size(F.array_distinct(found)) < F.size(found), repeats).otherwise(F.lit(0).cast("bigint"))

    return let(window_hashes(tokens), count)


def measures(text: Column) -> Column:
    """Counts over a whole text, as one struct."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            F.size(F.array_distinct(tokens)).cast("bigint").alias("n_distinct_words"),
            repeated_words(tokens).alias("n_repeat_words"),
        )

    of_lines = let(lines, lambda kept: F.struct(
        F.size(kept).cast("bigint").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
    ))
    of_chars = F.struct(
        F.regexp_count(full, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(full, F.lit("[^\\p{L}\\p{N}\\s]")).cast("bigint").alias("n_marks"),
        F.regexp_count(full, F.lit("\\p{Lu}")).cast("bigint").alias("n_upper"),
    )
    parts = {"w": let(words(text), of_words), "l": of_lines, "c": of_chars}
    return F.struct(*[p.alias(n) for n, p in parts.items()])


def flat(m: Column) -> dict[str, Column]:
    """Each measure by name, from the struct that ``measures`` gives."""
    names = {"w": ["n_words", "word_chars", "n_distinct_words", "n_repeat_words"], "l": ["n_lines", "n_dup_lines"],
             "c": ["n_symbols", "n_marks", "n_upper"]}
    return {name: m[part][name] for part, own in names.items() for name in own}


def base_failed(m: dict[str, Column]) -> Column:
    """Too short, or too much of the text is repeated."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def votes(m: dict[str, Column]) -> dict[str, Column]:
    """For each rule, whether it votes."""
    n, chars = m["n_words"], m["word_chars"]
    # Different words grow faster than the square root of a text's length, unless they come from a short list.
    monotone = (3 * m["n_distinct_words"] <= n) & (m["n_distinct_words"] * m["n_distinct_words"] <= 16 * n)
    return {
        "symbols": 20 * m["n_symbols"] > chars,
        "marks": 10 * m["n_marks"] > chars,
        "repeats": 10 * m["n_repeat_words"] > 3 * n,
        "lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "capitals": 2 * m["n_upper"] > chars,
        "word_length": (chars > 20 * n) | (chars < 2 * n),
        "monotone": monotone,
        "plain": (n > 0) & ~monotone & (20 * m["n_marks"] <= chars) & (5 * m["n_upper"] <= chars)
        & (10 * m["n_repeat_words"] <= n) & (10 * m["n_dup_lines"] <= m["n_lines"]),
        "varied": (n > 0) & (2 * m["n_distinct_words"] >= n),
    }


def fit(cast: DataFrame, rounds: int = 50, weight: float = 0.05) -> dict[str, float]:
    """Estimate each rule's accuracy from how the rules agree.

    ``cast`` has one boolean column per rule. Good and bad documents count as
    equally likely beforehand. The trust in a rule is worth as much as votes
    on ``weight`` of the documents, so rules that seldom vote keep it.
    """
    patterns = [(r["count"], [n for n in RULES if r[n]]) for r in cast.groupBy(*RULES).count().collect()]
    prior = max(1.0, weight * sum(count for count, _ in patterns))
    accuracy = {name: trust for name, (_, trust) in RULES.items()}
    for _ in range(rounds):
        right = {name: prior * trust for name, (_, trust) in RULES.items()}
        total = dict.fromkeys(RULES, prior)
        for count, names in patterns:
            good = 1 / (1 + math.exp(-sum(_weight(n, accuracy[n]) for n in names)))
            for n in names:
                right[n] += count * (good if RULES[n][0] == "good" else 1 - good)
                total[n] += count
        accuracy = {n: right[n] / total[n] for n in RULES}
    return accuracy


def _weight(name: str, accuracy: float) -> float:
    """What a rule's vote adds to the log odds that a document is good."""
    odds = math.log(accuracy / (1 - accuracy))
    return odds if RULES[name][0] == "good" else -odds


def probability(accuracy: dict[str, float], cast: dict[str, Column]) -> Column:
    """Posterior probability that a document is good, from the votes on it."""
    odds = sum((F.when(vote, _weight(name, accuracy[name])).otherwise(0.0) for name, vote in cast.items()), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def measured(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    return docs.withColumn(into, measures(F.col(text)))


def judged(frame: DataFrame, column: str = "measures", into: str = "judgement") -> DataFrame:
    """Replace the measures by a struct ``into``: every measure, base_failed, probability and kept.

    The rules' accuracies are learned from all rows of the frame.
    """
    m = flat(F.col(column))
    cast = votes(m)
    chance = probability(fit(frame.select(*[v.alias(n) for n, v in cast.items()])), cast)
    fields = [*[c.alias(n) for n, c in m.items()], base_failed(m).alias("base_failed"), chance.alias("probability"),
              (~base_failed(m) & (chance >= KEEP_FROM)).alias("kept")]
    return frame.withColumn(column, F.struct(*fields)).withColumnRenamed(column, into)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents judged good, with their own columns only."""
    name = free_name(docs, "judgement")
    # Measured once, both to learn the rules' accuracies and to judge.
    frame = written(measured(docs, text, name), "quality-measures")
    return judged(frame, name, name).where(F.col(name)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
