import random
import re
from collections import Counter

from pyspark.sql import functions as F

from koinonia.llm import quality_rules

SPACE = " \t\n\x0b\x0c\r"


def counts(text):
    """The measures of one text, counted step by step."""
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    grams = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    often = Counter(grams)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return {
        "n_words": len(w),
        "word_chars": sum(map(len, w)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 8)}),
    }


def test_measures_equal_step_by_step_counts(spark, documents):
    random.seed(8)
    texts = [None, "", " \n\t ", "a", "same " * 40, "x\n\nx\n x\n", "é漢 b c", "a\x0bb\x0cc\x1cd", "| # |\n| # |", "tail \n"]
    for _ in range(150):
        parts = [" ".join(random.choice("abc") for _ in range(random.randint(0, 12))) for _ in range(random.randint(1, 8))]
        texts.append(random.choice(["\n", " ", "\r\n"]).join(random.choice(parts) for _ in range(10)))
    got = quality_rules.measured(documents(list(enumerate(texts)))).select("doc_id", "measures.*").collect()
    assert len(got) == len(texts)
    for r in got:
        found = {**r["w"].asDict(), **r["l"].asDict(), **r["c"].asDict()}
        want = counts(texts[r["doc_id"]])
        assert {k: found[k] for k in want} == want, repr(texts[r["doc_id"]])


def prose(r, n=80):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n)) + "."


def test_rejects_junk_and_keeps_prose(spark, documents):
    r = random.Random(9)
    good = [(i, prose(r)) for i in range(300)]
    marked = [(1000 + i, " ".join(w + "###" for w in prose(r).split())) for i in range(20)]
    repeated = [(2000 + i, "buy now and save a lot of money today " * 12) for i in range(5)]
    short = [(3000, "too short"), (3001, None), (3002, "")]
    docs = documents(good + marked + repeated + short + good[:3])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted([i for i, _ in good] + [0, 1, 2])


def test_rules_that_agree_are_trusted_more(spark):
    """Made-up votes: ``symbols`` and ``marks`` agree, ``lines`` speaks against all others."""
    agree = {"symbols": True, "marks": True}
    alone = {"lines": True, "plain": True, "varied": True}
    rows = [tuple(v.get(n, False) for n in quality_rules.RULES) for v in [agree] * 50 + [alone] * 50 + [{"plain": True, "varied": True}] * 300]
    accuracy = quality_rules.fit(spark.createDataFrame(rows, list(quality_rules.RULES)))
    assert accuracy["symbols"] > 0.95 > accuracy["lines"]


def test_words_from_a_short_list_are_bad_at_every_length(spark, documents):
    r = random.Random(3)
    some = [prose(r, 1)[:-1] + str(i) for i in range(40)]
    soup = [(n, " ".join(r.choice(some) for _ in range(n))) for n in (200, 999, 1000, 1001, 20_000)]
    good = [(100_000 + i, prose(r, 80 + 40 * i)) for i in range(100)]
    assert {row["doc_id"] for row in quality_rules.keep_good(documents(soup + good)).collect()} == {i for i, _ in good}


def test_empty_table_and_clashing_names(spark, documents):
    docs = documents([(1, prose(random.Random(1)))])
    for name in ("n_words", "measures", "judgement"):
        docs = docs.withColumn(name, F.lit("mine"))
    assert quality_rules.keep_good(docs).first()[-3:] == ("mine", "mine", "mine")
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
