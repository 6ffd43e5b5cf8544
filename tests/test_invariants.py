"""Properties that hold for any input: exact rounding, partition independence, repeatable builds."""

import datetime as dt
import tempfile
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from koinonia.functions import expressions as X
from koinonia.plans import build
from koinonia.plans.reports import cell_groups, pastoral, training
from koinonia.plans.star import Star
from koinonia.sources.landing import Landing


def python_pct(n: int, d: int):
    if d == 0:
        return None
    q = Fraction(100 * n, d)
    sign = -1 if q < 0 else 1
    tenths = (abs(q) * 10 + Fraction(1, 2)).__floor__()
    return sign * tenths / 10


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**12)), min_size=1, max_size=40))
def test_pct_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(X.pct("n", "d").alias("p")).collect()]
    assert got == [python_pct(n, d) for n, d in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)),
                          st.dates(dt.date(2000, 1, 1), dt.date(2040, 12, 31))), min_size=1, max_size=40))
def test_age_matches_calendar_arithmetic(spark, pairs):
    rows = [(b.isoformat(), a) for b, a in pairs]
    df = spark.createDataFrame(rows, "b string, a date")
    got = [r.age for r in df.select(
        F.floor((X.date_key("a") - X.date_key(X.iso_date("b"))) / 10000).cast("int").alias("age")).collect()]
    want = [a.year - b.year - ((a.month, a.day) < (b.month, b.day)) for b, a in pairs]
    assert got == want


def test_results_do_not_depend_on_partition_count(spark, sf001):
    star = Star.from_folder(spark, sf001)
    reports = [cell_groups.cg_health, cell_groups.visitor_visits, training.mission_participation,
               pastoral.person_activity_summary, cell_groups.cg_size_history]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, r(star).collect()), key=str) for r in reports])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_building_twice_gives_identical_tables(spark, sf0001):
    lan = Landing(spark, sf0001)
    a, b = tempfile.mkdtemp(prefix="star-"), tempfile.mkdtemp(prefix="star-")
    build.build_star(lan, a)
    build.build_star(lan, b)
    sa, sb = build.read_star(spark, a), build.read_star(spark, b)
    for table in build.STAR_TABLES:
        assert sa[table].exceptAll(sb[table]).count() == 0, table
        assert sb[table].exceptAll(sa[table]).count() == 0, table


keys = st.one_of(st.none(), st.integers(0, 4))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, values), max_size=8), st.lists(st.tuples(keys, values), max_size=8))
def test_merge_sources_matches_python(spark, primary_rows, secondary_rows):
    from koinonia.operators.relational import merge_sources
    schema = "k int, v string"
    got = merge_sources(spark.createDataFrame(primary_rows, schema), spark.createDataFrame(secondary_rows, schema),
                        ["k"]).collect()
    primary_keys = {k for k, _ in primary_rows}
    want = [(k, v, "primary") for k, v in primary_rows] + [
        (k, v, "secondary") for k, v in secondary_rows if k not in primary_keys]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


unique_rows = st.dictionaries(keys, st.tuples(values, values), max_size=5)


@settings(max_examples=15, deadline=None)
@given(unique_rows, unique_rows)
def test_compare_versions_matches_python(spark, old, new):
    from koinonia.operators.relational import compare_versions
    schema = "k int, a string, b string"
    old_df = spark.createDataFrame([(k, a, b) for k, (a, b) in old.items()], schema)
    new_df = spark.createDataFrame([(k, a, b) for k, (a, b) in new.items()], schema)
    got = {r.key_text: (r.side, list(r.diff_columns)) for r in compare_versions(old_df, new_df, ["k"]).collect()}
    want = {}
    for k in set(old) | set(new):
        text = "" if k is None else str(k)
        if k not in new:
            want[text] = ("old_only", [])
        elif k not in old:
            want[text] = ("new_only", [])
        else:
            diff = [c for c, x, y in zip("ab", old[k], new[k]) if x != y]
            if diff:
                want[text] = ("both", diff)
    assert got == want


words = st.sampled_from(["EN", "en", "BM", "CN", "NXG", "nxg", "English", "bahasa", "NextGen", "Tamil", "TM",
                         "Service", "Sunday", "Youth", "Night", "FP", "fp", "Filipino", "MM", "NP", "Kids"])
names = st.lists(words, min_size=0, max_size=5).map(" ".join)


def python_service_key(name: str):
    from koinonia import config
    low = name.lower()
    for key, word, code in config.SERVICE_RULES:
        if word in low or code.lower() in low:
            return key
    return None


def python_tag_key(tag: str):
    from koinonia import config
    for key, code in enumerate(config.TAG_CODES, start=1):
        if tag.startswith(code):
            return key
    return None


@settings(max_examples=15, deadline=None)
@given(st.lists(names, min_size=1, max_size=30))
def test_congregation_rules_match_their_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.s, r.g) for r in df.select(X.service_congregation("t").alias("s"),
                                         X.tag_congregation("t").alias("g")).collect()]
    assert got == [(python_service_key(t), python_tag_key(t)) for t in texts]
