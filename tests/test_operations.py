"""Operators, quality checks, publishing and the approximate report."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from koinonia.operators.relational import compare_versions, latest_per_key, merge_sources
from koinonia.plans import build, quality
from koinonia.plans.reports import pastoral
from koinonia.plans.star import Star
from koinonia.sources import storage
from koinonia.sources.landing import Landing

from helpers import UTC, attendance, group, landing, meeting, member, person


def test_merge_sources_against_brute_force(spark):
    primary = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "k long, v string")
    secondary = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N"), (4, None)], "k long, v string")
    got = sorted(merge_sources(primary, secondary, ["k"]).collect(), key=str)
    p_rows = [tuple(r) for r in primary.collect()]
    p_keys = {r[0] for r in p_rows}
    want = [r + ("primary",) for r in p_rows] + [
        tuple(r) + ("secondary",) for r in secondary.collect() if r[0] not in p_keys]
    assert sorted([tuple(r) for r in got], key=str) == sorted(want, key=str)


def test_compare_versions(spark):
    old = spark.createDataFrame([(1, "x", 1.0), (2, "y", None), (3, None, 3.0), (None, "z", 4.0)],
                                "k long, a string, b double")
    new = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0), (4, "w", 4.0), (None, "q", 4.0)],
                                "k long, a string, b double")
    got = {r.key_text: (r.side, r.diff_columns) for r in compare_versions(old, new, ["k"]).collect()}
    assert got == {"2": ("both", ["b"]), "3": ("old_only", []), "4": ("new_only", []), "": ("both", ["a"])}
    assert compare_versions(old, old, ["k"]).count() == 0


def test_latest_per_key_breaks_ties_on_later_columns(spark):
    df = spark.createDataFrame([(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, 1, 1, "d")],
                               "k long, t long, id long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", ["t", "id"]).select("k", "v").collect())
    assert got == [(1, "b"), (2, "d")]


def test_check_constraints_finds_each_rule(spark):
    long_name = "名" * 101  # made up for the test: 101 characters, more bytes
    lan = landing(
        spark,
        persons=[person(1, user_first_name=long_name), person(1), person(2, user_status=None)],
        small_groups=[group(10, grp_leader_user_key=99)],
        group_members=[member(1, 2, 10, dt.datetime(2022, 1, 1, tzinfo=UTC)),
                       member(2, None, 11, dt.datetime(2022, 1, 1, tzinfo=UTC))],
    )
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in quality.check_constraints(lan).collect()}
    assert got == {
        ("persons", "user_first_name", "max_length"): 1,
        ("persons", "user_id", "duplicate_key"): 2,
        ("persons", "user_status", "not_null"): 1,
        ("small_groups", "grp_leader_user_key", "foreign_key"): 1,
        ("group_members", "member_grp_key", "foreign_key"): 1,
    }


@pytest.mark.parametrize("length,maker,table,column", [
    (7, person, "persons", "user_gender"), (10, person, "persons", "user_baptized"), (20, group, "small_groups", "grp_status"),
    (50, person, "persons", "user_role"), (100, group, "small_groups", "grp_tag_zone"), (200, person, "persons", "user_link"),
    (500, group, "small_groups", "grp_link"), (1000, person, "persons", "user_medical_notes"),
])
def test_declared_lengths(spark, length, maker, table, column):
    lan = landing(spark, **{table: [maker(1, **{column: "x" * length}), maker(2, **{column: "x" * (length + 1)})]})
    found = [tuple(r) for r in quality.check_constraints(lan).collect()]
    assert found == [(table, column, "max_length", 1)]


def test_land_raw_tables_accounts_for_every_row(spark, odd):
    out = tempfile.mkdtemp(prefix="landing-")
    lan = Landing(spark, odd)
    rows = {r.table_name: r for r in quality.land_raw_tables(lan, out).collect()}
    for name, r in rows.items():
        assert r.rows_read == lan[name].count()
        assert r.rows_read == r.rows_kept + r.rows_rejected
    rejected = spark.read.parquet(f"{out}/rejected/meeting_attendance")
    assert rejected.count() == rows["meeting_attendance"].rows_rejected > 0
    assert set(rejected.columns) == {"table_name", "column_name", "reason", "original_values"}


def test_failed_validation_publishes_nothing(spark):
    good = landing(spark, persons=[person(1)], small_groups=[group(1)],
                   meetings=[meeting(1, 1, "2024-01-01T20:00:00+08:00")], meeting_attendance=[attendance(1, 1)])
    root = tempfile.mkdtemp(prefix="star-")
    build.build_star(good, root)
    assert storage.latest_version(spark, root) == 1
    orphan = landing(spark, persons=[person(1)], small_groups=[group(1)],
                     meetings=[meeting(1, 1, "2024-01-01T20:00:00+08:00")], meeting_attendance=[attendance(1, 777)])
    with pytest.raises(build.StarValidationError):
        build.build_star(orphan, root)
    assert storage.latest_version(spark, root) == 1
    assert build.read_star(spark, root)["fact_cg_attendance"].first().member_key == 1


def test_build_summary_matches_loads(spark, sf0001):
    root = tempfile.mkdtemp(prefix="star-")
    lan = Landing(spark, sf0001)
    summary = {r.table_name: r for r in build.build_star(lan, root).collect()}
    star = Star(lan)
    for name in build.STAR_TABLES:
        assert summary[name].row_count == star[name].count(), name
    assert summary["fact_cg_attendance"].rejected_count == star.att_checked.where(
        F.col("reject_reason").isNotNull()).count()


def test_approx_monthly_attendees_accuracy(spark, sf001):
    star = Star.from_folder(spark, sf001)
    approx = pastoral.approx_monthly_attendees(star)
    att = star.att.where(F.col("attended") == 1).join(star.cg_labels.select("cg_key", "congregation_label"), "cg_key")
    att = att.select("congregation_label", F.year("event_date").alias("year"), F.month("event_date").alias("month"),
                     "member_key")
    from koinonia.functions import expressions as X
    chk = star.celebration.where(F.col("member_key").isNotNull()).select(
        X.congregation_label("congregation_key").alias("congregation_label"),
        F.year("event_date").alias("year"), F.month("event_date").alias("month"), "member_key")
    exact = att.unionByName(chk).where(F.col("congregation_label").isNotNull()).groupBy(
        "congregation_label", "year", "month").agg(F.count_distinct("member_key").alias("exact"))
    j = approx.join(exact, ["congregation_label", "year", "month"], "full_outer").collect()
    assert all(r.exact is not None and r.approx_people is not None for r in j)
    small = [r for r in j if r.exact <= 100]
    assert all(r.approx_people == r.exact for r in small)
    large = [r for r in j if r.exact > 100]
    ok = [r for r in large if abs(r.approx_people - r.exact) <= 0.05 * r.exact]
    assert len(ok) >= 0.95 * len(large)


def test_library_paths_come_from_arguments():
    import koinonia
    here = os.path.dirname(koinonia.__file__)
    for folder, _, files in os.walk(here):
        for f in files:
            if f.endswith(".py"):
                text = open(os.path.join(folder, f), encoding="utf-8").read()
                assert "testdata" not in text, f


def test_fail_on_reject_publishes_nothing(spark):
    lan = landing(spark, persons=[person(1)], small_groups=[group(1)],
                  meetings=[meeting(1, 1, "2024-01-01T20:00:00+08:00")],
                  meeting_attendance=[attendance(1, 1), attendance(1, 1, "present")])
    root = tempfile.mkdtemp(prefix="star-")
    with pytest.raises(build.StarValidationError, match="rejected rows in fact_cg_attendance: 1"):
        build.build_star(lan, root, on_reject="fail")
    assert storage.latest_version(spark, root) is None
    summary = {r.table_name: r.rejected_count for r in build.build_star(lan, root).collect()}
    assert summary["fact_cg_attendance"] == 1


def test_per_congregation_denominator(spark):
    from koinonia.plans.reports import training
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    lan = landing(
        spark,
        persons=[person(i) for i in range(1, 6)],
        small_groups=[group(10, grp_tag_congregation="EN"), group(11, grp_tag_congregation="CN"),
                      group(20, 147987, grp_name="MCPP1 Intake")],
        group_members=[member(1, 1, 10, t), member(2, 2, 10, t), member(3, 3, 10, t), member(4, 4, 11, t)],
        meetings=[meeting(1, 20, "2024-01-01T20:00:00+08:00")],
        meeting_attendance=[attendance(1, 1), attendance(1, 1), attendance(1, 4, "0")],
    )
    org = {r.congregation_label: tuple(r)[1:] for r in training.mcpp1_completion(Star(lan)).collect()}
    assert org == {"EN - English": (1, 4, 25.0), "CN - Chinese": (0, 4, 0.0)}
    own = {r.congregation_label: tuple(r)[1:]
           for r in training.course_completion(Star(lan), "MCPP1", per_congregation=True).collect()}
    assert own == {"EN - English": (1, 3, 33.3), "CN - Chinese": (0, 1, 0.0)}


def test_load_since_mark_stores_the_mark_with_the_fact(spark):
    from koinonia.plans import incremental

    def at(day, job):
        return attendance(1 if day < 5 else 2, day, att_job_date=job)

    base = dict(persons=[person(i) for i in range(1, 10)], small_groups=[group(1)],
                meetings=[meeting(1, 1, "2024-01-01T20:00:00+08:00"), meeting(2, 1, "2024-01-08T20:00:00+08:00")])
    root = tempfile.mkdtemp(prefix="since-")
    first = landing(spark, meeting_attendance=[at(1, "2024-01-02T00:00:00+08:00"), at(2, None)], **base)
    got = incremental.load_attendance_since_mark(Star(first), root)
    assert sorted(r.member_key for r in got.collect()) == [1, 2]
    assert storage.commit_info(spark, root, 1)["mark"] == "2024-01-01T16:00:00.000000+00:00"
    # meeting 1 resent with one more row, meeting 2 first synced: both replaced or added
    second = landing(spark, meeting_attendance=[at(1, "2024-01-02T00:00:00+08:00"), at(2, None),
                                                at(3, "2024-01-03T00:00:00+08:00"),
                                                at(6, "2024-01-09T00:00:00+08:00")], **base)
    got = incremental.load_attendance_since_mark(Star(second), root)
    assert sorted((r.event_key, r.member_key) for r in got.collect()) == [(1, 1), (1, 2), (1, 3), (2, 6)]
    # nothing newer than the stored mark: the fact and the mark stay
    again = incremental.load_attendance_since_mark(Star(second), root)
    assert again.count() == 4 and storage.latest_version(spark, root) == 2
    # every row of meeting 1 resent as invalid: the meeting leaves the fact, and the mark rises
    bad = [attendance(1, i, status="?", att_job_date="2024-02-01T00:00:00Z") for i in (1, 2, 3)]
    third = landing(spark, meeting_attendance=[*bad, at(6, "2024-01-09T00:00:00+08:00")], **base)
    got = incremental.load_attendance_since_mark(Star(third), root)
    assert [(r.event_key, r.member_key) for r in got.collect()] == [(2, 6)]
    assert storage.commit_info(spark, root, 3)["mark"] == "2024-02-01T00:00:00.000000+00:00"
