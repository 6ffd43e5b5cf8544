"""Reports that follow people over time, on small deliveries with rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import UTC, attendance, checkin, group, landing, meeting, member, person
from koinonia import jobs
from koinonia.functions import expressions as X
from koinonia.plans.reports import journeys
from koinonia.plans.star import Star

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def at(day, hour=3):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def evening(day):
    return f"{day}T20:00:00+08:00"


def test_visitor_to_member_funnel(spark):
    lan = landing(
        spark, small_groups=[group(1)], meetings=[meeting(1, 1, evening("2024-01-11")), meeting(2, 1, evening("2024-01-03"))],
        meeting_attendance=[attendance(1, 1), attendance(1, 1), attendance(2, 1, "0"), attendance(2, 2), attendance(1, 9)],
        checkins=[checkin(1, None, at(D(2024, 1, 1)), 1, "Guest"), checkin(2, 1, at(D(2024, 2, 1)), 1, "Guest"),
                  checkin(3, 1, at(D(2024, 1, 5)), 2, "Guest"), checkin(4, 1, at(D(2024, 1, 5)), 3, "Guest"),
                  checkin(5, 1, at(D(2024, 1, 5)), 4), checkin(6, 1, at(D(2024, 1, 5)), None, "Guest")],
        decision_forms=[{"nd_id": 1, "nd_user_key": 1, "nd_submitted_at": D(2024, 1, 15)}, {"nd_id": 2, "nd_user_key": 3, "nd_submitted_at": D(2024, 1, 1)}])
    assert rows(journeys.visitor_to_member_funnel(Star(lan))) == [
        (1, D(2024, 1, 1), D(2024, 1, 11), D(2024, 1, 15), 10, 4, 10.0, 4.0),
        (2, D(2024, 1, 5), D(2024, 1, 3), None, -2, None, 10.0, 4.0),
        (3, D(2024, 1, 5), None, D(2024, 1, 1), None, None, 10.0, 4.0)]


def test_absence_followup(spark):
    lan = landing(
        spark, persons=[person(1), person(2), person(3, user_status="inactive"), person(4)],
        small_groups=[group(1, grp_leader_user_key=7), group(2)],
        meetings=[meeting(i, 1, evening(f"2024-01-0{i}")) for i in range(1, 6)]
        + [meeting(6, 2, evening("2024-01-06")), meeting(7, 1, evening("2024-01-07"), event_canceled="1"), meeting(8, 1, evening("2027-01-07"))],
        meeting_attendance=[attendance(1, 1)] + [attendance(i, 1, "0") for i in (2, 3, 4, 7)]
        + [attendance(i, 2, "0") for i in (3, 4, 6)] + [attendance(i, 3, "0") for i in range(1, 6)]
        # the later sync of meeting 5 says that person 4 came
        + [attendance(i, 4, "0") for i in range(1, 6)] + [attendance(5, 4, "1", att_job_date="2026-02-01T00:00:00+08:00"), attendance(8, 4, "0")])
    want = [(1, 3, D(2024, 1, 1), 1, 7), (2, 3, None, 2, None)]
    assert rows(journeys.absence_followup(Star(lan))) == want
    twice = lan.replace(meeting_attendance=lan["meeting_attendance"].union(lan["meeting_attendance"]))
    assert rows(journeys.absence_followup(Star(twice))) == want


def test_congregation_history(spark):
    tags = {1: "EN", 2: "CN", 3: None, 4: "EN"}
    lan = landing(
        spark, persons=[person(1), person(2)], small_groups=[group(g, grp_tag_congregation=t) for g, t in tags.items()] + [group(9, 5, grp_tag_congregation="CN")],
        group_members=[member(1, 1, 1, at(D(2024, 1, 1))), member(2, 1, 4, at(D(2024, 2, 1))), member(3, 1, 2, at(D(2024, 3, 1))),
                       member(4, 1, 1, at(D(2024, 3, 1))), member(5, 1, 3, at(D(2024, 4, 1))), member(6, 1, 2, at(D(2024, 5, 1))),
                       member(7, 1, 9, at(D(2024, 6, 1))), member(8, None, 1, at(D(2024, 6, 1)))])
    # on 1 March the later of two rows is back in EN, so nothing changes that day
    assert rows(journeys.congregation_history(Star(lan)).select("valid_from", "valid_to", "congregation_key")) == [
        (D(2024, 1, 1), D(2024, 3, 31), 1), (D(2024, 4, 1), D(2024, 4, 30), None), (D(2024, 5, 1), None, 3)]


def test_group_multiplication(spark):
    joins = [(1, 1, 1, D(2023, 1, 1)), (2, 2, 1, D(2023, 1, 1)), (3, 3, 1, D(2023, 1, 1)), (4, 3, 3, D(2023, 5, 1)),
             (5, 1, 2, D(2024, 2, 29)), (6, 2, 2, D(2025, 2, 28)), (7, 3, 2, D(2024, 6, 1)), (8, 1, 2, D(2024, 7, 1)),
             (9, 4, 1, D(2024, 3, 1)), (10, 4, 2, D(2024, 3, 1)), (11, 5, 1, D(2023, 1, 1)), (12, 5, 2, D(2025, 3, 1)), (13, None, 2, D(2024, 3, 1))]
    lan = landing(spark, small_groups=[group(1), group(2), group(3)]).replace(
        roster_joins=spark.createDataFrame(joins, "rj_id bigint, rj_user_key bigint, rj_grp_key bigint, rj_joined_on date"),
        group_openings=spark.createDataFrame([(1, None), (2, D(2024, 2, 29))], "go_grp_key bigint, go_created_on date"))
    assert rows(journeys.group_multiplication(Star(lan), min_moved=2)) == [(1, "CG 1", 2, "CG 2", D(2024, 2, 29), 2)]
    assert len(rows(journeys.group_multiplication(Star(lan), min_moved=1))) == 2


def test_two_feeds(spark):
    base = dict(small_groups=[group(1)], meetings=[meeting(1, 1, evening("2024-01-01"))])
    first = landing(spark, meeting_attendance=[attendance(1, 1), attendance(1, 1), attendance(1, None)], **base)
    second = landing(spark, meeting_attendance=[attendance(1, 1, "0"), attendance(1, 2, "0"), attendance(1, 3, "?"), attendance(1, None, "0")], **base)
    kept, rejected = journeys.two_feed_attendance(first["meeting_attendance"], second["meeting_attendance"], first["meetings"], first["small_groups"])
    assert rows(kept.select("member_key", "attended", "source")) == [(1, 1, "primary"), (1, 1, "primary"), (2, 0, "secondary")]
    assert rows(rejected.select("member_key", "source")) == [(3, "secondary"), (None, "primary")]


def test_link_people(spark):
    schema = "id bigint, first_name string, last_name string, birth_text string"
    known = [(1, "Ana", "Li", "1990-01-01"), (2, "Ana", "Li", None), (3, "Bo", "Xu", "1990"), (4, "Zoë", "Ng", "1991-01-01"), (5, "Cy", "Wu", "1992-01-01"), (6, "Cy", "Wu", "1993-01-01")]
    new = [(-1, " ana ", " LI", "1990-01-01"), (-2, "ana", "li", "1999-01-01"), (-3, "bo", "xu", "1990-02-02"), (-4, "zoe", "ng", None), (-5, "cy", "wu", None), (-6, None, "x", None)]
    got = journeys.link_people(spark.createDataFrame(known, schema), spark.createDataFrame(new, schema))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        -1: (1, "matched", 1), -2: (1, "matched", 2), -3: (1, "matched", 3), -4: (0, "new", None), -5: (2, "ambiguous", None), -6: (0, "new", None)}


def test_lapse_risk_beats_the_number_of_visits(spark, sf001):
    as_of = journeys.LAPSE_AS_OF
    star = Star.from_folder(spark, sf001, as_of=as_of)
    visits = star.att.where("attended = 1")
    later = visits.where(F.col("event_date").between(as_of + dt.timedelta(1), D(2026, 7, 15))).select("member_key").distinct().withColumn("stayed", F.lit(1))
    before = visits.where(F.col("event_date") <= F.lit(as_of)).groupBy("member_key").agg((-F.count(F.lit(1))).alias("few"))
    found = jobs.lapse_risk(spark, sf001).join(before, "member_key").join(later, "member_key", "left").toPandas()
    assert len(found) and found["lapse_risk"].between(0, 1).all()

    def area(scores):
        ranks, lapsed = scores.rank(), found["stayed"].isna()
        return (ranks[lapsed].sum() - lapsed.sum() * (lapsed.sum() + 1) / 2) / (lapsed.sum() * (~lapsed).sum())

    assert area(found["lapse_risk"]) > area(found["few"]) - 0.05


def test_lapse_risk_reads_attendance_once(spark, sf0001):
    assert all("/lapse-risk-" in file for file in jobs.lapse_risk(spark, sf0001).inputFiles())


def test_lapse_risk_without_history(spark):
    lan = landing(spark, small_groups=[group(1)], meetings=[meeting(1, 1, evening("2026-01-01"))], meeting_attendance=[attendance(1, 1)])
    assert rows(journeys.lapse_risk(Star(lan, as_of=D(2026, 1, 15)))) == [(1, 1, pytest.approx(0.5))]


def test_local_date_when_the_session_clock_repeats_an_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day = spark.range(1).select(X.local_date(F.timestamp_seconds(F.lit(1730614200)), "America/Mexico_City").alias("day")).first()["day"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == D(2024, 11, 3)
