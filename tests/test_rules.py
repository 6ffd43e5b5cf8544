"""Hand-computed cases for the loads and reports, including malformed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.plans import dimensions, facts
from koinonia.plans.reports import cell_groups, celebration, membership, serving
from koinonia.plans.star import Star

from helpers import (UTC, attendance, checkin, group, landing, meeting, member, person, service, shift,
                     team_member_rows)


def test_calendar(spark):
    cal = dimensions.dim_date(spark)
    assert cal.count() == 4018
    r = cal.where(F.col("date_key") == 20230101).first()
    assert (r.year, r.week_of_year, r.day_of_week, r.weekend_flag) == (2023, 52, 0, "Weekend")
    assert (r.month_name, r.day_name) == ("January  ", "Sunday   ")


@pytest.mark.parametrize("birth,as_of,band", [
    ("2013-07-15", dt.date(2026, 7, 15), "13 - 17"),
    ("2013-07-16", dt.date(2026, 7, 15), "12 and below"),
    (None, dt.date(2026, 7, 15), None),
    ("1970-01-01", dt.date(2026, 7, 15), "51 - 65"),
    ("1950-01-01", dt.date(2026, 7, 15), "66 and above"),
    ("2008-02-29", dt.date(2021, 2, 28), "12 and below"),
    ("", dt.date(2026, 7, 15), None),
    ("15/03/1990", dt.date(2026, 7, 15), None),
    ("1990", dt.date(2026, 7, 15), None),
    ("2023-02-30", dt.date(2026, 7, 15), None),
])
def test_age_band(spark, birth, as_of, band):
    lan = landing(spark, persons=[person(1, user_birthdate=birth)])
    got = dimensions.dim_member(lan["persons"], lan["group_members"], lan["small_groups"], as_of).first()
    assert got.age_group == band


def test_unparseable_birthdates_are_listed(spark):
    lan = landing(spark, persons=[person(1, user_birthdate=""), person(2, user_birthdate="1990-01-01"),
                                  person(3, user_birthdate="1990"), person(4)])
    found = dimensions.unparseable_birth_dates(lan["persons"]).collect()
    assert sorted(tuple(r) for r in found) == [(1, "F1 L1", ""), (3, "F3 L3", "1990")]


def test_baptized_flag(spark):
    values = [None, "", " ", "  ", "No"]
    lan = landing(spark, persons=[person(i, user_baptized=v) for i, v in enumerate(values)])
    got = {r.member_key: r.is_baptized for r in Star(lan).dim_member.collect()}
    assert [got[i] for i in range(5)] == [False, False, False, True, True]


def test_congregation_from_latest_cell_group(spark):
    def t(year):
        return dt.datetime(year, 1, 1, tzinfo=UTC)

    lan = landing(
        spark,
        persons=[person(1), person(2), person(3)],
        small_groups=[group(10, grp_tag_congregation="EN Adults"), group(11, grp_tag_congregation="CN"),
                      group(12, 147987, grp_tag_congregation="BM"), group(13, grp_tag_congregation="BM")],
        group_members=[member(1, 1, 10, t(2021)), member(2, 1, 11, t(2023)), member(3, 1, 12, t(2024)),
                       member(4, 2, 10, t(2022)), member(5, 2, 13, t(2022))],
    )
    got = {r.member_key: r.congregation_key for r in Star(lan).dim_member.collect()}
    assert got == {1: 3, 2: 2, 3: None}


def test_cell_group_status_and_tag(spark):
    rows = [group(1, grp_status="ARCHIEVED", grp_tag_congregation="EN Adults"),
            group(2, grp_status="ARCHIVED", grp_tag_congregation="en"),
            group(3, grp_status="NEW", grp_tag_congregation="NXG"),
            group(4, grp_status=None, grp_tag_congregation=None),
            group(5, 147987)]
    got = {r.cg_key: (r.status, r.congregation_key) for r in Star(landing(spark, small_groups=rows)).dim_cell_group.collect()}
    assert got == {1: ("Archived", 1), 2: ("Active", None), 3: ("New", None), 4: ("Active", None)}


def test_attendance_fact_and_quarantine(spark):
    lan = landing(
        spark,
        small_groups=[group(1), group(2, 147987)],
        meetings=[meeting(100, 1, "2024-03-01T23:30:00-08:00"), meeting(101, 1, "14/11/2021 20:00"),
                  meeting(102, 2, "2024-03-01T20:00:00+08:00"), meeting(103, 1, "2019-12-31 20:00:00"),
                  meeting(104, 1, "2024-03-05 20:00:00", event_canceled="1")],
        meeting_attendance=[attendance(100, 1), attendance(100, 1), attendance(100, 2, "0", att_job_date=None),
                            attendance(100, 3, "present"), attendance(100, None), attendance(101, 1),
                            attendance(102, 1), attendance(103, 1), attendance(104, 1)],
    )
    star = Star(lan)
    kept = sorted((r.event_key, r.member_key, r.date_key, r.attended) for r in star.fact_cg_attendance.collect())
    assert kept == [(100, 1, 20240301, 1), (100, 1, 20240301, 1), (100, 2, 20240301, 0), (104, 1, 20240305, 1)]
    reasons = sorted(r.reject_reason for r in star.att_checked.where(F.col("reject_reason").isNotNull()).collect())
    assert reasons == ["att_status not 0 or 1", "att_user_key is NULL", "event_startdatetime unparseable",
                       "meeting date outside calendar"]


def test_submission_flags(spark):
    lan = landing(spark, small_groups=[group(1)], meetings=[
        meeting(1, 1, "2024-01-01T20:00:00+08:00", event_att_committed_at=None),
        meeting(2, 1, "2024-01-02T20:00:00+08:00", event_att_committed_at=""),
        meeting(3, 1, "2024-01-03T20:00:00+08:00", event_canceled="false")])
    got = sorted((r.event_key, r.submitted, r.cancelled) for r in Star(lan).fact_cg_submission.collect())
    assert got == [(1, 0, 0), (2, 1, 0)]


@pytest.mark.parametrize("name,key", [
    ("Sunday EN Service", 1), ("EN Service", None), ("NXG English", 1), ("NextGen", 8),
    ("nxg english night", 1), ("Sunday  TM  Service", 6), ("Kids Church", None),
])
def test_service_classification(spark, name, key):
    lan = landing(spark, services=[service(1, name)],
                  checkins=[checkin(1, 1, dt.datetime(2024, 3, 2, 17, tzinfo=UTC))])
    assert Star(lan).fact_celebration_attendance.first().congregation_key == key


def test_checkin_date_in_zone(spark):
    lan = landing(spark, services=[service(1, "English")],
                  checkins=[checkin(1, 1, dt.datetime(2024, 3, 2, 17, tzinfo=UTC)),
                            checkin(2, None, dt.datetime(2024, 3, 2, 17, tzinfo=UTC))])
    assert [r.date_key for r in Star(lan).fact_celebration_attendance.collect()] == [20240302]
    assert Star(lan, zone="Asia/Singapore").fact_celebration_attendance.first().date_key == 20240303


def test_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (-1, 16), (1, 0), (1, 40), (3, 2000), (2, 3)], "n long, d long")
    got = [r.p for r in df.select(X.pct("n", "d").alias("p")).collect()]
    assert got == [6.3, -6.3, None, 2.5, 0.2, 66.7]


def test_avg_attendance_per_zone(spark):
    def d(day):
        return f"2024-01-{day:02d}T20:00:00+08:00"

    lan = landing(
        spark,
        small_groups=[group(1, grp_tag_zone="A"), group(2, grp_tag_zone="B")],
        meetings=[meeting(1, 1, d(2)), meeting(2, 1, d(9)), meeting(3, 2, d(2))],
        meeting_attendance=[attendance(1, u) for u in (1, 2)] + [attendance(2, u) for u in (1, 2, 3, 4)]
        + [attendance(3, u) for u in range(1, 10)] + [attendance(3, 99, "0")],
    )
    got = {r.zone: r.avg_weekly_attendance for r in cell_groups.avg_attendance_by_zone(Star(lan)).collect()}
    assert got == {"A": 3.0, "B": 9.0}


def test_week_over_week(spark):
    rows, i = [], 0
    for day, n in [(dt.date(2023, 12, 12), 10), (dt.date(2024, 1, 3), 15), (dt.date(2024, 1, 9), 12),
                   (dt.date(2024, 1, 23), 6)]:
        for _ in range(n):
            i += 1
            rows.append(checkin(i, 1, dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)))
    lan = landing(spark, services=[service(1, "English")], checkins=rows)
    got = [(r.year, r.week_of_year, r.current_week, r.previous_week, r.wow_change_pct)
           for r in celebration.week_over_week(Star(lan)).collect()]
    assert got == [(2023, 50, 10, None, None), (2024, 1, 15, 10, 50.0), (2024, 2, 12, 15, -20.0),
                   (2024, 4, 6, None, None)]


def test_serving_tiers_include_idle_team_members(spark):
    july = dt.date(2026, 7, 5)
    lan = landing(spark, team_members=team_member_rows([1, 2, 3]),
                  shifts=[shift(i, 1, july) for i in range(4)] + [shift(10 + i, 2, july) for i in range(3)]
                  + [shift(20, None, july), shift(21, 3, dt.date(2026, 6, 30))])
    got = {r.frequency_tier: r.member_count for r in serving.serving_tiers(Star(lan)).collect()}
    assert got == {"High (4+/month) - burnout risk": 1, "Moderate (1-3/month) - consistent": 1,
                   "Low (0/month) - capacity available": 1}


def test_membership_ratio_null_label_last(spark):
    lan = landing(
        spark,
        persons=[person(1, user_membership="Church Member"), person(2, user_membership="Visitor"),
                 person(3, user_membership="Church Member", user_status="Active"),
                 person(4, user_membership="church member")],
        small_groups=[group(10, grp_tag_congregation="EN")],
        group_members=[member(1, 1, 10, dt.datetime(2022, 1, 1, tzinfo=UTC))])
    got = [tuple(r) for r in membership.membership_ratio(Star(lan)).collect()]
    assert got == [("EN - English", 1, 0, 0, 1, 100.0, 0.0), (None, 0, 0, 1, 1, 0.0, 0.0)]


def test_checkin_fact_drops_checkins_without_service(spark):
    lan = landing(spark, services=[service(1, "English")],
                  checkins=[checkin(1, 1, dt.datetime(2024, 1, 1, tzinfo=UTC)),
                            checkin(2, None, dt.datetime(2024, 1, 1, tzinfo=UTC)),
                            checkin(3, 7, dt.datetime(2024, 1, 1, tzinfo=UTC))])
    assert [r.checkin_key for r in facts.fact_celebration_attendance(lan["checkins"], lan["services"]).collect()] == [1]


def test_options_reproduce_old_dashboards(spark):
    def d(day):
        return f"2024-01-{day:02d}T20:00:00+08:00"

    lan = landing(
        spark,
        persons=[person(1, user_birthdate="1970-01-01", user_baptized="No")],
        small_groups=[group(1, grp_tag_zone="A", grp_status="ARCHIVED"), group(2, grp_tag_zone="B")],
        meetings=[meeting(1, 1, d(2)), meeting(2, 1, d(9)), meeting(3, 2, d(2))],
        meeting_attendance=[attendance(1, u) for u in (1, 2)] + [attendance(2, u) for u in (1, 2, 3, 4)]
        + [attendance(3, u) for u in range(1, 10)],
        team_members=team_member_rows([1, 2, 3]),
        shifts=[shift(i, 1, dt.date(2026, 7, 5)) for i in range(4)] + [shift(9, None, dt.date(2026, 7, 6))],
    )
    old = Star(lan, age_bands=config.AGE_BANDS_AS_WRITTEN, not_baptized=("", " ", "No"),
               archived_statuses=("ARCHIEVED", "ARCHIVED"))
    m = old.dim_member.first()
    assert (m.age_group, m.is_baptized) == ("66 and above", False)
    assert {r.cg_key: r.status for r in old.dim_cell_group.collect()} == {1: "Archived", 2: "Active"}
    got = {r.zone: r.avg_weekly_attendance for r in cell_groups.avg_attendance_by_zone(old, as_written=True).collect()}
    assert got == {"A": 5.0, "B": 5.0}
    tiers = {r.frequency_tier: r.member_count for r in serving.serving_tiers(old, as_written=True).collect()}
    assert tiers == {"High (4+/month) - burnout risk": 1, "Moderate (1-3/month) - consistent": 1}


def test_iso_year_keeps_weeks_whole(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2020, 12, 31),), (dt.date(2024, 12, 30),)], "d date")
    calendar = [tuple(r) for r in df.select(*X.year_week("d")).collect()]
    iso = [tuple(r) for r in df.select(*X.year_week("d", iso_year=True)).collect()]
    assert calendar == [(2021, 53), (2020, 53), (2024, 1)]
    assert iso == [(2020, 53), (2020, 53), (2025, 1)]
