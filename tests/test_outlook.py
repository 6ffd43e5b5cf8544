"""People reached and expected check-ins, against exact counts and what happened."""

import datetime as dt

import numpy as np

from koinonia import jobs
from koinonia.plans.reports import celebration, cell_groups, journeys, outlook
from koinonia.plans.star import Star

from helpers import UTC, attendance, checkin, group, landing, meeting, member, person, service, shift

D = dt.date


def test_people_reached_equals_exact_counts(spark, sf001):
    star = Star.from_folder(spark, sf001)
    visits = star.att.where("attended = 1").join(star.cg_labels.select("cg_key", "congregation_label"), "cg_key")
    from koinonia.functions import expressions as X
    checkins = star.celebration.select(X.congregation_label("congregation_key").alias("congregation_label"), "event_date", "member_key")
    people = visits.select("congregation_label", "event_date", "member_key").union(checkins).where(
        "member_key is not null and congregation_label is not null").distinct().toPandas()
    people["event_date"] = people["event_date"].map(D.toordinal)
    found = jobs.people_reached(spark, sf001).toPandas()
    by_label = dict(list(people.groupby("congregation_label")))
    sundays = range(D(2020, 1, 5).toordinal(), D(2026, 7, 15).toordinal() + 1, 7)
    assert len(found) == sum(((own["event_date"] > s - 364) & (own["event_date"] <= s)).any() for own in by_label.values() for s in sundays)
    for row in found.sample(60, random_state=1).itertuples():
        own, last = by_label[row.congregation_label], row.week_end.toordinal()
        for name, weeks in outlook.PERIODS.items():
            exact = own[(own["event_date"] > last - 7 * weeks) & (own["event_date"] <= last)]["member_key"].nunique()
            assert getattr(row, name) == exact or (exact > 100 and abs(getattr(row, name) - exact) <= 0.05 * exact)


def test_forecast_beats_the_same_week_last_year(spark, sf001):
    found = jobs.service_growth_forecast(spark, sf001).toPandas()
    star = Star.from_folder(spark, sf001)
    from koinonia.functions import expressions as X
    from pyspark.sql import functions as F
    weekly = star.celebration.groupBy(X.congregation_label("congregation_key").alias("congregation_label"),
                                      F.date_trunc("week", "event_date").cast("date").alias("week_start")).count().toPandas()
    both = found.merge(weekly, "left", ["congregation_label", "week_start"]).fillna({"count": 0})
    assert (found["expected_checkins"] >= 0).all() and found["week_start"].min() == D(2026, 1, 5)
    assert (both["expected_checkins"] - both["count"]).abs().sum() <= 0.9 * (both["year_ago"] - both["count"]).abs().sum()


def test_forecast_follows_a_season():
    weeks = np.arange(52 * 4 + 10)
    counts = (100 + weeks / 2) * (1 + 0.5 * np.sin(2 * np.pi * weeks / 52))
    found = outlook.forecast(counts[:-13])
    assert np.abs(found / counts[-13:] - 1).max() < 0.15
    assert (outlook.forecast(np.zeros(13)) == 0).all()


def test_activity_counts_where_people_belonged_on_the_day(spark):
    joined = lambda y, m: dt.datetime(y, m, 10, tzinfo=UTC)
    lan = landing(
        spark, persons=[person(1), person(2)], services=[service(1, "EN Service")],
        small_groups=[group(1, grp_tag_congregation="EN"), group(2, grp_tag_congregation="CN"), group(3)],
        group_members=[member(1, 1, 1, joined(2023, 1)), member(2, 1, 2, joined(2024, 2))],
        meetings=[meeting(1, 3, "2024-02-09T20:00:00+08:00"), meeting(2, 3, "2024-02-10T20:00:00+08:00")],
        meeting_attendance=[attendance(1, 1), attendance(1, 1), attendance(2, 1), attendance(2, 1, status="0"), attendance(2, 2)],
        checkins=[checkin(1, 1, dt.datetime(2022, 5, 1, tzinfo=UTC), 1), checkin(2, 1, dt.datetime(2022, 5, 1, tzinfo=UTC))],
        shifts=[shift(1, 1, D(2024, 3, 3))])
    got = {tuple(r) for r in journeys.activity_by_past_congregation(Star(lan)).collect()}
    assert got == {("EN - English", 2024, 2, 2, 0, 0, 0, 0), ("CN - Chinese", 2024, 2, 1, 0, 0, 0, 0), (None, 2024, 2, 1, 0, 0, 0, 0),
                   (None, 2022, 5, 0, 1, 0, 0, 0), ("CN - Chinese", 2024, 3, 0, 0, 1, 0, 0)}


def test_attendance_settles_with_later_reports(spark):
    """Made-up reports: one on time, one late, one corrected twice, one without a readable date."""
    at = lambda day: {"att_job_date": f"2024-{day}T10:00:00"}
    lan = landing(
        spark, small_groups=[group(1)], meetings=[meeting(1, 1, "2024-03-06T20:00:00+08:00"), meeting(2, 1, "2024-03-13T20:00:00+08:00")],
        meeting_attendance=[
            attendance(1, 1, **at("03-13")), attendance(1, 1, **at("03-13")), attendance(1, 2, att_job_date="2024-03-14T07:59:59+08:00"),
            attendance(1, 3, **at("03-14")), attendance(1, 4, "0", **at("03-07")), attendance(1, 4, **at("04-01")), attendance(1, 4, "0", **at("06-30")),
            attendance(1, 5, att_job_date="soon"), attendance(1, 6, "0", **at("03-08")), attendance(1, 6, "1", **at("03-08")),
            attendance(2, 1, "0", **at("03-14"))])
    assert [tuple(r) for r in cell_groups.attendance_settling(Star(lan)).collect()] == [(2024, 10, 4, 6, 6, 5, 80.0), (2024, 11, 0, 0, 0, 0, None)]


def test_livestream_beside_attendance_in_person(spark):
    times = [{"cet_id": i, "cet_ce_event_key": s, "cet_shows_at": dt.datetime(2024, 3, 3, 9), "cet_total_count": n} for i, s, n in [(1, 1, 30), (2, 1, None), (3, 9, 5)]]
    star = Star(landing(spark, services=[service(1, "English Service"), service(2, "Chinese Service")], service_times=times))
    streams = spark.createDataFrame([(1, 10, D(2024, 3, 3)), (2, 7, D(2024, 3, 3)), (1, 4, D(2024, 3, 4))], "service_id long, viewers long, streamed_on date")
    found = lambda feed: {tuple(r) for r in celebration.celebration_with_livestream(star, feed).collect()}
    assert found(streams) == {("EN - English", 2024, 9, 30, 10, 40, 25.0), ("EN - English", 2024, 10, 0, 4, 4, 100.0),
                              ("CN - Chinese", 2024, 9, 0, 7, 7, 100.0), (None, 2024, 9, 5, 0, 5, 0.0)}
    assert found(streams.limit(0)) == {("EN - English", 2024, 9, 30, 0, 30, 0.0), (None, 2024, 9, 5, 0, 5, 0.0)}
