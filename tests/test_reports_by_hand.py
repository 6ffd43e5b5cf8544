"""Reports on one small made-up delivery, with every expected row worked out by hand."""

import datetime as dt

import pytest

from helpers import UTC, attendance, checkin, group, landing, meeting, member, person, service, shift
from koinonia.plans.reports import cell_groups as cg
from koinonia.plans.reports import celebration as ce
from koinonia.plans.reports import evangelism as ev
from koinonia.plans.reports import pastoral as pa
from koinonia.plans.reports import serving as sv
from koinonia.plans.reports import training as tr
from koinonia.plans.star import Star

D = dt.date
EN, CN = "EN - English", "CN - Chinese"
JUNE, JULY, JANUARY = D(2026, 6, 29), D(2026, 7, 1), D(2026, 1, 15)
WEEK = {day: day.isocalendar()[1] for day in (JUNE, JULY, JANUARY)}


def at(year, month, day, hour=3):
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


def start(day):
    return f"{day}T20:00:00+08:00"


@pytest.fixture(scope="module")
def star(spark):
    church = {"user_membership": "Church Member"}
    return Star(landing(
        spark,
        persons=[person(1, **church), person(2, user_membership="Visitor"), person(3, **church), person(4, user_status="inactive", **church),
                 person(5, user_role="Zone Pastor"), person(6, user_role="Zone Leader"), person(7, **church)],
        # two cell groups share a name, one has no congregation
        small_groups=[group(10, grp_name="Alpha", grp_tag_congregation="EN 1", grp_size=3), group(11, grp_name="Alpha", grp_tag_congregation="CN 1"),
                      group(14, grp_name="Beta"), group(12, 147987, grp_name="D&D Basics", grp_tag_ministry="Equipping"), group(13, 221572, grp_name="Trip")],
        group_members=[member(1, 1, 10, at(2023, 12, 31, 23)), member(2, 1, 10, at(2024, 5, 1)), member(3, 4, 11, at(2025, 5, 1)),
                       member(4, 3, 14, at(2026, 1, 1)), member(5, 7, 10, at(2026, 2, 1)), member(6, 2, 12, at(2026, 2, 1)), member(7, 2, 12, at(2026, 3, 1))],
        meetings=[meeting(100, 10, start(JUNE)), meeting(101, 10, start(D(2026, 6, 30)), event_att_committed_at=None),
                  meeting(102, 10, start(JULY), event_canceled="1", event_att_committed_at=None), meeting(103, 11, start(JANUARY)),
                  meeting(104, 14, start(JUNE), event_att_committed_at=None), meeting(105, 12, start(JUNE)), meeting(106, 13, start(JUNE))],
        meeting_attendance=[attendance(100, 1), attendance(100, 1), attendance(100, 2, "1", "visitor"), attendance(100, 2, "0", "visitor"),
                            attendance(100, 5, "1", "leader"), attendance(100, 6, "0", "visitor"), attendance(103, 4), attendance(103, 3),
                            attendance(105, 2), attendance(105, 1, "0"), attendance(106, 1), attendance(106, 1)],
        services=[service(1, "EN Service"), service(2, "NXG Camp")],
        checkins=[checkin(1, 1, at(2026, 7, 15), 1), checkin(2, 2, at(2026, 7, 1), 2), checkin(3, 2, at(2026, 7, 2), 2), checkin(4, 2, at(2026, 7, 2)),
                  checkin(5, 1, at(2025, 7, 14), 1), checkin(6, None, at(2026, 7, 1), 1)],
        shifts=[shift(1, 1, D(2026, 7, 5)), shift(2, 1, D(2026, 7, 12)), shift(3, None, D(2026, 7, 12)), shift(4, 2, D(2026, 6, 30), "team a ")],
        team_members=[{"stm_id": i, "stm_user_key": u, "stm_team_key": t, "stm_user_name": "x"} for i, (u, t) in enumerate([(1, 1), (2, 1), (2, 2), (2, None), (None, 3), (4, 1)])],
        decision_forms=[{"nd_id": i, "nd_user_key": u, "nd_form_submitted": 5, "nd_form_title": t, "nd_submitted_at": d} for i, (u, t, d) in enumerate(
            [(1, "A", D(2025, 1, 1)), (None, "A", D(2025, 12, 31)), (1, "a", D(2025, 1, 1)), (1, "A", D(2019, 12, 31))])],
        course_enrolments=[{"dc_id": i, "dc_user_key": 1, "dc_started_at": D(2025, 1, 1), "dc_workflow_completion": s} for i, s in enumerate(["Completed", "completed"])],
    ))


CASES = [
    (cg.cg_scorecard, [(EN, 2026, 6, 66.7, 3, 1, 2, 50.0), (CN, 2026, 1, 100.0, 0, 1, 1, 100.0)]),
    (cg.visitor_visits, [(10, "Alpha", 2, 1, 1), (11, "Alpha", 0, 0, 0)]),
    (cg.cg_size_history, [(10, "Alpha", 2023, 1), (10, "Alpha", 2024, 1), (10, "Alpha", 2025, 1), (10, "Alpha", 2026, 2),
                          (11, "Alpha", 2025, 1), (11, "Alpha", 2026, 1), (14, "Beta", 2026, 1)]),
    (cg.missing_submissions, [("Alpha", "Zone 1", EN, D(2026, 6, 30))]),
    (cg.weekly_sessions, [(2026, WEEK[JUNE], 3, 1), (2026, WEEK[JANUARY], 1, 0)]),
    (cg.attendance_vs_roster, [(10, 2026, WEEK[JUNE], 4, 3, 133.3), (11, 2026, WEEK[JANUARY], 2, 10, 20.0)]),
    (cg.zone_leader_visits, [("F6 L6", "Alpha", "Zone 1", 2026, WEEK[JUNE], 0)]),
    (cg.pastor_attendance, [("F5 L5", "Zone Pastor", "Alpha", "Zone 1", 2026, WEEK[JUNE], 1)]),
    (pa.lapsed_members, [(EN, 1, 2, 50.0), (None, 0, 2, 0.0)]),
    (pa.person_activity_summary, [(1, 2, JUNE, 1, 2, 2, "completed"), (2, 1, JUNE, 2, 1, 0, None), (3, 1, JANUARY, 0, 0, 0, None), (4, 1, JANUARY, 0, 0, 0, None),
                                  (5, 1, JUNE, 0, 0, 0, None), (6, 0, None, 0, 0, 0, None), (7, 0, None, 0, 0, 0, None)]),
    (sv.serving_by_team, [("Ministry", "Team A", 2026, 7, 3, 1), ("Ministry", "team a ", 2026, 6, 1, 1)]),
    (sv.idle_volunteers, [(2, 2), (4, 1)]),
    (sv.roster_serving_pct, [(EN, 1, 2, 50.0), (None, 1, 4, 25.0)]),
    (ev.decisions_by_form, [(2025, 5, "A", 2), (2025, 5, "a", 1)]),
    (ev.discipleship_status, [("Completed", 1), ("completed", 1)]),
    (ce.youth_checkins, [("NXG Camp", 2026, 7, 3, 1)]),
    (tr.specialized_tracks, [("D&D Basics", 1)]),
    (tr.leadership_completion, [("D&D Basics", "Equipping", 1)]),
    (tr.mission_participation, [("Trip", EN, 1)]),
]


@pytest.mark.parametrize("report,want", CASES, ids=[c[0].__name__ for c in CASES])
def test_report(star, report, want):
    assert sorted(map(tuple, report(star).collect()), key=str) == sorted(want, key=str)
