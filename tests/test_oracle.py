"""Each job against its reference SQL, run by DuckDB over the same landing tables."""

import pytest

from koinonia import jobs
from koinonia.plans import build, quality, star
from koinonia.plans.reports import cell_groups as cg
from koinonia.plans.reports import celebration as ce
from koinonia.plans.reports import evangelism as ev
from koinonia.plans.reports import membership as mb
from koinonia.plans.reports import pastoral as pa
from koinonia.plans.reports import serving as sv
from koinonia.plans.reports import training as tr

from helpers import assert_same_rows, duck_for

CASES = [
    (jobs.dim_member, star.DIM_MEMBER_SQL),
    (jobs.dim_cell_group, star.DIM_CELL_GROUP_SQL),
    (jobs.fact_cg_attendance, star.FACT_CG_ATTENDANCE_SQL),
    (jobs.fact_cg_submission, star.FACT_CG_SUBMISSION_SQL),
    (jobs.fact_decisions, star.FACT_DECISIONS_SQL),
    (jobs.fact_discipleship, star.FACT_DISCIPLESHIP_SQL),
    (jobs.fact_celebration_attendance, star.FACT_CELEBRATION_ATTENDANCE_SQL),
    (jobs.fact_serving, star.FACT_SERVING_SQL),
    (jobs.build_star, build.BUILD_STAR_SQL),
    (jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    (jobs.land_raw_tables, quality.LAND_RAW_TABLES_SQL),
    (jobs.layer_row_counts, quality.LAYER_ROW_COUNTS_SQL),
    (jobs.orphan_counts, quality.ORPHAN_COUNTS_SQL),
    (jobs.congregation_distribution, quality.CONGREGATION_DISTRIBUTION_SQL),
    (jobs.attendance_reconciliation, quality.ATTENDANCE_RECONCILIATION_SQL),
    (jobs.cg_size_by_year, mb.CG_SIZE_BY_YEAR_SQL),
    (jobs.staff_demographics, mb.STAFF_DEMOGRAPHICS_SQL),
    (jobs.cg_leader_demographics, mb.CG_LEADER_DEMOGRAPHICS_SQL),
    (jobs.pastor_demographics, mb.PASTOR_DEMOGRAPHICS_SQL),
    (jobs.membership_ratio, mb.MEMBERSHIP_RATIO_SQL),
    (jobs.weekly_cg_attendance, cg.WEEKLY_CG_ATTENDANCE_SQL),
    (jobs.cg_health, cg.CG_HEALTH_SQL),
    (jobs.weekly_attendance_by_zone, cg.WEEKLY_ATTENDANCE_BY_ZONE_SQL),
    (jobs.avg_attendance_by_zone, cg.AVG_ATTENDANCE_BY_ZONE_SQL),
    (jobs.weekly_attendance_by_cg, cg.WEEKLY_ATTENDANCE_BY_CG_SQL),
    (jobs.submission_rate, cg.SUBMISSION_RATE_SQL),
    (jobs.missing_submissions, cg.MISSING_SUBMISSIONS_SQL),
    (jobs.pastor_attendance, cg.PASTOR_ATTENDANCE_SQL),
    (jobs.zone_leader_visits, cg.ZONE_LEADER_VISITS_SQL),
    (jobs.weekly_sessions, cg.WEEKLY_SESSIONS_SQL),
    (jobs.attendance_vs_roster, cg.ATTENDANCE_VS_ROSTER_SQL),
    (jobs.cg_scorecard, cg.CG_SCORECARD_SQL),
    (jobs.cg_scheduled_pct, cg.CG_SCHEDULED_PCT_SQL),
    (jobs.visitor_visits, cg.VISITOR_VISITS_SQL),
    (jobs.cg_size_history, cg.CG_SIZE_HISTORY_SQL),
    (jobs.attendance_settling, cg.ATTENDANCE_SETTLING_SQL),
    (jobs.decisions_by_month, ev.DECISIONS_BY_MONTH_SQL),
    (jobs.decisions_by_congregation, ev.DECISIONS_BY_CONGREGATION_SQL),
    (jobs.decisions_by_form, ev.DECISIONS_BY_FORM_SQL),
    (jobs.program_decisions, ev.PROGRAM_DECISIONS_SQL),
    (jobs.baptisms_by_congregation, ev.BAPTISMS_BY_CONGREGATION_SQL),
    (jobs.discipleship_by_month, ev.DISCIPLESHIP_BY_MONTH_SQL),
    (jobs.discipleship_status, ev.DISCIPLESHIP_STATUS_SQL),
    (jobs.actively_serving, sv.ACTIVELY_SERVING_SQL),
    (jobs.serving_tiers, sv.SERVING_TIERS_SQL),
    (jobs.serving_by_team, sv.SERVING_BY_TEAM_SQL),
    (jobs.idle_volunteers, sv.IDLE_VOLUNTEERS_SQL),
    (jobs.roster_serving_pct, sv.ROSTER_SERVING_PCT_SQL),
    (jobs.checkins_by_kind, ce.CHECKINS_BY_KIND_SQL),
    (jobs.checkins_by_congregation, ce.CHECKINS_BY_CONGREGATION_SQL),
    (jobs.week_over_week, ce.WEEK_OVER_WEEK_SQL),
    (jobs.youth_checkins, ce.YOUTH_CHECKINS_SQL),
    (jobs.service_headcount, ce.SERVICE_HEADCOUNT_SQL),
    (jobs.training_engagement, tr.TRAINING_ENGAGEMENT_SQL),
    (jobs.leadership_completion, tr.LEADERSHIP_COMPLETION_SQL),
    (jobs.specialized_tracks, tr.SPECIALIZED_TRACKS_SQL),
    (jobs.mcpp1_completion, tr.MCPP1_COMPLETION_SQL),
    (jobs.mcpp2_completion, tr.MCPP2_COMPLETION_SQL),
    (jobs.mission_participation, tr.MISSION_PARTICIPATION_SQL),
    (jobs.lapsed_members, pa.LAPSED_MEMBERS_SQL),
    (jobs.assimilation_rate, pa.ASSIMILATION_RATE_SQL),
    (jobs.person_activity_summary, pa.PERSON_ACTIVITY_SUMMARY_SQL),
    (jobs.volunteer_retention, pa.VOLUNTEER_RETENTION_SQL),
    (jobs.newcomer_followup, pa.NEWCOMER_FOLLOWUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_for(root)
    df = job(spark, root)
    want = con.execute(sql).fetchall()
    want_cols = [d[0] for d in con.description]
    assert df.columns == want_cols
    assert_same_rows(df, want)
