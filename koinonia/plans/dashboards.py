"""Dashboard refresh: every report for one ``as_of``, each published as its own table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia.plans.reports import cell_groups as cg
from koinonia.plans.reports import celebration as ce
from koinonia.plans.reports import evangelism as ev
from koinonia.plans.reports import membership as mb
from koinonia.plans.reports import pastoral as pa
from koinonia.plans.reports import serving as sv
from koinonia.plans.reports import training as tr
from koinonia.plans.star import Star
from koinonia.sources import storage

# Reports published by a dashboard refresh, by table name.
DASHBOARD_REPORTS = {
    "cg_size_by_year": mb.cg_size_by_year,
    "staff_demographics": mb.staff_demographics,
    "cg_leader_demographics": mb.cg_leader_demographics,
    "membership_ratio": mb.membership_ratio,
    "pastor_demographics": mb.pastor_demographics,
    "weekly_cg_attendance": cg.weekly_cg_attendance,
    "cg_health": cg.cg_health,
    "weekly_attendance_by_zone": cg.weekly_attendance_by_zone,
    "avg_attendance_by_zone": cg.avg_attendance_by_zone,
    "weekly_attendance_by_cg": cg.weekly_attendance_by_cg,
    "submission_rate": cg.submission_rate,
    "missing_submissions": cg.missing_submissions,
    "pastor_attendance": cg.pastor_attendance,
    "zone_leader_visits": cg.zone_leader_visits,
    "weekly_sessions": cg.weekly_sessions,
    "attendance_vs_roster": cg.attendance_vs_roster,
    "cg_scorecard": cg.cg_scorecard,
    "cg_scheduled_pct": cg.cg_scheduled_pct,
    "visitor_visits": cg.visitor_visits,
    "cg_size_history": cg.cg_size_history,
    "decisions_by_month": ev.decisions_by_month,
    "decisions_by_congregation": ev.decisions_by_congregation,
    "decisions_by_form": ev.decisions_by_form,
    "program_decisions": ev.program_decisions,
    "baptisms_by_congregation": ev.baptisms_by_congregation,
    "discipleship_by_month": ev.discipleship_by_month,
    "discipleship_status": ev.discipleship_status,
    "actively_serving": sv.actively_serving,
    "serving_tiers": sv.serving_tiers,
    "serving_by_team": sv.serving_by_team,
    "idle_volunteers": sv.idle_volunteers,
    "roster_serving_pct": sv.roster_serving_pct,
    "checkins_by_kind": ce.checkins_by_kind,
    "checkins_by_congregation": ce.checkins_by_congregation,
    "week_over_week": ce.week_over_week,
    "youth_checkins": ce.youth_checkins,
    "service_headcount": ce.service_headcount,
    "training_engagement": tr.training_engagement,
    "leadership_completion": tr.leadership_completion,
    "specialized_tracks": tr.specialized_tracks,
    "mcpp1_completion": tr.mcpp1_completion,
    "mcpp2_completion": tr.mcpp2_completion,
    "mission_participation": tr.mission_participation,
    "lapsed_members": pa.lapsed_members,
    "assimilation_rate": pa.assimilation_rate,
    "approx_monthly_attendees": pa.approx_monthly_attendees,
    "volunteer_retention": pa.volunteer_retention,
    "newcomer_followup": pa.newcomer_followup,
}


def refresh_after_build(landing, star_root: str, out_root: str, as_of=None) -> DataFrame:
    """Build and publish the star, then refresh every dashboard from the published snapshot."""
    from koinonia.plans.build import build_star
    from koinonia.plans.star import PublishedStar
    build_star(landing, star_root, as_of)
    return refresh_dashboards(PublishedStar(landing, star_root, as_of), out_root)


def refresh_dashboards(star: Star, out_root: str) -> DataFrame:
    """Compute every dashboard report for ``star.as_of`` and publish each as a table.

    All reports of one refresh are written as one version under ``out_root``
    and become visible together when the version is committed. Returns one
    row per report: report_name, row_count and the path written.
    """
    spark = star.spark
    version = (storage.latest_version(spark, out_root) or 0) + 1
    attempt = storage.new_attempt()
    storage.write_versions({name: report(star) for name, report in DASHBOARD_REPORTS.items()}, out_root, version,
                           attempt)
    storage.commit(spark, out_root, version, attempt, as_of=star.as_of.isoformat())
    parts = [
        storage.read_version(spark, out_root, name, version).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count",
            F.lit(storage.version_path(out_root, name, version, attempt)).alias("path"))
        for name in DASHBOARD_REPORTS
    ]
    return functools.reduce(lambda a, b: a.unionByName(b), parts)
