"""Runnable jobs: one function per report or load, taking (spark, root).

``root`` is the folder holding the landing tables as ``<name>.parquet``. Each
job reads them with their declared schemas, builds what it needs of the star
lazily and returns the result DataFrame. Jobs with parameters use the
library defaults (``as_of`` 2026-07-15, zone UTC); call the underlying
functions in :mod:`koinonia.plans` to pass others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia import session
from koinonia.plans import build, dashboards, dimensions, incremental, quality
from koinonia.plans.reports import cell_groups as cg
from koinonia.plans.reports import celebration as ce
from koinonia.plans.reports import evangelism as ev
from koinonia.plans.reports import journeys, outlook
from koinonia.plans.reports import membership as mb
from koinonia.plans.reports import pastoral as pa
from koinonia.plans.reports import serving as sv
from koinonia.plans.reports import training as tr
from koinonia.plans.star import Star
from koinonia.sources.landing import Landing


def star_of(spark: SparkSession, root: str) -> Star:
    session.tune(spark)
    return Star.from_folder(spark, root)


# loads
def dim_member(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).dim_member


def dim_cell_group(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).dim_cell_group


def fact_cg_attendance(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).fact_cg_attendance


def fact_cg_submission(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).fact_cg_submission


def fact_decisions(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).fact_decisions


def fact_discipleship(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).fact_discipleship


def fact_celebration_attendance(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).fact_celebration_attendance


def fact_serving(spark: SparkSession, root: str) -> DataFrame:
    return star_of(spark, root).fact_serving


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild into a new snapshot folder under the session's work folder."""
    session.tune(spark)
    return build.build_star(Landing(spark, root), session.new_run_dir(spark, "star"))


def attendance_since_mark(spark: SparkSession, root: str) -> DataFrame:
    """First load by mark: the fact and its new mark are stored together, then returned."""
    state = session.new_run_dir(spark, "attendance-since-mark")
    fact = incremental.load_attendance_since_mark(star_of(spark, root), state)
    return fact.withColumn("new_mark", F.lit(incremental.stored_mark(spark, state)).cast("timestamp"))


def unparseable_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """People whose birth date cannot be read, with the text as typed."""
    return dimensions.unparseable_birth_dates(Landing(spark, root)["persons"])


def refresh_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Star refresh, then every dashboard report computed from the published star."""
    session.tune(spark)
    run = session.new_run_dir(spark, "dashboards")
    return dashboards.refresh_after_build(Landing(spark, root), f"{run}/star", f"{run}/reports")


# quality
def land_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    session.tune(spark)
    return quality.land_raw_tables(Landing(spark, root), session.new_run_dir(spark, "landing"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    session.tune(spark)
    return quality.check_constraints(Landing(spark, root))


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.layer_row_counts(star_of(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_counts(star_of(spark, root))


def congregation_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.congregation_distribution(star_of(spark, root))


def attendance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.attendance_reconciliation(star_of(spark, root))


# membership
def cg_size_by_year(spark: SparkSession, root: str) -> DataFrame:
    return mb.cg_size_by_year(star_of(spark, root))


def staff_demographics(spark: SparkSession, root: str) -> DataFrame:
    return mb.staff_demographics(star_of(spark, root))


def cg_leader_demographics(spark: SparkSession, root: str) -> DataFrame:
    return mb.cg_leader_demographics(star_of(spark, root))


def membership_ratio(spark: SparkSession, root: str) -> DataFrame:
    return mb.membership_ratio(star_of(spark, root))


def pastor_demographics(spark: SparkSession, root: str) -> DataFrame:
    return mb.pastor_demographics(star_of(spark, root))


# cell groups
def weekly_cg_attendance(spark: SparkSession, root: str) -> DataFrame:
    return cg.weekly_cg_attendance(star_of(spark, root))


def cg_health(spark: SparkSession, root: str) -> DataFrame:
    return cg.cg_health(star_of(spark, root))


def weekly_attendance_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return cg.weekly_attendance_by_zone(star_of(spark, root))


def avg_attendance_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return cg.avg_attendance_by_zone(star_of(spark, root))


def weekly_attendance_by_cg(spark: SparkSession, root: str) -> DataFrame:
    return cg.weekly_attendance_by_cg(star_of(spark, root))


def submission_rate(spark: SparkSession, root: str) -> DataFrame:
    return cg.submission_rate(star_of(spark, root))


def missing_submissions(spark: SparkSession, root: str) -> DataFrame:
    return cg.missing_submissions(star_of(spark, root))


def pastor_attendance(spark: SparkSession, root: str) -> DataFrame:
    return cg.pastor_attendance(star_of(spark, root))


def zone_leader_visits(spark: SparkSession, root: str) -> DataFrame:
    return cg.zone_leader_visits(star_of(spark, root))


def weekly_sessions(spark: SparkSession, root: str) -> DataFrame:
    return cg.weekly_sessions(star_of(spark, root))


def attendance_vs_roster(spark: SparkSession, root: str) -> DataFrame:
    return cg.attendance_vs_roster(star_of(spark, root))


def cg_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return cg.cg_scorecard(star_of(spark, root))


def cg_scheduled_pct(spark: SparkSession, root: str) -> DataFrame:
    return cg.cg_scheduled_pct(star_of(spark, root))


def visitor_visits(spark: SparkSession, root: str) -> DataFrame:
    return cg.visitor_visits(star_of(spark, root))


def cg_size_history(spark: SparkSession, root: str) -> DataFrame:
    return cg.cg_size_history(star_of(spark, root))


def attendance_settling(spark: SparkSession, root: str) -> DataFrame:
    return cg.attendance_settling(star_of(spark, root))


# evangelism
def decisions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ev.decisions_by_month(star_of(spark, root))


def decisions_by_congregation(spark: SparkSession, root: str) -> DataFrame:
    return ev.decisions_by_congregation(star_of(spark, root))


def decisions_by_form(spark: SparkSession, root: str) -> DataFrame:
    return ev.decisions_by_form(star_of(spark, root))


def program_decisions(spark: SparkSession, root: str) -> DataFrame:
    return ev.program_decisions(star_of(spark, root))


def baptisms_by_congregation(spark: SparkSession, root: str) -> DataFrame:
    return ev.baptisms_by_congregation(star_of(spark, root))


def discipleship_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ev.discipleship_by_month(star_of(spark, root))


def discipleship_status(spark: SparkSession, root: str) -> DataFrame:
    return ev.discipleship_status(star_of(spark, root))


# serving
def actively_serving(spark: SparkSession, root: str) -> DataFrame:
    return sv.actively_serving(star_of(spark, root))


def serving_tiers(spark: SparkSession, root: str) -> DataFrame:
    return sv.serving_tiers(star_of(spark, root))


def serving_by_team(spark: SparkSession, root: str) -> DataFrame:
    return sv.serving_by_team(star_of(spark, root))


def idle_volunteers(spark: SparkSession, root: str) -> DataFrame:
    return sv.idle_volunteers(star_of(spark, root))


def roster_serving_pct(spark: SparkSession, root: str) -> DataFrame:
    return sv.roster_serving_pct(star_of(spark, root))


# celebration
def checkins_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return ce.checkins_by_kind(star_of(spark, root))


def checkins_by_congregation(spark: SparkSession, root: str) -> DataFrame:
    return ce.checkins_by_congregation(star_of(spark, root))


def week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return ce.week_over_week(star_of(spark, root))


def youth_checkins(spark: SparkSession, root: str) -> DataFrame:
    return ce.youth_checkins(star_of(spark, root))


def service_headcount(spark: SparkSession, root: str) -> DataFrame:
    return ce.service_headcount(star_of(spark, root))


# training and mission
def training_engagement(spark: SparkSession, root: str) -> DataFrame:
    return tr.training_engagement(star_of(spark, root))


def leadership_completion(spark: SparkSession, root: str) -> DataFrame:
    return tr.leadership_completion(star_of(spark, root))


def specialized_tracks(spark: SparkSession, root: str) -> DataFrame:
    return tr.specialized_tracks(star_of(spark, root))


def mcpp1_completion(spark: SparkSession, root: str) -> DataFrame:
    return tr.mcpp1_completion(star_of(spark, root))


def mcpp2_completion(spark: SparkSession, root: str) -> DataFrame:
    return tr.mcpp2_completion(star_of(spark, root))


def mission_participation(spark: SparkSession, root: str) -> DataFrame:
    return tr.mission_participation(star_of(spark, root))


# pastoral follow-up
def lapsed_members(spark: SparkSession, root: str) -> DataFrame:
    return pa.lapsed_members(star_of(spark, root))


def assimilation_rate(spark: SparkSession, root: str) -> DataFrame:
    return pa.assimilation_rate(star_of(spark, root))


def person_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return pa.person_activity_summary(star_of(spark, root))


def approx_monthly_attendees(spark: SparkSession, root: str) -> DataFrame:
    return pa.approx_monthly_attendees(star_of(spark, root))


def volunteer_retention(spark: SparkSession, root: str) -> DataFrame:
    return pa.volunteer_retention(star_of(spark, root))


def newcomer_followup(spark: SparkSession, root: str) -> DataFrame:
    return pa.newcomer_followup(star_of(spark, root))


# people over time
def visitor_to_member_funnel(spark: SparkSession, root: str) -> DataFrame:
    return journeys.visitor_to_member_funnel(star_of(spark, root))


def absence_followup(spark: SparkSession, root: str) -> DataFrame:
    return journeys.absence_followup(star_of(spark, root))


def congregation_history(spark: SparkSession, root: str) -> DataFrame:
    return journeys.congregation_history(star_of(spark, root))


def group_multiplication(spark: SparkSession, root: str) -> DataFrame:
    return journeys.group_multiplication(star_of(spark, root))


def lapse_risk(spark: SparkSession, root: str) -> DataFrame:
    session.tune(spark)
    return journeys.lapse_risk(Star.from_folder(spark, root, as_of=journeys.LAPSE_AS_OF))


def activity_by_past_congregation(spark: SparkSession, root: str) -> DataFrame:
    return journeys.activity_by_past_congregation(star_of(spark, root))


def people_reached(spark: SparkSession, root: str) -> DataFrame:
    """Stores the daily summaries, then answers every period from them."""
    path = session.new_run_dir(session.tune(spark), "people-reached") + "/daily"
    outlook.daily_reach(star_of(spark, root)).write.parquet(path)
    return outlook.people_reached(spark.read.parquet(path))


def service_growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    return outlook.service_growth_forecast(star_of(spark, root))
