"""Fact loads: the six facts of the star.

Each load comes in two forms. ``*_checked`` returns every candidate row with a
``reject_reason`` column that is NULL for rows that load and names the failed
rule otherwise; the plain function keeps the good rows with the fact's
columns. Splitting one checked frame into the fact and its quarantine keeps the
two consistent by construction: together they hold every source row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.plans.dimensions import cell_groups

ATTENDANCE_COLUMNS = ["member_key", "cg_key", "date_key", "event_key", "attended", "user_role"]
SUBMISSION_COLUMNS = ["cg_key", "date_key", "event_key", "submitted", "cancelled"]
DECISION_COLUMNS = ["decision_key", "member_key", "date_key", "form_id", "form_title",
                    "congregation_key", "reason"]
DISCIPLESHIP_COLUMNS = ["discipleship_key", "member_key", "started_date_key", "completed_date_key", "status"]
CELEBRATION_COLUMNS = ["checkin_key", "member_key", "date_key", "kind", "service_name", "congregation_key"]
SERVING_COLUMNS = ["serving_key", "member_key", "date_key", "team_name", "ministry", "position"]


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(True))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def cg_meetings(meetings: DataFrame, small_groups: DataFrame) -> DataFrame:
    """Meetings of cell groups with their parsed date and the meeting-level checks.

    The group comes from the meeting; a semi join keeps meetings whose group
    is a cell group, so nothing of the group table is carried along.
    """
    cg_ids = cell_groups(small_groups).select(F.col("grp_id"))
    m = meetings.select(
        "event_id", "event_group_key", "event_startdatetime", "event_canceled", "event_att_committed_at"
    ).join(cg_ids, F.col("event_group_key") == F.col("grp_id"), "left_semi")
    meeting_date = X.start_date("event_startdatetime")
    return m.select(
        F.col("event_id"),
        F.col("event_group_key").alias("cg_key"),
        meeting_date.alias("event_date"),
        F.col("event_canceled"),
        F.col("event_att_committed_at"),
        first_failure(
            (meeting_date.isNull(), "event_startdatetime unparseable"),
            (~X.in_calendar(meeting_date), "meeting date outside calendar"),
        ).alias("meeting_reject"),
    )


def fact_cg_attendance_checked(attendance: DataFrame, meetings: DataFrame,
                               small_groups: DataFrame) -> DataFrame:
    """Every attendance row of a cell-group meeting, with its reject reason.

    The meeting decides group and date; ``att_group_key`` is ignored. Repeated
    rows stay repeated. The join to meetings is an equi-join on the event id,
    which Spark plans as a shuffle join at scale (adaptive execution turns it
    into a broadcast when the meeting side proves small, and splits a meeting
    that holds a large share of the rows).
    """
    return attendance_of_meetings(attendance, cg_meetings(meetings, small_groups))


def attendance_of_meetings(attendance: DataFrame, meetings: DataFrame, *extra: str) -> DataFrame:
    """Attendance rows of meetings that are already checked, as ``cg_meetings`` gives them.

    ``extra`` names further attendance columns to keep.
    """
    mt = meetings.select("event_id", "cg_key", "event_date", "meeting_reject")
    a = attendance.select("att_event_key", "att_user_key", "att_user_role", "att_status", *extra)
    j = a.join(mt, a.att_event_key == mt.event_id, "inner")
    status = F.col("att_status")
    return j.select(
        F.col("att_user_key").alias("member_key"),
        F.col("cg_key"),
        X.date_key("event_date").alias("date_key"),
        F.col("event_id").alias("event_key"),
        F.when(status.isin("0", "1"), status.cast("int")).alias("attended"),
        F.col("att_user_role").alias("user_role"),
        F.col("event_date"),
        F.col("att_status"),
        F.coalesce(
            F.col("meeting_reject"),
            first_failure(
                (F.col("att_user_key").isNull(), "att_user_key is NULL"),
                (~status.isin("0", "1"), "att_status not 0 or 1"),
            ),
        ).alias("reject_reason"),
        *extra,
    )


def fact_cg_attendance(attendance: DataFrame, meetings: DataFrame, small_groups: DataFrame,
                       keep_date: bool = False) -> DataFrame:
    """Attendance fact: one row per kept attendance row of a cell-group meeting."""
    cols = ATTENDANCE_COLUMNS + (["event_date"] if keep_date else [])
    return fact_cg_attendance_checked(attendance, meetings, small_groups).where(
        F.col("reject_reason").isNull()
    ).select(*cols)


def fact_cg_submission_checked(meetings: DataFrame, small_groups: DataFrame) -> DataFrame:
    """Every cell-group meeting with submitted and cancelled flags and its reject reason."""
    m = cg_meetings(meetings, small_groups)
    canceled = F.col("event_canceled")
    return m.select(
        F.col("cg_key"),
        X.date_key("event_date").alias("date_key"),
        F.col("event_id").alias("event_key"),
        F.when(F.col("event_att_committed_at").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("submitted"),
        F.when(canceled.isin("0", "1"), canceled.cast("int")).alias("cancelled"),
        F.col("event_date"),
        F.coalesce(
            F.col("meeting_reject"),
            first_failure((~canceled.isin("0", "1"), "event_canceled not 0 or 1")),
        ).alias("reject_reason"),
    )


def fact_cg_submission(meetings: DataFrame, small_groups: DataFrame, keep_date: bool = False) -> DataFrame:
    """Submission fact: one row per kept cell-group meeting, keyed by event."""
    cols = SUBMISSION_COLUMNS + (["event_date"] if keep_date else [])
    return fact_cg_submission_checked(meetings, small_groups).where(
        F.col("reject_reason").isNull()
    ).select(*cols)


def fact_decisions_checked(decision_forms: DataFrame, person_congregation: DataFrame) -> DataFrame:
    """Decision forms with the person's congregation at load time and a reject reason."""
    d = decision_forms.select(
        "nd_id", "nd_user_key", "nd_form_submitted", "nd_form_title", "nd_submitted_at", "nd_reason"
    )
    j = d.join(person_congregation, d.nd_user_key == person_congregation.person_key, "left")
    day = F.col("nd_submitted_at")
    return j.select(
        F.col("nd_id").alias("decision_key"),
        F.col("nd_user_key").alias("member_key"),
        X.date_key(day).alias("date_key"),
        F.col("nd_form_submitted").alias("form_id"),
        F.col("nd_form_title").alias("form_title"),
        F.col("congregation_key").cast("int").alias("congregation_key"),
        F.col("nd_reason").alias("reason"),
        day.alias("event_date"),
        first_failure((~X.in_calendar(day), "nd_submitted_at outside calendar")).alias("reject_reason"),
    )


def fact_decisions(decision_forms: DataFrame, person_congregation: DataFrame,
                   keep_date: bool = False) -> DataFrame:
    cols = DECISION_COLUMNS + (["event_date"] if keep_date else [])
    return fact_decisions_checked(decision_forms, person_congregation).where(
        F.col("reject_reason").isNull()
    ).select(*cols)


def fact_discipleship_checked(course_enrolments: DataFrame) -> DataFrame:
    """Course enrolments with start and completion keys and a reject reason."""
    start, done = F.col("dc_started_at"), F.col("dc_completed_at")
    return course_enrolments.select(
        F.col("dc_id").alias("discipleship_key"),
        F.col("dc_user_key").alias("member_key"),
        X.date_key(start).alias("started_date_key"),
        X.date_key(done).alias("completed_date_key"),
        F.col("dc_workflow_completion").alias("status"),
        start.alias("event_date"),
        first_failure(
            (~X.in_calendar(start), "dc_started_at outside calendar"),
            (done.isNotNull() & ~X.in_calendar(done), "dc_completed_at outside calendar"),
        ).alias("reject_reason"),
    )


def fact_discipleship(course_enrolments: DataFrame, keep_date: bool = False) -> DataFrame:
    cols = DISCIPLESHIP_COLUMNS + (["event_date"] if keep_date else [])
    return fact_discipleship_checked(course_enrolments).where(F.col("reject_reason").isNull()).select(*cols)


def classified_services(services: DataFrame) -> DataFrame:
    """Services with the congregation their name names, classified once per service."""
    return services.select(
        F.col("ce_id"), F.col("ce_name"), X.service_congregation("ce_name").alias("congregation_key")
    )


def fact_celebration_attendance(checkins: DataFrame, services: DataFrame,
                                zone: str = config.DEFAULT_ZONE, keep_date: bool = False) -> DataFrame:
    """Service check-in fact: one row per check-in that has a service.

    The service name is classified on the small services table before the
    join, so the check-in side carries only an integer key.
    """
    svc = classified_services(services)
    c = checkins.select("ca_id", "ca_user_key", "ca_kind", "ca_ce_key", "ca_created_at")
    j = c.join(svc, c.ca_ce_key == svc.ce_id, "inner")
    day = X.local_date("ca_created_at", zone)
    cols = [
        F.col("ca_id").alias("checkin_key"),
        F.col("ca_user_key").alias("member_key"),
        X.date_key(day).alias("date_key"),
        F.col("ca_kind").alias("kind"),
        F.col("ce_name").alias("service_name"),
        F.col("congregation_key"),
    ]
    if keep_date:
        cols.append(day.alias("event_date"))
    return j.select(*cols)


def fact_serving_checked(shifts: DataFrame) -> DataFrame:
    day = F.col("sa_service_date")
    return shifts.select(
        F.col("sa_id").alias("serving_key"),
        F.col("sa_user_key").alias("member_key"),
        X.date_key(day).alias("date_key"),
        F.col("sa_team_name").alias("team_name"),
        F.col("sa_service_type").alias("ministry"),
        F.col("sa_position").alias("position"),
        day.alias("event_date"),
        first_failure((~X.in_calendar(day), "sa_service_date outside calendar")).alias("reject_reason"),
    )


def fact_serving(shifts: DataFrame, keep_date: bool = False) -> DataFrame:
    """Serving fact: one row per volunteer shift."""
    cols = SERVING_COLUMNS + (["event_date"] if keep_date else [])
    return fact_serving_checked(shifts).where(F.col("reject_reason").isNull()).select(*cols)
