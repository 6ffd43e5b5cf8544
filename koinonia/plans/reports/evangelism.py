"""Evangelism reports: decision forms, baptisms and the discipleship course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import sort_nulls_last
from koinonia.plans.star import STAR_SQL, Star, label_sql


def decisions_by_month(star: Star) -> DataFrame:
    """Decision forms per month, anonymous forms included."""
    d = star.decisions.select(*X.year_month("event_date"), X.month_name("event_date").alias("month_name"))
    out = d.groupBy("year", "month", "month_name").agg(F.count(F.lit(1)).alias("total_decisions"))
    return sort_nulls_last(out, "year", "month")


def decisions_by_congregation(star: Star) -> DataFrame:
    """Decision forms per congregation and month; forms without one drop out."""
    d = star.decisions.where(F.col("congregation_key").isNotNull()).select(
        X.congregation_label("congregation_key").alias("congregation_label"), *X.year_month("event_date"))
    out = d.groupBy("congregation_label", "year", "month").agg(F.count(F.lit(1)).alias("total_decisions"))
    return sort_nulls_last(out, "congregation_label", "year", "month")


def decisions_by_form(star: Star) -> DataFrame:
    """Decision forms per year, form id and exact form title."""
    d = star.decisions.select(F.year("event_date").cast("int").alias("year"), "form_id", "form_title")
    out = d.groupBy("year", "form_id", "form_title").agg(F.count(F.lit(1)).alias("total_decisions"))
    return sort_nulls_last(out, "year", "form_id")


def program_decisions(star: Star) -> DataFrame:
    """Decision forms per programme (Youth, Campus, Other) and month, from the title."""
    t = F.lower(F.col("form_title"))
    program = F.when(t.contains("youth"), F.lit("Youth")).when(t.contains("campus"), F.lit("Campus")).otherwise(
        F.lit("Other"))
    d = star.decisions.select(program.alias("program"), *X.year_month("event_date"), "member_key")
    out = d.groupBy("program", "year", "month").agg(
        F.count(F.lit(1)).alias("total_decisions"), F.count_distinct("member_key").alias("identified_people"))
    return sort_nulls_last(out, "program", "year", "month")


def baptisms_by_congregation(star: Star) -> DataFrame:
    """Active baptized people per congregation, as a snapshot."""
    m = star.member_labels.where(
        (F.col("user_status") == config.ACTIVE_STATUS) & F.col("is_baptized") & F.col("congregation_key").isNotNull())
    out = m.groupBy("congregation_label").agg(F.count(F.lit(1)).alias("baptized_count"))
    return sort_nulls_last(out, "congregation_label")


def discipleship_by_month(star: Star) -> DataFrame:
    """Course enrolments per start month and status as stored."""
    d = star.discipleship.select(*X.year_month("event_date"), "status")
    out = d.groupBy("year", "month", "status").agg(F.count(F.lit(1)).alias("participant_count"))
    return sort_nulls_last(out, "year", "month", "status")


def discipleship_status(star: Star) -> DataFrame:
    """Course enrolments per status as stored."""
    out = star.discipleship.groupBy("status").agg(F.count(F.lit(1)).alias("total"))
    return sort_nulls_last(out, "status")


# Reference SQL (DuckDB, over the landing tables) for the reports above.
DECISIONS_BY_MONTH_SQL = f"""WITH {STAR_SQL}
SELECT year(event_date)::INT AS year, month(event_date)::INT AS month, rpad(strftime(event_date, '%B'), 9, ' ')
       AS month_name, count(*) AS total_decisions
FROM dec GROUP BY 1, 2, 3"""

DECISIONS_BY_CONGREGATION_SQL = f"""WITH {STAR_SQL}
SELECT {label_sql('congregation_key')} AS congregation_label, year(event_date)::INT AS year,
       month(event_date)::INT AS month, count(*) AS total_decisions
FROM dec WHERE congregation_key IS NOT NULL GROUP BY 1, 2, 3"""

DECISIONS_BY_FORM_SQL = f"""WITH {STAR_SQL}
SELECT year(event_date)::INT AS year, form_id, form_title, count(*) AS total_decisions
FROM dec GROUP BY 1, 2, 3"""

PROGRAM_DECISIONS_SQL = f"""WITH {STAR_SQL}
SELECT CASE WHEN contains(lower(form_title), 'youth') THEN 'Youth'
            WHEN contains(lower(form_title), 'campus') THEN 'Campus' ELSE 'Other' END AS program,
       year(event_date)::INT AS year, month(event_date)::INT AS month, count(*) AS total_decisions,
       count(DISTINCT member_key) AS identified_people
FROM dec GROUP BY 1, 2, 3"""

BAPTISMS_BY_CONGREGATION_SQL = f"""WITH {STAR_SQL}
SELECT congregation_label, count(*) AS baptized_count
FROM ml WHERE user_status = 'active' AND is_baptized AND congregation_key IS NOT NULL GROUP BY 1"""

DISCIPLESHIP_BY_MONTH_SQL = f"""WITH {STAR_SQL}
SELECT year(event_date)::INT AS year, month(event_date)::INT AS month, status, count(*) AS participant_count
FROM disc GROUP BY 1, 2, 3"""

DISCIPLESHIP_STATUS_SQL = f"""WITH {STAR_SQL}
SELECT status, count(*) AS total FROM disc GROUP BY 1"""
