"""Serving reports: active servers, shift tiers, teams and idle volunteers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import sort_nulls_last, with_group_total
from koinonia.plans.star import STAR_SQL, Star, pct_sql


def _month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    first = as_of.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def active_per_congregation(star: Star) -> DataFrame:
    """Active people per congregation label (NULL label for people without one)."""
    return star.member_labels.where(F.col("user_status") == config.ACTIVE_STATUS).groupBy(
        "congregation_label").agg(F.count(F.lit(1)).alias("active_people"))


def actively_serving(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct people with a shift in the last three months over active people, per congregation.

    The window has no upper bound, so future shifts count; the numerator
    includes inactive people, so the share can pass 100.
    """
    as_of = config.as_date(as_of or star.as_of)
    servers = star.serving.where(X.key_between("date_key", X.months_back(as_of, 3), None)).where(
        F.col("member_key").isNotNull()).select("member_key").distinct()
    labelled = servers.join(
        star.member_labels.where(F.col("congregation_key").isNotNull()).select("member_key", "congregation_label"),
        "member_key", "inner")
    per = labelled.groupBy("congregation_label").agg(F.count_distinct("member_key").alias("active_servers"))
    active = active_per_congregation(star).where(F.col("congregation_label").isNotNull()).withColumnRenamed(
        "active_people", "total_members")
    out = with_group_total(per, active, "congregation_label", "total_members").withColumn(
        "actively_serving_pct", X.pct("active_servers", "total_members"))
    return sort_nulls_last(out, "congregation_label")


def shifts_in_month(star: Star, as_of: dt.date) -> DataFrame:
    first, last = _month_bounds(as_of)
    return star.raw("shifts").where(
        F.col("sa_service_date").between(F.lit(first), F.lit(last)) & F.col("sa_user_key").isNotNull())


def serving_tiers(star: Star, as_of: dt.date | str | None = None, as_written: bool = False) -> DataFrame:
    """Team members and this month's volunteers banded by shifts in the month of ``as_of``.

    ``as_written`` reproduces the old dashboard: only people with a shift in
    the month are counted (so Low never appears) and all shifts without a
    person count as one person.
    """
    as_of = config.as_date(as_of or star.as_of)
    if as_written:
        first, last = _month_bounds(as_of)
        month = star.raw("shifts").where(F.col("sa_service_date").between(F.lit(first), F.lit(last)))
        people = month.groupBy(F.col("sa_user_key").alias("person")).agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = shifts_in_month(star, as_of).groupBy(F.col("sa_user_key").alias("person")).agg(
            F.count(F.lit(1)).alias("n"))
        roster = star.raw("team_members").where(F.col("stm_user_key").isNotNull()).select(
            F.col("stm_user_key").alias("person")).distinct()
        people = roster.join(counts, "person", "full_outer").select(
            "person", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    n = F.col("n")
    tier = F.when(n >= 4, F.lit(config.TIER_HIGH)).when(n >= 1, F.lit(config.TIER_MODERATE)).otherwise(
        F.lit(config.TIER_LOW))
    out = people.groupBy(tier.alias("frequency_tier")).agg(F.count(F.lit(1)).alias("member_count"))
    return sort_nulls_last(out, "frequency_tier")


def serving_by_team(star: Star) -> DataFrame:
    """Shifts and distinct volunteers per ministry, team and month, names as stored."""
    s = star.serving.select("ministry", "team_name", *X.year_month("event_date"), "member_key")
    out = s.groupBy("ministry", "team_name", "year", "month").agg(
        F.count(F.lit(1)).alias("total_serves"), F.count_distinct("member_key").alias("unique_volunteers"))
    return sort_nulls_last(out, "ministry", "team_name", "year", "month")


def idle_volunteers(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Team members with no shift in the month of ``as_of``, with their team count."""
    as_of = config.as_date(as_of or star.as_of)
    busy = shifts_in_month(star, as_of).select(F.col("sa_user_key").alias("member_key"))
    roster = star.raw("team_members").where(F.col("stm_user_key").isNotNull()).groupBy(
        F.col("stm_user_key").alias("member_key")).agg(F.count_distinct("stm_team_key").alias("teams"))
    out = roster.join(busy, "member_key", "left_anti")
    return sort_nulls_last(out, "member_key")


def roster_serving_pct(star: Star) -> DataFrame:
    """Active people on any serving team over active people, per congregation."""
    on_team = star.raw("team_members").where(F.col("stm_user_key").isNotNull()).select(
        F.col("stm_user_key").alias("member_key")).distinct().withColumn("_on", F.lit(1))
    active = star.member_labels.where(F.col("user_status") == config.ACTIVE_STATUS).select(
        "member_key", "congregation_label")
    j = active.join(on_team, "member_key", "left")
    out = j.groupBy("congregation_label").agg(
        F.count_if(F.col("_on").isNotNull()).alias("on_team"), F.count(F.lit(1)).alias("active_people"),
    ).withColumn("roster_serving_pct", X.pct("on_team", "active_people"))
    return sort_nulls_last(out, "congregation_label")


# Reference SQL (DuckDB, over the landing tables) for the reports above, at the default as_of.
ACTIVELY_SERVING_SQL = f"""WITH {STAR_SQL},
s AS (SELECT m.congregation_label, count(DISTINCT f.member_key) AS active_servers
      FROM srv f JOIN ml m ON f.member_key = m.member_key
      WHERE f.event_date >= DATE '2026-04-15' AND m.congregation_key IS NOT NULL GROUP BY 1),
t AS (SELECT congregation_label, count(*) AS n FROM ml WHERE user_status = 'active' GROUP BY 1)
SELECT s.congregation_label, s.active_servers, coalesce(t.n, 0) AS total_members,
       {pct_sql('s.active_servers', 'coalesce(t.n, 0)')} AS actively_serving_pct
FROM s LEFT JOIN t ON s.congregation_label = t.congregation_label"""

SERVING_TIERS_SQL = """WITH
m AS (SELECT sa_user_key AS person, count(*) AS n FROM shifts
      WHERE sa_service_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31' AND sa_user_key IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT stm_user_key AS person FROM team_members WHERE stm_user_key IS NOT NULL
      UNION SELECT person FROM m)
SELECT CASE WHEN coalesce(m.n, 0) >= 4 THEN 'High (4+/month) - burnout risk'
            WHEN coalesce(m.n, 0) >= 1 THEN 'Moderate (1-3/month) - consistent'
            ELSE 'Low (0/month) - capacity available' END AS frequency_tier,
       count(*) AS member_count
FROM p LEFT JOIN m ON p.person = m.person GROUP BY 1"""

SERVING_BY_TEAM_SQL = f"""WITH {STAR_SQL}
SELECT ministry, team_name, year(event_date)::INT AS year, month(event_date)::INT AS month,
       count(*) AS total_serves, count(DISTINCT member_key) AS unique_volunteers
FROM srv GROUP BY 1, 2, 3, 4"""

IDLE_VOLUNTEERS_SQL = """
SELECT stm_user_key AS member_key, count(DISTINCT stm_team_key) AS teams
FROM team_members
WHERE stm_user_key IS NOT NULL AND stm_user_key NOT IN (
  SELECT sa_user_key FROM shifts
  WHERE sa_service_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31' AND sa_user_key IS NOT NULL)
GROUP BY 1"""

ROSTER_SERVING_PCT_SQL = f"""WITH {STAR_SQL}
SELECT congregation_label,
       count(*) FILTER (WHERE member_key IN (SELECT stm_user_key FROM team_members WHERE stm_user_key IS NOT NULL))
         AS on_team,
       count(*) AS active_people,
       {pct_sql("count(*) FILTER (WHERE member_key IN (SELECT stm_user_key FROM team_members "
                "WHERE stm_user_key IS NOT NULL))", "count(*)")} AS roster_serving_pct
FROM ml WHERE user_status = 'active' GROUP BY 1"""
