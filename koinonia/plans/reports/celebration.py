"""Celebration reports: service check-ins by kind, congregation, week and youth service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import previous_period, sort_nulls_last
from koinonia.plans.facts import classified_services
from koinonia.plans.star import STAR_SQL, Star, label_sql, pct_sql


def checkins_by_kind_from(fact: DataFrame, iso_year: bool = False) -> DataFrame:
    """Weekly check-ins per congregation split by kind, from a celebration fact with dates."""
    regular, guest, volunteer = config.CHECKIN_KINDS
    k = F.col("kind")
    c = fact.where(F.col("congregation_key").isNotNull()).select(
        X.congregation_label("congregation_key").alias("congregation_label"), *X.year_week("event_date", iso_year),
        "kind")
    return c.groupBy("congregation_label", "year", "week_of_year").agg(
        F.count_if(k == regular).alias("regular_count"),
        F.count_if(k == guest).alias("guest_count"),
        F.count_if(k == volunteer).alias("volunteer_count"),
        F.count(F.lit(1)).alias("total_checkins"),
    )


def checkins_by_kind(star: Star) -> DataFrame:
    """Weekly check-ins per congregation: regular, guest, volunteer and all kinds."""
    return sort_nulls_last(checkins_by_kind_from(star.celebration, star.iso_year), "congregation_label", "year",
                           "week_of_year")


def checkins_by_congregation(star: Star) -> DataFrame:
    """Monthly check-ins and distinct identified attendees per congregation."""
    c = star.celebration.where(F.col("congregation_key").isNotNull()).select(
        X.congregation_label("congregation_key").alias("congregation_label"), *X.year_month("event_date"),
        "member_key")
    out = c.groupBy("congregation_label", "year", "month").agg(
        F.count(F.lit(1)).alias("total_checkins"), F.count_distinct("member_key").alias("unique_attendees"))
    return sort_nulls_last(out, "congregation_label", "year", "month")


def week_over_week(star: Star) -> DataFrame:
    """Weekly check-ins beside the previous week's and the percent change.

    The predecessor of week w > 1 is w - 1 of the same year; of week 1 it is
    the highest week observed in the previous year. Both cases become one
    computed key, so the lookup is an equi-join of two small weekly tables.
    """
    weekly = star.celebration.select(*star.year_week("event_date")).groupBy("year", "week_of_year").agg(
        F.count(F.lit(1)).alias("current_week"))
    out = previous_period(weekly, "year", "week_of_year", "current_week", "previous_week").select(
        "year", "week_of_year", "current_week", "previous_week",
        X.pct(F.col("current_week") - F.col("previous_week"), "previous_week").alias("wow_change_pct"))
    return sort_nulls_last(out, "year", "week_of_year")


def youth_checkins(star: Star) -> DataFrame:
    """Monthly check-ins and distinct attendees per next-generation service."""
    c = star.celebration.where(F.col("congregation_key") == 8).select(
        "service_name", *X.year_month("event_date"), "member_key")
    out = c.groupBy("service_name", "year", "month").agg(
        F.count(F.lit(1)).alias("total_checkins"), F.count_distinct("member_key").alias("unique_attendees"))
    return sort_nulls_last(out, "year", "month", "service_name")


def service_headcount(star: Star) -> DataFrame:
    """Reported headcount and guests per service and week, from service occurrences."""
    t = star.raw("service_times").select(
        F.col("cet_ce_event_key").alias("service_id"), *star.year_week(F.to_date("cet_shows_at")),
        "cet_total_count", "cet_guest_count")
    per = t.groupBy("service_id", "year", "week_of_year").agg(
        F.sum(F.col("cet_total_count").cast("long")).alias("total_count"),
        F.sum(F.col("cet_guest_count").cast("long")).alias("guest_count"),
        F.count(F.lit(1)).alias("occurrences"))
    svc = star.raw("services").select(F.col("ce_id").alias("service_id"), F.col("ce_name").alias("service_name"))
    out = per.join(svc, "service_id", "left").select(
        "service_id", "service_name", "year", "week_of_year", "total_count", "guest_count", "occurrences")
    return sort_nulls_last(out, "service_id", "year", "week_of_year")


def celebration_with_livestream(star: Star, livestream: DataFrame) -> DataFrame:
    """Weekly celebration attendance per congregation, in person and by livestream.

    ``livestream`` holds (service_id, viewers, streamed_on), one row per stream.
    Services that are unknown or name no congregation stay under a NULL label.
    """
    none = F.lit(0).cast("long")
    came = star.raw("service_times").select(F.col("cet_ce_event_key").alias("service_id"), F.to_date("cet_shows_at").alias("day"),
                                            F.col("cet_total_count").cast("long").alias("in_person"), none.alias("livestream"))
    watched = livestream.select("service_id", F.col("streamed_on").alias("day"), none.alias("in_person"), F.col("viewers").cast("long").alias("livestream"))
    sums = [F.coalesce(F.sum(c), none).alias(c) for c in ("in_person", "livestream")]
    # Few rows a service and week are left to join.
    per = came.unionByName(watched).groupBy("service_id", *star.year_week("day")).agg(*sums)
    labels = classified_services(star.raw("services")).select(F.col("ce_id").alias("service_id"), X.congregation_label("congregation_key").alias("congregation_label"))
    out = per.join(labels, "service_id", "left").groupBy("congregation_label", "year", "week_of_year").agg(*sums)
    total = F.col("in_person") + F.col("livestream")
    return sort_nulls_last(out.select("*", total.alias("total"), X.pct("livestream", total).alias("livestream_pct")), "congregation_label", "year", "week_of_year")


# Reference SQL (DuckDB, over the landing tables) for the reports above.
CHECKINS_BY_KIND_SQL = f"""WITH {STAR_SQL}
SELECT {label_sql('congregation_key')} AS congregation_label, year(event_date)::INT AS year,
       weekofyear(event_date)::INT AS week_of_year,
       count(*) FILTER (WHERE kind = 'Regular') AS regular_count,
       count(*) FILTER (WHERE kind = 'Guest') AS guest_count,
       count(*) FILTER (WHERE kind = 'Volunteer') AS volunteer_count,
       count(*) AS total_checkins
FROM cel WHERE congregation_key IS NOT NULL GROUP BY 1, 2, 3"""

CHECKINS_BY_CONGREGATION_SQL = f"""WITH {STAR_SQL}
SELECT {label_sql('congregation_key')} AS congregation_label, year(event_date)::INT AS year,
       month(event_date)::INT AS month, count(*) AS total_checkins, count(DISTINCT member_key) AS unique_attendees
FROM cel WHERE congregation_key IS NOT NULL GROUP BY 1, 2, 3"""

WEEK_OVER_WEEK_SQL = f"""WITH {STAR_SQL},
w AS (SELECT year(event_date)::INT AS year, weekofyear(event_date)::INT AS week_of_year, count(*) AS n
      FROM cel GROUP BY 1, 2),
last AS (SELECT year, max(week_of_year) AS last_week FROM w GROUP BY 1)
SELECT c.year, c.week_of_year, c.n AS current_week, p.n AS previous_week,
       {pct_sql('c.n - p.n', 'p.n')} AS wow_change_pct
FROM w c
LEFT JOIN last l ON l.year = c.year - 1
LEFT JOIN w p ON (c.week_of_year > 1 AND p.year = c.year AND p.week_of_year = c.week_of_year - 1)
              OR (c.week_of_year = 1 AND p.year = c.year - 1 AND p.week_of_year = l.last_week)"""

YOUTH_CHECKINS_SQL = f"""WITH {STAR_SQL}
SELECT service_name, year(event_date)::INT AS year, month(event_date)::INT AS month, count(*) AS total_checkins,
       count(DISTINCT member_key) AS unique_attendees
FROM cel WHERE congregation_key = 8 GROUP BY 1, 2, 3"""

SERVICE_HEADCOUNT_SQL = """
SELECT t.cet_ce_event_key AS service_id, any_value(s.ce_name) AS service_name,
       year(t.cet_shows_at::DATE)::INT AS year, weekofyear(t.cet_shows_at::DATE)::INT AS week_of_year,
       sum(t.cet_total_count)::BIGINT AS total_count, sum(t.cet_guest_count)::BIGINT AS guest_count,
       count(*) AS occurrences
FROM service_times t LEFT JOIN services s ON s.ce_id = t.cet_ce_event_key
GROUP BY 1, 3, 4"""
