"""Pastoral follow-up reports: lapsed members, assimilation, person profiles and
approximate monthly reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import sort_nulls_last
from koinonia.plans.dimensions import cell_groups
from koinonia.plans.star import STAR_SQL, Star, pct_sql


def lapsed_members(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Active church members with no attended meeting in six months, per congregation.

    The share is of active people in the three membership classes of the
    same congregation. Recent attenders are reduced to distinct people before
    the anti join, so the join carries one row per person.
    """
    as_of = config.as_date(as_of or star.as_of)
    recent = star.att.where(
        (F.col("attended") == 1) & X.key_between("date_key", X.months_back(as_of, 6), as_of)
    ).select("member_key").distinct().withColumn("_recent", F.lit(1))
    people = star.member_labels.where(
        (F.col("user_status") == config.ACTIVE_STATUS) & F.col("membership").isin(config.MEMBERSHIP_CLASSES))
    candidates = people.where(F.col("membership") == config.MEMBERSHIP_CLASSES[0])
    lapsed = candidates.join(recent, "member_key", "left").groupBy("congregation_label").agg(
        F.count_if(F.col("_recent").isNull()).alias("lapsed_count"))
    totals = people.groupBy("congregation_label").agg(F.count(F.lit(1)).alias("total_people"))
    out = lapsed.join(totals, lapsed.congregation_label.eqNullSafe(totals.congregation_label), "left").select(
        lapsed.congregation_label, "lapsed_count", F.coalesce("total_people", F.lit(0)).alias("total_people"),
    ).withColumn("lapsed_pct", X.pct("lapsed_count", "total_people"))
    return sort_nulls_last(out, "congregation_label")


def assimilation_rate(star: Star) -> DataFrame:
    """Newcomers (a guest check-in) who completed the course and joined a cell group."""
    newcomers = star.raw("checkins").where(
        (F.col("ca_kind") == "Guest") & F.col("ca_user_key").isNotNull()).select(
        F.col("ca_user_key").alias("person")).distinct()
    completed = star.raw("course_enrolments").where(F.col("dc_workflow_completion") == "Completed").select(
        F.col("dc_user_key").alias("person")).distinct().withColumn("_done", F.lit(1))
    cg = cell_groups(star.raw("small_groups")).select("grp_id")
    gm = star.raw("group_members")
    joined = gm.join(cg, gm.member_grp_key == cg.grp_id, "left_semi").select(
        F.col("member_user_key").alias("person")).distinct().withColumn("_joined", F.lit(1))
    j = newcomers.join(completed, "person", "left").join(joined, "person", "left")
    done, member = F.col("_done").isNotNull(), F.col("_joined").isNotNull()
    one = j.agg(
        F.count(F.lit(1)).alias("newcomers"), F.count_if(done).alias("completed"),
        F.count_if(member).alias("joined"), F.count_if(done & member).alias("assimilated"))
    return one.withColumn("assimilation_pct", X.pct("assimilated", "newcomers"))


def person_activity_summary(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """One profile per person: recent cell-group, service and serving activity,
    decisions and the latest course status.

    Each source is aggregated per person on its own (partial aggregation on
    the map side), then the per-person results are left-joined to the people;
    all joins are on the same key, so Spark reuses one hash partitioning.
    """
    as_of = config.as_date(as_of or star.as_of)
    lo, hi = X.months_back(as_of, 12), F.lit(as_of)
    in_window = X.key_between("date_key", lo, hi)
    present = star.att.where(F.col("attended") == 1)
    cg = present.groupBy("member_key").agg(
        F.count_if(in_window).alias("cg_present_12m"), F.max("event_date").alias("last_cg_date"))
    chk = star.celebration.where(F.col("member_key").isNotNull() & in_window).groupBy("member_key").agg(
        F.count(F.lit(1)).alias("checkins_12m"))
    srv = star.serving.where(F.col("member_key").isNotNull() & in_window).groupBy("member_key").agg(
        F.count(F.lit(1)).alias("shifts_12m"))
    dec = star.decisions.where(F.col("member_key").isNotNull()).groupBy("member_key").agg(
        F.count(F.lit(1)).alias("decisions"))
    course = star.raw("course_enrolments").where(F.col("dc_user_key").isNotNull()).groupBy(
        F.col("dc_user_key").alias("member_key")).agg(
        F.max(F.struct("dc_started_at", "dc_id", "dc_workflow_completion")).alias("_c")).select(
        "member_key", F.col("_c.dc_workflow_completion").alias("course_status"))
    people = star.raw("persons").select(F.col("user_id").alias("member_key"))
    out = (people.join(cg, "member_key", "left").join(chk, "member_key", "left")
           .join(srv, "member_key", "left").join(dec, "member_key", "left").join(course, "member_key", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "member_key",
        F.coalesce("cg_present_12m", zero).alias("cg_present_12m"),
        "last_cg_date",
        F.coalesce("checkins_12m", zero).alias("checkins_12m"),
        F.coalesce("shifts_12m", zero).alias("shifts_12m"),
        F.coalesce("decisions", zero).alias("decisions"),
        "course_status",
    )


def approx_monthly_attendees(star: Star, lg_nom_entries: int = 12) -> DataFrame:
    """Approximate distinct present people per congregation and month.

    Counts people present at cell-group meetings (the group's congregation)
    and identified service check-ins (the service's congregation) together.
    Each bucket keeps a theta sketch, which merges partial sketches across
    tasks instead of shuffling person ids; with 2^12 nominal entries it is
    exact below 4,096 people and about 1.6% standard error above.
    """
    att = star.att.where(F.col("attended") == 1).join(
        star.cg_labels.select("cg_key", "congregation_label"), "cg_key", "inner").select(
        "congregation_label", *X.year_month("event_date"), "member_key")
    chk = star.celebration.where(F.col("member_key").isNotNull()).select(
        X.congregation_label("congregation_key").alias("congregation_label"), *X.year_month("event_date"),
        "member_key")
    rows = att.unionByName(chk).where(F.col("congregation_label").isNotNull())
    out = rows.groupBy("congregation_label", "year", "month").agg(
        F.theta_sketch_agg("member_key", lg_nom_entries).alias("_s")).select(
        "congregation_label", "year", "month",
        F.round(F.theta_sketch_estimate("_s")).cast("long").alias("approx_people"))
    return sort_nulls_last(out, "congregation_label", "year", "month")


def volunteer_retention(star: Star) -> DataFrame:
    """Per ministry and month: volunteers, and how many of them serve that ministry again next month.

    People are reduced to distinct (ministry, person, month) first; the next
    month's presence is then one equi-join on a computed month index, so no
    pairs of shifts are ever formed. retained and retention_pct are NULL while
    the next month is not over at ``as_of``.
    """
    m = star.serving.where(F.col("member_key").isNotNull()).select(
        "ministry", "member_key", (F.year("event_date") * 12 + F.month("event_date") - 1).alias("_m")).distinct()
    nxt = m.select("ministry", "member_key", (F.col("_m") - 1).alias("_m"), F.lit(True).alias("_again"))
    j = m.join(nxt, ["ministry", "member_key", "_m"], "left")
    out = j.groupBy("ministry", "_m").agg(
        F.count(F.lit(1)).alias("volunteers"), F.count_if(F.col("_again").isNotNull()).alias("retained"))
    over = star.as_of.year * 12 + star.as_of.month - 1
    out = out.withColumn("retained", F.when(F.col("_m") + 1 < over, F.col("retained")))
    out = out.select(
        "ministry", F.floor(F.col("_m") / 12).cast("int").alias("year"), (F.col("_m") % 12 + 1).cast("int").alias("month"),
        "volunteers", "retained", X.pct("retained", "volunteers").alias("retention_pct"))
    return sort_nulls_last(out, "ministry", "year", "month")


def newcomer_followup(star: Star, days: int = 90) -> DataFrame:
    """Newcomers by month of their first guest check-in, with follow-up within ``days``.

    A newcomer is a person with a check-in of kind 'Guest'; their first visit
    is the earliest such date. attended_cg counts newcomers present at a
    cell-group meeting, decided those who submitted a decision form, both
    dated from the first visit to ``days`` days after it. Months in which some
    newcomers' time is not over at ``as_of`` are left out.
    """
    first = star.celebration.where((F.col("kind") == "Guest") & F.col("member_key").isNotNull()).groupBy(
        "member_key").agg(F.min("event_date").alias("first_visit")).where(
        F.date_add(F.last_day("first_visit"), days) <= F.lit(star.as_of))

    def followed(dates: DataFrame, flag: str) -> DataFrame:
        d = dates.select("member_key", F.col("event_date").alias("_d")).distinct()
        j = d.join(first, "member_key", "inner").where(
            F.col("_d").between(F.col("first_visit"), F.date_add(F.col("first_visit"), days)))
        return j.select("member_key").distinct().withColumn(flag, F.lit(True))

    cg = followed(star.att.where(F.col("attended") == 1), "_cg")
    dec = followed(star.decisions.where(F.col("member_key").isNotNull()), "_dec")
    j = first.join(cg, "member_key", "left").join(dec, "member_key", "left")
    out = j.groupBy(*X.year_month("first_visit")).agg(
        F.count(F.lit(1)).alias("newcomers"),
        F.count_if(F.col("_cg").isNotNull()).alias("attended_cg"),
        F.count_if(F.col("_dec").isNotNull()).alias("decided"))
    out = out.select("year", "month", "newcomers", "attended_cg", "decided",
                     X.pct("attended_cg", "newcomers").alias("attended_cg_pct"),
                     X.pct("decided", "newcomers").alias("decided_pct"))
    return sort_nulls_last(out, "year", "month")


# Reference SQL (DuckDB, over the landing tables) for the reports above, at the default as_of.
LAPSED_MEMBERS_SQL = f"""WITH {STAR_SQL},
recent AS (SELECT DISTINCT member_key FROM att
           WHERE attended = 1 AND event_date BETWEEN DATE '2026-01-15' AND DATE '2026-07-15'),
people AS (SELECT * FROM ml WHERE user_status = 'active'
           AND membership IN ('Church Member', 'Cell Member', 'Visitor')),
l AS (SELECT congregation_label, count(*) FILTER (WHERE member_key NOT IN (SELECT member_key FROM recent))
             AS lapsed_count
      FROM people WHERE membership = 'Church Member' GROUP BY 1),
t AS (SELECT congregation_label, count(*) AS total_people FROM people GROUP BY 1)
SELECT l.congregation_label, l.lapsed_count, coalesce(t.total_people, 0) AS total_people,
       {pct_sql('l.lapsed_count', 'coalesce(t.total_people, 0)')} AS lapsed_pct
FROM l LEFT JOIN t ON l.congregation_label IS NOT DISTINCT FROM t.congregation_label"""

ASSIMILATION_RATE_SQL = f"""WITH {STAR_SQL},
n AS (SELECT DISTINCT ca_user_key AS person FROM checkins WHERE ca_kind = 'Guest' AND ca_user_key IS NOT NULL),
f AS (SELECT n.person,
             n.person IN (SELECT dc_user_key FROM course_enrolments WHERE dc_workflow_completion = 'Completed'
                          AND dc_user_key IS NOT NULL) AS done,
             n.person IN (SELECT member_user_key FROM group_members WHERE member_grp_key IN (SELECT grp_id FROM cg)
                          AND member_user_key IS NOT NULL) AS joined
      FROM n)
SELECT count(*) AS newcomers, count(*) FILTER (WHERE done) AS completed, count(*) FILTER (WHERE joined) AS joined,
       count(*) FILTER (WHERE done AND joined) AS assimilated,
       {pct_sql('count(*) FILTER (WHERE done AND joined)', 'count(*)')} AS assimilation_pct
FROM f"""

PERSON_ACTIVITY_SUMMARY_SQL = f"""WITH {STAR_SQL},
c AS (SELECT member_key,
             count(*) FILTER (WHERE event_date BETWEEN DATE '2025-07-15' AND DATE '2026-07-15') AS cg_present_12m,
             max(event_date) AS last_cg_date
      FROM att WHERE attended = 1 GROUP BY 1),
k AS (SELECT member_key, count(*) AS n FROM cel
      WHERE event_date BETWEEN DATE '2025-07-15' AND DATE '2026-07-15' GROUP BY 1),
s AS (SELECT member_key, count(*) AS n FROM srv
      WHERE event_date BETWEEN DATE '2025-07-15' AND DATE '2026-07-15' GROUP BY 1),
d AS (SELECT member_key, count(*) AS n FROM dec GROUP BY 1),
e AS (SELECT dc_user_key AS member_key, dc_workflow_completion AS course_status FROM (
        SELECT *, row_number() OVER (PARTITION BY dc_user_key ORDER BY dc_started_at DESC, dc_id DESC) AS rn
        FROM course_enrolments WHERE dc_user_key IS NOT NULL) WHERE rn = 1)
SELECT p.user_id AS member_key, coalesce(c.cg_present_12m, 0) AS cg_present_12m, c.last_cg_date,
       coalesce(k.n, 0) AS checkins_12m, coalesce(s.n, 0) AS shifts_12m, coalesce(d.n, 0) AS decisions,
       e.course_status
FROM persons p LEFT JOIN c ON c.member_key = p.user_id LEFT JOIN k ON k.member_key = p.user_id
LEFT JOIN s ON s.member_key = p.user_id LEFT JOIN d ON d.member_key = p.user_id
LEFT JOIN e ON e.member_key = p.user_id"""


VOLUNTEER_RETENTION_SQL = f"""WITH {STAR_SQL},
m AS (SELECT DISTINCT ministry, member_key, year(event_date) * 12 + month(event_date) - 1 AS mi
      FROM srv WHERE member_key IS NOT NULL)
SELECT a.ministry, (a.mi // 12)::INT AS year, (a.mi % 12 + 1)::INT AS month, count(*) AS volunteers,
       CASE WHEN a.mi + 1 < 2026 * 12 + 6 THEN count(b.member_key) END AS retained,
       CASE WHEN a.mi + 1 < 2026 * 12 + 6 THEN {pct_sql('count(b.member_key)', 'count(*)')} END AS retention_pct
FROM m a LEFT JOIN m b ON a.ministry = b.ministry AND a.member_key = b.member_key AND b.mi = a.mi + 1
GROUP BY a.ministry, a.mi"""

NEWCOMER_FOLLOWUP_SQL = f"""WITH {STAR_SQL},
f AS (SELECT member_key, min(event_date) AS first_visit FROM cel
      WHERE kind = 'Guest' AND member_key IS NOT NULL GROUP BY 1
      HAVING last_day(min(event_date)) + 90 <= DATE '2026-07-15'),
c AS (SELECT DISTINCT f.member_key FROM f JOIN att a ON a.member_key = f.member_key
      WHERE a.attended = 1 AND a.event_date BETWEEN f.first_visit AND f.first_visit + INTERVAL 90 DAY),
d AS (SELECT DISTINCT f.member_key FROM f JOIN dec x ON x.member_key = f.member_key
      WHERE x.event_date BETWEEN f.first_visit AND f.first_visit + INTERVAL 90 DAY)
SELECT year(f.first_visit)::INT AS year, month(f.first_visit)::INT AS month, count(*) AS newcomers,
       count(c.member_key) AS attended_cg, count(d.member_key) AS decided,
       {pct_sql('count(c.member_key)', 'count(*)')} AS attended_cg_pct,
       {pct_sql('count(d.member_key)', 'count(*)')} AS decided_pct
FROM f LEFT JOIN c ON c.member_key = f.member_key LEFT JOIN d ON d.member_key = f.member_key
GROUP BY 1, 2"""
