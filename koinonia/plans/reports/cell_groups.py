"""Cell-group reports: attendance rates, submissions, sessions and leader visits.

Rate reports read :attr:`Star.att_rollup`, the attendance fact already counted
per meeting and role, so the large attendance table is reduced before it is
joined; reports that need the person read the row-level fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from koinonia.functions import expressions as X
from koinonia.operators.relational import sort_nulls_last, with_one_row
from koinonia.plans import facts
from koinonia.plans.star import STAR_SQL, Star, mean_sql, pct_sql

# Days after a meeting at which its attendance is looked at again, and a day's microseconds.
SETTLING_DAYS = (7, 28, 90)
DAY_MICROS = 86_400_000_000


def weekly_cg_attendance(star: Star) -> DataFrame:
    """Attended rows over all rows per calendar year and ISO week.

    ``week_start`` is the earliest meeting date in the bucket, not a Monday.
    """
    r = star.att_rollup.select("event_date", "records", "attended", *star.year_week("event_date"))
    out = r.groupBy("year", "week_of_year").agg(
        F.min("event_date").alias("week_start"),
        F.sum("attended").alias("total_attended"),
        F.sum("records").alias("total_records"),
    ).withColumn("attendance_rate_pct", X.pct("total_attended", "total_records"))
    return sort_nulls_last(out, "year", "week_of_year")


def _with_group(rollup: DataFrame, star: Star, labelled: bool) -> DataFrame:
    g = star.cg_labels
    if labelled:
        g = g.where(F.col("congregation_key").isNotNull())
    return rollup.join(g, "cg_key", "inner")


def cg_health(star: Star) -> DataFrame:
    """Monthly attendance rate, visitor rows and leader rows per group congregation."""
    r = _with_group(star.att_rollup, star, labelled=True).select(
        "congregation_label", *X.year_month("event_date"), "user_role", "records", "attended")
    role = F.col("user_role")
    out = r.groupBy("congregation_label", "year", "month").agg(
        F.sum("attended").alias("total_attended"),
        F.sum("records").alias("total_records"),
        F.sum(F.when(role == "visitor", F.col("records")).otherwise(0)).alias("visitor_count"),
        F.sum(F.when(role == "leader", F.col("records")).otherwise(0)).alias("leader_visits"),
    )
    out = out.select(
        "congregation_label", "year", "month", "total_attended", "total_records",
        X.pct("total_attended", "total_records").alias("attendance_rate_pct"),
        F.col("visitor_count").cast("long").alias("visitor_count"),
        F.col("leader_visits").cast("long").alias("leader_visits"),
    )
    return sort_nulls_last(out, "congregation_label", "year", "month")


def _zone_weeks(star: Star) -> DataFrame:
    """Sum of attended per zone and week over weeks with any attendance row."""
    r = _with_group(star.att_rollup, star, labelled=False).select(
        "zone", *star.year_week("event_date"), "records", "attended")
    return r.groupBy("zone", "year", "week_of_year").agg(F.sum("attended").alias("weekly"))


def weekly_attendance_by_zone(star: Star) -> DataFrame:
    """Present rows per zone and week; both measures count the present rows."""
    w = _zone_weeks(star).where(F.col("weekly") > 0)
    out = w.select("zone", "year", "week_of_year",
                   F.col("weekly").alias("total_attended"), F.col("weekly").alias("total_records"))
    return sort_nulls_last(out, "zone", "year", "week_of_year")


def avg_attendance_by_zone(star: Star, as_written: bool = False) -> DataFrame:
    """Per zone, the exact mean of its weekly present counts, to one decimal.

    ``as_written`` reproduces the old dashboard, which gave every zone the
    mean over all zone-weeks instead of its own.
    """
    weeks = _zone_weeks(star)
    if as_written:
        overall = weeks.agg(X.exact_mean(F.sum("weekly"), F.count(F.lit(1))).alias("avg_weekly_attendance"))
        out = with_one_row(weeks.select("zone").distinct(), overall)
    else:
        out = weeks.groupBy("zone").agg(
            X.exact_mean(F.sum("weekly"), F.count(F.lit(1))).alias("avg_weekly_attendance"))
    return sort_nulls_last(out, "zone")


def weekly_attendance_by_cg(star: Star) -> DataFrame:
    """Attendance rate per group name, zone and week; namesake groups merge."""
    r = _with_group(star.att_rollup, star, labelled=False).select(
        "cg_name", "zone", *star.year_week("event_date"), "records", "attended")
    out = r.groupBy("cg_name", "zone", "year", "week_of_year").agg(
        F.sum("attended").alias("attended"), F.sum("records").alias("total_members"),
    ).withColumn("attendance_rate_pct", X.pct("attended", "total_members"))
    return sort_nulls_last(out, "zone", "cg_name", "year", "week_of_year")


def submission_rate(star: Star) -> DataFrame:
    """Share of held meetings whose attendance was submitted, per congregation and week."""
    s = star.sub.where(F.col("cancelled") == 0)
    s = _with_group(s, star, labelled=True).select(
        "congregation_label", *star.year_week("event_date"), "submitted")
    out = s.groupBy("congregation_label", "year", "week_of_year").agg(
        F.sum("submitted").cast("long").alias("submitted_count"),
        F.count(F.lit(1)).alias("total_events"),
    ).withColumn("submission_rate_pct", X.pct("submitted_count", "total_events"))
    return sort_nulls_last(out, "congregation_label", "year", "week_of_year")


def missing_submissions(star: Star) -> DataFrame:
    """Every meeting neither submitted nor cancelled, future ones included."""
    s = star.sub.where((F.col("submitted") == 0) & (F.col("cancelled") == 0))
    out = _with_group(s, star, labelled=True).select(
        "cg_name", "zone", "congregation_label", F.col("event_date"))
    return out.orderBy(F.col("event_date").desc_nulls_first(), F.col("zone").asc_nulls_last(),
                       F.col("cg_name").asc_nulls_last())


def _role_visits(star: Star, meeting_role: str, person_role_part: str, measure: str,
                 with_role: bool) -> DataFrame:
    """Sum of attended per person, group and week for one meeting role and person role."""
    a = star.att.where(F.col("user_role") == meeting_role).select(
        "member_key", "cg_key", *star.year_week("event_date"), "attended")
    per = a.groupBy("member_key", "cg_key", "year", "week_of_year").agg(F.sum("attended").alias("n"))
    people = star.member_labels.where(F.col("user_role").contains(person_role_part)).select(
        "member_key", "full_name", "user_role")
    j = per.join(people, "member_key", "inner").join(star.cg_labels.select("cg_key", "cg_name", "zone"),
                                                      "cg_key", "inner")
    keys = ["full_name"] + (["user_role"] if with_role else []) + ["cg_name", "zone", "year", "week_of_year"]
    out = j.groupBy(*keys).agg(F.sum("n").alias(measure))
    return sort_nulls_last(out, "year", "week_of_year", "zone")


def pastor_attendance(star: Star) -> DataFrame:
    """Weekly attendance of pastors at meetings where they were the leader."""
    return _role_visits(star, "leader", "Pastor", "times_attended", with_role=True)


def zone_leader_visits(star: Star) -> DataFrame:
    """Weekly visits by zone leaders, from their visitor attendance rows."""
    return _role_visits(star, "visitor", "Zone Leader", "times_visited", with_role=False)


def weekly_sessions(star: Star) -> DataFrame:
    """Held and cancelled cell-group meetings per week."""
    s = star.sub.select(*star.year_week("event_date"), "cancelled")
    out = s.groupBy("year", "week_of_year").agg(
        F.count_if(F.col("cancelled") == 0).alias("active_sessions"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_sessions"),
    )
    return sort_nulls_last(out, "year", "week_of_year")


def attendance_vs_roster(star: Star) -> DataFrame:
    """Weekly present count of each group over its declared size."""
    r = star.att_rollup.select("cg_key", *star.year_week("event_date"), "attended")
    per = r.groupBy("cg_key", "year", "week_of_year").agg(F.sum("attended").alias("attended"))
    out = per.join(star.dim_cell_group.select("cg_key", "cg_size"), "cg_key", "inner").select(
        "cg_key", "year", "week_of_year", "attended", "cg_size", X.pct("attended", "cg_size").alias("roster_rate_pct"))
    return sort_nulls_last(out, "cg_key", "year", "week_of_year")


def cg_scorecard(star: Star) -> DataFrame:
    """Monthly health per congregation with the submission rate beside it.

    Each fact is aggregated to (congregation, year, month) on its own and the
    two small results are joined with a full outer join, so a month with only
    one source keeps NULLs for the other's measures.
    """
    r = _with_group(star.att_rollup, star, labelled=True).select(
        "congregation_label", *X.year_month("event_date"), "user_role", "records", "attended")
    att = r.groupBy("congregation_label", "year", "month").agg(
        F.sum("attended").alias("_att"), F.sum("records").alias("_rec"),
        F.sum(F.when(F.col("user_role") == "visitor", F.col("records")).otherwise(0)).cast("long").alias("visitor_count"),
    )
    s = _with_group(star.sub.where(F.col("cancelled") == 0), star, labelled=True).select(
        "congregation_label", *X.year_month("event_date"), "submitted")
    sub = s.groupBy("congregation_label", "year", "month").agg(
        F.sum("submitted").cast("long").alias("submitted_count"), F.count(F.lit(1)).alias("total_events"))
    j = att.join(sub, ["congregation_label", "year", "month"], "full_outer")
    out = j.select(
        "congregation_label", "year", "month",
        X.pct("_att", "_rec").alias("attendance_rate_pct"),
        "visitor_count", "submitted_count", "total_events",
        X.pct("submitted_count", "total_events").alias("submission_rate_pct"),
    )
    return sort_nulls_last(out, "congregation_label", "year", "month")


def cg_scheduled_pct(star: Star, start: dt.date | str = dt.date(2026, 1, 1),
                     end: dt.date | str = dt.date(2026, 6, 30)) -> DataFrame:
    """Meetings over expected meetings (weeks x non-archived groups) in a date range."""
    start, end = (dt.date.fromisoformat(str(v)) if not isinstance(v, dt.date) else v for v in (start, end))
    groups = star.dim_cell_group.where(F.col("status") != "Archived").select("cg_key")
    n_groups = groups.agg(F.count(F.lit(1)).alias("groups"))
    meetings = star.sub.where(X.key_between("date_key", start, end)).join(
        groups, "cg_key", "left_semi").agg(F.count(F.lit(1)).alias("meetings"))
    days = star.spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    weeks = days.select(*star.year_week("d")).agg(
        F.count_distinct("year", "week_of_year").alias("weeks"))
    one = with_one_row(with_one_row(meetings, n_groups), weeks)
    return one.select(
        "meetings", "groups", "weeks",
        X.pct("meetings", F.col("weeks") * F.col("groups")).alias("scheduled_pct"))


def visitor_visits(star: Star) -> DataFrame:
    """Per group, attendance rows by visitors whose membership class is Visitor.

    Only rows of visitors meet the people; the list of groups comes from the
    counts per meeting.
    """
    visitors = star.member_labels.where(F.col("membership") == "Visitor").select("member_key")
    rows = star.att.where(F.col("user_role") == "visitor").join(visitors, "member_key", "left_semi").groupBy("cg_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("attended") == 1).alias("present"),
        F.count_distinct("member_key").alias("people"))
    none = F.lit(0).cast("long")
    per = star.att_rollup.select("cg_key").distinct().join(rows, "cg_key", "left").select(
        "cg_key", F.coalesce("rows", none).alias("visitor_rows"), F.coalesce("present", none).alias("visitor_present"),
        F.coalesce("people", none).alias("distinct_visitors"))
    out = per.join(star.dim_cell_group.select("cg_key", "cg_name"), "cg_key", "inner").select(
        "cg_key", "cg_name", "visitor_rows", "visitor_present", "distinct_visitors")
    return sort_nulls_last(out, "cg_key")


def cg_size_history(star: Star, first_year: int = 2020, last_year: int = 2026) -> DataFrame:
    """Roster size of each cell group at each year end, from join dates.

    Each person counts from the year of their first join to the group; a
    running sum over the years then gives the roster at each year end. Only
    one row per person and group is shuffled, never a row per year.
    """
    cg = star.dim_cell_group.select("cg_key", "cg_name")
    gm = star.raw("group_members").where(F.col("member_user_key").isNotNull()).select(
        F.col("member_grp_key").alias("cg_key"), "member_user_key",
        F.year(X.local_date("member_joined_date", "UTC")).alias("join_year"))
    first = gm.join(cg.select("cg_key"), "cg_key", "left_semi").groupBy("cg_key", "member_user_key").agg(
        F.min("join_year").alias("join_year"))
    first = first.where(F.col("join_year") <= last_year).withColumn(
        "join_year", F.greatest(F.col("join_year"), F.lit(first_year)))
    joins = first.groupBy("cg_key", "join_year").agg(F.count(F.lit(1)).alias("joined"))
    years = star.spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    starts = joins.groupBy("cg_key").agg(F.min("join_year").alias("y0"))
    grid = starts.join(F.broadcast(years), F.col("year") >= F.col("y0"), "inner").select("cg_key", "year")
    filled = grid.join(joins.withColumnRenamed("join_year", "year"), ["cg_key", "year"], "left")
    w = Window.partitionBy("cg_key").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    running = filled.select("cg_key", "year", F.sum(F.coalesce("joined", F.lit(0))).over(w).alias("members"))
    out = running.join(cg, "cg_key", "inner").select(
        "cg_key", "cg_name", "year", F.col("members").cast("long").alias("members"))
    return sort_nulls_last(out.where(F.col("members") > 0), "cg_key", "year")


def attendance_settling(star: Star) -> DataFrame:
    """Weekly people present as known 7, 28 and 90 days after each meeting, and by all reports.

    Late and corrected reports still move a week's figure; its share known after
    a week tells when it can be trusted. The newest report about a person at a
    meeting counts, and present wins between reports of one instant. A report
    without a readable sync date counts as known from the start.
    """
    meetings = facts.cg_meetings(star.raw("meetings"), star.raw("small_groups"))
    rows = facts.attendance_of_meetings(star.raw("meeting_attendance"), meetings, "att_job_date").where(F.col("reject_reason").isNull())
    text = F.col("att_job_date")
    synced = F.unix_micros(X.instant_of_text(F.when(F.length(text) == 19, F.concat(text, F.lit("Z"))).otherwise(text)))
    # Time and status in one number, so that the newest status is a plain maximum.
    report = F.coalesce(synced, F.lit(-(1 << 61))) * 2 + F.col("attended")
    midnight = F.unix_date("event_date").cast("long") * DAY_MICROS
    known = {f"present_{n}d": F.coalesce(synced < midnight + (n + 1) * DAY_MICROS, F.lit(True)) for n in SETTLING_DAYS} | {"present_final": F.lit(True)}
    newest = rows.groupBy("event_key", "member_key", "event_date").agg(*[F.max(F.when(seen, report)).alias(name) for name, seen in known.items()])
    out = newest.groupBy(*star.year_week("event_date")).agg(*[F.count_if(F.pmod(name, F.lit(2)) == 1).alias(name) for name in known])
    return sort_nulls_last(out.withColumn("known_7d_pct", X.pct("present_7d", "present_final")), "year", "week_of_year")


# Reference SQL (DuckDB, over the landing tables) for the reports above.
WEEKLY_CG_ATTENDANCE_SQL = f"""WITH {STAR_SQL}
SELECT year(event_date)::INT AS year, weekofyear(event_date)::INT AS week_of_year, min(event_date) AS week_start,
       sum(attended)::BIGINT AS total_attended, count(*) AS total_records,
       {pct_sql('sum(attended)', 'count(*)')} AS attendance_rate_pct
FROM att GROUP BY 1, 2"""

CG_HEALTH_SQL = f"""WITH {STAR_SQL}
SELECT g.congregation_label, year(a.event_date)::INT AS year, month(a.event_date)::INT AS month,
       sum(a.attended)::BIGINT AS total_attended, count(*) AS total_records,
       {pct_sql('sum(a.attended)', 'count(*)')} AS attendance_rate_pct,
       count(*) FILTER (WHERE a.user_role = 'visitor') AS visitor_count,
       count(*) FILTER (WHERE a.user_role = 'leader') AS leader_visits
FROM att a JOIN cgl g ON a.cg_key = g.cg_key WHERE g.congregation_key IS NOT NULL GROUP BY 1, 2, 3"""

WEEKLY_ATTENDANCE_BY_ZONE_SQL = f"""WITH {STAR_SQL}
SELECT g.zone, year(a.event_date)::INT AS year, weekofyear(a.event_date)::INT AS week_of_year,
       sum(a.attended)::BIGINT AS total_attended, count(*) AS total_records
FROM att a JOIN cgl g ON a.cg_key = g.cg_key WHERE a.attended = 1 GROUP BY 1, 2, 3"""

AVG_ATTENDANCE_BY_ZONE_SQL = f"""WITH {STAR_SQL}
SELECT zone, {mean_sql('sum(weekly)', 'count(*)')} AS avg_weekly_attendance
FROM (SELECT g.zone, year(a.event_date), weekofyear(a.event_date), sum(a.attended) AS weekly
      FROM att a JOIN cgl g ON a.cg_key = g.cg_key GROUP BY 1, 2, 3)
GROUP BY 1"""

WEEKLY_ATTENDANCE_BY_CG_SQL = f"""WITH {STAR_SQL}
SELECT g.cg_name, g.zone, year(a.event_date)::INT AS year, weekofyear(a.event_date)::INT AS week_of_year,
       sum(a.attended)::BIGINT AS attended, count(*) AS total_members,
       {pct_sql('sum(a.attended)', 'count(*)')} AS attendance_rate_pct
FROM att a JOIN cgl g ON a.cg_key = g.cg_key GROUP BY 1, 2, 3, 4"""

SUBMISSION_RATE_SQL = f"""WITH {STAR_SQL}
SELECT g.congregation_label, year(s.event_date)::INT AS year, weekofyear(s.event_date)::INT AS week_of_year,
       sum(s.submitted)::BIGINT AS submitted_count, count(*) AS total_events,
       {pct_sql('sum(s.submitted)', 'count(*)')} AS submission_rate_pct
FROM sub s JOIN cgl g ON s.cg_key = g.cg_key
WHERE s.cancelled = 0 AND g.congregation_key IS NOT NULL GROUP BY 1, 2, 3"""

MISSING_SUBMISSIONS_SQL = f"""WITH {STAR_SQL}
SELECT g.cg_name, g.zone, g.congregation_label, s.event_date
FROM sub s JOIN cgl g ON s.cg_key = g.cg_key
WHERE s.submitted = 0 AND s.cancelled = 0 AND g.congregation_key IS NOT NULL"""

PASTOR_ATTENDANCE_SQL = f"""WITH {STAR_SQL}
SELECT m.full_name, m.user_role, g.cg_name, g.zone, year(a.event_date)::INT AS year,
       weekofyear(a.event_date)::INT AS week_of_year, sum(a.attended)::BIGINT AS times_attended
FROM att a JOIN ml m ON a.member_key = m.member_key JOIN cgl g ON a.cg_key = g.cg_key
WHERE a.user_role = 'leader' AND contains(m.user_role, 'Pastor') GROUP BY 1, 2, 3, 4, 5, 6"""

ZONE_LEADER_VISITS_SQL = f"""WITH {STAR_SQL}
SELECT m.full_name, g.cg_name, g.zone, year(a.event_date)::INT AS year,
       weekofyear(a.event_date)::INT AS week_of_year, sum(a.attended)::BIGINT AS times_visited
FROM att a JOIN ml m ON a.member_key = m.member_key JOIN cgl g ON a.cg_key = g.cg_key
WHERE a.user_role = 'visitor' AND contains(m.user_role, 'Zone Leader') GROUP BY 1, 2, 3, 4, 5"""

WEEKLY_SESSIONS_SQL = f"""WITH {STAR_SQL}
SELECT year(event_date)::INT AS year, weekofyear(event_date)::INT AS week_of_year,
       count(*) FILTER (WHERE cancelled = 0) AS active_sessions,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_sessions
FROM sub GROUP BY 1, 2"""

ATTENDANCE_VS_ROSTER_SQL = f"""WITH {STAR_SQL}
SELECT a.cg_key, year(a.event_date)::INT AS year, weekofyear(a.event_date)::INT AS week_of_year,
       sum(a.attended)::BIGINT AS attended, any_value(g.cg_size) AS cg_size,
       {pct_sql('sum(a.attended)', 'any_value(g.cg_size)')} AS roster_rate_pct
FROM att a JOIN dcg g ON a.cg_key = g.cg_key GROUP BY 1, 2, 3"""

CG_SCORECARD_SQL = f"""WITH {STAR_SQL},
a AS (SELECT g.congregation_label, year(a.event_date) AS year, month(a.event_date) AS month,
             sum(a.attended) AS att, count(*) AS rec, count(*) FILTER (WHERE a.user_role = 'visitor') AS visitor_count
      FROM att a JOIN cgl g ON a.cg_key = g.cg_key WHERE g.congregation_key IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT g.congregation_label, year(s.event_date) AS year, month(s.event_date) AS month,
             sum(s.submitted) AS submitted_count, count(*) AS total_events
      FROM sub s JOIN cgl g ON s.cg_key = g.cg_key
      WHERE s.cancelled = 0 AND g.congregation_key IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(a.congregation_label, s.congregation_label) AS congregation_label,
       coalesce(a.year, s.year)::INT AS year, coalesce(a.month, s.month)::INT AS month,
       {pct_sql('a.att', 'a.rec')} AS attendance_rate_pct, a.visitor_count,
       s.submitted_count::BIGINT AS submitted_count, s.total_events,
       {pct_sql('s.submitted_count', 's.total_events')} AS submission_rate_pct
FROM a FULL OUTER JOIN s ON a.congregation_label = s.congregation_label AND a.year = s.year AND a.month = s.month"""

CG_SCHEDULED_PCT_SQL = f"""WITH {STAR_SQL},
g AS (SELECT cg_key FROM dcg WHERE status <> 'Archived'),
w AS (SELECT count(DISTINCT (year(d), weekofyear(d))) AS weeks
      FROM (SELECT unnest(range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS d)),
c AS (SELECT (SELECT count(*) FROM sub WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
                AND cg_key IN (SELECT cg_key FROM g)) AS meetings,
             (SELECT count(*) FROM g) AS groups, (SELECT weeks FROM w) AS weeks)
SELECT meetings, groups, weeks, {pct_sql('meetings', 'weeks * groups')} AS scheduled_pct FROM c"""

VISITOR_VISITS_SQL = f"""WITH {STAR_SQL}
SELECT a.cg_key, any_value(g.cg_name) AS cg_name,
       count(*) FILTER (WHERE a.user_role = 'visitor' AND m.membership = 'Visitor') AS visitor_rows,
       count(*) FILTER (WHERE a.user_role = 'visitor' AND m.membership = 'Visitor' AND a.attended = 1)
         AS visitor_present,
       count(DISTINCT a.member_key) FILTER (WHERE a.user_role = 'visitor' AND m.membership = 'Visitor')
         AS distinct_visitors
FROM att a JOIN dcg g ON a.cg_key = g.cg_key LEFT JOIN dm m ON a.member_key = m.member_key
GROUP BY 1"""

CG_SIZE_HISTORY_SQL = f"""WITH {STAR_SQL}
SELECT g.grp_id AS cg_key, any_value(g.grp_name) AS cg_name, y.year::INT AS year,
       count(DISTINCT gm.member_user_key) AS members
FROM cg g JOIN group_members gm ON gm.member_grp_key = g.grp_id
JOIN (SELECT range AS year FROM range(2020, 2027)) y
  ON (gm.member_joined_date AT TIME ZONE 'UTC')::DATE <= make_date(y.year::INT, 12, 31)
WHERE gm.member_user_key IS NOT NULL
GROUP BY 1, 3"""

ATTENDANCE_SETTLING_SQL = f"""WITH {STAR_SQL},
reports AS (
  SELECT a.att_event_key, a.att_user_key, m.event_date, a.att_status,
         coalesce(try_cast(a.att_job_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC', TIMESTAMP '1000-01-01') AS synced
  FROM meeting_attendance a JOIN meet m ON a.att_event_key = m.event_id
  WHERE m.event_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND a.att_user_key IS NOT NULL AND a.att_status IN ('0', '1')),
ends AS (SELECT * FROM (VALUES (7), (28), (90), (1000000)) AS t(days)),
newest AS (
  SELECT days, event_date, att_status FROM reports, ends WHERE date_diff('day', event_date, synced::DATE) <= days
  QUALIFY row_number() OVER (PARTITION BY days, att_event_key, att_user_key ORDER BY synced DESC, att_status DESC) = 1),
weeks AS (
  SELECT year(event_date)::INT AS year, weekofyear(event_date)::INT AS week_of_year,
         count(*) FILTER (WHERE days = 7 AND att_status = '1') AS present_7d,
         count(*) FILTER (WHERE days = 28 AND att_status = '1') AS present_28d,
         count(*) FILTER (WHERE days = 90 AND att_status = '1') AS present_90d,
         count(*) FILTER (WHERE days = 1000000 AND att_status = '1') AS present_final
  FROM newest GROUP BY 1, 2)
SELECT *, {pct_sql('present_7d', 'present_final')} AS known_7d_pct FROM weeks"""
