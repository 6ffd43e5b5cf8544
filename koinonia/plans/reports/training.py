"""Training and mission reports, read from landing attendance of any group type.

"Present" means the attendance status text is exactly '1'. A person's
congregation is the member dimension's. The organisation-wide cell-group
membership is a one-row aggregate attached to each result row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import sort_nulls_last, with_one_row
from koinonia.plans.star import START_TEXT_SQL_PATTERN, STAR_SQL, Star, pct_sql



def _present() -> Column:
    return F.col("att_status") == "1"


def _attendees_by_congregation(star: Star, rows: DataFrame, measure: str) -> DataFrame:
    """Distinct present people per congregation label of the attending person.

    Rows are first reduced to distinct (person, present) pairs, so the join to
    the member dimension carries at most two rows per person.
    """
    pairs = rows.select("att_user_key", _present().alias("present")).distinct()
    labels = star.member_labels.select(F.col("member_key").alias("att_user_key"), "congregation_label")
    j = pairs.join(labels, "att_user_key", "left")
    return j.groupBy("congregation_label").agg(
        F.count_distinct(F.when(F.col("present"), F.col("att_user_key"))).alias(measure))


def cg_members_per_congregation(star: Star) -> DataFrame:
    """Distinct cell-group roster people per congregation label of the person."""
    cg = star.dim_cell_group.select(F.col("cg_key").alias("member_grp_key"))
    roster = star.raw("group_members").where(F.col("member_user_key").isNotNull()).join(
        cg, "member_grp_key", "left_semi").select(F.col("member_user_key").alias("member_key")).distinct()
    return roster.join(star.member_labels.select("member_key", "congregation_label"), "member_key", "left").groupBy(
        "congregation_label").agg(F.count(F.lit(1)).alias("cg_member_count"))


def _share_of_cg_members(star: Star, per: DataFrame, measure: str, pct_name: str,
                         per_congregation: bool = False) -> DataFrame:
    """Attach the cell-group membership denominator and the share.

    By default the denominator is the whole organisation's cell-group
    membership, as the dashboards always showed; ``per_congregation`` divides
    by the members of the same congregation instead.
    """
    if per_congregation:
        dens = cg_members_per_congregation(star)
        joined = per.join(dens, per.congregation_label.eqNullSafe(dens.congregation_label), "left").select(
            per.congregation_label, measure, F.coalesce("cg_member_count", F.lit(0)).alias("cg_member_count"))
    else:
        joined = with_one_row(per, star.cg_member_count)
    out = joined.select(
        "congregation_label", measure, "cg_member_count", X.pct(measure, "cg_member_count").alias(pct_name))
    return sort_nulls_last(out, "congregation_label")


def training_engagement(star: Star, as_of: dt.date | str | None = None,
                        per_congregation: bool = False) -> DataFrame:
    """Distinct people present at training groups in the last year over all cell-group members."""
    as_of = config.as_date(as_of or star.as_of)
    since = F.to_timestamp_ntz(F.date_format(X.months_back(as_of, 12), "yyyy-MM-dd"))
    rows = star.participation(F.col("grp_type_key") == config.TRAINING_TYPE).where(F.col("start_at") >= since)
    per = _attendees_by_congregation(star, rows, "training_attendees")
    return _share_of_cg_members(star, per, "training_attendees", "training_engagement_pct", per_congregation)


def course_completion(star: Star, code: str, per_congregation: bool = False) -> DataFrame:
    """Distinct people present at any group whose name contains ``code`` (any case),
    over all cell-group members; no date limit."""
    measure = f"{code.lower()}_completed"
    rows = star.participation(F.lower(F.col("grp_name")).contains(code.lower()))
    per = _attendees_by_congregation(star, rows, measure)
    return _share_of_cg_members(star, per, measure, f"{code.lower()}_completion_pct", per_congregation)


def mcpp1_completion(star: Star) -> DataFrame:
    return course_completion(star, "MCPP1")


def mcpp2_completion(star: Star) -> DataFrame:
    return course_completion(star, "MCPP2")


def leadership_completion(star: Star) -> DataFrame:
    """Distinct people present per leadership training group and track."""
    track = F.lower(F.col("grp_tag_ministry"))
    rows = star.participation(
        (F.col("grp_type_key") == config.TRAINING_TYPE) & (track.contains("level") | track.contains("eq")))
    out = rows.groupBy(F.col("grp_name").alias("training_name"), F.col("grp_tag_ministry").alias("track")).agg(
        F.count_distinct(F.when(_present(), F.col("att_user_key"))).alias("completed_count"))
    return sort_nulls_last(out, "track", "training_name")


SPECIALIZED_PATTERNS = ["d&d", "church education", "faith formation"]


def specialized_tracks(star: Star) -> DataFrame:
    """Distinct enrolled people per specialised training group, from rosters."""
    name = F.lower(F.col("grp_name"))
    cond = None
    for p in SPECIALIZED_PATTERNS:
        cond = name.contains(p) if cond is None else cond | name.contains(p)
    g = star.raw("small_groups").where((F.col("grp_type_key") == config.TRAINING_TYPE) & cond).select(
        "grp_id", "grp_name")
    gm = star.raw("group_members").select("member_grp_key", "member_user_key")
    out = gm.join(g, gm.member_grp_key == g.grp_id, "inner").groupBy(F.col("grp_name").alias("program_name")).agg(
        F.count_distinct("member_user_key").alias("participant_count"))
    return out.orderBy(F.col("participant_count").desc(), F.col("program_name").asc_nulls_last())


def mission_participation(star: Star) -> DataFrame:
    """Distinct people present per mission group and congregation of the person."""
    rows = star.participation(
        F.lower(F.col("grp_name")).contains("mission") | (F.col("grp_type_key") == config.INITIATIVE_TYPE)
    ).where(_present())
    pairs = rows.select("grp_name", "att_user_key").distinct()
    labels = star.member_labels.select(F.col("member_key").alias("att_user_key"), "congregation_label")
    out = pairs.join(labels, "att_user_key", "left").groupBy(
        F.col("grp_name").alias("mission_name"), "congregation_label").agg(
        F.count_distinct("att_user_key").alias("participant_count"))
    return out.orderBy(F.col("participant_count").desc(), F.col("mission_name").asc_nulls_last(),
                       F.col("congregation_label").asc_nulls_last())


def _participation_sql(group_filter: str) -> str:
    return f"""p AS (
  SELECT a.att_user_key, a.att_status, g.grp_name, g.grp_tag_ministry, g.grp_type_key,
         strptime(substr(m.event_startdatetime, 1, 19), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS start_at
  FROM meeting_attendance a JOIN meetings m ON a.att_event_key = m.event_id
  JOIN small_groups g ON m.event_group_key = g.grp_id
  WHERE regexp_full_match(m.event_startdatetime, '{START_TEXT_SQL_PATTERN}')
    AND try_strptime(substr(m.event_startdatetime, 1, 10), '%Y-%m-%d') IS NOT NULL AND ({group_filter})),
mem AS (SELECT count(DISTINCT member_user_key) AS cg_member_count FROM group_members
        WHERE member_grp_key IN (SELECT grp_id FROM cg) AND member_user_key IS NOT NULL)"""


def _share_sql(group_filter: str, extra: str, measure: str, pct_name: str) -> str:
    return f"""WITH {STAR_SQL}, {_participation_sql(group_filter)}
SELECT l.congregation_label, count(DISTINCT p.att_user_key) FILTER (WHERE p.att_status = '1') AS {measure},
       any_value(mem.cg_member_count) AS cg_member_count,
       {pct_sql(f"count(DISTINCT p.att_user_key) FILTER (WHERE p.att_status = '1')",
                "any_value(mem.cg_member_count)")} AS {pct_name}
FROM p LEFT JOIN ml l ON p.att_user_key = l.member_key CROSS JOIN mem
WHERE {extra} GROUP BY 1"""


# Reference SQL (DuckDB, over the landing tables) for the reports above, at the default as_of.
TRAINING_ENGAGEMENT_SQL = _share_sql(f"g.grp_type_key = {config.TRAINING_TYPE}",
                                     "p.start_at >= TIMESTAMP '2025-07-15 00:00:00'",
                                     "training_attendees", "training_engagement_pct")
MCPP1_COMPLETION_SQL = _share_sql("contains(lower(g.grp_name), 'mcpp1')", "TRUE", "mcpp1_completed",
                                  "mcpp1_completion_pct")
MCPP2_COMPLETION_SQL = _share_sql("contains(lower(g.grp_name), 'mcpp2')", "TRUE", "mcpp2_completed",
                                  "mcpp2_completion_pct")

LEADERSHIP_COMPLETION_SQL = f"""WITH {STAR_SQL}, {_participation_sql(
    f"g.grp_type_key = {config.TRAINING_TYPE} AND (contains(lower(g.grp_tag_ministry), 'level') "
    "OR contains(lower(g.grp_tag_ministry), 'eq'))")}
SELECT grp_name AS training_name, grp_tag_ministry AS track,
       count(DISTINCT att_user_key) FILTER (WHERE att_status = '1') AS completed_count
FROM p GROUP BY 1, 2"""

SPECIALIZED_TRACKS_SQL = f"""
SELECT g.grp_name AS program_name, count(DISTINCT gm.member_user_key) AS participant_count
FROM group_members gm JOIN small_groups g ON gm.member_grp_key = g.grp_id
WHERE g.grp_type_key = {config.TRAINING_TYPE}
  AND (contains(lower(g.grp_name), 'd&d') OR contains(lower(g.grp_name), 'church education')
       OR contains(lower(g.grp_name), 'faith formation'))
GROUP BY 1"""

MISSION_PARTICIPATION_SQL = f"""WITH {STAR_SQL}, {_participation_sql(
    f"contains(lower(g.grp_name), 'mission') OR g.grp_type_key = {config.INITIATIVE_TYPE}")}
SELECT p.grp_name AS mission_name, l.congregation_label, count(DISTINCT p.att_user_key) AS participant_count
FROM p LEFT JOIN ml l ON p.att_user_key = l.member_key
WHERE p.att_status = '1' GROUP BY 1, 2"""
