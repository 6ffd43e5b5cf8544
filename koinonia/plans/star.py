"""The star schema as lazily built DataFrames over one delivery of landing tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.plans import dimensions as dims
from koinonia.plans import facts
from koinonia.sources.landing import Landing


class Star:
    """Dimensions and facts of one landing delivery, built on demand.

    Nothing is computed when the object is made: each attribute is a lazy
    DataFrame, so a report that needs two facts gets one plan that Catalyst
    prunes and optimises as a whole. ``as_of`` fixes the member ages; ``zone``
    is the time zone in which check-in instants become dates.
    """

    def __init__(self, landing: Landing, as_of: dt.date | str | None = None,
                 zone: str = config.DEFAULT_ZONE, iso_year: bool = False, age_bands=config.AGE_BANDS,
                 not_baptized=config.NOT_BAPTIZED_TEXTS, archived_statuses=config.ARCHIVED_STATUSES):
        self.landing = landing
        self.spark: SparkSession = landing.spark
        self.as_of = config.as_date(as_of)
        self.zone = zone
        self.iso_year = iso_year
        self.age_bands = age_bands
        self.not_baptized = not_baptized
        self.archived_statuses = archived_statuses

    def year_week(self, d) -> list:
        """Year and ISO week columns of a date, by this star's week-year rule."""
        return X.year_week(d, self.iso_year)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, as_of=None,
                    zone: str = config.DEFAULT_ZONE) -> "Star":
        return cls(Landing(spark, root), as_of, zone)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    # landing tables
    def raw(self, name: str) -> DataFrame:
        return self.landing[name]

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    @cached_property
    def dim_congregation(self) -> DataFrame:
        return dims.dim_congregation(self.spark)

    @cached_property
    def person_congregation(self) -> DataFrame:
        return dims.person_congregation(self.raw("group_members"), self.raw("small_groups"))

    @cached_property
    def dim_member(self) -> DataFrame:
        return dims.dim_member(self.raw("persons"), self.raw("group_members"), self.raw("small_groups"),
                               self.as_of, self.age_bands, self.not_baptized)

    @cached_property
    def dim_cell_group(self) -> DataFrame:
        return dims.dim_cell_group(self.raw("small_groups"), self.archived_statuses)

    # facts, with their published columns
    @cached_property
    def fact_cg_attendance(self) -> DataFrame:
        return self.att.select(*facts.ATTENDANCE_COLUMNS)

    @cached_property
    def fact_cg_submission(self) -> DataFrame:
        return self.sub.select(*facts.SUBMISSION_COLUMNS)

    @cached_property
    def fact_decisions(self) -> DataFrame:
        return self.decisions.select(*facts.DECISION_COLUMNS)

    @cached_property
    def fact_discipleship(self) -> DataFrame:
        return self.discipleship.select(*facts.DISCIPLESHIP_COLUMNS)

    @cached_property
    def fact_celebration_attendance(self) -> DataFrame:
        return self.celebration.select(*facts.CELEBRATION_COLUMNS)

    @cached_property
    def fact_serving(self) -> DataFrame:
        return self.serving.select(*facts.SERVING_COLUMNS)

    # facts with the row's calendar date kept as ``event_date`` for reports
    @cached_property
    def att_checked(self) -> DataFrame:
        return facts.fact_cg_attendance_checked(
            self.raw("meeting_attendance"), self.raw("meetings"), self.raw("small_groups"))

    @cached_property
    def att(self) -> DataFrame:
        return self.att_checked.where(F.col("reject_reason").isNull()).select(
            *facts.ATTENDANCE_COLUMNS, "event_date")

    @cached_property
    def sub_checked(self) -> DataFrame:
        return facts.fact_cg_submission_checked(self.raw("meetings"), self.raw("small_groups"))

    @cached_property
    def sub(self) -> DataFrame:
        return self.sub_checked.where(F.col("reject_reason").isNull()).select(
            *facts.SUBMISSION_COLUMNS, "event_date")

    @cached_property
    def decisions_checked(self) -> DataFrame:
        return facts.fact_decisions_checked(self.raw("decision_forms"), self.person_congregation)

    @cached_property
    def decisions(self) -> DataFrame:
        return self.decisions_checked.where(F.col("reject_reason").isNull()).select(
            *facts.DECISION_COLUMNS, "event_date")

    @cached_property
    def discipleship_checked(self) -> DataFrame:
        return facts.fact_discipleship_checked(self.raw("course_enrolments"))

    @cached_property
    def discipleship(self) -> DataFrame:
        return self.discipleship_checked.where(F.col("reject_reason").isNull()).select(
            *facts.DISCIPLESHIP_COLUMNS, "event_date")

    @cached_property
    def celebration(self) -> DataFrame:
        return facts.fact_celebration_attendance(self.raw("checkins"), self.raw("services"), self.zone,
                                                 keep_date=True)

    @cached_property
    def serving_checked(self) -> DataFrame:
        return facts.fact_serving_checked(self.raw("shifts"))

    @cached_property
    def serving(self) -> DataFrame:
        return self.serving_checked.where(F.col("reject_reason").isNull()).select(
            *facts.SERVING_COLUMNS, "event_date")

    # shared lookups
    @cached_property
    def member_labels(self) -> DataFrame:
        """Person key, congregation key and label, status, membership and role."""
        return self.dim_member.select(
            "member_key", "congregation_key", X.congregation_label("congregation_key").alias("congregation_label"),
            "user_status", "membership", "user_role", "full_name", "gender", "age_group", "is_baptized",
        )

    @cached_property
    def cg_labels(self) -> DataFrame:
        """Cell-group key with name, zone, size, status and congregation label."""
        return self.dim_cell_group.select(
            "cg_key", "cg_name", "zone", "cg_size", "status", "congregation_key",
            X.congregation_label("congregation_key").alias("congregation_label"),
        )

    def participation(self, group_filter=None) -> DataFrame:
        """Raw attendance joined to its meeting and the meeting's group, of any type.

        ``group_filter`` is a condition on the group columns (grp_name,
        grp_type_key, grp_tag_ministry). Groups are filtered first and joined to
        meetings, and only then is attendance joined, so the large table meets
        the smallest possible meeting set. Rows whose meeting start text does
        not parse are left out. Carries the person, status, group id, name,
        type and ministry tag, and the start as wall-clock time.
        """
        g = self.raw("small_groups").select("grp_id", "grp_name", "grp_type_key", "grp_tag_ministry")
        if group_filter is not None:
            g = g.where(group_filter)
        m = self.raw("meetings").select(
            "event_id", "event_group_key", X.start_wall_clock("event_startdatetime").alias("start_at"),
        ).where(F.col("start_at").isNotNull())
        mg = m.join(g, m.event_group_key == g.grp_id, "inner")
        a = self.raw("meeting_attendance").select("att_event_key", "att_user_key", "att_status")
        return a.join(mg, a.att_event_key == mg.event_id, "inner").select(
            "att_user_key", "att_status", "grp_id", "grp_name", "grp_type_key", "grp_tag_ministry", "start_at")

    @cached_property
    def cg_member_count(self) -> DataFrame:
        """One row: distinct people on any cell-group roster, organisation-wide."""
        cg = dims.cell_groups(self.raw("small_groups")).select("grp_id")
        gm = self.raw("group_members").where(F.col("member_user_key").isNotNull())
        return gm.join(cg, gm.member_grp_key == cg.grp_id, "left_semi").agg(
            F.count_distinct("member_user_key").alias("cg_member_count"))

    @cached_property
    def att_rollup(self) -> DataFrame:
        """The attendance fact counted per meeting and meeting role.

        Columns: cg_key, event_key, event_date, user_role, records (rows) and
        attended (rows with status 1). The landing rows are checked and
        counted per event before the join to meetings, so the shuffle carries
        partial counts instead of attendance rows; the result equals grouping
        the row-level fact by the same keys.
        """
        status = F.col("att_status")
        a = (
            self.raw("meeting_attendance")
            .where(F.col("att_user_key").isNotNull() & status.isin("0", "1"))
            .groupBy("att_event_key", "att_user_role")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(status == "1").alias("attended"))
        )
        mt = facts.cg_meetings(self.raw("meetings"), self.raw("small_groups")).where(
            F.col("meeting_reject").isNull())
        return a.join(mt, a.att_event_key == mt.event_id, "inner").select(
            "cg_key", F.col("event_id").alias("event_key"), "event_date",
            F.col("att_user_role").alias("user_role"), "records", "attended")


# The star in SQL, as common table expressions over the landing tables. Each
# report's reference SQL starts with these, so a check of a report against its
# SQL also checks the loads it reads. Written for DuckDB.
START_TEXT_SQL_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})?"
)


def pct_sql(n: str, d: str) -> str:
    """SQL for 100 * n / d rounded half away from zero to one decimal, in integers."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
            f"(sign({n}) * ((abs({n})::HUGEINT * 2000 + ({d})) // (2 * ({d}))))::DOUBLE / 10 END)")


def mean_sql(total: str, count: str) -> str:
    """SQL for total / count rounded half away from zero to one decimal, in integers."""
    return (f"(CASE WHEN ({count}) = 0 THEN NULL ELSE "
            f"(sign({total}) * ((abs({total})::HUGEINT * 20 + ({count})) // (2 * ({count}))))::DOUBLE / 10 END)")


def label_sql(key: str) -> str:
    """SQL CASE giving the congregation label of a key."""
    whens = " ".join(f"WHEN {k} THEN '{label}'" for k, _, label in config.CONGREGATIONS)
    return f"(CASE {key} {whens} END)"


def tag_key_sql(tag: str) -> str:
    whens = " ".join(f"WHEN starts_with({tag}, '{code}') THEN {i}" for i, code in enumerate(config.TAG_CODES, 1))
    return f"(CASE {whens} END)"


def service_key_sql(name: str) -> str:
    whens = " ".join(
        f"WHEN contains(lower({name}), '{word}') OR contains(lower({name}), '{code.lower()}') THEN {k}"
        for k, word, code in config.SERVICE_RULES)
    return f"(CASE {whens} END)"


STAR_SQL = f"""
cg AS (SELECT * FROM small_groups WHERE grp_type_key = {config.CELL_GROUP_TYPE}),
meet AS (
  SELECT event_id, event_group_key AS cg_key, event_canceled, event_att_committed_at,
         CASE WHEN regexp_full_match(event_startdatetime, '{START_TEXT_SQL_PATTERN}')
              THEN try_strptime(substr(event_startdatetime, 1, 10), '%Y-%m-%d')::DATE END AS event_date
  FROM meetings WHERE event_group_key IN (SELECT grp_id FROM cg)),
att AS (
  SELECT a.att_user_key AS member_key, m.cg_key, m.event_date, m.event_id AS event_key,
         CASE a.att_status WHEN '1' THEN 1 ELSE 0 END AS attended, a.att_user_role AS user_role
  FROM meeting_attendance a JOIN meet m ON a.att_event_key = m.event_id
  WHERE m.event_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND a.att_user_key IS NOT NULL AND a.att_status IN ('0', '1')),
sub AS (
  SELECT cg_key, event_date, event_id AS event_key,
         CASE WHEN event_att_committed_at IS NOT NULL THEN 1 ELSE 0 END AS submitted,
         CASE event_canceled WHEN '1' THEN 1 ELSE 0 END AS cancelled
  FROM meet WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AND event_canceled IN ('0', '1')),
pc AS (
  SELECT person_key, congregation_key FROM (
    SELECT gm.member_user_key AS person_key, {tag_key_sql('g.grp_tag_congregation')} AS congregation_key,
           row_number() OVER (PARTITION BY gm.member_user_key
                              ORDER BY gm.member_joined_date DESC, gm.member_id DESC) AS rn
    FROM group_members gm JOIN cg g ON gm.member_grp_key = g.grp_id
    WHERE gm.member_user_key IS NOT NULL) WHERE rn = 1),
dm AS (
  SELECT p.user_id AS member_key,
         concat(coalesce(p.user_first_name, ''), ' ', coalesce(p.user_last_name, '')) AS full_name,
         p.user_first_name AS first_name, p.user_last_name AS last_name, p.user_gender AS gender,
         CASE WHEN b.age IS NULL THEN NULL WHEN b.age < 13 THEN '12 and below' WHEN b.age < 18 THEN '13 - 17'
              WHEN b.age < 24 THEN '18 - 23' WHEN b.age < 36 THEN '24 - 35' WHEN b.age < 51 THEN '36 - 50'
              WHEN b.age < 66 THEN '51 - 65' ELSE '66 and above' END AS age_group,
         p.user_membership AS membership, p.user_role AS user_role,
         NOT (p.user_baptized IS NULL OR p.user_baptized = '' OR p.user_baptized = ' ') AS is_baptized,
         pc.congregation_key::INT AS congregation_key, p.user_status AS user_status, p.user_created_at AS created_at
  FROM persons p
  LEFT JOIN (
    SELECT user_id,
           (20260715 - (year(bd) * 10000 + month(bd) * 100 + day(bd))) // 10000 AS age
    FROM (SELECT user_id, CASE WHEN regexp_full_match(user_birthdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                               THEN try_strptime(user_birthdate, '%Y-%m-%d')::DATE END AS bd FROM persons)) b
    ON b.user_id = p.user_id
  LEFT JOIN pc ON pc.person_key = p.user_id),
ml AS (SELECT *, {label_sql('congregation_key')} AS congregation_label FROM dm),
dcg AS (
  SELECT grp_id AS cg_key, grp_name AS cg_name, grp_tag_zone AS zone, grp_tag_district AS district,
         grp_tag_subzone AS subzone, grp_zone_leader AS zone_leader, grp_leader_user_key AS leader_member_key,
         grp_tag_age_group AS age_group, grp_tag_freq AS frequency, grp_size AS cg_size,
         CASE WHEN grp_status = 'ARCHIEVED' THEN 'Archived' WHEN grp_status = 'NEW' THEN 'New' ELSE 'Active' END
           AS status,
         {tag_key_sql('grp_tag_congregation')}::INT AS congregation_key
  FROM cg),
cgl AS (SELECT *, {label_sql('congregation_key')} AS congregation_label FROM dcg),
dec AS (
  SELECT d.nd_id AS decision_key, d.nd_user_key AS member_key, d.nd_submitted_at AS event_date,
         d.nd_form_submitted AS form_id, d.nd_form_title AS form_title, pc.congregation_key::INT AS congregation_key,
         d.nd_reason AS reason
  FROM decision_forms d LEFT JOIN pc ON pc.person_key = d.nd_user_key
  WHERE d.nd_submitted_at BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'),
disc AS (
  SELECT dc_id AS discipleship_key, dc_user_key AS member_key, dc_started_at AS event_date,
         dc_completed_at AS completed_date, dc_workflow_completion AS status
  FROM course_enrolments
  WHERE dc_started_at BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND (dc_completed_at IS NULL OR dc_completed_at BETWEEN DATE '2020-01-01' AND DATE '2030-12-31')),
cel AS (
  SELECT c.ca_id AS checkin_key, c.ca_user_key AS member_key, (c.ca_created_at AT TIME ZONE 'UTC')::DATE AS event_date,
         c.ca_kind AS kind, s.ce_name AS service_name, {service_key_sql('s.ce_name')}::INT AS congregation_key
  FROM checkins c JOIN services s ON c.ca_ce_key = s.ce_id),
srv AS (
  SELECT sa_id AS serving_key, sa_user_key AS member_key, sa_service_date AS event_date, sa_team_name AS team_name,
         sa_service_type AS ministry, sa_position AS position
  FROM shifts WHERE sa_service_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31')
"""


def date_key_sql(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))::INT"


DIM_MEMBER_SQL = f"WITH {STAR_SQL} SELECT * FROM dm"
DIM_CELL_GROUP_SQL = f"WITH {STAR_SQL} SELECT * FROM dcg"
FACT_CG_ATTENDANCE_SQL = (f"WITH {STAR_SQL} SELECT member_key, cg_key, {date_key_sql('event_date')} AS date_key, "
                          f"event_key, attended, user_role FROM att")
FACT_CG_SUBMISSION_SQL = (f"WITH {STAR_SQL} SELECT cg_key, {date_key_sql('event_date')} AS date_key, event_key, "
                          f"submitted, cancelled FROM sub")
FACT_DECISIONS_SQL = (f"WITH {STAR_SQL} SELECT decision_key, member_key, {date_key_sql('event_date')} AS date_key, "
                      f"form_id, form_title, congregation_key, reason FROM dec")
FACT_DISCIPLESHIP_SQL = (f"WITH {STAR_SQL} SELECT discipleship_key, member_key, "
                         f"{date_key_sql('event_date')} AS started_date_key, "
                         f"{date_key_sql('completed_date')} AS completed_date_key, status FROM disc")
FACT_CELEBRATION_ATTENDANCE_SQL = (f"WITH {STAR_SQL} SELECT checkin_key, member_key, "
                                   f"{date_key_sql('event_date')} AS date_key, kind, service_name, "
                                   f"congregation_key FROM cel")
FACT_SERVING_SQL = (f"WITH {STAR_SQL} SELECT serving_key, member_key, {date_key_sql('event_date')} AS date_key, "
                    f"team_name, ministry, position FROM srv")


class PublishedStar(Star):
    """The reports' view of a published snapshot instead of the landing tables.

    Dimensions and facts are read from the committed version under
    ``star_root`` (see :mod:`koinonia.plans.build`); only what the star does
    not hold (rosters, training attendance, service occurrences, team rosters)
    still comes from the landing tables. Dashboards refreshed after a build
    therefore scan the compact star, not the raw delivery.
    """

    def __init__(self, landing: Landing, star_root: str, as_of=None, zone: str = config.DEFAULT_ZONE,
                 iso_year: bool = False):
        super().__init__(landing, as_of, zone, iso_year)
        from koinonia.sources import storage
        self.version = storage.latest_version(self.spark, star_root)
        if self.version is None:
            raise FileNotFoundError(f"no published star under {star_root}")
        self._read = lambda name: storage.read_version(self.spark, star_root, name, self.version)

    @cached_property
    def dim_member(self) -> DataFrame:
        return self._read("dim_member")

    @cached_property
    def dim_cell_group(self) -> DataFrame:
        return self._read("dim_cell_group")

    @cached_property
    def person_congregation(self) -> DataFrame:
        return self.dim_member.where(F.col("congregation_key").isNotNull()).select(
            F.col("member_key").alias("person_key"), "congregation_key")

    def _with_date(self, name: str, columns: list[str], key: str = "date_key") -> DataFrame:
        return self._read(name).select(*columns, X.key_to_date(key).alias("event_date"))

    @cached_property
    def att(self) -> DataFrame:
        return self._with_date("fact_cg_attendance", facts.ATTENDANCE_COLUMNS)

    @cached_property
    def sub(self) -> DataFrame:
        return self._with_date("fact_cg_submission", facts.SUBMISSION_COLUMNS)

    @cached_property
    def decisions(self) -> DataFrame:
        return self._with_date("fact_decisions", facts.DECISION_COLUMNS)

    @cached_property
    def discipleship(self) -> DataFrame:
        return self._with_date("fact_discipleship", facts.DISCIPLESHIP_COLUMNS, "started_date_key")

    @cached_property
    def celebration(self) -> DataFrame:
        return self._with_date("fact_celebration_attendance", facts.CELEBRATION_COLUMNS)

    @cached_property
    def serving(self) -> DataFrame:
        return self._with_date("fact_serving", facts.SERVING_COLUMNS)

    @cached_property
    def att_rollup(self) -> DataFrame:
        """Published attendance counted per meeting and role (partial aggregation before the shuffle)."""
        return self.att.groupBy("cg_key", "event_key", "event_date", "user_role").agg(
            F.count(F.lit(1)).alias("records"), F.sum("attended").cast("long").alias("attended"))
