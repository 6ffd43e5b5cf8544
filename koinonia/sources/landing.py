"""Landing tables: declared schemas, constraints and typed reads.

The nightly sync delivers twelve landing tables as Parquet. Each is read with
its declared schema (never inferred), so a renamed or retyped column fails at
the scan instead of deep inside a report. The constraint specs below drive the
row checks of :mod:`koinonia.plans.quality` and the quarantine of the loads.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S, L, I, D = StringType(), LongType(), IntegerType(), DateType()
TS, NTZ = TimestampType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "persons": _schema(
        ("user_id", L), ("user_anniversary", S), ("user_birthdate", S), ("user_child", S),
        ("user_first_name", S), ("user_last_name", S), ("user_gender", S), ("user_given_name", S),
        ("user_medical_notes", S), ("user_membership", S), ("user_name", S), ("user_nickname", S),
        ("user_status", S), ("user_link", S), ("user_created_at", S), ("user_role", S),
        ("user_work_title", S), ("user_industry", S), ("user_baptized", S), ("user_baptism_date", S),
    ),
    "small_groups": _schema(
        ("grp_id", L), ("grp_name", S), ("grp_type_key", L), ("grp_link", S), ("grp_location", L),
        ("grp_contact_email", S), ("grp_leader_user_key", L), ("grp_tag_zone", S),
        ("grp_tag_congregation", S), ("grp_tag_age_group", S), ("grp_tag_freq", S),
        ("grp_tag_ministry", S), ("grp_size", I), ("grp_status", S), ("grp_zone_leader", S),
        ("grp_tag_district", S), ("grp_tag_subzone", S), ("grp_location_type_preference", S),
    ),
    "group_members": _schema(
        ("member_id", L), ("member_joined_date", TS), ("member_role", S), ("member_grp_key", L),
        ("member_user_key", L), ("member_user_link", S), ("member_grp_link", S),
    ),
    "meetings": _schema(
        ("event_id", L), ("event_name", S), ("event_group_key", L), ("event_location_key", L),
        ("event_startdatetime", S), ("event_canceled", S), ("event_canceled_at", S),
        ("event_enddatetime", S), ("event_reminders_sent", S), ("event_reminders_sent_at", S),
        ("event_description", S), ("event_att_committed_at", S), ("event_job_key", L),
        ("event_location_type_preference", S),
    ),
    "meeting_attendance": _schema(
        ("att_event_key", L), ("att_group_key", L), ("att_user_key", L), ("att_user_role", S),
        ("att_status", S), ("att_job_date", S),
    ),
    "services": _schema(("ce_id", L), ("ce_name", S), ("ce_frequency", S), ("ce_archived_at", S)),
    "service_times": _schema(
        ("cet_id", L), ("cet_day_of_week", I), ("cet_guest_count", I), ("cet_hour", I),
        ("cet_minute", I), ("cet_shows_at", NTZ), ("cet_start_at", TS), ("cet_total_count", I),
        ("cet_ce_event_key", L), ("cet_eventperiod_key", L),
    ),
    "checkins": _schema(
        ("ca_id", L), ("ca_checked_out_at", NTZ), ("ca_confirmed_at", NTZ), ("ca_first_name", S),
        ("ca_last_name", S), ("ca_kind", S), ("ca_number", I), ("ca_user_key", L),
        ("ca_eventperiod_key", L), ("ca_ce_key", L), ("ca_checked_in_by_user_key", L),
        ("ca_checked_out_by_user_key", L), ("ca_created_at", TS),
    ),
    "decision_forms": _schema(
        ("nd_id", L), ("nd_user_key", L), ("nd_user_name", S), ("nd_form_submitted", L),
        ("nd_form_title", S), ("nd_submitted_at", D), ("nd_reason", S),
    ),
    "course_enrolments": _schema(
        ("dc_id", L), ("dc_user_key", L), ("dc_user_name", S), ("dc_started_at", D),
        ("dc_workflow_completion", S), ("dc_completed_at", D),
    ),
    "team_members": _schema(("stm_id", L), ("stm_user_key", L), ("stm_team_key", L), ("stm_user_name", S)),
    "shifts": _schema(
        ("sa_id", L), ("sa_plan", L), ("sa_user_key", L), ("sa_team_key", L), ("sa_user_name", S),
        ("sa_team_name", S), ("sa_service_type", S), ("sa_position", S), ("sa_service_date", D),
    ),
}

LANDING_TABLES = list(SCHEMAS)

# Tables that only the reports on group history read; the star is built without them.
HISTORY_SCHEMAS: dict[str, StructType] = {
    "group_openings": _schema(("go_grp_key", L), ("go_created_on", D)),
    "roster_joins": _schema(("rj_id", L), ("rj_user_key", L), ("rj_grp_key", L), ("rj_joined_on", D)),
}

# Tables whose first column is the source id and must be unique.
KEYED_TABLES = [t for t in LANDING_TABLES if t != "meeting_attendance"]

# Columns declared NOT NULL.
NOT_NULL: dict[str, list[str]] = {
    "persons": ["user_id", "user_child", "user_first_name", "user_last_name", "user_name",
                "user_status", "user_link", "user_created_at"],
    "small_groups": ["grp_id", "grp_name", "grp_type_key", "grp_link", "grp_tag_zone", "grp_size",
                     "grp_tag_subzone"],
    "group_members": ["member_id", "member_joined_date", "member_role", "member_user_link",
                      "member_grp_link"],
    "meetings": ["event_id", "event_name", "event_startdatetime", "event_canceled",
                 "event_enddatetime", "event_reminders_sent"],
    "meeting_attendance": ["att_user_role", "att_status"],
    "services": ["ce_id", "ce_name", "ce_frequency"],
    "service_times": ["cet_id", "cet_day_of_week", "cet_guest_count", "cet_hour", "cet_minute",
                      "cet_shows_at", "cet_start_at", "cet_total_count", "cet_eventperiod_key"],
    "checkins": ["ca_id", "ca_first_name", "ca_last_name", "ca_kind", "ca_number",
                 "ca_eventperiod_key", "ca_created_at"],
    "decision_forms": ["nd_id", "nd_user_name", "nd_form_submitted", "nd_form_title",
                       "nd_submitted_at", "nd_reason"],
    "course_enrolments": ["dc_id", "dc_user_name", "dc_started_at", "dc_workflow_completion"],
    "team_members": ["stm_id", "stm_user_name"],
    "shifts": ["sa_id", "sa_plan", "sa_user_name", "sa_team_name", "sa_service_type",
               "sa_position", "sa_service_date"],
}

# Declared text length limits, in characters; every other text column may hold DEFAULT_LENGTH.
DEFAULT_LENGTH = 100
LONGER_OR_SHORTER: dict[int, list[str]] = {
    7: ["user_gender"],
    10: ["user_baptized"],
    20: ["user_baptism_date", "grp_status", "grp_location_type_preference", "member_role", "event_canceled", "event_reminders_sent",
         "event_reminders_sent_at", "event_location_type_preference", "att_user_role", "att_status"],
    30: ["event_startdatetime", "event_att_committed_at"],
    50: ["user_given_name", "user_name", "user_nickname", "user_created_at", "user_role", "user_industry", "att_job_date",
         "ce_frequency", "ca_kind", "dc_workflow_completion"],
    200: ["user_link", "grp_zone_leader", "event_name", "ce_archived_at", "ca_first_name", "ca_last_name"],
    255: ["nd_user_name", "nd_form_title", "dc_user_name", "stm_user_name", "sa_user_name", "sa_team_name", "sa_service_type", "sa_position"],
    500: ["user_work_title", "grp_link", "member_user_link", "member_grp_link"],
    1000: ["user_medical_notes", "ce_name", "nd_reason"],
    4000: ["event_description"],
}
_LENGTHS = {column: length for length, columns in LONGER_OR_SHORTER.items() for column in columns}
MAX_LENGTH: dict[str, dict[str, int]] = {
    table: {f.name: _LENGTHS.get(f.name, DEFAULT_LENGTH) for f in schema.fields if f.dataType == S}
    for table, schema in SCHEMAS.items()
}

# Foreign keys: (column, referenced table, referenced column).
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "small_groups": [("grp_leader_user_key", "persons", "user_id")],
    "group_members": [("member_grp_key", "small_groups", "grp_id"),
                      ("member_user_key", "persons", "user_id")],
    "meetings": [("event_group_key", "small_groups", "grp_id")],
    "meeting_attendance": [("att_event_key", "meetings", "event_id"),
                           ("att_group_key", "small_groups", "grp_id"),
                           ("att_user_key", "persons", "user_id")],
    "service_times": [("cet_ce_event_key", "services", "ce_id")],
    "checkins": [("ca_user_key", "persons", "user_id"),
                 ("ca_eventperiod_key", "service_times", "cet_eventperiod_key"),
                 ("ca_ce_key", "services", "ce_id"),
                 ("ca_checked_in_by_user_key", "persons", "user_id"),
                 ("ca_checked_out_by_user_key", "persons", "user_id")],
    "decision_forms": [("nd_user_key", "persons", "user_id")],
    "course_enrolments": [("dc_user_key", "persons", "user_id")],
    "team_members": [("stm_user_key", "persons", "user_id")],
    "shifts": [("sa_user_key", "persons", "user_id")],
}


def table_path(root: str, name: str) -> str:
    """Location of a landing table under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing table with its declared schema; a missing column is an error."""
    path, schema = table_path(root, name), {**SCHEMAS, **HISTORY_SCHEMAS}[name]
    found = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


class Landing(Mapping):
    """The landing tables of one delivery, read lazily by name.

    Behaves as a read-only mapping from table name to DataFrame. Scans are
    created on first access and reused, so a plan that reads a table twice
    shares one scan node and Spark can reuse its exchange.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Landing":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in {**SCHEMAS, **HISTORY_SCHEMAS}:
                raise KeyError(name)
            self._frames[name] = read_landing(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(LANDING_TABLES)

    def __len__(self) -> int:
        return len(LANDING_TABLES)

    def replace(self, **frames: DataFrame) -> "Landing":
        """A copy with some tables swapped for other DataFrames."""
        merged = {name: self[name] for name in self._frames}
        merged.update(frames)
        out = Landing(self.spark, self.root, merged)
        return out


def empty_landing(spark: SparkSession, names: Iterable[str] = LANDING_TABLES) -> dict[str, DataFrame]:
    """Empty DataFrames with the declared schemas, for building test inputs."""
    return {n: spark.createDataFrame([], SCHEMAS[n]) for n in names}
