"""Nightly star build: load, quarantine, validate on the written snapshot, publish.

The build writes every star table and every quarantine table of one version,
checks the written data (orphans, reconciliation of sources with facts plus
quarantine, layer row counts), and only then writes the commit marker that
makes the version current. A failed check raises and leaves the previous
snapshot in place.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from koinonia import config
from koinonia.operators.relational import count_orphans
from koinonia.plans import facts
from koinonia.plans.dimensions import unparseable_birth_dates
from koinonia.plans.star import STAR_SQL, Star
from koinonia.sources import storage
from koinonia.sources.landing import Landing

STAR_TABLES = [
    "dim_date", "dim_congregation", "dim_member", "dim_cell_group",
    "fact_cg_attendance", "fact_cg_submission", "fact_decisions", "fact_discipleship",
    "fact_celebration_attendance", "fact_serving",
]

# Star table -> the checked frame of the Star whose rejected rows are its quarantine.
QUARANTINED = {
    "fact_cg_attendance": "att_checked",
    "fact_cg_submission": "sub_checked",
    "fact_decisions": "decisions_checked",
    "fact_discipleship": "discipleship_checked",
    "fact_serving": "serving_checked",
}


# List written beside the star: people whose birth date cannot be read.
BIRTH_DATES = "unparseable_birth_dates"


class StarValidationError(RuntimeError):
    """The written snapshot failed a check; it was not published."""


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def cg_attendance_rows(star: Star) -> DataFrame:
    """Landing attendance rows whose meeting belongs to a cell group (a semi join, no payload)."""
    cg_ids = star.raw("small_groups").where(F.col("grp_type_key") == config.CELL_GROUP_TYPE).select("grp_id")
    meetings = star.raw("meetings").select("event_id", "event_group_key").join(
        cg_ids, F.col("event_group_key") == F.col("grp_id"), "left_semi").select("event_id")
    att = star.raw("meeting_attendance").select("att_event_key")
    return att.join(meetings, att.att_event_key == meetings.event_id, "left_semi")


def validate_snapshot(star: Star, written: dict[str, DataFrame], quarantine: dict[str, DataFrame],
                      max_orphans: int = 0, waiting: dict[str, DataFrame] | None = None) -> list[str]:
    """Problems found in a written snapshot; empty when it may be published.

    ``waiting`` holds rows of facts that are kept back until their person is known.
    All checks run as one small Spark job each and return a single number.
    """
    raw = star.raw
    problems = []

    def held(table: str) -> list[DataFrame]:
        return [waiting[table]] if waiting and table in waiting else []

    orphans = [
        ("attendance date_key", written["fact_cg_attendance"], "date_key", written["dim_date"], "date_key", False),
        ("attendance member_key", written["fact_cg_attendance"], "member_key", written["dim_member"], "member_key",
         False),
        ("attendance cg_key", written["fact_cg_attendance"], "cg_key", written["dim_cell_group"], "cg_key", False),
        ("decisions member_key", written["fact_decisions"], "member_key", written["dim_member"], "member_key", True),
        ("check-ins member_key", written["fact_celebration_attendance"], "member_key", written["dim_member"],
         "member_key", True),
        ("serving member_key", written["fact_serving"], "member_key", written["dim_member"], "member_key", True),
    ]
    checks = [count_orphans(f, k, d, dk, n).select(F.lit(f"orphans: {name}").alias("check"),
                                                   (F.col("orphan_count") - max_orphans).alias("excess"))
              for name, f, k, d, dk, n in orphans]

    def balance(label: str, source: DataFrame, *parts: DataFrame) -> DataFrame:
        total = _count(source).select(F.col("n").alias("src"))
        for i, p in enumerate(parts):
            total = total.crossJoin(_count(p).select(F.col("n").alias(f"p{i}")))
        got = functools.reduce(lambda a, b: a + b, [F.col(f"p{i}") for i in range(len(parts))])
        return total.select(F.lit(label).alias("check"), F.abs(F.col("src") - got).alias("excess"))

    checks += [
        balance("reconciliation: attendance", cg_attendance_rows(star), written["fact_cg_attendance"],
                quarantine["fact_cg_attendance"], *held("fact_cg_attendance")),
        balance("layer: persons", raw("persons"), written["dim_member"]),
        balance("layer: cell groups", raw("small_groups").where(F.col("grp_type_key") == config.CELL_GROUP_TYPE),
                written["dim_cell_group"]),
        balance("layer: meetings", facts.cg_meetings(raw("meetings"), raw("small_groups")), written["fact_cg_submission"],
                quarantine["fact_cg_submission"]),
        balance("layer: check-ins", raw("checkins").join(raw("services"), F.col("ca_ce_key") == F.col("ce_id"), "left_semi"),
                written["fact_celebration_attendance"], *held("fact_celebration_attendance")),
        balance("layer: decisions", raw("decision_forms"), written["fact_decisions"], quarantine["fact_decisions"], *held("fact_decisions")),
        balance("layer: enrolments", raw("course_enrolments"), written["fact_discipleship"],
                quarantine["fact_discipleship"], *held("fact_discipleship")),
        balance("layer: shifts", raw("shifts"), written["fact_serving"], quarantine["fact_serving"], *held("fact_serving")),
    ]
    result = functools.reduce(lambda a, b: a.unionByName(b), checks).where(F.col("excess") > 0)
    for row in result.collect():
        problems.append(f"{row['check']}: {row['excess']}")
    return problems


def build_star(landing: Landing, target_root: str, as_of=None, zone: str = config.DEFAULT_ZONE,
               max_orphans: int = 0, on_reject: str = "quarantine") -> DataFrame:
    """Rebuild the whole star from ``landing`` into a new version under ``target_root``.

    Returns one row per star table: table_name, row_count (rows written) and
    rejected_count (rows of its sources put in quarantine). Raises
    :class:`StarValidationError` without publishing when a check fails, and
    also when any row was rejected if ``on_reject`` is ``"fail"``.
    """
    spark = landing.spark
    star = Star(landing, as_of, zone)
    version = storage.next_version(spark, target_root)
    attempt = storage.new_attempt()
    # Each checked frame feeds both its fact and its quarantine: compute it once.
    checked = {name: star[attr].persist(StorageLevel.MEMORY_AND_DISK) for name, attr in QUARANTINED.items()}
    try:
        outputs = {}
        for name in STAR_TABLES:
            if name in checked:
                outputs[name] = checked[name].where(F.col("reject_reason").isNull()).select(*star[name].columns)
                outputs[f"quarantine/{name}"] = checked[name].where(F.col("reject_reason").isNotNull())
            else:
                outputs[name] = star[name]
        outputs[BIRTH_DATES] = unparseable_birth_dates(landing["persons"])
        paths = storage.write_versions(outputs, target_root, version, attempt)
    finally:
        for df in checked.values():
            df.unpersist()
    written = {n: storage.read_path(spark, paths[n]) for n in STAR_TABLES}
    quarantine = {n: storage.read_path(spark, paths[f"quarantine/{n}"]) for n in QUARANTINED}
    problems = validate_snapshot(star, written, quarantine, max_orphans)
    if on_reject == "fail":
        rejected = functools.reduce(lambda a, b: a.unionByName(b), [
            _count(q).select(F.lit(n).alias("t"), "n") for n, q in quarantine.items()]).where(F.col("n") > 0)
        problems += [f"rejected rows in {r['t']}: {r['n']}" for r in rejected.collect()]
    if problems:
        raise StarValidationError("snapshot v=%d not published: %s" % (version, "; ".join(problems)))
    storage.commit(spark, target_root, version, attempt, job="build_star")
    return snapshot_summary(spark, target_root, version)


def snapshot_summary(spark, target_root: str, version: int) -> DataFrame:
    """Rows written and rows quarantined per star table of one version."""
    parts = []
    for name in STAR_TABLES:
        rows = _count(storage.read_version(spark, target_root, name, version)).select(F.col("n").alias("row_count"))
        if name in QUARANTINED:
            rej = _count(storage.read_version(spark, target_root, f"quarantine/{name}", version)).select(
                F.col("n").alias("rejected_count"))
        else:
            rej = spark.range(1).select(F.lit(0).cast("long").alias("rejected_count"))
        parts.append(rows.crossJoin(rej).select(F.lit(name).alias("table_name"), "row_count", "rejected_count"))
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def read_star(spark, target_root: str) -> dict[str, DataFrame]:
    """The current published star, table name to DataFrame."""
    version = storage.latest_version(spark, target_root)
    if version is None:
        raise FileNotFoundError(f"no published star under {target_root}")
    return {n: storage.read_version(spark, target_root, n, version) for n in STAR_TABLES}


# Reference SQL (DuckDB, over the landing tables) for the summary a build returns.
BUILD_STAR_SQL = f"""WITH {STAR_SQL}
SELECT 'dim_date' AS table_name, 4018::BIGINT AS row_count, 0::BIGINT AS rejected_count
UNION ALL SELECT 'dim_congregation', 8, 0
UNION ALL SELECT 'dim_member', (SELECT count(*) FROM dm), 0
UNION ALL SELECT 'dim_cell_group', (SELECT count(*) FROM dcg), 0
UNION ALL SELECT 'fact_cg_attendance', (SELECT count(*) FROM att),
  (SELECT count(*) FROM meeting_attendance WHERE att_event_key IN (SELECT event_id FROM meet))
  - (SELECT count(*) FROM att)
UNION ALL SELECT 'fact_cg_submission', (SELECT count(*) FROM sub), (SELECT count(*) FROM meet) - (SELECT count(*) FROM sub)
UNION ALL SELECT 'fact_decisions', (SELECT count(*) FROM dec),
  (SELECT count(*) FROM decision_forms) - (SELECT count(*) FROM dec)
UNION ALL SELECT 'fact_discipleship', (SELECT count(*) FROM disc),
  (SELECT count(*) FROM course_enrolments) - (SELECT count(*) FROM disc)
UNION ALL SELECT 'fact_celebration_attendance', (SELECT count(*) FROM cel), 0
UNION ALL SELECT 'fact_serving', (SELECT count(*) FROM srv), (SELECT count(*) FROM shifts) - (SELECT count(*) FROM srv)"""
