"""Data-quality jobs: typed landing with quarantine, constraint checks and star validation.

Every check is a Spark aggregate: one scan per table computes all of its
column counts at once, duplicate keys are a grouped count, and foreign keys
are anti joins. Results are small tables of counts; no data row travels to
the Spark driver.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import count_orphans
from koinonia.plans.build import cg_attendance_rows
from koinonia.plans.facts import first_failure
from koinonia.plans.star import STAR_SQL, Star
from koinonia.sources import landing as L


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- landing

def landing_reject_reason(name: str) -> Column:
    """The first rule a landing row breaks, as 'column: rule', else NULL."""
    rules: list[tuple[Column, str]] = [
        (F.col(c).isNull(), f"{c}: not_null") for c in L.NOT_NULL[name]
    ]
    if name == "meetings":
        for c in ("event_startdatetime", "event_enddatetime"):
            rules.append((X.start_wall_clock(c).isNull(), f"{c}: unparseable time"))
        rules.append((~F.col("event_canceled").isin("0", "1"), "event_canceled: not 0 or 1"))
    if name == "meeting_attendance":
        rules.append((~F.col("att_status").isin("0", "1"), "att_status: not 0 or 1"))
        rules.append((F.col("att_user_key").isNull(), "att_user_key: not_null"))
    return first_failure(*rules)


def typed_columns(name: str) -> list[Column]:
    """Parsed companions of the text dates, times and flags of a landing table."""
    c = F.col
    if name == "persons":
        return [X.iso_date("user_birthdate").alias("birth_date"),
                X.iso_date("user_anniversary").alias("anniversary_date"),
                X.iso_date("user_baptism_date").alias("baptism_date"),
                F.when(F.lower(c("user_child")).isin("true", "false"),
                       F.lower(c("user_child")) == "true").alias("is_child")]
    if name == "meetings":
        return [X.start_wall_clock("event_startdatetime").alias("start_at"),
                X.start_wall_clock("event_enddatetime").alias("end_at"),
                X.start_date("event_startdatetime").alias("event_date"),
                F.when(c("event_canceled").isin("0", "1"), c("event_canceled").cast("int")).alias("canceled"),
                F.when(F.lower(c("event_reminders_sent")).isin("true", "false"),
                       F.lower(c("event_reminders_sent")) == "true").alias("reminders_sent")]
    if name == "meeting_attendance":
        return [F.when(c("att_status").isin("0", "1"), c("att_status").cast("int")).alias("present"),
                X.instant_of_text("att_job_date").alias("job_at")]
    return []


def landing_checked(landing, name: str) -> DataFrame:
    """A landing table with its parsed columns and ``reject_reason``."""
    return landing[name].select("*", *typed_columns(name), landing_reject_reason(name).alias("reject_reason"))


def land_raw_tables(landing, out_root: str | None = None) -> DataFrame:
    """Typed raw tables with rejected rows set aside.

    Returns one row per landing table: rows_read, rows_kept, rows_rejected.
    With ``out_root``, each table's kept rows (with parsed columns) are
    written to ``<out_root>/raw/<table>`` and rejects to
    ``<out_root>/rejected/<table>`` with the failing column and the original
    values as JSON; the counts are then read back from what was written.
    """
    rows = []
    if out_root is not None:
        outputs, cached = {}, []
        for name in L.LANDING_TABLES:
            # Kept and rejected rows come from one checked pass over the table.
            checked = landing_checked(landing, name).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(checked)
            base_cols = [f.name for f in L.SCHEMAS[name].fields]
            outputs[f"raw/{name}"] = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
            outputs[f"rejected/{name}"] = checked.where(F.col("reject_reason").isNotNull()).select(
                F.lit(name).alias("table_name"),
                F.split(F.col("reject_reason"), ": ").getItem(0).alias("column_name"),
                F.col("reject_reason").alias("reason"),
                F.to_json(F.struct(*base_cols)).alias("original_values"))
        try:
            with ThreadPoolExecutor(max_workers=4) as pool:
                for f in [pool.submit(df.write.mode("errorifexists").parquet, f"{out_root}/{path}")
                          for path, df in outputs.items()]:
                    f.result()
        finally:
            for df in cached:
                df.unpersist()
    for name in L.LANDING_TABLES:
        if out_root is not None:
            spark = landing.spark
            kept_n = spark.read.parquet(f"{out_root}/raw/{name}").agg(F.count(F.lit(1)).alias("rows_kept"))
            rej_n = spark.read.parquet(f"{out_root}/rejected/{name}").agg(F.count(F.lit(1)).alias("rows_rejected"))
            one = kept_n.crossJoin(rej_n).select(
                F.lit(name).alias("table_name"),
                (F.col("rows_kept") + F.col("rows_rejected")).alias("rows_read"), "rows_kept", "rows_rejected")
        else:
            one = landing_checked(landing, name).agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("reject_reason").isNull()).alias("rows_kept"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_rejected")
        rows.append(one)
    return _union(rows).orderBy("table_name")


def foreign_key_violations(landing) -> list[DataFrame]:
    """Dangling references, one anti join per referenced table.

    All references to one table (people are referenced from eight columns)
    are stacked into one frame, counted per value and checked with a single
    anti join against the referenced keys, so a value that many rows hold
    reaches the join once.
    """
    by_target: dict[tuple[str, str], list[DataFrame]] = {}
    for name in L.LANDING_TABLES:
        for c, ref, ref_col in L.FOREIGN_KEYS.get(name, []):
            refs = landing[name].where(F.col(c).isNotNull()).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
            by_target.setdefault((ref, ref_col), []).append(refs)
    out = []
    for (ref, ref_col), frames in by_target.items():
        keys = landing[ref].where(F.col(ref_col).isNotNull()).select(F.col(ref_col).alias("value")).distinct()
        counted = _union(frames).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        out.append(counted.join(keys, "value", "left_anti").groupBy("table_name", "column_name").agg(
            F.sum("n").alias("violations")).select(
            "table_name", "column_name", F.lit("foreign_key").alias("rule"), "violations"))
    return out


def check_constraints(landing) -> DataFrame:
    """NULL, length, duplicate-key and foreign-key violations of the landing tables.

    One row per (table_name, column_name, rule) with violations > 0. Lengths
    count characters. Every row of a duplicated key counts; a foreign key is
    violated by a non-NULL reference with no referenced row.
    """
    parts: list[DataFrame] = []
    for name in L.LANDING_TABLES:
        df = landing[name]
        checks: list[tuple[str, str, Column]] = []
        for c in L.NOT_NULL[name]:
            checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
        for c, n in L.MAX_LENGTH.get(name, {}).items():
            checks.append((c, "max_length", F.count_if(F.char_length(F.col(c)) > n)))
        aggs = [expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)]
        one = df.agg(*aggs)
        stacked = one.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                     F.col(f"_{i}").cast("long").alias("violations"))
            for i, (c, r, _) in enumerate(checks)])).alias("v")).select("v.*")
        parts.append(stacked)
        if name in L.KEYED_TABLES:
            key = L.SCHEMAS[name].fields[0].name
            dup = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
                F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                                    F.lit("duplicate_key").alias("rule"), "violations"))
    parts.extend(foreign_key_violations(landing))
    out = _union(parts).where(F.col("violations") > 0)
    return out.orderBy("table_name", "column_name", "rule")


# ---------------------------------------------------------------- star validation

def _count(df: DataFrame, label: str, name: str = "source") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias(name), "row_count")


def layer_row_counts(star: Star) -> DataFrame:
    """Row counts of six landing tables beside their star tables."""
    raw = star.raw
    pairs = [
        _count(raw("persons"), "raw.persons"),
        _count(star.dim_member, "sem.dim_member"),
        _count(raw("small_groups").where(F.col("grp_type_key") == config.CELL_GROUP_TYPE), "raw.small_groups (CG)"),
        _count(star.dim_cell_group, "sem.dim_cell_group"),
        _count(raw("decision_forms"), "raw.decision_forms"),
        _count(star.fact_decisions, "sem.fact_decisions"),
        _count(raw("course_enrolments"), "raw.course_enrolments"),
        _count(star.fact_discipleship, "sem.fact_discipleship"),
        _count(raw("checkins"), "raw.checkins"),
        _count(star.fact_celebration_attendance, "sem.fact_celebration_attendance"),
        _count(raw("shifts"), "raw.shifts"),
        _count(star.fact_serving, "sem.fact_serving"),
    ]
    return _union(pairs)


def orphan_counts(star: Star) -> DataFrame:
    """Fact rows whose dimension key has no dimension row; six checks."""
    checks = [
        ("fact_cg_attendance: missing date_key", star.fact_cg_attendance, "date_key", star.dim_date, "date_key", False),
        ("fact_cg_attendance: missing member_key", star.fact_cg_attendance, "member_key", star.dim_member,
         "member_key", False),
        ("fact_cg_attendance: missing cg_key", star.fact_cg_attendance, "cg_key", star.dim_cell_group, "cg_key", False),
        ("fact_decisions: missing member_key", star.fact_decisions, "member_key", star.dim_member, "member_key", True),
        ("fact_celebration_attendance: missing member_key", star.fact_celebration_attendance, "member_key",
         star.dim_member, "member_key", True),
        ("fact_serving: missing member_key", star.fact_serving, "member_key", star.dim_member, "member_key", True),
    ]
    return _union([
        count_orphans(fact, key, dim, dim_key, nullable).select(
            F.lit(name).alias("check_name"), F.col("orphan_count").cast("long").alias("orphan_count"))
        for name, fact, key, dim, dim_key, nullable in checks
    ])


def congregation_distribution(star: Star) -> DataFrame:
    """Active people per congregation label, NULL included, largest first."""
    out = star.member_labels.where(F.col("user_status") == config.ACTIVE_STATUS).groupBy(
        "congregation_label").agg(F.count(F.lit(1)).alias("member_count"))
    return out.orderBy(F.col("member_count").desc(), F.col("congregation_label").asc_nulls_last())


def attendance_reconciliation(star: Star) -> DataFrame:
    """Landing cell-group attendance rows beside the rows of the attendance fact.

    The two are counted apart, so a fact that was published with rows missing
    or left over shows.
    """
    return _union([_count(cg_attendance_rows(star), "raw CG attendance records"),
                   _count(star.fact_cg_attendance, "sem.fact_cg_attendance")])


# Reference SQL (DuckDB, over the landing tables) for the validation queries above.
LAYER_ROW_COUNTS_SQL = f"""WITH {STAR_SQL}
SELECT 'raw.persons' AS source, count(*) AS row_count FROM persons
UNION ALL SELECT 'sem.dim_member', count(*) FROM dm
UNION ALL SELECT 'raw.small_groups (CG)', count(*) FROM cg
UNION ALL SELECT 'sem.dim_cell_group', count(*) FROM dcg
UNION ALL SELECT 'raw.decision_forms', count(*) FROM decision_forms
UNION ALL SELECT 'sem.fact_decisions', count(*) FROM dec
UNION ALL SELECT 'raw.course_enrolments', count(*) FROM course_enrolments
UNION ALL SELECT 'sem.fact_discipleship', count(*) FROM disc
UNION ALL SELECT 'raw.checkins', count(*) FROM checkins
UNION ALL SELECT 'sem.fact_celebration_attendance', count(*) FROM cel
UNION ALL SELECT 'raw.shifts', count(*) FROM shifts
UNION ALL SELECT 'sem.fact_serving', count(*) FROM srv"""

ORPHAN_COUNTS_SQL = f"""WITH {STAR_SQL}
SELECT 'fact_cg_attendance: missing date_key' AS check_name,
       count(*) FILTER (WHERE event_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31') AS orphan_count FROM att
UNION ALL SELECT 'fact_cg_attendance: missing member_key',
       count(*) FILTER (WHERE member_key IS NULL OR member_key NOT IN (SELECT member_key FROM dm)) FROM att
UNION ALL SELECT 'fact_cg_attendance: missing cg_key',
       count(*) FILTER (WHERE cg_key IS NULL OR cg_key NOT IN (SELECT cg_key FROM dcg)) FROM att
UNION ALL SELECT 'fact_decisions: missing member_key',
       count(*) FILTER (WHERE member_key IS NOT NULL AND member_key NOT IN (SELECT member_key FROM dm)) FROM dec
UNION ALL SELECT 'fact_celebration_attendance: missing member_key',
       count(*) FILTER (WHERE member_key IS NOT NULL AND member_key NOT IN (SELECT member_key FROM dm)) FROM cel
UNION ALL SELECT 'fact_serving: missing member_key',
       count(*) FILTER (WHERE member_key IS NOT NULL AND member_key NOT IN (SELECT member_key FROM dm)) FROM srv"""

CONGREGATION_DISTRIBUTION_SQL = f"""WITH {STAR_SQL}
SELECT congregation_label, count(*) AS member_count FROM ml WHERE user_status = 'active' GROUP BY 1"""

ATTENDANCE_RECONCILIATION_SQL = f"""WITH {STAR_SQL}
SELECT 'raw CG attendance records' AS source, count(*) AS row_count
FROM meeting_attendance WHERE att_event_key IN (SELECT event_id FROM meet)
UNION ALL SELECT 'sem.fact_cg_attendance', count(*) FROM att"""


def _check_constraints_sql() -> str:
    parts = []
    for name in L.LANDING_TABLES:
        for c in L.NOT_NULL[name]:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {name}")
        for c, n in L.MAX_LENGTH.get(name, {}).items():
            parts.append(f"SELECT '{name}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) "
                         f"FROM {name}")
        if name in L.KEYED_TABLES:
            key = L.SCHEMAS[name].fields[0].name
            parts.append(f"SELECT '{name}', '{key}', 'duplicate_key', coalesce(sum(n), 0)::BIGINT FROM "
                         f"(SELECT count(*) AS n FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} "
                         f"HAVING count(*) > 1)")
        for c, ref, ref_col in L.FOREIGN_KEYS.get(name, []):
            parts.append(f"SELECT '{name}', '{c}', 'foreign_key', count(*) FROM {name} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN (SELECT {ref_col} FROM {ref} WHERE {ref_col} IS NOT NULL)")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE violations > 0"


def _land_raw_tables_sql() -> str:
    def time_ok(c: str) -> str:
        from koinonia.plans.star import START_TEXT_SQL_PATTERN
        return (f"coalesce(regexp_full_match({c}, '{START_TEXT_SQL_PATTERN}') AND "
                f"try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE)")

    parts = []
    for name in L.LANDING_TABLES:
        bad = [f"{c} IS NULL" for c in L.NOT_NULL[name]]
        if name == "meetings":
            bad += [f"NOT {time_ok('event_startdatetime')}", f"NOT {time_ok('event_enddatetime')}",
                    "event_canceled NOT IN ('0', '1')"]
        if name == "meeting_attendance":
            bad += ["att_status NOT IN ('0', '1')", "att_user_key IS NULL"]
        cond = " OR ".join(f"coalesce({b}, TRUE)" for b in bad)
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
                     f"count(*) FILTER (WHERE NOT ({cond})) AS rows_kept, "
                     f"count(*) FILTER (WHERE {cond}) AS rows_rejected FROM {name}")
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB, over the landing tables) for the landing checks above.
CHECK_CONSTRAINTS_SQL = _check_constraints_sql()
LAND_RAW_TABLES_SQL = _land_raw_tables_sql()
