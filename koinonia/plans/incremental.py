"""Incremental loads: append by source id, replace attendance per meeting, marks.

State lives under one folder (see :mod:`koinonia.sources.storage`):

    <state>/landing/<table>/v=<n>-<attempt>   rows delivered by run n; of tables that keep the first delivery, only new ids
    <state>/_latest/<table>/v=<n>-<attempt>   people, groups, meetings and services as known in run n
    <state>/<star table>/v=<n>-<attempt>      dimensions after run n; months of facts that run n wrote
    <state>/waiting/<fact>/v=<n>-<attempt>    fact rows whose person has not been delivered yet
    <state>/_commits/<n>                      commit marker: the attempt, the high-water marks and the folders of every month

A run writes everything for version n under a new attempt id and commits
last. A run that stops midway leaves no commit, so readers keep seeing
version n-1, and the next run redoes version n under its own attempt id; the
abandoned folders are never read.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import append_new, latest_per_key
from koinonia.plans import facts
from koinonia.plans.build import STAR_TABLES, StarValidationError, validate_snapshot
from koinonia.plans.star import Star
from koinonia.sources import storage
from koinonia.sources.landing import LANDING_TABLES, SCHEMAS, Landing

# Facts that only grow: fact -> source table. A run computes them
# from the ids its batch delivers for the first time.
APPENDED_FACTS = {
    "fact_discipleship": "course_enrolments",
    "fact_serving": "shifts",
}

# Checked form of each appended fact, from its new source rows.
CHECKED_LOADS = {
    "fact_discipleship": facts.fact_discipleship_checked,
    "fact_serving": facts.fact_serving_checked,
}

# Landing tables whose rows are entities: a later delivery of the same id wins.
LATEST_WINS = {
    "persons": "user_id", "small_groups": "grp_id", "group_members": "member_id", "meetings": "event_id",
    "services": "ce_id", "service_times": "cet_id", "team_members": "stm_id",
}

# Those that the star reads; a run works out their latest rows once.
READ_OFTEN = ("persons", "small_groups", "group_members", "meetings", "services")

# Landing tables whose first delivery of an id is kept.
FIRST_WINS = {
    "decision_forms": "nd_id", "course_enrolments": "dc_id", "checkins": "ca_id", "shifts": "sa_id",
}


# Folders that a month of a fact may gather before it is written anew as one.
MONTH_PIECES = 12


def accumulated_landing(spark: SparkSession, state_root: str, upto: int, attempt: str) -> Landing:
    """All rows delivered by runs 1..upto, one frame per landing table.

    Runs before ``upto`` are read from their committed attempts, run ``upto``
    from the current ``attempt``.
    """
    attempts = {**_attempts(spark, state_root), upto: attempt}
    return Landing.from_frames(spark, {name: _delivered(spark, state_root, name, attempts) for name in LANDING_TABLES})


def _delivered(spark: SparkSession, state_root: str, name: str, attempts: dict[int, str]) -> DataFrame:
    """All rows of one landing table from the given runs.

    Entity tables keep the latest delivery of each id; fact sources keep the
    first; attendance keeps every row delivered, repeats included.
    """
    paths = [storage.version_path(f"{state_root}/landing", name, v, attempts[v]) for v in attempts]
    df = spark.read.schema(SCHEMAS[name]).parquet(*paths).withColumn(
        "_run", F.regexp_extract(F.col("_metadata.file_path"), r"/v=([0-9]+)-", 1).cast("int"))
    if name in LATEST_WINS:
        df = latest_per_key(df, LATEST_WINS[name], ["_run"])
    elif name in FIRST_WINS:
        key = FIRST_WINS[name]
        df = df.where(F.col(key).isNotNull())
        if not all(storage.commit_info(spark, state_root, v).get("new_ids_only") for v in storage.committed_versions(spark, state_root)):
            # Runs committed without this note stored repeated ids too.
            df = df.join(df.groupBy(key).agg(F.min("_run").alias("_run")), [key, "_run"], "left_semi")
    return df.select(*SCHEMAS[name].names)


def _attempts(spark: SparkSession, state_root: str) -> dict[int, str]:
    """The attempt that holds each committed run."""
    return {v: storage.commit_info(spark, state_root, v)["attempt"] for v in storage.committed_versions(spark, state_root)}


def delivered_ids(spark: SparkSession, state_root: str, table: str, key: str) -> DataFrame:
    """Distinct source ids of ``table`` delivered by the committed runs."""
    paths = [storage.version_path(f"{state_root}/landing", table, v, a) for v, a in _attempts(spark, state_root).items()]
    return spark.read.schema(SCHEMAS[table]).parquet(*paths).select(key).where(F.col(key).isNotNull()).distinct()


def new_rows(batch: Landing, state_root: str, first_run: bool) -> dict[str, DataFrame]:
    """The rows of a batch to store: all, but of tables that keep the first delivery only ids not delivered before."""
    rows = {name: batch[name] for name in LANDING_TABLES}
    if not first_run:
        rows |= {name: rows[name].join(delivered_ids(batch.spark, state_root, name, key), key, "left_anti").select(*SCHEMAS[name].names)
                 for name, key in FIRST_WINS.items()}
    return rows


def changed_groups(batch: Landing, landing: Landing, before: DataFrame | None) -> DataFrame:
    """Delivered groups that became a cell group or ceased to be one; ``before`` is the cell-group dimension so far."""
    delivered = landing["small_groups"].join(batch["small_groups"].select("grp_id"), "grp_id", "left_semi")
    is_now = F.coalesce(F.col("grp_type_key") == config.CELL_GROUP_TYPE, F.lit(False))
    if before is None:
        return delivered.where(is_now).select("grp_id")
    return delivered.join(before.select("cg_key"), F.col("grp_id") == F.col("cg_key"), "left").where(is_now != F.col("cg_key").isNotNull()).select("grp_id")


def changed_services(batch: Landing, landing: Landing, before: DataFrame | None) -> DataFrame:
    """Delivered services that are new or have a new name."""
    delivered = landing["services"].join(batch["services"].select("ce_id"), "ce_id", "left_semi").select("ce_id", "ce_name")
    return (delivered if before is None else delivered.join(before.select("ce_id", "ce_name"), ["ce_id", "ce_name"], "left_anti")).select("ce_id")


def touched_meetings(batch: Landing, landing: Landing, groups: DataFrame) -> DataFrame:
    """Meetings to load anew: delivered again, given attendance rows, or of one of the changed ``groups``."""
    of_groups = landing["meetings"].join(groups, F.col("event_group_key") == F.col("grp_id"), "left_semi")
    keys = [batch["meetings"].select("event_id"), batch["meeting_attendance"].select("att_event_key"), of_groups.select("event_id")]
    touched = functools.reduce(lambda a, b: a.union(b), keys).toDF("event_key")
    return touched.where(F.col("event_key").isNotNull()).distinct()


def touched_checkins(new: DataFrame, earlier: DataFrame | None, services: DataFrame) -> DataFrame:
    """Check-ins to load anew: new ones, and earlier ones of the changed ``services``."""
    new = new.where(F.col("ca_id").isNotNull())
    return new if earlier is None else new.unionByName(earlier.join(services, F.col("ca_ce_key") == F.col("ce_id"), "left_semi"))


class MonthlyFacts:
    """The facts of one run, made from those of the run before.

    Facts are kept by month. Rows are added to a month as a further folder; a
    month is written anew only if rows leave it or its folders are many. Rows
    that name a person not delivered yet wait in a table of their own.
    """

    def __init__(self, spark: SparkSession, state_root: str, version: int, attempt: str, people: DataFrame):
        self.spark, self.root, self.version, self.attempt = spark, state_root, version, attempt
        self.people = people.select(F.col("user_id").alias("member_key"), F.lit(True).alias("known"))
        self.prev = storage.latest_version(spark, state_root)
        self.months = {} if self.prev is None else storage.commit_info(spark, state_root, self.prev)["months"]
        self.waiting: dict[str, DataFrame] = {}

    def previous(self, table: str) -> DataFrame | None:
        return None if self.prev is None else storage.read_version(self.spark, self.root, table, self.prev)

    def arrived(self, table: str, fresh: DataFrame, key: str | None = None, gone: DataFrame | None = None) -> DataFrame:
        """Fresh rows, and rows that waited, whose person is known now; waiting rows that ``gone`` names by ``key`` are dropped."""
        rows, waited = fresh, self.previous(f"waiting/{table}")
        if waited is not None:
            rows = rows.unionByName((waited if gone is None else waited.join(gone, key, "left_anti")).select(*fresh.columns))
        known = F.col("member_key").isNull() | F.col("known").isNotNull()
        marked = rows.join(self.people, "member_key", "left").select(*fresh.columns, known.alias("known"))
        both = self.spark.read.parquet(storage.write_version(marked, f"{self.root}/_added", table, self.version, self.attempt))
        self.waiting[table] = both.where("not known").drop("known")
        return both.where("known").drop("known")

    def stored(self, table: str, months: set[str]) -> DataFrame | None:
        """Rows of some months as the run before left them."""
        return storage.read_months(self.spark, self.root, self.months[table], months) if table in self.months else None

    def settle(self, table: str, rows: DataFrame, key: str | None = None, gone: DataFrame | None = None, left: frozenset | set = frozenset(),
               day: str = "date_key") -> DataFrame:
        """Add rows, after removing those that ``gone`` names by ``key`` from the months ``left``; returns the whole fact."""
        folders = dict(self.months[table]["folders"]) if table in self.months else {}
        anew = {month for month, own in folders.items() if month in left or len(own) >= MONTH_PIECES}
        if anew:
            old = self.stored(table, anew)
            rows = (old if gone is None else old.join(gone, key, "left_anti")).select(*rows.columns).unionByName(rows)
            folders = {month: own for month, own in folders.items() if month not in anew}
        for month, own in storage.write_months(rows, self.root, table, self.version, self.attempt, day).items():
            folders[month] = folders.get(month, []) + own
        self.months = {**self.months, table: {"schema": rows.schema.jsonValue(), "folders": folders}}
        return storage.read_months(self.spark, self.root, self.months[table])


def months_of(rows: DataFrame) -> set[str]:
    """The months of some fact rows, at most those of the calendar."""
    return {str(r[0]) for r in rows.select((F.col("date_key") / 100).cast("int")).distinct().collect()}


def refresh_incremental(batch: Landing, state_root: str, as_of=None,
                        zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Apply one delivered batch to the star kept under ``state_root``.

    Tables may be delivered in any order: a meeting before its group,
    attendance before its meeting, a check-in before its service, and any row
    before its person. It enters the star with the run that completes it.
    Dimensions are rebuilt in full from everything delivered so far. Facts
    keyed by a source id get only ids not loaded before. A meeting delivered
    again, given attendance rows, or whose group became a cell group or ceased
    to be one has its submission row and all its attendance rows replaced by
    what has now been delivered for it. Months in which nothing changed are
    not written again. The snapshot passes the checks of a full build before
    it is committed. Returns one row per star table: table_name, rows_added,
    rows_replaced and row_count after the run.
    """
    spark = batch.spark
    version = storage.next_version(spark, state_root)
    attempt = storage.new_attempt()
    first_run = storage.latest_version(spark, state_root) is None
    stored = storage.write_versions(new_rows(batch, state_root, first_run), f"{state_root}/landing", version, attempt)
    new = {name: storage.read_path(spark, stored[name], SCHEMAS[name]) for name in FIRST_WINS}
    landing = accumulated_landing(spark, state_root, version, attempt)
    latest = storage.write_versions({name: landing[name] for name in READ_OFTEN}, f"{state_root}/_latest", version, attempt)
    landing = landing.replace(**{name: storage.read_path(spark, path, SCHEMAS[name]) for name, path in latest.items()})
    star = Star(landing, as_of, zone)
    facts_now = MonthlyFacts(spark, state_root, version, attempt, landing["persons"])
    previous = facts_now.previous

    stats: dict[str, tuple[int, int]] = {}
    out: dict[str, DataFrame] = {}
    written: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    for table in ("dim_date", "dim_congregation", "dim_member", "dim_cell_group"):
        out[table] = star[table]
        stats[table] = (-1, 0)

    def keep(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.where(F.col("reject_reason").isNull()).select(*columns)

    def rejects(df: DataFrame) -> DataFrame:
        return df.where(F.col("reject_reason").isNotNull())

    # Decisions carry the person's congregation: rebuilt from all deliveries
    # (ids once, first delivery wins) so the label follows today's dimension.
    old = previous("fact_decisions")
    decisions = star.fact_decisions.join(facts_now.people, "member_key", "left")
    known = F.col("member_key").isNull() | F.col("known").isNotNull()
    out["fact_decisions"] = decisions.where(known).select(*facts.DECISION_COLUMNS)
    facts_now.waiting["fact_decisions"] = decisions.where(~known).select(*facts.DECISION_COLUMNS)
    quarantine["fact_decisions"] = rejects(star.decisions_checked)
    added = out["fact_decisions"] if old is None else append_new(old, out["fact_decisions"], "decision_key")
    stats["fact_decisions"] = (added.count(), 0)

    # The other keyed facts only ever grow: compute them from the ids this
    # batch delivers for the first time, never from the whole history.
    for table, source in APPENDED_FACTS.items():
        checked = CHECKED_LOADS[table](new[source])
        columns, day = {"fact_discipleship": (facts.DISCIPLESHIP_COLUMNS, "started_date_key"), "fact_serving": (facts.SERVING_COLUMNS, "date_key")}[table]
        added = facts_now.arrived(table, keep(checked, columns))
        written[table] = facts_now.settle(table, added, day=day)
        stats[table] = (added.count(), 0)
        new_rejects = rejects(checked)
        old_rejects = previous(f"quarantine/{table}")
        quarantine[table] = new_rejects if old_rejects is None else old_rejects.unionByName(new_rejects)

    # A check-in enters with its service, and takes a changed service's name.
    table = "fact_celebration_attendance"
    before, earlier = (None if first_run else _delivered(spark, state_root, name, _attempts(spark, state_root)) for name in ("services", "checkins"))
    rows = touched_checkins(new["checkins"], earlier, changed_services(batch, landing, before))
    fresh = facts.fact_celebration_attendance(rows, landing["services"], zone).select(*facts.CELEBRATION_COLUMNS)
    fresh = facts_now.arrived(table, fresh, "checkin_key", rows.select(F.col("ca_id").alias("checkin_key")))
    keys, old, left = fresh.select("checkin_key"), facts_now.stored(table, months_of(fresh)), set()
    added = fresh.count()
    if old is not None:
        # A check-in never changes its date, so its stored row is in the same month.
        old = old.join(keys, "checkin_key", "left_semi")
        left, added = months_of(old), added - old.count()
    written[table] = facts_now.settle(table, fresh, "checkin_key", keys, left)
    stats[table] = (added, 0)

    groups = changed_groups(batch, landing, previous("dim_cell_group"))
    touched_path = storage.write_version(touched_meetings(batch, landing, groups), f"{state_root}/_touched", "meetings", version, attempt)
    touched = spark.read.parquet(touched_path)
    # Stored rows of the touched meetings lie in the months of their submission rows, kept or rejected.
    left = set()
    if not first_run:
        stored = previous("fact_cg_submission").select("event_key", "date_key").unionByName(previous("quarantine/fact_cg_submission").select("event_key", "date_key"))
        left = months_of(stored.join(touched, "event_key", "left_semi"))
    # Only the touched meetings and every row delivered so far for them are rebuilt.
    touched_landing = landing.replace(
        meetings=landing["meetings"].join(touched, F.col("event_id") == F.col("event_key"), "left_semi"),
        meeting_attendance=landing["meeting_attendance"].join(
            touched, F.col("att_event_key") == F.col("event_key"), "left_semi"))
    touched_star = Star(touched_landing, as_of, zone)
    for table, checked_name, columns in (("fact_cg_submission", "sub_checked", facts.SUBMISSION_COLUMNS),
                                         ("fact_cg_attendance", "att_checked", facts.ATTENDANCE_COLUMNS)):
        checked = touched_star[checked_name]
        fresh = keep(checked, columns)
        if "member_key" in columns:
            fresh = facts_now.arrived(table, fresh, "event_key", touched)
        else:
            fresh = spark.read.parquet(storage.write_version(fresh, f"{state_root}/_added", table, version, attempt))
        old = facts_now.stored(table, left)
        replaced = 0 if old is None else rows_replaced(old.join(touched, "event_key", "left_semi"), fresh)
        written[table] = facts_now.settle(table, fresh, "event_key", touched, left)
        stats[table] = (fresh.count() - replaced, replaced)
        new_rejects, old_rejects = rejects(checked), previous(f"quarantine/{table}")
        quarantine[table] = new_rejects if old_rejects is None else old_rejects.join(touched, "event_key", "left_anti").select(
            *new_rejects.columns).unionByName(new_rejects)

    outputs = dict(out)
    outputs.update({f"quarantine/{name}": df for name, df in quarantine.items()})
    outputs.update({f"waiting/{name}": df for name, df in facts_now.waiting.items()})
    paths = storage.write_versions(outputs, state_root, version, attempt)
    stored = {table: storage.read_path(spark, path) for table, path in paths.items()}
    written.update(stored)
    problems = validate_snapshot(star, written, {t: stored[f"quarantine/{t}"] for t in quarantine}, waiting={t: stored[f"waiting/{t}"] for t in facts_now.waiting})
    if problems:
        raise StarValidationError("run %d not committed: %s" % (version, "; ".join(problems)))

    marks = raised_marks(committed_marks(spark, state_root), high_water_marks(batch))
    storage.commit(spark, state_root, version, attempt, marks=marks, months=facts_now.months, new_ids_only=True)

    rows = []
    for table in STAR_TABLES:
        count = written[table].count()
        added, replaced = stats[table]
        if added < 0:
            added = count
        rows.append((table, added, replaced, count))
    return spark.createDataFrame(
        rows, "table_name string, rows_added bigint, rows_replaced bigint, row_count bigint")


def rows_replaced(old: DataFrame, fresh: DataFrame) -> int:
    """Rows of replaced meetings that are back after their removal."""
    before = old.groupBy("event_key").agg(F.count(F.lit(1)).alias("before"))
    after = fresh.groupBy("event_key").agg(F.count(F.lit(1)).alias("after"))
    return before.join(after, "event_key").agg(F.coalesce(F.sum(F.least("before", "after")), F.lit(0)).alias("n")).first()["n"]


def raised_marks(stored: dict, seen: dict) -> dict:
    """The stored marks, raised where a batch went beyond them."""
    def higher(source: str, a: str | None, b: str | None) -> str | None:
        if a is None or b is None:
            return a or b
        return max(a, b, key=str if source == "meeting_attendance" else int)

    return {source: higher(source, stored.get(source), mark) for source, mark in seen.items()}


def high_water_marks(landing: Landing) -> dict[str, str | None]:
    """Greatest source id per keyed source and greatest attendance sync instant."""
    parts = [landing[t].agg(F.max(F.col(k)).cast("string").alias("m")).select(F.lit(t).alias("source"), "m")
             for t, k in FIRST_WINS.items()]
    parts.append(landing["meeting_attendance"].agg(
        F.date_format(F.to_utc_timestamp(F.max(X.instant_of_text("att_job_date")), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("m")).select(
        F.lit("meeting_attendance").alias("source"), "m"))
    rows = functools.reduce(lambda a, b: a.unionByName(b), parts).collect()
    return {r["source"]: r["m"] for r in rows}


def committed_marks(spark: SparkSession, state_root: str) -> dict:
    """Marks stored by the last committed run (empty before the first)."""
    v = storage.latest_version(spark, state_root)
    if v is None:
        return {}
    return storage.commit_info(spark, state_root, v).get("marks", {})


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _synced(star: Star) -> DataFrame:
    """Meeting and sync instant of every cell-group attendance row, rows that the fact excludes included."""
    mt = facts.cg_meetings(star.raw("meetings"), star.raw("small_groups")).select("event_id")
    a = star.raw("meeting_attendance").select(F.col("att_event_key").alias("event_key"), X.instant_of_text("att_job_date").alias("job_at"))
    return a.join(mt, a.event_key == mt.event_id, "left_semi")


def _affected(synced: DataFrame, mark: dt.datetime) -> DataFrame:
    return synced.where(F.col("job_at") > F.lit(mark).cast("timestamp")).select("event_key").distinct()


def attendance_since_mark(star: Star, mark: dt.datetime = EPOCH) -> DataFrame:
    """Attendance fact rows of every meeting with a sync newer than ``mark``.

    A meeting is affected when any of its cell-group attendance rows has an
    ``att_job_date`` instant after ``mark``; all its rows are returned (any
    job date, NULL included), with the fact's columns and exclusions, plus
    ``new_mark``: the greatest job instant among the cell-group attendance
    rows seen. Storing ``new_mark`` after the rows are committed lets the next
    run start from it.
    """
    synced = _synced(star)
    new_mark = synced.agg(F.max("job_at").alias("new_mark"))
    rows = star.fact_cg_attendance.join(_affected(synced, mark), "event_key", "left_semi")
    return rows.crossJoin(F.broadcast(new_mark)).select(*facts.ATTENDANCE_COLUMNS, "new_mark")


def append_new_checkins(spark: SparkSession, fact_path: str, landing: Landing,
                        zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Append check-ins whose id is not yet in the stored fact at ``fact_path``.

    Existing rows are never updated. The new rows are computed with an anti
    join against the stored keys and appended to the same folder, which is
    safe because an append never removes the files the plan reads; running
    it again finds nothing new.
    """
    existing = spark.read.parquet(fact_path)
    candidates = facts.fact_celebration_attendance(landing["checkins"], landing["services"], zone)
    new_rows = append_new(existing, candidates, "checkin_key").select(*facts.CELEBRATION_COLUMNS)
    new_rows.write.mode("append").parquet(fact_path)
    return spark.read.parquet(fact_path).select(*facts.CELEBRATION_COLUMNS)


def stored_mark(spark: SparkSession, state_root: str) -> dt.datetime | None:
    """The mark committed with the attendance fact under ``state_root``."""
    last = storage.latest_version(spark, state_root)
    return None if last is None else dt.datetime.fromisoformat(storage.commit_info(spark, state_root, last)["mark"])


def load_attendance_since_mark(star: Star, state_root: str) -> DataFrame:
    """Apply attendance synced after the stored mark to the attendance fact under ``state_root``.

    Reads the mark of the last committed run (1970-01-01 before the first),
    replaces every affected meeting's rows in the stored fact with its rows
    now delivered, writes the result as a new version and commits it together
    with the new mark, so a run that stops before the commit leaves both the
    fact and the mark as they were. Returns the committed fact.
    """
    spark = star.spark
    prev = storage.latest_version(spark, state_root)
    synced = _synced(star)
    version, attempt = storage.next_version(spark, state_root), storage.new_attempt()
    # Taken before any row is excluded: a meeting whose rows have all turned invalid leaves the fact.
    affected = spark.read.parquet(storage.write_version(
        _affected(synced, stored_mark(spark, state_root) or EPOCH), f"{state_root}/_since", "meetings", version, attempt))
    if affected.isEmpty():
        return star.fact_cg_attendance.limit(0) if prev is None else storage.read_current(spark, state_root, "fact_cg_attendance")
    fact = star.fact_cg_attendance.join(affected, "event_key", "left_semi").select(*facts.ATTENDANCE_COLUMNS)
    if prev is not None:
        old = storage.read_version(spark, state_root, "fact_cg_attendance", prev)
        fact = old.join(affected, "event_key", "left_anti").select(*facts.ATTENDANCE_COLUMNS).unionByName(fact)
    path = storage.write_version(fact, state_root, "fact_cg_attendance", version, attempt)
    text = F.date_format(F.to_utc_timestamp(F.max("job_at"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    storage.commit(spark, state_root, version, attempt, mark=synced.agg(text.alias("mark")).first()["mark"])
    return storage.read_path(spark, path)
