"""Structured Streaming jobs: weekly check-in counts and the attendance fact.

Both read a folder of Parquet files as a stream and publish from
``foreachBatch`` as versions with commit markers
(:mod:`koinonia.sources.storage`). A marker names the checkpoint and the batch
it came from, so a batch that Spark runs again after a stop is published once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import latest_per_key
from koinonia.plans import facts
from koinonia.plans.reports.celebration import checkins_by_kind_from
from koinonia.sources import storage
from koinonia.sources.landing import SCHEMAS


# What the attendance stream keeps of a meeting.
PLACED = StructType().add("event_id", "long").add("cg_key", "long").add("event_date", "date").add("meeting_reject", "string")


def _stream(spark: SparkSession, table: str, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _published(batch: DataFrame, batch_id: int, out_root: str, checkpoint_dir: str) -> bool:
    """Whether this batch was published before; if so its rows are read to the end, as Spark wants."""
    spark = batch.sparkSession
    last = storage.latest_version(spark, out_root)
    notes = {} if last is None else storage.commit_info(spark, out_root, last)
    done = notes.get("checkpoint") == checkpoint_dir and notes.get("batch", -1) >= batch_id
    if done:
        batch.write.format("noop").mode("overwrite").save()
    return done


def start_checkin_weekly(spark: SparkSession, source_dir: str, services: DataFrame, out_root: str,
                         checkpoint_dir: str, zone: str = config.DEFAULT_ZONE, lateness: str = "30 days",
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming weekly check-in count; returns the StreamingQuery.

    Check-ins are joined to the classified services (a stream-static join),
    dated in ``zone`` and counted per (congregation, year, ISO week, kind) in
    a stateful aggregation. The watermark accepts rows up to ``lateness``
    behind the latest check-in seen; the state is one row per congregation
    and week, so keeping every week is cheap. Each micro-batch publishes the
    complete counts as a new version under ``out_root``.
    """
    svc = facts.classified_services(services).where(F.col("congregation_key").isNotNull())
    rows = _stream(spark, "checkins", source_dir, max_files_per_trigger).withWatermark("ca_created_at", lateness)
    dated = rows.join(svc, rows.ca_ce_key == svc.ce_id, "inner").select(
        "congregation_key", "ca_kind", X.local_date("ca_created_at", zone).alias("event_date"))
    counts = checkins_by_kind_from(dated.withColumnRenamed("ca_kind", "kind"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if _published(batch, batch_id, out_root, checkpoint_dir):
            return
        version, attempt = storage.next_version(spark, out_root), storage.new_attempt()
        storage.write_version(batch, out_root, "checkins_weekly", version, attempt)
        storage.commit(spark, out_root, version, attempt, checkpoint=checkpoint_dir, batch=batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_checkin_weekly(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published weekly check-in counts."""
    return storage.read_current(spark, out_root, "checkins_weekly")


def start_attendance_load(spark: SparkSession, source_dir: str, tables: Callable[[], Mapping[str, DataFrame]],
                          state_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start streaming synced attendance into the attendance fact; returns the StreamingQuery.

    ``tables`` is called for every micro-batch and gives the present
    ``meetings`` and ``small_groups``. A batch stores its rows as delivered,
    and beside them the present group and date of every meeting it touches.
    Readers join all rows of a meeting with its newest record, so a meeting
    that was moved has one date, and no batch reads or rewrites earlier rows.
    Meetings that have not been delivered yet, or whose group has not, are
    looked up again with every later batch.
    """
    stream = _stream(spark, "meeting_attendance", source_dir, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        if _published(batch, batch_id, state_root, checkpoint_dir):
            return
        last, now = storage.latest_version(spark, state_root), tables()
        events = batch.select(F.col("att_event_key").alias("event_id"))
        if last is not None:
            events = events.union(storage.read_version(spark, state_root, "waiting", last, events.schema))
        events = events.where("event_id is not null").distinct()
        groups = now["small_groups"].select("grp_id")
        known = now["meetings"].join(groups, F.col("event_group_key") == F.col("grp_id"), "left").where(
            F.col("grp_id").isNotNull() | F.col("event_group_key").isNull()).select("event_id")
        # A meeting that is no cell group's has a record without group, which hides an older one.
        placed = facts.cg_meetings(now["meetings"], now["small_groups"]).select(*PLACED.names)
        version, attempt = storage.next_version(spark, state_root), storage.new_attempt()
        storage.write_versions({
            "attendance": batch,
            "meetings": events.join(known, "event_id", "left_semi").join(placed, "event_id", "left"),
            "waiting": events.join(known, "event_id", "left_anti"),
        }, state_root, version, attempt, parallel=1)
        storage.commit(spark, state_root, version, attempt, checkpoint=checkpoint_dir, batch=batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_attendance_fact(spark: SparkSession, state_root: str, rejected: bool = False) -> DataFrame:
    """The attendance fact from all batches that were published, or the rows set aside with their reason."""
    attempts = {v: storage.commit_info(spark, state_root, v)["attempt"] for v in storage.committed_versions(spark, state_root)}

    def stored(table: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(*[storage.version_path(state_root, table, v, a) for v, a in attempts.items()])

    version = F.regexp_extract(F.col("_metadata.file_path"), r"/v=([0-9]+)-", 1).cast("int")
    newest = latest_per_key(stored("meetings", PLACED).withColumn("version", version), "event_id", ["version"]).where("cg_key is not null")
    checked = facts.attendance_of_meetings(stored("attendance", SCHEMAS["meeting_attendance"]), newest)
    if rejected:
        return checked.where(F.col("reject_reason").isNotNull())
    return checked.where(F.col("reject_reason").isNull()).select(*facts.ATTENDANCE_COLUMNS)
