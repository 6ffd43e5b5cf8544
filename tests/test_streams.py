"""Streams resume from their checkpoint without losing or double-counting rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from koinonia.plans.reports.celebration import checkins_by_kind
from koinonia.plans.star import Star
from koinonia.sources.landing import Landing
from koinonia.sources import storage
from koinonia.streaming import feeds

from helpers import UTC, attendance, checkin, group, meeting, person, service
from helpers import landing as small_landing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _deliver(df, folder, order, files):
    """Write rows as new files into the stream's source folder."""
    df.repartitionByRange(files, order).write.mode("append").parquet(folder)


def test_checkin_stream_resumes_after_stop(spark, sf001):
    landing = Landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/checkpoint"
    checkins = landing["checkins"]
    # late rows: the second delivery holds the oldest check-ins
    cut = F.col("ca_created_at") >= F.lit("2023-06-01").cast("timestamp")
    _deliver(checkins.where(cut), source, F.col("ca_created_at"), 3)
    feeds.start_checkin_weekly(spark, source, landing["services"], out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = feeds.read_checkin_weekly(spark, out).count()
    _deliver(checkins.where(~cut), source, F.col("ca_created_at"), 3)
    feeds.start_checkin_weekly(spark, source, landing["services"], out, ckpt, max_files_per_trigger=1).awaitTermination()
    final = feeds.read_checkin_weekly(spark, out)
    assert first < final.count()
    assert _rows(final) == _rows(checkins_by_kind(Star(landing)))


def test_attendance_stream_resumes_after_stop(spark, sf001):
    landing = Landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-")
    source, state, ckpt = f"{work}/source", f"{work}/state", f"{work}/checkpoint"
    att = landing["meeting_attendance"]
    order = F.coalesce(F.col("att_job_date"), F.lit("9999"))
    cut = F.coalesce(F.col("att_job_date") < F.lit("2024-07-01"), F.lit(False))
    _deliver(att.where(cut), source, order, 3)
    feeds.start_attendance_load(spark, source, lambda: landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
    _deliver(att.where(~cut), source, order, 3)
    feeds.start_attendance_load(spark, source, lambda: landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
    star = Star(landing)
    assert _rows(feeds.read_attendance_fact(spark, state)) == _rows(star.fact_cg_attendance)
    quarantined = feeds.read_attendance_fact(spark, state, rejected=True)
    assert quarantined.count() == star.att_checked.where(F.col("reject_reason").isNotNull()).count()


def test_attendance_waits_for_its_meeting_and_group(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source, state, ckpt = f"{work}/source", f"{work}/state", f"{work}/checkpoint"
    full = small_landing(spark, persons=[person(1), person(2)], small_groups=[group(1), group(2), group(3)],
                         meetings=[meeting(1, 1, "2024-01-01T20:00:00+08:00"), meeting(2, 2, "2024-01-08T20:00:00+08:00"),
                                   meeting(3, 3, "2024-01-09T20:00:00+08:00")],
                         meeting_attendance=[attendance(1, 1), attendance(2, 1), attendance(3, 1), attendance(1, 2), attendance(3, 2)])
    # Meeting 3 is moved to another day between the batches.
    moved = F.when(F.col("event_id") == 3, "2024-02-20T20:00:00+08:00").otherwise(F.col("event_startdatetime"))
    early = full.replace(meetings=full["meetings"].where("event_id > 1").withColumn("event_startdatetime", moved), small_groups=full["small_groups"].where("grp_id != 2"))
    for tables, user in ((early, 1), (full, 2)):
        full["meeting_attendance"].where(F.col("att_user_key") == user).write.mode("append").parquet(source)
        feeds.start_attendance_load(spark, source, lambda now=tables: now, state, ckpt).awaitTermination()
    assert _rows(feeds.read_attendance_fact(spark, state)) == _rows(Star(full).fact_cg_attendance)


def test_a_batch_that_was_published_before_a_stop_counts_once(spark, monkeypatch):
    """Spark's own record of the batch is missing after the stop, so it runs the batch again."""
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/checkpoint"
    now = dt.datetime(2024, 1, 1, 3, tzinfo=UTC)
    full = small_landing(spark, services=[service(1, "EN Service")], checkins=[checkin(i, 1, now) for i in range(3)])
    full["checkins"].write.parquet(source)
    commit = storage.commit

    def stopped(*args, **notes):
        commit(*args, **notes)
        raise RuntimeError("stopped right after publishing")

    monkeypatch.setattr(storage, "commit", stopped)
    with pytest.raises(Exception, match="stopped right after"):
        feeds.start_checkin_weekly(spark, source, full["services"], out, ckpt).awaitTermination()
    monkeypatch.setattr(storage, "commit", commit)
    feeds.start_checkin_weekly(spark, source, full["services"], out, ckpt).awaitTermination()
    assert _rows(feeds.read_checkin_weekly(spark, out)) == _rows(checkins_by_kind(Star(full)))
