"""Batches in any order: what a run writes, and what waits."""

import datetime as dt
import tempfile

from koinonia.plans import incremental
from koinonia.plans.star import Star
from koinonia.sources import storage

from helpers import attendance, checkin, group, landing, meeting, person, service, shift, UTC


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_people_and_untouched_months(spark):
    day = dt.datetime(2024, 3, 3, tzinfo=UTC)
    first = dict(
        persons=[person(1), person(2)], small_groups=[group(1)], services=[service(5, "EN Service")],
        meetings=[meeting(1, 1, "2024-01-08T20:00:00+08:00"), meeting(2, 1, "2024-02-05T20:00:00+08:00")],
        meeting_attendance=[attendance(1, 1), attendance(1, 2), attendance(2, 1), attendance(2, 3)],
        checkins=[checkin(1, 5, day, 1), checkin(2, 5, day, 3), checkin(3, 5, day)], shifts=[shift(1, 3, dt.date(2024, 3, 3))])
    second = dict(persons=[person(3)], small_groups=[group(1)], services=[service(5, "EN Service")])
    third = dict(meeting_attendance=[attendance(1, 2, status="0")], services=[service(5, "CN Service")])
    root = tempfile.mkdtemp(prefix="incremental-")

    def run(batch):
        return {r.table_name: tuple(r)[1:] for r in incremental.refresh_incremental(landing(spark, **batch), root).collect()}

    def folders(table):
        """The version that wrote each month's folders."""
        kept = storage.commit_info(spark, root, storage.latest_version(spark, root))["months"][table]["folders"]
        return {month: [path.split("v=")[1].split("-")[0] for path in own] for month, own in kept.items()}

    found = run(first)
    assert found["fact_cg_attendance"] == (3, 0, 3) and found["fact_serving"] == (0, 0, 0)
    assert found["fact_celebration_attendance"] == (2, 0, 2)
    assert folders("fact_cg_attendance") == {"202401": ["1"], "202402": ["1"]}

    # The missing person comes; group and service come again unchanged and touch nothing.
    found = run(second)
    assert found["fact_cg_attendance"] == (1, 0, 4) and found["fact_serving"] == (1, 0, 1)
    assert found["fact_celebration_attendance"] == (1, 0, 3)
    assert folders("fact_cg_attendance") == {"202401": ["1"], "202402": ["1", "2"]}
    assert folders("fact_cg_submission") == {"202401": ["1"], "202402": ["1"]}

    # One meeting is resent: only its month is written. A service with a new name takes its check-ins along.
    found = run(third)
    assert found["fact_cg_attendance"] == (1, 2, 5)
    assert found["fact_celebration_attendance"] == (0, 0, 3)
    assert folders("fact_cg_attendance") == {"202401": ["3"], "202402": ["1", "2"]}

    union = {table: [*first.get(table, []), *second.get(table, []), *third.get(table, [])] for table in {*first, *second}}
    union.update(small_groups=[group(1)], services=[service(5, "CN Service")])
    full = Star(landing(spark, **union))
    for table in ("dim_member", "fact_cg_attendance", "fact_cg_submission", "fact_celebration_attendance", "fact_serving"):
        assert rows(storage.read_current(spark, root, table).select(*full[table].columns)) == rows(full[table]), table


def test_repeated_ids_are_stored_once(spark):
    day = dt.datetime(2024, 3, 3, tzinfo=UTC)
    root = tempfile.mkdtemp(prefix="incremental-")
    people, services = [person(1)], [service(5, "EN Service")]
    first = [checkin(1, 5, day, 1), checkin(2, 6, day, 1)]
    incremental.refresh_incremental(landing(spark, persons=people, services=services, checkins=first), root)
    # Check-in 1 comes again with another service, and the service of check-in 2 comes late.
    again = [checkin(1, 6, day, 1), checkin(3, 5, day, 1), checkin(3, 5, day, 1)]
    found = incremental.refresh_incremental(landing(spark, services=[service(6, "CN Service")], checkins=again), root).collect()
    assert ("fact_celebration_attendance", 3, 0, 4) in map(tuple, found)

    attempt = storage.commit_info(spark, root, 2)["attempt"]
    stored = spark.read.parquet(storage.version_path(f"{root}/landing", "checkins", 2, attempt))
    assert [r.ca_id for r in stored.collect()] == [3, 3]
    full = Star(landing(spark, persons=people, services=[*services, service(6, "CN Service")], checkins=first + again[1:]))
    table = "fact_celebration_attendance"
    assert rows(storage.read_current(spark, root, table).select(*full[table].columns)) == rows(full[table])
