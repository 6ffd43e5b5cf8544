"""A meeting holding a third of all attendance rows is split across tasks and counted exactly."""

import contextlib

from koinonia.plans.reports import cell_groups
from koinonia.plans.star import Star

from helpers import attendance, group, landing, meeting

TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_meeting_is_split_and_exact(spark, capsys):
    meetings = [meeting(i, 1 + i % 2, "2024-01-0%dT20:00:00+08:00" % (1 + i % 9)) for i in range(40)]
    hot = [attendance(0, u, "1" if u % 3 else "0") for u in range(3000)]
    rest = [attendance(1 + i % 39, i) for i in range(6000)]
    lan = landing(spark, small_groups=[group(1), group(2)], meetings=meetings, meeting_attendance=hot + rest)
    with settings(spark, TINY_PARTITIONS):
        fact = Star(lan).fact_cg_attendance
        rows = fact.collect()
        fact.explain()
        plan = capsys.readouterr().out
        weekly = {(r.year, r.week_of_year): (r.total_attended, r.total_records)
                  for r in cell_groups.weekly_cg_attendance(Star(lan)).collect()}
    assert len(rows) == 9000
    assert sum(1 for r in rows if r.event_key == 0) == 3000
    assert "skew=true" in plan
    assert sum(a for a, _ in weekly.values()) == 2000 + 6000
    assert sum(n for _, n in weekly.values()) == 9000
