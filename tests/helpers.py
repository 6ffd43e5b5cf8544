"""Small hand-built landing deliveries, and comparison with rows that DuckDB gives."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from koinonia.sources.landing import LANDING_TABLES, SCHEMAS, Landing

UTC = dt.timezone.utc


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def landing(spark: SparkSession, **tables: list[dict]) -> Landing:
    """A delivery with the given rows; every other table is empty."""
    return Landing.from_frames(spark, {t: frame(spark, t, tables.get(t, [])) for t in LANDING_TABLES})


def person(uid: int, **kw) -> dict:
    row = {"user_id": uid, "user_first_name": f"F{uid}", "user_last_name": f"L{uid}", "user_name": f"F{uid} L{uid}",
           "user_child": "false", "user_status": "active", "user_link": f"u/{uid}", "user_created_at": "2020-01-01"}
    row.update(kw)
    return row


def group(gid: int, type_key: int = 137505, **kw) -> dict:
    row = {"grp_id": gid, "grp_name": f"CG {gid}", "grp_type_key": type_key, "grp_link": f"g/{gid}",
           "grp_tag_zone": "Zone 1", "grp_size": 10, "grp_tag_subzone": "S"}
    row.update(kw)
    return row


def member(mid: int, uid: int, gid: int, joined: dt.datetime, **kw) -> dict:
    row = {"member_id": mid, "member_user_key": uid, "member_grp_key": gid, "member_joined_date": joined,
           "member_role": "member", "member_user_link": "u", "member_grp_link": "g"}
    row.update(kw)
    return row


def meeting(eid: int, gid: int, start: str, **kw) -> dict:
    row = {"event_id": eid, "event_group_key": gid, "event_startdatetime": start, "event_enddatetime": start,
           "event_name": f"M{eid}", "event_canceled": "0", "event_reminders_sent": "false",
           "event_att_committed_at": start}
    row.update(kw)
    return row


def attendance(eid: int, uid: int | None, status: str = "1", role: str = "member", **kw) -> dict:
    row = {"att_event_key": eid, "att_user_key": uid, "att_status": status, "att_user_role": role,
           "att_job_date": "2026-01-01T00:00:00+08:00"}
    row.update(kw)
    return row


def service(sid: int, name: str) -> dict:
    return {"ce_id": sid, "ce_name": name, "ce_frequency": "Weekly"}


def checkin(cid: int, sid: int | None, created: dt.datetime, uid: int | None = None, kind: str = "Regular") -> dict:
    return {"ca_id": cid, "ca_ce_key": sid, "ca_created_at": created, "ca_user_key": uid, "ca_kind": kind,
            "ca_first_name": "A", "ca_last_name": "", "ca_number": 1, "ca_eventperiod_key": 1}


def shift(sid: int, uid: int | None, day: dt.date, team: str = "Team A") -> dict:
    return {"sa_id": sid, "sa_plan": 1, "sa_user_key": uid, "sa_team_key": 1, "sa_user_name": "x",
            "sa_team_name": team, "sa_service_type": "Ministry", "sa_position": "P", "sa_service_date": day}


def team_member_rows(people: list[int], team: int = 1) -> list[dict]:
    return [{"stm_id": i, "stm_user_key": p, "stm_team_key": team, "stm_user_name": "x"} for i, p in enumerate(people)]


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows) -> list:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = as_bag(spark_df.collect())
    want = as_bag(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
