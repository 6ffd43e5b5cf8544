"""Reports that follow people over time: from guest to member, between groups, and out of sight."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from koinonia import config, session
from koinonia.functions import expressions as X
from koinonia.operators.relational import merge_sources
from koinonia.plans import facts
from koinonia.plans.dimensions import cell_groups, dim_cell_group
from koinonia.plans.star import Star


def visitor_to_member_funnel(star: Star) -> DataFrame:
    """Per guest, the first guest check-in, cell-group attendance and decision form, and the days between."""
    guests = star.raw("checkins").where((F.col("ca_kind") == "Guest") & F.col("ca_user_key").isNotNull()).groupBy(
        F.col("ca_user_key").alias("member_key")).agg(F.min(X.local_date("ca_created_at", star.zone)).alias("first_guest_date"))
    visits = star.att.where("attended = 1").groupBy("member_key").agg(F.min("event_date").alias("first_cg_date"))
    forms = star.raw("decision_forms").groupBy(F.col("nd_user_key").alias("member_key")).agg(F.min("nd_submitted_at").alias("first_decision_date"))
    steps = guests.join(visits, "member_key", "left").join(forms, "member_key", "left").select(
        "member_key", "first_guest_date", "first_cg_date", "first_decision_date",
        F.date_diff("first_cg_date", "first_guest_date").alias("days_to_cg"),
        F.date_diff("first_decision_date", "first_cg_date").alias("days_to_decision"))
    middle = steps.agg(*[F.median(F.when(F.col(c) >= 0, F.col(c))).alias(f"median_{c}") for c in ("days_to_cg", "days_to_decision")])
    return steps.crossJoin(F.broadcast(middle))


def absence_followup(star: Star, min_missed: int = 3) -> DataFrame:
    """Active people who missed their last ``min_missed`` or more cell-group meetings, with the leader to contact.

    A person has one status for each meeting, that of the latest sync; where
    two syncs tie, being present wins.
    """
    held = facts.cg_meetings(star.raw("meetings"), star.raw("small_groups")).where(
        F.col("meeting_reject").isNull() & (F.col("event_date") <= F.lit(star.as_of)) & ~F.col("event_canceled").eqNullSafe("1"))
    rows = star.raw("meeting_attendance").where(F.col("att_user_key").isNotNull() & F.col("att_status").isin("0", "1"))
    latest = rows.groupBy(F.col("att_user_key").alias("member_key"), F.col("att_event_key").alias("event_id")).agg(
        F.max(F.struct(X.instant_of_text("att_job_date").alias("synced"), "att_status")).alias("last"))
    when = F.struct("event_date", "event_id")
    seen = latest.join(held.select("event_id", "event_date", "cg_key"), "event_id").select(
        "member_key", "cg_key", when.alias("meeting"), (F.col("last.att_status") == "1").alias("present"))
    came = seen.where("present").groupBy("member_key").agg(F.max("meeting").alias("came"))
    absent = seen.join(came, "member_key", "left").where(F.col("came").isNull() | (F.col("meeting") > F.col("came")))
    missed = absent.groupBy("member_key").agg(
        F.count(F.lit(1)).alias("missed"), F.first("came.event_date").alias("last_present_date"),
        F.max(F.struct("meeting", "cg_key")).alias("latest")).where(F.col("missed") >= min_missed)
    active = star.raw("persons").where(F.col("user_status") == config.ACTIVE_STATUS).select(F.col("user_id").alias("member_key"))
    leaders = star.raw("small_groups").select(F.col("grp_id").alias("cg_key"), F.col("grp_leader_user_key").alias("leader_member_key"))
    return missed.join(active, "member_key", "left_semi").select("member_key", "missed", "last_present_date", F.col("latest.cg_key").alias("cg_key")).join(
        leaders, "cg_key", "left").select("member_key", "missed", "last_present_date", "cg_key", "leader_member_key")


def congregation_history(star: Star) -> DataFrame:
    """Each person's congregation as dated periods without gaps; the open one is the present congregation."""
    groups = dim_cell_group(star.raw("small_groups")).select("cg_key", "congregation_key")
    joins = star.raw("group_members").where(F.col("member_user_key").isNotNull()).join(groups, F.col("member_grp_key") == F.col("cg_key"))
    daily = joins.groupBy(F.col("member_user_key").alias("member_key"), X.local_date("member_joined_date", "UTC").alias("valid_from")).agg(
        F.max(F.struct("member_joined_date", "member_id", "congregation_key")).alias("last"))
    order = Window.partitionBy("member_key").orderBy("valid_from")
    key = F.col("last.congregation_key")
    changed = F.lag("valid_from").over(order).isNull() | ~key.eqNullSafe(F.lag(key).over(order))
    periods = daily.select("member_key", key.alias("congregation_key"), "valid_from", changed.alias("changed")).where("changed")
    return periods.select("member_key", "congregation_key", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"))


def activity_by_past_congregation(star: Star) -> DataFrame:
    """Monthly acts of five kinds under the congregation that each person belonged to on the day.

    Acts are counted per person and day before they meet the person's
    periods, so a very active person brings few rows to the join.
    """
    acts = {"cg_visits": star.att.where("attended = 1"), "checkins": star.celebration, "shifts": star.serving,
            "decisions": star.decisions, "enrolments": star.discipleship}
    stacked = functools.reduce(DataFrame.unionByName, [
        rows.where(F.col("member_key").isNotNull()).select("member_key", "event_date", F.lit(kind).alias("kind")) for kind, rows in acts.items()])
    daily = stacked.groupBy("member_key", "event_date").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in acts])
    periods = congregation_history(star).withColumnRenamed("member_key", "person_key")
    held = (F.col("member_key") == F.col("person_key")) & (F.col("event_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("event_date") <= F.col("valid_to")))
    return daily.join(periods, held, "left").groupBy(
        X.congregation_label("congregation_key").alias("congregation_label"), F.year("event_date").alias("year"), F.month("event_date").alias("month")).agg(
        *[F.sum(kind).alias(kind) for kind in acts])


def group_multiplication(star: Star, min_moved: int = 3) -> DataFrame:
    """Pairs of an old and a new cell group where ``min_moved`` or more people moved over in the new one's first year."""
    groups = cell_groups(star.raw("small_groups")).select("grp_id", "grp_name")
    joins = star.raw("roster_joins").where(F.col("rj_user_key").isNotNull() & F.col("rj_joined_on").isNotNull()).join(
        groups, F.col("rj_grp_key") == F.col("grp_id"), "left_semi")
    # The group that a person was in before a day is the one joined last on their previous day of joining.
    days = joins.groupBy("rj_user_key", "rj_joined_on").agg(F.max_by("rj_grp_key", "rj_id").alias("joined"))
    before = days.select("rj_user_key", "rj_joined_on", F.lag("joined").over(Window.partitionBy("rj_user_key").orderBy("rj_joined_on")).alias("parent_cg_key"))
    first = joins.groupBy("rj_user_key", F.col("rj_grp_key").alias("new_cg_key")).agg(F.min("rj_joined_on").alias("rj_joined_on"))
    opened = star.raw("group_openings").select(F.col("go_grp_key").alias("new_cg_key"), F.col("go_created_on").alias("created_on")).distinct()
    moves = first.join(opened, "new_cg_key").where(F.col("rj_joined_on").between(F.col("created_on"), F.add_months("created_on", 12)))
    pairs = moves.join(before, ["rj_user_key", "rj_joined_on"]).where("parent_cg_key is not null").groupBy("parent_cg_key", "new_cg_key", "created_on").agg(
        F.count(F.lit(1)).alias("moved")).where(F.col("moved") >= min_moved)
    named = lambda key, name: groups.select(F.col("grp_id").alias(key), F.col("grp_name").alias(name))
    return pairs.join(named("parent_cg_key", "parent_name"), "parent_cg_key").join(named("new_cg_key", "new_name"), "new_cg_key").select(
        "parent_cg_key", "parent_name", "new_cg_key", "new_name", "created_on", "moved")


def two_feed_attendance(primary: DataFrame, secondary: DataFrame, meetings: DataFrame, small_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The attendance fact of two overlapping feeds with each row's source, and the rows set aside with their reason.

    The second feed adds only people at meetings that the first has no row for.
    """
    merged = merge_sources(primary, secondary, ["att_event_key", "att_user_key"])
    loaded = [facts.fact_cg_attendance_checked(merged.where(F.col("source") == s), meetings, small_groups).withColumn("source", F.lit(s))
              for s in ("primary", "secondary")]
    rows = loaded[0].unionByName(loaded[1])
    return rows.where("reject_reason is null").select(*facts.ATTENDANCE_COLUMNS, "source"), rows.where("reject_reason is not null")


def plain_name(first: Column, last: Column) -> Column:
    """A full name without case, outer spaces and repeated inner spaces."""
    return F.lower(F.trim(F.regexp_replace(F.concat(first, F.lit(" "), last), " +", " ")))


def link_people(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Link people of a second list to the primary one by name and birth date.

    Both lists have ``id``, ``first_name``, ``last_name`` and ``birth_text``. A missing
    birth date fits any; people with an equal date go before those. Each name
    and date of the primary list is counted first, so a common name costs one
    row for each of its dates.
    """
    def named(people: DataFrame) -> DataFrame:
        return people.select("id", plain_name(F.col("first_name"), F.col("last_name")).alias("name"), X.iso_date(F.col("birth_text")).alias("born"))

    known = named(primary).groupBy("name", F.col("born").alias("known_born")).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("known"))
    pairs = named(secondary).join(known, "name", "left")
    equal, open_ = F.col("born") == F.col("known_born"), F.col("born").isNull() | F.col("known_born").isNull()
    total = lambda fits: F.coalesce(F.sum(F.when(fits, F.col("n"))), F.lit(0))
    found = pairs.groupBy("id").agg(
        total(equal).alias("equal"), total(open_).alias("open"),
        F.min(F.when(equal, F.col("known"))).alias("equal_key"), F.min(F.when(open_, F.col("known"))).alias("open_key"))
    candidates, key = F.when(F.col("equal") > 0, F.col("equal")).otherwise(F.col("open")), F.coalesce("equal_key", "open_key")
    return found.select(
        F.col("id").alias("second_id"), candidates.alias("candidates"),
        F.when(candidates == 0, "new").when(candidates == 1, "matched").otherwise("ambiguous").alias("link"),
        F.when(candidates == 1, key).alias("member_key"))


LAPSE_FEATURES = ["visits", "visits_6m", "visits_2m", "days_away"]


def _attendance_until(day: Column) -> Column:
    """What is known on a day about a person, from all visits of that person, and the visits of the six months after it."""
    date = F.col("event_date")
    until, since = date <= day, lambda months: F.count_if((date <= day) & (date >= F.add_months(day, -months)))
    return F.struct(
        F.log1p(F.count_if(until)).alias("visits"), since(6).alias("visits_6m"), since(2).alias("visits_2m"),
        F.date_diff(day, F.max(F.when(until, date))).alias("days_away"),
        F.count_if((date > day) & (date <= F.add_months(day, 6))).alias("visits_after"))


def lapse_risk(star: Star) -> DataFrame:
    """Chance that a person who now attends cell groups has no visit in the next six months.

    Learned from the same figures half a year and a year earlier, and from
    who stopped coming afterwards. Attendance is read once; the figures of
    every person are stored, as learning goes over them many times.
    """
    visits = star.att.where("attended = 1").select("member_key", "event_date")
    days = {f"m{months}": F.add_months(F.lit(star.as_of), -months) for months in (0, 6, 12)}
    path = session.new_run_dir(star.spark, "lapse-risk") + "/people"
    visits.groupBy("member_key").agg(*[_attendance_until(day).alias(name) for name, day in days.items()]).write.parquet(path)
    people = star.spark.read.parquet(path)
    present = people.select("member_key", "m0.*").where("visits_6m > 0").drop("visits_after")
    known = people.select("member_key", F.inline(F.array("m6", "m12"))).where("visits_6m > 0").withColumn(
        "label", F.when(F.col("visits_after") == 0, 1.0).otherwise(0.0))
    seen = known.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("lapsed")).first()
    if seen["lapsed"] in (0.0, float(seen["n"])):
        return present.select("member_key", "visits_6m", F.lit((seen["lapsed"] + 1) / (seen["n"] + 2)).alias("lapse_risk"))
    features = VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(features.transform(known))
    return model.transform(features.transform(present)).select("member_key", "visits_6m", vector_to_array("probability")[1].alias("lapse_risk"))


LAPSE_AS_OF = dt.date(2026, 1, 15)
