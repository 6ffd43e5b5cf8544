"""Dimension loads: calendar, congregation, member and cell group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X


def dim_date(spark: SparkSession, start: dt.date = config.CALENDAR_START,
             end: dt.date = config.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The calendar is generated on the executors from a single sequence and is a
    few thousand rows, so joins against it are always broadcast.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        X.date_key(d).alias("date_key"),
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        X.month_name(d).alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        X.day_name(d).alias("day_name"),
        X.day_of_week(d).alias("day_of_week"),
        F.when(X.day_of_week(d).isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("weekend_flag"),
    )


def dim_congregation(spark: SparkSession) -> DataFrame:
    """The eight congregations: key, code and label."""
    return spark.createDataFrame(
        config.CONGREGATIONS, "congregation_key int, congregation_code string, congregation_label string"
    )


def cell_groups(small_groups: DataFrame) -> DataFrame:
    """Groups of the cell-group type."""
    return small_groups.where(F.col("grp_type_key") == config.CELL_GROUP_TYPE)


def person_congregation(group_members: DataFrame, small_groups: DataFrame) -> DataFrame:
    """Each person's congregation from their most recently joined cell group.

    Latest ``member_joined_date`` wins, ties to the highest ``member_id``; the
    key comes from that group's congregation tag and may be NULL. Computed as
    a max over a struct, so Spark aggregates partially on the map side and a
    person with many roster rows never needs a sorted window.
    """
    cg = cell_groups(small_groups).select(
        F.col("grp_id"), X.tag_congregation("grp_tag_congregation").alias("congregation_key")
    )
    roster = group_members.where(F.col("member_user_key").isNotNull()).select(
        "member_user_key", "member_grp_key", "member_joined_date", "member_id"
    )
    latest = (
        roster.join(cg, roster.member_grp_key == cg.grp_id, "inner")
        .groupBy("member_user_key")
        .agg(F.max(F.struct("member_joined_date", "member_id", "congregation_key")).alias("latest"))
    )
    return latest.select(
        F.col("member_user_key").alias("person_key"),
        F.col("latest.congregation_key").alias("congregation_key"),
    )


def dim_member(persons: DataFrame, group_members: DataFrame, small_groups: DataFrame,
               as_of: dt.date = config.DEFAULT_AS_OF, age_bands=config.AGE_BANDS,
               not_baptized=config.NOT_BAPTIZED_TEXTS) -> DataFrame:
    """One row per person with name, age band, baptized flag and congregation.

    ``age_bands`` may be :data:`config.AGE_BANDS_AS_WRITTEN` to reproduce old
    dashboards; ``not_baptized`` lists the texts that mean not baptized.
    """
    cong = person_congregation(group_members, small_groups)
    p = persons.select(
        "user_id", "user_first_name", "user_last_name", "user_gender", "user_birthdate",
        "user_membership", "user_role", "user_baptized", "user_status", "user_created_at",
    )
    joined = p.join(cong, p.user_id == cong.person_key, "left")
    age = X.age_years(X.iso_date("user_birthdate"), as_of)
    return joined.select(
        F.col("user_id").alias("member_key"),
        F.concat(F.coalesce(F.col("user_first_name"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("user_last_name"), F.lit(""))).alias("full_name"),
        F.col("user_first_name").alias("first_name"),
        F.col("user_last_name").alias("last_name"),
        F.col("user_gender").alias("gender"),
        X.age_band(age, age_bands).alias("age_group"),
        F.col("user_membership").alias("membership"),
        F.col("user_role").alias("user_role"),
        X.is_baptized("user_baptized", not_baptized).alias("is_baptized"),
        F.col("congregation_key").cast("int").alias("congregation_key"),
        F.col("user_status").alias("user_status"),
        F.col("user_created_at").alias("created_at"),
    )


def unparseable_birth_dates(persons: DataFrame) -> DataFrame:
    """People whose birth text is set but is not a valid YYYY-MM-DD date.

    Their age band is NULL in the member dimension; this list lets staff
    correct the source.
    """
    b = F.col("user_birthdate")
    return persons.where(b.isNotNull() & X.iso_date(b).isNull()).select(
        F.col("user_id").alias("member_key"),
        F.concat("user_first_name", F.lit(" "), "user_last_name").alias("full_name"),
        b.alias("birth_text"),
    )


def dim_cell_group(small_groups: DataFrame, archived_statuses=config.ARCHIVED_STATUSES) -> DataFrame:
    """One row per cell group with renamed tags, normalised status and congregation.

    Only the exact texts in ``archived_statuses`` archive a group (by default
    the source's own spelling); NULL and any other text are Active.
    """
    s = F.col("grp_status")
    return cell_groups(small_groups).select(
        F.col("grp_id").alias("cg_key"),
        F.col("grp_name").alias("cg_name"),
        F.col("grp_tag_zone").alias("zone"),
        F.col("grp_tag_district").alias("district"),
        F.col("grp_tag_subzone").alias("subzone"),
        F.col("grp_zone_leader").alias("zone_leader"),
        F.col("grp_leader_user_key").alias("leader_member_key"),
        F.col("grp_tag_age_group").alias("age_group"),
        F.col("grp_tag_freq").alias("frequency"),
        F.col("grp_size").cast("int").alias("cg_size"),
        F.when(s.isin(*archived_statuses), F.lit("Archived"))
        .when(s == config.NEW_STATUS, F.lit("New"))
        .otherwise(F.lit("Active")).alias("status"),
        X.tag_congregation("grp_tag_congregation").alias("congregation_key"),
    )
