"""Membership reports: group sizes, staff, leaders and membership classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.operators.relational import sort_nulls_last
from koinonia.plans.star import STAR_SQL, Star, pct_sql


def active_people(star: Star) -> DataFrame:
    return star.member_labels.where(F.col("user_status") == config.ACTIVE_STATUS)


def cg_size_by_year(star: Star, first_year: int = 2020, last_year: int = 2030) -> DataFrame:
    """Count and summed size of non-archived cell groups per congregation, for each year.

    The figures are today's snapshot repeated for every calendar year; the
    eleven years are a fixed list, so the cross join multiplies a handful of
    aggregated rows, never a data-sized input.
    """
    g = star.cg_labels.where((F.col("status") != "Archived") & F.col("congregation_key").isNotNull())
    per = g.groupBy("congregation_label").agg(
        F.count_distinct("cg_key").alias("cg_count"),
        F.sum(F.col("cg_size").cast("long")).alias("total_cg_members"),
    )
    years = star.spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    out = per.crossJoin(F.broadcast(years)).select("year", "congregation_label", "cg_count", "total_cg_members")
    return sort_nulls_last(out, "year", "congregation_label")


def _demographics(people: DataFrame, keys: list[str], name: str, order: list[str]) -> DataFrame:
    out = people.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return sort_nulls_last(out, *order)


def staff_demographics(star: Star) -> DataFrame:
    """Active staff per role, gender, age band and congregation (NULL label kept)."""
    people = active_people(star).where(F.col("user_role").isin(config.STAFF_ROLES))
    return _demographics(people, ["user_role", "gender", "age_group", "congregation_label"], "staff_count",
                         ["user_role", "congregation_label"])


def cg_leader_demographics(star: Star) -> DataFrame:
    """Active cell-group leaders and assistants per gender, age band and congregation."""
    people = active_people(star).where(F.col("user_role").isin(config.LEADER_ROLES))
    return _demographics(people, ["gender", "age_group", "congregation_label"], "leader_count",
                         ["congregation_label", "age_group"])


def pastor_demographics(star: Star) -> DataFrame:
    """Active people whose role names a pastor, by role, gender, age band and congregation."""
    people = active_people(star).where(F.col("user_role").contains("Pastor"))
    return _demographics(people, ["user_role", "gender", "age_group", "congregation_label"], "pastor_count",
                         ["user_role", "congregation_label"])


def membership_ratio(star: Star) -> DataFrame:
    """Active church members, cell members and visitors per congregation with their shares."""
    church, cell, visitor = config.MEMBERSHIP_CLASSES
    m = F.col("membership")
    people = active_people(star).where(m.isin(config.MEMBERSHIP_CLASSES))
    out = people.groupBy("congregation_label").agg(
        F.count_if(m == church).alias("church_members"),
        F.count_if(m == cell).alias("cell_members"),
        F.count_if(m == visitor).alias("visitors"),
    ).withColumn("total_people", F.col("church_members") + F.col("cell_members") + F.col("visitors"))
    out = out.select(
        "congregation_label", "church_members", "cell_members", "visitors", "total_people",
        X.pct("church_members", "total_people").alias("church_member_pct"),
        X.pct("cell_members", "total_people").alias("cell_member_pct"),
    )
    return sort_nulls_last(out, "congregation_label")


# Reference SQL (DuckDB, over the landing tables) for the reports above.
CG_SIZE_BY_YEAR_SQL = f"""WITH {STAR_SQL}
SELECT y.year::INT AS year, c.congregation_label, c.cg_count, c.total_cg_members
FROM (SELECT congregation_label, count(DISTINCT cg_key) AS cg_count, sum(cg_size)::BIGINT AS total_cg_members
      FROM cgl WHERE status <> 'Archived' AND congregation_key IS NOT NULL GROUP BY 1) c
CROSS JOIN (SELECT range AS year FROM range(2020, 2031)) y"""

STAFF_DEMOGRAPHICS_SQL = f"""WITH {STAR_SQL}
SELECT user_role, gender, age_group, congregation_label, count(*) AS staff_count
FROM ml WHERE user_status = 'active' AND user_role IN ({", ".join(repr(r) for r in config.STAFF_ROLES)})
GROUP BY ALL"""

CG_LEADER_DEMOGRAPHICS_SQL = f"""WITH {STAR_SQL}
SELECT gender, age_group, congregation_label, count(*) AS leader_count
FROM ml WHERE user_status = 'active' AND user_role IN ('Cell Group Leader', 'Assistant Cell Group Leader')
GROUP BY ALL"""

PASTOR_DEMOGRAPHICS_SQL = f"""WITH {STAR_SQL}
SELECT user_role, gender, age_group, congregation_label, count(*) AS pastor_count
FROM ml WHERE user_status = 'active' AND contains(user_role, 'Pastor')
GROUP BY ALL"""

MEMBERSHIP_RATIO_SQL = f"""WITH {STAR_SQL}
SELECT congregation_label, church_members, cell_members, visitors, total_people,
       {pct_sql('church_members', 'total_people')} AS church_member_pct,
       {pct_sql('cell_members', 'total_people')} AS cell_member_pct
FROM (SELECT congregation_label,
             count(*) FILTER (WHERE membership = 'Church Member') AS church_members,
             count(*) FILTER (WHERE membership = 'Cell Member') AS cell_members,
             count(*) FILTER (WHERE membership = 'Visitor') AS visitors,
             count(*) AS total_people
      FROM ml WHERE user_status = 'active' AND membership IN ('Church Member', 'Cell Member', 'Visitor')
      GROUP BY 1)"""
