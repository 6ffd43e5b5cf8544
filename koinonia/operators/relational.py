"""Relational building blocks that Spark does not name directly.

Each is a short composition of DataFrame operations: anti and semi joins,
null-safe comparisons, unions by name, small one-row aggregates attached by a
cross join. None collects data to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_nulls_last(df: DataFrame, *cols: str | Column, descending: Sequence[str] = ()) -> DataFrame:
    """Order by the columns ascending with NULLs last; names in ``descending``
    sort descending with NULLs first (the SQL defaults)."""
    keys = []
    for c in cols:
        if isinstance(c, Column):
            keys.append(c)
        elif c in descending:
            keys.append(F.col(c).desc_nulls_first())
        else:
            keys.append(F.col(c).asc_nulls_last())
    return df.orderBy(*keys)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction),
    so the cross join is a broadcast of a single row, never a product of two
    data-sized inputs.
    """
    return df.crossJoin(F.broadcast(one_row))


def with_group_total(df: DataFrame, totals: DataFrame, key: str, total: str) -> DataFrame:
    """Attach a per-key total from a pre-aggregated frame; keys without one get 0.

    The totals are aggregated before the join, so the join carries one row
    per key instead of the population.
    """
    t = totals.select(F.col(key).alias("_tk"), F.col(total).alias("_tv"))
    j = df.join(t, df[key].eqNullSafe(t["_tk"]), "left")
    return j.select(*[df[c] for c in df.columns], F.coalesce(F.col("_tv"), F.lit(0)).alias(total))


def previous_period(counts: DataFrame, year: str, period: str, value: str, previous: str) -> DataFrame:
    """Each (year, period) row with the value of its predecessor.

    The predecessor of period p > 1 is p - 1 of the same year; of period 1 it
    is the highest period observed in the previous year. In the order of
    periods both are the row before, if it is the right one; a missing
    predecessor gives NULL (it never skips to an earlier period). ``counts``
    holds one row for each period of the calendar, so one window over all of
    it stays small, and its source is read once.
    """
    order = Window.orderBy(year, period)
    last_year, last_period = F.lag(year).over(order), F.lag(period).over(order)
    follows = ((last_year == F.col(year)) & (last_period == F.col(period) - 1)) | ((last_year == F.col(year) - 1) & (F.col(period) == 1))
    return counts.withColumn(previous, F.when(follows, F.lag(value).over(order)))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (ties: later columns decide).

    Uses a max over a struct, which aggregates partially before the shuffle,
    instead of a ranked window that sorts every row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest])


def count_orphans(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, nullable: bool) -> DataFrame:
    """One-row count of fact rows whose key has no dimension row.

    With ``nullable`` true, NULL keys are not orphans; otherwise a NULL key is
    one.
    """
    f = fact.select(F.col(key).alias("_k"))
    if nullable:
        f = f.where(F.col("_k").isNotNull())
    d = dim.select(F.col(dim_key).alias("_d")).distinct()
    return f.join(d, f._k == d._d, "left_anti").agg(F.count(F.lit(1)).alias("orphan_count"))


def merge_sources(primary: DataFrame, secondary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary rows unchanged plus secondary rows whose key is not in the primary.

    Keys compare NULL-safely. Repeated primary rows stay repeated. Adds a
    ``source`` column, ``primary`` or ``secondary``.
    """
    cond = None
    for k in keys:
        c = secondary[k].eqNullSafe(primary[k])
        cond = c if cond is None else cond & c
    extra = secondary.join(primary.select(*keys), cond, "left_anti")
    return primary.withColumn("source", F.lit("primary")).unionByName(
        extra.withColumn("source", F.lit("secondary"))
    )


def append_new(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidates whose key is not in ``existing``; existing rows are never updated."""
    return candidates.join(existing.select(key), key, "left_anti")


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two versions of a report.

    One row per key value present in either version whose other columns
    differ (NULL equals NULL) or that is missing from one side: ``key_text``
    (key values joined with '|', NULL as empty), ``side`` ('both',
    'old_only', 'new_only') and ``diff_columns`` (differing non-key columns in
    column order, empty for one-sided rows). A full outer join on the keys,
    null-safe, does it in one shuffle.
    """
    keys = list(keys)
    values = [c for c in old.columns if c not in keys]
    o = old.select(*[F.col(k).alias(f"k_{i}") for i, k in enumerate(keys)],
                   *[F.col(c).alias(f"o_{i}") for i, c in enumerate(values)],
                   F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(k).alias(f"n_{i}") for i, k in enumerate(keys)],
                   *[F.col(c).alias(f"v_{i}") for i, c in enumerate(values)],
                   F.lit(True).alias("_in_new"))
    cond = None
    for i in range(len(keys)):
        c = o[f"k_{i}"].eqNullSafe(n[f"n_{i}"])
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    key_cols = [F.coalesce(F.col(f"k_{i}"), F.col(f"n_{i}")) for i in range(len(keys))]
    key_text = F.concat_ws("|", *[F.coalesce(k.cast("string"), F.lit("")) for k in key_cols])
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o_{i}").eqNullSafe(F.col(f"v_{i}")), F.lit(c)) for i, c in enumerate(values)])
        if values else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    side = F.when(in_old & in_new, F.lit("both")).when(in_old, F.lit("old_only")).otherwise(F.lit("new_only"))
    out = j.select(
        key_text.alias("key_text"),
        side.alias("side"),
        F.when(in_old & in_new, diffs).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
    )
    return out.where((F.col("side") != "both") | (F.size("diff_columns") > 0))
