"""People reached over any period, from stored daily summaries, and the check-ins to expect next quarter."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from koinonia import config
from koinonia.functions import expressions as X
from koinonia.plans.star import Star

# Distinct people up to two to this power are counted exactly; beyond it a summary errs by about 1.6 percent.
SUMMARY_SIZE = 12
PERIODS = {"people_4w": 4, "people_13w": 13, "people_52w": 52}

FORECAST_AS_OF = dt.date(2025, 12, 31)
QUARTER = 13
YEAR = 52
# How many past quarters choose the model, and how strongly each model follows the season.
TRIED_QUARTERS = 6
SEASONS = (0.0, 0.5, 1.0)


def daily_reach(star: Star) -> DataFrame:
    """One mergeable summary of the people of each congregation and day: present in a cell group or checked in."""
    groups = star.cg_labels.select("cg_key", "congregation_key")
    visits = star.att.where("attended = 1").join(groups, "cg_key").select("congregation_key", "event_date", "member_key")
    people = visits.unionByName(star.celebration.select("congregation_key", "event_date", "member_key"))
    people = people.where(F.col("member_key").isNotNull() & F.col("congregation_key").isNotNull())
    return people.groupBy("congregation_key", F.col("event_date").alias("day")).agg(F.theta_sketch_agg("member_key", SUMMARY_SIZE).alias("people"))


def people_reached(daily: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Different people in the last 4, 13 and 52 weeks, for each congregation and Sunday, from daily summaries alone.

    Days are merged into weeks first, so each week's summary, and not its
    days, is handed to the 52 Sundays that look back on it.
    """
    week = F.next_day(F.date_sub("day", 1), "Sunday")
    weekly = daily.where(F.col("day") <= F.lit(as_of)).groupBy("congregation_key", week.alias("week")).agg(F.theta_union_agg("people", SUMMARY_SIZE).alias("people"))
    ages = weekly.select("*", F.explode(F.sequence(F.lit(0), F.lit(YEAR - 1))).alias("age")).withColumn("week_end", F.date_add("week", F.col("age") * 7))
    within = lambda weeks: F.theta_union_agg(F.when(F.col("age") < weeks, F.col("people")), SUMMARY_SIZE)
    merged = ages.where(F.col("week_end") <= F.lit(as_of)).groupBy("congregation_key", "week_end").agg(*[within(weeks).alias(name) for name, weeks in PERIODS.items()])
    return merged.select(X.congregation_label("congregation_key").alias("congregation_label"), "week_end",
                         *[F.coalesce(F.round(F.theta_sketch_estimate(name)), F.lit(0)).cast("bigint").alias(name) for name in PERIODS])


def expected_weeks(counts: np.ndarray, origin: int, season: float, skipped: int = 0) -> np.ndarray:
    """A quarter's weeks from those before ``origin``: the present level, shaped by last year's season.

    ``skipped`` weeks lie between the known ones and the quarter.
    """
    level = counts[origin - QUARTER:origin].mean()
    before = counts[origin - YEAR - QUARTER:origin - YEAR].mean() if origin >= YEAR + QUARTER else 0
    if not before:
        return np.full(QUARTER, level)
    # A week's season is taken from its neighbours too, as single weeks are noisy.
    near = np.array([counts[max(0, w - 2):min(w + 3, origin)].mean() for w in range(origin + skipped - YEAR, origin + skipped - YEAR + QUARTER)])
    return level * (near / before) ** season


def forecast(counts: np.ndarray, skipped: int = 0) -> np.ndarray:
    """Expected values of the next quarter, by the model that did best on past quarters."""
    origins = [o for o in range(len(counts) - QUARTER, YEAR + QUARTER - 1, -QUARTER)][:TRIED_QUARTERS]
    missed = {season: sum(np.abs(expected_weeks(counts, o, season) - counts[o:o + QUARTER]).sum() for o in origins) for season in SEASONS}
    return expected_weeks(counts, len(counts), min(SEASONS, key=missed.get), skipped)


def service_growth_forecast(star: Star, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Expected check-ins of each congregation in the first 13 whole weeks after ``as_of``, beside those of a year before.

    Check-ins are counted per congregation and week first; a task gets the few
    hundred weekly counts of one congregation.
    """
    first = as_of + dt.timedelta(days=7 - as_of.weekday())
    # Days between the last whole week and the quarter are counted with neither.
    end = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    rows = star.celebration.where(F.col("congregation_key").isNotNull() & (F.col("event_date") <= F.lit(as_of)))
    monday = F.date_trunc("week", "event_date").cast("date")
    recent = F.count_if(F.col("event_date") > F.lit(as_of - dt.timedelta(days=7 * YEAR)))
    weekly = rows.groupBy("congregation_key", monday.alias("week")).agg(F.count(F.lit(1)).alias("n"), recent.alias("recent"))

    def predict(own: pd.DataFrame) -> pd.DataFrame:
        known = own.set_index(pd.to_datetime(own["week"]))["n"]
        last = pd.Timestamp(end) - pd.Timedelta(days=6)
        whole = known.reindex(pd.date_range(min(known.index.min(), last - pd.Timedelta(weeks=QUARTER)), last, freq="7D"), fill_value=0)
        weeks = pd.date_range(first, periods=QUARTER, freq="7D")
        return pd.DataFrame({"congregation_key": own["congregation_key"].iloc[0], "week_start": weeks.date,
                             "year_ago": known.reindex(weeks - pd.Timedelta(weeks=YEAR), fill_value=0).to_numpy(),
                             "expected_checkins": forecast(whole.to_numpy(float), (first - end).days // 7), "recent": own["recent"].sum()})

    schema = "congregation_key int, week_start date, year_ago bigint, expected_checkins double, recent bigint"
    return weekly.groupBy("congregation_key").applyInPandas(predict, schema).where("recent > 0").select(
        X.congregation_label("congregation_key").alias("congregation_label"), "week_start", "year_ago", "expected_checkins")
