"""Column expressions used by the loads and reports.

Every helper returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; nothing here runs Python per
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from koinonia import config

# A meeting start written as YYYY-MM-DD, 'T' or a space, hh:mm:ss and an
# optional 'Z' or +hh:mm / -hh:mm offset.
START_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

# A birth date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """Integer YYYYMMDD key of a date; NULL stays NULL."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k) -> Column:
    """Date of an integer YYYYMMDD key."""
    k = col(k)
    return F.make_date(
        F.floor(k / 10000).cast("int"),
        (F.floor(k / 100) % 100).cast("int"),
        (k % 100).cast("int"),
    )


def in_calendar(d) -> Column:
    """True when a date lies inside the calendar dimension's range."""
    return col(d).between(F.lit(config.CALENDAR_START), F.lit(config.CALENDAR_END))


def iso_date(text) -> Column:
    """Parse exact YYYY-MM-DD text to a date; anything else is NULL."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def start_date(text) -> Column:
    """Calendar date of a meeting start text as written, offset ignored.

    NULL when the text is not YYYY-MM-DD[T or space]hh:mm:ss[offset] or the
    date part is not a real date.
    """
    t = col(text)
    return F.when(t.rlike(START_TEXT_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def start_wall_clock(text) -> Column:
    """Wall-clock time of a meeting start text, offset ignored, as timestamp_ntz."""
    t = col(text)
    d = start_date(t)
    return F.when(
        d.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d),
            F.month(d),
            F.dayofmonth(d),
            F.substring(t, 12, 2).cast("int"),
            F.substring(t, 15, 2).cast("int"),
            F.substring(t, 18, 2).cast("int"),
        ),
    )


def instant_of_text(text) -> Column:
    """Instant of an ISO text with an offset (``...+08:00`` or ``...Z``)."""
    t = col(text)
    return F.when(
        t.rlike(START_TEXT_PATTERN),
        F.try_to_timestamp(F.regexp_replace(t, " ", "T"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def local_date(ts, zone: str = config.DEFAULT_ZONE) -> Column:
    """Calendar date of an instant seen in ``zone``, independent of the session zone."""
    # Counted from the epoch, since the session's own clock may show an hour twice.
    seconds = (F.unix_micros(col(ts)) / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def age_years(birth, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``, by the date-key difference."""
    as_of_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return F.floor((F.lit(as_of_key) - date_key(birth)) / 10000).cast("int")


def age_band(age, bands=config.AGE_BANDS) -> Column:
    """Label the completed age with its band; NULL stays NULL."""
    a = col(age)
    expr = None
    for bound, label in bands:
        if bound is None:
            expr = expr.when(a.isNotNull(), F.lit(label))
        elif expr is None:
            expr = F.when(a < bound, F.lit(label))
        else:
            expr = expr.when(a < bound, F.lit(label))
    return expr


def is_baptized(text, not_baptized=config.NOT_BAPTIZED_TEXTS) -> Column:
    """False when the text is NULL or one of ``not_baptized`` (empty or one space); else true."""
    t = col(text)
    return ~(t.isNull() | t.isin(*not_baptized)) if not_baptized else t.isNotNull()


def tag_congregation(tag) -> Column:
    """Congregation key 1-7 from the first code a group tag starts with, case-sensitive."""
    t = col(tag)
    expr = None
    for key, code in enumerate(config.TAG_CODES, start=1):
        cond = t.startswith(code)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.cast("int")


def service_congregation(name) -> Column:
    """Congregation key of a service from the first rule its name matches, ignoring case."""
    n = F.lower(col(name))
    expr = None
    for key, word, code in config.SERVICE_RULES:
        cond = n.contains(word) | n.contains(code.lower())
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.cast("int")


def congregation_label(key) -> Column:
    """Label of a congregation key; unknown or NULL keys give NULL."""
    k = col(key)
    expr = None
    for ck, _, label in config.CONGREGATIONS:
        expr = F.when(k == ck, F.lit(label)) if expr is None else expr.when(k == ck, F.lit(label))
    return expr


def pct(n, d) -> Column:
    """100 * n / d computed exactly, rounded to one decimal half away from zero.

    NULL when d is 0 or NULL. Returned as a double.
    """
    num = col(n).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    den = col(d).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 1).cast("double")


def exact_mean(total, count) -> Column:
    """total / count computed exactly, rounded to one decimal half away from zero."""
    return F.round(
        F.try_divide(col(total).cast("decimal(20,0)"), col(count).cast("decimal(20,0)")), 1
    ).cast("double")


def month_name(d) -> Column:
    """English month name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(col(d), "MMMM"), 9, " ")


def day_name(d) -> Column:
    """English weekday name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def day_of_week(d) -> Column:
    """Weekday number with Sunday 0 and Saturday 6."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def year_week(d, iso_year: bool = False) -> list[Column]:
    """Year and ISO week number of a date.

    By default the calendar year is paired with the ISO week, as the
    dashboards always did, so early-January days of week 52 or 53 land in the
    new year's bucket. With ``iso_year`` the year is the ISO week-numbering
    year instead, so every week is whole.
    """
    d = col(d)
    if iso_year:
        iso_weekday = (F.dayofweek(d) + 5) % 7 + 1
        year = F.year(F.date_add(d, F.lit(4) - iso_weekday))
    else:
        year = F.year(d)
    return [year.cast("int").alias("year"), F.weekofyear(d).cast("int").alias("week_of_year")]


def year_month(d) -> list[Column]:
    d = col(d)
    return [F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")]


def key_between(key, lo, hi) -> Column:
    """``key`` (a YYYYMMDD date key) lies between the dates ``lo`` and ``hi``, inclusive.

    Both bounds fold to integer literals, so on a stored fact the comparison
    reaches the Parquet scan as a pushed filter on the key column.
    """
    k = col(key)
    cond = None
    if lo is not None:
        cond = k >= date_key(lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        upper = k <= date_key(hi if isinstance(hi, Column) else F.lit(hi))
        cond = upper if cond is None else cond & upper
    return cond


def months_back(as_of: dt.date, months: int) -> Column:
    """``as_of`` minus whole months, clamped to the month end."""
    return F.add_months(F.lit(as_of), -months)
