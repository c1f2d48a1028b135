"""Public holiday calendar as a column rule and as a table of dates.

The rule decides from a date alone whether it is a holiday, so flagging
rows needs no join: it is evaluated inside the scan's codegen stage.

Fixed dates: January 1, June 19 (from 2021 on), July 4, November 11 and
December 25. A fixed date on a Saturday also marks the Friday before, and
on a Sunday the Monday after. Floating dates: third Monday of January,
third Monday of February, last Monday of May, first Monday of September,
second Monday of October and fourth Thursday of November.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (month, day) of the fixed-date holidays; June 19 counts from FIRST_JUNE_19_YEAR.
FIXED_DATES = [(1, 1), (6, 19), (7, 4), (11, 11), (12, 25)]
FIRST_JUNE_19_YEAR = 2021
# (month, weekday with Monday 0, first day of month, last day of month) of the floating holidays.
FLOATING_RULES = [
    (1, 0, 15, 21),   # third Monday of January
    (2, 0, 15, 21),   # third Monday of February
    (5, 0, 25, 31),   # last Monday of May
    (9, 0, 1, 7),     # first Monday of September
    (10, 0, 8, 14),   # second Monday of October
    (11, 3, 22, 28),  # fourth Thursday of November
]


def _is_fixed(d: Column) -> Column:
    month, day, year = F.month(d), F.dayofmonth(d), F.year(d)
    cond = F.lit(False)
    for m, dd in FIXED_DATES:
        term = (month == m) & (day == dd)
        if (m, dd) == (6, 19):
            term = term & (year >= FIRST_JUNE_19_YEAR)
        cond = cond | term
    return cond


def is_holiday(date_col: Column | str) -> Column:
    """True when the date (or the date of a timestamp) is a holiday or an observed day."""
    d = F.to_date(F.col(date_col) if isinstance(date_col, str) else date_col)
    month, day, wd = F.month(d), F.dayofmonth(d), F.weekday(d)
    floating = F.lit(False)
    for m, weekday, lo, hi in FLOATING_RULES:
        floating = floating | ((month == m) & (wd == weekday) & day.between(lo, hi))
    observed = ((wd == 4) & _is_fixed(F.date_add(d, 1))) | ((wd == 0) & _is_fixed(F.date_sub(d, 1)))
    return F.when(d.isNull(), F.lit(None)).otherwise(_is_fixed(d) | floating | observed)


def holiday_flag(date_col: Column | str) -> Column:
    """``is_holiday`` as 0/1 INT; a null date gives 0."""
    return F.coalesce(is_holiday(date_col), F.lit(False)).cast("int")


def holiday_dates(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Every holiday date inside the listed years, one row per date.

    ``years`` holds one row per year (duplicates are fine). Each year
    expands to its 365 or 366 days on the executors, and the rule keeps the
    holidays, so a Saturday January 1 contributes December 31 of the year
    before only when that year is itself listed.
    """
    y = F.col(year_col).cast("int")
    days = (years.select(y.alias("y")).where(F.col("y").isNotNull()).distinct()
            .select(F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)),
                                         F.make_date("y", F.lit(12), F.lit(31)),
                                         F.expr("INTERVAL 1 DAY"))).alias("holiday_date")))
    return days.where(is_holiday("holiday_date"))
