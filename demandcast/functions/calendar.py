"""Calendar features of an hour, under the training and the live profile.

The two profiles differ on purpose: models trained on the feature table
use the training profile, and the live feature arrays use the live one.
Score a model with the profile it was trained on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.functions.holidays import holiday_flag

# Training profile: rush hours and day periods as (name, first hour, last hour).
TRAINING_RUSH_HOURS = [(7, 9), (16, 18)]
TRAINING_PERIODS = [("night", 0, 6), ("morning", 7, 12), ("afternoon", 13, 18), ("evening", 19, 23)]
# Live profile.
LIVE_RUSH_HOURS = [(7, 10), (16, 19)]
LIVE_MORNING_RUSH = (7, 9)
LIVE_EVENING_RUSH = (16, 19)
LIVE_PERIODS = [("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23)]


def floor_hour(t) -> Column:
    """The hour of a wall-clock time, without a zone like the time itself."""
    return F.date_trunc("hour", t).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_c(ts))


def in_ranges(value: Column, ranges: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | value.between(lo, hi)
    return cond


def is_weekend(ts: Column | str) -> Column:
    return (day_of_week(ts) >= 5).cast("int")


def is_rush_hour(ts: Column | str, live: bool = False) -> Column:
    ranges = LIVE_RUSH_HOURS if live else TRAINING_RUSH_HOURS
    return in_ranges(hour_of_day(ts), ranges).cast("int")


def period(ts: Column | str, live: bool = False) -> Column:
    """Name of the day period of the hour."""
    h = hour_of_day(ts)
    out = None
    for name, lo, hi in (LIVE_PERIODS if live else TRAINING_PERIODS):
        out = (F.when(h.between(lo, hi), F.lit(name)) if out is None
               else out.when(h.between(lo, hi), F.lit(name)))
    return out


def period_flags(ts: Column | str) -> dict[str, Column]:
    """The four training-profile ``period_*`` columns as 0/1 INT."""
    h = hour_of_day(ts)
    return {f"period_{name}": h.between(lo, hi).cast("int") for name, lo, hi in TRAINING_PERIODS}


def cyclical(value: Column, period_length: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period_length``."""
    angle = value.cast("double") * (2.0 * math.pi / period_length)
    return F.sin(angle), F.cos(angle)


def training_calendar(ts: Column | str) -> dict[str, Column]:
    """The calendar columns of the feature table, in table order, as INT."""
    ts = _c(ts)
    cols = {
        "hour_of_day": hour_of_day(ts),
        "day_of_week": day_of_week(ts),
        "month": F.month(ts),
        "day_of_month": F.dayofmonth(ts),
        "week_of_year": F.weekofyear(ts),
        "is_weekend": is_weekend(ts),
        "is_rush_hour": is_rush_hour(ts),
    }
    cols.update(period_flags(ts))
    return cols


def full_calendar(ts: Column | str) -> dict[str, Column]:
    """Every calendar feature the project uses, both profiles, in report order."""
    ts = _c(ts)
    hs, hc = cyclical(hour_of_day(ts), 24)
    ds, dc = cyclical(day_of_week(ts), 7)
    month = F.month(ts)
    return {
        "hour_of_day": hour_of_day(ts),
        "day_of_week": day_of_week(ts),
        "month": month,
        "day_of_month": F.dayofmonth(ts),
        "week_of_year": F.weekofyear(ts),
        "is_weekend": is_weekend(ts),
        "is_rush_hour": is_rush_hour(ts),
        "period": period(ts),
        "is_rush_hour_live": is_rush_hour(ts, live=True),
        "period_live": period(ts, live=True),
        "hour_sin": hs,
        "hour_cos": hc,
        "day_sin": ds,
        "day_cos": dc,
        "is_summer": month.isin(6, 7, 8).cast("int"),
        "is_winter": month.isin(12, 1, 2).cast("int"),
        "is_holiday": holiday_flag(ts),
    }


def calendar_model_features(ts: Column | str, zone: Column | str) -> dict[str, Column]:
    """Inputs of the long-range calendar model, in training order, as DOUBLE."""
    ts = _c(ts)
    hs, hc = cyclical(hour_of_day(ts), 24)
    ds, dc = cyclical(day_of_week(ts), 7)
    cols = {
        "hour_of_day": hour_of_day(ts),
        "day_of_week": day_of_week(ts),
        "month": F.month(ts),
        "hour_sin": hs,
        "hour_cos": hc,
        "day_sin": ds,
        "day_cos": dc,
        "is_weekend": is_weekend(ts),
        "is_holiday": holiday_flag(ts),
        "is_rush_hour": is_rush_hour(ts),
        "zone_id": _c(zone),
    }
    return {k: v.cast("double") for k, v in cols.items()}


def live_time_flags(ts: Column | str) -> dict[str, Column]:
    """Time flags of the live feature arrays at a UTC instant, as 0/1 DOUBLE."""
    ts = _c(ts)
    h, d = hour_of_day(ts), day_of_week(ts)
    cols = {
        "hour_of_day": h,
        "day_of_week": d,
        "is_weekend": (d >= 5),
        "is_holiday": holiday_flag(ts) == 1,
        "is_rush_hour": in_ranges(h, LIVE_RUSH_HOURS),
        "is_morning_rush": h.between(*LIVE_MORNING_RUSH),
        "is_evening_rush": h.between(*LIVE_EVENING_RUSH),
    }
    for name, lo, hi in LIVE_PERIODS:
        cols[f"is_{name}"] = h.between(lo, hi)
    for k in range(7):
        cols[f"day_{k}"] = d == k
    return {k: v.cast("double") for k, v in cols.items()}
