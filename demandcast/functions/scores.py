"""The 1-10 demand score users see, and the rule scores used when no model answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.functions.calendar import day_of_week, hour_of_day

# Score bands: the highest score of each category, in rising order.
CATEGORY_BANDS = [(2, "Very Low"), (4, "Low"), (6, "Moderate"), (8, "High")]
TOP_CATEGORY = "Very High"
# Zones that get one extra rule-score point.
BUSY_ZONES = [161, 162, 230, 236, 237, 239]
# Rule-score terms.
DEFAULT_LAST_TEMP = 20.0
COLD_BELOW = 10.0
HOT_ABOVE = 30.0


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def clamp_score(x: Column) -> Column:
    return F.least(F.greatest(round_half_up(x), F.lit(1)), F.lit(10)).cast("int")


def demand_score(demand: Column | str) -> Column:
    """Demand rounded to 0.1 (halves up), divided by 3, rounded and clamped to 1-10."""
    d = F.col(demand) if isinstance(demand, str) else demand
    rounded = F.floor(d.cast("double") * 10.0 + 0.5) / 10.0
    return clamp_score(rounded / 3.0)


def score_category(score: Column | str) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    out = None
    for top, name in CATEGORY_BANDS:
        out = F.when(s <= top, F.lit(name)) if out is None else out.when(s <= top, F.lit(name))
    return out.when(s.isNotNull(), F.lit(TOP_CATEGORY))


def _base_by_hour(h: Column, weekend: Column) -> Column:
    return (F.when(h.between(7, 10), 7.0)
            .when(h.between(16, 19), 8.0)
            .when((h >= 22) | (h <= 3), F.when(weekend, 9.0).otherwise(5.0))
            .otherwise(4.0))


def _shared_terms(ts: Column, zone: Column) -> tuple[Column, Column]:
    h = hour_of_day(ts)
    weekend = day_of_week(ts) >= 5
    base = _base_by_hour(h, weekend)
    extra = (F.when(weekend & h.between(11, 21), 1.0).otherwise(0.0)
             + F.when(zone.isin(*BUSY_ZONES), 1.0).otherwise(0.0))
    return base, extra


def rule_score_long(ts: Column | str, zone: Column | str) -> Column:
    """Long-range fallback score from hour, weekend, season, July 4 and busy zones."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = F.col(zone) if isinstance(zone, str) else zone
    base, extra = _shared_terms(ts, zone)
    month = F.month(ts)
    season = (F.when(month.between(6, 9), 0.5).otherwise(0.0)
              + F.when(month.isin(12, 1), 1.0).otherwise(0.0)
              + F.when((month == 7) & (F.dayofmonth(ts) == 4), 1.5).otherwise(0.0))
    return clamp_score(base + extra + season)


def rule_score_short(ts: Column | str, zone: Column | str, history: Column | str) -> Column:
    """Short-range fallback score; uses the last temperature, any rain and the last rush flag when sent."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = F.col(zone) if isinstance(zone, str) else zone
    hist = F.col(history) if isinstance(history, str) else history
    base, extra = _shared_terms(ts, zone)
    temps = hist.getItem("temp")
    last_temp = F.when(temps.isNull(), F.lit(DEFAULT_LAST_TEMP)).otherwise(F.try_element_at(temps, F.lit(-1)))
    rain = hist.getItem("rain_1h")
    rush = hist.getItem("is_rush_hour")
    weather_terms = (
        F.when(last_temp < COLD_BELOW, -0.5).when(last_temp > HOT_ABOVE, 0.5).otherwise(0.0)
        + F.when(F.coalesce(F.exists(rain, lambda v: v > 0), F.lit(False)), -1.0).otherwise(0.0)
        + F.when(F.coalesce(F.try_element_at(rush, F.lit(-1)) > 0, F.lit(False)), 1.0).otherwise(0.0)
    )
    terms = F.when(hist.isNull(), F.lit(0.0)).otherwise(weather_terms)
    return clamp_score(base + extra + terms)
