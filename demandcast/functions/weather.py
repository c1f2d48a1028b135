"""Weather text parsing and weather-derived flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First digits of condition ids that mean precipitation: thunderstorm, drizzle, rain, snow.
PRECIPITATION_GROUPS = ["2", "3", "5", "6"]
# Live-profile temperature thresholds, in the units of the observations.
COLD_BELOW = 40.0
HOT_ABOVE = 80.0


def parse_offset_time(text: Column | str) -> Column:
    """Parse ``'yyyy-MM-dd HH:mm:ss +hhmm UTC'`` into the UTC wall clock as TIMESTAMP_NTZ.

    The trailing `` UTC`` is dropped and the offset subtracted, so the
    result does not depend on the session time zone. Text that does not
    match gives null.
    """
    t = F.trim(F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"\s*UTC$", ""))
    m = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})$", 0)
    local = F.try_to_timestamp(F.regexp_extract(t, r"^(\S+ \S+)", 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    local_ntz = F.to_timestamp_ntz(F.date_format(local, "yyyy-MM-dd HH:mm:ss"))
    sign = F.when(F.regexp_extract(t, r" ([+-])\d{4}$", 1) == "-", -1).otherwise(1)
    hours = F.regexp_extract(t, r"([+-])(\d{2})(\d{2})$", 2).try_cast("int")
    minutes = F.regexp_extract(t, r"([+-])(\d{2})(\d{2})$", 3).try_cast("int")
    offset_seconds = sign * (hours * 3600 + minutes * 60)
    shifted = local_ntz - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset_seconds.cast("decimal(18,6)"))
    return F.when(m != "", shifted)


def is_precipitation(condition_id: Column | str) -> Column:
    """1.0 when the condition id starts with 2, 3, 5 or 6, else 0.0."""
    c = F.col(condition_id) if isinstance(condition_id, str) else condition_id
    return F.substring(c.cast("string"), 1, 1).isin(*PRECIPITATION_GROUPS).cast("double")
