"""Column expressions shared by the batch and streaming jobs.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so all of them stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delivery promise: an order breaches its SLA when it takes strictly
# longer than this many minutes.
SLA_LIMIT_MINUTES = 45

# The four KPI time periods in dashboard order, and the three ML buckets.
KPI_PERIODS = ("Morning", "Afternoon", "Evening", "Night")
ML_TIME_BUCKETS = ("Morning", "Afternoon", "Evening")

# Performance band limits (inclusive): delivery minutes and delay minutes.
TIME_BAND_LIMITS = (35, 45)
DELAY_BAND_LIMITS = (1, 3)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_items(items) -> Column:
    """Item id list to comma-joined text (order and repeats kept)."""
    return F.array_join(_c(items), ",")


def unpack_items(text) -> Column:
    """Comma-joined text back to a list; empty text is an empty list."""
    t = _c(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, ","))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """The UTC hour of day (0-23) of an instant, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_clock(ts) -> Column:
    """The UTC wall-clock time of an instant as HH:mm:ss."""
    seconds = F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"), (seconds % 3600 / 60).cast("int"),
                           (seconds % 60).cast("int"))


def order_hour(ts) -> Column:
    """Instant floored to its UTC hour (hours are whole in every offset the data uses)."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def delivery_minutes(start, end) -> Column:
    """Elapsed minutes, fractional; negative when end precedes start; null if either is null."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_MINUTE))


def sla_breached(minutes, limit: float = SLA_LIMIT_MINUTES) -> Column:
    """Strictly above the limit; a null duration is not a breach."""
    return F.coalesce(_c(minutes) > F.lit(limit), F.lit(False))


def time_of_day(ts) -> Column:
    """Three ML buckets by UTC hour: 6-11 Morning, 12-17 Afternoon, all others Evening."""
    h = utc_hour(ts)
    return (F.when(h.between(6, 11), "Morning")
            .when(h.between(12, 17), "Afternoon")
            .otherwise("Evening"))


def time_period(ts) -> Column:
    """Four KPI periods by UTC hour: 0-5 Night, 6-11 Morning, 12-17 Afternoon, 18-23 Evening."""
    h = utc_hour(ts)
    return (F.when(h < 6, "Night")
            .when(h < 12, "Morning")
            .when(h < 18, "Afternoon")
            .otherwise("Evening"))


def period_rank(period) -> Column:
    """Position of a KPI period in dashboard order (Morning first); null for others."""
    p = _c(period)
    expr = None
    for i, name in enumerate(KPI_PERIODS):
        expr = F.when(p == name, i) if expr is None else expr.when(p == name, i)
    return expr


def zone_from_filename(name) -> Column:
    """Zone code between the first and second underscore of a file's base name.

    ``weather_Z3_20240402_07.json`` gives ``Z3``; any folder part is ignored.
    """
    base = F.regexp_extract(_c(name), r"([^/\\]*)$", 1)
    return F.try_element_at(F.split(base, "_"), F.lit(2))


def delay_minutes(minutes, limit: float = SLA_LIMIT_MINUTES) -> Column:
    """Minutes beyond the promise, never negative."""
    return F.greatest(F.lit(0.0), _c(minutes) - F.lit(float(limit)))


def round_half_ceiling(x, places: int) -> Column:
    """Round to ``places`` decimals with halves going toward positive infinity."""
    scale = float(10 ** places)
    return F.floor(_c(x).cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio_or_zero(num, den) -> Column:
    """``num / den`` when the denominator is positive, else 0."""
    d = _c(den)
    return F.when(d > 0, _c(num).cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def performance_band(x, good: float, warn: float) -> Column:
    """'good' up to ``good``, 'warning' up to ``warn`` (both inclusive), else 'poor'."""
    v = _c(x)
    return F.when(v <= good, "good").when(v <= warn, "warning").otherwise("poor")


def calendar_columns(date) -> dict[str, Column]:
    """Weekday (Monday 0), weekend flag, day of year and month of a date."""
    d = _c(date)
    return {
        "weekday": F.weekday(d),
        "is_weekend": F.weekday(d) >= 5,
        "day_of_year": F.dayofyear(d),
        "month": F.month(d),
    }


def trim_text(c) -> Column:
    """Strip spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(_c(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
