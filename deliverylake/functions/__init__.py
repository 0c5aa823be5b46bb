"""Column expressions: time buckets, SLA flags, rounding and text cleanup."""

from deliverylake.functions.columns import (
    DELAY_BAND_LIMITS, KPI_PERIODS, ML_TIME_BUCKETS, SLA_LIMIT_MINUTES, TIME_BAND_LIMITS,
    calendar_columns, delay_minutes, delivery_minutes, order_hour,
    pack_items, performance_band, period_rank, ratio_or_zero, round_half_ceiling,
    sla_breached, time_of_day, time_period, trim_text, unpack_items, utc_clock, utc_date, utc_hour,
    zone_from_filename,
)

__all__ = [
    "DELAY_BAND_LIMITS", "KPI_PERIODS", "ML_TIME_BUCKETS", "SLA_LIMIT_MINUTES", "TIME_BAND_LIMITS",
    "calendar_columns", "delay_minutes", "delivery_minutes", "order_hour",
    "pack_items", "performance_band", "period_rank", "ratio_or_zero", "round_half_ceiling",
    "sla_breached", "time_of_day", "time_period", "trim_text", "unpack_items", "utc_clock", "utc_date", "utc_hour",
    "zone_from_filename",
]
