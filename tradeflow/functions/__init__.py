"""Column expressions shared by the operators: rounding, ratios and UTC time parts."""

from tradeflow.functions.numeric import is_positive, ratio, round_computed, round_half_away
from tradeflow.functions.timeparts import (
    epoch_millis_to_timestamp,
    served_time_text,
    utc_date,
    utc_day_of_week,
    utc_hour_floor,
    utc_hour_of_day,
    utc_iso_text,
)

__all__ = [
    "ratio",
    "round_half_away",
    "is_positive",
    "round_computed",
    "epoch_millis_to_timestamp",
    "served_time_text",
    "utc_date",
    "utc_day_of_week",
    "utc_hour_floor",
    "utc_hour_of_day",
    "utc_iso_text",
]
