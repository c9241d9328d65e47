"""Lengths of Spark duration strings such as '30 seconds'."""

from __future__ import annotations

import re

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}
_PART = re.compile(r"(\d+)\s*(microsecond|millisecond|second|minute|hour|day|week)s?", re.IGNORECASE)


def duration_micros(text: str) -> int:
    """Microseconds in a duration such as '1 minute' or '1 hour 30 minutes'."""
    parts = _PART.findall(text)
    rest = _PART.sub("", text).strip()
    if not parts or rest:
        raise ValueError(f"cannot read the duration {text!r}")
    return sum(int(n) * _UNITS[unit.lower()] for n, unit in parts)
