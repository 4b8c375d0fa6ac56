"""Row filters with validated parameters."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import col, time_of_day

_TIME = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")


def check_time_limits(lower: str, upper: str) -> tuple[str, str]:
    """Validate ``HH:mm:ss`` limits; they must be in order and do not wrap past midnight."""
    for name, value in (("lower", lower), ("upper", upper)):
        if not isinstance(value, str) or not _TIME.match(value):
            raise ValueError(f"{name} limit must be HH:mm:ss, got {value!r}")
    if lower > upper:
        raise ValueError(f"lower limit {lower} is after upper limit {upper}")
    return lower, upper


def within_time_of_day(stamp: str | Column, lower: str, upper: str) -> Column:
    """True when a stamp's time of day (characters 12-19) lies in [lower, upper], as text."""
    lower, upper = check_time_limits(lower, upper)
    return time_of_day(col(stamp)).between(F.lit(lower), F.lit(upper))


def distinct_values(values: Iterable[str], what: str) -> list[str]:
    """A parameter list without repeats, in first-seen order; an empty list is an error."""
    if isinstance(values, str):
        values = [values]
    out = list(dict.fromkeys(values))
    if not out:
        raise ValueError(f"at least one {what} is required")
    return out
