"""Exact arithmetic on hours."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    least,
    lit,
    signum,
    try_divide,
    when,
)

from studypace.frames import ColumnOrName, as_column

HOURS_TYPE = "decimal(18,4)"
HOURS_PER_DAY = 24

# Above this percentage a double has no fractional digits to round, and the exact quotient would overflow a long.
_LARGEST_EXACT_RATE = 1e16


def coalesce_zero(hours: ColumnOrName) -> Column:
    """Replace null hours with 0."""
    return coalesce(hours, lit(0))


def total(hours: ColumnOrName) -> Column:
    """Sum hours over a group, treating nulls as 0. An all-null group returns 0."""
    return coalesce_zero(F.sum(hours))


def achievement_rate(
    actual: ColumnOrName = "actual",
    target: ColumnOrName = "target",
    zero_target: Literal["null", "ieee"] = "null",
) -> Column:
    """Return ``100 * actual / target`` for two decimals as a double, rounded half away from zero to one decimal place.

    The quotient is truncated to hundredths by integer division before rounding. This resolves ties exactly, unlike
    double or decimal division: 23 out of 80 is 28.75 and must round to 28.8. A zero target returns null, or infinity
    or NaN as in floating-point division when ``zero_target="ieee"``.
    """
    if zero_target not in ("null", "ieee"):
        raise ValueError(f"zero_target must be 'null' or 'ieee', not {zero_target!r}")
    actual = as_column(actual)
    target = as_column(target)
    approx_rate = actual.cast("double") / target.cast("double") * 100
    basis_points = call_function("div", actual * 10_000, target)
    zero_target_rate = signum(actual) * float("inf") if zero_target == "ieee" else None
    return (
        when(target == 0, zero_target_rate)
        .when(F.abs(approx_rate) < _LARGEST_EXACT_RATE, F.round(basis_points, -1) / 100)
        .otherwise(approx_rate)
    )


def over_target(
    actual: ColumnOrName = "actual", target: ColumnOrName = "target"
) -> Column:
    """Return actual minus target hours, which is negative when the target was missed."""
    return as_column(actual) - as_column(target)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would round to six places."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def is_invalid_daily_hours(hours: ColumnOrName) -> Column:
    """Return whether hours are outside the range 0 to 24, or null for null input."""
    return ~as_column(hours).between(0, HOURS_PER_DAY)


def normalize_hours(hours: ColumnOrName) -> Column:
    """Normalize hours to a double for model training: treat values above 24 as minutes, then clamp to [0, 24]."""
    hours = as_column(hours).cast("double")
    hours_from_minutes = least(hours / 60, lit(HOURS_PER_DAY))
    return (
        when(hours < 0, 0.0)
        .when(hours > HOURS_PER_DAY, hours_from_minutes)
        .otherwise(hours)
    )
