"""Parsing and arithmetic for cumulative CPU counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotally.functions.arrays import let
from biotally.functions.text import WHITE_SPACE_RANGES

_WHITE_SPACE_CLASS = f"[{WHITE_SPACE_RANGES}]"

# A label and at least five tick counts: user, nice, system, idle, I/O wait, and any others.
_COUNTER_LINE = rf"\A{_WHITE_SPACE_CLASS}*+[^{WHITE_SPACE_RANGES}]++((?:{_WHITE_SPACE_CLASS}++\d{{1,15}}+){{5,}}+){_WHITE_SPACE_CLASS}*+\z"
_IDLE, _IO_WAIT = 3, 4

# Enough precision to sum all tick counts on any line without overflow.
TICKS_TYPE = "decimal(25,0)"

_BASIS_POINTS_SCALE = 10_000

# Below this tick count, floating-point division error cannot change the rounded result.
_MAX_SAFE_TICKS = 2**52 // _BASIS_POINTS_SCALE


def parse_counters(line: Column) -> Column:
    """Parse a line into a struct of ``idle`` (with I/O wait) and ``total`` ticks; null if invalid."""

    def sum_ticks(ticks: Column) -> Column:
        idle = F.get(ticks, _IDLE) + F.get(ticks, _IO_WAIT)
        # Decimal arithmetic is slow, so fall back to it only when the long sum overflows.
        total = F.coalesce(
            F.aggregate(ticks, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)),
            F.aggregate(
                ticks,
                F.lit(0).cast(TICKS_TYPE),
                lambda acc, x: (acc + x).cast(TICKS_TYPE),
            ),
        )
        return F.when(
            idle.isNotNull(), F.struct(idle.alias("idle"), total.alias("total"))
        )

    tick_strings = F.regexp_extract_all(
        F.regexp_extract(line, _COUNTER_LINE, 1), F.lit(r"\d++"), 0
    )
    return let(tick_strings.cast("array<bigint>"), sum_ticks)


def _exact_percent(busy: Column, total: Column) -> Column:
    """Compute ``busy_percent`` for deltas of any size using slower decimal arithmetic."""
    dividend = F.abs(busy).cast(TICKS_TYPE) * _BASIS_POINTS_SCALE
    divisor = F.abs(total).cast(TICKS_TYPE)
    # Round half to even: remove an even number of basis points, leaving a quotient in [0, 2).
    remainder = dividend % (divisor * 2)
    increment = (
        F.when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    magnitude = (((dividend - remainder) / divisor + increment) / 100).cast("double")
    return magnitude * F.sign(busy) * F.sign(total)


def busy_percent(idle_delta: Column, total_delta: Column) -> Column:
    """Return the percentage of non-idle ticks, rounded half to even to two decimal places.

    The result is 0 if no ticks elapsed. It is not clamped, so counter jumps show up as values
    outside 0 to 100.
    """
    busy = total_delta - idle_delta
    is_safe = F.greatest(F.abs(busy), F.abs(total_delta)) < _MAX_SAFE_TICKS
    basis_points = (
        busy.cast("double") * _BASIS_POINTS_SCALE / total_delta.cast("double")
    )
    percent = (
        F.when(total_delta == 0, 0.0)
        .when(is_safe, F.rint(basis_points) / 100)
        .otherwise(_exact_percent(busy, total_delta))
    )
    # Adding zero normalizes -0.0 to 0.0.
    return percent + 0.0
