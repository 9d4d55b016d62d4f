"""Expression helpers built on higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``body`` references it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def bisect_right(bounds: Column, value: Column, max_size: int) -> Column:
    """Count the ``bounds`` less than or equal to ``value`` using binary search.

    ``bounds`` must be sorted in ascending order and have at most ``max_size`` elements.
    """

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, position + step - 1) <= value, position + step
        ).otherwise(position)

    steps = [2**power for power in range(max_size.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
