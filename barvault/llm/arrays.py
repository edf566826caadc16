"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is used repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Each step combines the array with a shifted copy and doubles the shift, for O(n log n) work.
    Appending one element at a time would be quadratic.
    """

    def scan(items: Column) -> Column:
        size = F.size(items)
        steps = F.sequence(F.lit(0), F.floor(F.log2(size + 1)).cast("int"))
        return F.aggregate(steps, items, shift_and_combine)

    def shift_and_combine(acc: Column, step: Column) -> Column:
        padding = F.array_repeat(F.lit(0), F.pow(F.lit(2), step).cast("int"))
        shifted = F.slice(F.concat(padding, acc), 1, F.size(acc))
        return F.zip_with(acc, shifted, lambda x, y: combine(x, y))

    return let(values.cast("array<int>"), scan)
