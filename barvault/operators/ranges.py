"""Operations on inclusive date ranges, stored in the columns `start_date` and `end_date`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.times import day_literal
from barvault.operators.joins import splittable_join

# Bits needed to number every day from 0001-01-01 to 9999-12-31.
_DAY_BITS = 22


def uncovered(
    start: Column, end: Column, covered_start: Column, covered_end: Column
) -> Column:
    """Return an array of up to two `(side, start_date, end_date)` ranges a request still needs.

    This is not a plain interval difference. Each range extends to the boundary of the covered
    range, even beyond the request, so that coverage stays contiguous.
    """

    def range_when(condition: Column, side: str, first: Column, last: Column) -> Column:
        fields = [
            F.lit(side).alias("side"),
            first.alias("start_date"),
            last.alias("end_date"),
        ]
        return F.when((start <= end) & condition, F.struct(*fields))

    has_coverage = covered_start.isNotNull() & covered_end.isNotNull()
    missing_ranges = F.array(
        range_when(~has_coverage, "whole", start, end),
        range_when(
            has_coverage & (start < covered_start),
            "before",
            start,
            F.date_sub(covered_start, 1),
        ),
        range_when(
            has_coverage & (end > covered_end), "after", F.date_add(covered_end, 1), end
        ),
    )
    return F.array_compact(missing_ranges)


def max_preceding_end(key: Sequence[str]) -> Column:
    """Return the maximum `end_date` of the key's preceding ranges, or null for its first range."""
    window = Window.partitionBy(*key).orderBy("start_date", "end_date")
    return F.max("end_date").over(window.rowsBetween(Window.unboundedPreceding, -1))


def find_gaps(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's first and last day that none of its ranges cover."""
    # Only the longest range per start date matters, so each key keeps at most one row per day.
    longest_ranges = (
        ranges.filter(F.col("start_date") <= F.col("end_date"))
        .groupBy(*key, "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    candidate_gaps = longest_ranges.select(
        *key,
        F.date_add(max_preceding_end(key), 1).alias("hole_start"),
        F.date_sub("start_date", 1).alias("hole_end"),
    )
    gap_days = F.datediff("hole_end", "hole_start") + 1
    return candidate_gaps.withColumn("n_days", gap_days).filter(F.col("n_days") > 0)


def max_over_enclosing_ranges(
    inner: DataFrame, outer: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return the maximum `value_col` over the outer ranges enclosing each distinct inner range.

    An enclosing range has the same key, starts no later and ends no earlier. `value_col` is null
    if there is none. Ranges with a null date are dropped from both sides.

    Comparing all pairs would be quadratic for a hot key. Instead, the days up to an inner start
    are decomposed into aligned blocks of 1, 2, 4, ... days, as in a binary indexed tree. An outer
    range that starts early enough starts in exactly one of those blocks, and within a block the
    end-date condition reduces to a running maximum.
    """
    bounds = ["start_date", "end_date"]
    start_no = F.datediff("start_date", day_literal(date.min))
    max_value = F.max(value_col).alias(value_col)
    inner_ranges = inner.select(*key, *bounds).dropna(subset=bounds).distinct()
    outer_ranges = outer.dropna(subset=bounds).groupBy(*key, *bounds).agg(max_value)

    inner_blocks = inner_ranges.withColumn(
        "_block", _blocks(start_no + 1, at_bits_equal_to=1)
    )
    outer_blocks = outer_ranges.withColumn(
        "_block", _blocks(start_no, at_bits_equal_to=0)
    )
    inner_block_keys = inner_blocks.select(*key, "_block").distinct()
    outer_blocks = splittable_join(
        outer_blocks, inner_block_keys, [*key, "_block"], "semi"
    )

    # Pre-aggregate so each block's window scans one row per end date, however many ranges share it.
    group_key = [*key, "_block", "end_date"]
    max_by_end = (
        inner_blocks.unionByName(outer_blocks, allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(max_value)
    )
    window = Window.partitionBy(*key, "_block").orderBy(F.desc("end_date"))
    running_max = max_by_end.withColumn(value_col, F.max(value_col).over(window))
    return (
        inner_blocks.join(running_max, group_key).groupBy(*key, *bounds).agg(max_value)
    )


def _blocks(day_no: Column, at_bits_equal_to: int) -> Column:
    """Explode `day_no` into one block ID for each of its bits that equals `at_bits_equal_to`.

    An ID encodes the bit's position and all higher bits. `a < b` if and only if a zero bit of `a`
    and a set bit of `b` have the same ID.
    """

    def to_block_id(position: Column) -> Column:
        shifted = F.call_function("shiftright", day_no, position)
        block_id = F.shiftright(shifted, 1) * _DAY_BITS + position
        return F.when(shifted.bitwiseAND(1) == at_bits_equal_to, block_id)

    bit_positions = F.sequence(F.lit(0), F.lit(_DAY_BITS - 1))
    return F.explode(F.array_compact(F.transform(bit_positions, to_block_id)))
