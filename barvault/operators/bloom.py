"""Fixed-size Bloom filter for approximate membership tests against a DataFrame's values."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL_BYTES = 4
_CELL_BITS = 8 * _CELL_BYTES


class BloomFilter:
    """A Bloom filter of `n_bytes` bytes, built from the `value` of every row in `df`.

    Each value sets two bits in one cell. The false positive rate is about 1 in 15 at one byte per
    value, and 1 in 1,000 at 20 bytes per value. There are no false negatives.
    """

    def __init__(self, df: DataFrame, value: Column, n_bytes: int):
        self._n_cells = n_bytes // _CELL_BYTES
        cell_index, mask = self._place(value)
        by_cell = df.groupBy(cell_index.alias("cell"))
        populated_cells = by_cell.agg(
            F.bit_or(mask).alias("bits"), F.count("*").alias("n")
        ).toArrow()
        cells = np.zeros(self._n_cells, dtype=f">u{_CELL_BYTES}")
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        self._cells = cells.tobytes()
        self.n_values = int(populated_cells["n"].to_numpy().sum())

    def may_hold(self, value: Column) -> Column:
        """Return a predicate that is false only if `value` is definitely absent.

        `value` must have the same type as the values used to build the filter.
        """
        cell_index, mask = self._place(value)
        cell_bytes = F.substring(
            F.lit(self._cells), cell_index * _CELL_BYTES + 1, _CELL_BYTES
        )
        return (
            F.bitwise_not(F.conv(F.hex(cell_bytes), 16, 10).cast("long")).bitwiseAND(
                mask
            )
            == 0
        )

    def _place(self, value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)

        def bit_mask(shift: int) -> Column:
            position = F.pmod(F.shiftright(hashed, shift), F.lit(_CELL_BITS)).cast(
                "int"
            )
            return F.call_function("shiftleft", F.lit(1).cast("long"), position)

        return F.pmod(hashed, F.lit(self._n_cells)).cast("int"), bit_mask(48).bitwiseOR(
            bit_mask(56)
        )
