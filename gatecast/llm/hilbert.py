"""Hilbert curve indices for grid cells in any number of dimensions.

Both implementations follow Skilling, "Programming the Hilbert curve" (2004): starting at the
coarsest level, the lower bits are reflected or exchanged to undo each sub-cube's rotation.
Interleaving the bits of the axes then gives the Gray code of the index.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, shiftright, struct


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the ``axes`` columns (integers below ``2**bits``) with their Hilbert index, in SQL."""
    index_bits = bits * len(axes)
    if not 0 < index_bits < 64:
        raise ValueError(
            f"{len(axes)} axes of {bits} bits do not make an index of 1 to 63 bits."
        )
    df = _with_optimizer_barrier(df, axes)
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            reflect = f"getbit({axis}, {bit}) = 1"
            exchange = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: F.expr(f"{axis} ^ if({reflect}, 0, {exchange})")}
            updates[first_axis] = F.expr(
                f"{first_axis} ^ if({reflect}, {low_mask}, {exchange})"
            )
            df = df.withColumns(updates)

    bit_exprs = [
        f"getbit({axis}, {bit})" for bit in range(bits) for axis in reversed(axes)
    ]
    gray_code = " | ".join(
        f"shiftleft(bigint({expr}), {i})" for i, expr in enumerate(bit_exprs)
    )
    df = df.withColumn(output_col, F.expr(gray_code)).drop(*axes)
    for power in range((index_bits - 1).bit_length()):
        df = df.withColumn(
            output_col, col(output_col).bitwiseXOR(shiftright(output_col, 2**power))
        )
    return _with_optimizer_barrier(df, [output_col])


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return a Hilbert sort key for each row of 8-bit coordinates, with one byte per dimension."""
    axes = np.array(cells.T, np.uint8, order="C")
    first_axis = axes[0]
    for bit in range(7, 0, -1):
        low_mask = np.uint8(2**bit - 1)
        for axis in axes:
            reflect = ((axis >> bit) & 1) * low_mask
            exchange = (first_axis ^ axis) & (low_mask ^ reflect)
            axis ^= exchange
            first_axis ^= reflect | exchange
    gray_code = np.concatenate([(axes >> bit) & 1 for bit in range(7, -1, -1)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


def _with_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass columns through a generator to block constant propagation and predicate pushdown.

    Either optimization would inline expressions through successive steps, doubling their size at
    each one.
    """
    nested_df = df.withColumn("_fenced", struct(*columns)).drop(*columns)
    return nested_df.select("*", inline_outer(array("_fenced"))).drop("_fenced")
