"""Compact, exact sets of integer ids, stored as one bitmap per *block* of 64 consecutive ids.

Sequentially assigned ids are dense, so grouping by block with a bitwise OR greatly reduces the row count
before any shuffle. This also deduplicates the ids, and sparse ids never produce more rows than the input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, col, getbit, lit, shiftright

BLOCK_SHIFT = 6


def block_id(id_column: str) -> Column:
    """Return the block number for the id in ``id_column``."""
    return shiftright(id_column, BLOCK_SHIFT).alias("block")


def block_bitmap(id_column: str) -> Column:
    """Aggregate the ids of one block into a bitmap."""
    bit_index = col(id_column).bitwiseAND(2**BLOCK_SHIFT - 1).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "bits"
    )


def bitmap_contains(id_column: Column, bitmap_column: str) -> Column:
    """Check whether the id is set in ``bitmap_column``, which must hold the ``block_bitmap`` of its block."""
    return (
        getbit(bitmap_column, id_column.bitwiseAND(2**BLOCK_SHIFT - 1).cast("int")) == 1
    )
