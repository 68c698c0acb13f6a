"""Thresholds as exact fractions, so floating-point error never puts 9 out of 10 below 90%."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def min_count_for_share(share: Fraction, count: Column) -> Column:
    """Return ``ceil(share * count)`` using integer arithmetic."""
    scaled = count.cast("long") * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator))
