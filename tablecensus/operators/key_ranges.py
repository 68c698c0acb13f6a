"""Splits a table into key ranges of nearly equal size, for reading it over parallel connections.

The equal-width ranges used by Spark's JDBC reader leave most connections idle when ids have wide gaps.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    shiftright,
)

from tablecensus.sources.tables import quote_identifier

# Key bits resolved per pass, and the allowed rank error of a split point as a fraction of the range size.
BITS_PER_PASS = 12
TOLERANCE = 0.02


def balanced_cuts(df: DataFrame, key: str, range_count: int) -> list[int]:
    """Return the ``range_count - 1`` split points for an integer key, or an empty list if there are no non-null keys.

    Builds a histogram on the keys' leading bits, then refines the buckets that contain a split point until they are
    small enough. This takes two or three scans of the key column for most tables and at most seven. Only counts are
    shuffled, and the result is deterministic.
    """
    if range_count < 2:
        raise ValueError("A table is cut into at least two ranges")
    keys = df.select(col(quote_identifier(key)).cast("long").alias("key")).dropna()
    key_count, min_key, max_key = keys.agg(
        count("*"), F.min("key"), F.max("key")
    ).first()
    if not key_count:
        return []
    shift = (max_key - min_key).bit_length()
    # For each split point: the start of its bucket, and its offset (the number of keys below it in that bucket).
    splits = [(min_key, key_count * i // range_count) for i in range(1, range_count)]
    while True:
        shift = max(shift - BITS_PER_PASS, 0)
        buckets, sizes = zip(
            *sorted(keys.groupBy(shiftright("key", shift)).count().collect())
        )
        prefix_sums = [0, *accumulate(sizes)]
        ranks = [
            prefix_sums[bisect_left(buckets, start >> shift)] + offset
            for start, offset in splits
        ]
        bucket_indices = [bisect_right(prefix_sums, rank) - 1 for rank in ranks]
        splits = [
            (buckets[i] << shift, rank - prefix_sums[i])
            for i, rank in zip(bucket_indices, ranks)
        ]
        if not shift or all(
            offset <= TOLERANCE * key_count / range_count for _, offset in splits
        ):
            return [start for start, _ in splits]
        keys = keys.filter(
            shiftright("key", shift).isin([buckets[i] for i in bucket_indices])
        )


def count_ranges(df: DataFrame, key: str, splits: Sequence[int]) -> DataFrame:
    """Return each range's bounds and exact row count. Rows with a null key count towards the first range."""
    bounds = lit(list(splits)).cast("array<bigint>")
    range_index = sum(
        ((col(quote_identifier(key)) >= split).cast("int") for split in splits), lit(0)
    )
    counts = df.select(coalesce(range_index, lit(0)).alias("cuts_passed")).agg(
        array(
            *(count_if(col("cuts_passed") == index) for index in range(len(splits) + 1))
        ).alias("counts")
    )
    index = col("index")
    return (
        counts.filter(array_max("counts") > 0)
        .select(posexplode("counts").alias("index", "row_count"))
        .select(
            (index + 1).alias("range_no"),
            get(bounds, index - 1).alias("lower_bound"),
            get(bounds, index).alias("upper_bound"),
            "row_count",
        )
    )
