"""Detect tables with identical rows without pairwise comparison.

Rows are hashed map-side and the hashes are summed per table. The resulting checksum ignores row order but reflects
how often each row occurs. Tables with equal checksums are grouped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_distinct,
    sort_array,
    struct,
    substring,
)

from tablecensus.functions.text import fingerprint
from tablecensus.model import TABLE
from tablecensus.operators.extraction import union_all
from tablecensus.operators.skew import with_group_totals
from tablecensus.sources.storage import materialize

# Each row hash is split into four 7-byte integers so that their exact sums fit in decimals.
LANES, LANE_BYTES = 4, 7

CONTENT_KEY = ["row_count", "sums"]


def _row_hashes(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_id", *TABLE, fingerprint(sort_array("cells")).alias("hash")
    ).distinct()


def copied_tables(*sources: DataFrame) -> DataFrame:
    """Return each duplicated table with its group's size and leader (the first member by database and table name).

    Each input has the landed row schema and its own row id space. A table's rows may span several inputs.
    """
    lanes = (
        F.hex(substring("hash", 1 + lane * LANE_BYTES, LANE_BYTES))
        for lane in range(LANES)
    )
    checksum = array(
        *(F.sum(conv(lane, 16, 10).cast("decimal(28, 0)")) for lane in lanes)
    )
    row_hashes = union_all([_row_hashes(source) for source in sources])
    tables = materialize(
        row_hashes.groupBy(TABLE).agg(
            count("*").alias("row_count"), checksum.alias("sums")
        )
    )
    groups = tables.groupBy(CONTENT_KEY).agg(
        F.min(struct(TABLE)).alias("leader"),
        count("*").alias("group_size"),
        count_distinct("database_name").alias("database_count"),
    )
    return with_group_totals(
        tables,
        groups.filter("group_size > 1"),
        CONTENT_KEY,
        "group_size",
        spread_by=TABLE,
    ).select(
        *TABLE,
        col("leader.database_name").alias("leader_database"),
        col("leader.table_name").alias("leader_table"),
        "group_size",
        "database_count",
        "row_count",
    )
