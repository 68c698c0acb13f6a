"""Coverage and propagation of the column tags assigned by data stewards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from tablecensus.model import COLUMN_KEY, DATABASE_KEY, NO_TEAM, TABLE
from tablecensus.operators.declarations import declared_columns
from tablecensus.operators.similarity import table_layouts
from tablecensus.operators.skew import spread_join
from tablecensus.sources.storage import materialize


def current_tags(tags: DataFrame) -> DataFrame:
    """Return the latest ``tag`` and ``tagged_at`` per tagged column; ``disputed`` is true if it ever had another tag."""
    return tags.groupBy(COLUMN_KEY).agg(
        max_by("tag", struct("tagged_at", "tag_id")).alias("tag"),
        F.max("tagged_at").alias("tagged_at"),
        (F.min("tag") != F.max("tag")).alias("disputed"),
    )


def compute_tag_coverage(
    tags: DataFrame, declared: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count declared, tagged and disputed columns per database, plus stale tags whose column no longer exists."""
    is_declared = isnotnull("exists")
    is_tagged = isnotnull("tag")
    coverage = (
        declared_columns(declared)
        .withColumn("exists", lit(True))
        .join(current_tags(tags), COLUMN_KEY, "full")
        .groupBy(DATABASE_KEY)
        .agg(
            count_if(is_declared).alias("declared_columns"),
            count_if(is_declared & is_tagged).alias("tagged_columns"),
            count_if(is_declared & col("disputed")).alias("disputed_columns"),
            count_if(~is_declared).alias("stale_tags"),
        )
        .withColumn("tagged_share", try_divide("tagged_columns", "declared_columns"))
    )
    coverage_with_team = coverage.join(
        registry.select("database_name", "team"), DATABASE_KEY, "left"
    ).fillna(NO_TEAM, "team")
    return coverage_with_team.select("team", *coverage.columns)


def propagate_tags(tags: DataFrame, declared: DataFrame) -> DataFrame:
    """Propagate tags to untagged columns from same-named columns in tables with an identical layout.

    The most frequent tag is chosen, with ties broken by the smallest tag. ``votes`` is its count and ``voters`` the
    total over all tags. Votes are pre-aggregated per layout, so the cost is linear in the number of tables sharing it.
    """
    layouts = materialize(table_layouts(declared).drop("column_count"))
    tagged = current_tags(tags).join(
        declared_columns(declared), COLUMN_KEY, "left_semi"
    )
    top_tags = (
        tagged.join(layouts, TABLE)
        .groupBy("layout", "column_name", "tag")
        .count()
        .groupBy("layout", "column_name")
        .agg(
            min_by("tag", struct(-col("count"), "tag")).alias("tag"),
            F.max("count").alias("votes"),
            F.sum("count").alias("voters"),
        )
    )
    candidate_tags = spread_join(layouts, top_tags, ["layout"], spread_by=TABLE)
    return candidate_tags.join(
        tags.select(COLUMN_KEY).distinct(), COLUMN_KEY, "left_anti"
    ).select(*COLUMN_KEY, "tag", "votes", "voters")
