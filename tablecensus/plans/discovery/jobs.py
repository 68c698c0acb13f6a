"""Data discovery jobs for searching the declared tables and finding relationships between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecensus.operators import (
    importance,
    links,
    naming,
    search,
    similarity,
    stewardship,
)
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.sources.inputs import read_input, read_inputs
from tablecensus.sources.publishing import publish_tables

EXAMPLE_SEARCHES = (
    "invoice amount",
    "contact email phone",
    "payment status updated",
    "unit price",
)


def _read_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_schema(read_input(spark, data_dir, "catalog_columns"))


def search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish an inverted index of the terms in table and column names."""
    index = search.with_table_frequency(
        search.build_postings(_read_declared_columns(spark, data_dir))
    )
    [published_index] = publish_tables(
        output_dir, "search_index", index=index.sortWithinPartitions("term")
    )
    return published_index


def table_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the top 20 tables for each keyword search, ranking larger tables first on ties.

    If ``index_dir`` points to the output of ``search_index``, only the parts of the index with the search terms are read.
    """
    postings = (
        spark.read.parquet(f"{index_dir}/index")
        if index_dir
        else search.build_postings(_read_declared_columns(spark, data_dir))
    )
    return search.rank_matches(
        postings, read_input(spark, data_dir, "metadata_history"), searches
    )


def qualified_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct tables that share a qualified name and would overwrite each other in a catalog tool."""
    return naming.find_name_collisions(read_input(spark, data_dir, "catalog_columns"))


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose type family differs from that of same-named columns elsewhere in the fleet."""
    return naming.type_conflicts(
        _read_declared_columns(spark, data_dir), read_input(spark, data_dir, "type_map")
    )


def identical_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables with identical columns, such as replicas, so that each schema is documented only once."""
    return similarity.identical_layouts(_read_declared_columns(spark, data_dir))


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of tables with nearly the same column names, such as copies with schema drift."""
    return similarity.similar_pairs(_read_declared_columns(spark, data_dir))


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all tables into families: the connected components of the schema similarity graph."""
    return similarity.cluster_table_families(_read_declared_columns(spark, data_dir))


def join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables reachable from each table, and in how many joins, via foreign keys inferred from column names."""
    return links.join_paths(_read_declared_columns(spark, data_dir))


def table_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's PageRank within its database, so that stewards can document the most central tables first."""
    return importance.page_rank(_read_declared_columns(spark, data_dir))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of tagged columns, disputed columns and stale tags for each team's databases."""
    tags, registry = read_inputs(spark, data_dir, "column_tags", "source_databases")
    return stewardship.compute_tag_coverage(
        tags, _read_declared_columns(spark, data_dir), registry
    )


def inherited_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate stewards' tags to the untagged columns of replicas and other tables with the same layout."""
    return stewardship.propagate_tags(
        read_input(spark, data_dir, "column_tags"),
        _read_declared_columns(spark, data_dir),
    )
