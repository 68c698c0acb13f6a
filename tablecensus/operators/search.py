"""Keyword search for tables by table name and column names."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tablecensus.functions.text import split_identifier
from tablecensus.model import TABLE
from tablecensus.operators.runs import get_latest_records
from tablecensus.operators.skew import top_per_group, with_group_totals
from tablecensus.sources.storage import materialize

TABLE_NAME_SCORE = 3
COLUMN_NAME_SCORE = 1


def build_postings(declared: DataFrame) -> DataFrame:
    """Build one posting per term and table: whether the term is in the table name, and in how many column names."""
    tables = declared.groupBy(TABLE).agg(collect_set("column_name").alias("names"))
    names = tables.select(
        *TABLE,
        posexplode(array_prepend("names", col("table_name"))).alias("index", "name")
    )
    return (
        names.withColumn("term", explode(array_distinct(split_identifier("name"))))
        .groupBy("term", *TABLE)
        .agg(
            bool_or(col("index") == 0).alias("in_table_name"),
            count_if(col("index") > 0).cast("int").alias("column_hits"),
        )
    )


def with_table_frequency(postings: DataFrame) -> DataFrame:
    """Add the number of tables containing each posting's term. Terms like "id" are in nearly all, skewing the join."""
    postings = materialize(postings)
    totals = postings.groupBy("term").agg(count("*").alias("table_frequency"))
    return with_group_totals(
        postings, totals, ["term"], "table_frequency", spread_by=TABLE
    )


def rank_matches(
    postings: DataFrame, history: DataFrame, queries: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the top tables for each query, from ``build_postings`` or a stored index; larger tables win ties.

    Query tokens match terms by prefix, and score higher in a table name than in a column name.
    """
    tokens_by_query = {query: query.lower().split() for query in queries}
    tokens = sorted(
        {token for query_tokens in tokens_by_query.values() for token in query_tokens}
    )
    if not tokens:
        raise ValueError("There is no word to search for")
    weight = when(col("in_table_name"), TABLE_NAME_SCORE).otherwise(COLUMN_NAME_SCORE)
    is_match = {token: col("term").startswith(token) for token in tokens}
    token_scores = {
        token: F.max(when(is_match[token], weight).otherwise(0)) for token in tokens
    }
    scores = [
        struct(
            lit(query).alias("search_text"),
            sum(map(token_scores.get, query_tokens), lit(0)).alias("score"),
        )
        for query, query_tokens in tokens_by_query.items()
    ]
    scored_tables = (
        postings.filter(reduce(or_, is_match.values()))
        .groupBy(TABLE)
        .agg(array(*scores).alias("scores"))
    )
    matches = (
        scored_tables.join(get_latest_records(history, "row_count"), TABLE, "left")
        .select(*TABLE, "row_count", inline("scores"))
        .filter(col("score") > 0)
    )
    order = [desc("score"), desc_nulls_last("row_count"), *TABLE]
    top_matches = top_per_group(matches, ["search_text"], order, limit, "result_rank")
    return top_matches.select(
        "search_text", "result_rank", *TABLE, "score", "row_count"
    )
