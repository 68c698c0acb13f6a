"""Clusters tables into subject areas using k-means on TF-IDF vectors of the words in table and column names."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    log,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablecensus.functions.text import split_identifier
from tablecensus.model import TABLE
from tablecensus.operators.kmeans import fit_centres, nearest_centre
from tablecensus.operators.skew import top_per_group, with_group_totals
from tablecensus.sources.storage import materialize

# Oversize the feature vector to limit hash collisions, as long as the cluster centres stay within 32 MB.
DIMENSIONS_PER_WORD = 16
MIN_DIMENSIONS = 1 << 10
MODEL_CELLS = 1 << 22

TABLE_NAME_WEIGHT = 4
TABLES_PER_PARTITION = 20_000
MAX_ITERATIONS = 15

# Maximum number of keywords per area, and the minimum keyword score as a fraction of the area's top score.
KEYWORDS_PER_AREA = 5
MIN_SCORE_SHARE = 0.25

# Fallback area for tables that share no informative word with another table.
NO_AREA = 0
DEFAULT_AREA_LABEL = "miscellaneous"


def _words(name: Column) -> Column:
    """Tokenize a name, drop terms that are very short or contain digits, and strip plural endings."""
    terms = F.filter(
        split_identifier(name),
        lambda term: (octet_length(term) > 2) & ~term.rlike(r"\d"),
    )
    return transform(terms, lambda term: regexp_replace(term, r"(?<=..[^sui])s$", ""))


def _with_informative_words(
    tables: DataFrame, table_count: int
) -> tuple[DataFrame, int]:
    """Add a ``telling`` column of the words found in several tables but not all. Also return their distinct count."""
    word_stats = materialize(
        tables.select(*TABLE, explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("tables"), F.min(struct(TABLE)).alias("owner"))
    )
    # Safe to collect: the words common to all tables cannot outnumber the words of any single table.
    stop_words_agg = collect_list(when(col("tables") == table_count, col("word")))
    vocabulary_size, stop_words = word_stats.agg(
        count_if(col("tables").between(2, table_count - 1)), stop_words_agg
    ).first()
    single_table_words = (
        word_stats.filter("tables = 1")
        .select("owner.*", "word")
        .groupBy(TABLE)
        .agg(collect_list("word").alias("own"))
    )

    def is_informative(word: Column) -> Column:
        return ~word.isin(stop_words) & ~array_contains("own", word).eqNullSafe(True)

    return (
        materialize(
            tables.join(single_table_words, TABLE, "left").withColumn(
                "telling", F.filter("words", is_informative)
            )
        ),
        vocabulary_size,
    )


def _assign_areas(
    tables: DataFrame, table_count: int, area_count: int, seed: int
) -> DataFrame:
    """Cluster the tables by their ``words`` and add an ``area_id`` column."""
    documents, vocabulary_size = _with_informative_words(tables, table_count)
    if not vocabulary_size:
        return tables.withColumn("area_id", lit(NO_AREA))
    dimensions = max(
        min(DIMENSIONS_PER_WORD * vocabulary_size, MODEL_CELLS // area_count),
        MIN_DIMENSIONS,
    )
    stages = [
        HashingTF(numFeatures=dimensions, inputCol="telling", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(documents).transform(documents)
    has_words = size("telling") > 0
    # k-means initialization depends on row order, so partition and sort deterministically for reproducible results.
    num_partitions = math.ceil(table_count / TABLES_PER_PARTITION)
    training = (
        vectors.filter(has_words)
        .select(*TABLE, "features")
        .repartition(num_partitions, *TABLE)
    )
    centres = fit_centres(
        training.sortWithinPartitions(TABLE),
        "features",
        dimensions,
        area_count,
        seed,
        MAX_ITERATIONS,
    )
    area_id = when(
        has_words, nearest_centre(tables.sparkSession, centres, "features") + 1
    ).otherwise(NO_AREA)
    return vectors.select(*tables.columns, area_id.alias("area_id"))


def _describe_areas(assignments: DataFrame, table_count: int) -> DataFrame:
    """Return each area's size and keywords: the words overrepresented in its tables, highest score first.

    Words are weighted by the number of databases that use them in the area, so that many copies of a table in one
    database don't dominate the label of a shared area. Words in table names get extra weight.
    """
    sizes = assignments.groupBy("area_id").agg(count("*").alias("area_size"))
    weight = avg(
        when(array_contains("name_words", col("word")), TABLE_NAME_WEIGHT).otherwise(1)
    )
    word_stats = (
        assignments.select(
            "area_id",
            "database_name",
            "name_words",
            explode(array_distinct("words")).alias("word"),
        )
        .groupBy("area_id", "word")
        .agg(
            count("*").alias("tables"),
            count_distinct("database_name").alias("databases"),
            weight.alias("weight"),
        )
        # Each window partition has at most one row per area.
        .withColumn("overall", F.sum("tables").over(Window.partitionBy("word")))
        .join(sizes, "area_id")
    )
    lift = (col("tables") / col("area_size")) / (col("overall") / table_count)
    candidates = word_stats.filter((col("area_id") != NO_AREA) & (lift > 1))
    scored = candidates.withColumn(
        "score", col("databases") * col("weight") * log(lift)
    )
    top_words = top_per_group(
        scored, ["area_id"], [desc("score"), "word"], KEYWORDS_PER_AREA, "place"
    )
    top_score = F.max("score").over(Window.partitionBy("area_id"))
    top_words = top_words.withColumn("share", col("score") / top_score).filter(
        col("share") >= MIN_SCORE_SHARE
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    keywords = top_words.groupBy("area_id").agg(
        array_join(ranked_words, ", ").alias("area_words")
    )
    return sizes.join(keywords, "area_id", "left").fillna(
        DEFAULT_AREA_LABEL, "area_words"
    )


def cluster_subject_areas(
    declared: DataFrame, seed: int, area_count: int | None = None
) -> DataFrame:
    """Return every table with its ``area_id`` and the area's size and keywords (``area_words``).

    By default, the number of areas grows with the square root of the number of tables.
    """
    if area_count is not None and area_count < 2:
        raise ValueError("There must be at least two areas")
    column_words = array_distinct(
        flatten(transform(collect_set("column_name"), _words))
    )
    name_words = _words(col("table_name"))
    words = concat(flatten(array_repeat(name_words, TABLE_NAME_WEIGHT)), column_words)
    tables = materialize(
        declared.groupBy(TABLE).agg(
            name_words.alias("name_words"), words.alias("words")
        )
    )
    table_count = tables.count()
    area_count = area_count or max(2, math.isqrt(2 * table_count))
    assignments = materialize(_assign_areas(tables, table_count, area_count, seed))
    areas = materialize(_describe_areas(assignments, table_count))
    tables_with_areas = with_group_totals(
        assignments, areas, ["area_id"], "area_size", spread_by=TABLE
    )
    return tables_with_areas.select(*TABLE, "area_id", "area_size", "area_words")
