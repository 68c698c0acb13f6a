"""Predicts column tags from names, declared types and value shapes, using stewards' tags as training labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    avg,
    bit_get,
    col,
    concat,
    concat_ws,
    count,
    floor,
    get,
    isnull,
    length,
    lit,
    log2,
    lower,
    mask,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tablecensus.functions.text import split_identifier
from tablecensus.functions.times import time_literal
from tablecensus.model import COLUMN_KEY
from tablecensus.operators.classifier import (
    CONFIDENCE_DIGITS,
    TEST,
    TRAIN,
    feature_token,
    with_probabilities,
)
from tablecensus.operators.declarations import declared_columns
from tablecensus.operators.landed import distinct_cells, per_table
from tablecensus.operators.stewardship import current_tags
from tablecensus.sources.storage import materialize

MAX_TAGS = 1000

# Masking maps letters to X or x and digits to n. A value's shape is the set of these tokens in its masked form.
SHAPE_TOKENS = [
    "X",
    "XX",
    "x",
    "n",
    "nnnn",
    ".nnn",
    " x",
    " X",
    " n",
    ".",
    "-",
    "@",
    "/",
    ":",
    "{",
]


def _shape_bitmask(masked: Column) -> Column:
    bits = (
        when(masked.contains(token), 1 << bit).otherwise(0)
        for bit, token in enumerate(SHAPE_TOKENS)
    )
    return sum(bits, lit(0))


def _extract_value_features(landed: DataFrame) -> DataFrame:
    """Build features from each landed column's most common value shape and that shape's mean length and cardinality."""
    shape_stats = (
        distinct_cells(landed)
        .withColumn("masked", mask("cell_text"))
        .groupBy(*COLUMN_KEY, _shape_bitmask(col("masked")).alias("look"))
        .agg(
            count("cell_text").alias("values"),
            avg(length("cell_text")).alias("length"),
            approx_count_distinct("cell_text", rsd=0.1).alias("different"),
        )
    )
    top_shape_stats = F.max(struct("values", "look", "length", "different")).alias(
        "usual"
    )
    length_bucket = floor(2 * log2(col("usual.length") + 1))
    repetition_bucket = floor(log2(try_divide("usual.values", "usual.different")) + 0.7)
    shape = col("usual.look")
    token_features = [
        when(bit_get(shape, lit(bit)) == 1, f"has={token}")
        for bit, token in enumerate(SHAPE_TOKENS)
    ]
    features = array(
        feature_token("look", shape),
        feature_token("length", concat_ws(",", shape, length_bucket)),
        feature_token("variety", concat_ws(",", shape, repetition_bucket)),
        feature_token("different", floor(log2("usual.different"))),
        *token_features,
    )
    return (
        shape_stats.groupBy(COLUMN_KEY)
        .agg(top_shape_stats)
        .select(*COLUMN_KEY, array_compact(features).alias("value_traits"))
    )


def _build_examples(
    landed: DataFrame, tags: DataFrame, declared: DataFrame, test_from: datetime
) -> DataFrame:
    is_before_cutoff = col("tagged_at") < time_literal(test_from)
    split = (
        when(isnull("tag"), "untagged").when(is_before_cutoff, TRAIN).otherwise(TEST)
    )
    terms = split_identifier("column_name")
    schema_features = array(
        feature_token("name", lower("column_name")),
        feature_token("ends", try_element_at(terms, lit(-1))),
        feature_token("type", "data_type"),
    )
    features = concat(
        "value_traits",
        schema_features,
        transform(terms, lambda term: feature_token("term", term)),
    )
    return (
        per_table(landed, _extract_value_features)
        .join(declared_columns(declared, "data_type"), COLUMN_KEY, "left")
        .join(current_tags(tags), COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            split.alias("split_name"),
            col("tag").alias("steward_tag"),
            features.alias("traits"),
        )
    )


def propose_tags(
    landed: DataFrame, tags: DataFrame, declared: DataFrame, test_from: datetime
) -> DataFrame:
    """Predict a tag for every landed column. Columns last tagged at or after ``test_from`` are held out for testing."""
    examples = materialize(_build_examples(landed, tags, declared, test_from))
    training = examples.filter(col("split_name") == TRAIN)
    known_tags = sorted(
        tag for (tag,) in training.select("steward_tag").distinct().take(MAX_TAGS + 1)
    )
    if len(known_tags) > MAX_TAGS:
        raise ValueError(f"There are more than {MAX_TAGS} different tags")

    vocabulary = lit(known_tags).cast("array<string>")
    if len(known_tags) > 1:
        labelled = training.withColumn(
            "label", array_position(vocabulary, col("steward_tag")) - 1
        )
        scored = with_probabilities(examples, labelled, penalty=0.002)
    else:
        scored = examples.withColumn(
            "probabilities", array_repeat(lit(1.0), len(known_tags))
        )
    max_probability = array_max("probabilities")
    return scored.select(
        *COLUMN_KEY,
        "split_name",
        "steward_tag",
        get(
            vocabulary,
            (array_position("probabilities", max_probability) - 1).cast("int"),
        ).alias("predicted_tag"),
        F.round(max_probability, CONFIDENCE_DIGITS).alias("confidence"),
    )
