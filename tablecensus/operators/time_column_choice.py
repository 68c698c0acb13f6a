"""Predicts which temporal column holds a table's last-modified time, using the work list as training labels."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

from tablecensus.functions.text import split_identifier
from tablecensus.functions.types import is_temporal_native_type
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.classifier import (
    CONFIDENCE_DIGITS,
    TEST,
    TRAIN,
    feature_token,
    with_probabilities,
)
from tablecensus.operators.declarations import declared_columns, declared_tables
from tablecensus.operators.sequences import with_positions
from tablecensus.sources.storage import materialize

TRAIN_SHARE = Fraction(7, 10)

# Character n-grams let the model generalize across related words, e.g. 'modified' and 'modification'.
NGRAM_SIZE = 4


def _labels_from_work_list(
    work_list: DataFrame, temporal_columns: DataFrame, train_share: Fraction
) -> DataFrame:
    """Label each table from its first entry that names a temporal column. The earliest labels form the training set."""
    labels = (
        work_list.groupBy(*TABLE, col("timestamp_column").alias("column_name"))
        .agg(F.min("entry_id").alias("entry_id"))
        .join(declared_columns(temporal_columns), COLUMN_KEY)
        .groupBy(TABLE)
        .agg(
            F.min("entry_id").alias("entry_id"),
            min_by("column_name", "entry_id").alias("listed_column"),
        )
    )
    numbered, label_count = with_positions(labels, ["entry_id"])
    split = when(col("position") < int(label_count * train_share), TRAIN).otherwise(
        TEST
    )
    return numbered.select(*TABLE, "listed_column", split.alias("split_name"))


def _candidate_features() -> Column:
    name = lower("column_name")
    ngram_starts = sequence(lit(1), greatest(length(name) - NGRAM_SIZE + 1, lit(1)))
    schema_features = array(
        feature_token("name", name),
        feature_token("type", "data_type"),
        feature_token("nullable", "is_nullable"),
        feature_token("default", isnotnull("column_default")),
        feature_token("first", col("index") == 0),
        feature_token("last", col("index") == col("candidate_count") - 1),
    )
    return concat(
        schema_features,
        transform(
            split_identifier("column_name"), lambda term: feature_token("term", term)
        ),
        transform(
            ngram_starts,
            lambda start: feature_token("gram", substring(name, start, NGRAM_SIZE)),
        ),
    )


def choose_time_columns(
    work_list: DataFrame, declared: DataFrame, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Predict the timestamp column for every table that has temporal columns.

    Candidates are scored independently; ``confidence`` is the top candidate's share of its table's total odds.
    """
    temporal_columns = declared.filter(is_temporal_native_type(col("data_type")))
    tables = declared_tables(temporal_columns, "is_nullable", "column_default")
    group_keys = [*TABLE, "candidate_count", "listed_column", "split_name"]
    candidates = (
        tables.join(
            _labels_from_work_list(work_list, temporal_columns, train_share),
            TABLE,
            "left",
        )
        .fillna("unlisted", "split_name")
        .withColumn("candidate_count", size("declarations"))
        .select(*group_keys, posexplode("declarations").alias("index", "candidate"))
        .select("*", "candidate.*")
        .select(
            *group_keys, "index", "column_name", _candidate_features().alias("traits")
        )
    )
    candidates = materialize(candidates)
    # Only tables with multiple candidates provide a training signal.
    training = candidates.filter(
        (col("split_name") == TRAIN) & (col("candidate_count") > 1)
    )
    if not training.isEmpty():
        label = (col("column_name") == col("listed_column")).cast("int")
        scored = with_probabilities(
            candidates, training.withColumn("label", label), penalty=0.01
        )
        odds = (col("probabilities")[1] + 1e-12) / (col("probabilities")[0] + 1e-12)
    else:
        scored, odds = candidates, lit(1.0)
    return (
        scored.withColumn("odds", odds)
        .groupBy(group_keys)
        .agg(
            max_by("column_name", struct("odds", "index")).alias("predicted_column"),
            F.round(F.max("odds") / F.sum("odds"), CONFIDENCE_DIGITS).alias(
                "confidence"
            ),
        )
    )
