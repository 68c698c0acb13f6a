"""Classification and clustering jobs based on curated catalog metadata."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tablecensus.model import DEFAULT_SEED
from tablecensus.operators.classifier import TEST
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.operators.subject_areas import cluster_subject_areas
from tablecensus.operators.tagging import propose_tags
from tablecensus.operators.time_column_choice import choose_time_columns
from tablecensus.sources.inputs import read_input, read_inputs
from tablecensus.sources.publishing import publication
from tablecensus.sources.storage import save


def _publish_predictions(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    output_dir: str | None,
    job_name: str,
) -> DataFrame:
    """Publish the predictions and their test set accuracy, and print the accuracy."""
    correct_count_expr = count_if(col(label_col) == col(prediction_col))
    with publication(predictions.sparkSession, output_dir, job_name) as output:
        saved = save(predictions, f"{output.draft}/predictions")
        metrics = saved.filter(col("split_name") == TEST).agg(
            count("*").alias("tested"), correct_count_expr.alias("right")
        )
        total, correct = save(metrics, f"{output.draft}/accuracy").first()
    summary = (
        f"accuracy {correct / total:.1%} ({correct} of {total} held out)"
        if total
        else "nothing held out"
    )
    print(f"{job_name}: {summary}")
    return predictions.sparkSession.read.schema(saved.schema).parquet(
        f"{output.folder}/predictions"
    )


def learn_column_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = datetime(2024, 1, 10),
) -> DataFrame:
    """Train a classifier on data stewards' earlier tags and predict a tag for every landed column."""
    landed, tags, catalog = read_inputs(
        spark, data_dir, "landed_rows", "column_tags", "catalog_columns"
    )
    predictions = propose_tags(landed, tags, filter_by_schema(catalog), test_from)
    return _publish_predictions(
        predictions, "steward_tag", "predicted_tag", output_dir, "learn_column_tags"
    )


def learn_timestamp_column(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the work list and predict the last-updated timestamp column of every table."""
    work_list, catalog = read_inputs(spark, data_dir, "work_list", "catalog_columns")
    predictions = choose_time_columns(work_list, filter_by_schema(catalog))
    return _publish_predictions(
        predictions,
        "listed_column",
        "predicted_column",
        output_dir,
        "learn_timestamp_column",
    )


def table_subject_areas(
    spark: SparkSession,
    data_dir: str,
    area_count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all tables into subject areas with descriptive keywords for browsing the catalog."""
    return cluster_subject_areas(
        filter_by_schema(read_input(spark, data_dir, "catalog_columns")),
        seed,
        area_count,
    )
