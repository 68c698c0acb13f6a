"""Streaming ingestion of staged documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablecensus.operators.staging import (
    build_file_ledger,
    validate_records,
    rejected_records,
    split_documents,
    valid_records,
)
from tablecensus.sources.storage import Store, materialize
from tablecensus.streaming.sinks import RunningTable, commit_batches

# Each file appears in only one delta, so merging is a plain union.
LEDGER = RunningTable(
    "ledger",
    "file_id bigint, status string, loaded_records bigint, rejected_records bigint, total_rows bigint",
    merge=lambda df: df,
)


def read_loaded_file_ids(batch_df: DataFrame, store: Store) -> DataFrame | None:
    """Read the ledger's file ids in the batch's id range. Ids increase with arrival, so few files are scanned."""
    if not store.commits:
        return None
    min_id, max_id = batch_df.agg(F.min("file_id"), F.max("file_id")).first()
    return (
        LEDGER.parts(store)
        .select("file_id")
        .filter(col("file_id").between(min_id, max_id))
    )


def ingest_documents(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads each new file into the records, quarantine and ledger tables in a single commit.

    The ledger has one row per loaded file, so it is also used to deduplicate redelivered files.
    """

    def build_outputs(batch_df: DataFrame) -> dict[str, DataFrame]:
        validated = materialize(
            validate_records(
                split_documents(batch_df, skipped=read_loaded_file_ids(batch_df, store))
            )
        )
        return {
            "records": valid_records(validated),
            "quarantine": rejected_records(validated),
            "ledger": build_file_ledger(validated),
        }

    return commit_batches(files, store, build_outputs, interval, running=[LEDGER])
