"""Checkpointing for long-running jobs, so they can be stopped and resumed."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tablecensus.model import TABLE
from tablecensus.operators.extraction import union_all
from tablecensus.operators.fleet import (
    measure_entries,
    merge_load,
    monthly_loads,
    drop_applied_ids,
)
from tablecensus.operators.sequences import with_positions
from tablecensus.sources.inputs import SCHEMAS
from tablecensus.sources.storage import (
    Location,
    Store,
    empty_frame,
    materialize,
    save_all,
)

APPLIED_IDS_SCHEMA = "block bigint, bits bigint"
APPLIED_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint"
RESULTS_SCHEMA = (
    "entry_id bigint, database_name string, table_name string, status string, column_count int, "
    "row_count bigint, latest_time timestamp_ntz, attempt int"
)
PROFILES_SCHEMA = (
    "load_month date, database_name string, table_name string, rows_added bigint, row_count bigint, "
    "latest_time timestamp_ntz"
)


def resume_extraction(
    store: Store,
    work_list: DataFrame,
    catalog: DataFrame,
    landed: DataFrame,
    batches: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Extract pending entries in up to ``batches`` commits and return all committed results.

    The committed results double as the checkpoint, so the two can't diverge. Each attempt scans the landed rows
    once for the tables in all of its batches, skipping those of completed batches. ``stop_after`` limits the number
    of commits in this attempt.
    """
    completed_ids = store.read_all("results", RESULTS_SCHEMA).select("entry_id")
    pending, num_pending = with_positions(
        work_list.join(completed_ids, "entry_id", "left_anti"), [*TABLE, "entry_id"]
    )
    batches = min(batches, num_pending)
    if batch_ids := range(batches)[:stop_after]:
        batched = pending.withColumn(
            "batch", floor(col("position") * batches / num_pending)
        )
        entries = batched.filter(col("batch") < len(batch_ids))
        attempt = len({commit.label for commit in store.commits}) + 1
        results = materialize(
            measure_entries(entries, catalog, landed, "batch").withColumn(
                "attempt", lit(attempt)
            )
        )
        for batch_id in batch_ids:
            with store.commit(f"attempt{attempt}") as commit_dir:
                results.filter(col("batch") == batch_id).drop("batch").write.parquet(
                    f"{commit_dir}/results"
                )
    return store.read_all("results", RESULTS_SCHEMA)


def read_stored_profiles(store: Store) -> DataFrame:
    """Read all monthly profiles. Each commit covers its label's month onward, and newer commits take precedence."""
    dfs = [empty_frame(store.spark, PROFILES_SCHEMA)]
    covered_from = date.max
    for commit in reversed(store.commits):
        if (month := date.fromisoformat(commit.label)) < covered_from:
            profiles = store.spark.read.schema(PROFILES_SCHEMA).parquet(
                f"{commit.path}/profiles"
            )
            dfs.append(profiles.filter(col("load_month") < covered_from))
            covered_from = month
    return union_all(dfs)


def apply_loads(store: Store, landed: DataFrame, work_list: DataFrame) -> None:
    """Merge unprocessed rows into the stored profiles, with one commit per export month.

    The input is scanned once for all months. Applied row IDs are committed with the profiles, so each row is counted
    exactly once, even if it is redelivered or arrives late.
    """
    loads = materialize(monthly_loads(landed, work_list))
    if store.commits:
        min_block, max_block = loads.agg(F.min("block"), F.max("block")).first()
        applied_ids = store.read_all("ids", APPLIED_IDS_SCHEMA).filter(
            col("block").between(min_block, max_block)
        )
        loads = materialize(drop_applied_ids(loads, applied_ids))
    has_new_rows = col("bits") != 0
    for (month,) in sorted(
        loads.filter(has_new_rows).select("load_month").distinct().collect()
    ):
        load = loads.filter(col("load_month") == month)
        committed_months = {
            date.fromisoformat(commit.label) for commit in store.commits
        }
        profiles = merge_load(
            read_stored_profiles(store), committed_months, load, month
        )
        with store.commit(month.isoformat()) as commit_dir:
            save_all(
                commit_dir,
                profiles=profiles,
                ids=load.filter(has_new_rows).select("block", "bits"),
            )


def apply_new_files(store: Store, landed_path: str, work_list: DataFrame) -> DataFrame:
    """Process landed files added or modified since the last call and return the updated profiles."""
    spark = store.spark
    file_log = Store(store.spark, f"{store.root}/_applied")
    all_files = (
        spark.read.format("binaryFile")
        .load(landed_path, recursiveFileLookup=True)
        .drop("content")
    )
    new_files = all_files.join(
        file_log.read_all("files", APPLIED_FILES_SCHEMA), all_files.columns, "left_anti"
    )
    # Escape special characters so Spark doesn't interpret the paths as glob patterns.
    if paths := [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in new_files.collect()
    ]:
        # Set basePath to the table directory to preserve any partition columns.
        options = (
            {"basePath": landed_path}
            if Location(spark, landed_path).is_folder()
            else {}
        )
        apply_loads(
            store,
            spark.read.schema(SCHEMAS["landed_rows"])
            .options(**options)
            .parquet(*paths),
            work_list,
        )
        with file_log.commit("files") as commit_dir:
            new_files.write.parquet(f"{commit_dir}/files")
    return read_stored_profiles(store)
