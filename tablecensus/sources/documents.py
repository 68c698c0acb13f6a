"""Read and write metadata records as ordered, indented JSON for catalog tools, or as JSON Lines for bulk use."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    row_number,
    sha2,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from tablecensus.functions.json_text import (
    indented_array,
    indented_object,
    to_json_string,
)
from tablecensus.functions.times import to_utc_ntz
from tablecensus.model import RECORD_SCHEMA, RECORD_FIELDS
from tablecensus.settings import shuffle_partitions
from tablecensus.sources.inputs import SCHEMAS
from tablecensus.sources.publishing import is_published
from tablecensus.sources.storage import Location, scratch_folder

DOCUMENT_FILE_NAME = "metadata_staging.json"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _serialize_record() -> Column:
    """Serialize a record as a JSON array element. A null field fails the write, since loaders would reject it."""

    def serialize_column(entry: Column) -> Column:
        return indented_object(
            {key: to_json_string(entry[key]) for key in ("column_name", "data_type")},
            depth=3,
        )

    fields = {
        "database_name": to_json_string(col("database_name")),
        "table_name": to_json_string(col("table_name")),
        "row_count": col("row_count"),
        "last_updated": to_json_string(col("last_updated")),
        "columns": indented_array(transform("columns", serialize_column), depth=2),
    }
    is_complete = reduce(and_, map(isnotnull, RECORD_FIELDS))
    incomplete_error = raise_error(
        format_string("The record of table %s is incomplete", "table_name")
    )
    return when(is_complete, indented_object(fields, depth=1)).otherwise(
        incomplete_error
    )


def _document_lines(
    records: DataFrame, document_key: Column, order: str, writers: int
) -> DataFrame:
    """Return the serialized records in file order, with array brackets and commas added.

    Each file is written by one task, but a document is never held as a single value: records are serialized
    in parallel before the shuffle, and the writer streams them to disk from a sort that can spill.
    """
    document_window = Window.partitionBy("document").orderBy(order)
    prefix = when(lag(order).over(document_window).isNull(), "[\n").otherwise("")
    suffix = when(lead(order).over(document_window).isNull(), "\n]").otherwise(",")
    return (
        records.select(
            document_key.alias("document"), order, _serialize_record().alias("text")
        )
        .repartition(writers, "document")
        .select("document", order, concat(prefix, "text", suffix).alias("value"))
        .sortWithinPartitions("document", order)
        .drop(order)
    )


def write_document(records: DataFrame, path: str, order: str) -> None:
    """Write one work list's records to ``path`` as a JSON array, overwriting any existing file.

    The target is replaced only after the whole document has been written.
    """
    spark = records.sparkSession
    temp_dir = scratch_folder(spark)
    _document_lines(records, lit("all"), order, writers=1).write.partitionBy(
        "document"
    ).text(temp_dir)
    partition_dir = f"{temp_dir}/document=all"
    if not Location(spark, partition_dir).is_folder():
        spark.range(0, 1, 1, 1).select(lit("[]")).write.text(partition_dir)
    [part_file] = [
        name
        for name in Location(spark, partition_dir).names()
        if name.startswith("part-")
    ]
    Location(spark, path).replace_with(Location(spark, f"{partition_dir}/{part_file}"))


def write_database_documents(records: DataFrame, folder: str, order: str) -> None:
    """Write one JSON array per database, each in a ``document=<name>-<hash>`` partition directory.

    The name is sanitized to be valid on any file system, and the hash prevents collisions between sanitized names.
    """
    spark = records.sparkSession
    sanitized_name = substring(
        regexp_replace("database_name", "[^A-Za-z0-9]+", "_"), 1, 64
    )
    document_key = concat_ws("-", sanitized_name, sha2("database_name", 224))
    writers = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    _document_lines(records, document_key, order, writers).write.partitionBy(
        "document"
    ).text(folder)


def _load_recursive(
    reader: DataFrameReader, spark: SparkSession, path: str
) -> DataFrame:
    """Load all files under ``path``, capping the default listing parallelism to avoid one task per subdirectory."""
    is_unset = spark.conf.get(LISTING_PARALLELISM, None) is None
    if is_unset:
        spark.conf.set(LISTING_PARALLELISM, spark.sparkContext.defaultParallelism)
    try:
        return reader.load(path, recursiveFileLookup=True)
    finally:
        if is_unset:
            spark.conf.unset(LISTING_PARALLELISM)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a JSON file or directory, adding each record's 1-based ``position`` within its file."""
    reader = (
        spark.read.format("json")
        .schema(RECORD_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
    )
    # Each document is parsed sequentially by one task, so these ids increase in record order.
    records = _load_recursive(reader, spark, path).select(
        "*",
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("read_order"),
    )
    position = row_number().over(Window.partitionBy("file").orderBy("read_order"))
    return records.withColumn("position", position).drop("file", "read_order")


def read_staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed documents from a file or directory into the ``staging_files`` schema.

    A file's modification time is used as its extraction time. If ``path`` is a job's output directory, only the
    published documents are read.
    """
    if is_published(spark, f"{path}/documents"):
        path = f"{path}/documents"
    return _load_recursive(spark.read.format("binaryFile"), spark, path).select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_path"),
        to_utc_ntz(col("modificationTime")).alias("extracted_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def write_daily_lines(history: DataFrame, folder: str) -> None:
    """Write history records as JSON Lines, partitioned by extraction date."""
    dated_history = history.withColumn("extracted_on", col("extracted_at").cast("date"))
    # Rebalancing keeps the file count per day low while still splitting large days across tasks.
    writer = dated_history.hint("rebalance", "extracted_on").write.partitionBy(
        "extracted_on"
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)


def read_daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_daily_lines``. Filtering on ``extracted_on`` enables partition pruning."""
    schema = f"{SCHEMAS['metadata_history']}, extracted_on date"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(folder)
