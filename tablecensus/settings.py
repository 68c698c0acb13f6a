"""Tuning settings read from the Spark session configuration."""

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tablecensus.rowsPerTask"
ROWS_PER_PARTITION = "spark.tablecensus.rowsPerPartition"
HOT_SHARE = "spark.tablecensus.hotShare"
FILES_PER_BATCH = "spark.tablecensus.filesPerBatch"
BATCHES_PER_MERGE = "spark.tablecensus.batchesPerMerge"


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows per key that a single task may always process, regardless of skew."""
    return int(spark.conf.get(ROWS_PER_TASK, "20000"))


def rows_per_partition(spark: SparkSession) -> int:
    """Return the target average rows per partition when partitioning by key, regardless of input size."""
    return int(spark.conf.get(ROWS_PER_PARTITION, "50000"))


def hot_share(spark: SparkSession) -> float:
    """Return the threshold for splitting a hot key across partitions, as a fraction of an average shuffle partition."""
    return float(spark.conf.get(HOT_SHARE, "0.5"))


def files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of new files per micro-batch, which bounds the work lost in a crash."""
    return int(spark.conf.get(FILES_PER_BATCH, "10000"))


def batches_per_merge(spark: SparkSession) -> int:
    """Return how many batches a stream appends before compaction. Higher values speed up writes but slow down reads."""
    return int(spark.conf.get(BATCHES_PER_MERGE, "24"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
