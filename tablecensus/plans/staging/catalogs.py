"""Catalog exports for external tools: the same records in four formats, each in its own subdirectory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablecensus.concurrency import run_concurrently
from tablecensus.functions.text import qualified_name
from tablecensus.model import TABLE
from tablecensus.operators.exports import column_records, entity_fields, report_text
from tablecensus.sources.documents import read_documents, write_database_documents

ENTITY_SCHEMA = "typeName string, attributes struct<name string, qualifiedName string>"


def write_catalog(records: DataFrame, catalog_dir: str) -> None:
    """Write the records (one per table) as ``documents``, ``entities``, ``column_records`` and ``reports``."""
    columns = column_records(records.select(*TABLE, "columns"))
    writes = [
        lambda: write_database_documents(
            records, f"{catalog_dir}/documents", order="record_id"
        ),
        lambda: records.select(entity_fields()).write.json(f"{catalog_dir}/entities"),
        lambda: columns.write.parquet(f"{catalog_dir}/column_records"),
        lambda: records.select(report_text()).write.text(
            f"{catalog_dir}/reports", lineSep="\n\n"
        ),
    ]
    run_concurrently(records.sparkSession, writes)


def audit_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return every record in the exported documents with its table's entity and column record counts."""
    entities = spark.read.schema(ENTITY_SCHEMA).json(
        f"{catalog_dir}/entities", recursiveFileLookup=True
    )
    entity_keys = entities.selectExpr(
        "attributes.name AS table_name", "attributes.qualifiedName AS qualified_name"
    )
    columns = spark.read.parquet(
        f"{catalog_dir}/column_records", recursiveFileLookup=True
    )
    return (
        read_documents(spark, f"{catalog_dir}/documents")
        .withColumn("qualified_name", qualified_name())
        .join(
            entity_keys.groupBy(entity_keys.columns).agg(
                count("*").alias("entity_count")
            ),
            entity_keys.columns,
            "left",
        )
        .join(
            columns.groupBy(TABLE).agg(count("*").alias("column_records")),
            TABLE,
            "left",
        )
        .fillna(0, ["entity_count", "column_records"])
        .select(*TABLE, "row_count", "last_updated", "entity_count", "column_records")
    )
