"""Sources of typed tables for metadata extraction."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablecensus.sources.storage import Location


def quote_identifier(name: str) -> str:
    """Quote a name as a single Spark identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_positional_names(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rename columns by position and return the DataFrame along with its columns in order.

    Spark resolves names case-insensitively, so columns such as ``Ts`` and ``ts`` would otherwise be ambiguous.
    """
    names = [f"column_{position}" for position in range(len(df.columns))]
    return df.toDF(*names), [col(name) for name in names]


class TableSource(ABC):
    """A collection of tables accessed by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return all table names, sorted."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Load a table lazily with its inferred schema."""

    def measure(self, name: str, df: DataFrame, time_column: str | None) -> DataFrame:
        """Return one row with ``row_count`` and the ``latest`` timestamp, computed in a single scan."""
        renamed_df, columns = with_positional_names(df)
        if time_column is None:
            latest_time = lit(None).cast("timestamp_ntz")
        else:
            latest_time = F.max(columns[df.columns.index(time_column)])
        return renamed_df.agg(
            count("*").alias("row_count"), latest_time.alias("latest")
        )


class FolderSource(TableSource):
    """Tables stored at ``<folder>/<name>.<format>``, each a single file or a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark)
        self.folder = folder
        self.file_format = file_format

    def table_names(self) -> list[str]:
        suffix = f".{self.file_format}"
        visible = [
            name
            for name in Location(self.spark, self.folder).names()
            if not name.startswith(("_", "."))
        ]
        return sorted(
            name.removesuffix(suffix) for name in visible if name.endswith(suffix)
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.load(
            f"{self.folder}/{name}.{self.file_format}", format=self.file_format
        )


class CatalogSource(TableSource):
    """The tables and views of one namespace in the session's catalog."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        super().__init__(spark)
        self.namespace = namespace

    def table_names(self) -> list[str]:
        # Exclude temporary views, which have no namespace but appear in every listing.
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.namespace)
            if table.namespace
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{quote_identifier(name)}")
