"""Scratch tables and atomic commits on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecensus.concurrency import run_concurrently

CHECKPOINT_DIR = "spark.checkpoint.dir"
MARKER_FOLDER = "_committed"

# Label for compaction commits, which consolidate earlier commits' data for some tables and add no new data.
MERGED = "merged"

_scratch_root: ContextVar[str | None] = ContextVar("scratch_root", default=None)


class Location:
    """A path on any file system that Spark can write to (HDFS, object stores, local disk)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._hadoop.Path(f"{self.address}/{name}")
        return child

    @property
    def address(self) -> str:
        """The fully qualified path, valid on any node in the cluster."""
        return self._files.makeQualified(self._path).toString()

    def beside(self, suffix: str) -> "Location":
        """Return the hidden sibling path ``.<name>.<suffix>``."""
        return self / f"../.{self.address.rpartition('/')[2]}.{suffix}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def walk(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files under this directory."""
        for name in self.names():
            child = self / name
            yield from (
                (f"{name}/{path}" for path in child.walk())
                if child.is_folder()
                else [name]
            )

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def remove(self) -> None:
        """Recursively delete this path if it exists."""
        self._files.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"{self.address} can't be moved to {target.address}")

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target`` without overwriting."""
        remove_source = overwrite = False
        self._hadoop.FileUtil.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            remove_source,
            overwrite,
            self._settings,
        )

    def replace_with(self, source: "Location") -> None:
        """Overwrite this file with ``source`` via a temporary sibling, so it stays intact until the copy completes."""
        if self.is_folder():
            raise IsADirectoryError(
                f"{self.address} is a folder, but a file is to be written"
            )
        temp_file = self.beside(uuid.uuid4().hex)
        source.copy_to(temp_file)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileUtil.rename(
            self._files, temp_file._path, self._files.makeQualified(self._path), options
        )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablecensus-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tablecensus/{app_id}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the ``with`` block and delete it on exit.

    DataFrames built in the block may read from that directory, so they must be consumed before exit. Scratch tables
    created outside a scope stay in the shared directory, as there is no way to know when their readers are done.
    """
    scope_dir = new_folder(spark, "scope")
    token = _scratch_root.set(scope_dir)
    try:
        yield
    finally:
        _scratch_root.reset(token)
        Location(spark, scope_dir).remove()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the current job's temporary data."""
    root = _scratch_root.get()
    return f"{root}/{uuid.uuid4().hex}" if root else new_folder(spark, "scratch")


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are launched."""
    return spark.createDataFrame([], schema).limit(0)


def save(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_all(folder: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Save the DataFrames concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(frames.values())).sparkSession
    saved_dfs = run_concurrently(
        spark,
        [partial(save, frame, f"{folder}/{name}") for name, frame in frames.items()],
    )
    return dict(zip(frames, saved_dfs))


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    The table survives executor loss, and its file sizes give Spark accurate statistics for join planning.
    """
    return save(frame, scratch_folder(frame.sparkSession))


class IterationCheckpoint:
    """Checkpoint for an iterative job that retains only the latest iteration's state."""

    def __init__(self) -> None:
        self._own_table: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, then delete the previous checkpoint."""
        spark = frame.sparkSession
        previous_path, self._own_table = self._own_table, scratch_folder(spark)
        saved_df = save(frame, self._own_table)
        if previous_path:
            Location(spark, previous_path).remove()
        return saved_df


class Commit(NamedTuple):
    """A completed write to a ``Store``."""

    number: int
    label: str
    path: str


class Store:
    """A directory of numbered, atomic commits.

    Each commit writes to a new subdirectory and becomes visible once an empty marker of the same name exists
    in ``_committed``. Nothing is overwritten, so a failed run leaves the last good output in place,
    and a job can read one commit while writing the next. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.commits = [
            self._named(name)
            for name in Location(spark, f"{root}/{MARKER_FOLDER}").names()
        ]
        self._own_commits: list[Commit] = []

    def _named(self, name: str) -> Commit:
        number, _, label = name.split("-", 2)
        return Commit(int(number), label, f"{self.root}/{name}")

    @property
    def latest(self) -> Commit | None:
        return self.commits[-1] if self.commits else None

    @property
    def live_commits(self) -> list[Commit]:
        """The commits from the latest compaction onward, or all commits if there has been no compaction."""
        start = max(
            (
                index
                for index, commit in enumerate(self.commits)
                if commit.label == MERGED
            ),
            default=0,
        )
        return self.commits[start:]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in reversed(self.commits))

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield a directory to write to, and commit it if the ``with`` block succeeds."""
        number = self.latest.number + 1 if self.latest else 1
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}-{label}"
        yield f"{self.root}/{name}"
        Location(self.spark, f"{self.root}/{MARKER_FOLDER}/{name}").touch()
        self.commits.append(self._named(name))
        self._own_commits.append(self.latest)

    def release_merged(self, tables: Sequence[str]) -> None:
        """Delete the data this instance wrote for ``tables`` before the last two compactions.

        Data superseded only by the latest compaction is retained for in-flight readers.
        """
        compactions = [
            commit.number for commit in self.commits if commit.label == MERGED
        ]
        while (
            len(compactions) > 1
            and self._own_commits
            and self._own_commits[0].number < compactions[-2]
        ):
            expired_commit = self._own_commits.pop(0)
            for table in tables:
                Location(self.spark, f"{expired_commit.path}/{table}").remove()

    def read_latest(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table's latest snapshot. If ``schema`` is given, an empty store returns no rows."""
        return self._read(table, schema, self.commits[-1:])

    def read_all(self, table: str, schema: str | None = None) -> DataFrame:
        """Read an append-only table across commits. If ``schema`` is given, an empty store returns no rows."""
        return self._read(
            table, schema, [commit for commit in self.commits if commit.label != MERGED]
        )

    def read_live(self, table: str, schema: str | None = None) -> DataFrame:
        """Like ``read_all``, but scan fewer files. The table must be included in compaction commits."""
        return self._read(table, schema, self.live_commits)

    def _read(self, table: str, schema: str | None, commits: list[Commit]) -> DataFrame:
        if not commits and not schema:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        if not commits:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{commit.path}/{table}" for commit in commits))


def open_store(spark: SparkSession, output_dir: str | None, label: str) -> Store:
    """Open the store at ``output_dir``, or a new store in the shared directory if none is given."""
    return Store(spark, output_dir or new_folder(spark, label))
