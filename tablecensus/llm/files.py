"""Binary file I/O from within tasks, on any file system Arrow supports (HDFS, S3, GCS, mounts)."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tablecensus.sources.storage import Location

BUFFER_BYTES = 1 << 20


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style location to an Arrow file system and path."""
    prefix, path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)?(.*)", location, re.DOTALL
    ).groups()
    if prefix is None:
        return FileSystem.from_uri(os.path.abspath(path))
    return FileSystem.from_uri(prefix.replace("s3a:", "s3:") + quote(path))


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder. Raise if it is not empty; it is never cleared."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    return location.address


def open_file(location: str) -> pa.NativeFile:
    fs, path = _resolve(location)
    return fs.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    fs, path = _resolve(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
