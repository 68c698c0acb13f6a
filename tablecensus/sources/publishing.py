"""Publish outputs to fixed paths that any tool can read, replacing the previous run's files.

A run writes its draft to a hidden sibling of the output directory. Once all writes finish, the previous run's files
are moved out and the new ones moved in. If a move fails, the earlier moves are rolled back. Superseded files are
archived in the hidden directory; nothing is deleted. Concurrent writers to a directory are not supported.

Each published subdirectory has an empty marker file whose name contains the write id. Spark includes the same id in
that write's file names, which distinguishes them from unrelated files. Unrelated files are left untouched.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablecensus.sources.storage import Location, new_folder, save_all

MARKER = "_published"
SUCCESS = "_SUCCESS"
WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

Move = tuple[Location, Location]


class Publication(NamedTuple):
    """Output paths. Each subdirectory is staged under ``draft`` by one Spark write, then published to ``folder``."""

    draft: str
    folder: str


def is_published(spark: SparkSession, path: str) -> bool:
    return any(name.startswith(MARKER) for name in Location(spark, path).names())


def _size_signature(directory: Location) -> str:
    return "%dx%d" % directory.files_and_bytes()


def _write_marker(directory: Location, owner: str) -> None:
    """Write the marker. Its file count and size identify an unchanged directory without a recursive listing."""
    id_match = next(
        filter(
            None,
            (WRITE_ID.search(path.rpartition("/")[2]) for path in directory.walk()),
        ),
        None,
    )
    file_count, size = directory.files_and_bytes()
    (
        directory
        / f"{MARKER}.{owner}.{id_match[0] if id_match else uuid.uuid4()}.{file_count + 1}x{size}"
    ).touch()


def _plan_archive_moves(
    published: Location, archive: Location, owner: str
) -> list[Move]:
    """Return the moves that archive the owner's previous files from a published subdirectory."""
    markers = [
        name for name in published.names() if name.startswith(f"{MARKER}.{owner}.")
    ]
    if not markers:
        return []
    if markers[0].endswith(f".{_size_signature(published)}"):
        return [(published, archive)]
    write_ids = [marker.split(".")[2] for marker in markers]
    owned_paths = [
        path
        for path in published.walk()
        if any(write_id in path for write_id in write_ids)
    ]
    return [
        (published / path, archive / path)
        for path in sorted(owned_paths, key=markers.__contains__)
    ]


def _plan_publish_moves(draft: Location, target: Location) -> list[Move]:
    """Return the moves that add the draft's files to the target, preserving any existing files."""
    if not target.exists():
        return [(draft, target)]
    if not (draft.is_folder() and target.is_folder()):
        raise FileExistsError(f"{target.address} is in the way of a new output")
    return [
        move
        for name in draft.names()
        if name != SUCCESS
        for move in _plan_publish_moves(draft / name, target / name)
    ]


def _swap_in_draft(
    draft: Location, output: Location, archive: Location, owner: str
) -> None:
    completed_moves: list[Move] = []

    def apply_moves(moves: list[Move]) -> None:
        for source, target in moves:
            source.move_to(target)
            completed_moves.append((source, target))

    for name in draft.names():
        _write_marker(draft / name, owner)
    try:
        for name in draft.names():
            apply_moves(_plan_archive_moves(output / name, archive / name, owner))
            apply_moves(_plan_publish_moves(draft / name, output / name))
    except BaseException:
        for source, target in reversed(completed_moves):
            target.move_to(source)
        raise


@contextmanager
def publication(
    spark: SparkSession, output_dir: str | None, label: str, owner: str = "all"
) -> Iterator[Publication]:
    """Replace subdirectories of ``output_dir`` with those staged in the ``with`` block, if it succeeds.

    Publications with different ``owner`` names (alphanumeric only) share the subdirectories, and each replaces only
    its own files. Without an ``output_dir``, output goes to a new path under the shared directory.
    """
    if not output_dir:
        folder = new_folder(spark, label)
        yield Publication(folder, folder)
        return
    output = Location(spark, output_dir)
    versions_dir = output.beside("versions")
    run_dir = (
        versions_dir
        / f"{len(versions_dir.names()) + 1:06d}-{uuid.uuid4().hex[:8]}-{label}"
    )
    yield Publication((run_dir / "draft").address, output_dir)
    _swap_in_draft(run_dir / "draft", output, run_dir / "superseded", owner)


def publish_tables(
    output_dir: str | None, label: str, **frames: DataFrame
) -> list[DataFrame]:
    """Publish the DataFrames together as Parquet tables named by keyword, and read them back."""
    spark = next(iter(frames.values())).sparkSession
    with publication(spark, output_dir, label) as output:
        save_all(output.draft, **frames)
    return [
        spark.read.schema(frame.schema).parquet(f"{output.folder}/{name}")
        for name, frame in frames.items()
    ]
