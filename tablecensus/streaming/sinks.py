"""An exactly-once streaming sink for a ``Store``, and the incremental tables it maintains."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablecensus.settings import batches_per_merge
from tablecensus.sources.storage import MERGED, Store, save_all, scratch_scope


class RunningTable(NamedTuple):
    """A stored table to which each micro-batch appends a delta, so write cost scales with batch size.

    ``merge`` combines the rows of any number of deltas into one, and must be associative and commutative.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def parts(self, store: Store) -> DataFrame:
        return store.read_live(self.name, self.schema)

    def read(self, store: Store) -> DataFrame:
        """Read the table as of the store's latest commit."""
        return (
            self.merge(self.parts(store))
            if len(store.live_commits) > 1
            else self.parts(store)
        )


def commit_batches(
    stream: DataFrame,
    store: Store,
    build_outputs: Callable[[DataFrame], dict[str, DataFrame]],
    interval: str | None = None,
    running: Sequence[RunningTable] = (),
) -> StreamingQuery:
    """Start a query that writes the tables returned by ``build_outputs`` to the store, one commit per micro-batch.

    Without a trigger ``interval`` such as '1 minute', the query stops once it has caught up. The checkpoint is kept
    in the store, so restarting on the same store resumes where it left off. The ``running`` tables are
    compacted periodically to limit the number of files a reader has to open.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if not store.has(label):
            with scratch_scope(store.spark), store.commit(label) as commit_dir:
                save_all(commit_dir, **build_outputs(batch_df))
        if running and len(store.live_commits) > batches_per_merge(store.spark):
            with store.commit(MERGED) as commit_dir:
                save_all(
                    commit_dir, **{table.name: table.read(store) for table in running}
                )
            store.release_merged([table.name for table in running])

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
