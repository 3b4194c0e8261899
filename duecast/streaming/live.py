"""Exactly-once streaming writes to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duecast.sources.versioned import VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """A versioned table and the stream that updates it.

    Micro-batch n is committed as version n of the table. After a restart, Spark replays the incomplete batch
    with the same batch ID, and commits are idempotent, so no rows are lost or duplicated.
    """

    table: VersionedTable
    changes: DataFrame
    apply: Callable[[DataFrame, int], object]
    checkpoint: str

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with optional trigger settings, for example ``processingTime="1 minute"``."""
        writer = self.changes.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def create_versioned_table(
    df: DataFrame, folder: str, keys: Sequence[str]
) -> VersionedTable:
    return VersionedTable(df.sparkSession, folder, df.schema, keys)


def commit_batch(
    table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Commit the output of a stateful micro-batch and return the committed rows."""
    if table.has(batch_id):
        # The rows are already committed, but Spark saves the batch's state only if the batch is evaluated.
        batch_df.write.format("noop").mode("append").save()
    return table.commit(batch_id, batch_df)


def upsert_stream(updates_df: DataFrame, folder: str, keys: Sequence[str]) -> LiveTable:
    """Return a ``LiveTable`` that upserts the output of a streaming aggregation on ``keys``."""
    table = create_versioned_table(updates_df, f"{folder}/table", keys)
    return LiveTable(
        table,
        updates_df,
        lambda batch_df, batch_id: commit_batch(table, batch_df, batch_id),
        f"{folder}/checkpoint",
    )
