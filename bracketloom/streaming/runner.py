"""Run a streaming query from its checkpoint."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bracketloom.session import create_small_df
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.season_table import MAX_PARTS, SeasonTable
from bracketloom.sources.workspace import resolve_output_folder

FILES_PER_BATCH_SETTING = "spark.bracketloom.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_FEED_NAME = "stream"
_STREAM_ID = "stream_id"

Transform = Callable[[DataFrame], DataFrame]


def read_source_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table as a streaming DataFrame with its declared schema."""
    files_per_batch = int(
        spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    )
    return Archive(spark, data_dir).stream(table, files_per_batch)


def get_stream_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the folder that holds a stream's outputs and checkpoint."""
    return f"{resolve_output_folder(spark, output_dir)}/{name}"


def _validate_checkpoint(
    spark: SparkSession, folder: str, last_batch_id: int | None
) -> None:
    """Check that a stream's checkpoint matches its outputs, or tag both with a shared id if the stream is new.

    Without its checkpoint, a stream restarts at batch id 0 and the sink would skip new batches as duplicates.
    """
    marker_paths = [f"{folder}/progress/{_STREAM_ID}", f"{folder}/{_STREAM_ID}"]
    if set(filesystem.list_folder(spark, folder)) <= {"progress", _STREAM_ID}:
        if filesystem.list_folder(spark, f"{folder}/progress/commits"):
            raise SourceError(
                f"The stream at {folder} has lost its outputs. Start it anew in another folder."
            )
        stream_id = uuid.uuid4().hex
        for path in marker_paths:
            filesystem.write_text(spark, path, stream_id)
        return
    stream_ids = {
        filesystem.read_text(spark, path) if filesystem.exists(spark, path) else None
        for path in marker_paths
    }
    required_file = "metadata" if last_batch_id is None else f"offsets/{last_batch_id}"
    if len(stream_ids) > 1 or not filesystem.exists(
        spark, f"{folder}/progress/{required_file}"
    ):
        raise SourceError(
            f"The stream at {folder} has lost its progress. Restore that, or start in another folder."
        )


def run_available_batches(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    last_batch_id: int | None = None,
) -> None:
    """Process all available data in micro-batches, resuming from the checkpoint in ``folder``.

    Raises:
        SourceError: If the checkpoint doesn't match the outputs, which hold the batches up to ``last_batch_id``.
    """
    _validate_checkpoint(spark, folder, last_batch_id)
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class LiveTable:
    """A table updated incrementally from a stream. All state lives in the table, so the executors are stateless.

    Attributes:
        summarize: Aggregates a micro-batch into one table row per key.
        combine: Merges rows with the same key into one.
    """

    name: str
    summarize: Transform
    combine: Transform

    def open(self, spark: SparkSession, output_dir: str) -> SeasonTable:
        """Open the underlying table for reading, fetching changes or compaction."""
        return SeasonTable(
            spark,
            f"{get_stream_folder(spark, output_dir, self.name)}/table",
            self.combine,
        )

    def keep_current(self, stream_df: DataFrame, output_dir: str | None) -> DataFrame:
        """Merge each new micro-batch into the table and return the table's rows.

        The merge is idempotent: the last batch id is committed atomically with the rows, so a batch that is
        replayed after a restart is not counted twice.
        """
        spark = stream_df.sparkSession
        output_dir = resolve_output_folder(spark, output_dir)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.open(batch_df.sparkSession, output_dir).merge(
                self.summarize(batch_df), _FEED_NAME, batch_id
            )

        table = self.open(spark, output_dir)
        folder = get_stream_folder(spark, output_dir, self.name)
        run_available_batches(
            spark,
            stream_df.writeStream.foreachBatch(merge_batch),
            folder,
            table.version().feeds.get(_FEED_NAME),
        )
        table.compact(MAX_PARTS)
        return (
            table.read()
            if table.version().number
            else self.summarize(create_small_df(spark, [], stream_df.schema))
        )
