"""Streaming ingestion of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketloom.ingest.formats import (
    GAME_FILES,
    build_load_log,
    loaded_rows,
    parse_files,
    rejected_rows,
)
from bracketloom.session import create_small_df
from bracketloom.sources import filesystem
from bracketloom.sources.parquet_tables import write_by_season, write_parquet
from bracketloom.sources.workspace import persisted
from bracketloom.streaming.runner import (
    read_source_stream,
    run_available_batches,
    get_stream_folder,
)


def stream_game_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new game result file exactly once and return the load log for all files.

    The ``games``, ``quarantine`` and ``log`` tables each get one partition per micro-batch. Retries are
    idempotent: a batch replayed after an interruption has the same files and overwrites its own partitions.
    """
    folder = get_stream_folder(spark, output_dir, "game_files")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            write_by_season(
                loaded_rows(batch_df, GAME_FILES), f"{folder}/games/batch={batch_id}"
            )
            write_parquet(
                rejected_rows(batch_df), f"{folder}/quarantine/batch={batch_id}"
            )
            write_parquet(build_load_log(batch_df), f"{folder}/log/batch={batch_id}")

    parsed_df = parse_files(
        read_source_stream(spark, data_dir, "source_files"), GAME_FILES
    )
    run_available_batches(
        spark, parsed_df.writeStream.foreachBatch(write_batch), folder
    )
    log_schema = build_load_log(parsed_df).schema
    if not filesystem.exists(spark, f"{folder}/log"):
        return create_small_df(spark, [], log_schema)
    return spark.read.schema(log_schema).parquet(f"{folder}/log").drop("batch")
