"""Read and write delivered files as rows of file_id, folder, stage, file_name and content."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.session import create_small_df
from bracketloom.sources import filesystem
from bracketloom.sources.parquet_tables import write_parquet

_PACKED_FILE_SCHEMA = "file_id bigint, desk string, file_name string, content binary, folder string, stage int"
_MAX_NAME_LENGTH = 100

# Limit small files: every partition adds a file to write, list and open. Above this many desks, use hash buckets.
MAX_FOLDERS = 128


def _sanitize_name(name: Column) -> Column:
    """Return a filesystem-safe name: truncated, non-empty, free of special characters and not treated as hidden."""
    return F.regexp_replace(
        F.substring(name, 1, _MAX_NAME_LENGTH), r"[^A-Za-z0-9_-]|\A\z|\A_", "-"
    )


def _shared_folder_name(name: Column) -> Column:
    """Return the hash bucket folder name for a desk."""
    return F.concat(
        F.lit("desks-"), F.pmod(F.xxhash64(name), F.lit(MAX_FOLDERS)).cast("string")
    )


@dataclass(frozen=True)
class DeliveryTree:
    """Files stored as Parquet rows with their original names, partitioned as ``<root>/folder=<desk>/stage=<n>``.

    The partition count depends only on folders and stages, not on the number of files, and listing
    the files is a distributed scan. With more than ``MAX_FOLDERS`` desks, desk names are hashed into
    that many buckets, ``folder=desks-<n>``, with rows sorted by desk to keep each desk's files together.
    """

    spark: SparkSession
    root: str

    def lay_out(self, source_df: DataFrame) -> None:
        """Write the raw file contents, overwriting existing data. Large partitions are split across tasks."""
        desk_count = source_df.select("folder").distinct().count()
        folder_name_fn = (
            _shared_folder_name if desk_count > MAX_FOLDERS else _sanitize_name
        )
        keyed_df = source_df.withColumns(
            {"desk": F.col("folder"), "folder": folder_name_fn(F.col("folder"))}
        )
        sorted_df = keyed_df.hint("rebalance", "folder", "stage").sortWithinPartitions(
            "folder", "stage", "desk"
        )
        write_parquet(sorted_df, self.root, "folder", "stage")

    def files(self, folder: str | None = None) -> DataFrame:
        """Read all files, or only one desk's folder. Filtering the result by stage also prunes partitions."""
        files_df = self.spark.read.schema(_PACKED_FILE_SCHEMA).parquet(self.root)
        if folder is not None:
            desk = F.lit(folder)
            files_df = files_df.where(
                F.col("folder").isin(_sanitize_name(desk), _shared_folder_name(desk))
                & (F.col("desk") == desk)
            )
        return files_df.select(
            "file_id", F.col("desk").alias("folder"), "stage", "file_name", "content"
        )


def read_folder_files(spark: SparkSession, path: str, stage: int = 1) -> DataFrame:
    """Read the top-level, non-hidden files of an unpartitioned folder as one delivery named after the folder."""
    path = path.rstrip("/")
    file_name_col = F.substring_index("path", "/", -1).alias("file_name")
    non_empty_files_df = (
        spark.read.format("binaryFile").load(path).select(file_name_col, "content")
    )
    file_names_df = create_small_df(
        spark,
        zip(filesystem.get_input_file_names(non_empty_files_df)),
        "file_name string",
    )
    # The binaryFile reader skips zero-byte files, so recover them from the file listing.
    empty_files_df = file_names_df.join(
        non_empty_files_df.select("file_name"), "file_name", "left_anti"
    )
    return non_empty_files_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).select(
        F.xxhash64("file_name").alias("file_id"),
        F.lit(path.rsplit("/", 1)[-1]).alias("folder"),
        F.lit(stage).alias("stage"),
        "file_name",
        "content",
    )
