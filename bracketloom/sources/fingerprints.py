"""Fingerprints for detecting which seasons of a source have changed.

A season's fingerprint is its row count plus the sums of three segments of the row hashes. Sums are order-independent,
so they can be computed per file and then aggregated, without rereading files that were already processed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.session import create_small_df
from bracketloom.sources import filesystem
from bracketloom.sources.schemas import OPTIONAL_COLUMNS

# Keyed by (source, season).
Fingerprints = Mapping[tuple[str, int], tuple[int, ...]]

# Bit offsets and width of the hash segments, which are narrow enough to sum trillions without overflowing 64 bits.
_PARTS = {"low": 0, "middle": 21, "high": 42}
_PART_BITS = 21
_LEDGER_SCHEMA = (
    "source string, file struct<path: string, size: bigint, modified: bigint>, "
    "season int, n_rows bigint, low bigint, middle bigint, high bigint"
)
_FILE_KEYS = ["source", "file"]


def _source_file_metadata() -> Column:
    """Return a struct identifying a row's source file. A rewritten file is treated as a new file."""
    modified = F.unix_micros("_metadata.file_modification_time").alias("modified")
    return F.struct(
        F.expr("_metadata.file_path AS path"),
        F.expr("_metadata.file_size AS size"),
        modified,
    )


def _aggregate_checksums(
    sources: Mapping[str, DataFrame], **group_cols: Column
) -> DataFrame:
    """Compute row counts and checksums per source, season and ``group_cols``, ignoring optional columns."""

    def aggregate_source(name: str) -> DataFrame:
        hash_cols = [
            column
            for column in sources[name].columns
            if column not in OPTIONAL_COLUMNS.get(name, ())
        ]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hashed_df = sources[name].withColumns(
            {"hash": F.xxhash64(*hash_cols, *map(F.isnull, hash_cols)), **group_cols}
        )
        segments = {
            segment: F.pmod(F.shiftright("hash", offset), 1 << _PART_BITS)
            for segment, offset in _PARTS.items()
        }
        grouped = hashed_df.groupBy(F.lit(name).alias("source"), *group_cols, "season")
        return grouped.agg(
            F.count("*").alias("n_rows"),
            *[F.sum(value).alias(segment) for segment, value in segments.items()],
        )

    return reduce(DataFrame.union, map(aggregate_source, sources))


def _collect_fingerprints(checksums_df: DataFrame) -> Fingerprints:
    return {
        (source, season): tuple(fingerprint)
        for source, season, *fingerprint in checksums_df.collect()
    }


def compute_fingerprints(sources: Mapping[str, DataFrame]) -> Fingerprints:
    """Compute the fingerprints of the given tables, scanning each once."""
    return _collect_fingerprints(_aggregate_checksums(sources))


class FingerprintLedger:
    """A table under ``path`` that caches per-file fingerprints to avoid rereading processed files.

    Files are keyed by path, size and modification time. A file with no matching rows is recorded with nulls.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def fingerprints(
        self, listings: Mapping[str, DataFrame], sources: Mapping[str, DataFrame]
    ) -> Fingerprints:
        """Return the same result as ``compute_fingerprints``, skipping files older than the oldest unprocessed one.

        Args:
            listings: A file scan per source, with one row per file. Must be created before the source's data scan.
            sources: Data scans of those files. Must use the same filters on every call.
        """
        file_dfs = (
            listings[name].select(
                F.lit(name).alias("source"), _source_file_metadata().alias("file")
            )
            for name in sources
        )
        files_df, (version_number, ledger_df) = (
            reduce(DataFrame.union, file_dfs),
            self._newest(),
        )
        new_files_df = files_df.join(ledger_df, _FILE_KEYS, "left_anti")
        current_df = ledger_df.join(files_df, _FILE_KEYS, "left_semi")
        if min_mtimes := dict(
            new_files_df.groupBy("source").agg(F.min("file.modified")).collect()
        ):
            mtime = F.col("_metadata.file_modification_time")
            recent_dfs = {
                name: sources[name].where(
                    mtime >= F.timestamp_micros(F.lit(min_mtimes[name]))
                )
                for name in min_mtimes
            }
            # Join on path so that a file overwritten since the listing is counted now and reread on the next call.
            checksums_df = _aggregate_checksums(
                recent_dfs, path=F.col("_metadata.file_path")
            )
            new_entries_df = (
                new_files_df.select("*", "file.path")
                .join(checksums_df, ["source", "path"], "left")
                .drop("path")
            )
            current_df = self._publish(
                version_number + 1, current_df.unionByName(new_entries_df)
            )
        return _collect_fingerprints(
            current_df.dropna(subset="n_rows")
            .groupBy("source", "season")
            .sum("n_rows", *_PARTS)
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders of previous ledger versions, which are no longer read."""
        active_folders = "versions", self._version()["folder"]
        return [
            f"{self._path}/{name}"
            for name in filesystem.list_folder(self._spark, self._path)
            if name not in active_folders
        ]

    def _version(self) -> dict:
        manifest = filesystem.read_version(self._spark, self._path)
        return json.loads(manifest) if manifest else {"number": 0, "folder": None}

    def _read(self, folder: str) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self._path}/{folder}")

    def _newest(self) -> tuple[int, DataFrame]:
        version_number, folder = self._version().values()
        return version_number, (
            self._read(folder)
            if folder
            else create_small_df(self._spark, [], _LEDGER_SCHEMA)
        )

    def _publish(self, version_number: int, entries_df: DataFrame) -> DataFrame:
        folder = f"v{version_number}-{uuid.uuid4().hex}"
        entries_df.hint("rebalance").write.parquet(f"{self._path}/{folder}")
        filesystem.publish_version(
            self._spark,
            self._path,
            version_number,
            json.dumps({"number": version_number, "folder": folder}),
        )
        return self._read(folder)
