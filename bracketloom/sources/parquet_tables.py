"""Plain Parquet outputs. Each write overwrites the previous output at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bracketloom.sources.filesystem import own_output

# Parquet stores min/max statistics per row group and page. Keeping both small lets lookups skip more data.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 1000,
}


def read_back_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Read a previously written DataFrame back from ``path`` using its schema."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows as Parquet, partitioned by the ``partition_by`` columns."""
    with own_output(rows.sparkSession, path) as mode:
        rows.write.parquet(path, mode, list(partition_by) or None)


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame backed by the written files."""
    write_parquet(rows, path)
    return read_back_parquet(rows, path)


def write_clustered(rows: DataFrame, path: str, *keys: str) -> None:
    """Write rows range-partitioned and sorted by ``keys``, so that filters on the first key read few pages."""
    with own_output(rows.sparkSession, path) as mode:
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.options(
            **_DATA_SKIPPING_OPTIONS
        ).parquet(path, mode)


def write_by_season(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by season. Rebalancing avoids small files while splitting large seasons across tasks."""
    write_parquet(rows.hint("rebalance", "season"), path, "season")


def save_by_season(rows: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by season and return a DataFrame backed by the written files."""
    write_by_season(rows, path)
    return read_back_parquet(rows, path).select(*rows.columns)
