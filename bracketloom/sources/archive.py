"""Read the archive, a directory with one Parquet file or subdirectory per source table."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bracketloom.sources import filesystem
from bracketloom.sources.schemas import SCHEMAS, SourceError, require_columns


class TableProvider(Protocol):
    """Interface for loading source tables by name with their declared schemas."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Archive:
    """Reader for the tables at ``<folder>/<name>.parquet``. A missing table or column raises ``SourceError``."""

    spark: SparkSession
    folder: str
    checked: set[str] = field(default_factory=set, compare=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._find(name))

    def listing(self, name: str) -> DataFrame:
        """List the path, length and modificationTime of each of the table's files without reading their content."""
        return (
            self.spark.read.format("binaryFile").load(self._find(name)).drop("content")
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a streaming file source."""
        parent_dir, _, basename = self._find(name).rpartition("/")
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A file stream requires a directory or glob. The braces make the path a glob, which also matches a single file.
        return reader.parquet(f"{parent_dir}/{{{basename}}}")

    def _find(self, name: str) -> str:
        """Validate the table's columns and return its path. Otherwise a missing column would silently be read as null."""
        path = f"{self.folder}/{name}.parquet"
        if name not in self.checked:
            if not filesystem.exists(self.spark, path):
                raise SourceError.missing(name, path)
            try:
                require_columns(name, path, self.spark.read.parquet(path).columns)
            except AnalysisException as error:
                # A table with no data files yet has no schema to validate.
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
            self.checked.add(name)
        return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the archive in ``data_dir``."""
    return Archive(spark, data_dir)[name]
