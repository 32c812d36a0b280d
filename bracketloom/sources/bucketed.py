"""Bucketed, sorted Parquet tables. Tables with the same bucketing join and group on their keys without a shuffle."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bracketloom.sources.workspace import new_folder

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in the catalog. An external table's entry can be dropped once the plan is built.
    """
    table_name = f"bracketloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """A table layout that hashes rows on ``keys`` into ``count`` buckets and sorts each file by those keys."""

    keys: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def write_folders(self, df: DataFrame, path: str, partition_col: str) -> None:
        """Write a new table partitioned by ``partition_col``, with one file per bucket in each partition."""
        self._write(
            df.repartition(partition_col, F.pmod(F.hash(*self.keys), self.count)),
            path,
            partition_col,
        )

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        subdirs: Sequence[str] = (),
    ) -> DataFrame:
        """Read ``path``, or only the given ``subdirs``, as a single bucketed table with one task per bucket."""
        keys_sql = ", ".join(self.keys)
        path_glob = f"{path}/{{{','.join(subdirs)}}}" if subdirs else path
        location = re.sub(r"['\\]", r"\\\g<0>", path_glob)
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def materialize(self, partitioned_df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame as a bucketed table in the shared directory and read it back.

        Each task writes a file for every bucket it has rows for, so the input should come from ``deal`` or ``read``.
        """
        path = new_folder(partitioned_df.sparkSession, label)
        self._write(partitioned_df, path)
        return self.read(partitioned_df.sparkSession, partitioned_df.schema, path)

    def _write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        writer = df.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=partition_by, path=path
            )
