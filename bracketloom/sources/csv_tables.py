"""Read and write CSV tables with lossless round trips.

Null is written as an empty field and the empty string as ``""``. Whitespace, infinities, NaN and
64-bit IDs are preserved.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from bracketloom.sources.filesystem import own_output

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as this marker, and the marker as null. With its default
# marker, the empty string, a quoted "" would become null too. U+FFFF is a Unicode noncharacter.
_NULL_MARKER = chr(0xFFFF)

ROWS_PER_FILE = 2_000_000

# CSV readers widely support gzip. Higher levels save little space on this data and take several times as long.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for CSV files with a header and standard double-quote escaping."""
    return spark.read.options(**_CSV_OPTIONS, nullValue=_NULL_MARKER)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory. A header mismatch or malformed value fails the job.

    ``multi_line`` allows newlines inside quoted fields, but makes the files
    non-splittable.
    """
    return csv_reader(spark).csv(
        path, schema, enforceSchema=False, mode="FAILFAST", multiLine=multi_line
    )


def write_csv(
    rows: DataFrame, path: str, replace: bool = True, compress: bool = False
) -> None:
    """Write a directory of CSV part files, each with a header, overwriting previous output by default.

    With ``compress`` the part files are ``.csv.gz``. They are read like uncompressed files but are not splittable.
    """
    options = _CSV_OPTIONS | _COMPRESSION_OPTIONS if compress else _CSV_OPTIONS
    with (
        own_output(rows.sparkSession, path) if replace else nullcontext("errorifexists")
    ) as mode:
        rows.write.options(**options, maxRecordsPerFile=ROWS_PER_FILE).csv(path, mode)


def save_csv(rows: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Write ``rows`` as CSV and read them back. Values must not contain newlines."""
    write_csv(rows, path, compress=compress)
    return read_csv(rows.sparkSession, path, rows.schema)
