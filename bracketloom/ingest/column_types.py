"""Infer column types for files without a declared schema, in a single scan of all files.

Each value maps to a set of compatible types, and a column's set is the intersection of its values' sets.
Intersection is commutative and associative, so a large file can be split across tasks, and the schemas of many
files can be merged later without rereading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketloom.functions.csv_text import fields_of
from bracketloom.ingest.formats import chunk_lines, split_file_contents
from bracketloom.operators.joins import skew_safe_join, repartition_evenly
from bracketloom.sources.workspace import materialize

# Null markers used by the reporting desks.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Ordered from narrowest to widest. A type bitmask has one bit per type, in this order.
TYPES = ("void", "boolean", "bigint", "double", "string")

_COLUMN_KEYS = ["file_name", "column_name"]

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << TYPES.index(name) for name in type_names)


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_VALUES), field)


def _compatible_types_mask(value: Column) -> Column:
    return (
        F.when(value.isNull(), _type_bitmask(*TYPES))
        .when(
            value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
            _type_bitmask("bigint", "double", "string"),
        )
        .when(value.rlike(_DECIMAL_PATTERN), _type_bitmask("double", "string"))
        .when(value.rlike(_BOOLEAN_PATTERN), _type_bitmask("boolean", "string"))
        .otherwise(_type_bitmask("string"))
    )


def _narrowest_type(type_mask: Column) -> Column:
    return F.coalesce(
        *[
            F.when(type_mask.bitwiseAND(_type_bitmask(name)) != 0, name)
            for name in TYPES
        ]
    )


def lacks_type(type_mask: Column, type_name: Column) -> Column:
    """Return whether the named type is absent from a type bitmask."""
    return (
        F.getbit(
            type_mask, F.array_position(F.lit(list(TYPES)), type_name).cast("int") - 1
        )
        == 0
    )


def cast_to_inferred_type(field: Column, inferred_type: str) -> Column:
    """Cast a field to its column's inferred type, converting missing values to null."""
    return (
        F.lit(None)
        if inferred_type == "void"
        else _null_if_missing(field).try_cast(inferred_type)
    )


def _explode_line_chunks(files: DataFrame) -> DataFrame:
    readable = split_file_contents(files).where(F.col("fault").isNull())
    return repartition_evenly(
        readable.select(
            "file_id", "header", F.explode(chunk_lines(F.col("lines"))).alias("chunk")
        )
    )


def _parse_valid_lines() -> Column:
    """Parse a chunk's lines into arrays of fields, dropping lines with more fields than the header."""
    return F.filter(
        F.transform("chunk", fields_of),
        lambda fields: F.size(fields) <= F.size("header"),
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Return file_id, header and ``fields`` for each line of the readable files, dropping lines with extra fields."""
    return _explode_line_chunks(files).select(
        "file_id", "header", F.explode(_parse_valid_lines()).alias("fields")
    )


def infer_columns(files: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type in ``TYPES`` for each column of the readable files.

    Values are not trimmed. Short lines are padded with nulls, and repeated header lines are treated as data.
    Integers that overflow 64 bits widen a column to double, and a column with no values is void.

    Returns:
        file_id, position (1-based), column_name, inferred_type, n_rows, n_nulls, and the bitmask ``fitting_types``.
    """
    lines = _explode_line_chunks(files).select(
        "file_id", "header", F.explode_outer(_parse_valid_lines()).alias("fields")
    )
    cells = lines.select(
        "file_id", "fields", F.posexplode("header").alias("index", "column_name")
    )
    cells = cells.withColumn("value", _null_if_missing(F.get("fields", F.col("index"))))
    type_mask = F.bit_and(_compatible_types_mask(F.col("value")))
    return cells.groupBy(
        "file_id", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(
        _narrowest_type(type_mask).alias("inferred_type"),
        F.count("fields").alias("n_rows"),
        (F.count("fields") - F.count("value")).alias("n_nulls"),
        type_mask.alias("fitting_types"),
    )


def merge_columns(columns: DataFrame) -> DataFrame:
    """Merge inferred schemas by column name, returning each column's lowest position and narrowest common type."""
    inferred_type = _narrowest_type(F.bit_and("fitting_types")).alias("inferred_type")
    return columns.groupBy("column_name").agg(
        F.min("position").alias("position"), inferred_type
    )


def _most_common_types(columns: DataFrame) -> DataFrame:
    """Return the most common non-void type per file name and column name; ties go to the narrower type."""
    type_counts = (
        columns.where(F.col("inferred_type") != "void")
        .groupBy(*_COLUMN_KEYS, "inferred_type")
        .count()
    )
    tiebreaker = -F.array_position(F.lit(list(TYPES)), F.col("inferred_type"))
    return type_counts.groupBy(*_COLUMN_KEYS).agg(
        F.max_by("inferred_type", F.struct("count", tiebreaker)).alias("usual_type")
    )


def find_type_conflicts(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Find columns with values incompatible with the column's most common type across files of the same name.

    Conflicts are identified from the inferred ``columns``, so only the affected files are parsed again.

    Returns:
        file_id, file_name, position, column_name, inferred_type, usual_type, n_rows, n_misfits, and ``example``,
        the first mismatched value in byte order.
    """
    file_columns = columns.join(files.select("file_id", "file_name"), "file_id")
    with_usual_type = skew_safe_join(
        file_columns, _most_common_types(file_columns), _COLUMN_KEYS, "inner"
    )
    report_cols = [
        "file_id",
        "file_name",
        "position",
        "column_name",
        "inferred_type",
        "usual_type",
        "n_rows",
    ]
    conflicts = with_usual_type.where(
        lacks_type(F.col("fitting_types"), F.col("usual_type"))
    )
    conflicts = materialize(conflicts.select(*report_cols), "departing-columns")
    lines = data_lines(files.join(conflicts, "file_id", "left_semi")).join(
        conflicts, "file_id"
    )
    cells = lines.withColumn(
        "value", _null_if_missing(F.get("fields", F.col("position") - 1))
    )
    mismatches = cells.where(
        lacks_type(_compatible_types_mask(F.col("value")), F.col("usual_type"))
    )
    return mismatches.groupBy(*report_cols).agg(
        F.count("*").alias("n_misfits"), F.min("value").alias("example")
    )
