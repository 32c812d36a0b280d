"""Column expressions for parsing the raw bytes of delivered CSV files.

Spark's CSV reader applies one header to all files in a scan and silently replaces invalid
bytes. Each delivered file has its own header and must be validated individually.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?[^,]*)'


def is_utf8(content: Column) -> Column:
    """Check whether the content is valid UTF-8. Null content is treated as valid."""
    return content.isNull() | F.is_valid_utf8(content.cast("string"))


def as_utf8(content: Column) -> Column:
    """Return valid UTF-8 unchanged; otherwise transcode from Windows-1252, replacing undefined bytes with U+FFFD."""
    cp1252_specific_bytes = bytes(range(0x80, 0xA0))
    latin1_text = F.decode(content, "ISO-8859-1")
    transcoded = F.translate(
        latin1_text,
        cp1252_specific_bytes.decode("latin-1"),
        cp1252_specific_bytes.decode("cp1252", errors="replace"),
    )
    return F.when(is_utf8(content), content).otherwise(transcoded.cast("binary"))


def split_lines(content: Column) -> Column:
    """Split content into non-empty lines, removing the BOM and line endings. Invalid UTF-8 yields an empty array."""
    text = F.coalesce(F.try_validate_utf8(content.cast("string")), F.lit(""))
    return F.array_remove(F.split(text, r"\A\x{FEFF}|\r?\n"), "")


def fields_of(line: Column) -> Column:
    """Split a CSV line into fields, unquoting but not trimming them.

    An unclosed quote consumes the rest of the line. An incorrectly quoted field keeps
    its quotes so that it cannot be parsed as a number.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.rlike(rf'\A"{_QUOTED_TEXT_PATTERN}"\z'), unescaped
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_integer(field: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``. Return null on invalid input or overflow."""
    return F.when(field.rlike(r"\A-?[0-9]+\z"), field.try_cast(data_type))
