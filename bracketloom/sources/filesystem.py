"""Directory listing and small text file I/O on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

# Marks an output as complete and records its file, folder and byte counts.
_MARKER_FILE = "_bracketloom"

# Matches the entries that an interrupted table or model write can leave in its folder.
_OUTPUT_ENTRY_PATTERN = re.compile(
    rf"(part-|season=|folder=|__magic|\.spark-staging).*|_temporary|_SUCCESS|{_MARKER_FILE}"
    r"|data|metadata|treesMetadata|stages"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_basenames(spark: SparkSession, paths) -> list[str]:
    """Fetch the basenames of a JVM path array in bulk; one Py4J call per path would cost more than the listing."""
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return _get_basenames(
        spark,
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path)),
    )


def get_input_file_names(rows: DataFrame) -> list[str]:
    """Return the names of a DataFrame's input files, including empty files."""
    return list(map(unquote, _get_basenames(rows.sparkSession, rows._jdf.inputFiles())))


def _get_content_summary(spark: SparkSession, path: str, receipt: str = "") -> str:
    """Summarize the file, folder and byte counts under a path, excluding the marker file whose text is ``receipt``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    num_files = summary.getFileCount() - bool(receipt)
    num_bytes = summary.getLength() - len(receipt)
    return (
        f"{num_files} files, {summary.getDirectoryCount()} folders, {num_bytes} bytes"
    )


def _is_replaceable(spark: SparkSession, path: str, claim: str) -> bool:
    if exists(spark, claim):
        return all(map(_OUTPUT_ENTRY_PATTERN.fullmatch, list_folder(spark, path)))
    if exists(spark, f"{path}/{_MARKER_FILE}"):
        recorded_summary = read_text(spark, f"{path}/{_MARKER_FILE}")
        return recorded_summary == _get_content_summary(spark, path, recorded_summary)
    return not list_folder(spark, path)


@contextmanager
def own_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a save mode that overwrites a previous bracketloom output but never unrelated data.

    A previous output is identified by a completion marker that still matches its contents or, after an interrupted
    write, by the in-progress marker next to it. Any other non-empty folder, even a Spark table, makes the write fail.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    in_progress_marker = (
        f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}.writing"
    )
    if not _is_replaceable(spark, path, in_progress_marker):
        yield "errorifexists"
        return
    write_text(spark, in_progress_marker, "")
    yield "overwrite"
    write_text(spark, in_progress_marker, _get_content_summary(spark, path))
    fs.rename(
        _resolve_hadoop_path(spark, in_progress_marker)[1],
        hadoop_path.suffix(f"/{_MARKER_FILE}"),
    )


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Return whether an ``own_output`` write to this path completed."""
    return exists(spark, f"{path}/{_MARKER_FILE}")


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a Spark ML model, overwriting any previously saved one."""
    with own_output(spark, path) as mode:
        (model.write().overwrite() if mode == "overwrite" else model.write()).save(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_suffix = f".{uuid.uuid4().hex}.draft"
    write_text(spark, path + temp_suffix, text)
    if fs.exists(hadoop_path) or not fs.rename(
        hadoop_path.suffix(temp_suffix), hadoop_path
    ):
        raise FileExistsError(f"Another writer has already created {path}.")


def publish_version(spark: SparkSession, path: str, number: int, text: str) -> None:
    """Publish the manifest for one version of the table at ``path``."""
    publish_text(spark, f"{path}/versions/{number:012d}.json", text)


def read_version(
    spark: SparkSession, path: str, number: int | None = None
) -> str | None:
    """Return the manifest of the given version (the latest by default), or None if it doesn't exist."""
    suffix = ".json" if number is None else f"{number:012d}.json"
    names = [
        name for name in list_folder(spark, f"{path}/versions") if name.endswith(suffix)
    ]
    return read_text(spark, f"{path}/versions/{max(names)}") if names else None
