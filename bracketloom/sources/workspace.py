"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is written there outlives any executor. Nothing is removed, because the DataFrames
that jobs return go on reading from it; each application keeps to a folder of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bracketloom.sources.parquet_tables import read_back_parquet

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bracketloom-"))
    logger.warning(
        "%s is not set; this local session works in %s",
        SHARED_FOLDER_SETTING,
        sc.getCheckpointDir(),
    )
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder so Spark's iterative algorithms can truncate lineage."""
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/bracketloom-{app_id}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared folder."""
    folder = output_dir or new_folder(spark, "output")
    if not output_dir:
        logger.info("No output folder was given; writing to %s", folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet in the shared folder and return a DataFrame backed by the written files.

    This truncates the lineage and gives Spark accurate size statistics for planning broadcast joins.
    """
    path = new_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return read_back_parquet(rows, path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder to truncate lineage. Unlike ``materialize``, this preserves partitioning."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
