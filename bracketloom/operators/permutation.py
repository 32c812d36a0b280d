"""Randomly permute a column across a whole table, without moving the table into a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.operators.timeline import Timeline


def _number_in_random_order(df: DataFrame, key: str, *seeds: int) -> DataFrame:
    hashed_df = df.withColumn("_draw", F.xxhash64(key, *map(F.lit, seeds)))
    return Timeline(hashed_df, ["_draw", key]).numbered("_turn").drop("_draw")


def with_permuted_column(
    df: DataFrame, key: str, input_column: str, output_column: str, seed: int = 0
) -> DataFrame:
    """Add ``output_column``, a random permutation of ``input_column`` across all rows.

    Rows are numbered in two orders derived from hashes of their unique ``key``, then joined on row number.
    The permutation therefore depends only on the keys and the seed, not on partitioning or row order.
    The keys are scanned several times, so materialize ``df`` first.
    """
    values_df = _number_in_random_order(
        df.select(key, F.col(input_column).alias(output_column)), key, seed, 0
    ).drop(key)
    return (
        _number_in_random_order(df, key, seed, 1).join(values_df, "_turn").drop("_turn")
    )
