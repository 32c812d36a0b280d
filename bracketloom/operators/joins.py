"""Joins structured so that adaptive query execution (AQE) can split a hot key across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.session import get_shuffle_partitions, estimate_num_partitions


def skew_safe_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``fact_df``, which may be heavily skewed on the join keys.

    Spark splits a skewed join only if both sides come straight from a shuffle, and a table just
    aggregated by the same keys doesn't. Joining on the keys' hash as well forces that shuffle.
    Whether to broadcast the lookup table instead is left to Spark's size check.
    """
    key_types = dict(fact_df.dtypes)
    lookup_keys = [f"_table_{key}" for key in keys]
    cast_exprs = [
        f"try_cast({key} AS {key_types[key]}) AS {lookup_key}"
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    key_pairs = zip(
        [f"xxhash64({', '.join(keys)})", *keys],
        [f"xxhash64({', '.join(lookup_keys)})", *lookup_keys],
    )
    join_condition = F.expr(
        " AND ".join(f"{left} = {right}" for left, right in key_pairs)
    )
    return fact_df.join(
        lookup_df.selectExpr(f"* EXCEPT ({', '.join(keys)})", *cast_exprs),
        join_condition,
        how,
    ).drop(*lookup_keys)


def pad_missing_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Append a null-filled row for each key in ``keys_df`` that is missing from ``df``.

    An inner join with the padded rows equals a left join with the original ones. Unlike the left
    join, it can be split when the hot key is in ``df``.
    """
    missing_keys = keys_df.join(
        df.select(*keys_df.columns).distinct(), keys_df.columns, "left_anti"
    )
    return df.unionByName(missing_keys, allowMissingColumns=True)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin ahead of work that is expensive relative to the input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def repartition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, deriving the number of partitions from the row count. Triggers a count action."""
    return df.repartitionByRange(
        estimate_num_partitions(df.sparkSession, df.count()), *keys
    )
