"""Exact aggregations that are cheaper than their naive equivalents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    distinct: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact distinct counts of the integer ``id_column`` per key, along with sums and maxima.

    Spark's distinct count shuffles a row per id and per count. Here ids are packed into bitmaps,
    64 consecutive ids to a bucket, so most rows are combined map-side. The bucket is part of the
    shuffle key, so a hot key is also spread across tasks.

    Args:
        distinct: Maps each output name to the SQL condition under which a row's id is counted.
        sums: Maps each output name to an SQL expression to sum; nulls count as 0.
        maxima: Maps each output name to an SQL expression to take the maximum of.
    """
    bit_mask = f"shiftleft(1L, int({id_column} & 63))"
    sum_exprs = {
        name: f"bit_count(bit_or(if({condition}, {bit_mask}, 0)))"
        for name, condition in distinct.items()
    }
    sum_exprs |= {name: f"sum({value})" for name, value in (sums or {}).items()}
    max_exprs = {name: f"max({value})" for name, value in (maxima or {}).items()}
    buckets = df.groupBy(*keys, F.shiftright(id_column, 6)).agg(
        *[
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in (sum_exprs | max_exprs).items()
        ]
    )
    return buckets.groupBy(*keys).agg(
        *[F.expr(f"max({name}) AS {name}") for name in max_exprs],
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_exprs],
    )


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` values per key, plus any extra aggregates. Nulls sort lowest.

    Spark uses a sort-based aggregation for this, on both sides of the shuffle. Grouping by the keys'
    hash first lets the sort prefix resolve nearly every comparison.
    """
    grouped = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    aggregated_df = grouped.agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_greatest.*", *aggregated_df.columns[len(keys) + 2 :]
    )
