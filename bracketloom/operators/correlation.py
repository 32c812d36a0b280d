"""Correlation statistics for every pair of variables, over pairwise-complete observations.

Observations are never exploded into one row per pair. Each task aggregates its observations, batch by
batch, into central moments per pair of variables, and only those are shuffled and merged. Central
moments are numerically stable when values are large relative to their spread.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketloom.functions.arithmetic import pearson

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_COLUMNS = ["name_a", "name_b"]
_PRODUCT_COLUMNS = ("aa", "bb", "ab")
_MOMENT_AGGREGATIONS = {
    **dict.fromkeys(["n", "distance", "sum_a", "sum_b", *_PRODUCT_COLUMNS], "sum"),
    **{"min_a": "min", "min_b": "min", "max_a": "max", "max_b": "max"},
}
_MOMENTS_SCHEMA = ", ".join(
    [
        *[f"{name} string" for name in _PAIR_COLUMNS],
        *[f"{name} double" for name in _MOMENT_AGGREGATIONS],
    ]
)


def _as_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return variable names in code point order, and an observation matrix with NaN for missing or infinite values."""
    encoded = batch["names"].flatten().dictionary_encode()
    names, column_indices = np.unique(
        encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["names"].value_lengths().to_numpy()
    )
    matrix = np.full((batch.num_rows, len(names)), np.nan)
    matrix[row_indices, column_indices[encoded.indices.to_numpy()]] = (
        batch["values"].flatten().to_numpy(zero_copy_only=False)
    )
    matrix[np.isinf(matrix)] = np.nan
    return names, matrix


def _column_pair_moments(
    column_a: np.ndarray, columns_b: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the moments of ``column_a`` (ascending, no NaN) against each of ``columns_b`` (none entirely NaN)."""
    valid_mask = ~np.isnan(columns_b)
    n = valid_mask.sum(axis=0).astype(float)
    filled_b = np.where(valid_mask, columns_b, 0.0)
    sums = {"a": np.einsum("i,ij->j", column_a, valid_mask), "b": filled_b.sum(axis=0)}
    centred = {
        "a": (column_a[:, None] - sums["a"] / n) * valid_mask,
        "b": (filled_b - sums["b"] / n) * valid_mask,
    }
    return {
        "n": n,
        "distance": np.einsum(
            "ij,ij->j", np.abs(filled_b - column_a[:, None]), valid_mask
        ),
        **{f"sum_{side}": total for side, total in sums.items()},
        **{
            x + y: np.einsum("ij,ij->j", centred[x], centred[y])
            for x, y in _PRODUCT_COLUMNS
        },
        "min_a": column_a[valid_mask.argmax(axis=0)],
        "max_a": column_a[-1 - valid_mask[::-1].argmax(axis=0)],
        "min_b": np.fmin.reduce(columns_b),
        "max_b": np.fmax.reduce(columns_b),
    }


def _batch_moments(batch: pa.RecordBatch) -> Iterator[pd.DataFrame]:
    names, matrix = _as_matrix(batch)
    valid_mask = ~np.isnan(matrix)
    for index_a, name in enumerate(names):
        row_indices = np.argsort(matrix[:, index_a])[: valid_mask[:, index_a].sum()]
        indices_b = (
            index_a
            + 1
            + np.flatnonzero(valid_mask[row_indices, index_a + 1 :].any(axis=0))
        )
        if indices_b.size:
            moments = _column_pair_moments(
                matrix[row_indices, index_a],
                matrix[row_indices].take(indices_b, axis=1),
            )
            yield pd.DataFrame({"name_a": name, "name_b": names[indices_b], **moments})


def _merge_moments(partials: pd.DataFrame) -> pd.DataFrame:
    """Merge partial moments into one row per pair, recentring the products on the pooled means."""
    totals = partials.groupby(_PAIR_COLUMNS)[["n", "sum_a", "sum_b"]].transform("sum")
    delta = {
        side: partials[f"sum_{side}"] / partials["n"]
        - totals[f"sum_{side}"] / totals["n"]
        for side in "ab"
    }
    recentred = partials.assign(
        **{
            x + y: partials[x + y] + partials["n"] * delta[x] * delta[y]
            for x, y in _PRODUCT_COLUMNS
        }
    )
    return recentred.groupby(_PAIR_COLUMNS, as_index=False).agg(_MOMENT_AGGREGATIONS)


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: list[pd.DataFrame] = []
    for batch in batches:
        partials = [*merged, *_batch_moments(batch)]
        merged = (
            [_merge_moments(pd.concat(partials, ignore_index=True))] if partials else []
        )
    for moments in merged:
        yield pa.RecordBatch.from_pandas(moments, preserve_index=False)


def pairwise_statistics(observations: DataFrame, min_range: float = 0.0) -> DataFrame:
    """Compute statistics for every pair of variables that share an observation, using finite values only.

    Args:
        observations: One row per observation, with its variables' distinct ``names`` and their
            ``values`` as parallel arrays.
        min_range: The correlation is null if either variable is constant or has a range below this.

    Returns:
        ``name_a`` and ``name_b`` in code point order, ``n``, ``mean_abs_diff`` and the Pearson
        ``correlation``.
    """
    partials = observations.select("names", "values").mapInArrow(
        _partition_moments, _MOMENTS_SCHEMA
    )
    # Each window partition holds at most one row per task.
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    delta = {
        side: F.col(f"sum_{side}") / F.col("n")
        - F.sum(f"sum_{side}").over(pair_window) / F.sum("n").over(pair_window)
        for side in "ab"
    }

    def has_sufficient_range(side: str) -> Column:
        value_range = F.max(f"max_{side}") - F.min(f"min_{side}")
        return (value_range > 0) & (value_range >= min_range)

    return (
        partials.withColumns(
            {
                x + y: F.col(x + y) + F.col("n") * delta[x] * delta[y]
                for x, y in _PRODUCT_COLUMNS
            }
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            (F.sum("distance") / F.sum("n")).alias("mean_abs_diff"),
            F.when(
                has_sufficient_range("a") & has_sufficient_range("b"),
                pearson(F.sum("ab"), F.sum("aa"), F.sum("bb")),
            ).alias("correlation"),
        )
    )
