"""Exact summary statistics for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketloom.functions.arithmetic import finite_or_null
from bracketloom.operators.reshape import unpivot_numeric_columns
from bracketloom.operators.timeline import Timeline
from bracketloom.session import create_small_df
from bracketloom.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("at_or_below") > rank, F.col("value")))


def _quantile(fraction: float) -> Column:
    rank = fraction * (F.col("n_finite") - 1)
    lower = _value_at_rank(F.floor(rank))
    upper = _value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * (rank - F.floor(rank))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's counts, and the mean, standard deviation, range and exact quartiles of its finite values.

    Spark's built-in exact percentile collects a column's distinct values in one task. Here the quartiles
    are derived from cumulative value counts, which can be distributed across any number of tasks.
    """
    long_df = unpivot_numeric_columns(df, df.columns, "column_name")
    value_counts = materialize(
        long_df.groupBy("column_name", finite_or_null("value").alias("value")).agg(
            F.count(finite_or_null("value")).alias("n"),
            F.count("value").alias("n_values"),
            F.expr("count_if(abs(value) = double('inf')) AS n_infinite"),
        ),
        "value-counts",
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_infinite").alias("n_infinite"),
        F.sum("n").alias("n_finite"),
        F.expr("try_divide(sum(n * value), sum(n)) AS mean"),
    )
    cumulative_counts = Timeline(value_counts, ["value"]).accumulate(
        value_counts, ["column_name"], {"at_or_below": "n"}
    )
    # The column statistics are safe to broadcast: they have one row per column.
    profiles = (
        cumulative_counts.drop("n_values", "n_infinite")
        .join(F.broadcast(column_stats), "column_name")
        .groupBy(*column_stats.columns)
        .agg(
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), n_finite - 1)) AS std"
            ),
            F.min("value").alias("min_value"),
            *[_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
            F.max("value").alias("max_value"),
        )
        .drop("n_finite")
    )
    names_df = create_small_df(df.sparkSession, zip(df.columns), "column_name string")
    return names_df.join(profiles, "column_name", "left").fillna(
        0, ["n_values", "n_infinite"]
    )


def approximate_quartiles(column: Column | str) -> list[Column]:
    """Return aggregate expressions for the quartiles, from one small sketch: observed values within 0.2% rank error."""
    percentiles = F.percentile_approx(column, list(QUARTILES.values()), 500)
    return [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]
