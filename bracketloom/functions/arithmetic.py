"""Arithmetic with defined results for nulls, zero divisors and infinities, regardless of ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: str, divisor: str, zero_by_zero: str = "0") -> Column:
    """Divide, returning signed infinity for a zero divisor and ``zero_by_zero`` for 0 / 0. Nulls propagate."""
    zero_divisor_expr = (
        f"if(({numerator}) = 0, {zero_by_zero}, ({numerator}) * double('inf'))"
    )
    return F.expr(
        f"if(({divisor}) = 0, {zero_divisor_expr}, try_divide({numerator}, {divisor}))"
    )


def finite_or_null(value: str) -> Column:
    """Replace infinity and NaN with null. One comparison covers both because Spark orders NaN above infinity."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def total(value: str) -> Column:
    """Return a sum aggregate that yields 0 instead of null for empty or all-null input."""
    return F.expr(f"coalesce(sum({value}), 0)")


def mean_ignoring_nulls(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of ``columns``, ignoring nulls, or null if all are null."""
    sum_expr = " + ".join(f"coalesce(`{name}`, 0)" for name in columns)
    count_expr = " + ".join(f"int(`{name}` IS NOT NULL)" for name in columns)
    return F.expr(f"try_divide({sum_expr}, {count_expr})")


def pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Return the Pearson correlation, clamped to [-1, 1] to handle rounding error, or null if either variance is 0."""
    correlation = F.try_divide(covariance, F.sqrt(variance_a) * F.sqrt(variance_b))
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)
