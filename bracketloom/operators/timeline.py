"""Cumulative sums, lag values and row numbers over groups of any size.

A window function sorts an entire group in one task. To handle skew, oversized groups are range-partitioned
on the sort key into slices that are processed independently, then offset by the totals of the preceding
slices. Slice boundaries come from a sample and affect only load balancing, never the result.
They are literals in the plan, so a retried task assigns every row to the same slice.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from bracketloom.functions.constants import constant_array
from bracketloom.session import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.bracketloom.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Together these limit the sample size, the number of boundaries and the size of the broadcast carry-over table.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 16


class Timeline:
    """Window operations over a table in ascending order. The sort key must be unique within each group.

    The table is counted once and, if it is large, sampled for each grouping that may have oversized groups.
    """

    def __init__(self, table: DataFrame, order: Sequence[str]):
        self._table = table
        self._order = list(order)
        self._uncut: list[set[str]] = []

    def accumulate(
        self,
        df: DataFrame,
        by: Sequence[str],
        sums: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add cumulative sums and lag values within each ``by`` group. Null keys form their own group.

        Args:
            df: All rows of the table, optionally with extra columns.
            sums: SQL expressions to sum up to and including the current row; nulls count as 0.
            previous: SQL expressions to evaluate on the previous row; null for a group's first row.
        """
        sum_exprs = {
            name: F.expr(f"sum(coalesce({expr}, 0))")
            for name, expr in (sums or {}).items()
        }
        lag_exprs = {name: F.expr(expr) for name, expr in (previous or {}).items()}
        all_groups_small = self._size <= self._slice_rows or any(
            group_cols.issubset(by) for group_cols in self._uncut
        )
        bounds = [] if all_groups_small else self._cuts(by, self._slice_rows)
        if not bounds:
            self._uncut.append(set(by))
            return df.withColumns(
                _build_window_columns(self._window(by), sum_exprs, lag_exprs)
            )

        is_skewed = F.expr(
            f"xxhash64({', '.join(by)}) IN ({', '.join(sorted({str(bound.group) for bound in bounds}))})"
        )
        slice_number = self._slice_number(by, bounds)
        slice_window = self._window([*by, "_slice"])
        windowed_df = df.withColumn(
            "_slice", F.when(is_skewed, slice_number)
        ).withColumns(
            {
                **_build_window_columns(slice_window, sum_exprs, lag_exprs),
                "_opens_slice": F.row_number().over(slice_window) == 1,
            }
        )
        carryover_df = self._handovers(
            df.where(is_skewed).withColumn("_slice", slice_number),
            by,
            sum_exprs,
            lag_exprs,
        )
        join_condition = (F.col("_slice") == F.col("_handed.slice")) & (
            F.struct(*by) == F.col("_handed.group")
        )
        carryover = F.col("_handed.figures")
        is_first_row = F.col("_opens_slice")
        return (
            windowed_df.join(F.broadcast(carryover_df), join_condition, "left")
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(carryover[name], F.lit(0))
                    for name in sum_exprs
                }
            )
            .withColumns(
                {
                    name: F.when(is_first_row, carryover[name]).otherwise(F.col(name))
                    for name in lag_exprs
                }
            )
            .drop("_slice", "_opens_slice", "_handed")
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Return the table with a consecutive, zero-based row number in global sort order."""
        min_slices = min(
            4 * get_shuffle_partitions(self._table.sparkSession), MAX_SLICES
        )
        bounds = self._cuts([], min(self._slice_rows, self._size // min_slices + 1))
        sliced_df = self._table.withColumn("_slice", self._slice_number([], bounds))
        slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
        offsets = itertools.accumulate(
            (slice_sizes.get(index, 0) for index in range(len(bounds))), initial=0
        )
        offset = constant_array(offsets, "bigint")[F.col("_slice")]
        return sliced_df.withColumn(
            output_col, offset + F.row_number().over(self._window(["_slice"])) - 1
        ).drop("_slice")

    @cached_property
    def _size(self) -> int:
        return self._table.count()

    @cached_property
    def _slice_rows(self) -> int:
        configured_rows = int(
            self._table.sparkSession.conf.get(
                SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
            )
        )
        return max(configured_rows, math.ceil(self._size / MAX_SLICES))

    def _window(self, by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*by).orderBy(
            *[name for name in self._order if name not in by]
        )

    def _key(self, by: Sequence[str]) -> Column:
        return F.struct(*dict.fromkeys([*by, *self._order]))

    def _cuts(self, by: Sequence[str], rows_per_slice: int) -> list[Row]:
        """Sample sorted boundaries (``key``, ``group`` hash) about ``rows_per_slice`` rows apart. Smaller groups get none."""
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        keys_df = self._table.select(
            self._key(by).alias("key"),
            (F.xxhash64(*by) if by else F.lit(0)).alias("group"),
        )
        sample = (
            keys_df.sample(step / rows_per_slice, seed=0)
            .orderBy("key")
            .take(2 * step * MAX_SLICES)
        )
        groups = itertools.groupby(sample, lambda row: row.group)
        return [
            bound
            for _, group in groups
            for bound in itertools.islice(group, step - 1, None, step)
        ]

    def _slice_number(self, by: Sequence[str], bounds: Sequence[Row]) -> Column:
        """Count the boundaries below a row's key by binary search. Each is a slice's inclusive upper bound."""
        ((_, key_type),) = self._table.select(self._key(by)).dtypes
        boundary_keys = constant_array(
            [bound.key.asDict() for bound in bounds], key_type
        )
        steps = constant_array(
            [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
        )

        def binary_search(key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(boundary_keys, index + step - 1) < key, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        # Wrap the key in a one-element array so it is evaluated once rather than at every step.
        return F.get(F.transform(F.array(self._key(by)), binary_search), 0)

    def _handovers(
        self,
        sliced_df: DataFrame,
        by: Sequence[str],
        sum_exprs: Mapping[str, Column],
        lag_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per slice of a split group, with the cumulative sums and last values to carry into the next."""
        slice_agg_df = sliced_df.groupBy(*by, "_slice").agg(
            *[expr.alias(name) for name, expr in sum_exprs.items()],
            *[
                F.max_by(expr, F.struct(*self._order)).alias(name)
                for name, expr in lag_exprs.items()
            ],
        )
        cumulative_window = Window.partitionBy(*by).orderBy("_slice")
        values = F.struct(
            *[F.sum(name).over(cumulative_window).alias(name) for name in sum_exprs],
            *lag_exprs,
        )
        carryover = F.struct(
            F.struct(*by).alias("group"),
            (F.col("_slice") + 1).alias("slice"),
            values.alias("figures"),
        )
        return slice_agg_df.select(carryover.alias("_handed"))


def _build_window_columns(
    window: WindowSpec, sum_exprs: Mapping[str, Column], lag_exprs: Mapping[str, Column]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{name: expr.over(cumulative_window) for name, expr in sum_exprs.items()},
        **{name: F.lag(expr).over(window) for name, expr in lag_exprs.items()},
    }
