"""Helpers for inspecting a job's physical plan and partition skew."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over a whole table": r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_steps(df: DataFrame) -> list[str]:
    plan = get_physical_plan(df)
    return [
        step
        for step, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return its scan's output row count. The plan must not contain shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
