"""Generate all pairs of a group's members, for jobs that output the pairs themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.operators.joins import skew_safe_join
from bracketloom.session import get_shuffle_partitions

MEMBERS_PER_BLOCK = 256


def generate_pairs(
    df: DataFrame,
    group_keys: Sequence[str],
    member_column: str,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return one row per group and unordered pair of distinct members, as ``low`` and ``high``.

    Duplicate rows are aggregated before pairing: ``copies`` is the number of input row pairs that
    an output row represents. Each group is hashed into blocks according to its size, and each pair
    of blocks has its own join key, so a large group is spread across all tasks.
    """
    members = df.groupBy(*group_keys, member_column).agg(F.count("*").alias("copies"))
    block_counts = members.groupBy(*group_keys).agg(
        F.least(F.ceil(F.sum("copies") / members_per_block), F.count("*")).alias(
            "blocks"
        )
    )
    blocked_df = skew_safe_join(members, block_counts, group_keys, "inner").withColumns(
        {
            "own_block": F.pmod(F.xxhash64(member_column), F.col("blocks")),
            "met_block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    join_keys = [*group_keys, "low_block", "high_block"]

    def prepare_join_side(side: str, other_side: str) -> DataFrame:
        renames = {
            member_column: side,
            "copies": f"{side}_copies",
            "own_block": f"{side}_block",
            "met_block": f"{other_side}_block",
        }
        # An explicit partition count stops AQE from coalescing partitions, which are small only before the join.
        return (
            blocked_df.drop("blocks")
            .withColumnsRenamed(renames)
            .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        )

    return (
        prepare_join_side("low", "high")
        .join(prepare_join_side("high", "low"), join_keys)
        .where(F.col("low") < F.col("high"))
        .select(
            *group_keys,
            "low",
            "high",
            (F.col("low_copies") * F.col("high_copies")).alias("copies"),
        )
    )
