"""A small synthetic training set for the win model tests."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import DataFrame, SparkSession

from bracketloom.matchups.modelling import EXAMPLE_TYPES
from bracketloom.models.classifier import Boosting
from bracketloom.session import create_small_df

FAST_BOOSTING = Boosting(trees=3, least_leaf_rows=5)
FEATURES = ["strong", "weak", "gappy", "noise", "more_noise", "constant"]


def make_synthetic_games(spark: SparkSession) -> DataFrame:
    """Generate three seasons of games. The label depends on three features, one of which is often null, NaN or infinite."""
    rng, rows = Random(2), []
    for row_id in range(450):
        strong_feature, weak_feature, noise, more_noise = (
            rng.gauss(0, 1) for _ in range(4)
        )
        nullable_feature = rng.choice([None, math.nan, math.inf, -math.inf, 1.0])
        won = (
            2 * strong_feature
            + weak_feature
            + 2 * (nullable_feature == math.inf)
            + rng.gauss(0, 1)
            > 0
        )
        game = (row_id, 2020 + row_id % 3, f"m{row_id // 6}", 1, 2, float(won))
        rows.append(
            (
                *game,
                strong_feature,
                weak_feature,
                nullable_feature,
                noise,
                more_noise,
                1.0,
            )
        )
    column_types = {**EXAMPLE_TYPES, **dict.fromkeys(FEATURES, "double")}
    return create_small_df(spark, rows, ", ".join(map(" ".join, column_types.items())))
