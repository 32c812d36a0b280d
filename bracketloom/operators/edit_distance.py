"""An exact edit-distance join that uses blocking to avoid a cross join.

If a name is split into k + 1 segments, k edits leave at least one intact and near its original position (Li et al.,
"Pass-Join", 2011). Names and queries that share such a segment form a block. Common segments such as "academy"
produce blocks too large to compare pairwise. The same property holds for the remainder of both strings once the
shared segment is removed, so oversized blocks are split recursively until they need few comparisons per string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.operators.joins import skew_safe_join
from bracketloom.sources.workspace import materialize

COMPARISONS_PER_TEXT = 32


def _block_by_length(queries: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """Build the initial blocks: names of length ``size``, and queries whose length is within ``edits`` of it."""
    texts = queries.withColumn("is_query", F.lit(True)).unionByName(
        names.withColumn("is_query", F.lit(False))
    )
    tolerance = F.when(F.col("is_query"), edits).otherwise(0)
    exploded_df = texts.withColumn(
        "size",
        F.explode(
            F.sequence(F.length("text") - tolerance, F.length("text") + tolerance)
        ),
    )
    return exploded_df.select(
        "text",
        "is_query",
        F.xxhash64("size").alias("block"),
        "size",
        F.col("text").alias("rest"),
    )


def _split_blocks_by_segment(blocked_df: DataFrame, edits: int) -> DataFrame:
    """Assign each string to a sub-block per segment of ``rest`` that a match might share, and remove that segment.

    At least one intact segment has no more edits before it than segments before it, and likewise after it. This
    bounds how far it can have shifted in a query.
    """
    segments = blocked_df.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(edits)))
    ).selectExpr(
        "*",
        f"int(segment * size div {edits + 1}) AS start",
        f"int((segment + 1) * size div {edits + 1} - segment * size div {edits + 1}) AS width",
        f"if(is_query, greatest(-segment, length(rest) - size - ({edits} - segment)), 0) AS least_shift",
        f"if(is_query, least(segment, length(rest) - size + ({edits} - segment)), 0) AS greatest_shift",
    )
    shifted_df = segments.withColumn(
        "at", F.expr("explode(sequence(start + least_shift, start + greatest_shift))")
    )
    return shifted_df.selectExpr(
        "text",
        "is_query",
        "xxhash64(block, segment, substr(rest, at + 1, width)) AS block",
        "size - width AS size",
        "left(rest, at) || substr(rest, at + width + 1) AS rest",
    )


def candidate_matches(
    queries: DataFrame, names: DataFrame, edits: int, comparisons: int
) -> DataFrame:
    """Return the (query, name) pairs that share a block: a superset of those within ``edits``, possibly duplicated.

    Splitting stops once a block needs at most ``comparisons`` per string, or its names have at most ``edits``
    characters remaining. Each split removes a fraction of the remainder, so even long strings need few iterations.
    """
    blocked_df = _block_by_length(queries, names, edits)
    final_dfs = []
    n_queries = F.count_if("is_query").cast("double")
    n_names = F.count_if(~F.col("is_query"))
    is_oversized = (n_queries * n_names > comparisons * (n_queries + n_names)) & (
        F.max("size") > edits
    )
    while True:
        blocks = (
            blocked_df.groupBy("block")
            .agg(F.when(n_queries * n_names > 0, is_oversized).alias("crowded"))
            .dropna()
        )
        blocked_df = materialize(
            skew_safe_join(blocked_df, blocks, ["block"], "inner"), "blocked-texts"
        )
        final_dfs.append(blocked_df.where(~F.col("crowded")))
        if blocked_df.where("crowded").isEmpty():
            break
        blocked_df = _split_blocks_by_segment(
            blocked_df.where("crowded"), edits
        ).distinct()
    texts = reduce(DataFrame.union, final_dfs)
    blocked_queries = texts.where("is_query").select(
        "block", F.col("text").alias("query")
    )
    return blocked_queries.join(
        texts.where("NOT is_query").select("block", F.col("text").alias("name")),
        "block",
    ).drop("block")


def edit_distance_join(
    queries: DataFrame,
    names: DataFrame,
    edits: int,
    comparisons: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return the distinct (``query``, ``name``) pairs whose Levenshtein ``distance`` is at most ``edits``.

    Each input has a single string column. An edit inserts, deletes or replaces one code point. Nulls never match.
    ``comparisons`` affects performance only.
    """
    queries, names = (df.toDF("text").dropna().distinct() for df in (queries, names))
    distance = F.levenshtein("query", "name", edits).alias("distance")
    return (
        candidate_matches(queries, names, edits, comparisons)
        .select("*", distance)
        .where("distance >= 0")
        .distinct()
    )
