"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.operators.joins import skew_safe_join
from bracketloom.sources.workspace import materialize


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the given edges with one edge from each non-root node to the minimum node of its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})


def _contract_edges(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for offset in range(0, len(batch), links_per_task):
                buffer.append(batch.slice(offset, links_per_task))
                if sum(map(len, buffer)) >= links_per_task:
                    yield _to_star_edges(buffer)
                    buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    return (
        edges_df.coalesce(num_partitions)
        .mapInArrow(contract_partition, "node long, root long")
        .distinct()
    )


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(
        edges_df,
        _min_root_per_node(edges_df).withColumnRenamed("node", "root"),
        ["root"],
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(edges_df, _min_root_per_node(edges_df), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    not_converged = (F.bool_or("has_root") & (F.count("*") > 1)).alias("unsettled")
    return (
        not endpoints_df.groupBy("node").agg(not_converged).where("unsettled").count()
    )


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root node with its ``root``, the minimum node id in its connected component.

    ``edges_df`` has two id columns and is read twice. Tasks first contract ``links_per_task`` edges at a time into
    stars. Components that span tasks are merged by alternating large-star and small-star steps (Kiveris et al., 2014)
    until convergence, materializing each iteration to shared storage. Long chains take a logarithmic number of steps.
    """
    stars_df = materialize(_contract_edges(edges_df, links_per_task), "stars")
    while not _is_star_forest(stars_df):
        stars_df = materialize(_small_star(_large_star(stars_df)), "stars")
    return stars_df
