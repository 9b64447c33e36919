"""Compute connected components by iterative graph contraction, using only aggregations and skew-safe joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    min_by,
    struct,
    xxhash64,
)

from chalkline.operators.lookup import lookup
from chalkline.scratch import materialize_and_clean_up, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node in its component) for every non-isolated node.

    ``edges`` must have columns ``a`` and ``b``. Edges are undirected; duplicates, self-loops and edges with a
    null endpoint are ignored. Each pass maps every node to a representative: the minimum among itself and its
    neighbours. The first pass orders by node ID, which resolves most small components immediately. Later passes
    order by hash, so a chain converges in logarithmically many passes. Each pass is materialized to shared storage.
    """

    def compute() -> DataFrame:
        remaining_edges = materialize(
            edges.select("a", "b").where(col("a") != col("b"))
        )
        mappings = []
        while not remaining_edges.isEmpty():
            representatives = materialize(
                _select_representatives(
                    remaining_edges, xxhash64("hub") if mappings else col("hub")
                )
            )
            mappings.append(representatives)
            remaining_edges = materialize(
                _contract_edges(remaining_edges, representatives)
            )
        if not mappings:
            return remaining_edges.toDF("node", "component")
        representatives = mappings.pop()
        for mapping in reversed(mappings):
            final_mapping = representatives.toDF("hub", "final_hub")
            joined = lookup(
                mapping, final_mapping, "hub", spread_by="node", stored=True
            )
            representatives = materialize(
                joined.select("node", coalesce("final_hub", "hub").alias("hub"))
            )
        component_ids = representatives.groupBy("hub").agg(
            F.min("node").alias("component")
        )
        return lookup(
            representatives, component_ids, "hub", "inner", spread_by="node"
        ).select("node", "component")

    return materialize_and_clean_up(edges.sparkSession, compute)


def _select_representatives(edges: DataFrame, order_by: Column) -> DataFrame:
    candidates = [
        struct(col(src).alias("node"), col(dst).alias("hub"))
        for src in "ab"
        for dst in "ab"
    ]
    return (
        edges.select(inline(array(*candidates)))
        .groupBy("node")
        .agg(min_by("hub", order_by).alias("hub"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    joined = lookup(
        edges,
        representatives.toDF("a", "hub_a"),
        "a",
        "inner",
        spread_by="b",
        stored=True,
    )
    joined = lookup(
        joined,
        representatives.toDF("b", "hub_b"),
        "b",
        "inner",
        spread_by="a",
        source=edges,
        stored=True,
    )
    contracted = joined.select(
        least("hub_a", "hub_b").alias("a"), greatest("hub_a", "hub_b").alias("b")
    )
    return contracted.where(col("a") != col("b")).distinct()
