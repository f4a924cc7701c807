"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.skew import LookupTable
from playtally.storage.scratch import ScratchSpace


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge to a root, or a root with no outgoing edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("end", "vertex")
    ).groupBy("vertex")
    degrees = endpoints.agg(
        F.count_if(F.col("end") == 0).alias("outgoing"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("edges") > 1)).count() == 0


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no output row. Each iteration reconnects a node's smaller neighbours to the smallest
    of them, then applies pointer jumping to every edge, which halves long paths.
    The edge count never grows. To handle skew from high-degree nodes, aggregations combine their
    edges before the shuffle, and joins either avoid shuffling those edges or salt them.
    """
    edges = scratch.materialize(_orient_edges(pairs), "edges")
    while not _is_star_forest(edges):
        min_neighbours = LookupTable(
            edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"], scratch
        )
        source = F.coalesce(F.nullif("lowest", "root"), "node").alias("owner")
        rewired_edges = min_neighbours.attach(edges, spread_by="root").select(
            source, F.col("root").alias("node")
        )
        shortcut_edges = min_neighbours.attach(
            rewired_edges, spread_by="owner", how="left"
        )
        shortcut_edges = shortcut_edges.select(
            "owner", F.coalesce("lowest", "node").alias("target")
        )
        next_edges = scratch.materialize(_orient_edges(shortcut_edges), "edges")
        scratch.release(edges, min_neighbours.rows)
        edges = next_edges
    return edges
