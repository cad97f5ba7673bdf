"""Connected components of an undirected graph given as an edge DataFrame.

Labels start as vertex ids and only ever fall. In a round, every vertex takes the least
label among its neighbours, the vertex that a label names takes the least label offered
to any vertex carrying it, and every vertex then jumps to the label of its label. The
second step joins whole groups at once instead of one neighbour per round, so a chain
settles in about log2(length) rounds wherever its least id lies.

Each step is a join and a grouped ``min``; partial aggregation collapses a hub vertex
map-side, and a hot label (one huge component) is a skewed join key that adaptive
execution splits. Lineage is cut every round with a reliable checkpoint, so a lost
executor recomputes one round, not all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import store


def _next_labels(both: DataFrame, labels: DataFrame) -> DataFrame:
    neighbour = labels.select(F.col("vertex").alias("dst"), F.col("component").alias("_offer"))
    offers = both.join(neighbour, "dst").groupBy(F.col("src").alias("vertex")).agg(F.min("_offer").alias("_offer"))
    offered = labels.join(offers, "vertex", "left")
    hooks = offered.groupBy(F.col("component").alias("vertex")).agg(F.min("_offer").alias("_hook"))
    # Stored, so that the last join can split a label that many vertices carry.
    lowered = store(
        offered.join(hooks, "vertex", "left").select("vertex", F.least("component", "_offer", "_hook").alias("component"))
    )
    named = lowered.select(F.col("vertex").alias("component"), F.col("component").alias("_jump"))
    return lowered.join(named, "component", "left").select(
        "vertex", F.least("component", "_jump").alias("component")
    )


def component_rounds(edges: DataFrame) -> Iterator[DataFrame]:
    """The labels (vertex, component) after each round, until a round changes nothing."""
    both = store(
        edges.select("src", "dst").union(edges.select("dst", "src")).filter("src is not null and dst is not null").distinct()
    )
    labels = store(
        both.groupBy(F.col("src").alias("vertex")).agg(F.least("src", F.min("dst")).alias("component"))
    )
    while True:
        yield labels
        updated = store(_next_labels(both, labels))
        old = labels.withColumnRenamed("component", "_old")
        if updated.join(old, "vertex").filter(F.col("component") != F.col("_old")).isEmpty():
            return
        labels = updated


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (columns ``src``, ``dst``);
    the component is the least vertex id in it. Edges with a null end are ignored."""
    for labels in component_rounds(edges):
        pass
    return labels
