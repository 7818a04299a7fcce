"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
count never grows, and a chain converges in a logarithmic number of iterations rather than one per edge. A node's
edges are only aggregated map-side or joined, so those of a high-degree node are never collected in one task.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tapledger.plans.joins import LookupTable
from tapledger.plans.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. Self-loops are dropped first.

    ``edges`` must have two non-null columns of the same orderable type. Direction and duplicates are ignored.
    """
    src_col, dst_col = edges.columns
    links = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )
    for step in cycle((_large_star, _small_star)):
        unconverged_nodes = LookupTable(_find_unconverged_nodes(links), "hub")
        if unconverged_nodes.is_empty:
            break
        links = materialize(
            step(links, unconverged_nodes).toDF("node", "other").distinct()
        )
    return (
        _symmetrize_edges(links)
        .select("node", least("node", "other").alias("component"))
        .distinct()
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return links.select(inline(array(struct("node", "other"), reversed_edge)))


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that are neither a local minimum (star centre) nor a leaf, with their minimum neighbour."""
    node_stats = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("links"))
    )
    return (
        node_stats.filter((col("least") < col("node")) & (col("links") > 1))
        .drop("links")
        .toDF("hub", "least")
    )


def _large_star(links: DataFrame, unsettled: LookupTable) -> DataFrame:
    """Reconnect each unconverged node's larger neighbours to its minimum neighbour."""
    return unsettled.join(links.toDF("node", "hub"), "left").select(
        "node", coalesce("least", "hub")
    )


def _small_star(links: DataFrame, unsettled: LookupTable) -> DataFrame:
    """Reconnect each unconverged node's other smaller neighbours to its minimum neighbour."""
    source = when(col("least") < col("other"), col("other")).otherwise(col("hub"))
    return unsettled.join(links.toDF("hub", "other"), "left").select(
        source, coalesce("least", "other")
    )
