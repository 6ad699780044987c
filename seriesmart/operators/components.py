"""Connected components by the large-star and small-star steps of Kiveris et al. (2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.groups import with_group_totals
from seriesmart.sources.files import checkpoint_narrow_rows

# Takes a DataFrame, grouping keys and named aggregates, and adds the group aggregates to each row.
Aggregator = Callable[..., DataFrame]


def find_component_roots(
    links: DataFrame, totals: Aggregator = with_group_totals
) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node has no row of its own. The iteration count is logarithmic in the length of the
    longest path, and ``totals`` determines how high-degree nodes are distributed across tasks.
    """
    links = checkpoint_narrow_rows(links.distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = checkpoint_narrow_rows(step(links, totals))
    return links


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("centre", "other")
    )


def _large_star(links: DataFrame, totals: Aggregator) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = totals(_symmetrise_edges(links), ["centre"], lowest=F.min("other"))
    larger_neighbours = edges.filter(F.col("other") > F.col("centre"))
    root = F.least("centre", "lowest")
    return larger_neighbours.select(
        F.col("other").alias("node"), root.alias("root")
    ).distinct()


def _small_star(links: DataFrame, totals: Aggregator) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges = totals(links, ["node"], lowest=F.min("root"))
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(links)
        .groupBy("centre")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()
