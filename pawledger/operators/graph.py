"""Connected components and transitive closure, in a number of iterations that grows with the log of the graph size.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor costs at most one
iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from pawledger.functions.core import explode_structs, make_struct
from pawledger.operators.joins import look_up
from pawledger.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node in it. That smallest node has no row of its own.

    ``edges`` must have two non-null columns of the same orderable type. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
    collects a node's adjacency list, and the number of edges never grows.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    oriented_edges = materialize(
        pairs.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = [
        make_struct(node="high", leads_down=lit(True)),
        make_struct(node="low", leads_down=lit(False)),
    ]
    is_unconverged = (count("*") > 1) & bool_or("leads_down")
    nodes = (
        edges.select(explode_structs(endpoints))
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()


def _with_min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )
    return look_up(edges, min_neighbours, [node_column])


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    return (
        _with_min_neighbour(edges, "low")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct ``start`` and ``end`` of every directed path of one or more edges. Cycles are supported.

    Each iteration self-joins the paths found so far, doubling the maximum path length covered.
    """
    paths = materialize(edges.toDF("start", "end").dropna().distinct())
    previous_count = 0
    while (path_count := paths.count()) > previous_count:
        extended_paths = (
            paths.toDF("start", "via")
            .join(paths.toDF("via", "end"), "via")
            .select("start", "end")
        )
        paths = materialize(paths.union(extended_paths).distinct())
        previous_count = path_count
    return paths
