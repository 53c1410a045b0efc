"""Chain resolution and connected components, using a number of joins logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from closebook.distributed.checkpoints import (
    checkpoint,
    checkpoint_counted,
    checkpoint_with_metrics,
)
from closebook.distributed.skew import HotKeys, broadcast_if_small


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``name -> target`` edges, one per node, to a node with a self-loop or no outgoing edge.

    Returns ``name, target, hops, settled``; ``settled`` is false for nodes that lead into a cycle.
    Uses pointer jumping: each iteration replaces a target with that target's own target, doubling
    the distance covered. It also resolves the unresolved node nearest the end of every chain, so
    an iteration that resolves nothing means only cycles remain.
    """
    is_unresolved = ~col("settled")
    chains, counts = checkpoint_with_metrics(
        edges.selectExpr(
            "name",
            "target",
            "IF(name = target, 0L, 1L) AS hops",
            "name = target AS settled",
        ),
        names=count("*"),
        open_names=count_if(is_unresolved),
    )
    unresolved_count = counts["open_names"]
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = chains.selectExpr(
            "name AS target", "struct(target, hops, settled) AS onward"
        )
        updated_chains = _skew_safe_left_join(
            chains.filter(is_unresolved), next_hops, "target", "name", counts["names"]
        ).selectExpr(
            "name",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.settled, true) AS settled",
        )
        previous_count = unresolved_count
        # Rebalance, or the union would double the partition count on every iteration.
        merged_chains = updated_chains.unionByName(chains.filter("settled")).hint(
            "rebalance"
        )
        chains, unresolved_count = checkpoint_counted(merged_chains, is_unresolved)
    return chains


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``name, root`` for each node of the ``low, high`` edges; ``root`` is its component's smallest name.

    Each iteration links every node to its smallest neighbour, contracts the resulting trees to
    their roots, and repeats on the remaining edges between different trees.
    """
    edges, edge_count = checkpoint_counted(edges.select("low", "high").distinct())
    max_nodes = 2 * edge_count
    components = None
    while edge_count:
        endpoints = edges.select(explode(array("low", "high")).alias("name"), "low")
        trees = resolve_chains(
            endpoints.groupBy("name").agg(F.min("low").alias("target"))
        )
        components = _relabel_components(components, trees, max_nodes)
        edges, edge_count = checkpoint_counted(
            _contract_edges(edges, trees, 2 * edge_count)
        )
    return (
        edges.selectExpr("high AS name", "low AS root")
        if components is None
        else components
    )


def _skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str, max_rows: int
) -> DataFrame:
    """Left join on a potentially skewed key. ``max_rows`` is an upper bound on each side's row count."""
    hot_keys = HotKeys.find(df, [join_key], row_count=max_rows)
    return hot_keys.join(
        df,
        lookup_df if hot_keys else broadcast_if_small(lookup_df, max_rows),
        spread_by,
        "left",
    )


def _relabel_components(
    components: DataFrame | None, trees: DataFrame, max_rows: int
) -> DataFrame:
    if components is None:
        return trees.selectExpr("name", "target AS root")
    joined_df = _skew_safe_left_join(
        components, trees.selectExpr("name AS root", "target"), "root", "name", max_rows
    )
    return checkpoint(joined_df.selectExpr("name", "coalesce(target, root) AS root"))


def _contract_edges(edges: DataFrame, trees: DataFrame, max_rows: int) -> DataFrame:
    edges = _skew_safe_left_join(
        edges,
        trees.selectExpr("name AS low", "target AS low_root"),
        "low",
        "high",
        max_rows,
    )
    edges = _skew_safe_left_join(
        edges,
        trees.selectExpr("name AS high", "target AS high_root"),
        "high",
        "low",
        max_rows,
    )
    return (
        edges.filter("low_root != high_root")
        .selectExpr(
            "least(low_root, high_root) AS low", "greatest(low_root, high_root) AS high"
        )
        .distinct()
    )
