"""Path resolution and connected components, with an iteration count logarithmic in the graph's depth.

Each iteration is materialized to a table, which truncates lineage and preserves progress if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from creditflow.operators.joins import join_lookup
from creditflow.storage import materialize

_JUMPS_PER_PASS = 3


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Follow ``node`` to ``successor`` edges, at most one per node, to the terminal node of each chain.

    Returns each ``node`` with its ``final`` node and distance in ``hops``. If the path enters a cycle, both are
    null and ``loops`` is true. Uses pointer jumping: each jump adds the distance its target has already covered.
    """
    paths = materialize(
        successors.select(
            "node",
            col("successor").alias("final"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("done"),
        ),
        "paths",
    )
    stride = 1
    while True:
        unresolved = paths.filter(~col("done"))
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, paths)
        paths = materialize(
            unresolved.unionByName(paths.filter("done")).hint("rebalance"), "paths"
        )
        stride *= _JUMPS_PER_PASS + 1
        # Paths shorter than the stride are resolved. Any longer acyclic path has a suffix of stride - 1 hops.
        if paths.filter(col("done") & (col("hops") == stride - 1)).isEmpty():
            break
    is_resolved = col("done")
    return paths.select(
        "node",
        when(is_resolved, col("final")).alias("final"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("loops"),
    )


def find_component_roots(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component, given edges ``(a, b)``.

    Root nodes are omitted. Uses the alternating large-star/small-star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    directed_edges = undirected_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(
        directed_edges.filter(col("node") != col("root")).distinct(), "edges"
    )
    while True:
        star_edges = _small_star(_large_star(edges))
        edges = materialize(
            star_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved")),
            "edges",
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _jump_pointers(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    target_paths = paths.select(
        col("node").alias("final"), struct("final", "hops", "done").alias("ahead")
    )
    return join_lookup(unresolved, target_paths, ["final"]).select(
        "node",
        coalesce("ahead.final", "final").alias("final"),
        (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
        coalesce("ahead.done", lit(True)).alias("done"),
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    return join_lookup(
        edges, _find_min_neighbours(edges), {"node": col("root")}
    ).select(
        "node",
        coalesce("smallest", "root").alias("root"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = col("root") == col("smallest")
    return join_lookup(edges, _find_min_neighbours(edges), ["node"]).select(
        when(is_min_neighbour, col("node")).otherwise(col("root")).alias("node"),
        col("smallest").alias("root"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
