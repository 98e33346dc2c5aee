"""Connected components of an edge list, using alternating star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.frames import store
from viewrank.operators.joins import fits_broadcast, join_skewed_groups

# Number of pointer-jumping steps per iteration.
_POINTER_JUMPS = 3


def find_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of the same sortable type. Roots get no row, and self-loops and
    edges with a null endpoint are ignored. A chain of n nodes takes about log n iterations. Each
    iteration is materialized to shared storage, and no step collects a node's adjacency list.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = store(edges.filter("node != root").distinct(), "forest")
    while True:
        num_nodes, num_unconverged = _count_nodes(edges)
        if not num_unconverged:
            return edges
        edges = store(
            _compress_paths(
                _link_to_min_parent(edges, num_nodes), num_nodes
            ).distinct(),
            "forest",
        )


def merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a :func:`find_roots` result with ``new_edges`` between its component roots."""
    merged = find_roots(new_edges)
    joined_df = _join_parent("root", roots, merged, merged.count())
    return store(
        merged.union(joined_df.select("node", F.coalesce("parent", "root"))), "forest"
    )


def _link_to_min_parent(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Link each node and all of its other parents to its smallest parent (the small-star step)."""
    child = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_parent = _join_parent("node", edges, _get_min_parents(edges), num_nodes)
    return with_min_parent.select(child.alias("node"), F.col("parent").alias("root"))


def _compress_paths(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Repoint each edge to a higher ancestor by following minimum-parent pointers."""

    def materialize_if_large(df: DataFrame) -> DataFrame:
        """Materialize each step in a chain of salted joins, as each one reads its input twice."""
        return df if fits_broadcast(num_nodes) else store(df.distinct(), "paths")

    parents = materialize_if_large(_get_min_parents(edges))
    for _ in range(_POINTER_JUMPS):
        joined_df = _join_parent(
            "root", materialize_if_large(edges), parents, num_nodes
        )
        edges = joined_df.select("node", F.coalesce("parent", "root").alias("root"))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root"))


def _join_parent(
    join_key: str, edges: DataFrame, parents: DataFrame, num_nodes: int
) -> DataFrame:
    """Left join each edge to the ``parent`` of its ``join_key``, which may be heavily skewed."""
    lookup_df = parents.toDF(join_key, "parent")
    return join_skewed_groups(
        edges, lookup_df, [join_key], num_nodes, spread_by=edges.columns, how="left"
    )


def _count_nodes(edges: DataFrame) -> tuple[int, int]:
    """Count all nodes and unconverged nodes (multiple parents, or both a parent and a child)."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    is_unconverged = (F.max("is_child") == 1) & (F.count("*") > 1)
    nodes = endpoints.groupBy("end").agg(is_unconverged.alias("unsettled"))
    return nodes.agg(F.count("*"), F.count_if("unsettled")).first()
