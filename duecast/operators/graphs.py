"""Root lookup and connected components, in a number of passes logarithmic in path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, greatest, least, lit

from duecast.operators.joins import lookup_join, union_all
from duecast.sources.scratch import materialize


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Follow ``parent`` links to each node's root and return ``node``, ``root`` and ``steps``.

    ``parents_df`` has one row per node that has a parent. ``root`` and ``steps`` are null for
    nodes that are in or lead to a cycle.

    Uses pointer jumping: each pass extends every unresolved path by the path of the node it has
    reached, doubling its length. Any path that leads to a root has a suffix that resolves in the
    next pass, so once a pass resolves nothing, only cycles remain.
    """
    first_hop_df = parents_df.select("node", col("parent").alias("reached"))
    non_roots_df = parents_df.select(
        col("node").alias("reached"), lit(False).alias("at_root")
    )
    paths_df = lookup_join(first_hop_df, non_roots_df, ["reached"]).select(
        "node",
        "reached",
        lit(1).cast("bigint").alias("steps"),
        col("at_root").isNull().alias("at_root"),
    )
    resolved_dfs = []
    while True:
        paths_df = materialize(paths_df.hint("rebalance", "node"), "walks")
        resolved_dfs.append(paths_df.filter("at_root"))
        unresolved_df = paths_df.filter(~col("at_root"))
        any_resolved, all_resolved = paths_df.agg(
            bool_or("at_root"), bool_and("at_root")
        ).first()
        if all_resolved or not any_resolved:
            break
        next_hop_df = union_all([*resolved_dfs[:-1], paths_df]).toDF(
            "reached", "next", "more", "at_root"
        )
        paths_df = lookup_join(
            unresolved_df.drop("at_root"), next_hop_df, ["reached"], "inner"
        ).select(
            "node",
            col("next").alias("reached"),
            (col("steps") + col("more")).alias("steps"),
            "at_root",
        )
    roots_df = union_all(resolved_dfs).select(
        "node", col("reached").alias("root"), "steps"
    )
    return roots_df.unionByName(unresolved_df.select("node"), allowMissingColumns=True)


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node connected to each ``node`` by ``a``-``b`` edges.

    Each pass links every node to its smallest lower neighbour and contracts the resulting trees.
    Fully contracted components drop out of the edge list, and no adjacency lists are collected.
    """
    contractions = []
    edges_df = _distinct_edges(edges_df)
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots_df = find_roots(parents_df).select("node", "root")
        contractions.append(roots_df)
        edges_df = _distinct_edges(
            _replace_with_root(
                _replace_with_root(edges_df, "a", roots_df).distinct(), "b", roots_df
            )
        )

    labelled_df = nodes_df.withColumn("component", col("node"))
    if not contractions:
        return labelled_df
    final_roots_df = contractions.pop()
    for prev_roots_df in reversed(contractions):
        final_roots_df = materialize(
            _replace_with_root(prev_roots_df, "root", final_roots_df).unionByName(
                final_roots_df
            ),
            "components",
        )
    return _replace_with_root(labelled_df, "component", final_roots_df)


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``a > b``, and deduplicate them."""
    non_loops_df = edges_df.filter(col("a") != col("b"))
    oriented_df = non_loops_df.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return materialize(oriented_df.distinct(), "edges")


def _replace_with_root(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    lookup_df = roots_df.select(col("node").alias(column), col("root").alias("_root"))
    joined_df = lookup_join(df, lookup_df, [column])
    return joined_df.withColumn(column, coalesce("_root", column)).select(df.columns)
