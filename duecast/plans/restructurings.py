"""Trace loan lineage across the IDs assigned by restructurings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    explode,
    nullif,
    when,
)

from duecast.operators.graphs import connected_components, find_roots
from duecast.operators.joins import lookup_join
from duecast.operators.records import first_per_key
from duecast.sources.scratch import materialize


def find_connected_loans(outcomes: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return each loan ID with the minimum ID and size of its connected component."""
    edge_cols = ["original_id", "obligation_id"]
    edges = outcomes.select(edge_cols).union(scoring.select(edge_cols)).toDF("a", "b")
    nodes = edges.select(explode(array("a", "b")).alias("node")).dropna().distinct()
    components = connected_components(nodes, edges).toDF("loan_id", "family_id")
    sizes = components.groupBy("family_id").agg(count("*").alias("family_size"))
    return lookup_join(components, sizes, ["family_id"]).select(
        *components.columns, "family_size"
    )


def trace_loan_origins(outcomes: DataFrame) -> DataFrame:
    """Return each loan's parent, root and number of restructurings, and flag cycles."""
    latest_edges = first_per_key(
        outcomes.filter(col("obligation_id").isNotNull()),
        ["obligation_id"],
        [col("original_id").isNull(), desc_nulls_last("period"), "seq"],
    )
    parent = nullif("original_id", "obligation_id")
    loans = materialize(
        latest_edges.select("obligation_id", parent).toDF("node", "parent"), "loans"
    )
    has_parent = col("parent").isNotNull()
    return loans.join(find_roots(loans.filter(has_parent)), "node", "left").select(
        col("node").alias("obligation_id"),
        col("parent").alias("parent_id"),
        when(has_parent, col("root")).otherwise(col("node")).alias("root_id"),
        when(has_parent, col("steps"))
        .otherwise(0)
        .cast("int")
        .alias("n_restructurings"),
        (has_parent & col("root").isNull()).alias("is_circular"),
    )
