"""Group near duplicates into connected components, first within tasks and then across them."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from duecast.llm.salting import salted_join, collect_salts, with_salt
from duecast.operators.graphs import connected_components


class UnionFind:
    """Union-find over ``range(size)`` that merges any number of edges in place.

    This lets a task emit one edge from each node to its component's root, rather than all pairs.
    """

    def __init__(self, size: int):
        self._root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self._root
        while (disjoint := root[a] != root[b]).any():
            a, b = root[a[disjoint]], root[b[disjoint]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := root[root], root):
                root[:] = grandparent

    @property
    def roots(self) -> np.ndarray:
        """The root of each node, which is the smallest node in its component."""
        return self._root


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected component's smallest node (``component``) and id (``component_id``).

    ``nodes`` has one row per ``node``, with its ``first_id``; ``edges`` connects ``a`` and ``b``.
    """
    packed_nodes = nodes.select("node", struct("*").alias("row"))
    labelled = with_salt(connected_components(packed_nodes, edges), "node")
    component_ids = labelled.groupBy("component").agg(
        F.min("row.first_id").alias("component_id"), collect_salts()
    )
    joined = salted_join(labelled, component_ids, ["component"], "left")
    return joined.select("row.*", "component", "component_id")
