"""Detect large groups of near duplicates that are known to match without pairwise comparison.

Two vectors within half the threshold angle of a centre are within the threshold of each other. The
vectors around a centre therefore form a clique, whose edge count follows from its size. Sampling
is used only to choose centres: membership is exact, and missed groups fall back to tiled search.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from duecast.llm.buckets import NO_CLIQUE
from duecast.llm.vectors import normalize_rows

# Minimum sample vectors per centre, which bounds the number of cliques by the sample size.
MIN_SAMPLED_MEMBERS = 16
ROUNDING_MARGIN = 1e-9
ROWS_PER_STEP = 512


@dataclass(frozen=True)
class Cliques:
    """Unit-vector ``centres`` of cliques whose pairwise similarity is at least ``min_cosine``."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(
        cls, sample: np.ndarray, min_cosine: float, min_fraction: float
    ) -> "Cliques":
        """Find the centres of groups with at least ``min_fraction`` of the sampled unit vectors."""
        min_size = max(min_fraction * len(sample), MIN_SAMPLED_MEMBERS)
        batches = np.split(sample, range(ROWS_PER_STEP, len(sample), ROWS_PER_STEP))
        n_similar = np.concatenate(
            [(batch @ sample.T >= min_cosine).sum(axis=1) for batch in batches]
        )
        centroids = []
        unassigned = np.ones(len(sample), bool)
        for leader in np.argsort(-n_similar, kind="stable"):
            if unassigned[leader] and n_similar[leader] >= min_size:
                in_group = unassigned & (sample @ sample[leader] >= min_cosine)
                unassigned &= ~in_group
                if in_group.sum() >= min_size:
                    centroids.append(sample[in_group].mean(axis=0))
        return cls(
            normalize_rows(np.reshape(centroids, (-1, sample.shape[1]))), min_cosine
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each untruncated vector's nearest centre index, or ``NO_CLIQUE`` if too far."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CLIQUE)
        shared_dims = min(vectors.shape[1], self.centres.shape[1])
        cosines = (
            normalize_rows(vectors)[:, :shared_dims] @ self.centres[:, :shared_dims].T
        )
        half_angle_cosine = np.sqrt((1 + self.min_cosine) / 2) + ROUNDING_MARGIN
        return np.where(
            cosines.max(axis=1) >= half_angle_cosine, cosines.argmax(axis=1), NO_CLIQUE
        )


def build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each clique member ``a`` to the clique's smallest member ``b``.

    ``partners`` counts the clique's rows, excluding the copies of ``a``. ``nodes`` has one row per
    ``node``, with its ``clique`` and its number of ``copies``. One row per clique is broadcast.
    """
    members = nodes.filter(col("clique") != NO_CLIQUE)
    stats = members.groupBy("clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(stats), "clique").select(
        col("node").alias("a"), "b", (col("size") - col("copies")).alias("partners")
    )
