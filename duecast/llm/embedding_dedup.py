"""Group near-duplicate embeddings using binary-code retrieval and exact cosine reranking.

The tables are searched twice. The first pass shuffles only the 32-byte codes and finds the rows
with at least one candidate. The second shuffles the vectors of just those rows and reranks their
pairs. Pairs are counted and merged into components within each task, and are never materialised as
rows. Pairs inside a large clique of near duplicates need no comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    from_json,
    lit,
    lpad,
    pmod,
    posexplode,
    transform,
    unhex,
    when,
    xxhash64,
)

from duecast.llm.binary_codes import CODE_WORDS, HammingTables, Quantizer
from duecast.llm.buckets import NO_CLIQUE, Tiles, compare_in_tiles
from duecast.llm.cliques import Cliques, build_clique_edges
from duecast.llm.columns import alias_columns, wide_hash
from duecast.llm.components import UnionFind, with_component_ids
from duecast.llm.salting import salted_join, collect_salts, with_salt
from duecast.llm.vectors import is_finite, rescale_rows, to_matrix, normalize_rows
from duecast.sources.scratch import materialize

# Limits the covariance matrix used to fit the quantizer. Cosine similarity uses all dimensions.
MAX_CODED_DIMENSIONS = 4096


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    sample_rows: int = 8192,
    chunk_rows: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if they are retrieved as candidates and their cosine similarity, in double
    precision, is at least ``min_cosine``. ``n_links`` counts a row's matches, ``component_id`` is
    the smallest id in its connected component, and ``kept`` flags the row with that id.

    The codes are learned from at most ``sample_rows`` distinct vectors, sampled by hash; every row
    is indexed. The tables are sized to reach ``recall`` for pairs exactly at the threshold, and
    higher recall for more similar pairs. Identical vectors always match and are searched once.
    Buckets larger than ``chunk_rows`` are split, not truncated. In a near-duplicate group above
    that size, rows within half the threshold angle of its centre are not compared with each other.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Shorter vectors are zero-padded. Duplicate rows match each other and are all returned. A row
    with a null id can match, but never supplies a ``component_id`` and has ``kept`` set to false.
    Empty input produces empty output.
    """
    if not (0.5 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be from 0.5 to 1, and recall between 0 and 1")
    vector = col(vector_col)
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    rows = vectors.select(
        col(id_col).alias("id"),
        when(is_valid, _hash_vector(vector)).alias("node"),
        vector.alias("vector"),
    ).transform(with_salt, "id")
    nodes = materialize(
        rows.filter(col("node").isNotNull())
        .groupBy("node", "vector")
        .agg(
            F.min("id").alias("first_id"), count("*").alias("copies"), collect_salts()
        ),
        "distinct-vectors",
    )
    edges = _find_similarity_edges(
        nodes, min_cosine, recall, sample_rows, chunk_rows, seed
    )
    match_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    components = with_component_ids(nodes.drop("vector"), edges).join(
        match_counts, "node", "left"
    )
    component_id = coalesce("component_id", "id")
    return salted_join(rows.drop("vector"), components, ["node"], "left").select(
        col("id").alias(id_col),
        (coalesce("copies", lit(1)) - 1 + coalesce("partners", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    halves = (
        lpad(F.hex(half), 16, "0") for half in wide_hash("vector", vector).values()
    )
    return unhex(concat(*halves))


def _find_similarity_edges(
    nodes: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    chunk_rows: int,
    seed: int,
) -> DataFrame:
    """Return edges from ``a`` to ``b``, with a partial match count for ``a`` in ``partners``."""
    schema = "a binary, b binary, partners bigint"
    n_nodes = nodes.count()
    if n_nodes < 2:
        return nodes.sparkSession.createDataFrame([], schema).limit(0)
    sample = _sample_vectors(nodes, n_nodes, sample_rows)
    quantizer, tables, cliques = _fit_index(
        sample, n_nodes, min_cosine, recall, chunk_rows, seed
    )
    codes = nodes.select(
        "node",
        "copies",
        *alias_columns(code=_encode_vector(quantizer), clique=_assign_clique(cliques)),
    )
    codes = materialize(codes, "binary-codes")
    entries = codes.select(
        "node",
        "code",
        "clique",
        posexplode(_assign_buckets(tables)).alias("table", "bucket"),
    )
    candidates = compare_in_tiles(
        entries,
        partial(_retrieve_candidates, tables, entries.columns),
        entries.schema.toDDL(),
        chunk_rows,
    )
    with_vectors = materialize(candidates.distinct(), "candidates").join(
        nodes.select("node", "vector", "copies"), "node"
    )
    edges = compare_in_tiles(
        with_vectors,
        partial(_rerank_candidates, tables, min_cosine),
        schema,
        chunk_rows,
    )
    return materialize(edges.unionByName(build_clique_edges(codes)), "embedding-links")


def _sample_vectors(nodes: DataFrame, n_nodes: int, sample_rows: int) -> DataFrame:
    # Downsample by hash first to avoid sending `sample_rows` vectors from every task.
    stride = max(n_nodes // max(2 * sample_rows, 64), 1)
    downsampled = nodes.filter(pmod(xxhash64("node"), lit(stride)) == 0)
    return downsampled.orderBy("node").limit(sample_rows).select("vector")


def _fit_index(
    sample_df: DataFrame,
    n_nodes: int,
    min_cosine: float,
    recall: float,
    chunk_rows: int,
    seed: int,
) -> tuple[Quantizer, HammingTables, Cliques]:
    """Fit the index in the task that holds the sample, collecting only the model to the driver."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        truncated = pc.list_slice(
            pa.Table.from_batches(batches)["vector"], 0, MAX_CODED_DIMENSIONS
        )
        sample = normalize_rows(to_matrix(truncated))
        quantizer = Quantizer.fit(sample, rng)
        tables = HammingTables.calibrate(
            quantizer, sample, n_nodes, min_cosine, recall, rng
        )
        centres = Cliques.find(sample, min_cosine, chunk_rows / n_nodes).centres
        model = {
            "centre": quantizer.centre,
            "projection": list(quantizer.projection),
            "masks": list(tables.masks.view(np.int64)),
            "radius": tables.radius,
            "centres": pa.scalar(list(centres), pa.list_(pa.list_(pa.float64()))),
        }
        yield pa.RecordBatch.from_pylist([model])

    schema = (
        "centre array<double>, projection array<array<double>>,"
        " masks array<array<bigint>>, radius bigint, centres array<array<double>>"
    )
    [(centre, projection, masks, radius, centres)] = sample_df.mapInArrow(
        fit, schema
    ).collect()
    quantizer = Quantizer(np.array(centre), np.array(projection))
    tables = HammingTables(np.array(masks).view(np.uint64), radius)
    return quantizer, tables, Cliques(np.array(centres), min_cosine)


def _encode_vector(quantizer: Quantizer) -> Column:
    def encode(vectors: pa.Array) -> pa.Array:
        words = quantizer.encode(
            normalize_rows(to_matrix(vectors, quantizer.width))
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * CODE_WORDS, words.ravel()
        )

    return arrow_udf(encode, "array<bigint>")("vector")


def _assign_clique(cliques: Cliques) -> Column:
    def assign(vectors: pa.Array) -> pa.Array:
        return pa.array(cliques.assign(to_matrix(vectors)), pa.int32())

    return arrow_udf(assign, "int")("vector")


def _assign_buckets(tables: HammingTables) -> Column:
    def hash_masked_code(mask: Column) -> Column:
        return xxhash64(
            *(col("code")[w].bitwiseAND(mask[w]) for w in range(CODE_WORDS))
        )

    masks = from_json(
        lit(str(tables.masks.view(np.int64).tolist())), "array<array<bigint>>"
    )
    return transform(masks, hash_masked_code)


def _iter_candidate_pairs(
    tables: HammingTables, tiles: Tiles
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs within the radius that share no clique or earlier table."""
    codes = to_matrix(tiles.rows["code"]).view(np.uint64)
    table, clique = (tiles.rows[name].to_numpy() for name in ("table", "clique"))
    for left, right in tiles.sides():
        distance = np.zeros(
            (left.stop - left.start, right.stop - right.start), np.int16
        )
        for word in codes.T:
            distance += np.bitwise_count(word[left, None] ^ word[right])
        same_clique = (clique[left, None] == clique[right]) & (
            clique[right] != NO_CLIQUE
        )
        i, j = np.nonzero((distance <= tables.radius) & ~same_clique)
        is_ordered = i + left.start < j + right.start
        i = i[is_ordered] + left.start
        j = j[is_ordered] + right.start
        if len(i) and len(
            unseen := tables.first_meet_in(table[left.start], codes[i] ^ codes[j])
        ):
            yield i[unseen], j[unseen]


def _retrieve_candidates(
    tables: HammingTables, columns: list[str], tiles: Tiles
) -> list[pa.RecordBatch]:
    has_candidate = np.zeros(len(tiles.rows), bool)
    for i, j in _iter_candidate_pairs(tables, tiles):
        has_candidate[i] = has_candidate[j] = True
    return tiles.rows.select(columns).filter(has_candidate).to_batches()


def _rerank_candidates(
    tables: HammingTables, min_cosine: float, tiles: Tiles
) -> list[pa.RecordBatch]:
    nodes = pc.unique(tiles.rows["node"]).sort()
    node_index = pc.index_in(tiles.rows["node"], nodes).to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    vectors = rescale_rows(to_matrix(tiles.rows["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    union_find = UnionFind(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for i, j in _iter_candidate_pairs(tables, tiles):
        i_min, j_min = i.min(), j.min()
        dot_products = vectors[i_min : i.max() + 1] @ vectors[j_min : j.max() + 1].T
        is_match = (
            dot_products[i - i_min, j - j_min] / (norms[i] * norms[j]) >= min_cosine
        )
        i, j = i[is_match], j[is_match]
        union_find.link(node_index[i], node_index[j])
        np.add.at(match_counts, node_index[i], copies[j])
        np.add.at(match_counts, node_index[j], copies[i])
    edges = pa.record_batch(
        {"a": nodes, "b": nodes.take(union_find.roots), "partners": match_counts}
    )
    return [edges.filter(match_counts > 0)]
