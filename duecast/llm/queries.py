"""Queries that apply the corpus operators to whole tables, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels`` and ``embeddings`` as ``<table>.parquet``. Texts and
token lists are reported as SHA-256 digests, which makes two runs cheap to compare. The ``*_SQL``
constants are equivalent DuckDB queries, used as references in the tests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from duecast.llm.bpe import BytePairTokenizer
from duecast.llm.embedding_dedup import embedding_groups
from duecast.llm.lexicon_learning import learn_lexicon
from duecast.llm.line_dedup import drop_common_lines
from duecast.llm.mixing import count_words, mix_sources
from duecast.llm.pii import find_pii
from duecast.llm.simhash import simhash_groups
from duecast.llm.top_k import quantize, top_k
from duecast.llm.toxicity import Lexicon, score_toxicity

TOKENIZER_VERSION = "byte_bpe_50k"
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(
    version: str = TOKENIZER_VERSION, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load ``<tokenizer_dir>/<version>.tiktoken``; the directory defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairTokenizer.from_rank_file(Path(tokenizer_dir, f"{version}.tiktoken"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the training split of the labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_corpus_table(spark, data_dir, "documents"), train_labels)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, and all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        coalesce(array_max("pii.score"), lit(0.0)).alias("max_score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a digest per document."""
    deduplicated = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), min_docs=10
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
),
common AS (
    SELECT line_key, true AS dropped FROM keyed
    WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the 80% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_corpus_lexicon(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temperature-sampled mix the size of the corpus, with one row per document copy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_counts = docs.withColumn(
        "n_tokens", coalesce(count_words("text"), lit(0)).cast("bigint")
    )
    mixed_docs = mix_sources(docs_with_counts, tokens="n_tokens").documents
    return mixed_docs.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at cosine similarity >= 0.9."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and group at Hamming distance <= 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, max_distance=4, shingle_words=4)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every hundredth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    corpus = embeddings.select("vec_id", quantize("embedding", 1024).alias("embedding"))
    return top_k(corpus.filter(col("vec_id") % 100 == 0), corpus, k=10)


NEAREST_NEIGHBOURS_SQL = """
WITH points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS point FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, p.vec_id, list_dot_product(q.point, p.point)::BIGINT AS score
    FROM points q JOIN points p ON p.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_tokens(docs, load_tokenizer()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def with_tokens(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and digests of the ids and the decoded bytes."""
    tokenized = docs.withColumn("token_ids", tokenizer.round_trip("text"))
    ids = col("token_ids.ids")
    decoded = col("token_ids.decoded")
    return tokenized.withColumns(
        {
            "token_ids": ids,
            "n_tokens": size(ids).cast("bigint"),
            "ids_sha256": sha2(array_join(ids.cast("array<string>"), " "), 256),
            "decoded_sha256": sha2(decoded, 256),
        }
    )
