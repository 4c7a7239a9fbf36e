"""Prepare a corpus for training: filter, deduplicate, mix and tokenize it.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from duecast.llm.columns import pack_row, unpack_row
from duecast.llm.line_dedup import drop_common_lines
from duecast.llm.mixing import mix_sources
from duecast.llm.queries import (
    learn_corpus_lexicon,
    load_tokenizer,
    read_corpus_table,
    with_tokens,
)
from duecast.llm.simhash import drop_near_duplicates
from duecast.llm.toxicity import drop_toxic
from duecast.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the corpus labels."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars`` where the text changed."""
    deduped = drop_common_lines(
        pack_row(docs, doc_id=col("doc_id"), text=col("text")), min_docs=10
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(deduped, text=col("text"), n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, max_distance=4, shingle_words=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, keeping the same total size."""
    packed = pack_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_row(mix_sources(packed).documents)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests that verify round-trip decoding."""
    return with_tokens(docs, load_tokenizer()).drop("text")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
