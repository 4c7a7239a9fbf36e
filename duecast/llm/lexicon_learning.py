"""Learn a toxicity lexicon's terms, weights and threshold from labelled documents."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duecast.llm.batches import batch_slices
from duecast.llm.columns import text_or_empty
from duecast.llm.folding import normalize_words
from duecast.llm.shingles import shingle_hashes
from duecast.llm.toxicity import ENGLISH_ABUSE, Lexicon, weight_per_word
from duecast.sources.scratch import materialize

STEM_LENGTHS = range(3, 9)
# Minimum term precision, on a scale from the base rate (0) to perfect (1). It need not be high:
# long clean texts contain many rare words once, but length normalization keeps their scores low.
MIN_PRECISION = 0.5
SIGNATURE_WORDS = 5
TEXT_BYTES_PER_STEP = 1 << 22


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_ABUSE,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``base`` with the words and stems that predict label 1 (toxic), in any language.

    The lexicon is fitted on at most ``max_examples`` labelled ids, sampled by hash, and gains at
    most ``max_terms`` terms; these limits bound all broadcast and collected data. A term's weight
    is the smoothed fraction of its documents that are toxic. The threshold is chosen to minimize
    misclassified examples.

    Null ids and labels other than 0 and 1 are ignored, and an id with conflicting labels is toxic.
    Duplicate texts, duplicate rows and most near-duplicates count once; null text is treated as
    empty. If either class has no words, ``base`` is returned unchanged.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg((F.max("label") == 1).alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    examples = _deduplicate_examples(
        texts.join(broadcast(sampled_labels), "id"), max_examples
    )
    n_words = dict(examples.groupBy("toxic").agg(F.sum("n_words")).collect())
    if not (n_words.get(True) and n_words.get(False)):
        return base

    terms = _select_significant_terms(examples, n_words[True], n_words[False]).limit(
        max_terms
    )
    lexicon = replace(base, weights={**base.weights, **dict(terms.collect())})
    density = weight_per_word("words", lexicon, is_folded=True).alias("density")
    scored = examples.select(density, "toxic").toArrow()
    threshold = _find_best_threshold(
        scored["density"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(lexicon, threshold=threshold or base.threshold)


def _deduplicate_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Keep one normalized text per MinHash and label, so duplicates don't inflate term counts."""
    normalized = labelled_docs.select(
        text_or_empty("text").alias("text"), "toxic"
    ).mapInArrow(
        _normalize_examples,
        "words string, n_words bigint, signature bigint, toxic boolean",
    )
    indexed = materialize(
        normalized.withColumns(
            {"digest": xxhash64("words"), "row": monotonically_increasing_id()}
        ),
        "toxicity-examples",
    )
    representatives = (
        indexed.groupBy("signature", "toxic")
        .agg(min_by("row", "digest").alias("row"))
        .orderBy("signature", "toxic")
        .limit(max_examples)
    )
    return indexed.join(broadcast(representatives.select("row")), "row", "left_semi")


def _normalize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_example(text: str, toxic: bool) -> dict:
        words = normalize_words(text)
        hashes = shingle_hashes(words, SIGNATURE_WORDS).view(np.int64)
        signature = int(hashes.min()) if words else 0
        normalized = b" ".join(words).decode()
        return {
            "words": normalized,
            "n_words": len(words),
            "signature": signature,
            "toxic": toxic,
        }

    for batch in batches:
        for chunk in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_STEP
        ):
            yield pa.RecordBatch.from_pylist(
                [build_example(**row) for row in batch[chunk].to_pylist()]
            )


def _select_significant_terms(
    examples: DataFrame, n_toxic_words: int, n_clean_words: int
) -> DataFrame:
    """Return ``term`` and ``weight`` for terms associated with toxicity, most significant first.

    A term's log-likelihood ratio against the base rate of words from toxic documents must exceed
    ``log(n_toxic_words)``, which corrects for multiple comparisons.
    """
    word_counts = (
        examples.select(
            explode(array_distinct(split("words", " "))).alias("term"), "toxic"
        )
        .filter(col("term") != "")
        .groupBy("term")
        .agg(count_if("toxic").alias("n_toxic"), count("*").alias("n"))
    )
    term_counts = word_counts.unionByName(_stem_counts(word_counts))
    n, n_toxic = col("n"), col("n_toxic")
    base_rate = n_toxic_words / (n_toxic_words + n_clean_words)

    def compute_llr_term(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(try_divide(observed, n * expected_rate)), lit(0.0)
        )

    llr = compute_llr_term(n_toxic, base_rate) + compute_llr_term(
        n - n_toxic, 1 - base_rate
    )
    meets_precision = n_toxic >= n * (base_rate + (1 - base_rate) * MIN_PRECISION)
    return (
        term_counts.filter(meets_precision & (llr > math.log(n_toxic_words)))
        .orderBy(llr.desc(), "term")
        .select("term", (n_toxic / (n + 2)).alias("weight"))
    )


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, excluding the next-letter branch with the highest toxic count.

    A stem thus needs several toxic variants, so one insult cannot flag all words with its prefix.
    """
    padded_term = concat("term", lit(" "))
    branch = col("branch")
    branches = (
        when(length("term") >= n, left(padded_term, lit(n + 1))) for n in STEM_LENGTHS
    )
    stem = concat(left(branch, length(branch) - 1), lit("*"))
    top_branch = F.max(struct("n_toxic", "n"))
    return (
        word_counts.withColumn("branch", explode(array_compact(array(*branches))))
        .groupBy("branch")
        .agg(*(F.sum(name).alias(name) for name in ("n_toxic", "n")))
        .groupBy(stem.alias("term"))
        .agg(
            *((F.sum(name) - top_branch[name]).alias(name) for name in ("n_toxic", "n"))
        )
    )


def _find_best_threshold(density: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint of adjacent densities that minimizes errors, or None if all are zero."""
    unique_densities, inverse = np.unique(np.append(density, 0.0), return_inverse=True)
    if len(unique_densities) < 2:
        return None
    error_deltas = np.cumsum(
        np.bincount(inverse[:-1], np.where(is_toxic, 1, -1), len(unique_densities))
    )
    best_split = np.argmin(error_deltas[:-1])
    return float(unique_densities[best_split : best_split + 2].mean())
