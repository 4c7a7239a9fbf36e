"""Mix a corpus's sources by temperature sampling, using a token budget per source.

A source's weight is its share of the tokens raised to an exponent, then normalized: 1 keeps the
natural distribution and 0 makes it uniform. To meet its budget, a source is hash-partitioned into
blocks that are read in a new permutation each epoch, and the last epoch is truncated at the budget.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from duecast.llm.columns import alias_columns, pack_row, unpack_row
from duecast.operators.joins import lookup_join
from duecast.operators.ordering import running_totals
from duecast.sources.scratch import materialize

# The default entropy target interpolates by this fraction from the corpus's entropy to the maximum.
DEFAULT_SMOOTHING = 0.75
BISECTION_STEPS = 50
TOLERANCE = 1e-12
RANK_BITS = 53


class Mixture(NamedTuple):
    """The mixed ``documents``, the ``exponent`` found, and the ``plan`` with one row per source."""

    documents: DataFrame
    plan: DataFrame
    exponent: float


def count_words(text: Column | str) -> Column:
    """Count whitespace-separated words, as a cheap approximation of the token count."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    tokens: Column | str | None = None,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Upsample or downsample each source to its weighted share of ``budget`` tokens.

    ``tokens`` gives a document's size (word count by default), and ``budget`` defaults to the
    corpus size. See ``find_exponent`` for ``target_entropy`` and ``max_epochs``. A source falls
    short of its budget by less than one document, and its documents' repeat counts differ by at
    most one. The result depends on ``seed`` but not on partitioning or row order.

    Each copy gets its source's ``weight``, an ``epoch``, a ``block`` and a ``position`` from 0 to
    1. Sorting by position yields contiguous blocks of about ``block_tokens``, with sources evenly
    interleaved. The plan has ``source``, ``tokens``, ``weight``, ``budget`` and ``epochs``.

    Null is treated as a separate source. A null or negative size (e.g. for null text) counts as 0;
    such a document is sampled with its block, and a source with no tokens is excluded. Duplicate
    rows all count and are included or excluded together. Empty input produces an empty mix. Only
    hashes and sizes are shuffled, unless there are too many sources to broadcast the plan.
    """
    keys = {
        "stream": _source_join_key(source_col),
        "doc": xxhash64(lit(seed), id_col, text_col),
    }
    doc_size = greatest(
        count_words(text_col) if tokens is None else tokens, lit(0)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(*alias_columns(**keys, source=col(source_col), tokens=doc_size)),
        "document-sizes",
    )
    source_sizes = doc_sizes.groupBy("stream", "source").agg(
        F.sum("tokens").alias("tokens")
    )
    source_sizes = materialize(source_sizes.filter(col("tokens") > 0), "source-sizes")
    # Sources of equal size share a row, so fewer than sqrt(2T) rows are collected for T tokens.
    histogram = source_sizes.groupBy("tokens").count().orderBy("tokens").toArrow()
    totals, n_sources = (column.to_numpy() for column in histogram.columns)
    budget = int(np.sum(totals * n_sources)) if budget is None else budget
    exponent = find_exponent(totals, n_sources, budget, target_entropy, max_epochs)

    weight = F.pow("tokens", exponent) / max(
        float(np.sum(totals**exponent * n_sources)), 1.0
    )
    source_budget = least(
        F.round(weight * budget), floor(col("tokens") * float(max_epochs))
    )
    plan = source_sizes.withColumns(
        {
            "weight": weight,
            "budget": source_budget.cast("bigint"),
            "epochs": source_budget / col("tokens"),
            "n_blocks": ceil(col("tokens") / block_tokens),
        }
    )
    schedule = materialize(
        plan.join(_compute_epoch_cutoffs(doc_sizes, plan, seed), "stream", "left"),
        "mix-schedule",
    )
    documents = _explode_epochs(
        lookup_join(pack_row(docs, **keys), schedule, ["stream"], "inner"), seed
    )
    return Mixture(documents, plan.drop("stream", "n_blocks"), exponent)


def find_exponent(
    totals: np.ndarray,
    n_sources: np.ndarray,
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Find the sampling exponent for ``n_sources[i]`` sources of ``totals[i]`` tokens each.

    Returns the largest exponent, up to 1, at which the weights' entropy reaches ``target_entropy``
    times that of uniform weights; if None, the target is derived from ``DEFAULT_SMOOTHING``. If
    that would read a source more than ``max_epochs`` times, returns the smallest exponent within
    the epoch limit instead. Both entropy and the peak epoch count decrease as the exponent grows.
    """
    if not 0 <= (target_entropy or 0) <= 1 or budget < 0:
        raise ValueError(
            "target_entropy must be from 0 to 1, and the budget not negative"
        )
    if not len(totals):
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return totals**exponent / np.sum(n_sources * totals**exponent)

    def entropy(exponent: float) -> float:
        return -np.sum(n_sources * weights(exponent) * np.log(weights(exponent)))

    smoothed_entropy = entropy(1.0) + DEFAULT_SMOOTHING * (entropy(0.0) - entropy(1.0))
    min_entropy = (
        smoothed_entropy if target_entropy is None else target_entropy * entropy(0.0)
    )

    def meets_entropy_target(exponent: float) -> bool:
        return entropy(exponent) >= min_entropy - TOLERANCE

    def meets_epoch_limit(exponent: float) -> bool:
        return np.max(weights(exponent) * budget / totals) <= max_epochs + TOLERANCE

    if not meets_epoch_limit(1.0):
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of the corpus"
        )
    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(meets_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect from ``feasible`` to the point nearest ``target`` that satisfies ``predicate``."""
    if predicate(target):
        return target
    for _ in range(BISECTION_STEPS):
        middle = (feasible + target) / 2
        feasible, target = (middle, target) if predicate(middle) else (feasible, middle)
    return feasible


def _source_join_key(source_col: str) -> Column:
    """Encode the source as a non-null join key."""
    return to_json(array(source_col))


def _block_id() -> Column:
    return pmod("doc", "n_blocks")


def _last_epoch() -> Column:
    return expr("budget div tokens")


def _rank(seed: int, epoch: Column) -> Column:
    """Return a pseudorandom sort key that permutes a source's blocks for the given epoch."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "stream", epoch, _block_id()), 64 - RANK_BITS
    )


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Compute ``cut`` for each source: the block rank and document at which its last epoch stops.

    Running totals over the blocks identify the one that crosses the budget, and only that block's
    documents are sorted, so no task has to process more than one block of a source.
    """
    ranked_docs = lookup_join(
        doc_sizes.withColumnRenamed("tokens", "size"), plan, ["stream"], "inner"
    )
    ranked_docs = ranked_docs.select(
        "stream",
        _rank(seed, _last_epoch()).alias("rank"),
        (col("budget") % col("tokens")).alias("wanted"),
        "doc",
        "size",
    )
    block_sizes = ranked_docs.groupBy("stream", "rank", "wanted").agg(
        F.sum("size").alias("size")
    )
    remaining_budget = col("wanted") - col("running_size") + col("size")
    boundary_blocks = (
        running_totals(
            block_sizes.filter(col("wanted") > 0), ["stream"], ["rank"], ["size"]
        )
        .filter((remaining_budget >= 0) & (remaining_budget < col("size")))
        .select("stream", "rank", remaining_budget.alias("room"))
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("stream", "rank").orderBy("doc")
    )
    return (
        ranked_docs.join(
            materialize(boundary_blocks, "crossing-blocks"), ["stream", "rank"]
        )
        .withColumn("used", cumulative_size)
        .filter(col("used") > col("room"))
        .groupBy("stream")
        .agg(F.min(struct("rank", "doc")).alias("cut"))
    )


def _explode_epochs(scheduled_docs: DataFrame, seed: int) -> DataFrame:
    sort_key = struct(_rank(seed, _last_epoch()).alias("rank"), "doc")
    n_copies = _last_epoch() + when(sort_key < col("cut"), 1).otherwise(0)
    epochs = when(n_copies > 0, sequence(lit(0).cast("bigint"), n_copies - 1))
    epoch = col("epoch")
    total_epochs = _last_epoch() + coalesce(
        (col("cut")["rank"] + 1) / 2**RANK_BITS, lit(0)
    )
    return unpack_row(
        scheduled_docs.withColumn("epoch", explode(epochs)),
        weight=col("weight"),
        epoch=epoch,
        block=_block_id(),
        position=(epoch + _rank(seed, epoch) / 2**RANK_BITS) / total_epochs,
    )
