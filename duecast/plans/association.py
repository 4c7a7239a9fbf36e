"""Pairwise association between categorical features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from duecast.functions.numbers import row_weight
from duecast.model.categories import CategoryLookup, build_vocabulary, one_hot_slots
from duecast.sources.scratch import materialize, create_local_dataframe

_PAIRS_SCHEMA = """
    a int, b int, feature_a string, feature_b string, n_categories_a long, n_categories_b long"""


def compute_pairwise_association(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V per feature pair; null if either is constant.

    Identical rows are pre-aggregated and annotated with their category indices and marginal
    counts, so a single numeric aggregation builds all the contingency tables. An unobserved cell
    contributes only its expected count; together these equal the total row count minus the
    expected counts of the observed cells.
    """
    features = sorted(features)
    counts = df.groupBy(features).agg(F.sum(row_weight(df)).alias("copies"))
    counts = materialize(counts, "patterns")
    vocabulary = build_vocabulary(counts, features).rows
    sizes = vocabulary.groupBy("feature").agg(count("*"), F.sum("n_rows")).collect()
    n_categories = dict.fromkeys(features, 0) | {
        feature: size for feature, size, _ in sizes
    }
    n = max((n_rows for *_, n_rows in sizes), default=1)

    index_pairs = list(combinations(range(len(features)), 2))
    slots = col("slots")
    margins = col("margins")
    a = col("a")
    b = col("b")
    encoded = one_hot_slots(counts, vocabulary, features)
    cells = (
        CategoryLookup(vocabulary, features, "n_rows")
        .attach(encoded, "margins")
        .withColumn("a", explode(sequence(lit(0), lit(len(features) - 2))))
        .withColumn("b", explode(sequence(a + 1, lit(len(features) - 1))))
        .groupBy(
            a,
            b,
            slots[a],
            slots[b],
            margins[a].alias("rows_a"),
            margins[b].alias("rows_b"),
        )
        .agg(F.sum("copies").alias("observed"))
    )
    expected = col("rows_a") / n * col("rows_b")
    dtype = "decimal(18,0)"
    product_sum = F.sum(col("rows_a").cast(dtype) * col("rows_b").cast(dtype))
    unobserved = (lit(n).cast(dtype) * lit(n).cast(dtype) - product_sum).cast(
        "double"
    ) / n
    pair_stats = cells.groupBy(a, b).agg(
        count("*").alias("n_combinations"),
        (F.sum((col("observed") - expected) ** 2 / expected) + unobserved).alias(
            "statistic"
        ),
    )

    pairs = create_local_dataframe(
        df.sparkSession,
        _PAIRS_SCHEMA,
        a=[i for i, _ in index_pairs],
        b=[j for _, j in index_pairs],
        feature_a=[features[i] for i, _ in index_pairs],
        feature_b=[features[j] for _, j in index_pairs],
        n_categories_a=[n_categories[features[i]] for i, _ in index_pairs],
        n_categories_b=[n_categories[features[j]] for _, j in index_pairs],
    )
    min_dof = least("n_categories_a", "n_categories_b") - 1
    chi_square = when(min_dof > 0, col("statistic"))
    return pairs.join(pair_stats, ["a", "b"], "left").select(
        *pairs.drop("a", "b").columns,
        coalesce("n_combinations", lit(0)).alias("n_combinations"),
        chi_square.alias("chi_square"),
        sqrt(try_divide(chi_square / n, min_dof)).alias("cramers_v"),
    )
