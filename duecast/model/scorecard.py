"""Scoring with a logistic regression model stored as a table of weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from duecast.functions.metrics import sigmoid
from duecast.functions.numbers import is_finite
from duecast.model.categories import CategoryLookup

INTERCEPT = "intercept"


class Scorecard:
    """Log-odds weights per ``feature`` and ``category``, plus an ``intercept`` feature.

    Duplicate weights are summed, NaN and infinite weights are ignored, and unseen categories
    contribute zero.
    """

    def __init__(self, weights: DataFrame, features: Sequence[str]):
        self._features = list(features)
        category = when(col("feature") != INTERCEPT, col("category")).alias("category")
        sums = (
            F.sum(name).alias(name)
            for name in ("weight", "n_rows")
            if name in weights.columns
        )
        summed_df = (
            weights.filter(is_finite("weight")).groupBy("feature", category).agg(*sums)
        )
        self._lookup = CategoryLookup(summed_df, [*features, INTERCEPT], "weight")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``logit``, ``probability`` and ``prediction`` (1 if ``logit > 0``, otherwise 0)."""
        terms = (col("terms")[i] for i in range(len(self._features) + 1))
        total = sum(coalesce(term, lit(0.0)) for term in terms)
        logit = col("logit")
        return (
            self._with_terms(df)
            .select(*df.columns, total.alias("logit"))
            .withColumns(
                {"probability": sigmoid(logit), "prediction": (logit > 0).cast("int")}
            )
        )

    def reasons(self, df: DataFrame, n_reasons: int) -> DataFrame:
        """Return the top features per ``seq`` by absolute contribution, breaking ties by name."""

        def build_reason(feature: Column, index: Column) -> Column:
            contribution = col("terms")[index]
            return struct(
                (-F.abs(contribution)).alias("weakness"),
                feature.alias("feature"),
                col("categories")[index].alias("category"),
                contribution.alias("contribution"),
            )

        categories = array([col(name).cast("string") for name in self._features])
        candidates = transform(lit(self._features), build_reason)
        ranked = sort_array(
            F.filter(candidates, lambda reason: reason.contribution != 0)
        )
        return (
            self._with_terms(df.withColumn("categories", categories))
            .select(
                "seq",
                posexplode(F.slice(ranked, 1, n_reasons)).alias("place", "reason"),
            )
            .select("seq", (col("place") + 1).alias("reason_no"), "reason.*")
            .drop("weakness")
        )

    def _with_terms(self, df: DataFrame) -> DataFrame:
        return self._lookup.attach(df.withColumn(INTERCEPT, lit(None)), "terms")
