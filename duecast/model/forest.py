"""A random forest on the logistic model's one-hot features, to test whether interactions help."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from duecast.model.categories import one_hot_slots
from duecast.model.design import open_design
from duecast.model.training import SEED

N_TREES = 40
MAX_DEPTH = 7
MIN_LEAF_SHARE = 0.002


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest with the vocabulary and slots it was trained on."""

    model: RandomForestClassificationModel
    features: Sequence[str]
    vocabulary: DataFrame
    slots: Sequence[int]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` and ``prediction``, ignoring unseen categories."""
        encoded_df = one_hot_slots(df, self.vocabulary, self.features)
        probability = vector_to_array(col("probability"))[1]
        return self.model.transform(
            _with_indicator_vector(encoded_df, self.slots)
        ).select(
            *df.columns,
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
        )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> ForestModel:
    """Fit a random forest on rows labelled 0 or 1.

    Trees use feature subsampling at each split but no bootstrapping. This makes training on
    weighted patterns equivalent to training on the rows, and independent of their partitioning.
    """
    with open_design(df, features) as design:
        design.require_labels(1)
        # A category below the minimum leaf size can never be split on. Dropping these caps the
        # number of indicators at 1 / MIN_LEAF_SHARE per feature.
        is_splittable = col("n_rows") >= MIN_LEAF_SHARE * int(design.rows.sum())
        slots = sorted(
            row.slot for row in design.vocabulary.filter(is_splittable).collect()
        )
        estimator = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            minWeightFractionPerNode=MIN_LEAF_SHARE,
            featureSubsetStrategy="sqrt",
            bootstrap=False,
            weightCol="weight",
            seed=seed,
        )
        model = estimator.fit(
            _with_indicator_vector(_weighted_examples(design.patterns), slots)
        )
    return ForestModel(model, features, design.vocabulary, slots)


def _weighted_examples(patterns_df: DataFrame) -> DataFrame:
    rows = col("rows")[0]
    positives = col("positives")[0]
    label_weights = posexplode(array(rows - positives, positives)).alias(
        "label", "weight"
    )
    return patterns_df.select("slots", label_weights).filter(col("weight") > 0)


def _with_indicator_vector(df: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Add MLlib's sparse ``features`` vector, with one indicator for each of the given slots."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, slots)), "slots", "features"
    )
    return vectorizer.transform(
        df.withColumn("slots", col("slots").cast("array<string>"))
    )
