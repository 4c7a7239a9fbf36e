"""Category counts, vocabulary indexing and lookups for categorical features.

A category is a feature value cast to string. Null is treated as a separate category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from duecast.functions.numbers import row_weight
from duecast.operators.joins import lookup_join
from duecast.operators.ordering import NumberedRows, number_rows

MAX_INLINE_CATEGORIES = 256
MAX_INLINE_BYTES = 4096


def category_counts(
    rows: DataFrame, features: Sequence[str], /, **conditions: Column
) -> DataFrame:
    """Count the rows matching each named condition by ``feature`` and ``category``, in one scan."""
    string_df = rows.select(
        *(col(name).cast("string") for name in features),
        *(
            when(cond, row_weight(rows)).otherwise(0).alias(name)
            for name, cond in conditions.items()
        ),
    )
    return (
        string_df.unpivot(list(conditions), list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def build_vocabulary(rows: DataFrame, features: Sequence[str]) -> NumberedRows:
    """Assign each category in ``rows`` a one-hot index (``slot``) and a row count (``n_rows``).

    Slots are ordered by position in ``features``, then by category: integers numerically, strings
    by code point, nulls last.
    """
    integer_cols = [name for name, dtype in rows.dtypes if dtype in ("int", "bigint")]
    category = col("category")
    order_by = [
        array_position(lit(list(features)), col("feature")),
        category.isNull(),
        when(col("feature").isin(integer_cols), category.cast("bigint")),
        category,
    ]
    counts_df = category_counts(rows, features, n_rows=lit(True))
    numbered_df, size = number_rows(counts_df, order_by, "slot")
    return NumberedRows(
        numbered_df.select(col("slot").cast("int"), *counts_df.columns), size
    )


class CategoryLookup:
    """Maps each feature's category to the ``value_col`` of a lookup table.

    The table has one row per ``feature`` and ``category``. Up to ``max_inline`` categories per
    feature, each at most ``MAX_INLINE_BYTES``, are inlined in the plan as a map literal to avoid a
    join. If the table has ``n_rows``, the most frequent categories are inlined. The rest, such as
    free-text notes, stay distributed and are resolved with a join.
    """

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str],
        value_col: str,
        max_inline: int = MAX_INLINE_CATEGORIES,
    ):
        table = table.filter(col("feature").isin(list(features)))
        self._table = table.select("feature", "category", col(value_col).alias("value"))
        is_oversized = coalesce(octet_length("category") > MAX_INLINE_BYTES, lit(False))
        frequency_order = [desc("n_rows")] if "n_rows" in table.columns else []
        order_by = [isnotnull("category"), is_oversized, *frequency_order, "category"]
        rank = row_number().over(Window.partitionBy("feature").orderBy(*order_by))
        can_inline = isnull("category") | (~is_oversized & (col("place") <= max_inline))
        top_df = table.withColumn("place", rank).filter(col("place") <= max_inline + 2)

        self._inline = {feature: {} for feature in features}
        self._joined = set()
        candidates_df = top_df.select(
            "place", "feature", can_inline, when(can_inline, col("category")), value_col
        )
        for _, feature, is_inline, category, value in sorted(candidates_df.collect()):
            if is_inline:
                self._inline[feature][category] = value
            else:
                self._joined.add(feature)

    def attach(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the array ``output_col`` with one value per feature, null where there is no match."""
        columns, values = rows.columns, []
        for feature in self._inline:
            category = col(feature).cast("string")
            value = self._inline_value(feature, category)
            if feature in self._joined:
                # Salt the rows that need no match so frequent categories do not skew the join.
                is_resolved = category.isNull() | value.isNotNull()
                salt = when(is_resolved, xxhash64(*columns)).otherwise(0)
                lookup_df = self._table.filter(col("feature") == feature).select(
                    "category", lit(0).cast("bigint"), "value"
                )
                rows = lookup_join(
                    rows.withColumns({"_category": category, "_salt": salt}),
                    lookup_df.toDF("_category", "_salt", f"_{feature}"),
                    ["_category", "_salt"],
                )
                value = coalesce(value, f"_{feature}")
            values.append(value)
        return rows.select(*columns, array(values).alias(output_col))

    def _inline_value(self, feature: str, category: Column) -> Column:
        mapping = self._inline[feature]
        value_if_null = lit(mapping.get(None)).cast(
            self._table.schema["value"].dataType
        )
        map_args = [
            lit(x) for entry in mapping.items() if entry[0] is not None for x in entry
        ]
        value = when(category.isNull(), value_if_null)
        return value.otherwise(create_map(map_args)[category]) if map_args else value


def one_hot_slots(
    rows: DataFrame, vocabulary_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``slots``, the active one-hot indices in ascending order, skipping unseen categories."""
    encoded_df = CategoryLookup(vocabulary_df, features, "slot").attach(rows, "slots")
    return encoded_df.withColumn("slots", array_compact("slots"))
