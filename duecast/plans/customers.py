"""Customer snapshot ordering, SCD Type 2 profile history and the management rollup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    grouping_id,
    lag,
    lead,
    row_number,
    struct,
    try_divide,
)

from duecast.functions.dates import pack_date
from duecast.functions.numbers import finite_or_zero
from duecast.operators.ordering import number_rows
from duecast.operators.records import first_per_key
from duecast.plans.cleaning import (
    PROFILE_ATTRIBUTES,
    all_not_null,
    clean_outcomes,
    is_labelled,
)
from duecast.sources.schemas import SNAPSHOT_DATE_COLUMNS

ROLLUP_LEVELS = ["period", "division", "segment", "product"]


def sort_profiles(profiles: DataFrame) -> DataFrame:
    """Number snapshots from 1, ordered by customer and then descending date, with nulls last."""
    snapshots = profiles.select("seq", "customer_id", *SNAPSHOT_DATE_COLUMNS)
    order = [
        asc_nulls_last("customer_id"),
        *map(desc_nulls_last, SNAPSHOT_DATE_COLUMNS),
        "seq",
    ]
    return number_rows(snapshots, order, "place").rows.select(
        "seq", (col("place") + 1).alias("row_no"), "customer_id", *SNAPSHOT_DATE_COLUMNS
    )


def build_profile_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer history, starting a new version when any attribute changes.

    Snapshots are first deduplicated by customer and date, so each window partition has at most
    one row per load.
    """
    valid_df = profiles.filter(all_not_null("customer_id", *SNAPSHOT_DATE_COLUMNS))
    valid_df = valid_df.withColumn("valid_from", pack_date(*SNAPSHOT_DATE_COLUMNS))
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = struct(PROFILE_ATTRIBUTES)
    snapshots = first_per_key(
        valid_df, ["customer_id", "valid_from"], ["seq"]
    ).withColumns(
        {
            "place": row_number().over(window),
            "after_last": count("*").over(unbounded_window) + 1,
            "unchanged": attributes.eqNullSafe(lag(attributes).over(window)),
        }
    )
    next_version_position = coalesce(lead("place").over(window), "after_last")
    return snapshots.filter(~col("unchanged")).select(
        "customer_id",
        row_number().over(window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        (next_version_position - col("place")).alias("n_snapshots"),
        *PROFILE_ATTRIBUTES,
    )


def build_collections_rollup(outcomes: DataFrame) -> DataFrame:
    """Roll up customers, contacts, overdue amounts and acceptance rate, with subtotals per level.

    Rows are pre-aggregated per customer at the finest grain, so the rollup expands those
    aggregates rather than the raw rows.
    """
    per_customer = (
        clean_outcomes(outcomes)
        .groupBy(*ROLLUP_LEVELS, "customer_id")
        .agg(
            count("*").alias("rows"),
            F.sum("contacts").alias("contacts"),
            F.sum(finite_or_zero("overdue")).alias("overdue"),
            count_if(col("label") == 1).alias("accepted"),
            count_if(is_labelled()).alias("labelled"),
        )
    )
    report = per_customer.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("rows").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("contacts").alias("n_contacts"),
        F.sum("overdue").alias("total_overdue"),
        try_divide(F.sum("accepted"), F.sum("labelled")).alias("acceptance_rate"),
    )
    return report.select("depth", *report.drop("depth").columns)
