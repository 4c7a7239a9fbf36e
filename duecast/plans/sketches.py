"""Approximate aggregations using bounded-size sketches, for datasets too large to shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from duecast.functions.dates import month_of
from duecast.functions.numbers import finite_or_null
from duecast.plans.cleaning import all_not_null
from duecast.sources.schemas import LOAN_KEY, PROBABILITY_COLUMNS

PERCENTILES = (1, 25, 50, 75, 99)
RANK_ACCURACY = 2_000

# A theta sketch retains its 2**14 smallest hashes: 128 KB, with a 0.8% standard error.
LG_NOMINAL_ENTRIES = 14

HEAVY_HITTER_MIN_SHARE = 0.005


def approx_quantiles(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Estimate percentiles of the amounts and probabilities, with at most 0.05% rank error."""
    amounts = _approx_percentiles(
        payments, "loan_payments", ["installment", "total_paid", "paid_pct"]
    )
    return amounts.unionByName(
        _approx_percentiles(scores, "loan_scores", PROBABILITY_COLUMNS)
    )


def build_monthly_sketches(payments: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of customers and loans per billing month."""
    loan_hash = when(all_not_null(*LOAN_KEY), xxhash64(*LOAN_KEY))
    return (
        payments.filter(all_not_null("cutoff"))
        .groupBy(month_of(col("cutoff")).alias("bill_month"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("customer_id", LG_NOMINAL_ENTRIES).alias("customers"),
            theta_sketch_agg(loan_hash, LG_NOMINAL_ENTRIES).alias("loans"),
        )
    )


def estimate_cumulative_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of customers and loans.

    Uses only the output of ``build_monthly_sketches``. The unpartitioned window is safe because
    that table has one row per month.
    """
    sketch_columns = ("customers", "loans")
    cumulative = {
        name: theta_union_agg(name, LG_NOMINAL_ENTRIES).over(
            Window.orderBy("bill_month")
        )
        for name in sketch_columns
    }
    return sketches.select(
        "bill_month",
        "n_rows",
        *(theta_sketch_estimate(name).alias(f"n_{name}") for name in sketch_columns),
        *(
            theta_sketch_estimate(cumulative[name]).alias(f"{name}_to_date")
            for name in sketch_columns
        ),
    )


def find_heavy_hitter_customers(
    payments: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find customers with at least ``min_share`` of payment rows, without shuffling by customer.

    A frequent-items pass returns at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts each candidate exactly and aggregates all other customers into one group.
    """
    customer_id = col("customer_id")
    customer_rows = payments.select(customer_id).dropna()
    candidates = customer_rows.freqItems(["customer_id"], min_share / 2).first()[0]
    counts = customer_rows.groupBy(
        when(customer_id.isin(candidates), customer_id).alias("customer_id")
    ).agg(count("*").alias("estimated_rows"))
    report = counts.agg(
        collect_list(struct(counts.columns)).alias("candidates"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    return report.select(inline("candidates"), "total_rows").filter(
        customer_id.isNotNull()
        & (col("estimated_rows") / col("total_rows") >= min_share)
    )


def _approx_percentiles(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    fractions = [pct / 100 for pct in PERCENTILES]
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(finite_or_null(name)).alias("n"),
            percentile_approx(finite_or_null(name), fractions, RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(array(summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(PERCENTILES))).alias("place", "pct"))
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "pct",
            "n",
            get("estimates", "place").alias("estimate"),
        )
    )
