"""Row retention, join coverage and temporal leakage reports."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from duecast.functions.dates import month_of, pack_date
from duecast.functions.numbers import weighted_count_if, sum_or_zero
from duecast.operators.joins import lookup_join, prefilter, union_all
from duecast.plans.billing import get_monthly_loans, payment_cadence
from duecast.plans.cleaning import (
    filter_active_payments,
    all_not_null,
    is_complete_outcome,
)
from duecast.plans.features import HISTORY_TABLES, LatestRecords, build_training_loans
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import LOAN_KEY, content_columns

CUSTOMER_COMPARISONS = (
    ("outcomes", "profiles"),
    ("scoring", "profiles"),
    ("scoring", "outcomes"),
)


def compute_row_counts(
    portfolio: Portfolio, latest: LatestRecords | None = None
) -> DataFrame:
    """Count each table's rows before and after cleaning."""
    portfolio.check_schemas()
    monthly_loans = latest.payments if latest else get_monthly_loans(portfolio.payments)
    n_rows = count("*")
    retained_counts = {
        "scoring_loans": portfolio.scoring.agg(n_rows),
        "loan_outcomes": portfolio.outcomes.filter(is_complete_outcome()).agg(n_rows),
        "loan_payments": monthly_loans.agg(sum_or_zero("n_payments")),
        "customer_profiles": portfolio.profiles.select("customer_id")
        .distinct()
        .agg(n_rows),
        "loan_scores": portfolio.scores.agg(n_rows),
    }
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(len(content_columns(df))).alias("n_columns"),
            n_rows.alias("rows_read"),
        ).withColumn("rows_kept", retained_counts[name].scalar())
        for name, df in portfolio.tables().items()
    )


def customer_coverage(portfolio: Portfolio) -> DataFrame:
    """Count customers present in one table but missing from another, in one shuffle by customer."""
    sources = {
        "scoring": portfolio.scoring,
        "outcomes": portfolio.outcomes.filter(is_complete_outcome()),
        "profiles": portfolio.profiles,
    }
    customer_sources = union_all(
        df.select("customer_id", lit(name).alias("source"))
        for name, df in sources.items()
    )
    customers = (
        customer_sources.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
    )
    comparisons = [
        struct(
            lit(f"{left}_not_in_{right}").alias("comparison"),
            count_if(left).alias("n_customers"),
            count_if(col(left) & ~col(right)).alias("n_missing"),
        )
        for left, right in CUSTOMER_COMPARISONS
    ]
    return customers.agg(array(comparisons).alias("rows")).select(inline("rows"))


def training_funnel(portfolio: Portfolio) -> DataFrame:
    """Count the loans and customers remaining after each stage of building the training table."""
    outcomes = (
        portfolio.outcomes.filter(all_not_null(*LOAN_KEY))
        .groupBy(LOAN_KEY)
        .agg(bool_or(is_complete_outcome()).alias("is_complete"))
    )
    loans = outcomes.join(payment_cadence(portfolio.payments), LOAN_KEY, "left").join(
        _flag_distinct_keys(portfolio.scores, LOAN_KEY, "is_scored"), LOAN_KEY, "left"
    )
    stages = {
        "has_outcome": lit(True),
        "complete_outcome": col("is_complete"),
        "has_payment": col("cutoffs").isNotNull(),
        "monthly": col("gap_months") == 1,
        "has_score": col("is_scored"),
    }
    cumulative_condition = lit(True)
    loan_counts = []
    stage_metrics = []
    for stage_no, (stage, condition) in enumerate(stages.items(), start=1):
        cumulative_condition &= condition
        loan_counts.append(count_if(cumulative_condition).alias(stage))
        stage_metrics.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                sum_or_zero(stage).alias("n_loans"),
                count_if(col(stage) > 0).alias("n_customers"),
            )
        )
    customers = loans.groupBy("customer_id").agg(*loan_counts)
    return customers.agg(array(stage_metrics).alias("rows")).select(inline("rows"))


def compute_scoring_coverage(portfolio: Portfolio) -> DataFrame:
    """Count scoring loans by which of the four source tables have a matching record."""
    history = portfolio.tables(HISTORY_TABLES).values()
    outcomes, payments, scores, profiles = prefilter(
        history, portfolio.scoring.select(LOAN_KEY)
    )
    loans = portfolio.scoring.groupBy(LOAN_KEY).agg(count("*").alias("copies"))
    for flag_column, df in {
        "has_outcome": outcomes.filter(is_complete_outcome()),
        "has_payment": get_monthly_loans(payments),
        "has_score": scores,
    }.items():
        loans = loans.join(
            _flag_distinct_keys(df, LOAN_KEY, flag_column), LOAN_KEY, "left"
        )
    profile_keys = _flag_distinct_keys(profiles, ["customer_id"], "has_profile")
    return (
        lookup_join(loans, profile_keys, ["customer_id"])
        .fillna(False)
        .groupBy("has_outcome", "has_payment", "has_profile", "has_score")
        .agg(
            F.sum("copies").alias("n_rows"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )


def audit_temporal_leakage(portfolio: Portfolio) -> DataFrame:
    """For each label month, count the training rows that use a record from that month or later."""
    period = col("period")
    loans = build_training_loans(LatestRecords.of(portfolio)).filter(period.isNotNull())
    bills = (
        filter_active_payments(portfolio.payments)
        .groupBy(*LOAN_KEY, month_of(col("cutoff")).alias("bill_month"))
        .agg(count("*").alias("copies"))
    )
    is_future = {
        "future_payments": col("bill_month") >= period,
        "future_scores": col("score_cutoff") >= period,
        "future_profiles": pack_date("ingestion_year", "ingestion_month") >= period,
    }
    metrics = {
        "n_rows": lit(True),
        **is_future,
        "future_any": reduce(or_, is_future.values()),
    }
    return (
        lookup_join(bills, loans, LOAN_KEY, "inner")
        .groupBy("period")
        .agg(
            *(
                weighted_count_if(bills, condition).alias(name)
                for name, condition in metrics.items()
            )
        )
    )


def _flag_distinct_keys(df: DataFrame, keys: list[str], flag_column: str) -> DataFrame:
    return df.select(keys).distinct().withColumn(flag_column, lit(True))
