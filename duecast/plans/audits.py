"""Data quality checks for the assumptions behind the cleaning rules and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from duecast.functions.bands import PAID_EXACTLY
from duecast.functions.dates import is_calendar_date, month_of, pack_date
from duecast.functions.numbers import finite_or_null
from duecast.functions.text import normalize_text
from duecast.model.categories import category_counts
from duecast.operators.joins import lookup_join, union_all
from duecast.operators.ordering import number_rows
from duecast.operators.profiling import count_key_conflicts, row_weight
from duecast.operators.records import latest_per_key
from duecast.plans.cleaning import filter_active_payments, all_not_null, clean_outcomes
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import (
    LOAN_KEY,
    PROBABILITY_COLUMNS,
    SNAPSHOT_DATE_COLUMNS,
    content_columns,
)
from duecast.sources.scratch import materialize

# The natural key of each table.
RECORD_KEYS = {
    "scoring_loans": [*LOAN_KEY, "period"],
    "loan_outcomes": [*LOAN_KEY, "period"],
    "loan_payments": [*LOAN_KEY, "cutoff"],
    "customer_profiles": ["customer_id", *SNAPSHOT_DATE_COLUMNS],
    "loan_scores": [*LOAN_KEY, "score_cutoff"],
}

AMOUNT_TOLERANCE = 0.005
MAX_VALID_AGE = 120
OUTCOME_AMOUNT_COLUMNS = """
    amount overdue principal total_debt installment paid_before_due month_paid""".split()


def audit_duplicates(portfolio: Portfolio) -> DataFrame:
    """Count exact duplicates (harmless) and key conflicts (resolved by row order) per table."""
    return union_all(
        count_key_conflicts(df, RECORD_KEYS[name], content_columns(df)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in portfolio.tables().items()
    )


def is_missing_payment_date() -> Column:
    return ~all_not_null("first_paid_on", "last_paid_on")


def is_paid_exactly() -> Column:
    return (col("total_paid") == col("installment")) & (col("total_paid") != 0)


def audit_undated_payments(payments: DataFrame) -> DataFrame:
    """Count rows with a null payment date by amount paid, which is 0 if null means unpaid."""
    id_columns = ["total_paid", row_weight(payments).alias("copies")]
    return (
        filter_active_payments(payments)
        .filter(is_missing_payment_date())
        .unpivot(
            id_columns, ["first_paid_on", "last_paid_on"], "date_column", "paid_on"
        )
        .filter(col("paid_on").isNull())
        .groupBy("date_column", "total_paid")
        .agg(F.sum("copies").alias("n_rows"))
    )


def audit_payment_status(payments: DataFrame) -> DataFrame:
    """Rank the statuses reported for exactly paid bills, most frequent first."""
    counts = (
        payments.filter(is_paid_exactly() & col("reported_status").isNotNull())
        .groupBy("reported_status")
        .agg(F.sum(row_weight(payments)).alias("n_rows"))
    )
    return number_rows(
        counts, [desc("n_rows"), "reported_status"], "place"
    ).rows.select(
        *counts.columns,
        (col("place") + 1).cast("int").alias("rank_no"),
        (col("reported_status") == PAID_EXACTLY).alias("as_expected"),
    )


def installment_reconciliation(outcomes: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each outcome's installment with the latest bill for the same loan and month."""
    join_keys = [*LOAN_KEY, "period"]
    dated_payments = payments.filter(all_not_null(*LOAN_KEY, "cutoff"))
    dated_payments = dated_payments.withColumn("period", month_of(col("cutoff")))
    bills = latest_per_key(dated_payments, join_keys, ["cutoff"]).select(
        *join_keys,
        col("seq").alias("payment_seq"),
        finite_or_null("installment").alias("billed_installment"),
    )
    outcome_installments = outcomes.select(
        *join_keys, "seq", finite_or_null("installment").alias("outcome_installment")
    )
    difference = F.abs(col("outcome_installment") - col("billed_installment"))
    status = (
        when(col("payment_seq").isNull(), "no_bill")
        .when(difference.isNull(), "no_amount")
        .when(difference < AMOUNT_TOLERANCE, "equal")
        .otherwise("different")
    )
    return lookup_join(outcome_installments, bills, join_keys).select(
        "seq",
        "payment_seq",
        "outcome_installment",
        "billed_installment",
        status.alias("verdict"),
    )


def audit_score_join_keys(portfolio: Portfolio) -> DataFrame:
    """Count restructured loans matching the score history on their new or original ID."""
    score_keys = (
        portfolio.scores.select(LOAN_KEY).distinct().withColumn("found", lit(True))
    )
    new_ids = score_keys.toDF("customer_id", "obligation_id", "by_new")
    original_ids = score_keys.toDF("customer_id", "original_id", "by_original")
    matches_new = col("by_new").isNotNull()
    matches_original = col("by_original").isNotNull()

    def count_matches(table_name: str) -> DataFrame:
        restructured = (
            portfolio.table(table_name)
            .filter(
                all_not_null("customer_id")
                & (col("original_id") != col("obligation_id"))
            )
            .select(*LOAN_KEY, "original_id")
            .distinct()
        )
        joined_df = lookup_join(restructured, new_ids, LOAN_KEY)
        return lookup_join(joined_df, original_ids, ["customer_id", "original_id"]).agg(
            lit(table_name).alias("table_name"),
            count("*").alias("n_restructured"),
            count_if(matches_new & ~matches_original).alias("new_only"),
            count_if(~matches_new & matches_original).alias("original_only"),
            count_if(matches_new & matches_original).alias("both_ids"),
            count_if(~matches_new & ~matches_original).alias("neither_id"),
        )

    return count_matches("loan_outcomes").unionByName(count_matches("scoring_loans"))


def audit_invalid_values(portfolio: Portfolio) -> DataFrame:
    """Count the violations of each validation rule and report the first failing row.

    Cleaning does not enforce these rules, so a spike here is the only sign of a broken extract.
    """

    def build_month_rule(name: str) -> dict[str, Column]:
        month = col(name)
        is_valid = month.between(100001, 999912) & (month % 100).between(1, 12)
        return {f"{name}_not_a_month": ~is_valid}

    payment_dates = ("cutoff", "first_paid_on", "last_paid_on")
    rules: dict[str, dict[str, Column]] = {
        "scoring_loans": build_month_rule("period"),
        "loan_outcomes": {
            **build_month_rule("period"),
            "label_not_0_or_1": ~col("label").isin(0, 1),
            **{f"negative_{name}": col(name) < 0 for name in OUTCOME_AMOUNT_COLUMNS},
        },
        "loan_payments": {
            **{
                f"{name}_not_a_date": ~is_calendar_date(col(name))
                for name in payment_dates
            },
            "negative_installment": col("installment") < 0,
            "negative_payment": col("total_paid") < 0,
            "payment_dates_reversed": col("first_paid_on") > col("last_paid_on"),
        },
        "customer_profiles": {
            "load_not_a_date": ~is_calendar_date(pack_date(*SNAPSHOT_DATE_COLUMNS)),
            "age_out_of_range": ~col("age").between(0, MAX_VALID_AGE),
        },
        "loan_scores": {
            **build_month_rule("score_cutoff"),
            **{f"{p}_out_of_range": ~col(p).between(0, 1) for p in PROBABILITY_COLUMNS},
        },
    }

    def build_rule_metrics(table: str) -> list[Column]:
        return [
            struct(
                lit(table).alias("table_name"),
                lit(rule).alias("rule"),
                count_if(is_invalid).alias("n_rows"),
                try_divide(count_if(is_invalid), count("*")).alias("share"),
                F.min(when(is_invalid, col("seq"))).alias("first_seq"),
            )
            for rule, is_invalid in rules[table].items()
        ]

    return union_all(
        df.agg(array(build_rule_metrics(table)).alias("findings")).select(
            inline("findings")
        )
        for table, df in portfolio.tables(list(rules)).items()
    )


def find_spelling_variants(portfolio: Portfolio) -> DataFrame:
    """Find cleaned categories that differ from a more common one only in case, accents or spaces.

    Each of the model's text features is checked in its source table. The model one-hot encodes
    each variant as a separate category, and a scorecard ignores it.
    """

    def count_spellings(df: DataFrame, *features: str) -> DataFrame:
        return category_counts(df, features, n_rows=lit(True)).dropna()

    profile_features = ("customer_type", "party_status", "subsegment", "office_region")
    counts = union_all(
        [
            count_spellings(
                clean_outcomes(portfolio.outcomes), "product", "division", "segment"
            ),
            count_spellings(
                filter_active_payments(portfolio.payments), "bank_adjustment"
            ),
            count_spellings(portfolio.profiles, *profile_features),
        ]
    )
    counts = materialize(
        counts.withColumn("plain", normalize_text(col("category"))), "spellings"
    )
    canonical_spellings = counts.groupBy("feature", "plain").agg(
        min_by("category", struct(-col("n_rows"), "category")).alias("usual_spelling"),
        F.max("n_rows").alias("usual_rows"),
    )
    return (
        lookup_join(counts, canonical_spellings, ["feature", "plain"], "inner")
        .filter(col("category") != col("usual_spelling"))
        .drop("plain")
    )
