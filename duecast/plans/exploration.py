"""Exploratory profiling of the five tables: row counts, frequencies, nulls and distributions."""

import datetime
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from duecast.operators import profiling
from duecast.operators.joins import union_all
from duecast.operators.profiling import ALL
from duecast.operators.quantiles import compute_summary_stats
from duecast.plans import audits, cleaning
from duecast.plans.billing import payment_cadence
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import content_columns
from duecast.sources.scratch import create_local_dataframe

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
PREVIEW_ROWS = 5
YEAR_END_LOAD_DATE = datetime.date(2023, 12, 31)

# Categorical columns that ``preaggregate_payments`` preserves as grouping keys.
PAYMENT_CATEGORIES = ["cutoff", "product", "segment", "source_app", "bank_adjustment"]

# Outcome columns that analysts review, in the order used in their spreadsheet.
REVIEW_COLUMNS = """
    customer_id original_id obligation_id period label label_type division segment product amount
    overdue principal total_debt n_options any_action any_promise_kept any_agreement option_applied
    installment paid_before_due installment_paid_pct month_paid month_paid_pct option_reply
    option_reply_orig""".split()


def explore_scoring_loans(scoring: DataFrame) -> DataFrame:
    """Count rows, customers, duplicate rows, nulls per column and rows per month."""
    content_cols = content_columns(scoring)
    return union_all(
        [
            _count_rows_and_customers(scoring),
            profiling.count_duplicate_rows(scoring, content_cols),
            profiling.null_counts(scoring, content_cols),
            profiling.value_counts(scoring, period=col("period")),
        ]
    )


def explore_outcomes(outcomes: DataFrame) -> DataFrame:
    """Profile raw and cleaned row counts, duplicates, months, products and customers per category."""
    complete = cleaning.filter_complete_outcomes(outcomes)
    normalized = cleaning.normalized_outcome_categories()
    if_complete = partial(when, cleaning.is_complete_outcome())
    frequencies = profiling.value_counts(
        outcomes,
        rows=lit(ALL),
        complete_rows=if_complete(ALL),
        period=if_complete(col("period")),
        raw_product=if_complete(col("product")),
        product=if_complete(normalized["product"]),
    )
    customer_counts = _count_customers(
        outcomes,
        segment_customers=if_complete(normalized["segment"]),
        division_customers=if_complete(normalized["division"]),
    )
    counts = [
        frequencies,
        customer_counts,
        profiling.count_duplicate_rows(complete, content_columns(complete)),
    ]
    return profiling.fill_missing_totals(
        union_all(counts), "rows", "customers", "complete_rows"
    )


def preaggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate equivalent payments into one weighted row with their minimum ``seq``.

    The result preserves ``PAYMENT_CATEGORIES``, which values are null, whether a bill was inactive
    or paid exactly, the status of exact payments and the amount of undated ones. Use it only for
    counts over these: other values are blanked, and amounts come from an arbitrary row per group.
    """
    amount_cols = ["installment", "total_paid"]
    is_exact = audits.is_paid_exactly()
    amount_group_keys = [
        *map(isnull, amount_cols),
        cleaning.is_inactive_payment(),
        is_exact,
        when(audits.is_missing_payment_date(), col("total_paid")),
    ]
    other_cols = payments.drop("seq", *PAYMENT_CATEGORIES, *amount_cols).columns
    blanked = {name: when(isnotnull(name), "") for name in other_cols}
    status = when(is_exact, col("reported_status")).otherwise(
        blanked["reported_status"]
    )
    return (
        payments.withColumns(blanked | {"reported_status": status})
        .groupBy(*PAYMENT_CATEGORIES, *other_cols, *amount_group_keys)
        .agg(
            F.min("seq").alias("seq"),
            F.count("*").alias(profiling.ROW_WEIGHT_COLUMN),
            *(first(name).alias(name) for name in amount_cols),
        )
        .select(*payments.columns, profiling.ROW_WEIGHT_COLUMN)
    )


def explore_payments(
    payments: DataFrame,
    preaggregated: DataFrame | None = None,
    cadence: DataFrame | None = None,
) -> DataFrame:
    """Profile total and active row counts, cutoffs, category frequencies and payment cadences.

    Pass the output of ``preaggregate_payments`` or ``payment_cadence`` to reuse it.
    """
    cadence = payment_cadence(payments) if cadence is None else cadence
    if_active = partial(when, ~cleaning.is_inactive_payment())
    frequencies = profiling.value_counts(
        payments if preaggregated is None else preaggregated,
        rows=lit(ALL),
        cutoff=col("cutoff"),
        active_rows=if_active(ALL),
        raw_product=if_active(col("product")),
        product=if_active(cleaning.normalized_payment_product()),
        **{
            name: if_active(col(name))
            for name in ("segment", "source_app", "bank_adjustment")
        },
    )
    customer_counts = _count_customers(
        payments, segment_customers=if_active(col("segment"))
    )
    cadence_counts = profiling.value_counts(cadence, cadence=col("cadence"))
    counts = union_all([frequencies, customer_counts, cadence_counts])
    return profiling.fill_missing_totals(counts, "rows", "customers", "active_rows")


def explore_profiles(
    profiles: DataFrame, load_date: datetime.date = YEAR_END_LOAD_DATE
) -> DataFrame:
    """Count the snapshots ingested on ``load_date``, total customers and customers per region."""
    in_load = (
        (col("ingestion_year") == load_date.year)
        & (col("ingestion_month") == load_date.month)
        & (col("ingestion_day") == load_date.day)
    )
    latest = cleaning.get_latest_profiles(profiles)
    # Rows with a null customer_id form one group, which contributes one latest snapshot.
    has_null_customer = count_if(isnull("customer_id")) > 0
    n_latest = count_distinct("customer_id") + has_null_customer.cast("int")
    return union_all(
        [
            _count_rows_and_customers(
                profiles, load_rows=count_if(in_load), latest_rows=n_latest
            ),
            profiling.value_counts(latest, office_region=col("office_region")),
        ]
    )


def select_outcomes_for_review(outcomes: DataFrame) -> DataFrame:
    """Select the review columns from the raw outcomes, with ``seq`` as the row identifier."""
    return outcomes.select("seq", *REVIEW_COLUMNS)


def products_per_segment(payments: DataFrame) -> DataFrame:
    """List each segment's distinct products, including null, in order of first appearance."""
    first_seen = (
        cleaning.clean_payments(payments)
        .filter(col("segment").isNotNull())
        .groupBy("segment", "product")
        .agg(F.min("seq").alias("seq"))
    )
    return first_seen.groupBy("segment").agg(
        sort_array(collect_list(struct("seq", "product")))["product"].alias("products"),
        F.count("product").alias("n_products"),
    )


def preview_rows(portfolio: Portfolio, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` of each table in ingestion order, serialized as JSON.

    Only ``seq`` is scanned in full. Its n-th lowest value is then pushed down as a filter, which
    lets the Parquet reader skip nearly all of the other columns' data.
    """
    tables = portfolio.tables()
    seq_bounds = union_all(
        df.select("seq")
        .orderBy("seq")
        .limit(n_rows)
        .agg(lit(name).alias("name"), F.max("seq"))
        for name, df in tables.items()
    )

    def preview_table(name: str, max_seq: int | None) -> DataFrame:
        row_json = to_json(
            struct(content_columns(tables[name])), {"ignoreNullFields": "false"}
        )
        first_rows = tables[name].filter(col("seq") <= max_seq)
        return first_rows.select(
            lit(name).alias("table_name"), "seq", row_json.alias("row_json")
        )

    row_no = row_number().over(Window.partitionBy("table_name").orderBy("seq"))
    previews = union_all(
        preview_table(name, max_seq) for name, max_seq in seq_bounds.collect()
    )
    return previews.select("table_name", row_no.alias("row_no"), "seq", "row_json")


def describe_numeric(portfolio: Portfolio) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    table_cols, value_dfs = [], []
    for table, df in portfolio.tables().items():
        column_ids = dict(
            zip(profiling.numeric_columns(df.drop("seq")), count(len(table_cols)))
        )
        value_dfs.append(profiling.unpivot_finite_values(df, column_ids))
        table_cols += [(table, name) for name in column_ids]
    column_lookup = create_local_dataframe(
        portfolio.spark,
        "column_no int, table_name string, column_name string",
        column_no=range(len(table_cols)),
        table_name=[table for table, _ in table_cols],
        column_name=[name for _, name in table_cols],
    )
    summary = compute_summary_stats(union_all(value_dfs), QUARTILES)
    return (
        column_lookup.join(summary, "column_no", "left")
        .fillna(0, ["n"])
        .drop("column_no")
    )


def null_ranking(
    portfolio: Portfolio, preaggregated: DataFrame | None = None
) -> DataFrame:
    """Rank each table's columns by null count, before and after cleaning.

    Pass the output of ``preaggregate_payments`` to reuse it.
    """
    stages = {(name, "raw"): df for name, df in portfolio.tables().items()}
    payments = portfolio.payments if preaggregated is None else preaggregated
    stages["loan_payments", "raw"] = payments
    stages["loan_outcomes", "cleaned"] = cleaning.filter_complete_outcomes(
        portfolio.outcomes
    )
    stages["loan_payments", "cleaned"] = cleaning.filter_active_payments(payments)
    counts = union_all(
        profiling.null_counts(df, content_columns(portfolio.table(name)))
        .select(lit(name), lit(stage), "item", "n")
        .toDF("table_name", "stage", "column_name", "n_missing")
        for (name, stage), df in stages.items()
    )
    rank_window = Window.partitionBy("table_name", "stage").orderBy(
        desc("n_missing"), "column_name"
    )
    return counts.withColumn("rank_no", row_number().over(rank_window))


def _count_customers(df: DataFrame, **categories: Column) -> DataFrame:
    """Count distinct non-null customers overall, and customers per category, in one scan."""
    non_null_group = when(isnotnull("customer_id"), ALL)
    return profiling.distinct_counts(
        df, "customer_id", customers=non_null_group, **categories
    )


def _count_rows_and_customers(df: DataFrame, **extra_aggs) -> DataFrame:
    return profiling.totals(
        df, rows=F.count("*"), customers=count_distinct("customer_id"), **extra_aggs
    )
