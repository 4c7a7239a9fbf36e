"""Input table schemas and schema validation.

``seq`` is a unique sequence number in arrival order, used as the tiebreaker. It is metadata, so
rows are duplicates if they match on every other column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.functions.numbers import nan_to_null

LOAN_KEY = ["customer_id", "obligation_id"]
SNAPSHOT_DATE_COLUMNS = ["ingestion_year", "ingestion_month", "ingestion_day"]
PROBABILITY_COLUMNS = ["p_pay", "p_arrears", "p_cure"]

SCHEMAS = {
    "scoring_loans": """
        seq bigint, customer_id bigint, original_id bigint, obligation_id bigint, period bigint""",
    "loan_outcomes": """
        seq bigint, customer_id bigint, original_id bigint, obligation_id bigint, period bigint,
        label int, label_type string, division string, segment string, product string,
        amount double, overdue double, principal double, total_debt double, installment double,
        paid_before_due double, installment_paid_pct double, month_paid double,
        month_paid_pct double, n_options bigint, contacts bigint, n_actions bigint,
        n_agreements bigint, any_action int, any_agreement int, any_promise_kept int,
        option_applied string, option_reply string, option_reply_orig string,
        applied_option string, applied_group string, second_option string, third_option string""",
    "loan_payments": """
        seq bigint, customer_id bigint, obligation_id bigint, cutoff bigint, installment double,
        total_paid double, paid_pct double, bank_adjustment string, product string,
        segment string, source_app string, reported_status string, first_paid_on bigint,
        last_paid_on bigint""",
    "customer_profiles": """
        seq bigint, customer_id bigint, ingestion_year int, ingestion_month int,
        ingestion_day int, doc_type bigint, customer_type string, party_status string,
        age bigint, education string, profile_segment string, subsegment string, niche string,
        office_region string""",
    "loan_scores": """
        seq bigint, customer_id bigint, obligation_id bigint, score_cutoff bigint, batch bigint,
        p_pay double, p_arrears double, p_cure double""",
    "extract_lines": """
        line_id bigint, file_id bigint, feed string, line_no bigint, line_text string""",
    "scorecard": """
        feature string, category string, weight double""",
}

# Target table for each CSV feed.
FEED_TABLES = {
    "scoring": "scoring_loans",
    "outcomes": "loan_outcomes",
    "payments": "loan_payments",
    "profiles": "customer_profiles",
    "scores": "loan_scores",
}


class MissingColumnsError(ValueError):
    """Raised when required columns are missing; ``missing`` lists them by table."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        details = (
            f"{table} lacks {', '.join(names)}" for table, names in missing.items()
        )
        super().__init__("Missing columns: " + "; ".join(details))


def column_types(table: str) -> dict[str, str]:
    """Return a table's column names mapped to their SQL types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def content_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "seq"]


def require_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``MissingColumnsError`` unless every table has all its declared columns."""
    missing = {
        table: [name for name in column_types(table) if name not in df.columns]
        for table, df in tables.items()
    }
    if any(missing.values()):
        raise MissingColumnsError(
            {table: names for table, names in missing.items() if names}
        )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against a table's schema, cast to its types and replace NaN with null.

    Extra columns are kept. Everything in ``duecast.plans`` expects conformed tables.
    """
    require_columns({table: df})
    declared_types = column_types(table)
    casts = {}
    for name, source_type in df.dtypes:
        target_type = declared_types.get(name, source_type)
        if source_type in ("float", "double"):
            casts[name] = nan_to_null(col(name)).cast(target_type)
        elif target_type == "double":
            casts[name] = nan_to_null(col(name).cast(target_type))
        elif target_type != source_type:
            casts[name] = col(name).cast(target_type)
    return df.withColumns(casts) if casts else df
