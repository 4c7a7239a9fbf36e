"""Edge case tests for the business rules, with hand-written expected values."""

import pytest
from pyspark.sql.functions import col

from duecast import MissingColumnsError, Portfolio
from duecast.functions import metrics
from duecast.functions.bands import age_band, payment_status, probability_band
from duecast.functions.dates import is_calendar_date
from duecast.plans import billing, cleaning, features
from duecast.sources.schemas import conform_to_schema
from tests.support import portfolio, table, values

NAN = float("nan")
INACTIVE_PAYMENT = {"installment": 0.0, "total_paid": 0.0}


@pytest.mark.parametrize(
    ("band", "cases"),
    [
        (
            probability_band,
            {
                "Baja": [0.0, 0.4],
                "Media": [0.41, 0.7],
                "Alta": [0.71, 1.0],
                None: [-0.01, 1.01, None, NAN],
            },
        ),
        (
            payment_status,
            {
                "PAGO_MENOS": [-5.0, 99.9],
                "IGUAL": [100.0],
                "PAGO_MAS": [100.1, None, NAN],
            },
        ),
        (
            age_band,
            {
                "MENOR": [17.0],
                "ADULTO_JOVEN": [18.0, 40.0, None, NAN],
                "AULTO_MAYOR": [41.0],
            },
        ),
    ],
)
def test_band_boundaries(spark, band, cases):
    rows = [(value, expected) for expected, inputs in cases.items() for value in inputs]
    result = spark.createDataFrame(rows, "x double, expected string").select(
        "*", band(col("x"))
    )
    assert [
        (x, actual) for x, expected, actual in result.collect() if actual != expected
    ] == []


def test_is_calendar_date_accepts_only_valid_dates(spark):
    cases = {
        20240229: True,
        20230229: False,
        20231301: False,
        2023011: False,
        202301310: False,
    }
    dates = spark.createDataFrame([(date,) for date in [*cases, None]], "date long")
    assert dict(values(dates.select("date", is_calendar_date(dates.date)))) == cases | {
        None: None
    }


def test_payment_cadence_and_monthly_filter(spark):
    cases = [
        ([20230131], None, 0),
        ([None, None], None, 0),
        ([20230331, 20230131, 20230228], "1", 3),
        ([20231231, 20240131], "1", 2),
        ([20230131, 20230131, 20230230], "1", 3),
        ([20231231, 20231331, 20240229], "1", 3),
        ([20230131, 20230331], "2", 0),
        ([20230115, 20230131], "0", 0),
        ([20231431, 20240131], "-1", 0),
        ([20230115, 20230131, 20230228], "Variable", 0),
        ([20230131, 20230228, 20230430], "Variable", 0),
        ([20230131, 20230228, None], "Variable", 0),
    ]
    payment_rows = [
        {"obligation_id": loan_id, "cutoff": cutoff}
        for loan_id, (cutoffs, _, _) in enumerate(cases)
        for cutoff in cutoffs
    ]
    payments = table(spark, "loan_payments", payment_rows)
    cadences = dict(
        values(billing.payment_cadence(payments), "obligation_id", "cadence")
    )
    counts = dict(
        values(billing.get_monthly_payments(payments).groupBy("obligation_id").count())
    )
    for loan_id, (_, expected_cadence, expected_count) in enumerate(cases):
        assert (cadences[loan_id], counts.get(loan_id, 0)) == (
            expected_cadence,
            expected_count,
        )


def test_inactive_month_breaks_monthly_cadence_only_mid_history(spark):
    payment_rows = [
        {"obligation_id": inactive_idx, "cutoff": cutoff}
        | (INACTIVE_PAYMENT if i == inactive_idx else {})
        for inactive_idx in range(3)
        for i, cutoff in enumerate([20230131, 20230228, 20230331])
    ]
    monthly_loans = billing.get_monthly_loans(
        table(spark, "loan_payments", payment_rows)
    )
    assert values(monthly_loans, "obligation_id", "cutoff") == [
        (0, 20230331),
        (2, 20230228),
    ]


def test_payment_with_missing_amount_is_active(spark):
    amounts = [
        (0.0, 0.0),
        (0.0, 5.0),
        (5.0, 0.0),
        (None, 0.0),
        (0.0, NAN),
        (None, None),
    ]
    payment_rows = [{"installment": due, "total_paid": paid} for due, paid in amounts]
    active_payments = cleaning.filter_active_payments(
        table(spark, "loan_payments", payment_rows)
    )
    assert values(active_payments, "seq") == [(1,), (2,), (3,), (4,), (5,)]


def test_credit_card_name_normalization_is_table_specific(spark):
    rows = [
        {"product": name}
        for name in ("Tarjetas de Credito", "Tarjeta de Crédito", "ß ", None)
    ]
    outcomes = cleaning.clean_outcomes(table(spark, "loan_outcomes", rows))
    payments = cleaning.clean_payments(table(spark, "loan_payments", rows))
    assert values(outcomes, "seq", "product") == list(
        enumerate(["TARJETA DE CREDITO", "TARJETA DE CRÉDITO", "SS ", None])
    )
    assert values(payments, "seq", "product") == list(
        enumerate(["TARJETAS DE CREDITO", "TARJETA DE CREDITO", "SS ", None])
    )
    assert values(cleaning.clean_outcomes(outcomes)) == values(outcomes)


def test_latest_outcome_skips_incomplete_rows_and_keeps_first_on_tie(spark):
    rows = [
        {"period": None},
        {"period": 202311},
        {"period": 202311},
        {"period": 202310},
        {"period": 202312, "contacts": None},
        {"period": 202312, "amount": NAN},
        {"period": 202401, "customer_id": None},
    ]
    assert values(
        cleaning.get_latest_outcomes(table(spark, "loan_outcomes", rows)), "seq"
    ) == [(1,)]


def test_training_features_require_score_but_not_profile(spark):
    loans = [{"obligation_id": 10}, {"obligation_id": 11}]
    tables = portfolio(
        spark,
        loan_outcomes=loans,
        loan_payments=[
            loan | {"cutoff": day} for loan in loans for day in (20230131, 20230228)
        ],
        loan_scores=loans[:1],
    )
    df = features.training_features(tables)
    assert values(df, "seq", "id", "doc_type") == [
        (0, "1#nan#10", None),
        (1, "1#nan#10", None),
    ]


def test_scoring_features_include_unmatched_loans(spark):
    tables = portfolio(
        spark,
        scoring_loans=[{"customer_id": None, "original_id": 2, "obligation_id": 3}],
        customer_profiles=[{"customer_id": None, "age": 70, "doc_type": 1}],
    )
    df = features.scoring_features(tables.scoring, features.LatestRecords.of(tables))
    assert values(df) == [(0, "nan#2#3", *[None] * 14, "PAGO_MAS", "ADULTO_JOVEN")]


def test_f1_is_computed_for_positive_class(spark):
    counts = spark.createDataFrame(
        [(1, 1, 1, 3), (0, 0, 0, 9)], list(metrics.CONFUSION_CELLS)
    )
    assert values(counts.select("tn", metrics.f1())) == [(3, 0.5), (9, 0.0)]


def test_schema_validation_reports_all_missing_columns_in_one_error(spark):
    tables = Portfolio(
        spark, lambda name: table(spark, name, []).drop("contacts", "installment")
    )
    with pytest.raises(
        MissingColumnsError, match="loan_payments lacks installment"
    ) as exc_info:
        tables.check_schemas()
    assert exc_info.value.missing == {
        "loan_outcomes": ["installment", "contacts"],
        "loan_payments": ["installment"],
    }


def test_conform_to_schema_casts_floats_to_integers_and_keeps_extra_columns(spark):
    columns = ["seq", "customer_id", "original_id", "obligation_id", "period", "note"]
    raw_df = spark.createDataFrame([(1, 2.0, NAN, 3, "202401", "x")], columns)
    assert values(conform_to_schema(raw_df, "scoring_loans")) == [
        (1, 2, None, 3, 202401, "x")
    ]


@pytest.mark.parametrize("stray", [None, 190001, 999912, -(2**63), 2**63 - 1])
def test_point_in_time_join_matches_prior_records_despite_outlier_periods(spark, stray):
    outcomes = [{"period": period} for period in (202401, 202403, 202403, None)]
    outcomes += [
        {"customer_id": None, "period": 202401},
        {"customer_id": 2, "period": 202401},
    ]
    outcomes += [{"customer_id": 3, "period": stray}]
    cutoffs = [20230131, 20230605, 20230605, None, 20240229, 20240301]
    load_dates = [
        (2022, 12, 31),
        (2023, 2, None),
        (2023, 2, 1),
        (2024, 2, None),
        (2024, None, 1),
    ]
    date_columns = ["ingestion_year", "ingestion_month", "ingestion_day"]
    tables = portfolio(
        spark,
        loan_outcomes=outcomes,
        loan_payments=[{"cutoff": cutoff} for cutoff in cutoffs]
        + [{"customer_id": None, "cutoff": 20231231}],
        loan_scores=[
            {"score_cutoff": month} for month in (202201, 202305, 202401, 202403, None)
        ],
        customer_profiles=[
            dict(zip(date_columns, load_date)) for load_date in load_dates
        ],
    )
    df = features.point_in_time_features(tables).filter(
        "customer_id IS DISTINCT FROM 3"
    )
    assert values(df, "seq", "payment_seq", "score_seq", "profile_seq") == [
        (0, 1, 1, 2),
        (1, 4, 2, 3),
        (5, None, None, None),
    ]
    assert set(values(df, "payment_status", "age_band")) == {
        ("PAGO_MAS", "ADULTO_JOVEN")
    }
