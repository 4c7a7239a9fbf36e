"""Bucket numeric values into the categories used by the model and the reports.

Saved scorecards and downstream consumers depend on the exact labels, including misspellings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from duecast.functions.numbers import nan_to_null

# Probability bands with their inclusive upper bounds; the first one starts at 0.
PROBABILITY_BANDS = {"Baja": 0.4, "Media": 0.7, "Alta": 1.0}

# Payment status labels, and the percentage that represents full payment.
PAID_SHORT = "PAGO_MENOS"
PAID_EXACTLY = "IGUAL"
PAID_MORE = "PAGO_MAS"
FULL_PAYMENT_PCT = 100

# Age band labels, and the inclusive age range for young adults.
MINOR = "MENOR"
YOUNG_ADULT = "ADULTO_JOVEN"
OLDER_ADULT = "AULTO_MAYOR"
YOUNG_ADULT_AGES = (18, 40)


def probability_band(probability: Column) -> Column:
    """Return the band for a probability, or null if it is missing or outside [0, 1]."""
    bands = (
        when(probability.between(0, upper), band)
        for band, upper in PROBABILITY_BANDS.items()
    )
    return coalesce(*bands)


def is_underpaid(paid_pct: Column) -> Column:
    """Check whether less than the installment was paid; never true for a missing percentage."""
    return paid_pct < FULL_PAYMENT_PCT


def payment_status(paid_pct: Column) -> Column:
    """Classify a payment as underpaid, exact or overpaid.

    A missing percentage is treated as overpaid, as the models expect.
    """
    return (
        when(is_underpaid(paid_pct), PAID_SHORT)
        .when(paid_pct == FULL_PAYMENT_PCT, PAID_EXACTLY)
        .otherwise(PAID_MORE)
    )


def age_band(age: Column) -> Column:
    """Classify an age as minor, young adult or older adult; default to young adult if missing."""
    min_age, max_age = YOUNG_ADULT_AGES
    clean_age = nan_to_null(age)
    return (
        when(clean_age < min_age, MINOR)
        .when(clean_age > max_age, OLDER_ADULT)
        .otherwise(YOUNG_ADULT)
    )
