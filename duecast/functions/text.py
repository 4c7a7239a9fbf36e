"""String normalization and composite identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)


def normalize_category(col_name: str, replacements: Mapping[str, str]) -> Column:
    """Uppercase a category, then replace exact matches. Accents and spaces are preserved."""
    upper = F.upper(col_name)
    result = upper
    for variant, canonical in replacements.items():
        result = when(upper == variant, canonical).otherwise(result)
    return result


def composite_id(*col_names: str) -> Column:
    """Concatenate id columns with ``#``, writing nulls as ``nan`` to preserve field positions."""
    return concat_ws(
        "#", *(coalesce(col(c).cast("string"), lit("nan")) for c in col_names)
    )


def normalize_text(text: Column) -> Column:
    """Uppercase, strip Spanish accents (precomposed or combining), collapse whitespace and trim."""
    unaccented = regexp_replace(
        translate(F.upper(text), "ÁÉÍÓÚÜÑ", "AEIOUUN"), r"\p{M}", ""
    )
    return trim(regexp_replace(unaccented, r"\s+", " "))
