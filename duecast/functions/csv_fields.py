"""Strict parsing of CSV lines and fields.

Spark's CSV source assumes one column order for all files, supports a single null marker and
silently repairs malformed quotes. Column order and null markers vary between extracts, and
malformed lines must be quarantined, so lines are split here with built-in string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# All null markers that the extracts may use, quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long text fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_DIGITS = r"\A[+-]?\d++\z"
_PLAIN_INTEGER = r"\A[+-]?\d++(?:\.0*+)?\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if a quoted field is not properly closed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)++\z"),
        transform(regexp_extract_all(terminated, lit(f"({_FIELD}),")), unquote),
    )


def unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_MARKERS), text)


def normalize_null_fields(fields: Column) -> Column:
    """Replace every null marker in an array of fields with null."""
    return transform(fields, null_if_missing)


def parse_double(text: Column) -> Column:
    """Parse a decimal number, ``inf`` or ``-inf``; return null for anything else."""
    return when(
        text.rlike(_DECIMAL) | text.isin("inf", "-inf"), text.try_cast("double")
    )


def parse_digits(text: Column) -> Column:
    """Parse optionally signed digits as ``bigint``; return null if invalid or out of range."""
    return when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer in any decimal notation, such as ``3.0`` or ``1.2E+06``; null if invalid.

    Uncommon notations are parsed in a lambda so that Spark generates a small method for each column
    of the projection. A single method for many columns would exceed the JVM's JIT size limit.
    """
    plain = substring_index(text, ".", 1).try_cast("bigint")
    fallback = transform(array(text), _decimal_to_exact_bigint)[0]
    return when(text.rlike(_PLAIN_INTEGER), plain).when(text.rlike(_DECIMAL), fallback)


def parse_value(field: Column, data_type: str) -> Column:
    """Parse a field as ``string``, ``double``, ``bigint`` or ``int``; null if missing or invalid."""
    if data_type == "string":
        return null_if_missing(field)
    # No null marker parses as a number, so numeric types can skip the NULL_MARKERS check.
    if data_type == "double":
        return parse_double(field)
    return parse_whole_number(field).try_cast(data_type)


def _decimal_to_exact_bigint(text: Column) -> Column:
    """Convert a decimal string to ``bigint``; return null if it is fractional or out of range.

    Scientific notation is cast via decimal because a double would corrupt long ids. That cast loses
    the fractional part, which is detected by comparing significant digits.
    """
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(20,0)").try_cast("bigint")
    exact = when(_significant_digits(rounded.cast("string")) == digits, rounded)
    return when(digits == "", 0).when(
        F.abs(text.try_cast("double")).between(1, 1e19), exact
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
