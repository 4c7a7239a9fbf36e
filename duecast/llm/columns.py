"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst would otherwise inline it into array lambdas and recompute it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def wide_hash(name: str, *values: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash as the columns ``<name>_1`` and ``<name>_2``.

    A 64-bit hash would produce collisions in a corpus of a trillion lines.
    """
    return {f"{name}_{half}": xxhash64(lit(half), *values) for half in (1, 2)}


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    return rows.select(struct("*").alias("row"), *alias_columns(**temp_columns))


def unpack_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_row``, adding or replacing ``result_columns``."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return rows.select(*columns.values())
