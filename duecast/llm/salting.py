"""Key salting for joining rows to their own aggregates when keys are skewed.

Each row gets a salt. Aggregating by key collects the observed salts in a bitmask, and each summary
row is replicated only for those salts. A rare key therefore adds no overhead, while a hot key is
spread over ``SALTS`` tasks, which adaptive query execution may split further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# One salt per bit of the bigint bitmask.
SALTS = 64


def with_salt(rows: DataFrame, *salt_cols: Column | str) -> DataFrame:
    """Add ``salt`` by hashing ``salt_cols``, which should vary among rows with the same key."""
    return rows.withColumn("salt", pmod(xxhash64(*salt_cols), lit(SALTS)).cast("int"))


def collect_salts() -> Column:
    """Aggregate a group's salt values into the bitmask column ``salts``."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` (with ``salt``) to ``summary`` (with ``salts``), dropping both salt columns."""
    all_salts = sequence(lit(0), lit(SALTS - 1))
    observed_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    replicated_summary = summary.withColumn("salt", explode(observed_salts)).drop(
        "salts"
    )
    return rows.join(replicated_summary, [*keys, "salt"], how).drop("salt")
