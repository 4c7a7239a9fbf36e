"""A wrapper around Spark's internal Bloom filter, for key sets too large to broadcast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from duecast.sources.scratch import materialize

# Spark allocates 8 bits per key up to this limit, 8 MB by default.
MAX_BITS_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"
# With fewer bits per key, nearly every row would pass the filter.
MIN_BITS_PER_KEY = 3


def bloom_might_contain(keys_df: DataFrame, n_keys: int) -> Column:
    """Return a Bloom filter predicate for membership in the ``n_keys`` rows of ``keys_df``.

    Tested rows must have the columns of ``keys_df``, with the same types. There are no false
    negatives. The false positive rate is about 2% until the filter reaches its maximum size, then
    rises with the key count until every row passes.
    """
    spark = keys_df.sparkSession
    if not keys_df.columns or n_keys * MIN_BITS_PER_KEY > int(
        spark.conf.get(MAX_BITS_SETTING)
    ):
        return lit(True)
    key_hash = xxhash64(*keys_df.columns)
    capacity = lit(n_keys).cast("bigint")
    bloom_agg = _catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", key_hash, capacity
    )
    bloom_df = materialize(keys_df.agg(bloom_agg.alias("bits")), "bloom-filter")
    return _catalyst_expression(
        spark, "BloomFilterMightContain", bloom_df.scalar(), key_hash
    )


def _catalyst_expression(spark: SparkSession, class_name: str, *args: Column) -> Column:
    """Build a Catalyst runtime filter expression that Spark does not expose in SQL or Python."""
    utils = spark._jvm.org.apache.spark.sql.classic.ExpressionUtils
    expr_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{class_name}"
    )
    return Column(
        utils.column(expr_class(*(utils.expression(column._jc) for column in args)))
    )
