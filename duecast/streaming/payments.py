"""Streaming jobs for loan payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    create_map,
    explode,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from duecast.functions.bands import is_underpaid
from duecast.functions.dates import month_of
from duecast.functions.numbers import finite_or_zero
from duecast.operators.records import first_per_key
from duecast.plans.billing import payment_cadence
from duecast.plans.cleaning import all_not_null, clean_payments
from duecast.sources.schemas import LOAN_KEY, SCHEMAS
from duecast.sources.scratch import materialize
from duecast.sources.stored import COMMIT_COLUMN, AppendTable, UpsertTable
from duecast.streaming.deliveries import (
    DeliveryStream,
    commit_per_batch,
    upsert_changes,
)
from duecast.streaming.ledger import MonthlyAppendLog

BILL_KEY = [*LOAN_KEY, "cutoff"]


class PaymentIngest(DeliveryStream):
    """Appends cleaned payments to a table partitioned by month and quarantines rows with null keys.

    Batches are rebalanced by month, since late data would make every task write a small file per
    month. Adaptive query execution splits large months across tasks; a small month becomes one file.
    """

    def result(self) -> DataFrame:
        schema = f"{SCHEMAS['loan_payments']}, bill_month bigint"
        payments = self._spark.read.schema(schema).parquet(
            f"{self._output_dir}/payments"
        )
        return payments.select(
            "seq", "bill_month", *payments.drop("seq", "bill_month").columns
        )

    def quarantine(self) -> DataFrame:
        """Return the uncleaned rows quarantined for a null ID or cutoff date."""
        reader = self._spark.read.schema(SCHEMAS["loan_payments"])
        return reader.parquet(f"{self._output_dir}/quarantine")

    def _writers(self) -> dict[str, DataStreamWriter]:
        payments = self._arriving("loan_payments")
        bills = _get_dated_bills(payments).hint("rebalance", "bill_month")
        writers = {
            "payments": bills.writeStream.partitionBy("bill_month"),
            "quarantine": payments.filter(~all_not_null(*BILL_KEY)).writeStream,
        }
        return {
            name: writer.format("parquet").option("path", f"{self._output_dir}/{name}")
            for name, writer in writers.items()
        }


class CadenceTracker(DeliveryStream):
    """Maintains each loan's payment cadence, allowing late bills to fill gaps in its history.

    The state is each loan's set of billing dates. The cadence logic is shared with the batch plan.
    """

    _SCHEMA = """
        customer_id bigint, obligation_id bigint, n_cutoffs bigint, first_cutoff bigint,
        last_cutoff bigint, cadence string"""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._loans = UpsertTable(
            spark, f"{output_dir}/cadence", self._SCHEMA, LOAN_KEY
        )

    def result(self) -> DataFrame:
        return self._loans.read()

    def _writers(self) -> dict[str, DataStreamWriter]:
        loans = payment_cadence(self._arriving("loan_payments")).select(
            *LOAN_KEY,
            size("cutoffs").cast("bigint").alias("n_cutoffs"),
            array_min("cutoffs").alias("first_cutoff"),
            array_max("cutoffs").alias("last_cutoff"),
            "cadence",
        )
        return {"cadence": upsert_changes(loans, self._loans)}


class MonthlyCollections(DeliveryStream):
    """Incrementally maintains billed and collected totals per month and product.

    Bills are deduplicated by keeping the lowest ``seq``. The ledger records only bills that are new
    or that supersede the current version, which is then retracted from the totals.
    """

    _VERSION = "struct<seq: bigint, product: string, is_short: boolean, due: double, paid: double>"
    _BILL_SCHEMA = f"""
        customer_id bigint, obligation_id bigint, cutoff bigint, version {_VERSION},
        replaced {_VERSION}, month bigint"""
    _TOTALS_SCHEMA = """
        bill_month bigint, product string, n_bills bigint, n_short bigint, total_due double,
        total_paid double"""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._ledger = MonthlyAppendLog(spark, f"{output_dir}/bills", self._BILL_SCHEMA)
        self._totals = AppendTable(spark, f"{output_dir}/totals", self._TOTALS_SCHEMA)

    def result(self) -> DataFrame:
        return self._totals.read(self._totals.commits()[-1:]).drop(COMMIT_COLUMN)

    def _writers(self) -> dict[str, DataStreamWriter]:
        bills = _get_dated_bills(self._arriving("loan_payments"))
        return {"totals": commit_per_batch(bills, self._totals, self._totals_after)}

    def _totals_after(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        changed_bills = self._ledger.append(
            self._winning_bills(batch_df, batch_id), batch_id
        )
        versions_by_sign = create_map(lit(1), "version", lit(-1), "replaced")
        sign, bill = col("sign"), col("bill")
        deltas = (
            changed_bills.select(
                "month", explode(versions_by_sign).alias("sign", "bill")
            )
            .filter(bill.isNotNull())
            .select(
                col("month").alias("bill_month"),
                bill["product"].alias("product"),
                sign.alias("n_bills"),
                when(bill["is_short"], sign).otherwise(0).alias("n_short"),
                (sign * bill["due"]).alias("total_due"),
                (sign * bill["paid"]).alias("total_paid"),
            )
        )
        group_keys = ["bill_month", "product"]
        sums = [F.sum(name).alias(name) for name in deltas.drop(*group_keys).columns]
        prev_totals = self._totals.read(range(batch_id)[-1:]).drop(COMMIT_COLUMN)
        return (
            deltas.unionByName(prev_totals)
            .groupBy(group_keys)
            .agg(*sums)
            .filter(col("n_bills") > 0)
        )

    def _winning_bills(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        version = struct(
            "seq",
            "product",
            is_underpaid(col("paid_pct")).alias("is_short"),
            finite_or_zero("installment").alias("due"),
            finite_or_zero("total_paid").alias("paid"),
        )
        incoming = first_per_key(batch_df, BILL_KEY, ["seq"]).select(
            *BILL_KEY, col("bill_month").alias("month"), version.alias("version")
        )
        incoming = materialize(incoming, "offered-bills")
        history = self._ledger.before(batch_id, incoming).join(
            incoming, BILL_KEY, "left_semi"
        )
        existing = history.groupBy(BILL_KEY).agg(F.min("version").alias("replaced"))
        is_new_or_earlier = isnull("replaced") | (
            col("version.seq") < col("replaced.seq")
        )
        return incoming.join(existing, BILL_KEY, "left").filter(is_new_or_earlier)


def _get_dated_bills(payments: DataFrame) -> DataFrame:
    bills = clean_payments(payments.filter(all_not_null(*BILL_KEY)))
    return bills.withColumn("bill_month", month_of(col("cutoff")))
