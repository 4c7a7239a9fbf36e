"""Streaming job for customer demographic snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from duecast.sources.schemas import SCHEMAS, SNAPSHOT_DATE_COLUMNS
from duecast.sources.stored import UpsertTable
from duecast.streaming.deliveries import DeliveryStream, upsert_changes


class ProfileUpsert(DeliveryStream):
    """Upserts each customer's latest profile; late-arriving older snapshots never overwrite it."""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        schema = f"{SCHEMAS['customer_profiles']}, n_snapshots bigint"
        self._profiles = UpsertTable(
            spark, f"{output_dir}/profiles", schema, ["customer_id"]
        )

    def result(self) -> DataFrame:
        return self._profiles.read()

    def _writers(self) -> dict[str, DataStreamWriter]:
        snapshots = self._arriving("customer_profiles")
        latest_date_then_lowest_seq = struct(*SNAPSHOT_DATE_COLUMNS, bitwise_not("seq"))
        customers = snapshots.groupBy("customer_id").agg(
            max_by(struct(snapshots.columns), latest_date_then_lowest_seq).alias(
                "newest"
            ),
            count("*").alias("n_snapshots"),
        )
        latest_profiles = customers.select("newest.*", "n_snapshots")
        return {"profiles": upsert_changes(latest_profiles, self._profiles)}
