"""Shared file source, query lifecycle and sinks for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duecast.sources.schemas import SCHEMAS, conform_to_schema
from duecast.sources.stored import AppendTable, UpsertTable

# A backlog is processed in micro-batches of up to this size, each committed separately.
MAX_BATCH_BYTES = 64 << 30


class DeliveryStream(ABC):
    """Base class for jobs that stream Parquet files from ``<inbox>/<table name>/``.

    Output tables and checkpoints are both stored in ``output_dir``, so a job restarted with the
    same directory resumes without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        self._spark = spark
        self._inbox = inbox
        self._output_dir = output_dir

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` (e.g. ``"5 minutes"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self._output_dir}/checkpoints/{name}")
            .start()
            for name, writer in self._writers().items()
        ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output of the micro-batches processed so far."""

    @abstractmethod
    def _writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def _arriving(self, table: str) -> DataFrame:
        reader = self._spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return conform_to_schema(
            reader.schema(SCHEMAS[table]).parquet(f"{self._inbox}/{table}"), table
        )


def upsert_changes(aggregate: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate's updates exactly once per micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.apply(batch_df, version=batch_id)
        else:
            # A replayed batch is already committed, but must still run to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    return aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)


def commit_per_batch(
    stream: DataFrame,
    table: AppendTable,
    transform: Callable[[DataFrame, int], DataFrame],
) -> DataStreamWriter:
    """Return a writer that commits each transformed micro-batch exactly once, under its batch ID."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.write(transform(batch_df, batch_id), batch_id)

    return stream.writeStream.foreachBatch(write_batch)
