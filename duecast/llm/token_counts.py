"""Maintain token totals by source, language and tokenizer version using signed deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, grouping, lit, when

from duecast.llm.bpe import BytePairTokenizer
from duecast.operators.joins import prefilter
from duecast.operators.records import first_per_key
from duecast.sources.scratch import materialize
from duecast.sources.stored import COMMIT_COLUMN, AppendTable

LEDGER_KEY = ["doc_id", "tokenizer"]
GROUP_KEY = ["source", "lang", "tokenizer"]
COUNT_COLUMNS = ["doc_id", *GROUP_KEY, "n_tokens"]
ENTRIES_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, sign int"
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


def count_tokens(
    docs: DataFrame, tokenizer: BytePairTokenizer, version: str
) -> DataFrame:
    """Count tokens per document and return upsert records for the ledger.

    Texts are never truncated, and null text has zero tokens. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(version).alias("tokenizer"),
        tokenizer.count("text").alias("n_tokens"),
        lit(False).alias("is_deleted"),
    )


def build_deletions(docs: DataFrame, version: str) -> DataFrame:
    """Build delete records for the given documents. Only ``doc_id`` is required."""
    return docs.select(
        "doc_id",
        lit(None).cast("string").alias("source"),
        lit(None).cast("string").alias("lang"),
        lit(version).alias("tokenizer"),
        lit(None).cast("bigint").alias("n_tokens"),
        lit(True).alias("is_deleted"),
    )


class TokenLedger:
    """Persisted token totals, updated incrementally without re-tokenizing the corpus.

    Each batch writes signed entries that retract a changed document's previous count and add its
    new one. These deltas are applied to the latest totals. Writing the totals commits the batch, so
    an interrupted job leaves the previous state intact. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 20):
        self._entries = AppendTable(spark, f"{path}/entries", ENTRIES_SCHEMA)
        self._balances = AppendTable(spark, f"{path}/balances", ENTRIES_SCHEMA)
        self._totals = AppendTable(spark, f"{path}/totals", TOTALS_SCHEMA)
        self._compact_after = compact_after

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply changes from ``count_tokens`` or ``build_deletions``; usable in ``foreachBatch``.

        Replaying a committed batch id is a no-op that returns False. New batch ids must increase.

        Rows with a null ``doc_id`` or ``tokenizer`` and deletes of unknown documents are ignored.
        Null or negative counts become 0, and a null source or language forms its own group. Changes
        are deduplicated by document and tokenizer, preferring deletes, then the highest count. An
        empty batch commits unchanged totals.
        """
        committed_ids = self._totals.commits()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(
                f"Batch {batch_id} is negative or older than the last committed one"
            )
        deduped_df = materialize(_deduplicate_changes(changes), "token-changes")
        [history_df] = prefilter([self._history()], deduped_df.select(LEDGER_KEY))
        retractions = history_df.join(deduped_df, LEDGER_KEY, "left_semi").withColumn(
            "sign", -col("sign")
        )
        additions = deduped_df.filter(~col("is_deleted")).select(
            *COUNT_COLUMNS, lit(1).alias("sign")
        )
        self._entries.write(
            _compute_net_entries(retractions.unionByName(additions)), batch_id
        )

        deltas = self._entries.read([batch_id]).select(
            *GROUP_KEY,
            col("sign").alias("n_docs"),
            (col("sign") * col("n_tokens")).alias("n_tokens"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
        totals = self.totals().unionByName(deltas).groupBy(GROUP_KEY).agg(*sum_exprs)
        self._totals.write(totals.filter(col("n_docs") > 0), batch_id)
        if len(self._open_batches()) >= self._compact_after:
            self._balances.write(_compute_net_entries(self._history()), batch_id)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty (source, language, tokenizer) group."""
        return self._totals.read(self._totals.commits()[-1:]).drop(COMMIT_COLUMN)

    def rollup(self) -> DataFrame:
        """Return the totals with per-tokenizer subtotals; ``level`` identifies the grouping set."""
        by_source, by_lang = (grouping(name) == 0 for name in ("source", "lang"))
        level = (
            when(by_source & by_lang, "source_lang")
            .when(by_source, "source")
            .when(by_lang, "lang")
            .otherwise("total")
        )
        grouping_sets = [
            GROUP_KEY,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        sum_exprs = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_KEY)
            .agg(level.alias("level"), *sum_exprs)
        )

    def counts(self) -> DataFrame:
        """Return the current token count for each document and tokenizer."""
        return _compute_net_entries(self._history()).drop("sign")

    def _open_batches(self) -> list[int]:
        """Return the ids of batches committed since the last compaction."""
        last_compacted_id = max(self._balances.commits(), default=-1)
        return [
            batch_id
            for batch_id in self._totals.commits()
            if batch_id > last_compacted_id
        ]

    def _history(self) -> DataFrame:
        snapshot = self._balances.read(self._balances.commits()[-1:])
        return snapshot.unionByName(self._entries.read(self._open_batches())).drop(
            COMMIT_COLUMN
        )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    normalized_df = changes.select(
        col("doc_id").cast("bigint"),
        *(col(name).cast("string") for name in GROUP_KEY),
        greatest("n_tokens", lit(0)).cast("bigint").alias("n_tokens"),
        coalesce("is_deleted", lit(False)).alias("is_deleted"),
    )
    order_by = [desc("is_deleted"), desc("n_tokens"), "source", "lang"]
    return first_per_key(normalized_df.dropna(subset=LEDGER_KEY), LEDGER_KEY, order_by)


def _compute_net_entries(entries: DataFrame) -> DataFrame:
    """Sum the signs of matching entries and drop those that net to zero."""
    net_df = entries.groupBy(COUNT_COLUMNS).agg(F.sum("sign").cast("int").alias("sign"))
    return net_df.filter(col("sign") != 0)
