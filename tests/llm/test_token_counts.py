"""Tests for the token ledger against in-memory totals recomputed after each batch."""

import random
from collections import defaultdict

import pytest

from duecast.llm.token_counts import TokenLedger, count_tokens, build_deletions
from duecast.sources.stored import AppendTable
from tests.llm.support import documents, with_extra_columns
from tests.support import assert_same_rows, values

CHANGES_SCHEMA = """
    doc_id long, source string, lang string, tokenizer string, n_tokens long, is_deleted boolean"""


def make_changes_df(spark, *rows):
    return spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(2)


def test_totals_reflect_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, state = random.Random(5), {}
    ledger = TokenLedger(spark, str(tmp_path), compact_after=2)
    keys = [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")]
    for batch_id in (0, 1, 5, 6, 7):
        batch = [
            (doc_id, rng.choice(["a", "b", None]), rng.choice(["en", None]), version)
            + (rng.randrange(3), rng.random() < 0.3)
            for doc_id, version in rng.sample(keys, 30)
        ]
        assert ledger.commit(make_changes_df(spark, *batch), batch_id)
        state |= {(row[0], row[3]): row for row in batch}
        groups = defaultdict(list)
        for _, *group_key, n_tokens, is_deleted in state.values():
            groups[*group_key] += [] if is_deleted else [n_tokens]
        expected = [
            (*key, len(counts), sum(counts)) for key, counts in groups.items() if counts
        ]
        assert_same_rows(values(ledger.totals()), expected)
    assert_same_rows(
        values(ledger.counts()), [row[:5] for row in state.values() if not row[5]]
    )
    assert (tmp_path / "balances/commit_no=6/_SUCCESS").exists()


def test_commits_are_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(make_changes_df(spark, (1, "a", "en", "v", 10, False)), 0)
    original_write = AppendTable.write

    def fail_on_totals_write(self, df, commit_no):
        if "n_docs" in df.columns:
            raise InterruptedError
        original_write(self, df, commit_no)

    update_df = make_changes_df(spark, (1, "b", "en", "v", 99, False))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_totals_write)
        ledger.commit(update_df, 1)
    assert ledger.commit(make_changes_df(spark, (1, "a", "en", "v", 7, False)), 2)
    assert not ledger.commit(update_df, 0) and not ledger.commit(update_df, 2)
    with pytest.raises(ValueError, match="older"):
        ledger.commit(update_df, 1)
    assert values(TokenLedger(spark, str(tmp_path)).totals()) == [
        ("a", "en", "v", 1, 7)
    ]


def test_edge_case_documents_are_counted_once_and_rolled_up(
    spark, tmp_path, tokenizer, library_encoder
):
    long_text = "many words " * 100_000
    rows = [
        None,
        "",
        {"text": long_text, "source": None},
        {"doc_id": None, "text": "lost"},
    ]
    rows += [{"doc_id": 9, "text": text, "lang": None} for text in ("a", "a b", "a b")]
    docs = with_extra_columns(documents(spark, rows), "n_tokens", "tokenizer", "sign")
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(count_tokens(docs.limit(0), tokenizer, "v"), 0)
    assert values(ledger.rollup()) == []

    inserts_df = count_tokens(docs, tokenizer, "v")
    ledger.commit(
        inserts_df.unionByName(build_deletions(docs.filter("doc_id = 1"), "v")), 1
    )
    long_text_tokens = len(library_encoder(long_text))
    assert values(ledger.rollup(), "level", "source", "lang", "n_docs", "n_tokens") == [
        ("lang", None, "en", 2, long_text_tokens),
        ("lang", None, None, 1, 2),
        ("source", "web", None, 2, 2),
        ("source", None, None, 1, long_text_tokens),
        ("source_lang", "web", "en", 1, 0),
        ("source_lang", "web", None, 1, 2),
        ("source_lang", None, "en", 1, long_text_tokens),
        ("total", None, None, 3, long_text_tokens + 2),
    ]
