"""End-to-end tests for the corpus pipeline. All texts, including the toxic words, are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from duecast.sources.scratch import materialize
from tests.llm.support import (
    make_document_table,
    generate_random_text,
    with_extra_columns,
)
from tests.support import values


def write_corpus(data_dir, rows: list, toxic_labels: list[int]) -> str:
    labels = {
        "doc_id": pa.array(range(len(toxic_labels)), "int64"),
        "toxic": pa.array(toxic_labels, "int32"),
    }
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_encoder):
    rng = random.Random(13)
    clean_texts = [generate_random_text(rng, 60) for _ in range(150)]
    rows = [f"{generate_random_text(rng, 30)} grrx grrx" for _ in range(20)]
    rows += [
        {
            "text": f"{text}\nAll rights reserved",
            "source": "web" if i < 130 else "books",
        }
        for i, text in enumerate(clean_texts)
    ]
    rows += ["unlabelled grrx grrx", clean_texts[0].upper(), None, ""]
    data_dir = write_corpus(tmp_path, rows, [1] * 20 + [0] * 150)
    docs = with_extra_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "epoch", "n_lines"
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    _, non_toxic, line_deduped, doc_deduped, mixed, tokenized = results

    assert all(
        df.dtypes == docs.dtypes for df in (non_toxic, line_deduped, doc_deduped, mixed)
    )
    assert [doc_id for doc_id, in values(non_toxic, "doc_id")] == [
        *range(20, 170),
        171,
        172,
        173,
    ]
    assert values(line_deduped, "doc_id", "text", "n_chars", "n_lines")[:150] == [
        (doc_id, text, len(text), "my n_lines")
        for doc_id, text in enumerate(clean_texts, start=20)
    ]
    assert [doc_id for doc_id, in values(doc_deduped, "doc_id")] == [
        *range(20, 170),
        172,
    ]
    samples = values(mixed, "doc_id", "text", "source")
    # Closing 75% of the gap to maximum entropy raises the share of books from 13.3% to 30.9%.
    assert Counter(source for _, text, source in samples if text) == {
        "books": 46,
        "web": 103,
    }
    assert values(tokenized, "doc_id", "token_ids") == [
        (doc_id, library_encoder(text or "")) for doc_id, text, _ in samples
    ]
    pipeline_df = corpus_pipeline.run(spark, data_dir)
    assert values(pipeline_df, "doc_id", "ids_sha256") == values(
        tokenized, "doc_id", "ids_sha256"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
