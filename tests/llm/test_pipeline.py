"""Tests that each stage's output propagates to the packed sequences and every job handles empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tonnecast import cli
from tonnecast.llm import queries
from tonnecast.llm.packing import tokenize_into_pieces
from tonnecast.llm.tables import DOCUMENT_COLUMNS
from tonnecast.session import materialize


def test_each_stage_consumes_previous_stage_output(spark):
    rows = [
        (
            100 + n,
            f"{generate_text(100 + n)}\nAll rights reserved.",
            "large" if n < 50 else "small",
        )
        for n in range(60)
    ]
    rows += [
        (200, "spam " * 50, "large"),
        (201, generate_text(100).title().replace("É", "é"), "large"),
        *edge_case_rows()[:-1],
    ]
    docs_df = create_documents_df(spark, rows)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, trimmed, deduplicated, mixed, packed = results

    def count_ids(stage_rows) -> Counter:
        return Counter(row[0] for row in stage_rows)

    assert all(tuple(result[0].asDict()) == DOCUMENT_COLUMNS for result in results[:-1])
    assert count_ids(rows) - count_ids(filtered) == Counter([200, 1, 2, 3, 4, 5, None])
    assert count_ids(trimmed) == count_ids(filtered)
    assert all(
        "rights" not in row.text and row.n_chars == len(row.text) for row in trimmed
    )
    assert count_ids(trimmed) - count_ids(deduplicated) == Counter([201, 6])
    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) <= set(deduplicated)
        and source_counts["large"] < 45
        and source_counts["small"] > 12
    )
    assert count_ids(packed) == count_ids(mixed) and all(
        piece.length == piece.doc_tokens for piece in packed
    )


def test_long_document_passes_all_stages_without_truncation(spark):
    docs_df = create_documents_df(spark, edge_case_rows()[-1:])
    expected_ids = (
        tokenize_into_pieces(
            docs_df, queries.default_tokenizer_path(), end_id=2, capacity=10**6
        )
        .first()
        .ids
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
    assert (
        b"".join(piece.ids for piece in docs_df.orderBy("start").collect())
        == expected_ids
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The malformed UTF-8 is synthetic test data.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'61FF62') AS text UNION ALL SELECT 2L, 'a\ufffdb'"
    )
    pieces = tokenize_into_pieces(
        docs_df, queries.default_tokenizer_path(), end_id=2, capacity=8
    ).collect()
    assert len(pieces) == 2 and pieces[0].ids == pieces[1].ids


@pytest.mark.parametrize(
    "job",
    [*cli.discover_jobs([queries]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).collect() == []
