"""Test that lines meeting the document frequency threshold are removed everywhere and nothing else changes."""

from collections import defaultdict

import pytest

from tests.llm.corpus import ascii_lower, create_documents_df, edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows
from tonnecast.llm import queries, queries_sql
from tonnecast.llm.line_dedup import drop_shared_lines


def brute_force_line_dedup(rows, min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    docs_by_line, expected = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(text if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or len(docs_by_line[normalize(line)]) < min_documents
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_data),
        sample_data,
        queries_sql.DEDUPLICATED_LINES,
    )


def test_removes_shared_lines_and_respects_min_chars(spark):
    rows = [
        (1, "Menu\n\nÉté\nMENU"),
        (2, "a\n\tmenu \r\n\nété\ntwice\ntwice"),
        (3, "menu"),
        (4, "x\nx"),
        (4, "x"),
    ]
    cleaned = drop_shared_lines(create_documents_df(spark, rows), min_documents=2)
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        [
            (1, "\nÉté", 4, 2),
            (2, "a\n\nété\ntwice\ntwice", 6, 1),
            (3, "", 1, 1),
            (4, "x\nx", 2, 0),
            (4, "x", 1, 0),
        ],
    )
    assert (
        not drop_shared_lines(
            create_documents_df(spark, rows), min_documents=2, min_chars=5
        )
        .filter("n_dropped > 0")
        .count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_and_skewed_line_frequencies(spark):
    rows = edge_case_rows() + [
        (100 + n, f"Home\nline {n % 90}\nown {n}") for n in range(200)
    ]
    rows += [
        (8, "home\nkept\n" * 50_000),
        (None, "nameless\n1"),
        (None, "nameless\n2"),
        (None, "nameless\n3"),
    ]
    docs = create_documents_df(spark, rows)
    cleaned = drop_shared_lines(docs, min_documents=3)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    with_extra_columns_intact = cleaned.filter(
        "row = 'mine' AND document = 'mine' AND dropped = 'mine' AND `a.b` = 'mine'"
    )
    assert_same_rows(
        with_extra_columns_intact.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows, 3),
    )
