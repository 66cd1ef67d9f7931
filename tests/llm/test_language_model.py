"""Test that backoff scores match a brute-force n-gram model."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows
from tonnecast.llm import queries, queries_sql
from tonnecast.llm.language_model import compute_backoff_scores


def ngram_counts(texts, order: int) -> Counter:
    """Count n-grams up to ``order``, keyed by word tuple. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in (split_words((text or "").lower()) for text in texts):
        counts.update(
            tuple(words[end - n : end])
            for n in range(order + 1)
            for end in range(max(n, 1), len(words) + 1)
        )
    return counts


def brute_force_scores(
    doc_id, text, counts: Counter, held_out_counts: Counter, order: int
) -> tuple:
    def score_ngram(ngram: tuple) -> tuple[float, int]:
        if not ngram:
            return 1 / (counts[()] - held_out_counts[()] + 1), 0
        if count := counts[ngram] - held_out_counts[ngram]:
            return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]]), len(
                ngram
            )
        backoff_score, match_length = score_ngram(ngram[1:])
        return 0.4 * backoff_score, match_length

    words = split_words((text or "").lower())
    scores = [
        score_ngram(tuple(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    ]
    log_score = math.fsum(math.log10(score) for score, _ in scores)
    match_lengths = [length for _, length in scores]
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return (
        doc_id,
        len(words),
        match_lengths.count(0),
        match_lengths.count(order),
        log_score,
        perplexity,
    )


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.language_model_scores(spark, sample_data),
        sample_data,
        queries_sql.TRIGRAM_BACKOFF_SCORES,
    )


def test_matches_hand_computed_scores(spark):
    scored = compute_backoff_scores(
        create_documents_df(spark, [(1, "A b c b new")]),
        create_documents_df(spark, [(1, "a b c"), (2, "a b d c b")]),
    )
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**3 / 9]
    assert scored.first()[:5] == pytest.approx(
        (1, 5, 1, 1, math.log10(math.prod(word_scores)))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scoring_handles_edge_cases(spark, order):
    rows = edge_case_rows() + [
        (100 + n, "the the the the the " + generate_text(n % 7, 20)) for n in range(60)
    ]
    counts = ngram_counts((text for _, text in rows), order)
    expected = [
        brute_force_scores(doc_id, text, counts, ngram_counts([text], order), order)
        for doc_id, text in rows
    ]
    assert_same_rows(
        compute_backoff_scores(
            create_documents_df(spark, rows).repartition(20),
            order=order,
            words_per_shard=999,
        ),
        expected,
    )


@pytest.mark.parametrize("separate", [False, True])
def test_multilevel_count_fan_out_preserves_scores(spark, separate):
    rows = edge_case_rows()[:-1] + [
        (100 + n, generate_text(n % 17, 20)) for n in range(30)
    ]
    docs = create_documents_df(spark, rows).repartition(20)
    counts = ngram_counts((text for _, text in rows), 2)
    expected = [
        brute_force_scores(
            *row, counts, ngram_counts([] if separate else row[1:], 2), 2
        )
        for row in rows
    ]
    assert_same_rows(
        compute_backoff_scores(docs, docs if separate else None, order=2, fan_out=4),
        expected,
    )


@pytest.mark.parametrize(
    "corpus",
    [[], [(1, None)], [(1, generate_text(6)), (2, "one")]],
    ids=["empty", "blank", "small"],
)
def test_uses_only_counts_from_separate_training_corpus(spark, corpus):
    rows = edge_case_rows()[:-1]
    counts = ngram_counts((text for _, text in corpus), 2)
    expected = [
        brute_force_scores(doc_id, text, counts, Counter(), 2) for doc_id, text in rows
    ]
    assert_same_rows(
        compute_backoff_scores(
            create_documents_df(spark, rows),
            create_documents_df(spark, corpus),
            order=2,
        ),
        expected,
    )
