"""Tests for quality metrics, failure bitmasks, policies and ablations. The low-quality texts are synthetic."""

import unicodedata
from collections import Counter
from random import Random

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows
from tonnecast.llm import quality, queries
from tonnecast.llm.quality import rules_to_mask

DISTINCT_WORDS = [f"word{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60)]

# Pairs of (text, rules it is expected to fail).
CASES = [
    (" ".join(DISTINCT_WORDS[:10]), []),
    (" ".join(DISTINCT_WORDS[:9]), ["too_few_words"]),
    (None, ["too_few_words"]),
    (" ".join(DISTINCT_WORDS[:45] + DISTINCT_WORDS[:5]), []),
    (" ".join(DISTINCT_WORDS[:44] + DISTINCT_WORDS[:5]), ["repeated_passages"]),
    (" | ".join(DISTINCT_WORDS), ["many_symbols"]),
    (" ".join(DISTINCT_WORDS).upper(), ["mostly_capitals"]),
    (" ".join(map(str, range(100, 130))), ["few_letters"]),
    ("refrain\nrefrain\n" + " ".join(DISTINCT_WORDS), ["repeated_lines"]),
    (" ".join([*DISTINCT_WORDS, "x" * 1001]), ["odd_word_length", "giant_word"]),
    (" ".join(sorted(DISTINCT_WORDS * 2)), ["stuttering"]),
]


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    categories = list(map(unicodedata.category, text))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(category[0] in "LM" for category in categories),
        categories.count("Lu"),
        max(map(len, words), default=0),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )


def case_documents(spark):
    return create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = Random(0)
    rows = edge_case_rows() + [
        (8, "a " * 6),
        (9, "a " * 5),
        (10, generate_text(1, 30_000) + " again" * 30_000),
    ]
    rows += [
        (100 + n, "".join(rng.choices(["a ", "a ", "B ", "\n", "#", "\r"], k=n)))
        for n in range(150)
    ]
    ledger_df = quality.build_ledger(create_documents_df(spark, rows))
    assert_same_rows(
        ledger_df.drop("failures"),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_rules_set_failure_bits_and_policies_filter_persisted_ledger(spark, tmp_path):
    quality.build_ledger(case_documents(spark), path := str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(path)
    assert_same_rows(
        ledger_df.select("doc_id", "failures"),
        [(n, rules_to_mask(rules)) for n, (_, rules) in enumerate(CASES)],
    )
    for policy, expected in zip(
        quality.POLICIES, ([0, 3, 5, 6, 7, 8, 9, 10], [0, 3, 8], [0, 3]), strict=True
    ):
        assert (
            sorted(
                row.doc_id
                for row in ledger_df.filter(policy.keeps(ledger_df.failures)).collect()
            )
            == expected
        )


def test_ablations_count_documents_rejected_by_a_single_rule(spark):
    rows = quality.compute_ablations(
        quality.build_ledger(case_documents(spark))
    ).collect()
    ablations = {(version, rule): tuple(metrics) for version, rule, *metrics in rows}
    assert len(ablations) == len(quality.POLICIES) * len(quality.RULES)
    combined_mask = rules_to_mask(["odd_word_length", "giant_word"])
    assert ablations[2, "too_few_words"] == (
        2,
        rules_to_mask(["too_few_words"]),
        3,
        2,
        9,
    )
    assert ablations[2, "giant_word"] == (1, combined_mask, 3, 1, 61)
    assert ablations[3, "giant_word"] == (1, combined_mask, 2, 0, 0)
    assert ablations[1, "many_symbols"] == (1, rules_to_mask(["many_symbols"]), 8, 0, 0)


def test_filter_preserves_rows_and_computes_metrics_once(spark):
    docs_df = case_documents(spark).repartition(2)
    filtered_df = quality.filter_by_policy(docs_df)
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert_same_rows(filtered_df, docs_df.filter("doc_id IN (0, 3, 8)"))


def test_quality_query_matches_brute_force_and_labels(spark, sample_data):
    is_high_quality = {
        row["doc_id"]: row["quality"] == 1 for row in read_rows(sample_data, "labels")
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}
    rows = queries.quality_verdicts(spark, sample_data).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(doc_id, *reference_metrics(text)[:5]) for doc_id, text in texts.items()],
    )
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert all(
        row.kept == (is_high_quality[row.doc_id] and not row.base_failed)
        for row in rows
        if row.doc_id in is_high_quality
    )
