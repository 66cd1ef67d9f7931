"""Tests for spelling variant grouping against an all-pairs reference. The misspellings are synthetic."""

import re
from collections import Counter
from itertools import product
from os.path import commonprefix
from random import Random

import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    write_corpus,
)
from tests.support import assert_same_rows
from tonnecast.llm import queries
from tonnecast.llm.spelling import (
    count_words,
    group_spelling_variants,
    extract_alphabetic_words,
)
from tonnecast.session import create_local_dataframe


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_len = len(commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in most_frequent.items()
        if counts[other] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def run_group_variants(spark, rows, **options):
    words_df = create_local_dataframe(spark, rows, "word string, n long").selectExpr(
        "*", "1 AS key", "2 AS form", "3 AS size"
    )
    return group_spelling_variants(words_df, **options)


def test_groups_variants_with_chains_ties_and_edge_cases(spark):
    rows = [
        ("colour", 500),
        ("colours", 100),
        ("coloures", 20),
        ("cloures", 1),
        ("cloures", 3),
        ("dolour", 500),
    ]
    rows += [("éolour", 100), ("cloour", 7), ("unseen", None), ("unseem", 0), (None, 9)]
    assert_same_rows(
        run_group_variants(spark, rows),
        [
            ("colour", None, "colour", 500, 3, None),
            ("colours", "colour", "colour", 100, 2, 500),
            ("coloures", "colours", "colour", 20, 2, 100),
            ("cloures", "coloures", "colour", 4, 1, 20),
            ("dolour", None, "dolour", 500, 2, None),
            ("éolour", "colour", "colour", 100, 2, 500),
            ("cloour", None, "cloour", 7, 0, None),
            ("unseen", None, "unseen", 0, 1, None),
            ("unseem", None, "unseem", 0, 1, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("largest_group", [4, 10_000])
def test_splitting_oversized_groups_preserves_all_pairs(spark, largest_group):
    rng = Random(0)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    words += [f"commonprefix{word}" for word in words] + [
        "a" * 5000,
        "a" * 5001,
        "a" * 2500 + "b" + "a" * 2499,
    ]
    counts = {word: rng.choice([1, 5, 25, 125, 625, 3125]) for word in words}
    assert_same_rows(
        run_group_variants(spark, counts.items(), largest_group=largest_group),
        brute_force_variants(counts),
    )


def test_counts_words_in_edge_case_rows(spark):
    words = (
        word
        for _, text in edge_case_rows()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    expected = [
        (word, n)
        for word, n in Counter(map(ascii_lower, words)).items()
        if len(word) >= 5
    ]
    occurrences_df = extract_alphabetic_words(
        create_documents_df(spark, edge_case_rows())
    )
    assert_same_rows(count_words(occurrences_df, shortest=5, least_count=1), expected)
    assert_same_rows(
        count_words(occurrences_df, shortest=5, least_count=3),
        [row for row in expected if row[1] >= 3],
    )


def test_spelling_query_handles_small_and_empty_corpora(spark, tmp_path):
    assert (
        queries.spelling_variants(spark, write_corpus(spark, tmp_path)).collect() == []
    )
    rows = [
        (
            1,
            "Separate, " * 25 + "seperate " * 5 + "sepprate tiny " * 4,
            None,
            None,
            None,
        )
    ]
    variants_df = queries.spelling_variants(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert_same_rows(variants_df, brute_force_variants({"separate": 25, "seperate": 5}))


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="exceed 1"):
        run_group_variants(spark, [], dominance=1)
