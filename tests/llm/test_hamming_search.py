"""Test that Hamming nearest-neighbour search exactly matches a brute-force search."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import write_corpus
from tests.support import assert_matches_sql, assert_same_rows
from tonnecast.llm import queries, queries_sql
from tonnecast.llm.hamming_search import (
    Segment,
    find_nearest_codes,
    build_key_trie,
    generate_probes,
    plan_segments,
    sign_code,
)
from tonnecast.session import create_local_dataframe


def table(spark, rows, n_bits: int):
    def to_int64_words(code: int) -> list[int]:
        return np.frombuffer(
            code.to_bytes(8 * -(-n_bits // 64), "little"), "<i8"
        ).tolist()

    encoded_rows = [
        (row_id, None if code is None else to_int64_words(code))
        for row_id, code in rows
    ]
    conflicting_columns = ["1 AS query", "2 AS key", "3 AS bound"]
    return create_local_dataframe(
        spark, encoded_rows, "id long, code array<long>"
    ).selectExpr("*", *conflicting_columns)


def brute_force_neighbours(rows, query_rows, k: int) -> list[tuple]:
    expected = []
    candidates = [(row_id, code) for row_id, code in rows if code is not None]
    for query_id, query in (
        (query_id, query) for query_id, query in query_rows if query is not None
    ):
        ranked = sorted(
            ((query ^ code).bit_count(), row_id is None, row_id)
            for row_id, code in candidates
        )
        expected += [
            (query_id, rank, row_id, distance)
            for rank, (distance, _, row_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def test_query_matches_reference_sql(spark, sample_data):
    actual = queries.nearest_embeddings(spark, sample_data)
    assert_matches_sql(actual, sample_data, queries_sql.NEAREST_BY_SIGN_BITS)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_bits", [9, 100])
def test_handles_ties_duplicates_and_nulls(spark, n_bits):
    rng = Random(n_bits)
    centres = [rng.getrandbits(n_bits) for _ in range(10)]
    rows = [
        (n, centres[n % 10] ^ sum(1 << bit for bit in rng.sample(range(n_bits), n % 8)))
        for n in range(300)
    ]
    rows += [(1000 - n, centres[0]) for n in range(200)] + [
        (None, centres[1]),
        (2000, None),
        rows[7],
        rows[7],
    ]
    query_rows = [*rows[::7], *rows[-4:]]
    actual = find_nearest_codes(
        table(spark, rows, n_bits), table(spark, query_rows, n_bits), n_bits, k=12
    )
    assert_same_rows(actual, brute_force_neighbours(rows, query_rows, 12))


@pytest.mark.parametrize(
    "rows", [[], [(1, 0b000), (2, 0b111)]], ids=["no rows", "opposite codes"]
)
def test_returns_all_rows_when_fewer_than_k(spark, rows):
    actual = find_nearest_codes(table(spark, rows, 3), table(spark, [(9, 0)], 3), 3)
    assert_same_rows(actual, brute_force_neighbours(rows, [(9, 0)], 10))


def test_outlier_query_probes_only_existing_keys(spark):
    rng, segments = Random(0), [Segment(0, 0, 32)]
    keys = {rng.getrandbits(32) for _ in range(500)}
    trie = build_key_trie(
        create_local_dataframe(
            spark, [(0, key) for key in keys], "segment int, key long"
        ),
        segments,
    )
    probes = generate_probes(
        13,
        create_local_dataframe(
            spark, [([2**31 + 5], 32)], "query array<long>, bound int"
        ),
        trie,
        segments,
    )
    assert_same_rows(
        probes.select("key"),
        [(key,) for key in keys if (key ^ (2**31 + 5)).bit_count() == 13],
    )


def test_longer_vector_does_not_affect_other_distances(spark, tmp_path):
    vectors = [
        (0, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (2, [1.0, 1.0, *[-1.0] * 66, 1.0, 1.0]),
    ]
    actual = queries.nearest_embeddings(
        spark, write_corpus(spark, tmp_path, embeddings=vectors)
    )
    assert_same_rows(actual, [(0, 1, 0, 0), (0, 2, 1, 1), (0, 3, 2, 2)])


def test_sign_code_sets_bits_only_for_positive_coordinates(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf")],
        [-1.0] * 63 + [1.0, 1.0],
        [],
        None,
    ]
    codes = create_local_dataframe(spark, zip(vectors), "vector array<float>").select(
        sign_code(F.col("vector"), 65)
    )
    assert [code for (code,) in codes.collect()] == [
        [0b100001, 0],
        [-(2**63), 1],
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("n_rows", "widths"), [(0, [16] * 4), (10**6, [21, 21, 22]), (10**12, [32, 32])]
)
def test_segment_width_grows_with_row_count(n_rows, widths):
    assert [segment.width for segment in plan_segments(64, n_rows)] == widths
