"""Tests for SimHash fingerprints, similarity edges and duplicate groups against an all-pairs reference."""

from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows
from tonnecast.llm import gray_index, queries, simhash
from tonnecast.llm.components import connected_components
from tonnecast.session import create_local_dataframe


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def group_by_hamming_distance(codes: np.ndarray, radius: int) -> set[frozenset]:
    """Return connected components of indices, linking codes within Hamming distance ``radius``."""
    return reference_components(
        range(len(codes)),
        np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= radius).tolist(),
    )


def brute_force_duplicate_groups(rows) -> list[tuple]:
    codes = np.array([fingerprint(text) for _, text in rows], dtype=np.uint64)
    return [
        (
            rows[i][0],
            int(codes[i]),
            min((rows[j][0] for j in group if rows[j][0] is not None), default=None),
        )
        for group in group_by_hamming_distance(codes, 4)
        for i in group
    ]


def clustered_codes(seed: int) -> np.ndarray:
    """Generate codes by random walks of up to 7 bit flips per step; a third of the walks use only the low 24 bits."""
    rng, codes = Random(seed), set()
    for walk in range(300):
        width = 24 if walk % 3 == 0 else 64
        code = rng.getrandbits(width)
        for _ in range(5):
            codes.add(
                code := code
                ^ sum(1 << bit for bit in rng.sample(range(width), rng.randint(1, 7)))
            )
    return np.array(sorted(codes), dtype=np.uint64)


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(256).selectExpr(
        "shiftleft(id, 56) AS code", "shiftleft(id, 56) AS rank"
    )
    ordered = np.array(
        [
            row.code
            for row in gray_index.with_gray_ranks(codes_df, "rank")
            .orderBy("rank")
            .collect()
        ]
    )
    assert (
        ordered[0] == 0
        and (np.bitwise_count((ordered[1:] ^ ordered[:-1]).view(np.uint64)) == 1).all()
    )


@pytest.mark.parametrize(
    ("n_codes", "n_tables"), [(0, 5), (10**8, 15), (10**10, 35), (10**15, 70)]
)
def test_codes_within_radius_share_a_bucket_at_any_scale(n_codes, n_tables):
    masks = gray_index.table_masks(4, n_codes)
    rng = Random(0)
    assert len(masks) == n_tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("radius", "page_size"), [(4, 4096), (3, 7), (0, 64)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, radius, page_size
):
    codes = clustered_codes(radius)
    index_by_code = {
        code: index for index, code in enumerate(codes.view(np.int64).tolist())
    }
    edges = gray_index.build_similarity_edges(
        create_local_dataframe(spark, zip(index_by_code), "code long"),
        radius,
        page_size,
    ).collect()
    assert reference_components(
        index_by_code.values(), ((index_by_code[a], index_by_code[b]) for a, b in edges)
    ) == group_by_hamming_distance(codes, radius)


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 900)]
        + [(5000, 5001), (5001, 5000)]
    )
    roots = connected_components(
        create_local_dataframe(spark, [*edges, (7000, 7000)], "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(roots) == len(nodes) and len({root for _, root in roots}) == 3
    assert reference_components(nodes, roots) == reference_components(nodes, edges)


def test_near_duplicates_query_matches_brute_force(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    expected = [
        (doc_id, f"{code:016x}", component)
        for doc_id, code, component in brute_force_duplicate_groups(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_data), expected)


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_edge_cases_and_large_near_duplicate_group(spark):
    rows = (
        edge_case_rows()
        + [(100 + n, f"{generate_text(1, 150)} {n % 50}".upper()) for n in range(150)]
        + [(None, generate_text(1, 150))]
    )
    docs_df = create_documents_df(spark, rows)
    expected = brute_force_duplicate_groups(rows)
    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [(doc_id, code % 2**64, component) for doc_id, code, component in actual],
        expected,
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    # Expect one shuffle of the full documents and two key-only shuffles.
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 3
    )
    deduplicated_rows = deduplicated_df.collect()
    groups = group_by_hamming_distance(
        np.array([code for _, code, _ in expected], dtype=np.uint64), 4
    )
    assert_same_rows(
        [row[:1] for row in deduplicated_rows],
        [expected[min(group)][2:] for group in groups],
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())
