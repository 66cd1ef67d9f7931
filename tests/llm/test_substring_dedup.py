"""Tests for suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows
from tonnecast.llm import queries
from tonnecast.llm.induced_sorting import iter_sorted_suffixes
from tonnecast.llm.spilling import PriorityQueue, SpillWorkspace
from tonnecast.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings


def brute_force_substring_dedup(rows, window: int) -> list[tuple]:
    """Return the document ID, size in bytes, removed spans and retained bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if hash_counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
                retained,
            )
        )
    return results


def removed(spark, rows, window: int, **sharding_options) -> list[tuple]:
    results = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, ShardingConfig(**sharding_options)
    ).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    ]


def test_priority_queue_drains_in_order_with_interleaved_pushes(tmp_path):
    queue = PriorityQueue(SpillWorkspace(str(tmp_path), allowance=500, block=40))
    keys = np.arange(0, 4000, 2)
    for batch in np.array_split(np.random.default_rng(0).permutation(keys), 30):
        queue.push(batch, -batch)
    popped = []
    for block, values in queue.drain():
        assert len(block) <= 42 and (values == -block).all()
        popped += block.tolist()
        new_keys = block[block % 2 == 0] + 1001
        queue.push(new_keys, -new_keys)
    assert popped == sorted([*keys, *(keys + 1001)]) and not list(tmp_path.iterdir())


@pytest.mark.parametrize("block", [3, 17, 10_000])
def test_suffix_order_and_lcp_match_naive_sort(tmp_path, block):
    part_strategy = st.tuples(
        st.text("abc", max_size=6).map(str.encode) | st.binary(max_size=3),
        st.integers(1, 9),
    )

    @settings(deadline=None, max_examples=120)
    @given(
        st.lists(part_strategy, max_size=6),
        st.integers(1, 3),
        st.sampled_from([1, 5, 300]),
    )
    def check(parts, n_copies, limit):
        text = b"".join(part * repeats for part, repeats in parts) * n_copies
        order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
        suffixes = [b"", *(text[start : start + limit] for start in order)]
        expected = [
            (start, len(commonprefix(suffixes[rank : rank + 2])))
            for rank, start in enumerate(order)
        ]
        blocks = iter_sorted_suffixes(
            np.frombuffer(text, np.uint8),
            limit,
            SpillWorkspace(str(tmp_path), 64, block),
        )
        assert [
            pair
            for positions, lcp in blocks
            for pair in zip(positions.tolist(), lcp.tolist())
        ] == expected

    check()


def test_spilling_to_disk_reduces_peak_sort_memory(tmp_path):
    text = np.frombuffer((generate_text(1, 40_000) * 2).encode(), np.uint8)

    def profile_sort(workspace: SpillWorkspace) -> tuple[int, bytes]:
        digest = hashlib.sha256()
        tracemalloc.start()
        for block in iter_sorted_suffixes(text, 400, workspace):
            digest.update(np.column_stack(block).tobytes())
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes, digest.digest()

    on_disk = profile_sort(SpillWorkspace(str(tmp_path), 2**15, 2**13))
    in_memory = profile_sort(SpillWorkspace())
    assert on_disk[1] == in_memory[1] and on_disk[0] < in_memory[0] / 5


def test_removes_duplicate_substrings(spark):
    rows = list(
        enumerate(
            [
                "the red fox",
                "a red fir",
                "xaaaaaaby",
                "red",
                " fir",
                "12345é",
                "12345è",
            ],
            1,
        )
    )
    cleaned = {
        row.doc_id: row
        for row in remove_duplicate_substrings(
            create_documents_df(spark, rows), 5
        ).collect()
    }
    assert [cleaned[doc_id].text for doc_id in range(1, 7)] == [
        "theox",
        "air",
        "xby",
        "red",
        " fir",
        "\ufffd",
    ]
    assert (cleaned[1].removed, cleaned[6].kept, cleaned[1].spans) == (
        [(3, 9)],
        b"\xa9",
        "mine",
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_duplicates_and_frequent_passage_match_brute_force(spark):
    passage = generate_text(0, 30)
    rows = edge_case_rows() + [
        (100 + n, f"{generate_text(100 + n, 5)} {passage} {generate_text(500 + n, 5)}")
        for n in range(150)
    ]
    rows += [(1000 + n, generate_text(1, 40)) for n in range(200)]
    rows += [(2000, "a" * 3000), (2001, "ab" * 24 + "a"), (2002, "cd" * 25)]
    assert_same_rows(
        removed(spark, rows, 48, crowd=20, shard_bytes=4000, memory_bytes=1000),
        brute_force_substring_dedup(rows, 48),
    )


@pytest.mark.parametrize("window", [1, 9])
def test_short_windows_over_binary_alphabet_match_brute_force(spark, window):
    rng = Random(window)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 30))) + chr(70 + n))
        for n in range(25)
    ]
    assert_same_rows(
        removed(spark, rows, window), brute_force_substring_dedup(rows, window)
    )


def test_handles_empty_table_and_rejects_zero_window(spark):
    assert removed(spark, [], 400) == []
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_substrings(create_documents_df(spark, []), 0)


def test_substring_dedup_query_matches_brute_force(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_substring_dedup(rows, 400)
    ]
    assert_same_rows(queries.deduplicated_substrings(spark, sample_data), expected)
