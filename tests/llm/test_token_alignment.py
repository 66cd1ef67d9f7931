"""Tests for token alignment against a reference that aligns full texts token by token."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import create_documents_df, edge_case_rows, read_rows
from tests.support import assert_same_rows
from tonnecast.llm import queries
from tonnecast.llm.token_alignment import align_documents, count_linked_pairs
from tonnecast.llm.token_groups import TokenAligner, coalesce_intervals, expand_overlaps


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return queries.default_tokenizer_path(
        "byte_bpe_50k.json"
    ), queries.default_tokenizer_path("piece_bpe_32k.model")


@cache
def tokenizers(a_file: str, b_file: str):
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


def reference_alignment_groups(
    text: str | None, tokenizer_paths
) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer = tokenizers(*tokenizer_paths)
    a_encoding = a_tokenizer.encode(f" {text or ''}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [b_tokenizer.id_to_piece(token_id).replace("▁", " ") for token_id in b_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.encode()
        )
        for token_id, piece in zip(b_ids, pieces)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # A byte-level token has one character for each byte.
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(map(len, b_bytes)))
    boundaries = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in boundaries]
    for side, (ids, ends) in enumerate([(a_encoding.ids, a_ends), (b_ids, b_ends)]):
        for token_id, group_index in zip(ids, np.searchsorted(boundaries, ends)):
            groups[group_index][side].append(token_id)
    return groups


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment(rows, tokenizer_paths) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document alignment statistics and linked token pair counts."""
    groups = [reference_alignment_groups(text, tokenizer_paths) for _, text in rows]
    links = [
        [pair for group in doc_groups for pair in product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    is_best = {pair: count == max_counts[pair[0]] for pair, count in counts.items()}
    doc_stats = [
        (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_links),
        )
        + (
            sum(map(is_best.get, doc_links)),
            sum(map(counts.get, doc_links)),
            format_groups(doc_groups),
        )
        for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links)
    ]
    return doc_stats, [(*pair, count, is_best[pair]) for pair, count in counts.items()]


def test_groups_split_only_at_shared_token_boundaries():
    # Tokenizer A splits ten bytes at offsets 2, 5 and 6; tokenizer B at 3, 5 and 8.
    starts = np.array([0, 2, 5, 6, 0, 3, 5, 8])
    ends = np.array([2, 5, 6, 10, 3, 5, 8, 10])
    assert coalesce_intervals(starts, ends, np.arange(8) >= 4).tolist() == [
        0,
        0,
        1,
        1,
        0,
        0,
        1,
        1,
    ]
    links = expand_overlaps(np.array([0, 0, 1]), np.array([0, 1, 1]))
    assert list(zip(*links)) == [(0, 0), (1, 0), (2, 1), (2, 2)]


@pytest.mark.parametrize("splits_words", [True, False])
def test_cached_segments_match_full_text_alignment(files, tmp_path, splits_words):
    a_tokenizer = Tokenizer.from_file(files[0])
    a_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=splits_words
    )
    files = str(tmp_path / "a.json"), files[1]
    a_tokenizer.save(files[0])
    aligner = TokenAligner(*files)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
    ]
    fragments += ["'s", "word", "é", ".", "12"]
    part_strategy = (
        st.text(max_size=3)
        | st.sampled_from(fragments)
        | st.sampled_from([*fragments, "<|endoftext|>", "<s>", "▁"])
    )

    @settings(deadline=None, max_examples=400)
    @given(st.lists(st.lists(part_strategy, max_size=20).map("".join), min_size=1))
    def check(texts):
        assert aligner(pa.array(texts)).groups().to_pylist() == [
            format_groups(reference_alignment_groups(text, files)) for text in texts
        ]

    check()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_pairs", [0, 30])
def test_edge_cases_match_brute_force_regardless_of_broadcast_limit(
    spark, files, broadcast_pairs
):
    periodic_rows = [
        (18, "x" + "pc" * 100),
        (19, f"x{'jk' * 40} and x{'jk' * 40} x{'pc' * 7}"),
    ]
    rows = [
        *edge_case_rows(),
        *periodic_rows,
        (20, "a sign ▁ that B reads as a space"),
        (21, " <s> <0x41>  <unk> "),
    ]
    doc_stats, pair_counts = brute_force_alignment(rows, files)
    assert doc_stats[-2] == (20, 0, 0, 0, 0, 0, 0, "")
    assert_same_rows(
        align_documents(
            create_documents_df(spark, rows), *files, broadcast_pairs=broadcast_pairs
        ),
        doc_stats,
    )
    assert_same_rows(
        count_linked_pairs(create_documents_df(spark, rows), *files), pair_counts
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 30])
def test_counts_billions_of_links_without_materializing_them(
    spark, files, broadcast_pairs
):
    text = "x" + "pc" * 100_000
    n_links = sum(
        len(a_ids) * len(b_ids)
        for a_ids, b_ids in reference_alignment_groups(text, files)
    )
    assert n_links > 10**10
    aligned_df = align_documents(
        create_documents_df(spark, [(1, text), (2, text)]),
        *files,
        broadcast_pairs=broadcast_pairs,
    )
    assert_same_rows(
        aligned_df.select("n_links", "n_best", "count_sum"),
        [(n_links, n_links, 2 * n_links)] * 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_tables_without_tokens(spark, files, rows):
    assert_same_rows(
        align_documents(create_documents_df(spark, rows), *files),
        brute_force_alignment(rows, files)[0],
    )


def test_aligned_tokens_query_matches_brute_force(spark, sample_data, files):
    doc_stats, _ = brute_force_alignment(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")],
        files,
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in doc_stats
    ]
    assert_same_rows(queries.aligned_tokens(spark, sample_data), expected)
