"""Test that every token is packed exactly once, using a near-minimal number of sequences."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows
from tonnecast.llm import cutting_stock, packing, queries
from tonnecast.llm.batches import WordCache
from tonnecast.llm.tokens import TextEncoder
from tonnecast.session import create_local_dataframe


def encode_documents(rows, tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]


def assert_each_token_packed_once(pieces, encoded_docs: list[tuple]) -> None:
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u2").reshape(piece.length).tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )


def sequence_lengths(pieces, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_column_generation_improves_on_greedy_solution():
    # Greedy largest-first packing pairs the size-4 items and needs 7,000 bins.
    assert cutting_stock.plan_cuts({4: 6000, 3: 12_000}, 10).patterns == [
        ({3: 2, 4: 1}, 6000)
    ]


@settings(deadline=None)
@given(st.lists(st.floats(-1, 1), min_size=4, max_size=4))
def test_knapsack_finds_highest_value_pattern_containing_each_size(prices):
    sizes, prices = np.array([2, 3, 7, 11]), np.array(prices)
    feasible = np.array(
        [
            counts
            for counts in product(range(7), repeat=4)
            if np.dot(counts, sizes) <= 13
        ]
    )
    actual = cutting_stock.best_patterns(sizes, prices, 13)
    assert (actual @ sizes <= 13).all()
    assert actual @ prices == pytest.approx(
        [(feasible[feasible[:, index] > 0] @ prices).max() for index in range(4)]
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11), max_size=25
    )
)
def test_plan_has_one_slot_per_item_and_is_near_lower_bound(histogram):
    plan = cutting_stock.plan_cuts(histogram, 60)
    slot_counts = Counter()
    for pattern, n_bins in plan.patterns:
        assert sum(size * count for size, count in pattern.items()) <= 60
        slot_counts.update({size: count * n_bins for size, count in pattern.items()})
    assert slot_counts == histogram
    assert (
        plan.lower_bound * (1 - 1e-9)
        <= plan.n_bins
        <= plan.lower_bound * (1 + 1e-6) + len(histogram) + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    edge_case_parts = [
        " ",
        "\n",
        "\u0301",
        "'s",
        "Σ",
        "word",
        ".",
        ",",
        "\u00a0",
        "<|endoftext|>",
        "\x1c",
    ]
    parts = st.text() | st.sampled_from(edge_case_parts)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(parts).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, counts = encoder(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


@pytest.mark.parametrize(
    "variant", ["as given", "keeps case", "strips accents", "has an added word"]
)
def test_case_and_punctuation_normalization_preserves_token_ids(tmp_path, variant):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    if variant == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    elif variant == "strips accents":
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.NFD(), normalizers.StripAccents()]
        )
    elif variant == "has an added word":
        tokenizer.add_tokens(["xyz"])
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    template = "{0} {0}. Ab{0}, {0}xyz {0}{0}.. .{0} {0}., J\u030c{0}"
    texts = [template.format(chr(code_point)) for code_point in range(0x21, 0x530)]
    ids, counts = TextEncoder(path)(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_still_returns_results_for_all_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, capacity=2
    )
    for words in (["a", "b", "a"], ["c", "b", "c"], ["a", "c"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == words
    assert cache_misses == ["a", "b", "c", "c"]


def test_packs_entire_corpus_with_little_padding(spark, sample_data):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    expected = []
    for doc_id, ids in encode_documents(rows, queries.default_tokenizer_path()):
        boundaries = sorted(
            {0, len(ids), *(piece.start for piece in pieces if piece.doc_id == doc_id)}
        )
        expected += [
            (
                doc_id,
                start,
                end - start,
                zlib.crc32(np.array(ids[start:end], "<u4")),
                len(ids),
            )
            for start, end in pairwise(boundaries)
        ]
    assert sum(piece.start % 4096 > 0 for piece in pieces) < 0.03 * len(pieces)
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces, 4096)
    assert len(lengths) <= math.ceil(1.01 * sum(lengths) / 4096)


@pytest.mark.usefixtures("as_if_large")
def test_packing_is_order_independent_with_edge_cases_and_skewed_lengths(spark):
    rows = edge_case_rows() + [(100 + n, generate_text(0, 9)) for n in range(500)]
    tokenizer_file = queries.default_tokenizer_path()
    pieces = packing.pack_documents(
        create_documents_df(spark, rows), tokenizer_file, 2, capacity=256
    ).collect()
    assert_each_token_packed_once(pieces, encode_documents(rows, tokenizer_file))
    sequence_lengths(pieces, 256)
    assert_same_rows(
        packing.pack_documents(
            create_documents_df(spark, rows[::-1]).repartition(3),
            tokenizer_file,
            2,
            256,
        ),
        pieces,
    )


@pytest.mark.parametrize(
    ("shortest", "longest", "count"), [(2100, 2499, 200), (5, 24, 20_000)]
)
def test_splits_poorly_fitting_pieces_to_fill_sequences(
    spark, shortest, longest, count
):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, count).tolist()
    encoded_docs = [
        (doc_id, list(range(doc_id, doc_id + length)))
        for doc_id, length in enumerate(lengths)
    ]
    rows = [
        (doc_id, 0, len(ids), len(ids), np.array(ids, "<u2").tobytes())
        for doc_id, ids in encoded_docs
    ]
    input_df = create_local_dataframe(
        spark, rows, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    pieces = packing.pack_pieces(input_df, 4096).collect()
    assert_each_token_packed_once(pieces, encoded_docs)
    assert len(sequence_lengths(pieces, 4096)) == math.ceil(sum(lengths) / 4096)


def test_sequences_support_32_bit_ids_and_are_padded_unless_length_is_power_of_two(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.WordLevel({f"w{n}": n for n in range(70_000)}, "w0"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "wide.json"))
    rows = [(1, "w69999 " * 5), (2, "w7"), (3, "w8 " * 6), (4, "w9 " * 3)]
    pieces = packing.pack_documents(
        create_documents_df(spark, rows), path, end_id=2, capacity=8
    )
    sequences = packing.assemble_sequences(pieces, pad_id=1, capacity=8).collect()
    assert sorted(
        (row.doc_ids, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ) == [
        ([1, 2], [0, 6], [*[69999] * 5, 2, 7, 2]),
        ([3], [0], [*[8] * 6, 2, 1]),
        ([4], [0], [9, 9, 9, 2]),
    ]
