"""Encode texts with two tokenizers and coalesce their tokens into groups that cover the same byte span.

Tokenizer A is a byte-level ``tokenizers`` model and B is a SentencePiece model. B prepends a space to each text,
so A's input gets the same prefix. A text yields no tokens unless it round-trips byte for byte through both.
"""

import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tonnecast.llm.batches import (
    WordCache,
    lengths_to_offsets,
    run_indices_and_positions,
)

_SEGMENTS_PER_CALL = 16
_SPACE, _SPACE_SIGN = ord(" "), "▁"

# Bytes that byte-level vocabularies map to themselves. The rest map, in order, to the code points after U+00FF.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))

# Leading UTF-8 bytes of Unicode whitespace and control characters.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def coalesce_intervals(
    starts: np.ndarray, ends: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Assign each token a group id by merging overlapping intervals in order of start offset."""
    order = np.lexsort((sides, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= running_max_end[:-1])
    return groups


def expand_overlaps(
    a_groups: np.ndarray, b_groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of every token pair that shares a group."""
    b_counts = np.bincount(b_groups)
    a_idx, positions = run_indices_and_positions(b_counts[a_groups])
    return a_idx, lengths_to_offsets(b_counts)[a_groups[a_idx]] + positions


def _count_group_tokens(
    groups: np.ndarray, ids: np.ndarray, n_ids: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, id) pairs and their token counts.

    In periodic text the tokenizers may never share a token boundary, giving a long group with few distinct ids.
    """
    unique_keys, counts = np.unique(groups * n_ids + ids, return_counts=True)
    return *np.divmod(unique_keys, n_ids), counts


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of an Arrow string array as NumPy views."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return offsets, np.frombuffer(data or b"", np.uint8)


def _split_at_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split the array's data buffer at new offsets without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), strings.buffers()[2]]
    return pa.Array.from_buffers(strings.type, len(offsets) - 1, buffers)


def _concat_consecutive(strings: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate runs of consecutive strings, with run lengths given by ``counts``."""
    return _split_at_offsets(
        strings, _get_string_buffers(strings)[0][lengths_to_offsets(counts)]
    )


def _is_word_start(data: np.ndarray, space_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that neither follow another space nor precede possible whitespace."""
    return (data.take(space_idx - 1, mode="clip") != _SPACE) & ~_MAYBE_WHITESPACE[
        data.take(space_idx + 1, mode="clip")
    ]


@dataclass(frozen=True)
class AlignedTexts:
    """Texts stored as index sequences into distinct aligned segments (``stretches``).

    A text without tokens has no segments.
    """

    stretches: pa.StructArray
    sequence: np.ndarray
    counts: np.ndarray

    def totals(self, per_segment: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(per_segment[self.sequence])[
                lengths_to_offsets(self.counts)
            ]
        )

    def gathered(self, per_segment: pa.ListArray) -> pa.ListArray:
        lists = per_segment.take(self.sequence)
        return pa.ListArray.from_arrays(
            lists.offsets.to_numpy()[lengths_to_offsets(self.counts)], lists.values
        )

    def groups(self) -> pa.Array:
        """Return each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``."""
        serialized = _concat_consecutive(
            self.stretches.field("groups").take(self.sequence), self.counts
        )
        return pc.binary_slice(serialized.view(pa.binary()), 0, -1).view(pa.string())


class TokenAligner:
    """Aligns batches of texts. A link between two ids is encoded as ``a_id * n_b_ids + b_id``.

    ``links`` is deduplicated within each group, and ``repeats`` holds the number of token pairs per link.

    If both tokenizers are known to split at the space before a word, texts are segmented at those spaces and
    each distinct segment is aligned once and cached. Otherwise each text is one segment. The result is the same.
    """

    def __init__(self, a_file: str, b_file: str):
        self._a = Tokenizer.from_str(Path(a_file).read_text(encoding="utf-8"))
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=Path(b_file).read_bytes())
        self.n_b_ids = self._b.get_piece_size()
        a_bytes = [
            self._a_bytes(token_id)
            for token_id in range(max(self._a.get_vocab().values()) + 1)
        ]
        b_bytes = [self._b_bytes(token_id) for token_id in range(self.n_b_ids)]
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in (a_bytes, b_bytes)]
        self._link_type = np.int32 if len(a_bytes) * len(b_bytes) < 2**31 else np.int64
        pre_tokenizer = self._a.pre_tokenizer
        self._by_words = (
            self._a.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and all(
                token.special for token in self._a.get_added_tokens_decoder().values()
            )
            and not any(re.search(b"[^ ] ", token_bytes) for token_bytes in b_bytes)
        )
        self._memo = WordCache(self._align, capacity=500_000)

    def _a_bytes(self, token_id: int) -> bytes:
        return (
            (self._a.id_to_token(token_id) or "")
            .translate(_CODE_POINT_TO_BYTE)
            .encode("latin-1", "ignore")
        )

    def _b_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(token_id)
            else piece.replace(_SPACE_SIGN, " ").encode()
        )

    def _encode(
        self, strings: pa.Array
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return flat ids and per-string token counts for A and B, plus a mask of strings that round-trip in both."""
        # Each task has one core. Set encode_special_tokens here because it is lost when the tokenizer is serialized.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a.encode_special_tokens = True
        texts = strings.to_numpy(zero_copy_only=False)
        a_encoded = [
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        b_encoded = [self._b.encode(text[1:]) for text in texts]
        encodings = []
        lossless = np.ones(len(texts), bool)
        for encoded, vocab in zip((a_encoded, b_encoded), self._spellings):
            ids = np.fromiter(chain.from_iterable(encoded), np.int64)
            counts = np.fromiter(map(len, encoded), np.int64)
            lossless &= np.array(
                pc.equal(
                    _concat_consecutive(vocab.take(ids), counts),
                    strings.view(pa.binary()),
                ),
                bool,
            )
            encodings.append((ids, counts))
        return encodings, lossless

    def _encode_stretches(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the A and B ids of the segments that round-trip in both tokenizers, and a mask of those segments.

        Segments are batched into one call where that does not affect the ids. If a batch fails to round-trip,
        its segments are retried individually.
        """
        offsets, data = _get_string_buffers(segments)
        is_batch_start = ~(_is_word_start(data, offsets[:-1]) & self._by_words)
        is_batch_start[::_SEGMENTS_PER_CALL] = True
        while True:
            sizes = np.diff(np.flatnonzero(is_batch_start), append=len(segments))
            encodings, lossless = self._encode(_concat_consecutive(segments, sizes))
            if (lossless | (sizes == 1)).all():
                return *(
                    ids[np.repeat(lossless, counts)] for ids, counts in encodings
                ), np.repeat(lossless, sizes)
            is_batch_start |= np.repeat(~lossless, sizes)

    def _align(self, segments: pa.Array) -> pa.StructArray:
        a_ids, b_ids, lossless = self._encode_stretches(segments)
        sizes = [
            pc.binary_length(vocab).to_numpy()[ids]
            for vocab, ids in zip(self._spellings, (a_ids, b_ids))
        ]
        ends = np.concatenate([size.cumsum() for size in sizes])
        is_b = np.repeat([False, True], [*map(len, sizes)])
        groups = coalesce_intervals(ends - np.concatenate(sizes), ends, is_b)
        a_groups, a_distinct, a_counts = _count_group_tokens(
            groups[~is_b], a_ids, len(self._spellings[0])
        )
        b_groups, b_distinct, b_counts = _count_group_tokens(
            groups[is_b], b_ids, self.n_b_ids
        )
        a_idx, b_idx = expand_overlaps(a_groups, b_groups)
        links = (a_distinct[a_idx] * self.n_b_ids + b_distinct[b_idx]).astype(
            self._link_type
        )

        order = groups.argsort(kind="stable")
        delimiter_idx = np.where(np.diff(is_b[order], append=False), 1 + is_b[order], 0)
        id_strings = pa.array(np.concatenate([a_ids, b_ids])[order]).cast(pa.string())
        serialized = pc.binary_join_element_wise(
            id_strings, pa.array([",", "|", ";"]).take(delimiter_idx), ""
        )

        byte_offsets = lengths_to_offsets(
            pc.binary_length(segments).to_numpy() * lossless
        )
        a_offsets, b_offsets = (
            ends[mask].searchsorted(byte_offsets, "right") for mask in (~is_b, is_b)
        )
        group_offsets = np.append(0, groups[~is_b] + 1)[a_offsets]
        link_offsets = a_groups[a_idx].searchsorted(group_offsets)
        fields = {
            "faithful": lossless,
            "n_a": np.diff(a_offsets).astype(np.int32),
            "n_b": np.diff(b_offsets).astype(np.int32),
            "n_groups": np.diff(group_offsets).astype(np.int32),
            "groups": _concat_consecutive(serialized, np.diff(a_offsets + b_offsets)),
            "links": pa.ListArray.from_arrays(link_offsets, links),
            "repeats": pa.ListArray.from_arrays(
                link_offsets, a_counts[a_idx] * b_counts[b_idx]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def __call__(self, texts: pa.Array) -> AlignedTexts:
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        text_offsets, data = _get_string_buffers(prefixed)
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        space_idx = np.flatnonzero(data[: text_offsets[-1]] == _SPACE)
        is_boundary[space_idx] = (
            _is_word_start(data[: text_offsets[-1]], space_idx) & self._by_words
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        encoded = _split_at_offsets(prefixed, segment_offsets).dictionary_encode()
        segments = self._memo(encoded.dictionary)
        sequence = encoded.indices.to_numpy()
        unfiltered = AlignedTexts(
            segments, sequence, np.diff(segment_offsets.searchsorted(text_offsets))
        )
        lossless = unfiltered.totals(~np.array(segments.field("faithful"), bool)) == 0
        return AlignedTexts(
            segments,
            sequence[np.repeat(lossless, unfiltered.counts)],
            unfiltered.counts * lossless,
        )
