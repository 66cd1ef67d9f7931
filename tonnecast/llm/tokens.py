"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from tonnecast.llm.batches import WordCache, lengths_to_offsets, split_words
from tonnecast.llm.columns import WHITE_SPACE

_WORDS_PER_CALL = 100

# Latin, Greek and Cyrillic letters, excluding the dotted capital I, which lowercases to two characters.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]"
_PUNCTUATION = ".,"
# A plain word is letters plus an optional trailing punctuation mark. This covers nearly all prose in those scripts.
_PLAIN_WORD = f"^{_LETTER}+[{_PUNCTUATION}]?$"


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, dtype=np.uint32)


def _encode_words(tokenizer: Tokenizer, words: pa.Array, terminator: str) -> np.ndarray:
    """Encode the words in order, appending ``terminator`` to each, and return a flat array of ids."""
    word_list = [*words.to_numpy(zero_copy_only=False)]
    chunks = (
        word_list[start : start + _WORDS_PER_CALL]
        for start in range(0, len(word_list) + 1, _WORDS_PER_CALL)
    )
    return np.concatenate(
        [_encode_text(tokenizer, terminator.join([*chunk, ""])) for chunk in chunks]
    )


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace acts only as a delimiter, so that words can be encoded independently."""
    if tokenizer.pre_tokenizer is None:
        return False
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    splits = (
        tokenizer.pre_tokenizer.pre_tokenize_str(f"a{space}b") for space in WHITE_SPACE
    )
    return not set(added_chars) & set(WHITE_SPACE) and all(
        [part for part, _ in split] == ["a", "b"] for split in splits
    )


def _build_merge_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a tokenizer that skips the original preprocessing for plain words, or return None if that is unsafe.

    Preprocessing takes as long as the merges themselves. It can be skipped if it only lowercases plain words and
    splits off trailing punctuation. The model also needs an end-of-word suffix to recover word boundaries.
    """
    letters = "".join(re.findall(_LETTER, "".join(map(chr, range(0x500)))))
    added_chars = (
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or any(
        map(set(letters + _PUNCTUATION).issuperset, added_chars)
    ):
        return None
    merge_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    merge_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
    )
    test_cases = [
        (word, punct) for word in (letters, *letters) for punct in ("", *_PUNCTUATION)
    ]
    expected = tokenizer.encode(
        " ".join(word + punct for word, punct in test_cases), add_special_tokens=False
    )
    actual = merge_tokenizer.encode(
        " ".join(f"{word.lower()} {punct}" for word, punct in test_cases)
    )
    return merge_tokenizer if actual.ids == expected.ids else None


class TextEncoder:
    """Encodes full texts without adding special tokens. ``id_type`` is the narrowest dtype that fits every id.

    If the tokenizer drops whitespace, each distinct word is encoded once and cached. If it also lowercases and
    splits off punctuation, "Word", "word" and "word." share a cache entry. The ids are the same either way.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        self._memo = self._merges = None
        if not _drops_whitespace(self._tokenizer):
            return
        self._merges = _build_merge_only_tokenizer(self._tokenizer)
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        if self._merges:
            suffix = self._tokenizer.model.end_of_word_suffix
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._memo = WordCache(
            self._encode_folded if self._merges else self._encode_any
        )

    def _cut(self, ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.insert(ends, 0, 0), ids.astype(self.id_type))

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        """Return each word's ids. Words never contain a newline, so the newline token serves as the delimiter."""
        ids = _encode_words(self._tokenizer, words, "\n")
        newline_idx = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return self._cut(
            np.delete(ids, newline_idx), newline_idx - np.arange(len(newline_idx))
        )

    def _encode_folded(self, words: pa.Array) -> pa.ListArray:
        """Return each word's ids, assuming plain words are already lowercased and stripped of punctuation."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = _encode_words(self._merges, words.filter(is_plain), " ")
        parts = [
            self._cut(ids, np.flatnonzero(self._ends_word[ids]) + 1),
            self._encode_any(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(parts).take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _encode_by_folding(self, words: pa.Array) -> pa.ListArray:
        """Lowercase plain words and strip punctuation for the cache lookup, then reinsert the punctuation ids."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD)
        cached_ids = self._memo(
            pc.if_else(
                is_plain,
                pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)),
                distinct,
            )
        )
        ids = cached_ids.values.to_numpy()
        ends = cached_ids.offsets.to_numpy()[1:]
        for punct in _PUNCTUATION:
            has_punct = pc.and_(is_plain, pc.ends_with(distinct, punct)).to_numpy(
                zero_copy_only=False
            )
            ids = np.insert(
                ids, ends[has_punct], _encode_text(self._merges, punct).item()
            )
            ends = ends + has_punct.cumsum()
        return self._cut(ids, ends).take(encoded.indices)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and the token count of each text."""
        # Each task has one core; the library would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._memo is None:
            ids_per_text = [
                _encode_text(self._tokenizer, text) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text).astype(self.id_type), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words, n_words = split_words(texts)
        ids = self._encode_by_folding(words) if self._merges else self._memo(words)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[lengths_to_offsets(n_words)]
        ).astype(np.int64)
