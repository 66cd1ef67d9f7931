"""Group near-duplicate texts in a sample using MinHash (Broder, 1997).

The fraction of matching positions in two signatures estimates the Jaccard similarity of the texts' shingles.
This detects near-duplicates even with one word in twenty changed, where SimHash fingerprints are too far apart to match.
"""

import numpy as np
import pyarrow as pa
import xxhash

from tonnecast.llm.batches import lengths_to_offsets, run_indices_and_positions

N_HASHES = 128
_SHINGLE_WORDS = 3
_MIN_SIMILARITY = 0.5
_MULTIPLIERS = np.array(
    [xxhash.xxh64_intdigest(bytes([n])) | 1 for n in range(N_HASHES)], dtype=np.uint64
)


def compute_signatures(words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Return a signature of ``N_HASHES`` values per text. One shingle ends at each word; texts without words get zeros."""
    words = words.dictionary_encode()
    vocab_hashes = map(
        xxhash.xxh64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]
    shingles = word_hashes.copy()
    positions = run_indices_and_positions(n_words)[1]
    for lag in range(1, _SHINGLE_WORDS):
        shingles ^= np.roll(word_hashes, lag) * _MULTIPLIERS[lag] * (positions >= lag)

    signatures = np.zeros((len(n_words), N_HASHES), dtype="<u4")
    non_empty_rows = np.flatnonzero(n_words)
    starts = lengths_to_offsets(n_words)[non_empty_rows]
    for hash_index, multiplier in enumerate(_MULTIPLIERS):
        signatures[non_empty_rows, hash_index] = (
            np.minimum.reduceat(shingles * multiplier, starts) >> 32
        )
    return signatures


def find_group_representatives(signatures: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each group of similar signatures.

    Rows are bucketed by LSH bands of two hashes. Each row is compared with the first in its bucket, and their
    groups are merged (union-find) if at least half of all hashes match. The cost scales with the number of
    rows, regardless of group size.
    """
    row_indices = np.arange(len(signatures))
    parent = row_indices.copy()
    for band in signatures.view("<u8").T:
        _, first_indices, buckets = np.unique(
            band, return_index=True, return_inverse=True
        )
        is_similar = (signatures == signatures[first_indices[buckets]]).mean(
            axis=1
        ) >= _MIN_SIMILARITY
        edges = np.stack([row_indices, first_indices[buckets]])[:, is_similar]
        while np.diff(roots := parent[edges], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
    return row_indices[parent == row_indices]
