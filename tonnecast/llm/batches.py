"""Utilities for processing Arrow batches of text with bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tonnecast.session import register_package_pickle_by_value


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given consecutive run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def pack_runs(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Pack each run of numbers into one binary value, which Spark transfers much faster than an array."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_runs(runs: pa.Array | pa.ChunkedArray, dtype: str = "<i8") -> np.ndarray:
    """Unpack binary-encoded runs into one flat NumPy array."""
    return np.frombuffer(b"".join(runs.to_numpy(zero_copy_only=False)), dtype)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    megabytes: int = 4,
) -> DataFrame:
    """Apply ``batch_fn`` to slices of whole rows with about ``megabytes`` of ``text``, which must be non-null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )[:-1]
            for start, stop in pairwise(
                [*run_starts(byte_offsets // (megabytes * 2**20)), len(batch)]
            ):
                yield batch_fn(batch.slice(start, stop - start))

    register_package_pickle_by_value()
    return df.mapInArrow(process_batches, schema)


class _PickleByValue:
    """Wrapper that unpickles as ``value`` and embeds this package's code, which a plain broadcast only references."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        register_package_pickle_by_value()
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy, including cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = tokens.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), np.diff(
        lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    )


class WordCache:
    """Memoize an expensive per-word function, caching up to the first ``capacity`` distinct words.

    Frequent words tend to appear early, so entries are never evicted. Caching affects speed only, not results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        # A budget of 16 bytes per word is enough for prose and bounds memory for text without whitespace.
        if (
            len(values) <= self._capacity
            and self._words.nbytes + new_words.nbytes <= 16 * self._capacity
        ):
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(cache_indices).take(encoded.indices)
