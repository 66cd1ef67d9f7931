"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A *window* is a substring of the minimum match length. A single suffix array over the corpus would run in one
task, so windows are partitioned such that identical ones land in the same shard. A window's *anchor* is its
minimizer (Roberts et al., 2004), a shorter substring chosen by content alone. Consecutive windows that share
an anchor form a *segment*. Segments are partitioned by anchor, and external induced sorting makes identical
windows adjacent within each shard.

Only hashes are shuffled until the repeated anchors are known. Identical segments are deduplicated into one row
with a copy count, and an anchor whose segments are all duplicates needs no suffix sort. Segments of a skewed
anchor, such as one in a very common phrase, are re-segmented with longer anchors, so shard size does not depend
on the frequency of any substring.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tonnecast.llm.batches import (
    map_text_batches,
    lengths_to_offsets,
    run_starts,
    unpack_runs,
)
from tonnecast.llm.columns import (
    nest_columns,
    document_key,
    let,
    unnest_columns,
    sanitize_text,
)
from tonnecast.llm.induced_sorting import iter_sorted_suffixes
from tonnecast.llm.lookups import skew_aware_join
from tonnecast.llm.spilling import SpillWorkspace
from tonnecast.session import (
    materialize,
    materialize_narrow,
    register_package_pickle_by_value,
    get_shared_folder,
)

_WINDOWS_PER_BATCH = 2**18
# Fibonacci hashing: an odd multiplier (2^64 / golden ratio) that mixes eight bytes into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_TEXT_KEY = ["text_id", "text_digest"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_SCHEMA = "text_id long, text_digest long, copies long, start int, size int, n_anchors int, anchor long, digest long"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings for the suffix sort. None of them affects the result.

    Each shard holds about ``shard_bytes`` of text, with at most ``crowd`` segments per anchor. Each of its few
    queues and arrays keeps up to ``memory_bytes`` in memory and spills the rest to ``spill_dir``, which must be
    mounted on the executors. ``spill_dir`` defaults to the session's shared directory if that is a mounted path.
    Without either, a task needs about 30 times its shard size in memory.
    """

    shard_bytes: int = 3 * 2**20
    crowd: int = 512
    memory_bytes: int = 16 * 2**20
    spill_dir: str | None = None


def _find_anchor_positions(content: np.ndarray, window: int, width: int) -> np.ndarray:
    """Return the offset of each window's minimizer: its leftmost ``width``-byte substring with minimal rolling hash."""
    n_windows = len(content) - window + 1
    n_candidates = window - width + 1
    n_positions = math.ceil((len(content) - width + 1) / n_candidates) * n_candidates
    n_words = max(width - 7, 1)
    words = np.ndarray(
        n_positions + n_words, "<u8", np.pad(content, (1, n_candidates + 8)), strides=1
    )
    prefix_sums = np.cumsum((words << 8 * max(8 - width, 0)) * _HASH_MULTIPLIER >> 32)
    keys = (
        (prefix_sums[n_words:] - prefix_sums[:-n_words]) << 32
        | np.arange(n_positions, dtype=np.uint64)
    ).reshape(-1, n_candidates)
    # A window's candidates cover a suffix of one row and a prefix of the next.
    suffix_min = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    prefix_min = np.minimum.accumulate(keys, axis=1).ravel()
    return np.minimum(
        suffix_min[:n_windows], prefix_min[n_candidates - 1 :][:n_windows]
    ).astype(np.uint32)


def _iter_window_runs(
    content: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> Iterator[np.ndarray]:
    """Yield batches of (text index, run start, window count, anchor position) for texts starting at ``offsets``."""
    boundaries = np.concatenate([offsets, offsets - window + 1])
    for low in range(0, len(content) - window + 1, _WINDOWS_PER_BATCH):
        anchor_positions = _find_anchor_positions(
            content[low : low + _WINDOWS_PER_BATCH + window - 1], window, width
        )
        high = low + len(anchor_positions)
        starts = np.union1d(
            low + run_starts(anchor_positions),
            boundaries[(low <= boundaries) & (boundaries < high)],
        )
        text_idx = offsets.searchsorted(starts, "right") - 1
        runs = [
            text_idx,
            starts,
            np.diff(starts, append=high),
            low + anchor_positions[starts - low].astype(np.int64),
        ]
        yield np.column_stack(runs)[starts + window <= offsets[text_idx + 1]]


def _hash_byte_ranges(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    view = memoryview(content)
    hashes = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_segment_starts(
    text_idx: np.ndarray, starts: np.ndarray, anchors: np.ndarray, window: int
) -> np.ndarray:
    """Return the index of each segment's first run. Short runs sharing an anchor, as in periodic text, are merged."""
    changes = np.union1d(run_starts(text_idx), run_starts(anchors))
    bytes_since_change = starts - np.repeat(
        starts[changes], np.diff(changes, append=len(starts))
    )
    return np.union1d(changes, run_starts(bytes_since_change // window))


def _cut(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Split texts into segments and return each one's position, content hash, anchor hash and anchor count."""

    def segment_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        content = unpack_runs(batch["text"], "u1")
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        runs = np.concatenate(
            [
                np.empty((0, 4), np.int64),
                *_iter_window_runs(content, offsets, window, width),
            ]
        )
        text_idx, starts, n_windows, anchor_positions = runs.T
        anchors = _hash_byte_ranges(content, anchor_positions, anchor_positions + width)
        first_runs = _find_segment_starts(text_idx, starts, anchors, window)
        text_idx, starts, sizes = (
            text_idx[first_runs],
            starts[first_runs],
            np.add.reduceat(n_windows, first_runs) + window - 1,
        )
        int_columns = {
            "start": starts - offsets[text_idx],
            "size": sizes,
            "n_anchors": np.diff(first_runs, append=len(runs)),
        }
        return pa.record_batch(
            {name: batch[name].take(text_idx) for name in (*_TEXT_KEY, "copies")}
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
            | {
                "anchor": anchors[first_runs],
                "digest": _hash_byte_ranges(content, starts, starts + sizes),
            }
        )

    return map_text_batches(texts, segment_batch, _SEGMENT_SCHEMA)


def _flag_repeated_windows(
    text: np.ndarray,
    offsets: np.ndarray,
    copies: np.ndarray,
    window: int,
    workspace: SpillWorkspace,
) -> np.ndarray:
    """Return a mask of the shard positions where a repeated window starts. Segments begin at ``offsets``."""
    repeated = workspace.zeros(len(text), np.bool_)
    group, last_position, last_group = 0, 0, -1
    for positions, lcp_lengths in iter_sorted_suffixes(text, window, workspace):
        groups = group + np.cumsum(lcp_lengths < window)
        segment_idx = offsets.searchsorted(positions, "right") - 1
        group = groups[-1]
        in_bounds = positions + window <= offsets[segment_idx + 1]
        positions = np.append(last_position, positions[in_bounds])
        groups = np.append(last_group, groups[in_bounds])
        matches_previous = groups[1:] == groups[:-1]
        repeated[
            positions[1:][matches_previous | (copies[segment_idx[in_bounds]] > 1)]
        ] = True
        repeated[positions[:-1][matches_previous]] = True
        last_position = positions[-1]
        last_group = groups[-1]
    return repeated


def _windows_to_spans(
    repeated: np.ndarray, offsets: np.ndarray, window: int
) -> pa.ListArray:
    """Convert runs of repeated windows into a list of byte ranges for each segment."""
    boundaries = np.union1d(run_starts(repeated), offsets[:-1])
    starts = boundaries[repeated[boundaries]]
    ends = np.append(boundaries[1:], len(repeated))[repeated[boundaries]] + window - 1
    segment_starts = offsets[offsets.searchsorted(starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [(positions - segment_starts).astype(np.int32) for positions in (starts, ends)],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(starts.searchsorted(offsets), spans)


def _find_spans_by_shard(
    segments: DataFrame, n_bytes: int, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Find the ``spans`` of repeated windows in each segment, using one suffix sort per shard."""
    workspace = SpillWorkspace(sharding.spill_dir, sharding.memory_bytes)

    def find_shard_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata = []

        def iter_text_bytes() -> Iterator[np.ndarray]:
            for batch in batches:
                # Copy the values, since a column reference would keep its entire batch in memory.
                metadata.append(
                    np.array(
                        [batch[name] for name in (*_SEGMENT_KEY, "copies", "size")]
                    )
                )
                yield unpack_runs(batch["text"], "u1")

        text = workspace.joined(iter_text_bytes(), np.uint8)
        anchors, digests, copies, sizes = np.hstack(
            [np.empty((4, 0), np.int64), *metadata]
        )
        offsets = lengths_to_offsets(sizes)
        repeated = _flag_repeated_windows(text, offsets, copies, window, workspace)
        batch_size = math.ceil(workspace.block / window)
        for start in range(0, len(sizes), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            batch_slice = slice(start, start + batch_size)
            spans = _windows_to_spans(
                repeated[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
                window,
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[batch_slice],
                    "digest": digests[batch_slice],
                    "spans": spans,
                }
            )

    register_package_pickle_by_value()
    n_shards = max(
        segments.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / sharding.shard_bytes),
    )
    return segments.repartition(n_shards, "anchor").mapInArrow(
        find_shard_spans, f"anchor long, digest long, spans {_SPANS_TYPE}"
    )


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each segment to its source text and extract the segment's bytes as ``text``."""
    segments_by_text = segments.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct(*segments.drop(*_TEXT_KEY).columns)).alias("wanted")
    )
    # Duplicate rows share a join key, so deduplicate to emit each segment only once.
    source_texts = (
        texts.drop("copies").join(segments_by_text, _TEXT_KEY).dropDuplicates(_TEXT_KEY)
    )
    return source_texts.select("text", F.inline("wanted")).withColumn(
        "text", F.expr("substr(text, start + 1, size)")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently; there is a gap wherever an end precedes the next start.
    """

    def split_at_gaps(pairs: Column) -> Column:
        gaps = F.filter(
            pairs, lambda pair: F.coalesce(pair.end < pair.start, F.lit(True))
        )
        return F.arrays_zip(
            F.array_compact(gaps.start), F.array_compact(gaps.end)
        ).cast(_SPANS_TYPE)

    previous_ends = F.array_prepend(F.sort_array(spans.end), F.lit(None).cast("int"))
    return let(
        F.arrays_zip(F.sort_array(spans.start), previous_ends).cast(_SPANS_TYPE),
        split_at_gaps,
    )


def _find_spans_with_skew_handling(
    segments: DataFrame,
    window: int,
    remaining_widths: Sequence[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Find each segment's repeated ``spans``, re-segmenting skewed anchors with the longer ``remaining_widths``."""
    segments = materialize(
        segments.select(*_SEGMENT_KEY, "copies", "size", "crowd", "text"),
        {"compression": "zstd"},
    )
    is_skewed = (F.col("crowd") > sharding.crowd) & F.lit(bool(remaining_widths))
    n_bytes, n_skewed = segments.agg(
        F.sum(F.when(~is_skewed, F.col("size"))), F.count_if(is_skewed)
    ).first()
    segment_spans = _find_spans_by_shard(
        segments.filter(~is_skewed), n_bytes or 0, window, sharding
    )
    if not n_skewed:
        return segment_spans
    skewed_texts = (
        segments.filter(is_skewed)
        .select(*_SEGMENT_KEY, "copies", "text")
        .toDF(*_TEXT_KEY, "copies", "text")
    )
    return segment_spans.union(
        _find_repeated_spans(skewed_texts, window, remaining_widths, sharding)
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, widths: Sequence[int], sharding: ShardingConfig
) -> DataFrame:
    """Return the repeated ``spans`` of each text that has any. Each input row represents ``copies`` identical texts."""
    segments = materialize(_cut(texts, window, widths[0]))
    n_segments = segments.count()
    anchor_counts = segments.groupBy("anchor").agg(
        F.expr("sum(copies * n_anchors) AS n")
    )
    repeated_anchors = materialize_narrow(anchor_counts.filter("n > 1"), n_segments)
    candidates = materialize_narrow(
        skew_aware_join(
            segments.drop("n_anchors"), repeated_anchors, ["anchor"], "n"
        ).drop("n"),
        n_segments,
    )

    first_occurrence = F.min(F.struct(*_TEXT_KEY, "start", "size")).alias("place")
    distinct = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    distinct = materialize_narrow(
        distinct.select(*_SEGMENT_KEY, "copies", "place.*"), n_segments
    )
    anchor_stats = distinct.groupBy("anchor").agg(
        F.count("*").alias("crowd"), F.expr("min(copies) > 1 AS all_copied")
    )
    anchor_stats = materialize_narrow(anchor_stats, n_segments)
    distinct = materialize_narrow(
        skew_aware_join(distinct, anchor_stats, ["anchor"], "crowd"), n_segments
    )

    suffix_matches = _find_spans_with_skew_handling(
        _attach_segment_text(distinct.filter("NOT all_copied"), texts),
        window,
        widths[1:],
        sharding,
    )
    spans = "IF(all_copied, array(struct(0 AS start, size AS end)), spans) AS spans"
    segment_spans = distinct.join(
        suffix_matches.hint("merge"), _SEGMENT_KEY, "left"
    ).selectExpr(*_SEGMENT_KEY, "copies", spans)
    segment_spans = materialize_narrow(
        segment_spans.filter("size(spans) > 0"), n_segments
    )

    occurrences = skew_aware_join(
        candidates.drop("copies"), segment_spans, _SEGMENT_KEY, "copies"
    )
    occurrences = occurrences.withColumn("span", F.explode("spans"))
    absolute_span = F.expr(
        "struct(start + span.start AS start, start + span.end AS end)"
    )
    spans = occurrences.groupBy(*_TEXT_KEY).agg(
        F.collect_set(absolute_span).alias("spans")
    )
    return spans.select(*_TEXT_KEY, _merge_spans(F.col("spans")).alias("spans"))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Concatenates as hex because binary values cannot be joined in linear time."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(content))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.hex(content.substr(start + 1, end - start))
    )
    return F.when(F.size(spans) == 0, content).otherwise(
        F.unhex(F.array_join(gaps, ""))
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. Every row is returned with its original size ``n_bytes``, the maximal ``removed``
    byte ranges (end-exclusive), and the ``kept`` bytes. ``text`` is the decoded ``kept`` bytes, with a replacement
    character wherever a removal split a multi-byte character.

    Nothing is removed from null or empty texts, or those shorter than ``min_bytes``. Duplicate rows match each
    other, so their entire text is removed if it is long enough. A very long text is distributed across shards in
    the same way as many short ones.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    shared_uri = urlparse(get_shared_folder(docs.sparkSession))
    if sharding.spill_dir is None and shared_uri.scheme in ("", "file"):
        sharding = replace(sharding, spill_dir=shared_uri.path)
    key = document_key()
    rows = nest_columns(
        docs,
        text_id=key.id,
        text_digest=key.digest,
        text=sanitize_text().cast("binary"),
    )
    texts = rows.select(*_TEXT_KEY, F.lit(1).cast("long").alias("copies"), "text")
    widths = sorted({math.ceil(min_bytes * fraction) for fraction in (1 / 4, 7 / 8, 1)})
    with_spans = rows.join(
        _find_repeated_spans(texts, min_bytes, widths, sharding), _TEXT_KEY, "left"
    )
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    content = F.col("text")
    spans = F.col("spans")
    remaining_bytes = F.col("kept")
    size = F.length(content).cast("long").alias("size")
    cleaned = with_spans.select(
        "row", spans, size, _remove_spans(content, spans).alias("kept")
    )
    text = F.make_valid_utf8(remaining_bytes.cast("string"))
    return unnest_columns(
        cleaned, text=text, n_bytes=F.col("size"), removed=spans, kept=remaining_bytes
    )
