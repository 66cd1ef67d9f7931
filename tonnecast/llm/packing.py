"""Pack documents into fixed-length training sequences with few splits and little padding.

A document is initially split only if it exceeds the sequence length. The histogram of piece lengths defines
a cutting-stock problem, whose solution gives the number of sequences for each combination of lengths.
Pieces are then ranked within each length, and the rank determines a piece's slot in the plan.

Some lengths pack poorly, such as those just over half a sequence. Underfilled sequences are therefore
compacted: the emptiest are removed, and their pieces are split to fill the free space in the others.
"""

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.llm.batches import (
    map_text_batches,
    pack_runs,
    broadcast_model,
    run_indices_and_positions,
    unpack_runs,
)
from tonnecast.llm.columns import sanitize_text
from tonnecast.llm.cutting_stock import CuttingPlan, plan_cuts
from tonnecast.llm.tokens import TextEncoder
from tonnecast.operators.ranking import with_exclusive_running_sum
from tonnecast.session import (
    materialize,
    register_package_pickle_by_value,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = (
    "size long, first_rank long, end_rank long, copies long, first_sequence long"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    ``ids`` holds little-endian unsigned integers: two bytes each if the vocabulary fits, otherwise four.
    """
    encoder = TextEncoder(tokenizer_file)
    end_token = encoder.id_type.type(end_id)
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = broadcast_encoder.value(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_token)
        doc_tokens = counts + 1
        doc_index, piece_index = run_indices_and_positions(-(-doc_tokens // capacity))
        lengths = np.minimum(doc_tokens[doc_index] - piece_index * capacity, capacity)
        columns = [
            batch["doc_id"].take(doc_index),
            piece_index * capacity,
            lengths,
            doc_tokens[doc_index],
            pack_runs(ids, lengths),
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_text_batches(texts, tokenize_batch, _PIECES_SCHEMA, megabytes=8)


def _iter_slots(plan: CuttingPlan) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, pieces per sequence and first sequence id for each size in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in plan.patterns:
        for size, copies in pattern.items():
            yield size, next_rank[size], next_rank[
                size
            ] + copies * n_sequences, copies, first_sequence
            next_rank[size] += copies * n_sequences
        first_sequence += n_sequences


def _interval_buckets(start: str, end: str, capacity: int) -> Column:
    """Explode an interval into the one or two buckets it overlaps, so a range join only compares nearby intervals."""
    return F.expr(
        f"explode(sequence({start} DIV {capacity}, ({end} - 1) DIV {capacity}))"
    ).alias("stretch")


def _compact_sequences(layout: DataFrame, capacity: int, max_free: int) -> DataFrame:
    """Redistribute the emptiest sequences of a materialized layout into others with over ``max_free`` free tokens.

    Sequences are renumbered by free space. The gaps in the target sequences and the pieces of the removed
    sequences are each assigned cumulative offsets, then range joined. Each overlap is a fragment that
    starts ``skip`` tokens into its piece.
    """
    free_space = layout.groupBy("sequence_id").agg(
        (capacity - F.sum("length")).alias("room")
    )
    histogram = sorted(free_space.groupBy("room").count().collect())
    n_removed = (
        sum(n_free * n for n_free, n in histogram if n_free > max_free) // capacity
    )
    n_retained = sum(n for _, n in histogram) - n_removed
    if not n_removed:
        return layout.withColumn("skip", F.lit(0))
    offset_rows = []
    rank = 0
    gap_offset = 0
    moved_offset = 0
    for n_free, n in histogram:
        offset_rows.append((n_free, rank, gap_offset, moved_offset))
        rank = rank + n
        gap_offset = gap_offset + n * n_free * (n_free > max_free)
        moved_offset += min(max(rank - n_retained, 0), n) * (capacity - n_free)
    offsets = create_local_dataframe(
        layout.sparkSession,
        offset_rows,
        "room long, first long, room_before long, poured_before long",
    )
    sequences = with_exclusive_running_sum(
        free_space, ["room"], ["sequence_id"], F.lit(1)
    ).join(F.broadcast(offsets), "room")
    sequences = materialize(sequences.withColumn("number", F.expr("first + before")))

    assignments = layout.join(sequences, "sequence_id")
    global_offset = F.expr(
        f"poured_before + (number - greatest(first, {n_retained})) * ({capacity} - room) + offset"
    )
    pieces_to_move = assignments.filter(f"number >= {n_retained}").select(
        "piece", "length", global_offset.alias("at")
    )
    target_sequences = sequences.filter(f"number < {n_retained} AND room > {max_free}")
    gaps = target_sequences.selectExpr(
        "number", "room", "room_before + before * room AS gap"
    )
    overlaps = (
        pieces_to_move.select("*", _interval_buckets("at", "at + length", capacity))
        .join(
            gaps.select("*", _interval_buckets("gap", "gap + room", capacity)),
            "stretch",
        )
        .selectExpr(
            "*", "greatest(at, gap) AS low", "least(at + length, gap + room) AS high"
        )
        .filter(f"low < high AND low DIV {capacity} = stretch")
    )
    retained = assignments.filter(f"number < {n_retained}").select(
        "piece", "length", "number", "offset", F.lit(0)
    )
    moved = overlaps.selectExpr(
        "piece", "high - low", "number", f"{capacity} - room + low - gap", "low - at"
    )
    return retained.union(moved).toDF(*layout.columns, "skip")


def pack_pieces(
    pieces: DataFrame, capacity: int, n_sizes: int = 512, max_padding: float = 1 / 64
) -> DataFrame:
    """Add ``sequence_id`` (dense from 0) and ``offset`` (contiguous from 0) to the output of ``tokenize_into_pieces``.

    For planning, lengths are rounded up to one of about ``n_sizes`` steps that divide the capacity.
    This bounds the plan size; only the plan and two histograms are collected and broadcast. A sequence is
    underfilled if its padding fraction exceeds ``max_padding``. After compaction, the padding in all underfilled
    sequences totals less than one sequence. With ``max_padding=1``, no piece is split further. The token ids
    are shuffled only once, at the end.
    """
    spark = pieces.sparkSession
    step = max(
        width
        for width in range(1, -(-capacity // n_sizes) + 1)
        if capacity % width == 0
    )
    key_columns = {
        "piece": F.monotonically_increasing_id(),
        "content": F.xxhash64("ids"),
    }
    keyed_pieces = materialize(pieces.withColumns(key_columns), {"compression": "zstd"})
    sort_keys = ["doc_id", "start", "content", "piece"]
    piece_sizes = keyed_pieces.select(
        *sort_keys, "length", F.ceil(F.col("length") / step).alias("size")
    )

    plan = plan_cuts(
        dict(piece_sizes.groupBy("size").count().collect()), capacity // step
    )
    log.info(
        "packing into %d sequences; no plan needs fewer than %.1f",
        plan.n_bins,
        plan.lower_bound,
    )

    ranked = with_exclusive_running_sum(piece_sizes, ["size"], sort_keys, F.lit(1))
    assignments = (
        ranked.join(
            F.broadcast(
                create_local_dataframe(spark, _iter_slots(plan), _SLOTS_SCHEMA)
            ),
            "size",
        )
        .filter("before >= first_rank AND before < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (before - first_rank) DIV copies")
        )
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "before")
    )
    layout = materialize(
        assignments.select(
            "piece",
            "length",
            "sequence_id",
            (end_offset - F.col("length")).alias("offset"),
        )
    )
    fragments = _compact_sequences(layout, capacity, int(max_padding * capacity))
    unsplit_pieces = keyed_pieces.withColumn(
        "width", F.expr("length(ids) DIV length")
    ).drop("length")
    slice_columns = {
        "start": F.expr("start + skip"),
        "ids": F.expr("substr(ids, skip * width + 1, length * width)"),
    }
    return (
        unsplit_pieces.join(fragments, "piece")
        .withColumns(slice_columns)
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 1 / 64,
) -> DataFrame:
    """Tokenize and pack documents into one row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    Every token of every row belongs to exactly one piece. Null or empty text yields only the end token, and
    duplicate rows are packed separately. Pieces of equal size are ranked by id, start and content, so the
    result does not depend on row order. Other columns are ignored.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, end_id, capacity),
        capacity,
        max_padding=max_padding,
    )


def widen_token_ids() -> Column:
    """Return a piece's ``ids`` widened to four bytes each, regardless of their stored width."""

    def widen(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        raw_bytes = unpack_runs(ids, "u1")
        lengths = lengths.to_numpy()
        width = len(raw_bytes) // lengths.sum() if len(raw_bytes) else 4
        return pack_runs(raw_bytes.view(f"<u{width}").astype("<u4"), lengths)

    register_package_pickle_by_value()
    return F.arrow_udf(widen, "binary")("ids", "length")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with four-byte ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    A sequence is padded to ``capacity`` unless its length is a power of two, which is already a valid batch shape.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    by_sequence = pieces.withColumn("ids", widen_token_ids()).groupBy("sequence_id")
    sequences = by_sequence.agg(sorted_pieces, F.sum("length").alias("n_tokens"))
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )
