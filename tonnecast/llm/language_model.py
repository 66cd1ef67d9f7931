"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), implemented as joins on count tables.

A word's score is count(context, word) / count(context) for the longest context it was observed with,
multiplied by a fixed penalty for each context word dropped. For each n-gram order:

1. documents are exploded into hashed n-grams, which are partitioned into shards by hash;
2. counts are aggregated per shard to build a co-partitioned count table;
3. the two are joined per shard, and the counts are mapped back to the documents to sum their scores.

There are as many n-grams as words, so one row per n-gram would be mostly overhead. Instead, documents are
batched into blocks, and each row packs a block's distinct n-grams for one shard. This also pre-aggregates
the counts per block before the shuffle, so frequent n-grams do not cause skew.

The numbers of blocks and shards both grow with the corpus, so the fan-out (rows written per block) is capped.
When there are more shards than that, each row covers a range of shards. An intermediate aggregation step, the
relay, merges the rows of many blocks for one range, repartitions them over that range as if they were a single
block, and later maps the counts back to the original blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tonnecast.llm.batches import (
    map_text_batches,
    pack_runs,
    run_indices_and_positions,
    run_starts,
    split_words,
    unpack_runs,
)
from tonnecast.llm.columns import sanitize_text
from tonnecast.operators.joins import union_with_label
from tonnecast.session import materialize, get_shuffle_partitions, with_setting

# Keep row groups small, since rows are large and readers load a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARDS_PER_TASK = 4

_PACKED_NGRAMS_SCHEMA = "shard long, block long, ngrams binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "shard long, block long, counts binary"


@dataclass(frozen=True)
class _Routing:
    """One shuffle stage over ``n_shards`` hash ranges: each of ``n_blocks`` emits one row per ``span`` shards."""

    n_shards: int
    n_blocks: int
    fan_out: int
    span: int = 1

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (((ngrams >> 33) + 2**30) * self.n_shards >> 31) // self.span

    def narrowed(self) -> "_Routing":
        n_ranges = min(math.ceil(self.n_shards / self.span), self.fan_out)
        return replace(
            self,
            n_blocks=math.ceil(self.n_blocks / n_ranges),
            span=self.span // self.fan_out,
        )


@dataclass(frozen=True)
class _Block:
    """Word hashes for a batch of documents, with each word's document index and position in that document."""

    words: np.ndarray
    doc: np.ndarray
    position: np.ndarray

    @staticmethod
    def read(rows: pa.RecordBatch | pa.Table, index: int) -> "_Block":
        row = rows.slice(index, 1)
        words = unpack_runs(row["vocabulary"], "<u8")[unpack_runs(row["words"], "<i4")]
        return _Block(
            words, *run_indices_and_positions(row["n_words"][0].values.to_numpy())
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word that has at least ``n - 1`` words of context."""
        hashes = self.words
        for _ in range(n - 1):
            mixed = np.roll(hashes, 1) * _ODD_MULTIPLIER
            hashes = (mixed ^ (mixed >> np.uint64(32))) + self.words
        return hashes[self.position >= n - 1].view(np.int64)


def _in_blocks(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Tokenize documents into materialized blocks, and return them with the total word count."""

    def encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, n_words = split_words(pc.utf8_lower(batch["text"]))
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        list_columns = {"doc_ids": batch["doc_id"], "n_words": n_words}
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(batch)], values)
                for name, values in list_columns.items()
            }
            | {"vocabulary": [b"".join(map(xxhash.xxh3_64_digest, vocabulary))]}
            | {"words": pack_runs(encoded.indices.to_numpy(), [len(words)])}
        )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    schema = "doc_ids array<long>, n_words array<long>, vocabulary binary, words binary"
    encoded_df = map_text_batches(texts_df, encode_block, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks_df = materialize(encoded_df, _SMALL_ROW_GROUP_OPTIONS)
    return (
        blocks_df,
        blocks_df.select(F.explode("n_words").alias("n")).agg(F.sum("n")).first()[0]
        or 0,
    )


def _partition_by_shard(
    ngrams: np.ndarray, counts: np.ndarray, block_id: int, routing: _Routing
) -> pa.RecordBatch:
    """Pack a block's sorted, distinct n-grams and their counts into one row per shard."""
    shards = routing.shards_of(ngrams)
    starts = run_starts(shards)
    packed_columns = [
        pack_runs(values, np.diff(starts, append=len(ngrams)))
        for values in (ngrams, counts)
    ]
    return pa.record_batch(
        [shards[starts], np.full(len(starts), block_id), *packed_columns],
        ["shard", "block", "ngrams", "counts"],
    )


def _explode_ngrams(blocks_df: DataFrame, n: int, routing: _Routing) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block_id in enumerate(batch["block"].to_pylist()):
                yield _partition_by_shard(
                    *np.unique(_Block.read(batch, index).ngrams(n), return_counts=True),
                    block_id,
                    routing,
                )

    return blocks_df.drop("doc_ids").mapInArrow(explode_batches, _PACKED_NGRAMS_SCHEMA)


def _sum_ngram_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams in the packed rows and their total counts."""
    ngrams = unpack_runs(rows["ngrams"])
    sort_indices = np.argsort(ngrams)
    starts = run_starts(ngrams[sort_indices])
    return ngrams[sort_indices[starts]], np.add.reduceat(
        unpack_runs(rows["counts"])[sort_indices], starts
    )


def _build_count_table(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    """Return one row per shard with the sorted n-grams that occur at least ``min_count`` times and their counts."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        ngrams, counts = _sum_ngram_counts(rows)
        is_frequent = counts >= min_count
        packed_columns = [
            pack_runs(values[is_frequent], [is_frequent.sum()])
            for values in (ngrams, counts)
        ]
        return pa.table(
            [rows["shard"][:1], *packed_columns], ["shard", "ngrams", "counts"]
        )

    return ngrams_df.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, ngrams binary, counts binary"
    )


def _build_lookup_result(queries: pa.Table, counts: np.ndarray) -> pa.Table:
    packed_counts = pack_runs(
        counts, pc.binary_length(queries["ngrams"]).to_numpy() // counts.itemsize
    )
    return pa.table(
        {"shard": queries["shard"], "block": queries["block"], "counts": packed_counts}
    )


def _join_counts(ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join ``ngrams_df`` to the count table on the n-gram hash, using 0 for unmatched n-grams."""

    def join_shard(queries: pa.Table, count_table: pa.Table) -> pa.Table:
        match_indices = pc.index_in(
            pa.array(unpack_runs(queries["ngrams"])),
            pa.array(unpack_runs(count_table["ngrams"])),
        )
        return _build_lookup_result(
            queries,
            pa.array(unpack_runs(count_table["counts"]))
            .take(match_indices)
            .fill_null(0)
            .to_numpy(),
        )

    return (
        ngrams_df.groupBy("shard")
        .cogroup(counts_df.groupBy("shard"))
        .applyInArrow(join_shard, _LOOKUP_RESULT_SCHEMA)
    )


def _look_up_counts(
    query_df: DataFrame, reference_df: DataFrame | None, routing: _Routing
) -> DataFrame:
    """Look up each query n-gram's count in ``reference_df``, or if None, in ``query_df`` with singletons as 0."""
    if routing.span == 1:
        n_partitions = max(
            get_shuffle_partitions(query_df.sparkSession),
            routing.n_shards // _SHARDS_PER_TASK,
        )
        query_df = query_df.repartition(n_partitions, "shard")
        counts_df = (
            _build_count_table(query_df, 2)
            if reference_df is None
            else _build_count_table(reference_df.repartition(n_partitions, "shard"), 1)
        )
        return _join_counts(query_df, counts_df)
    next_routing = routing.narrowed()

    def group_by_relay(df: DataFrame) -> GroupedData:
        return df.withColumn(
            "relay", F.pmod(F.xxhash64("block"), F.lit(next_routing.n_blocks))
        ).groupBy("shard", "relay")

    def merge_rows(rows: pa.Table) -> pa.Table:
        return pa.table(
            _partition_by_shard(
                *_sum_ngram_counts(rows), rows["relay"][0].as_py(), next_routing
            )
        )

    def map_counts_to_blocks(queries: pa.Table, results: pa.Table) -> pa.Table:
        _, ngram_indices = np.unique(
            unpack_runs(queries["ngrams"]), return_inverse=True
        )
        return _build_lookup_result(
            queries, unpack_runs(results.sort_by("part")["counts"])[ngram_indices]
        )

    query_df = materialize(query_df, _SMALL_ROW_GROUP_OPTIONS)
    merged_dfs = [
        df and group_by_relay(df).applyInArrow(merge_rows, _PACKED_NGRAMS_SCHEMA)
        for df in (query_df, reference_df)
    ]
    results_df = materialize(
        _look_up_counts(*merged_dfs, next_routing), _SMALL_ROW_GROUP_OPTIONS
    )
    results_df = results_df.selectExpr(
        f"shard DIV {routing.fan_out} AS shard",
        "block AS relay",
        "shard AS part",
        "counts",
    )
    return (
        group_by_relay(query_df)
        .cogroup(results_df.groupBy("shard", "relay"))
        .applyInArrow(map_counts_to_blocks, _LOOKUP_RESULT_SCHEMA)
    )


def _counts_by_word(
    block: _Block, n: int, ngram_counts: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word. ``ngram_counts`` must be ordered by n-gram hash."""
    has_context = block.position >= n - 1
    _, ngram_indices = np.unique(block.ngrams(n), return_inverse=True)
    corpus_counts = ngram_counts[ngram_indices]
    if leave_one_out:
        seen_indices = np.flatnonzero(corpus_counts)
        doc_ngram_keys = (
            block.doc[has_context][seen_indices] * len(ngram_counts)
            + ngram_indices[seen_indices]
        )
        _, key_indices, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        corpus_counts[seen_indices] -= in_doc_counts[key_indices]
    counts = np.zeros(len(block.words))
    counts[has_context] = corpus_counts
    return counts


def _score_documents(
    block_row: pa.Table,
    count_rows: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    block = _Block.read(block_row, 0)
    n_words = block_row["n_words"][0].values.to_numpy()
    count_rows = count_rows.sort_by("shard")
    context_counts = (n_corpus_words - leave_one_out * n_words)[block.doc].astype(float)
    scores = backoff / (context_counts + 1)
    matched_order = np.zeros(len(scores))
    for n in range(1, order + 1):
        counts = _counts_by_word(
            block,
            n,
            unpack_runs(count_rows["counts"].filter(pc.equal(count_rows["n"], n))),
            leave_one_out,
        )
        if n > 1:
            scores[block.position >= n - 1] *= backoff
        is_seen = (counts > 0) & (context_counts > 0)
        scores[is_seen], matched_order[is_seen] = (
            counts[is_seen] / context_counts[is_seen],
            n,
        )
        context_counts = np.roll(counts, 1)

    def sum_by_doc(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(block.doc, values, len(n_words)).astype(dtype)

    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "n_words": n_words,
            "n_unknown": sum_by_doc(matched_order == 0, np.int64),
            "n_full_order": sum_by_doc(matched_order == order, np.int64),
            "log10_score": sum_by_doc(np.log10(scores), float),
        }
    )


def compute_backoff_scores(
    docs_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    words_per_shard: int = 1_000_000,
    fan_out: int = 2048,
) -> DataFrame:
    """Return ``doc_id, n_words, n_unknown, n_full_order, log10_score`` and ``perplexity`` for each input row.

    Counts come from all of ``corpus_df``. If it is None, each document is scored leave-one-out against the other
    rows of ``docs_df``, since it would never back off on its own counts; duplicates then raise each other's scores.
    Text is lower-cased and split on ASCII whitespace, and n-grams are identified by a 64-bit hash.
    The first words of a document use the available context without penalty. An out-of-vocabulary word scores
    ``backoff`` / (corpus words + 1). A document without words has score 0 and a null perplexity. Scores are
    not probabilities, so perplexities are only comparable within one run. Other input columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff above 0 and at most 1"
        )
    spark = docs_df.sparkSession
    leave_one_out = corpus_df is None
    blocks_df, n_words = _in_blocks(docs_df)
    corpus_blocks_df, n_corpus_words = (
        (blocks_df, n_words) if leave_one_out else _in_blocks(corpus_df)
    )
    min_shards = _SHARDS_PER_TASK * get_shuffle_partitions(spark)
    n_shards = max(
        math.ceil(max(n_words, n_corpus_words) / words_per_shard), min_shards
    )
    routing = _Routing(
        n_shards, max(blocks_df.count(), corpus_blocks_df.count(), 1), max(fan_out, 2)
    )
    while routing.span * routing.fan_out < n_shards:
        routing = replace(routing, span=routing.span * routing.fan_out)

    counts_by_order = {}
    # Process one n-gram order at a time, so executor disks only hold that order's shuffle files.
    with with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        for n in range(order, 0, -1):
            reference_df = (
                None if leave_one_out else _explode_ngrams(corpus_blocks_df, n, routing)
            )
            counts_by_order[n] = materialize(
                _look_up_counts(
                    _explode_ngrams(blocks_df, n, routing), reference_df, routing
                ),
                _SMALL_ROW_GROUP_OPTIONS,
            )

    def score_block(block_row: pa.Table, count_rows: pa.Table) -> pa.Table:
        return _score_documents(
            block_row, count_rows, order, backoff, n_corpus_words, leave_one_out
        )

    cogrouped = blocks_df.groupBy("block").cogroup(
        union_with_label("n", counts_by_order).groupBy("block")
    )
    scores_df = cogrouped.applyInArrow(
        score_block,
        "doc_id long, n_words long, n_unknown long, n_full_order long, log10_score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )
