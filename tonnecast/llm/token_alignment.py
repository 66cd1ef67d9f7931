"""Align a corpus across two tokenizers to transfer labels, logits or embeddings between their vocabularies.

Tokens from A and B that cover the same byte span form a group, and each A token in a group is *linked* to each of
its B tokens. The document frequency of each linked id pair determines which B ids an A id maps to. Texts are never
shuffled: the first pass counts the pairs, and the second scores each document's links against those counts.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.llm.batches import (
    map_text_batches,
    lengths_to_offsets,
    broadcast_model,
    run_starts,
)
from tonnecast.llm.columns import sanitize_text
from tonnecast.llm.token_groups import TokenAligner
from tonnecast.session import materialize

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
_METRIC_COLUMNS = (*_SIZE_COLUMNS, "n_links", "n_best", "count_sum")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def _count_pairs(docs: DataFrame, aligner_bc: Broadcast) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        aligned = aligner_bc.value(batch["text"])
        links = aligned.gathered(aligned.stretches.field("links"))
        pair_doc_keys = (
            links.values.to_numpy().astype(np.int64) * len(batch)
            + links.value_parent_indices().to_numpy()
        )
        pair_doc_keys.sort()
        pairs = pair_doc_keys[run_starts(pair_doc_keys)] // len(batch)
        pair_starts = run_starts(pairs)
        return pa.record_batch(
            {
                "pair": pairs[pair_starts],
                "n_documents": np.diff(pair_starts, append=len(pairs)),
            }
        )

    partial_counts = map_text_batches(
        _select_texts(docs), count_batch, "pair long, n_documents long"
    )
    return partial_counts.groupBy("pair").agg(F.sum("n_documents").alias("n_documents"))


def _flag_best_pairs(pair_counts: DataFrame, n_b_ids: int) -> DataFrame:
    pairs = pair_counts.selectExpr(
        f"pair DIV {n_b_ids} AS a_id", f"pair % {n_b_ids} AS b_id", "*"
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    return pairs.withColumn(
        "is_best",
        F.col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def count_linked_pairs(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` pair with its document frequency, ``n_documents``.

    ``is_best`` flags the most frequent pair for each A id, including ties. Duplicate rows are counted separately.
    """
    aligner = TokenAligner(a_file, b_file)
    return _flag_best_pairs(
        _count_pairs(docs, broadcast_model(docs.sparkSession, aligner)), aligner.n_b_ids
    ).drop("pair")


def _score_frequent_links(
    docs: DataFrame, aligner_bc: Broadcast, top_pairs_bc: Broadcast
) -> DataFrame:
    """Compute per-row metrics for the links found in ``top_pairs_bc``, returning unmatched links in ``rare``."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        aligned = aligner_bc.value(batch["text"])
        top_pairs = top_pairs_bc.value
        links = aligned.stretches.field("links")
        offsets = links.offsets.to_numpy()
        repeats = aligned.stretches.field("repeats").values.to_numpy()
        pair_idx = (
            pc.index_in(links.values, top_pairs["pair"].cast(links.values.type))
            .fill_null(-1)
            .to_numpy()
        )
        per_segment = {
            name: aligned.stretches.field(name).to_numpy() for name in _SIZE_COLUMNS
        }
        per_segment["n_links"] = np.diff(lengths_to_offsets(repeats)[offsets])
        for name, column in (("n_best", "is_best"), ("count_sum", "n_documents")):
            per_segment[name] = np.diff(
                lengths_to_offsets(np.append(top_pairs[column], 0)[pair_idx] * repeats)[
                    offsets
                ]
            )
        link_counts = pa.StructArray.from_arrays(
            [links.values.cast(pa.int64()), repeats], ["pair", "repeats"]
        )
        rare = pa.ListArray.from_arrays(
            lengths_to_offsets(pair_idx < 0)[offsets], link_counts.filter(pair_idx < 0)
        )
        metrics = {name: aligned.totals(values) for name, values in per_segment.items()}
        details = {"groups": aligned.groups(), "rare": aligned.gathered(rare)}
        return pa.record_batch({"doc_id": batch["doc_id"], **metrics, **details})

    metrics_schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    details_schema = "groups string, rare array<struct<pair: long, repeats: long>>"
    return map_text_batches(
        _select_texts(docs),
        score_batch,
        f"doc_id long, {metrics_schema}, {details_schema}",
    )


def align_documents(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = 250_000,
) -> DataFrame:
    """Return each row's ``doc_id``, token, group and link counts, and ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``.

    ``count_sum`` is the sum of the document frequencies of the row's links. ``n_best`` counts the links with
    the highest document frequency for their A id, including ties. The serialized groups are several times larger
    than the text; use ``transform_groups`` to shrink them before they are materialized. The ``broadcast_pairs``
    most frequent pairs are broadcast and the rest are looked up with a join, which keeps hot keys out of the join.

    Texts that are null, empty or fail to round-trip through either tokenizer get zero counts and no groups.
    Special token strings are treated as plain text. Duplicate rows are counted and returned separately, and other
    columns are ignored. Links in very long groups, as in periodic text, are aggregated by distinct id pair
    instead of being enumerated.
    """
    spark = docs.sparkSession
    aligner = TokenAligner(a_file, b_file)
    aligner_bc = broadcast_model(spark, aligner)
    pairs = materialize(
        _flag_best_pairs(_count_pairs(docs, aligner_bc), aligner.n_b_ids).drop(
            "a_id", "b_id"
        )
    )
    top_pairs_bc = broadcast_model(
        spark, pairs.orderBy(F.desc("n_documents")).limit(broadcast_pairs).toArrow()
    )
    scored = _score_frequent_links(docs, aligner_bc, top_pairs_bc).withColumn(
        "groups", transform_groups(F.col("groups"))
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_links = scored.select("row", F.inline("rare")).join(
        pairs.hint("merge"), "pair"
    )
    rare_aggs = F.expr("sum(IF(is_best, repeats, 0)) AS more_best"), F.expr(
        "sum(n_documents * repeats) AS more"
    )
    rare_metrics = rare_links.groupBy("row").agg(*rare_aggs)
    totals = {
        "n_best": F.expr("n_best + zeroifnull(more_best)"),
        "count_sum": F.expr("count_sum + zeroifnull(more)"),
    }
    return (
        scored.join(rare_metrics, "row", "left")
        .withColumns(totals)
        .select("doc_id", *_METRIC_COLUMNS, "groups")
    )
