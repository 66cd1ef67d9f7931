"""Similarity edges between 64-bit codes within a Hamming radius, using a hierarchical index in Gray order.

Adjacent codes in Gray order share most of their leading bits. Each index node covers a range of codes
and stores their common bits as a mask and a bit pattern. The positions where both masks are set and
the patterns differ give a lower bound on the distance between two nodes. This bound accumulates
during top-down traversal, and a pair of subtrees is pruned once it exceeds the radius.

To distribute the index, the bits are split into blocks. Codes within the radius differ in at most
``radius`` blocks, so each combination of matching blocks defines a table whose buckets can be searched
independently. The sorted codes are stored in pages. Spark traverses the levels above the pages, so a
bucket of any size is split across tasks, and each task traverses the levels within one or two pages.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.session import (
    materialize_narrow,
    register_package_pickle_by_value,
    get_shuffle_partitions,
)

_CODES_PER_BUCKET = 512
_MAX_TABLES = 100
_FANOUT_ABOVE_PAGES = 16
_FANOUT_IN_PAGE = 4
_PAIR_BATCH_SIZE = 16_384


def table_masks(radius: int, n_codes: int) -> list[int]:
    """Return signed masks such that codes within ``radius`` match on at least one.

    Larger inputs get more and wider masks.
    """
    n_blocks = radius + 1
    while (
        n_codes > _CODES_PER_BUCKET * 2 ** (64 - 64 * radius / n_blocks)
        and math.comb(n_blocks + 1, radius) <= _MAX_TABLES
    ):
        n_blocks += 1
    blocks = [
        2 ** (64 * (index + 1) // n_blocks) - 2 ** (64 * index // n_blocks)
        for index in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - radius)
    ]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _build_index_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the node masks and bit patterns for each index level, from the leaf codes up to the root."""
    and_bits = or_bits = codes
    levels = [(~np.zeros_like(codes), codes)]
    for _ in range(height):
        starts = np.arange(0, len(and_bits), _FANOUT_IN_PAGE)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        levels.append((~(and_bits ^ or_bits), and_bits))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, bucket_mask: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for same-bucket codes within ``radius``. Pass one array twice for a self-join."""
    height = math.ceil(math.log(max(len(left), len(right), 2), _FANOUT_IN_PAGE))
    left_levels = _build_index_levels(left, height)
    right_levels = _build_index_levels(right, height)
    left_child, right_child = np.divmod(np.arange(_FANOUT_IN_PAGE**2), _FANOUT_IN_PAGE)
    root = np.zeros(1, dtype=np.int64)
    stack = [
        (
            height - 1,
            root,
            root,
            np.zeros(1, dtype=np.uint64),
            np.zeros(1, dtype=np.uint8),
        )
    ]
    while stack:
        level, i, j, compared_mask, distance = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        i = i[:, None] * _FANOUT_IN_PAGE + left_child
        j = j[:, None] * _FANOUT_IN_PAGE + right_child
        is_valid = (
            (i < len(left_masks))
            & (j < len(right_masks))
            & ((i <= j) | (left is not right))
        )
        i = i[is_valid]
        j = j[is_valid]
        parent = np.nonzero(is_valid)[0]

        shared_mask = left_masks[i] & right_masks[j]
        new_differences = (
            (left_patterns[i] ^ right_patterns[j])
            & shared_mask
            & ~compared_mask[parent]
        )
        distance = distance[parent] + np.bitwise_count(new_differences)
        candidates = np.flatnonzero(
            (distance <= radius) & (new_differences & bucket_mask == 0)
        )
        if level == 0:
            yield i[candidates], j[candidates]
            continue
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            chunk = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append(
                (level - 1, i[chunk], j[chunk], shared_mask[chunk], distance[chunk])
            )


def _union_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the index pairs ``i``, ``j`` with a vectorized union-find and return the root of every index."""
    while (is_disjoint := roots[i] != roots[j]).any():
        i = roots[i[is_disjoint]]
        j = roots[j[is_disjoint]]
        np.minimum.at(roots, np.maximum(i, j), np.minimum(i, j))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int, bucket_mask: np.uint64
) -> pa.RecordBatch:
    """Return at most one edge per code, preserving the connected components of the close pairs."""
    codes = (left if left is right else np.concatenate([left, right])).view(np.int64)
    roots = np.arange(len(codes))
    for i, j in find_close_pairs(left, right, radius, bucket_mask):
        roots = _union_roots(roots, i, j + len(codes) - len(right))
    has_parent = roots != np.arange(len(codes))
    return pa.record_batch({"a": codes[has_parent], "b": codes[roots[has_parent]]})


def with_gray_ranks(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each code with its rank in the Gray sequence, offset so that it sorts correctly as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumns(
            {
                name: F.col(name).bitwiseXOR(F.shiftrightunsigned(name, shift))
                for name in columns
            }
        )
    return df.withColumns({name: F.col(name).bitwiseXOR(-(2**63)) for name in columns})


def _pages(
    codes: DataFrame, masks: list[int], n_entries: int, page_size: int
) -> DataFrame:
    """Sort each table's codes by bucket and Gray rank, and group them into pages with their bitwise AND and OR."""
    entries = codes.select(
        "code", F.explode(F.lit(masks).cast("array<long>")).alias("bucket_mask")
    )
    ranked = with_gray_ranks(
        entries.selectExpr("*", "code & bucket_mask AS bucket", "code AS rank"),
        "bucket",
        "rank",
    )
    sort_keys = ["bucket_mask", "bucket", "rank"]
    sorted_df = (
        ranked.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("rank")
    )
    # Range partition boundaries are sampled, so materialize the positions before anything depends on them.
    indexed_df = materialize_narrow(
        sorted_df.withColumn("position", F.monotonically_increasing_id()), n_entries
    )
    pages = indexed_df.groupBy(
        "bucket_mask", F.expr(f"position DIV {page_size} AS run")
    ).agg(
        F.min("position").alias("page"),
        F.array_distinct(F.array(F.min("bucket"), F.max("bucket"))).alias(
            "outer_buckets"
        ),
        F.bit_and("code").alias("in_all"),
        F.bit_or("code").alias("in_any"),
        F.sort_array(F.collect_list(F.struct("position", "code")))["code"].alias(
            "codes"
        ),
    )
    return materialize_narrow(pages, n_entries)


def _candidate_page_pairs(pages: DataFrame, n_pages: int, radius: int) -> DataFrame:
    """Return the page pairs ``left`` < ``right`` that share a bucket and are not pruned at any index level."""
    bucket_keys = ["bucket_mask", "bucket"]
    page_buckets = pages.select(
        "bucket_mask",
        "page",
        "in_all",
        "in_any",
        F.explode("outer_buckets").alias("bucket"),
    )
    slot = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("page")) - 1
    leaves = materialize_narrow(page_buckets.withColumn("slot", slot), n_pages)
    max_slot = leaves.agg(F.max("slot")).first()[0] or 0
    spans = [1]
    while spans[-1] * _FANOUT_ABOVE_PAGES <= max_slot:
        spans.append(spans[-1] * _FANOUT_ABOVE_PAGES)

    pairs = leaves.filter("slot = 1").selectExpr(
        *bucket_keys, "0L AS left_parent", "0L AS right_parent"
    )
    for span in reversed(spans):
        nodes = leaves.groupBy(*bucket_keys, F.expr(f"slot DIV {span} AS node")).agg(
            F.min("page").alias("page"),
            F.bit_and("in_all").alias("pattern"),
            F.expr("~(bit_and(in_all) ^ bit_or(in_any)) AS mask"),
        )
        for side in ("left", "right"):
            child = F.struct("node", "page", "pattern", "mask").alias(side[0])
            children = nodes.select(
                *bucket_keys,
                F.expr(f"node DIV {_FANOUT_ABOVE_PAGES} AS {side}_parent"),
                child,
            )
            pairs = pairs.join(children, [*bucket_keys, f"{side}_parent"])
        matches = pairs.filter(
            f"l.node <= r.node AND bit_count((l.pattern ^ r.pattern) & l.mask & r.mask) <= {radius}"
        )
        pairs = matches.selectExpr(
            *bucket_keys, "l.node AS left_parent", "r.node AS right_parent"
        )
    return matches.filter("l.page < r.page").select(
        F.col("l.page").alias("left"), F.col("r.page").alias("right")
    )


def build_similarity_edges(
    codes: DataFrame, radius: int, page_size: int = 4096
) -> DataFrame:
    """Build ``a``-``b`` edges with the same connected components as all code pairs within ``radius`` bits.

    ``codes`` must have a single ``code`` column with no nulls or duplicates. A cluster of mutually close
    codes produces one spanning tree per page pair rather than all pairwise edges.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63")
    masks = table_masks(radius, n_codes := codes.count())
    pages = _pages(codes, masks, n_codes * len(masks), page_size)
    cross_page_pairs = (
        _candidate_page_pairs(pages, n_codes * len(masks) // page_size, radius)
        .join(pages.select(F.col("page").alias("left"), "bucket_mask", "codes"), "left")
        .join(
            pages.select(F.col("page").alias("right"), F.col("codes").alias("others")),
            "right",
        )
    )
    page_pairs = cross_page_pairs.select("bucket_mask", "codes", "others").unionByName(
        pages.select("bucket_mask", "codes"), allowMissingColumns=True
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = batch["bucket_mask"].to_numpy().view(np.uint64)
            for bucket_mask, left_codes, right_codes in zip(
                masks, batch["codes"], batch["others"]
            ):
                left = left_codes.values.to_numpy().view(np.uint64)
                right = (
                    right_codes.values.to_numpy().view(np.uint64)
                    if right_codes.is_valid
                    else left
                )
                yield _spanning_edges(left, right, radius, bucket_mask)

    register_package_pickle_by_value()
    return page_pairs.repartition(
        get_shuffle_partitions(codes.sparkSession)
    ).mapInArrow(build_edges, "a long, b long")
