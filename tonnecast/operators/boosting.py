"""Histogram-based gradient boosting of MLlib regression trees for large datasets.

MLlib stores several objects per example and scans them all at every level of every tree. This module caches examples
in blocks, at one byte per feature, and uses histogram subtraction: each pass aggregates only the smaller child of a
split and derives its sibling from the parent. Likewise, each root histogram is the previous root minus that tree's
residual update. Thresholds, gains and leaves follow MLlib's rules, so the trees match MLlib's, except that ties
between splits always go to the first. Every tree is trained on all examples, without subsampling.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from tonnecast.session import (
    scoped_scratch,
    register_package_pickle_by_value,
    create_local_dataframe,
)
from tonnecast.sources import files

_BINS = 32
_THRESHOLD_SAMPLE_SIZE = 10_000
_COUNTED_AT_ONCE = 50_000
_FEWEST_PER_TASK = 250_000
_MOST_PER_TASK = 4_000_000
_MERGE_FAN_IN = 32
_TREES_PER_CHECKPOINT = 25

# Blocks of about 2 MB transfer to a Python worker significantly faster than larger ones.
_BATCHES_PER_BLOCK = 4

# Re-caching the blocks costs more than all passes for one tree, so each pass applies recent tree updates on the fly.
_TREES_PER_CACHING = 5

# Bin indices (one row per feature) and residuals for a block of examples.
Block = tuple[np.ndarray, np.ndarray]

# Expands input rows into batches of examples: one array per feature, followed by the label array.
BatchExpander = Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray]]]

# Maps a node to its split feature and the last bin routed left. The root is 1; the children of n are 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]

# A tree's splits and the value that each node subtracts from the residuals.
TreeUpdate = tuple[Splits, Mapping[int, float]]

# Examples to aggregate: their histogram indices, their bin indices and the values to sum.
HistogramInput = tuple[np.ndarray, np.ndarray, np.ndarray]

# Histograms packed for transfer to the driver: downcast integer counts and the sums of non-empty bins.
PackedHistograms = tuple[np.ndarray, np.ndarray]

_MLLIB_NODE_SCHEMA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def choose_boosting_partitions(spark: SparkSession, count: int, fits: int = 1) -> int:
    """Return the number of partitions for ``count`` examples, kept low because each adds a task to every pass.

    ``fits`` is the number of concurrent fits sharing the available cores.
    """
    cores = spark.sparkContext.defaultParallelism
    total = count * fits
    return math.ceil(
        min(
            total / _FEWEST_PER_TASK,
            cores * math.ceil(total / (cores * _MOST_PER_TASK)),
        )
        / fits
    )


def sample_threshold_rows(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample the same ~10,000 of ``count`` rows that MLlib uses for thresholds; ``DataFrame.sample`` would differ."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = rows._jdf.rdd().sample(
        False, min(_THRESHOLD_SAMPLE_SIZE / count, 1.0), sample_seed
    )
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, rows._jdf.schema()), spark
    )
    return sample_df.coalesce(spark.sparkContext.defaultParallelism)


def _compute_bin_thresholds(sample: np.ndarray, count: int) -> np.ndarray:
    """Return the midpoints that split a feature's sampled values into equal-frequency bins.

    A smaller sample than expected is padded with zeros; a larger one gets one or two extra bins.
    """
    expected_size = min(_THRESHOLD_SAMPLE_SIZE / count, 1.0) * count
    values, weights = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - weights.sum()) > 0.5:
        zero_index = values.searchsorted(0)
        values = np.insert(values, zero_index, 0)
        weights = np.insert(weights.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    thresholds = []
    target = expected_size / _BINS
    cumulative_counts = weights.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += expected_size / _BINS
    return np.array(thresholds)


def _batch_to_numpy(chunk: pa.RecordBatch) -> list[list[np.ndarray]]:
    return [[column.to_numpy(zero_copy_only=False) for column in chunk.columns]]


def _bin_examples(
    thresholds: Sequence[np.ndarray], grain: float, columns: Sequence[np.ndarray]
) -> Block:
    if not all(np.isfinite(column).all() for column in columns):
        raise ValueError("features and labels must be finite")
    *features, labels = columns
    bins = np.zeros((len(features), len(labels)), np.uint8)
    for feature_bins, feature, feature_thresholds in zip(bins, features, thresholds):
        for threshold in feature_thresholds:
            feature_bins += (feature > threshold).view(np.uint8)
    return bins, np.rint(labels / grain) * grain


def _build_block_rdd(
    rows: DataFrame,
    expand: BatchExpander,
    thresholds: Sequence[np.ndarray],
    grain: float,
) -> RDD:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = map(
            partial(_bin_examples, thresholds, grain),
            chain.from_iterable(map(expand, batches)),
        )
        for group in batched(
            (batch for batch in binned if batch[1].size), _BATCHES_PER_BLOCK
        ):
            bins, labels = map(np.hstack, zip(*group))
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    width = len(thresholds)
    packed = rows.mapInArrow(pack_blocks, "bins binary, labels binary")
    return packed.rdd.map(
        lambda row: (
            np.frombuffer(row.bins, np.uint8).reshape(width, -1),
            np.frombuffer(row.labels),
        )
    )


def _assign_leaves(
    bins: np.ndarray, splits: Splits, leaves: Iterable[int]
) -> np.ndarray:
    """Return the 1-based index in ``leaves`` of each example's leaf, or 0 if its leaf is not listed."""
    leaf_indices = {leaf: index for index, leaf in enumerate(leaves, 1)}
    dtype = np.min_scalar_type(len(leaf_indices)).type
    by_node = {
        node: dtype(leaf_indices.get(node, 0))
        for parent in (0, *splits)
        for node in (2 * parent, 2 * parent + 1)
    }
    # Select between the child assignments with in-place, branchless arithmetic; integer wraparound is expected.
    for node, (feature, split_bin) in sorted(splits.items(), reverse=True):
        left = by_node.pop(2 * node)
        right = by_node.pop(2 * node + 1)
        by_node[node] = assignments = (
            (bins[feature] > split_bin).view(np.uint8).astype(dtype, copy=False)
        )
        assignments *= np.subtract(right, left, out=right if right.ndim else None)
        assignments += left
    return np.broadcast_to(by_node[1], bins.shape[1])


def _update_residuals(corrections: Sequence[TreeUpdate], block: Block) -> Block:
    bins, residuals = block
    for splits, updates in corrections:
        residuals = residuals - np.take(
            [0.0, *updates.values()], _assign_leaves(bins, splits, updates)
        )
    return bins, residuals


def _iter_leaf_examples(
    splits: Splits, wanted: Iterable[int], blocks: Iterable[Block]
) -> Iterator[HistogramInput]:
    """Yield batches of (leaf indices, bins, residuals) for the examples in the ``wanted`` leaves."""
    buffer = []
    for bins, residuals in blocks:
        assignments = _assign_leaves(bins, splits, wanted)
        selected = np.flatnonzero(assignments > 0)
        buffer.append(
            (
                assignments.take(selected) - 1,
                bins.take(selected, axis=1),
                residuals.take(selected),
            )
        )
        if sum(len(leaves) for leaves, *_ in buffer) >= _COUNTED_AT_ONCE:
            yield tuple(map(np.hstack, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.hstack, zip(*buffer)))


def _iter_leaf_residuals(
    corrections: Sequence[TreeUpdate],
    splits: Splits,
    wanted: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[HistogramInput]:
    return (
        (leaves, *_update_residuals(corrections, block))
        for leaves, *block in _iter_leaf_examples(splits, wanted, blocks)
    )


def _iter_leaf_values(
    splits: Splits, values: Mapping[int, float], blocks: Iterable[Block]
) -> Iterator[HistogramInput]:
    """Yield the examples in the given leaves, each with its leaf's value, as input for a single histogram."""
    for leaves, bins, _ in _iter_leaf_examples(splits, values, blocks):
        yield np.zeros_like(leaves), bins, np.take([*values.values()], leaves)


def _build_histograms(
    count: int, width: int, n_bins: int, tallies: Iterable[HistogramInput]
) -> Iterator[np.ndarray]:
    """Build a partition's ``count`` histograms of example counts and value sums by feature and bin.

    Each update covers two features, indexed by their bin pair, and both statistics, packed into a complex number.
    """
    tables = np.zeros((math.ceil(width / 2), count * n_bins**2), complex)
    for histogram_indices, bins, values in tallies:
        offsets = histogram_indices.astype(np.min_scalar_type(tables.shape[1])) * n_bins
        stats = values + 1j
        for table, first_bins, second_bins in zip(tables, bins[::2], [*bins[1::2], 0]):
            np.add.at(table, (offsets + first_bins) * n_bins + second_bins, stats)
    tables = tables.reshape(-1, count, n_bins, n_bins)
    marginals = np.stack(
        [table.sum(axis) for table in tables for axis in (2, 1)][:width], axis=1
    )
    yield np.stack([marginals.imag, marginals.real], axis=1)


def _pack_histograms(histograms: Iterable[np.ndarray]) -> list[PackedHistograms]:
    """Sum a partition's histograms and pack them for transfer. Return an empty list if there are none."""
    total = sum(histograms)
    if not np.ndim(total):
        return []
    counts, sums = total.swapaxes(0, 1)
    return [(counts.astype(np.min_scalar_type(int(counts.max()))), sums[counts > 0])]


def _unpack_histograms(report: PackedHistograms) -> np.ndarray:
    counts, nonempty_sums = report
    sums = np.zeros(counts.shape)
    sums[counts > 0] = nonempty_sums
    return np.stack([counts, sums], axis=1)


def _merge_packed_histograms(*reports: PackedHistograms) -> PackedHistograms:
    return _pack_histograms(map(_unpack_histograms, reports))[0]


def _compute_split_gains(histogram: np.ndarray, smallest_leaf: int) -> np.ndarray:
    """Return the variance reduction from splitting a node after each bin of each feature."""
    left = histogram.cumsum(axis=2)
    (n_left, sum_left), (n_right, sum_right) = left, left[:, :, -1:] - left
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    return (
        (np.minimum(n_left, n_right) >= smallest_leaf)
        * n_left
        * n_right
        * (mean_diff / (n_left + n_right)) ** 2
    )


def _aggregate_histograms(
    blocks: RDD,
    width: int,
    n_bins: int,
    count: int,
    tally: Callable[..., Iterator[HistogramInput]],
) -> np.ndarray:
    """Run :func:`_build_histograms` on the examples ``tally`` selects per partition and merge them, in one pass."""
    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), _MERGE_FAN_IN)), 1)
    histograms = blocks.mapPartitions(tally).mapPartitions(
        partial(_build_histograms, count, width, n_bins)
    )
    return _unpack_histograms(
        histograms.mapPartitions(_pack_histograms).treeReduce(
            _merge_packed_histograms, reduce_depth
        )
    )


def _get_smaller_child(node: int, totals: Mapping[int, np.ndarray]) -> int:
    return min(2 * node, 2 * node + 1, key=lambda child: totals[child][0])


def _grow_tree(
    aggregate: Callable,
    corrections: Sequence[TreeUpdate],
    root: np.ndarray,
    depth: int,
    smallest_leaf: int,
) -> tuple[Splits, dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Grow a tree and return its splits, each node's count and residual sum, and each branch's deepest histogram.

    Each level between the ``root`` and the last level requires one pass over the data.
    """
    splits, totals, frontier = {}, {1: root[:, 0].sum(axis=1)}, {1: root}
    level = frontier.copy()
    for remaining_depth in reversed(range(depth)):
        smaller = []
        for node, histogram in level.items():
            if (gains := _compute_split_gains(histogram, smallest_leaf)).max() > 0:
                feature, split_bin = splits[node] = divmod(
                    int(gains.argmax()), gains.shape[1]
                )
                totals[2 * node] = histogram[:, feature, : split_bin + 1].sum(axis=1)
                totals[2 * node + 1] = totals[node] - totals[2 * node]
                smaller.append(_get_smaller_child(node, totals))
        if not (smaller and remaining_depth):
            break
        histograms = dict(
            zip(
                smaller,
                aggregate(
                    len(smaller),
                    partial(_iter_leaf_residuals, corrections, splits, smaller),
                ),
            )
        )
        level = histograms | {
            node ^ 1: frontier.pop(node // 2) - histogram
            for node, histogram in histograms.items()
        }
        frontier |= level
    return splits, totals, frontier


def _update_root_histogram(
    aggregate: Callable,
    correction: TreeUpdate,
    totals: Mapping[int, np.ndarray],
    frontier: Mapping[int, np.ndarray],
) -> np.ndarray:
    """Return the root histogram after a tree's ``correction``, reusing its statistics from :func:`_grow_tree`.

    Both children of a final split first get the larger child's update, so only the smaller needs to be aggregated.
    """
    (splits, updates), root, deltas = correction, sum(frontier.values()), {}
    for leaf, (counts, _) in frontier.items():
        if leaf in splits:
            leaf = _get_smaller_child(leaf, totals) ^ 1
            deltas[leaf ^ 1] = updates[leaf ^ 1] - updates[leaf]
        root[1] -= updates[leaf] * counts
    if deltas:
        root[1] -= aggregate(1, partial(_iter_leaf_values, splits, deltas))[0, 1]
    return root


def _to_mllib_nodes(
    splits: Splits,
    totals: Mapping[int, np.ndarray],
    thresholds: Sequence,
    factor: float,
) -> list[tuple]:
    """Convert a tree to MLlib's saved node format. Impurities are NaN because splitting needs no sums of squares."""
    ids = {node: node_id for node_id, node in enumerate(sorted(totals, key=bin))}
    means = {node: factor * total / n for node, (n, total) in totals.items()}
    rows = []
    for node, node_id in ids.items():
        (n, total), split_fields = totals[node], (-1.0, -1, -1, (-1, [], -1))
        if node in splits:
            (feature, split_bin), children = splits[node], (2 * node, 2 * node + 1)
            gain = (
                sum(
                    totals[child][0] * (means[child] - means[node]) ** 2
                    for child in children
                )
                / n
            )
            split_fields = (
                gain,
                *map(ids.get, children),
                (feature, [thresholds[feature][split_bin]], -1),
            )
        rows.append(
            (
                node_id,
                means[node],
                math.nan,
                [n, factor * total, math.nan],
                int(n),
                *split_fields,
            )
        )
    return rows


def _to_mllib_model(
    spark: SparkSession, regressor: GBTRegressor, trees: list[tuple], width: int
) -> GBTRegressionModel:
    """Write the trees, given as (weight, nodes) pairs, in MLlib's saved model format and load them as a model."""
    parameters = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }

    def build_metadata(class_name: str, param_map: dict, **extra) -> str:
        common = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": regressor.uid,
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "paramMap": param_map,
                **common,
                **extra,
            }
        )

    model_metadata = build_metadata(
        "GBTRegressionModel", parameters, numFeatures=width, numTrees=len(trees)
    )
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": regressor.getMaxDepth()}
    )
    weights = [
        (tree_id, tree_metadata, weight) for tree_id, (weight, _) in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, (_, tree_nodes) in enumerate(trees)
        for node in tree_nodes
    ]
    with scoped_scratch(spark) as model_dir:
        for name, file_format, rows, ddl in (
            ("metadata", "text", [(model_metadata,)], "value string"),
            (
                "treesMetadata",
                "parquet",
                weights,
                "treeID int, metadata string, weights double",
            ),
            ("data", "parquet", nodes, f"treeID int, nodeData {_MLLIB_NODE_SCHEMA}"),
        ):
            create_local_dataframe(spark, rows, ddl).coalesce(1).write.save(
                files.join(model_dir, name), file_format
            )
        return GBTRegressionModel.read().session(spark).load(model_dir)


def boosted_trees(
    rows: DataFrame,
    count: int,
    sample: DataFrame,
    regressor: GBTRegressor,
    expand: BatchExpander = _batch_to_numpy,
) -> GBTRegressionModel:
    """Fit gradient-boosted trees to ``count`` examples with squared error loss and the ``regressor``'s size settings.

    ``rows`` holds the examples (features followed by a label), or inputs that ``expand`` converts into examples.
    ``sample`` holds the examples selected by :func:`sample_threshold_rows`.
    """
    register_package_pickle_by_value()
    thresholds = [
        _compute_bin_thresholds(column.to_numpy(), count)
        for column in sample.toArrow().columns[:-1]
    ]
    n_bins = 1 + max(map(len, thresholds))
    # Residuals are quantized to multiples of this, so their sums are exact in any order while they average below 2.
    grain = 2.0 ** (count.bit_length() - 52)
    blocks = _build_block_rdd(rows, expand, thresholds, grain)
    cached_rdds = []
    trees = []
    corrections = []
    prev_tree = None
    depth = regressor.getMaxDepth()
    min_leaf_size = regressor.getMinInstancesPerNode()
    try:
        for iteration in range(1, regressor.getMaxIter() + 1):
            should_checkpoint = (
                iteration % _TREES_PER_CHECKPOINT == 0
                and blocks.context.getCheckpointDir()
            )
            if (
                should_checkpoint
                or not cached_rdds
                or len(corrections) == _TREES_PER_CACHING
            ):
                blocks, corrections = (
                    blocks.map(partial(_update_residuals, corrections)),
                    [],
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if should_checkpoint:
                blocks.checkpoint()
            aggregate = partial(_aggregate_histograms, blocks, len(thresholds), n_bins)
            root = (
                _update_root_histogram(aggregate, *prev_tree)
                if prev_tree
                else aggregate(1, partial(_iter_leaf_examples, {}, [1]))[0]
            )
            splits, totals, frontier = _grow_tree(
                aggregate, corrections, root, depth, min_leaf_size
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The first tree fits the labels. Later trees fit the negative gradient, which is twice the residual.
            weight, factor = (regressor.getStepSize(), 2.0) if trees else (1.0, 1.0)
            trees.append((weight, _to_mllib_nodes(splits, totals, thresholds, factor)))
            updates = {
                node: np.rint(weight * factor * total / n / grain) * grain
                for node, (n, total) in totals.items()
            }
            corrections.append((splits, updates))
            prev_tree = corrections[-1], totals, frontier
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_mllib_model(rows.sparkSession, regressor, trees, len(thresholds))
