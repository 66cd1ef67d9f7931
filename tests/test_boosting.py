"""Tests that boosting on packed examples produces the same trees as MLlib with far fewer tasks."""

import pickle
from datetime import date

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tonnecast.defaults import SEED
from tonnecast.operators import boosting, examples, trees
from tonnecast.operators.automatic import AutoSettings, GlobalCandidates
from tonnecast.operators.per_series import explode_forecast_steps
from tonnecast.session import materialize, create_local_dataframe
from tonnecast.sources.model_store import GBT_FORMAT, ModelStore


@pytest.fixture(scope="module")
def series(spark):
    rng, rows = np.random.default_rng(2), []
    for product in range(600):
        values = (
            rng.uniform(1, 50)
            * (2 + np.sin(np.arange(36) * np.pi / 6))
            * rng.lognormal(0, 0.3, 36)
        )
        first, *rest = values[rng.integers(12) :].tolist()
        rows.append(
            (
                product,
                date(2019, 12, 1),
                [first, *(tn if rng.random() < 0.9 else None for tn in rest)],
            )
        )
    return materialize(
        create_local_dataframe(
            spark, rows, "product_id bigint, cutoff date, history array<double>"
        )
    )


@pytest.fixture(autouse=True)
def many_partitions(monkeypatch):
    monkeypatch.setattr(examples, "EXAMPLES_PER_PARTITION", 1_000)


def test_packed_boosting_matches_mllib(spark, series, tmp_path, monkeypatch):
    n_partitions = examples.choose_training_partitions(
        examples.count_examples(series, 2)
    )
    keys = ["product_id", "cutoff"]
    examples_df = examples.build_training_examples(
        series.repartition(n_partitions, *keys).sortWithinPartitions(*keys), 2
    )
    training_df = examples_df.select(
        trees._feature_vector(2), F.asinh(F.expr(examples.deviation(2))).alias("label")
    )
    expected = GBTRegressor(
        maxIter=3, maxDepth=4, stepSize=0.3, minInstancesPerNode=40, seed=SEED
    ).fit(training_df)

    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("the examples were not packed")
    )
    monkeypatch.setattr(boosting, "_FEWEST_PER_TASK", 5_000)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    store = ModelStore(spark, str(tmp_path), GBT_FORMAT)
    store.save(
        trees.fit_trees(series, 2, settings=trees.TreeSettings(3, 4, smallest_leaf=40)),
        {},
    )
    actual = store.load()
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    actual_preds, expected_preds = (
        np.ravel(model.transform(training_df).select("prediction").collect())
        for model in (actual, expected)
    )
    assert actual_preds == pytest.approx(expected_preds, abs=1e-9)


def test_larger_than_expected_sample_gets_more_bins(spark):
    df = spark.range(1, 20_001, numPartitions=2).selectExpr(
        "double(id) AS input", "double(id > 19900) AS label"
    )
    model = boosting.boosted_trees(
        df, 20_000, df.filter("input > 9000"), GBTRegressor(maxIter=1, maxDepth=1)
    )
    assert "feature 0 <= 19938.5" in model.toDebugString


def test_constant_series_give_trees_without_splits(series):
    constant_df = series.withColumn("history", F.array_repeat(F.lit(4.0), 5))
    assert (
        trees.fit_trees(constant_df, 1, settings=trees.TreeSettings(2, 3)).totalNumNodes
        == 2
    )


def test_partition_count_is_capped_at_core_count_until_partitions_are_large(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert [
        boosting.choose_boosting_partitions(spark, n_examples)
        for n_examples in (10**5, 10**6, 10**7, 10**8)
    ] == [1, 4, 12, 36]


@pytest.fixture(scope="module")
def odd_series(spark, series):
    histories = [
        [3.0],
        [0.0] * 14,
        [2.0, *[None] * 30],
        [5.0, -5.0, None, 0.0, -1.5],
        [1.0, *[None] * 70, 4.0, 9.0],
    ]
    rows = [
        (1000 + index, date(2019, index + 1, 1), history)
        for index, history in enumerate(histories)
    ]
    return series.union(spark.createDataFrame(rows, series.schema))


@pytest.mark.parametrize("step", [1, 2, 12, 13])
def test_training_arrays_match_sql_expressions(odd_series, step):
    expected_df = examples.build_training_examples(odd_series, step).selectExpr(
        *trees._feature_expressions(step), examples.deviation(step)
    )
    *features, deviations = (
        column.to_numpy() for column in expected_df.toArrow().columns
    )
    batches = (
        odd_series.select("history", F.month("cutoff").alias("month"))
        .toArrow()
        .to_batches()
    )
    actual = np.hstack(
        [
            array
            for batch in batches
            for array in trees._iter_training_arrays(step, batch)
        ]
    )
    assert sorted(zip(*actual)) == sorted(zip(*features, np.arcsinh(deviations)))


def test_latest_features_match_sql_expressions(odd_series):
    array_exprs = [
        f"array({', '.join(trees._feature_expressions(step))})" for step in (1, 2)
    ]
    expected_df = examples.build_latest_examples(odd_series, 3).selectExpr(
        "product_id", "unit", "level", *array_exprs
    )
    actual_df = trees._with_latest_features(odd_series, [1, 2], 3).select(
        "product_id", "unit", "level", "inputs_1", "inputs_2"
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_examples_are_not_recached_for_every_tree(spark, monkeypatch):
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "sin(id) a", "cos(3 * id) b", "id % 7D c", "a * b + c label"
    )
    regressor = GBTRegressor(maxIter=7, maxDepth=2)
    persist_calls = []
    original_persist = RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persist_calls.append(level) or original_persist(rdd, level),
    )
    model = boosting.boosted_trees(df, 2_000, df, regressor)
    assert len(persist_calls) == 2
    monkeypatch.setattr(boosting, "_TREES_PER_CACHING", 1)
    monkeypatch.setattr(boosting, "_COUNTED_AT_ONCE", 70)
    assert (
        boosting.boosted_trees(df, 2_000, df, regressor).toDebugString
        == model.toDebugString
    )


def test_explode_forecast_steps_evaluates_forecast_once(spark):
    forecast_col = F.expr(
        "IF(id < 3, array_repeat(sinh(id), int(id)), NULL) AS forecast"
    )
    steps_df = explode_forecast_steps(
        spark.range(4).select(
            "id", F.lit(date(2019, 12, 1)).alias("cutoff"), forecast_col
        )
    )
    assert steps_df._jdf.queryExecution().optimizedPlan().toString().count("SINH") == 1
    assert_same_rows(steps_df.select("id", "step"), [(1, 1), (2, 1), (2, 2)])


def test_packed_histograms_are_compact_and_merge_losslessly():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 20_000, (8, 14, 33)) * (rng.random((8, 14, 33)) < 0.6)
    histograms = np.stack(
        [counts, counts * rng.integers(-64, 64, counts.shape) / 64], axis=1
    )
    (packed,) = boosting._pack_histograms([histograms, histograms])
    assert len(pickle.dumps(packed)) < histograms.nbytes / 2
    assert np.array_equal(
        boosting._unpack_histograms(boosting._merge_packed_histograms(packed, packed)),
        4 * histograms,
    )
    assert boosting._pack_histograms([]) == []


def test_concurrent_fits_share_available_cores(spark, series, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(boosting, "_FEWEST_PER_TASK", 100)
    monkeypatch.setattr(
        trees,
        "boosted_trees",
        lambda df, *_: partition_counts.append(df.rdd.getNumPartitions()),
    )
    two_cutoffs_df = series.union(series.withColumn("cutoff", F.lit(date(2019, 10, 1))))
    GlobalCandidates(two_cutoffs_df, [201910, 201912], AutoSettings()).forecasts(
        "direct_trees"
    )
    assert partition_counts == [3] * 4


@pytest.mark.parametrize("depth", [1, 3])
def test_only_first_histogram_pass_aggregates_all_examples(spark, monkeypatch, depth):
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "sin(id) a", "cos(3 * id) b", "id % 7D c", "a * b + c label"
    )
    regressor = GBTRegressor(maxIter=4, maxDepth=depth, minInstancesPerNode=200)
    histograms = []
    original_tree_reduce = RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: histograms.append(original_tree_reduce(*args)) or histograms[-1],
    )
    packed_model = boosting.boosted_trees(df, 2_000, df, regressor)
    first_count, *later_counts = (counts[:, 0].sum() for counts, _ in histograms)
    assert first_count == 2_000 and max(later_counts) <= 1_000

    training_df = df.select(
        array_to_vector(F.array("a", "b", "c")).alias("features"), "label"
    )
    models = (packed_model, regressor.fit(training_df))
    actual_preds, expected_preds = (
        np.ravel(model.transform(training_df).select("prediction").collect())
        for model in models
    )
    assert actual_preds == pytest.approx(expected_preds, abs=1e-9)


@pytest.mark.parametrize("depth", [0, 4, 10])
def test_leaf_assignment_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 32, (5, 300), np.uint8)
    splits = {
        node: (int(rng.integers(5)), int(rng.integers(32)))
        for node in range(1, 2**depth)
    }
    leaves = rng.permutation(range(2**depth, 2 ** (depth + 1)))[::2].tolist()

    def find_leaf_index(example, node=1) -> int:
        while node in splits:
            node = 2 * node + int(example[splits[node][0]] > splits[node][1])
        return leaves.index(node) + 1 if node in leaves else 0

    assert boosting._assign_leaves(bins, splits, leaves).tolist() == list(
        map(find_leaf_index, bins.T)
    )
