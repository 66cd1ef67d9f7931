"""Test that the temperature exponent meets its targets and the sampled mix matches the source weights."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows
from tonnecast.llm import queries
from tonnecast.llm.columns import document_key
from tonnecast.llm.mixing import MixSettings, mix_sources, add_temperature_weights
from tonnecast.llm.tables import read_corpus_table
from tonnecast.session import create_local_dataframe

# With exponent 1/2, the source weights are in the ratio 6 : 3 : 1.
SOURCE_SIZES = {"large": 3600, "medium": 900, None: 100}
SQRT_WEIGHTS = [0.6, 0.3, 0.1]
SQRT_WEIGHTS_ENTROPY = -sum(weight * math.log(weight) for weight in SQRT_WEIGHTS)


def weights(spark, **settings):
    totals = create_local_dataframe(
        spark, SOURCE_SIZES.items(), "source string, tokens long"
    )
    return add_temperature_weights(totals, MixSettings(**settings)).collect()


@pytest.mark.parametrize(
    ("settings", "exponent"),
    [
        ({"target_entropy": SQRT_WEIGHTS_ENTROPY, "max_epochs": 99}, 0.5),
        ({"evenness": 1.0, "max_epochs": 4.6}, 0.5),
        ({"evenness": 1.0, "max_epochs": 1, "budget": 1000}, 0.5),
        ({"target_entropy": 9.0, "max_epochs": 99}, 0.0),
        ({"evenness": 0.0}, 1.0),
        ({"max_epochs": 1}, 1.0),
    ],
)
def test_exponent_reaches_target_entropy_within_max_epochs(spark, settings, exponent):
    rows = weights(spark, **settings)
    raw_weights = np.array(list(SOURCE_SIZES.values())) ** exponent
    assert rows[0].exponent == pytest.approx(exponent, abs=1e-5)
    assert [row.weight for row in rows] == pytest.approx(
        raw_weights / raw_weights.sum(), abs=1e-5
    )
    assert all(
        row.budget <= settings.get("max_epochs", 4) * row.tokens + 1e-9 for row in rows
    )


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        weights(spark, budget=10**6)


@pytest.mark.usefixtures("as_if_large")
def test_sources_fill_budgets_evenly_regardless_of_row_order(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [(n, generate_text(n, 9), source) for n, source in enumerate(sources)]
    settings = {
        "target_entropy": SQRT_WEIGHTS_ENTROPY,
        "max_epochs": 5,
        "block_tokens": 500,
    }
    mix = mix_sources(
        create_documents_df(spark, rows), MixSettings(**settings)
    ).collect()
    assert Counter(row.source for row in mix) == {
        "large": 2760,
        "medium": 1380,
        None: 460,
    }
    sample_counts = Counter(row.doc_id for row in mix)
    assert {(source, sample_counts[n]) for n, source in enumerate(sources)} == {
        *(
            ("large", 0),
            ("large", 1),
            ("medium", 1),
            ("medium", 2),
            (None, 4),
            (None, 5),
        )
    }
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
    assert Counter(row.source for row in mix if row.progress < 0.1) == {
        "large": 276,
        "medium": 138,
        None: 46,
    }
    sorted_rows = sorted(
        (row.progress, row.epoch, row.doc_id) for row in mix if row.source is None
    )
    assert [doc_id for *_, doc_id in sorted_rows[:100]] != [
        doc_id for *_, doc_id in sorted_rows[100:200]
    ]

    assert_same_rows(
        mix_sources(
            create_documents_df(spark, rows[::-1]).repartition(3),
            MixSettings(**settings),
        ),
        mix,
    )
    reseeded = mix_sources(
        create_documents_df(spark, rows), MixSettings(**settings, seed=1)
    ).collect()
    assert Counter(row.doc_id for row in reseeded) != sample_counts


def test_single_source_preserves_all_edge_case_rows(spark):
    docs = create_documents_df(spark, edge_case_rows())
    mix = mix_sources(docs)
    assert mix.columns == [*docs.columns, "progress"]
    assert_same_rows(mix.drop("progress"), docs.withColumn("epoch", F.lit(0)))


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_do_not_cause_partition_skew(spark):
    rows = [(None, generate_text(0, 9), "web")] * 2000 + [
        (n, generate_text(n, 9), "books") for n in range(1000)
    ]
    settings = MixSettings(evenness=1.0, block_tokens=100)
    mix = (
        mix_sources(create_documents_df(spark, rows), settings)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.source for row in mix) == {"web": 1500, "books": 1500}
    assert max(Counter(row.task for row in mix).values()) < len(mix) / 4
    assert_same_rows(
        mix_sources(create_documents_df(spark, rows[::-1]), settings),
        [row[:-1] for row in mix],
    )


def test_rows_in_small_duplicate_group_are_sampled_independently(spark):
    rows = [(0, generate_text(0, 9), "web")] * 100 + [
        (n, generate_text(n, 9), "web") for n in range(1, 301)
    ]
    mix = mix_sources(create_documents_df(spark, rows), MixSettings(budget=2000))
    positions = sorted(row.progress for row in mix.filter("doc_id = 0").collect())
    assert 35 < len(positions) < 65 and positions[-1] - positions[0] > 0.8


def test_query_matches_sequential_scan_of_permuted_blocks(spark, sample_data):
    sampling_hash = F.xxhash64(F.lit(0), document_key())
    docs = (
        read_corpus_table(spark, sample_data, "documents")
        .withColumn("draw", sampling_hash)
        .collect()
    )
    totals, blocks = Counter(), defaultdict(list)
    for doc in docs:
        totals[doc.source] += len(split_words(doc.text)) + 1
    n_buckets = math.ceil(max(totals.values()) / MixSettings.block_tokens)
    for doc in sorted(docs, key=lambda doc: doc.draw):
        blocks[doc.source, doc.draw % n_buckets].append(
            (doc.doc_id, len(split_words(doc.text)) + 1)
        )

    sizes = np.array(list(totals.values()))
    raw_weights = sizes ** np.linspace(0, 1, 20_001)[:, None]
    shares = raw_weights / raw_weights.sum(axis=1, keepdims=True)
    entropy = -(shares * np.log(shares)).sum(axis=1)
    epochs = (shares * sizes.sum() / sizes).max(axis=1)
    exponent_index = max(
        np.flatnonzero(entropy >= (entropy[-1] + 3 * entropy[0]) / 4)[-1],
        np.flatnonzero(epochs <= 4)[0],
    )
    source_weights = add_temperature_weights(
        create_local_dataframe(spark, totals.items(), "source string, tokens long")
    ).collect()
    assert [row.weight for row in source_weights] == pytest.approx(
        shares[exponent_index], rel=1e-3
    )

    block_epochs = [(*block, epoch) for block in blocks for epoch in range(4)]
    block_epochs_df = create_local_dataframe(
        spark, block_epochs, "source string, lot long, epoch int"
    )
    budgets = {row.source: row.budget for row in source_weights}
    tokens_used = Counter()
    expected = []
    for source, bucket, epoch in block_epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(0), "source", "epoch", "lot")
    ).collect():
        for doc_id, tokens in blocks[source, bucket]:
            expected.append(
                (doc_id, epoch, (tokens_used[source] + tokens / 2) / budgets[source])
            )
            tokens_used[source] += tokens
    actual = queries.mixed_sources(spark, sample_data).select(
        "doc_id", "epoch", "progress"
    )
    assert_same_rows(actual, [row for row in expected if row[2] < 1])


def test_accepts_custom_token_count_column(spark):
    docs = create_documents_df(
        spark,
        [
            (n, "x" * 30, "long") if n < 10 else (n, "x" * 10, "short")
            for n in range(20)
        ],
    )
    mix = mix_sources(docs, MixSettings(evenness=1.0), tokens=F.col("n_chars"))
    assert_same_rows(
        mix.groupBy("source").sum("n_chars"), [("long", 210), ("short", 200)]
    )
