"""Learn a toxicity lexicon and its weights from labelled documents in any space-delimited language."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tonnecast.llm.batches import (
    map_text_batches,
    pack_runs,
    broadcast_model,
    run_indices_and_positions,
    run_starts,
    unpack_runs,
)
from tonnecast.llm.columns import sanitize_text
from tonnecast.llm.lexicon import MAX_EDIT_DISTANCE, Lexicon, Term
from tonnecast.llm.minhash import (
    N_HASHES,
    find_group_representatives,
    compute_signatures,
)
from tonnecast.llm.toxicity import (
    FEATURES,
    ToxicityModel,
    normalize_tokens,
    tokenize,
    compute_hit_features,
)
from tonnecast.session import (
    materialize,
    repartition_small_scan,
    create_local_dataframe,
)

_STEM_LENGTH_RANGE = (3, 8)
_MIN_ODDS_RATIO = 10
# Assume each additional edit retains this fraction of a term's toxic count, even if the sample has no misspellings.
_MISSPELLED_SHARE = 0.25
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 50


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct labelled texts, selected by a hash of ``doc_id``."""
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduped = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return repartition_small_scan(
        materialize(
            deduped.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
        )
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, keeping the smallest id, as they are not independent examples."""

    def minhash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = pack_runs(
            compute_signatures(*tokenize(batch["text"])).ravel(),
            [N_HASHES] * len(batch),
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "toxic": batch["toxic"],
                "signature": signatures,
            }
        )

    texts = sample.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic", "text")
    minhashes = (
        map_text_batches(
            texts, minhash_batch, "doc_id long, toxic int, signature binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    representative_ids = []
    for label in (0, 1):
        label_rows = minhashes.filter(minhashes["toxic"].to_numpy() == label)
        signatures = unpack_runs(label_rows["signature"], "<u4").reshape(-1, N_HASHES)
        representative_ids += (
            label_rows["doc_id"]
            .take(find_group_representatives(signatures))
            .to_pylist()
        )
    representatives = create_local_dataframe(
        sample.sparkSession, zip(representative_ids), "doc_id long"
    )
    return sample.join(F.broadcast(representatives), "doc_id", "left_semi")


def _build_vocabulary(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each word."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, n_words = tokenize(batch["text"])
        tokens = tokens.dictionary_encode()
        words = normalize_tokens(tokens.dictionary).dictionary_encode()
        word_idx = words.indices.to_numpy().astype(np.int64)[tokens.indices.to_numpy()]
        word_doc_keys = np.sort(
            word_idx * len(batch) + run_indices_and_positions(n_words)[0]
        )
        word_idx, doc_idx = np.divmod(
            word_doc_keys[run_starts(word_doc_keys)], len(batch)
        )
        counts = np.bincount(
            2 * word_idx + batch["toxic"].to_numpy()[doc_idx],
            minlength=2 * len(words.dictionary),
        )
        return pa.record_batch(
            {"word": words.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
        )

    partial_counts = map_text_batches(
        sample, count_batch, "word string, toxic long, clean long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )


def _extract_stems(vocabulary: DataFrame) -> DataFrame:
    """Extract the shared prefixes after which words in toxic documents diverge.

    Each stem's ``toxic`` count excludes the word that contributes most to it.
    """
    min_length, max_length = _STEM_LENGTH_RANGE
    lengths = F.explode(
        F.sequence(F.lit(min_length), F.least(F.length("word") - 1, F.lit(max_length)))
    ).alias("n")
    return (
        vocabulary.filter(F.length("word") > min_length)
        .select("*", lengths)
        .selectExpr(
            "*",
            "left(word, n) AS stem",
            "IF(toxic > 0, ascii(substr(word, n + 1, 1)), NULL) AS next",
        )
        .groupBy("stem")
        .agg(
            F.expr("sum(toxic) - max(toxic) AS toxic"),
            F.expr("sum(clean) AS clean"),
            F.expr("min(next) < max(next) AS branches"),
        )
        .filter("branches")
        .selectExpr("stem AS word", "toxic", "clean", "true AS is_stem")
    )


def _select_toxic_terms(
    vocabulary: DataFrame, totals: Row, base_rate: float
) -> list[Term]:
    """Select the words and stems significantly associated with toxicity, correcting for vocabulary size.

    The toxic rate among a term's documents must also exceed the overall ``base_rate``. Otherwise, stop words
    would appear toxic whenever toxic texts are shorter than clean ones.
    """
    toxic_share = totals.toxic / (totals.toxic + totals.clean)
    words = vocabulary.filter(F.col("word") != "").withColumn("is_stem", F.lit(False))
    toxic, clean = F.col("toxic"), F.col("clean")
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.ln(observed / ((toxic + clean) * expected_share))
        ).otherwise(0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    significant_terms = (
        words.unionByName(_extract_stems(vocabulary))
        .filter(toxic * (1 - toxic_share) >= clean * toxic_share * _MIN_ODDS_RATIO)
        .filter(toxic > (toxic + clean) * base_rate)
        .withColumn("surprise", log_likelihood_ratio)
        .filter(F.col("surprise") >= math.log(totals.n_words))
    )
    return [
        Term(*row)
        for row in sorted(significant_terms.select("word", "is_stem").collect())
    ]


def _fit_term_weights(
    lexicon: Lexicon, vocabulary: DataFrame, n_clean_words: int, n_toxic: int
) -> ToxicityModel:
    """Fit term weights from the match counts at each edit distance, excluding allowlisted words."""
    lexicon_bc = broadcast_model(vocabulary.sparkSession, lexicon)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch_matches := list(
                lexicon_bc.value.matches(batch["word"].to_numpy(zero_copy_only=False))
            ):
                terms, edits, row_idx = zip(*batch_matches)
                sizes = [len(indices) for indices in row_idx]
                columns = [
                    *batch.take(np.concatenate(row_idx)).columns,
                    np.repeat(terms, sizes),
                    np.repeat(edits, sizes),
                ]
                yield pa.record_batch(columns, [*batch.column_names, "term", "edits"])

    matches = materialize(
        vocabulary.mapInArrow(
            match_batches, "word string, toxic long, clean long, term long, edits long"
        )
    )
    spellings = [term.spelling for term in lexicon.terms if not term.is_stem]
    lexicon_words = create_local_dataframe(
        vocabulary.sparkSession, zip(spellings), "word string"
    )
    clean_matches = matches.filter("clean >= 2 AND clean > toxic").join(
        F.broadcast(lexicon_words), "word", "left_anti"
    )
    allowlist = clean_matches.select("word").distinct()

    toxic, clean = np.zeros((2, len(lexicon.terms), MAX_EDIT_DISTANCE + 1))
    filtered_matches = matches.join(F.broadcast(allowlist), "word", "left_anti")
    for term, edits, *counts in (
        filtered_matches.groupBy("term", "edits").sum("toxic", "clean").collect()
    ):
        toxic[term, edits], clean[term, edits] = counts
    toxic = np.maximum(
        toxic, toxic[:, :1] * _MISSPELLED_SHARE ** np.arange(MAX_EDIT_DISTANCE + 1)
    )
    rarity = (toxic / n_toxic) / ((clean + 0.5) / n_clean_words)
    return ToxicityModel(
        lexicon,
        np.minimum.accumulate(rarity, axis=1),
        [row.word for row in allowlist.collect()],
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit an intercept and weights with Newton's method. A ridge penalty keeps them finite on separable data."""
    feature_means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(labels)), features - feature_means])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights += 0.5 * np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
    weights[0] -= weights[1:] @ feature_means
    return weights.tolist()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` documents that appear in ``labels`` (``doc_id, toxic``).

    Word counts are computed on the cluster. The driver collects the selected terms, their allowlisted matches,
    and a MinHash signature and two features per example. Exact and near-duplicates count once per label, null
    labels are ignored, and an id with conflicting labels is treated as toxic. If either class has no words,
    the model has no terms and predicts the toxic base rate for every text.
    """
    sample = _drop_near_duplicates(_sample_labelled_docs(docs, labels, max_examples))
    n_examples, n_toxic = sample.selectExpr("count(*)", "count_if(toxic = 1)").first()
    vocabulary = _build_vocabulary(sample)
    totals = vocabulary.selectExpr(
        "count(*) AS n_words", "sum(toxic) AS toxic", "sum(clean) AS clean"
    ).first()
    if not (totals.toxic and totals.clean):
        log_odds = math.log((n_toxic + 0.1) / (n_examples - n_toxic + 1))
        return replace(
            ToxicityModel.of_words([]), coefficients=[log_odds] + [0.0] * len(FEATURES)
        )

    lexicon = Lexicon(
        _select_toxic_terms(vocabulary, totals, n_toxic / n_examples), guarded=True
    )
    model = _fit_term_weights(lexicon, vocabulary, totals.clean, n_toxic)
    labelled_features = compute_hit_features(sample, model).join(
        F.broadcast(sample.drop("text")), "doc_id"
    )
    examples = np.array(
        sorted(labelled_features.selectExpr("toxic", *FEATURES).collect()), dtype=float
    )
    return replace(
        model, coefficients=_fit_logistic_regression(examples[:, 1:], examples[:, 0])
    )
