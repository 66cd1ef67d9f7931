"""Queries that apply each corpus operator to a full table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm import quality
from tonnecast.llm.hamming_search import find_nearest_codes, sign_code
from tonnecast.llm.html_examples import generate_example_pages
from tonnecast.llm.html_text import extract_main_text, fit_extractor
from tonnecast.llm.language_model import compute_backoff_scores
from tonnecast.llm.line_dedup import drop_shared_lines
from tonnecast.llm.mixing import MixSettings, mix_sources
from tonnecast.llm.packing import pack_documents, widen_token_ids
from tonnecast.llm.personal_data import BASE_KINDS, find_personal_data
from tonnecast.llm.simhash import find_near_duplicate_groups
from tonnecast.llm.spelling import (
    count_words,
    group_spelling_variants,
    extract_alphabetic_words,
)
from tonnecast.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from tonnecast.llm.tables import read_corpus_table
from tonnecast.llm.token_alignment import align_documents, count_linked_pairs
from tonnecast.llm.toxicity import score_toxicity
from tonnecast.llm.toxicity_training import fit_toxicity

END_OF_DOCUMENT_ID = 2


def default_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 4096,
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file or default_tokenizer_path(), END_OF_DOCUMENT_ID, capacity
    )
    checksum = F.crc32(widen_token_ids()).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Drop lines shared by many documents and return per-document line counts and a hash of the remaining text."""
    cleaned = drop_shared_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Score every document for toxicity, excluding the labels of a 20% holdout set from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~held_out), max_examples)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score each document with a leave-one-out n-gram model built from all other documents."""
    return compute_backoff_scores(
        read_corpus_table(spark, data_dir, "documents"), order=order
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the spans for the four base kinds."""
    detections = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), min_score
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``query_step``.

    All vectors are searched by Hamming distance on their sign bits. Codes are zero-padded to the length of the
    longest vector, so none is truncated. An unusually long vector slows the search but does not affect the
    distances between the others.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    n_bits = vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    codes = vectors.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding"), n_bits).alias("code")
    )
    return find_nearest_codes(
        codes, codes.filter(F.col("id") % query_step == 0), n_bits, k
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether it passes the standard policy."""
    ledger = quality.build_ledger(
        read_corpus_table(spark, data_dir, "documents"), ledger_dir
    )
    failures = F.col("failures")
    return ledger.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps(failures)).alias("base_failed"),
        quality.STANDARD_POLICY.keeps(failures).alias("kept"),
        failures,
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each policy would keep with each of its rules disabled in turn."""
    return quality.compute_ablations(
        quality.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )


def mixed_sources(
    spark: SparkSession,
    data_dir: str,
    evenness: float = 0.75,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus to weight its sources more evenly, using its total token count as the budget."""
    settings = MixSettings(evenness=evenness, max_epochs=max_epochs, seed=seed)
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), settings)


def page_texts(
    spark: SparkSession, data_dir: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract the main text of each web page.

    ``labelled_pages`` is an optional path to Parquet training data with ``html`` and ``main_text`` columns.
    """
    labelled = (
        spark.read.parquet(labelled_pages)
        if labelled_pages
        else generate_example_pages(spark)
    )
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), fit_extractor(labelled)
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, shortest: int = 6, least_count: int = 5
) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    occurrences = extract_alphabetic_words(
        read_corpus_table(spark, data_dir, "documents"), shortest
    )
    return group_spelling_variants(count_words(occurrences, shortest, least_count))


def deduplicated_substrings(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = 400,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove long duplicate substrings and return per-document removal counts and a hash of the remaining bytes."""
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"),
        min_bytes,
        ShardingConfig(spill_dir=spill_dir),
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _resolve_tokenizer_paths(a_file: str | None, b_file: str | None) -> tuple[str, str]:
    return a_file or default_tokenizer_path(
        "byte_bpe_50k.json"
    ), b_file or default_tokenizer_path("piece_bpe_32k.model")


def aligned_tokens(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are in the corpus."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligned = align_documents(
        read_corpus_table(spark, data_dir, "documents"),
        *_resolve_tokenizer_paths(a_file, b_file),
        hash_groups,
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def vocabulary_links(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Return the aligned token id pairs of two tokenizers, with the number of documents linking each pair."""
    return count_linked_pairs(
        read_corpus_table(spark, data_dir, "documents"),
        *_resolve_tokenizer_paths(a_file, b_file),
    )
