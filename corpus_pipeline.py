"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the five ``documents`` columns and drop any others. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.line_dedup import drop_shared_lines
from tonnecast.llm.mixing import mix_sources
from tonnecast.llm.packing import pack_documents
from tonnecast.llm.quality import filter_by_policy
from tonnecast.llm.queries import END_OF_DOCUMENT_ID, default_tokenizer_path
from tonnecast.llm.simhash import drop_near_duplicates
from tonnecast.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tonnecast.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return filter_by_policy(docs.select(*DOCUMENT_COLUMNS))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    All rows are preserved, including duplicates and very long documents. Null text becomes an empty string.
    """
    cleaned = drop_shared_lines(docs.select(*DOCUMENT_COLUMNS), min_documents=10)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all empty texts."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones, preserving the total size.

    Null is treated as a separate source, null or empty text counts as one token, and duplicate rows are
    sampled independently.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, split it into pieces and pack them into 4,096-token sequences.

    Null or empty text yields only the end-of-document token. Duplicate rows are each packed, and ties on
    length are broken by id.
    """
    return pack_documents(
        docs, default_tokenizer_path(), END_OF_DOCUMENT_ID, capacity=4096
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
