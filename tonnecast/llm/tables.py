"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tonnecast.session import repartition_small_scan
from tonnecast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few input splits because per-row processing is expensive."""
    return repartition_small_scan(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )
