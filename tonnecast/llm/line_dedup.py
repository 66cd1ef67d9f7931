"""Remove boilerplate lines shared by many documents, such as menus, notices and licence lines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.llm.columns import (
    WHITE_SPACE,
    nest_columns,
    document_key,
    let,
    unnest_columns,
    sanitize_text,
)
from tonnecast.operators.joins import lookup_join
from tonnecast.session import materialize


def _ascii_lower(text: Column) -> Column:
    # lower() is much faster, but would change letters outside A-Z too.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return the ``document``, ``position`` and 128-bit ``hash`` of each normalised line.

    Lines are normalised by trimming ASCII whitespace and lowercasing A-Z, then skipped if shorter than
    ``min_chars`` code points. ``holder`` identifies the document for distinct counts: it is ``doc_id``,
    or a hash of the text when the id is null.
    """
    keyed = docs.select(
        document_key().alias("document"),
        F.coalesce("doc_id", F.xxhash64(sanitize_text())).alias("holder"),
        F.split(sanitize_text(), "\n").alias("lines"),
    )
    lines = keyed.select(
        "document", "holder", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    return trimmed.withColumn("hash", F.unhex(F.md5(_ascii_lower(F.col("line"))))).drop(
        "line"
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove from ``text`` every line whose normalised form occurs in at least ``min_documents`` documents.

    All rows are returned, with ``n_lines`` (the original count) and ``n_dropped`` added. Null or empty text
    counts as one empty line and is returned as an empty string, as is text with all its lines removed.
    Rows with the same id count as one document; rows without an id count once per distinct text.

    Lines are counted and joined by hash, with map-side aggregation and salting of hot keys.
    The texts are shuffled only once, to join them with the line positions to drop.
    """
    lines = materialize(hash_lines(docs, min_chars))
    doc_counts = lines.groupBy("hash").agg(
        F.count_distinct("holder").alias("n_documents")
    )
    shared_hashes = doc_counts.filter(F.col("n_documents") >= min_documents).select(
        "hash"
    )
    shared_lines = lookup_join(lines, shared_hashes, ["hash"], "document", "left_semi")
    dropped_by_doc = shared_lines.groupBy("document").agg(
        F.collect_set("position").alias("dropped")
    )

    joined = nest_columns(docs, document=document_key()).join(
        dropped_by_doc, "document", "left"
    )
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(
                F.sort_array(retained_positions), lambda position: all_lines[position]
            ),
            "\n",
        )

    text_lines = F.split(sanitize_text("row.text"), "\n")
    return unnest_columns(
        joined,
        text=let(text_lines, rebuild_text),
        n_lines=F.size(text_lines).cast("long"),
        n_dropped=F.size(dropped_positions).cast("long"),
    )
