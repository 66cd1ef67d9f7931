"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar 64-bit fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.llm.batches import (
    map_text_batches,
    lengths_to_offsets,
    run_indices_and_positions,
    split_words,
)
from tonnecast.llm.columns import (
    nest_columns,
    document_key,
    unnest_columns,
    sanitize_text,
)
from tonnecast.llm.components import connected_components
from tonnecast.llm.gray_index import build_similarity_edges
from tonnecast.operators.joins import salted_join
from tonnecast.session import materialize, materialize_narrow

_SEED = 42
_SHINGLE_BATCH_SIZE = 100_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), dtype="<u8")
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = [
            content[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, spans, repeat(_SEED))), ">u8"
        )
    return hashes


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in the XXH64 hashes of more than half the shingles."""
    words, n_words = split_words(pc.ascii_lower(texts))
    content = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, position = run_indices_and_positions(n_shingles)
    start_idx = lengths_to_offsets(n_words)[text_idx] + position
    end_idx = start_idx + np.minimum(n_words, shingle_words)[text_idx]
    hash_bytes = (
        _hash_spans(content, word_starts[start_idx], word_starts[end_idx] - 1)
        .view(np.uint8)
        .reshape(-1, 8)
    )

    # A per-text histogram of each byte's 256 values counts eight bits in a single pass.
    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = pa.array(fingerprint_texts(batch["text"], shingle_words))
        return batch.drop_columns("text").append_column("code", codes)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("document"),
        sanitize_text().alias("text"),
    )
    return materialize(
        map_text_batches(
            texts,
            fingerprint_batch,
            "doc_id long, document struct<id: long, digest: long>, code long",
        )
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the component ``root`` of each distinct ``code``, and each root's smallest-id document as ``leader``."""
    candidate = F.struct(F.isnull("doc_id").alias("nameless"), "document", "doc_id")
    n_docs = fingerprints.count()
    codes = materialize_narrow(
        fingerprints.groupBy("code").agg(F.min(candidate).alias("leader")), n_docs
    )
    roots = connected_components(
        build_similarity_edges(codes.select("code"), max_distance)
    ).withColumnRenamed("node", "code")
    components = materialize_narrow(
        codes.join(roots, "code", "left").withColumn("root", F.nvl("root", "code")),
        n_docs,
    )
    representatives = components.groupBy("root").agg(F.min("leader").alias("leader"))
    return components.drop("leader"), representatives


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are ASCII-lowercased and split into overlapping shingles; a text shorter than ``shingle_words`` is a
    single shingle. Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty
    and blank texts have fingerprint 0 and are matched like any other. Ties in the majority vote give a 0 bit.

    Duplicate rows are all returned. Rows with a null id can still connect other rows, and a component with only
    null ids has a null ``component_id``. Fingerprints are deduplicated before the search. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    roots, representatives = _find_components(fingerprints, max_distance)
    grouped = salted_join(
        fingerprints,
        salted_join(roots, representatives, ["root"], "code"),
        ["code"],
        "document",
    )
    return grouped.selectExpr(
        "doc_id", "code AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text, then by a hash of the other columns.
    """
    _, representatives = _find_components(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    join_keys = ["id", "digest"]
    tiebreaker = F.xxhash64(
        *(F.col("row")[name].cast("string") for name in docs.drop("text").columns)
    )
    rows = nest_columns(
        docs, **{key: document_key()[key] for key in join_keys}
    ).withColumn("tie", tiebreaker)
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("tie"))
    deduplicated = rows.withColumn("copy", row_number).filter("copy = 1")
    # An inner join on top-level columns reuses the window's partitioning, so the texts are shuffled only once.
    return unnest_columns(
        deduplicated.join(representatives.select("leader.document.*"), join_keys)
    )
