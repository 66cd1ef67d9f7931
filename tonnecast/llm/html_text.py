"""Main-text extraction from web pages using shallow text features (Kohlschütter et al., 2010).

Each page is split into a flat list of text blocks. A decision tree classifies each block by its word count and link
density, and by those of its neighbours. It also uses a few simple markup features, but is trained on pages where
these are often missing or misleading. The tree is trained with MLlib and evaluated in the same UDF that splits
the page, so extraction needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tonnecast.llm.columns import sanitize_text
from tonnecast.llm.html_blocks import extract_text_blocks
from tonnecast.session import materialize, register_package_pickle_by_value

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
)
_TREE_RULE_RE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# A leaf prediction, or a split: (feature index, threshold, left child, right child). Values <= threshold go left.
_Node = bool | tuple[int, float, "_Node", "_Node"]


def extract_block_features(html: Column) -> Column:
    """Return a page's blocks in document order, as structs of ``text`` and a ``features`` array."""

    def split_into_blocks(pages: pa.Array) -> pa.Array:
        blocks = (extract_text_blocks(page.as_py()) for page in pages)
        return pa.array(
            [
                [(text, [*map(float, features)]) for text, *features in page]
                for page in blocks
            ],
            _BLOCKS_ARROW_TYPE,
        )

    register_package_pickle_by_value()
    return F.arrow_udf(split_into_blocks, from_arrow_type(_BLOCKS_ARROW_TYPE))(html)


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, max_depth: int = 14
) -> DecisionTreeClassificationModel:
    """Train the block classifier on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by page hash.

    A block is labelled as main text if ``main_text`` contains it. Rows with a null ``main_text`` are ignored.
    """
    pages_df = (
        labelled_df.where("main_text IS NOT NULL")
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    padded_main_text = F.format_string(
        " %s ", F.regexp_replace("main_text", r"(?U)\s+", " ")
    ).alias("wanted")
    n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = pages_df.select(
        padded_main_text, sanitize_text("html").alias("html")
    ).repartition(n_partitions)
    blocks_df = repartitioned_df.select(
        "wanted", F.inline(extract_block_features(F.col("html")))
    )
    train_df = materialize(
        blocks_df.selectExpr(
            "features", "double(contains(wanted, ' ' || text || ' ')) AS label"
        )
    )
    if train_df.isEmpty():
        raise ValueError("the labelled pages have no text to learn from")
    # MLlib samples split thresholds per partition, so fix the partitioning and order to get the same tree on any cluster.
    train_df = materialize(
        train_df.coalesce(1).sortWithinPartitions(F.xxhash64("features", "label"))
    ).coalesce(1)
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=5, impurity="entropy", seed=0
    )
    return classifier.fit(train_df.withColumn("features", array_to_vector("features")))


def _parse_tree(rules: Iterator[tuple[str, str, str]]) -> _Node:
    """Build a tree from its rules in pre-order, as listed in MLlib's debug string."""
    feature, threshold, prediction = next(rules)
    return (
        float(prediction) == 1
        if prediction
        else (int(feature), float(threshold), _parse_tree(rules), _parse_tree(rules))
    )


def _predict_is_main_text(node: _Node, features: Sequence[float]) -> bool:
    while not isinstance(node, bool):
        feature, threshold, left, right = node
        node = left if features[feature] <= threshold else right
    return node


def extract_main_text(
    pages_df: DataFrame, model: DecisionTreeClassificationModel
) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main text, joined by single spaces.

    Null or empty pages and pages without main text yield an empty string. A page without markup yields its own text.
    Malformed and deeply nested markup is parsed in linear time. Duplicate rows are preserved.
    """
    root = _parse_tree(iter(_TREE_RULE_RE.findall(model.toDebugString)))

    def extract_batch(batch: pa.Array) -> pa.Array:
        blocks = (extract_text_blocks(page.as_py()) for page in batch)
        main_blocks = (
            [text for text, *features in page if _predict_is_main_text(root, features)]
            for page in blocks
        )
        return pa.array(map(" ".join, main_blocks), pa.string())

    register_package_pickle_by_value()
    return pages_df.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(sanitize_text("html"))
    )
