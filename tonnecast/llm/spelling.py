"""Group words at edit distance 1 using asymmetric q-chunks (Qin et al., 2011).

The shorter word of a pair (either, if the lengths are equal) is split into two disjoint chunks. A single edit
leaves at least one intact, so that chunk matches one of the other word's positional q-grams, at the same offset
or shifted by one. Chunks are joined to q-grams and the candidate pairs are verified. The two word lengths
determine the possible shift, so q-grams that cannot match are never generated.

A chunk shared by many words, such as a common prefix, would produce all pairs of those words. In that case the
edit must be in the other chunk, which is recursively split and matched until the groups are small.
"""

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.llm.columns import sanitize_text
from tonnecast.llm.lookups import skew_aware_join
from tonnecast.operators.joins import salted_join
from tonnecast.session import materialize, materialize_narrow

LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÿ]"


def extract_alphabetic_words(
    docs: DataFrame, shortest: int = 1, letter_pattern: str = LATIN_LETTER_PATTERN
) -> DataFrame:
    """Return a ``doc_id`` and ASCII-lowercased ``word`` for every maximal run of at least ``shortest`` letters.

    Null and empty texts produce no rows. Duplicate input rows each produce their own output rows.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{letter_pattern}{{{max(shortest, 1)},}}"), 0
    )
    word = F.col("word")
    ascii_lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    normalized = F.when(
        F.length(word) == F.octet_length(word), F.lower(word)
    ).otherwise(ascii_lowered)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", normalized
    )


def count_words(
    occurrences: DataFrame, shortest: int = 6, least_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``shortest`` code points and ``least_count`` rows."""
    counts = materialize(
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least_count)
    )
    return counts.filter(F.length("word") >= shortest)


def _split_edit_range(entries: DataFrame) -> DataFrame:
    """Bisect the edit range from ``low`` to ``high``, emitting one row for each half that could contain the edit.

    Offsets refer to the chunk-side word, which has ``size`` letters. The other word is ``shift`` letters longer,
    so its q-grams after the range are shifted by that amount. The join ``key`` hashes everything matched so far.
    """
    midpoint = "low + int((high - low) DIV 2)"
    halves_expr = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"
    halves = entries.selectExpr(
        "word", "n", "gives_chunks", "size", "shift", halves_expr
    )
    return halves.withColumn(
        "key",
        F.expr(
            "xxhash64(size, low, high, left(word, low), substr(word, high + shift + 1))"
        ),
    )


def find_one_edit_pairs(words: DataFrame, largest_group: int = 64) -> DataFrame:
    """Return each unique ``word`` and ``other`` pair at Levenshtein distance 1, measured in code points.

    ``words`` is a materialized table of distinct words and their counts ``n``. Groups larger than ``largest_group``
    are split further without losing any pairs. Words in a group that cannot be split differ at a single position,
    so the group's size is bounded by the alphabet size.
    """
    roles_expr = (
        "inline(array((true, 0), (false, 0), (false, 1))) AS (gives_chunks, shift)"
    )
    entries = words.selectExpr("word", "n", roles_expr).selectExpr(
        "*", "length(word) - shift AS size", "0 AS low"
    )
    entries = entries.withColumn("high", F.col("size")).filter("size >= 0")
    pair_dfs = []
    n_entries = 3 * words.count()
    while n_entries or not pair_dfs:
        entries = materialize_narrow(_split_edit_range(entries), 2 * n_entries)
        groups = entries.groupBy("key").agg(
            F.count("*").alias("members"),
            F.count_if("gives_chunks").alias("n_chunks"),
            F.expr(f"count(*) > {largest_group} AND max(high - low) > 1").alias(
                "divides"
            ),
        )
        # A word always matches its own q-gram, so a group needs more than two members to produce a pair.
        groups = materialize_narrow(
            groups.filter("n_chunks > 0 AND members > 2").drop("n_chunks"),
            2 * n_entries,
        )
        entries = materialize_narrow(
            skew_aware_join(entries, groups, ["key"], "members"), 2 * n_entries
        )
        chunks = entries.filter("NOT divides AND gives_chunks").select(
            "key", "word", "n"
        )
        qgrams = entries.filter("NOT divides AND NOT gives_chunks")
        qgrams = qgrams.selectExpr("key", "word AS other", "n AS other_n", "shift")
        pair_dfs.append(
            chunks.join(qgrams, "key").filter(
                "(shift = 1 OR word < other) AND levenshtein(word, other, 1) = 1"
            )
        )
        entries = entries.filter("divides")
        n_entries = groups.filter("divides").agg(F.sum("members")).first()[0]
    return (
        reduce(DataFrame.union, pair_dfs)
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def _resolve_root_forms(forms: DataFrame, n_words: int) -> DataFrame:
    """Resolve each ``word``'s ``form`` chain to its root by pointer jumping, doubling the distance each iteration."""
    roots = forms.selectExpr("word", "form AS root", "true AS moved")
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined = salted_join(roots, next_hops, ["root"], "word", "left")
        roots = joined.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = materialize_narrow(roots, n_words)
    return roots.drop("moved")


def group_spelling_variants(
    words: DataFrame, dominance: float = 5, largest_group: int = 64
) -> DataFrame:
    """Map each ``word``, with occurrence count ``n``, to its canonical spelling.

    ``n_near`` counts the neighbours at edit distance 1. ``form`` is the most frequent one, with ties broken by
    code-point order, if its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the end of the ``form`` chain. Null words are dropped, counts of duplicate words are summed, null
    counts are treated as 0, and other columns are ignored. Words may have any length.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must exceed 1, or forms could lead in a circle; got {dominance}"
        )
    total = F.zeroifnull(F.sum("n")).cast("long").alias("n")
    words = materialize(words.filter("word IS NOT NULL").groupBy("word").agg(total))
    n_words = words.count()
    symmetric_pairs = "inline(array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n)))"
    neighbours = (
        find_one_edit_pairs(words, largest_group)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
    )
    neighbour_stats = neighbours.agg(
        F.count("*").alias("n_near"),
        F.expr("min(struct(-other_n, other, other_n)) AS best"),
    )
    dominant = F.expr(
        f"IF(best.other_n >= {dominance} * n AND best.other_n > n, best, NULL)"
    )
    forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        dominant.other.alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        dominant.other_n.alias("form_n"),
    )
    forms = materialize_narrow(forms, n_words)
    with_roots = forms.join(
        _resolve_root_forms(forms.filter("form IS NOT NULL"), n_words), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
