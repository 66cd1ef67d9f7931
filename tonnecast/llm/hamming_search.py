"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, and each segment is the key of one index. A code within m(r + 1) - 1
bits of a query is within r bits of it in at least one segment. Segments are therefore probed at
increasing radii and each candidate's full Hamming distance is verified. A query terminates as soon as
its k-th smallest distance is within the range that the probes are guaranteed to cover.
"""

import math
from dataclasses import dataclass
from functools import cache, reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.operators.joins import salted_join
from tonnecast.session import materialize, get_shuffle_partitions

_MIN_SEGMENT_BITS = 16
_DIGIT_BITS = 8
_DIGIT_MASK = 2**_DIGIT_BITS - 1
_NEIGHBOURS_TYPE = "array<struct<distance: int, nameless: boolean, id: long>>"


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits within one 64-bit word of a code."""

    word: int
    shift: int
    width: int

    def of(self, code_column: str) -> Column:
        return F.shiftrightunsigned(
            F.col(code_column)[self.word], self.shift
        ).bitwiseAND(2**self.width - 1)


def sign_code(vector: Column, n_bits: int) -> Column:
    """Binarize a vector into 64-bit words, with one bit per coordinate that is set if the value is positive.

    Null, NaN and missing coordinates map to 0. Returns null for a null or empty vector.
    """

    def encode_bit(value: Column, position: Column) -> Column:
        is_set = F.when((value > 0) & ~F.isnan(value), 1).otherwise(0).cast("long")
        return F.call_function("shiftleft", is_set, position)

    def pack_word(start: int) -> Column:
        bits = F.transform(
            F.slice(vector, start + 1, min(64, n_bits - start)), encode_bit
        )
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.when(
        F.size(vector) > 0,
        F.array(*(pack_word(start) for start in range(0, n_bits, 64))),
    )


def plan_segments(n_bits: int, n_codes: int) -> list[Segment]:
    """Choose segments of about log2(distinct codes) bits, so that each bucket holds about one code."""
    target_width = min(max(math.log2(max(n_codes, 1)), _MIN_SEGMENT_BITS), 32)
    segments = []
    for word_index, start in enumerate(range(0, n_bits, 64)):
        word_bits = min(64, n_bits - start)
        n_segments = max(1, round(word_bits / target_width))
        boundaries = [word_bits * i // n_segments for i in range(n_segments + 1)]
        segments += [
            Segment(word_index, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def _explode_segments(
    df: DataFrame, code_column: str, segments: list[Segment]
) -> DataFrame:
    keys = (
        F.struct(
            F.lit(segment_index).alias("segment"), segment.of(code_column).alias("key")
        )
        for segment_index, segment in enumerate(segments)
    )
    return df.select("*", F.inline(F.array(*keys)))


def _smallest_k_per_group(
    df: DataFrame, group_key: str, item: Column, k: int, output_column: str
) -> DataFrame:
    """Collect each group's ``k`` smallest items into an array. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy("item"))
    top_k = (
        df.select(group_key, item.alias("item"))
        .withColumn("place", row_number)
        .filter(F.col("place") <= k)
    )
    return top_k.groupBy(group_key).agg(F.collect_list("item").alias(output_column))


def build_key_trie(index: DataFrame, segments: list[Segment]) -> list[DataFrame]:
    """Build the trie levels, root first. Each maps a ``segment`` and ``key`` prefix to its next ``digits``."""
    levels = [index]
    for _ in range(math.ceil(max(segment.width for segment in segments) / _DIGIT_BITS)):
        by_prefix = levels[0].groupBy(
            "segment", F.shiftright("key", _DIGIT_BITS).alias("key")
        )
        levels.insert(
            0,
            materialize(
                by_prefix.agg(
                    F.expr(f"collect_set(smallint(key & {_DIGIT_MASK})) AS digits")
                )
            ),
        )
    return levels[:-1]


def _active_segments(
    radius: int, searches: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Return the query segments where probing at this radius could still improve the result."""
    keys = _explode_segments(searches.select("query", "bound"), "query", segments)
    keys = keys.filter(len(segments) * radius + F.col("segment") <= F.col("bound"))
    return keys.repartition(
        get_shuffle_partitions(searches.sparkSession), "query", "segment"
    )


def _enumerate_keys_at_radius(
    radius: int, searches: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Enumerate all keys exactly ``radius`` bits from an active segment, whether or not they are in the index."""
    widths = F.lit([segment.width for segment in segments])
    probes = _active_segments(radius, searches, segments).withColumn(
        "width", widths[F.col("segment")]
    )
    for _ in range(radius):
        # Flip bits in descending position order so that each combination is generated exactly once.
        probes = probes.filter("width > 0").withColumn(
            "width", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
        )
        probes = probes.withColumn("key", F.expr("key ^ shiftleft(1L, width)"))
    return probes.drop("width")


def generate_probes(
    radius: int, searches: DataFrame, trie: list[DataFrame], segments: list[Segment]
) -> DataFrame:
    """Return the indexed keys exactly ``radius`` bits from an active segment.

    Keys are built digit by digit along the trie, so a query never has more probes than the index has keys.
    """
    probes = _active_segments(radius, searches, segments)
    probes = probes.withColumns(
        {"own": F.col("key"), "key": F.lit(0).cast("long"), "spare": F.lit(radius)}
    )
    for depth, nodes in enumerate(trie):
        on = ["segment", "key"]
        remaining_bits = _DIGIT_BITS * (len(trie) - 1 - depth)
        # Broadcast the first two levels, which hold at most 65,536 digits per segment.
        joined = (
            probes.join(F.broadcast(nodes), on)
            if depth < 2
            else salted_join(probes, nodes, on, "query")
        )
        column_updates = {
            "key": F.expr(f"shiftleft(key, {_DIGIT_BITS}) | digit"),
            "spare": F.expr(
                f"spare - bit_count((shiftright(own, {remaining_bits}) & {_DIGIT_MASK}) ^ digit)"
            ),
        }
        extended = joined.withColumn("digit", F.explode("digits")).withColumns(
            column_updates
        )
        probes = extended.filter(F.col("spare").between(0, remaining_bits)).drop(
            "digits", "digit"
        )
    return probes.drop("own", "spare")


def _verify_candidates(
    index: DataFrame, probes: DataFrame, segments: list[Segment], radius: int
) -> DataFrame:
    """Return candidates within their query's distance bound, excluding those found at an earlier radius or segment."""
    segment_distances = [
        F.bit_count(segment.of("code").bitwiseXOR(segment.of("query")))
        for segment in segments
    ]
    distance = sum(segment_distances[1:], segment_distances[0])
    condition = distance <= F.col("bound")
    for segment_index, segment_distance in enumerate(segment_distances):
        condition &= segment_distance >= radius + (
            F.col("segment") > segment_index
        ).cast("int")
    matches = salted_join(
        index, probes, ["segment", "key"], "code", may_broadcast=False
    ).filter(condition)
    return matches.select("query", distance.alias("distance"), F.inline("members"))


def find_nearest_codes(
    df: DataFrame, queries: DataFrame, n_bits: int, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query as ``query_id, rank, neighbour_id, distance``.

    Both inputs need an ``id`` and a ``code`` of ``n_bits`` bits stored as an array of longs; other columns
    are ignored. Ties are broken by ascending ID, nulls last. Rows with a null code are dropped from both
    inputs, and duplicate rows count separately. If ``df`` has fewer than ``k`` rows, all are returned.

    Codes are deduplicated before indexing and searching. Only a code's ``k`` smallest IDs can appear in a result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    df, queries = (
        materialize(
            side.select(F.col("id").cast("long"), "code").filter("code IS NOT NULL")
        )
        for side in (df, queries)
    )
    distinct_codes = materialize(
        _smallest_k_per_group(
            df, "code", F.struct(F.isnull("id").alias("nameless"), "id"), k, "members"
        )
    )
    n_codes = distinct_codes.count()
    segments = plan_segments(n_bits, n_codes)
    effective_k = min(k, df.count())
    index = materialize(_explode_segments(distinct_codes, "code", segments))
    get_trie = cache(lambda: build_key_trie(index, segments))
    max_width = max(segment.width for segment in segments)

    searches = queries.select(F.col("code").alias("query")).distinct()
    searches = searches.withColumns(
        {"best": F.array().cast(_NEIGHBOURS_TYPE), "bound": F.lit(n_bits)}
    )
    kth_distance = F.coalesce(
        F.get("best", effective_k - 1)["distance"], F.lit(n_bits if effective_k else 0)
    )
    results = []
    for radius in count():
        # Enumerating bit flips avoids a join, so prefer it while it yields no more keys than there are codes.
        if math.comb(max_width, radius) <= max(n_codes, 1):
            probes = _enumerate_keys_at_radius(radius, searches, segments)
        else:
            probes = generate_probes(radius, searches, get_trie(), segments)
        matches = _verify_candidates(index, probes, segments, radius)
        new_neighbours = _smallest_k_per_group(
            matches, "query", F.struct("distance", "nameless", "id"), k, "news"
        )
        top_k = F.slice(
            F.sort_array(
                F.concat("best", F.coalesce("news", F.array().cast(_NEIGHBOURS_TYPE)))
            ),
            1,
            k,
        )
        merged = searches.join(new_neighbours, "query", "left").select(
            "query", top_k.alias("best")
        )
        searches = materialize(merged.withColumn("bound", kth_distance))
        is_complete = F.col("bound") < len(segments) * (radius + 1)
        results.append(searches.filter(is_complete))
        searches = searches.filter(~is_complete)
        if searches.isEmpty():
            break

    query_codes = queries.selectExpr("id AS query_id", "code AS query")
    query_results = salted_join(
        query_codes, reduce(DataFrame.unionByName, results), ["query"], "query_id"
    )
    return query_results.select(
        "query_id", F.posexplode("best").alias("place", "found")
    ).selectExpr(
        "query_id", "place + 1 AS rank", "found.id AS neighbour_id", "found.distance"
    )
