"""Union and join helpers, including salted joins for skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.session import (
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    get_conf_bytes,
)

# Rows are split into equal-sized salt buckets. Hash partitioning is balanced only with many buckets per task.
_SALT_BUCKETS_PER_TASK = 16
_HOT_KEY_THRESHOLD_BUCKETS = 4


def _get_salt_bucket_count(spark: SparkSession) -> int:
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's mapping key as ``label_col``."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left or semi join, salting the hot keys of ``df`` to spread them across tasks.

    A key is hot if it has over a quarter of the average rows per task. That allows at most four hot
    keys per task, so the list is safe to broadcast. Their rows are salted with a hash of ``salt_by``,
    and only their ``lookup`` rows are replicated. ``df`` is scanned twice, the first time only for its
    join keys. Salting is skipped if ``df`` is within the broadcast threshold.

    Disable ``may_broadcast`` for an exploded lookup, since Spark estimates its size from before the explode.
    """
    on = list(on)

    def apply_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return left.join(right if may_broadcast else right.hint("merge"), keys, how)

    if estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession):
        return apply_join(df, lookup, on)
    key_counts = df.groupBy(*on).agg(F.count("*").alias("n"))
    rows_per_bucket = F.ceil(
        key_counts.agg(F.sum("n")).scalar() / _get_salt_bucket_count(df.sparkSession)
    )
    buckets_per_key = key_counts.select(
        *on, F.ceil(F.col("n") / rows_per_bucket).alias("salts")
    )
    hot_keys = buckets_per_key.filter(F.col("salts") > _HOT_KEY_THRESHOLD_BUCKETS)
    n_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), on, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return apply_join(salted, replicated, [*on, "salt"]).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is within the broadcast threshold, otherwise use a salted join.

    Intended for lookups whose size Spark cannot estimate because they are a small subset of a large table.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= _get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, salt_by, how)


def cross_join_scenarios(
    df: DataFrame, scenarios: DataFrame, salt_by: str
) -> DataFrame:
    """Cross join ``df`` with ``scenarios``, such as forecast runs or fitted models.

    Intended for results that inherently have one row per scenario and product. Rows are hashed into
    salt buckets and scenarios are replicated to every bucket, so neither side has to fit on one executor.
    """
    n_buckets = _get_salt_bucket_count(df.sparkSession)
    salted = df.withColumn("lane", F.pmod(F.hash(salt_by), F.lit(n_buckets)))
    replicated = scenarios.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return salted.join(replicated, "lane").drop("lane")
