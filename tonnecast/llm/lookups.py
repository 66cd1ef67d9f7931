"""Skew-aware joins against lookup tables with precomputed row counts per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.session import get_shuffle_partitions

_HOT_KEYS_PER_TASK = 16
_MAX_HOT_KEYS = 100_000


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join two materialized tables, where ``lookup`` has one narrow row per key with its row count in ``count_col``.

    A fixed number of the most frequent keys is broadcast to avoid shuffling their rows. Only the remaining
    keys are shuffled, and none of them can exceed one sixteenth of an average partition.
    """
    on = list(on)
    n_hot_keys = min(
        _HOT_KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS
    )
    hot_keys = F.broadcast(lookup.orderBy(F.desc(count_col), *on).limit(n_hot_keys))
    return df.join(hot_keys, on).unionByName(
        df.join(hot_keys, on, "left_anti").join(lookup, on)
    )
