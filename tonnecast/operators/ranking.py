"""Ranks, running sums and order statistics for tables too large for a single window partition.

The table is range-partitioned into blocks by sort order. Window functions run within each block,
and the results are offset by the totals of the preceding blocks. Only the summary, with one row
per block, is processed in a global window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions.tonnes import exact_sum
from tonnecast.session import materialize

# Values in a bucket are within about 3% of each other. _MIN_LOG is below the log of any positive double.
_BUCKETS_PER_LOG = 32
_MIN_LOG = -746


def _in_blocks(rows: DataFrame, order: Sequence) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure every consumer sees the same blocks.
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def _preceding_blocks_window(group_cols: Sequence[str]):
    return (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_exclusive_running_sum(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows. ``order`` must have no ties."""
    block_keys = [*group_cols, "block"]
    blocks = _in_blocks(rows, [*group_cols, *order])
    block_totals = blocks.groupBy(*block_keys).agg(F.sum(amount).alias("held"))
    offsets = block_totals.select(
        *block_keys,
        F.sum("held").over(_preceding_blocks_window(group_cols)).alias("shift"),
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = blocks.withColumn("inside", F.sum(amount).over(preceding_window))
    exclusive_sum = F.zeroifnull("shift") + F.zeroifnull("inside")
    return local_sums.join(offsets, block_keys).select(
        *rows.columns, exclusive_sum.alias("before")
    )


def rank_largest_first(
    totals: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank rows in each group by ``tn`` descending, breaking ties by the unique ``key`` (nulls last).

    Adds ``position``, ``running_tn`` (cumulative sum through the current row), ``reached_tn``
    (cumulative sum including all tied rows), and the group's ``n_ranked`` and ``total_tn``. The key
    is included in the range partitioning, so even a large set of ties is spread across many tasks.
    """
    order = [F.desc("tn"), F.asc_nulls_last(key)]
    block_keys = [*group_cols, "block"]
    blocks = _in_blocks(totals, [*group_cols, *order])

    value_totals = blocks.groupBy(*block_keys, "tn").agg(
        F.count("*").alias("n"), exact_sum("tn").alias("mass")
    )
    block_stats = value_totals.groupBy(*block_keys).agg(
        F.sum("n").alias("n"),
        exact_sum("mass").alias("mass"),
        F.max("tn").alias("top"),
        F.min("tn").alias("bottom"),
        F.max_by("mass", "tn").alias("top_mass"),
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = _preceding_blocks_window(group_cols)
    block_order_window = group_window.orderBy("block")
    remaining_ties_window = Window.partitionBy(*group_cols, "top").orderBy(
        F.desc("block")
    )
    tie_spans_blocks = F.lead("top").over(block_order_window) == F.col("bottom")
    offsets = block_stats.withColumn(
        "tie_mass", exact_sum("top_mass", remaining_ties_window)
    ).select(
        *block_keys,
        "bottom",
        F.when(tie_spans_blocks, F.lead("tie_mass").over(block_order_window))
        .otherwise(0.0)
        .alias("tied_later"),
        F.coalesce(F.sum("n").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(exact_sum("mass", preceding_window), F.lit(0.0)).alias("tn_before"),
        F.sum("n").over(group_window).alias("n_ranked"),
        exact_sum("mass", group_window).alias("total_tn"),
    )

    row_window = Window.partitionBy(*block_keys).orderBy(*order)
    value_window = Window.partitionBy(*block_keys).orderBy(F.desc("tn"))
    local_ranks = blocks.withColumns(
        {
            "row": F.row_number().over(row_window),
            "running": exact_sum("tn", row_window),
            "reached": exact_sum("tn", value_window),
        }
    )
    return local_ranks.join(offsets, block_keys).selectExpr(
        *totals.columns,
        "n_before + row AS position",
        "tn_before + running AS running_tn",
        "tn_before + reached + IF(tn = bottom, tied_later, 0) AS reached_tn",
        "n_ranked",
        "total_tn",
    )


def _log_bucket(value: str) -> Column:
    """Return a log-scale bucket key that is monotonically non-decreasing in ``value``."""
    return F.signum(value) * F.coalesce(
        F.rint(_BUCKETS_PER_LOG * (F.log(F.abs(value)) - _MIN_LOG)), F.lit(0.0)
    )


def _get_values_at_ranks(
    rows: DataFrame,
    value: str,
    group_cols: Sequence[str],
    rank_exprs: Mapping[int, str],
) -> DataFrame:
    """Return the value at the target rank for each group and ``level``.

    ``rank_exprs`` maps each level to a SQL expression for its rank, given the group size ``n_all``.

    Spark's built-in exact percentile collects a group's values in one task. Here, a first pass
    counts values per bucket, and a second shuffles only the buckets containing a target rank.
    Those are aggregated to value counts, and only the blocks containing a target rank are sorted.
    The input is scanned twice, so it should be materialized.
    """
    bucket_keys = [*group_cols, "band"]
    block_keys = [*group_cols, "band", "block"]
    bucketed = rows.filter(F.isnotnull(value)).select(
        *group_cols, value, _log_bucket(value).alias("band")
    )
    bucket_ranks_sql = ", ".join(
        f"{level}, {rank} - n_before" for level, rank in rank_exprs.items()
    )
    target_buckets = materialize(
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("n_band"))
        .withColumn(
            "n_before",
            F.sum("n_band").over(Window.partitionBy(*group_cols).orderBy("band"))
            - F.col("n_band"),
        )
        .withColumn("n_all", F.sum("n_band").over(Window.partitionBy(*group_cols)))
        .selectExpr(
            *bucket_keys, "n_band", f"explode(map({bucket_ranks_sql})) AS (level, rank)"
        )
        .filter("rank BETWEEN 1 AND n_band")
    )
    # Safe to broadcast: one row per group and level.
    candidates = bucketed.join(F.broadcast(target_buckets), bucket_keys, "left_semi")
    blocks = _in_blocks(
        candidates.groupBy(*bucket_keys, value).agg(F.count("*").alias("n")),
        [*group_cols, value],
    )
    target_blocks = (
        blocks.groupBy(*block_keys)
        .agg(F.sum("n").alias("n_block"))
        .withColumn(
            "n_before",
            F.coalesce(
                F.sum("n_block").over(_preceding_blocks_window(bucket_keys)), F.lit(0)
            ),
        )
        .join(target_buckets, bucket_keys)
        .withColumn("rank", F.col("rank") - F.col("n_before"))
        .filter("rank BETWEEN 1 AND n_block")
        .groupBy(*block_keys)
        .agg(F.collect_list(F.struct("level", "rank")).alias("wanted"))
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(*block_keys).orderBy(value))
    return (
        blocks.join(target_blocks, block_keys)
        .withColumn("through", cumulative_count)
        .select("*", F.inline("wanted"))
        .filter("through - n < rank AND rank <= through")
        .select(*group_cols, "level", F.col(value).alias("quantile"))
    )


def exact_quantiles(
    rows: DataFrame, value: str, levels: Sequence[int], group_cols: Sequence[str]
) -> DataFrame:
    """Return the nearest-rank ``quantile`` for each group and percentile ``level``.

    This is the ceil(level * n / 100)-th smallest value.
    """
    rank_exprs = {level: f"({level} * n_all + 99) DIV 100" for level in levels}
    return _get_values_at_ranks(rows, value, group_cols, rank_exprs)


def exact_medians(rows: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values for even counts."""
    middle_values = _get_values_at_ranks(
        rows, value, group_cols, {1: "(n_all + 1) DIV 2", 2: "n_all DIV 2 + 1"}
    )
    return middle_values.groupBy(*group_cols).agg(F.avg("quantile").alias("median"))


def squared_steps(rows: DataFrame, value: str, key: str) -> DataFrame:
    """Return one row with the sum of squared successive differences, ordered by the unique ``key``."""
    diff = F.col(value) - F.lag(value).over(Window.partitionBy("block").orderBy(key))
    blocks = _in_blocks(rows.select(key, value), [key]).withColumn("step", diff)
    block_stats = blocks.groupBy("block").agg(
        F.sum(F.pow("step", 2)).alias("inside"),
        F.min_by(value, key).alias("opening"),
        F.max_by(value, key).alias("closing"),
    )
    squared_boundary_diff = F.pow(
        F.col("opening") - F.lag("closing").over(Window.orderBy("block")), 2
    )
    return block_stats.withColumn("across", squared_boundary_diff).selectExpr(
        "coalesce(sum(inside), 0) + coalesce(sum(across), 0) AS squared_steps"
    )
