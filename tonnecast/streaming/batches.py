"""Micro-batch processing helpers for Structured Streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.session import scoped_scratch
from tonnecast.sources import files
from tonnecast.sources.experiment import Experiment

# Stored state is hash-partitioned by key, so a micro-batch rewrites only the affected buckets.
BUCKETS = 16


def bucket_of(key: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))


def process_stream(
    stream: DataFrame,
    experiment: Experiment,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    poll_seconds: int = 0,
) -> None:
    """Call ``batch_handler`` with each non-empty micro-batch of new or updated rows and its batch ID.

    The stream resumes from its checkpoint in the experiment's folder. It stops after processing all
    available data, unless ``poll_seconds`` is set. After a restart the last batch may be replayed
    with the same rows, so ``batch_handler`` must be idempotent. Any scratch tables it creates are
    removed when the batch ends.
    """
    spark = experiment.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the streaming plan runs only once, the data survives executor loss, and it is
        # read in the main session, where adaptive query execution applies.
        with scoped_scratch(spark) as scratch_dir:
            path = files.join(scratch_dir, "batch")
            batch.write.parquet(path)
            stored_df = spark.read.schema(batch.schema).parquet(path)
            if not stored_df.isEmpty():
                batch_handler(stored_df, batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", experiment.path("stream_checkpoints", name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
