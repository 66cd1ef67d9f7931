"""Exactly-once streaming ingestion of raw sales lines.

Each micro-batch writes its ``accepted`` and ``quarantine`` lines to its own folder, which later batches
never read. Lines may arrive before their file's header, so ``header`` lines and lines ``waiting`` for a
header are buffered in a state table bucketed by file name. A batch reads only the buckets for its own
files, and loads any buffered lines whose headers it contains.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonnecast.functions.tonnes import exact_sum
from tonnecast.operators.joins import lookup_join, union_with_label
from tonnecast.session import materialize
from tonnecast.sources import files, lines
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.lines import ACCEPTED, QUARANTINE
from tonnecast.sources.tables import stream_table
from tonnecast.streaming.batches import BUCKETS, bucket_of, process_stream

HEADER, WAITING = "header", "waiting"

_STREAM_NAME = "live_sales_lines"
_LINE_COLUMNS = ["file_name", "line_no", "line_text"]
_STORED_LINE_SCHEMA = (
    "file_name string, line_no bigint, line_text string, reason string, outcome string"
)


class SalesLineStore:
    """Storage for all lines ingested from a stream of sales files. The bucket count is fixed by the first run."""

    def __init__(self, experiment: Experiment, buckets: int = BUCKETS):
        self._experiment = experiment
        self._open = experiment.table(f"{_STREAM_NAME}_open", ["bucket"])
        self._open.create(StructType.fromDDL(f"{_STORED_LINE_SCHEMA}, bucket int"))
        self._buckets = self._open.notes().get("buckets", buckets)

    def read(self) -> DataFrame:
        """Return every line with its ``outcome``. Accepted lines also have typed columns."""
        spark = self._experiment.spark
        folder = self._experiment.path(_STREAM_NAME)
        reader = spark.read.schema(
            StructType(
                [
                    *lines.SALES_LAYOUT.schema,
                    *StructType.fromDDL(f"{_STORED_LINE_SCHEMA}, batch bigint"),
                ]
            )
        )
        processed_df = (
            reader.parquet(folder) if files.exists(spark, folder) else reader.parquet()
        )
        return processed_df.unionByName(
            self._open.read().drop("bucket"), allowMissingColumns=True
        )

    def add(self, batch: DataFrame, number: int) -> None:
        """Write a batch's parsed lines, then update the state table. Each step is atomic and is skipped if already done."""
        if self._open.notes().get("batch") == number:
            return
        bucket = bucket_of("file_name", self._buckets).alias("bucket")
        outcome = F.col("outcome")
        affected_buckets = [
            row.bucket for row in batch.select(bucket).distinct().collect()
        ]
        previous_state = self._open.read().filter(
            F.col("bucket").isin(affected_buckets)
        )
        batch_files = batch.select(
            "file_name", F.lit(True).alias("in_batch")
        ).distinct()
        previous_state = lookup_join(
            previous_state, batch_files, ["file_name"], "line_no", "left"
        )

        headers, body = lines.split_headers_and_body(batch)
        matched_state = previous_state.filter("in_batch")
        headers = headers.union(
            matched_state.filter(outcome == HEADER).select(_LINE_COLUMNS)
        )
        body = body.union(
            matched_state.filter(outcome == WAITING).select(_LINE_COLUMNS)
        )
        parsed_df = materialize(
            lines.with_outcome(
                lines.parse_lines(headers, body, lines.SALES_LAYOUT), lines.SALES_LAYOUT
            )
        )
        batch_dir = f"{_STREAM_NAME}/batch={number}"
        if not files.exists(batch.sparkSession, self._experiment.path(batch_dir)):
            with self._experiment.replacing(batch_dir) as temp_path:
                parsed_df.filter("has_header").drop("has_header").write.partitionBy(
                    "outcome"
                ).parquet(temp_path)

        pending_df = parsed_df.filter("NOT has_header").select(*_LINE_COLUMNS, "reason")
        state_updates = union_with_label(
            "outcome",
            {
                HEADER: headers.selectExpr(*_LINE_COLUMNS, "string(NULL) AS reason"),
                WAITING: pending_df,
            },
        )
        new_state = (
            previous_state.filter("in_batch IS NULL")
            .select(*_LINE_COLUMNS, "reason", outcome)
            .unionByName(state_updates)
        )
        self._open.clear_own_superseded()
        bucketed_state = new_state.select("*", bucket).hint("rebalance", "bucket")
        self._open.replace_partitions(
            bucketed_state, notes={"batch": number, "buckets": self._buckets}
        )


def stream_sales_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Ingest the available sales lines and return line counts and total tonnes per file.

    Lines are counted as rejected until their header arrives.
    """
    experiment = Experiment(spark, output)
    store = SalesLineStore(experiment, buckets)
    line_stream = stream_table(spark, data_dir, "landed_lines", files_per_batch)
    process_stream(
        line_stream.filter("dataset = 'sell_in'").select(_LINE_COLUMNS),
        experiment,
        _STREAM_NAME,
        store.add,
        poll_seconds,
    )

    def count_outcomes(*outcomes: str) -> Column:
        return F.count_if(F.col("outcome").isin(*outcomes))

    return (
        store.read()
        .groupBy("file_name")
        .agg(
            count_outcomes(ACCEPTED).alias("n_accepted"),
            count_outcomes(QUARANTINE, WAITING).alias("n_rejected"),
            exact_sum("tn").alias("tn"),
        )
    )
