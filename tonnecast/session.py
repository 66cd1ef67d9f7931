"""SparkSession setup and shared storage for intermediate results."""

import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tonnecast
from tonnecast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries. These two settings make codegen compilation less frequent and faster.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_NARROW_ROWS_PER_TASK = 500_000

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tonnecast")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def register_package_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tonnecast)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonnecast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return files.unique_path(get_shared_folder(spark), prefix)


@contextmanager
def scoped_scratch(spark: SparkSession) -> Iterator[str]:
    """Write the block's scratch tables to one temporary directory, which is deleted on exit."""
    with files.passing_folder(spark, get_shared_folder(spark)) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield folder
        finally:
            _scratch_scope.reset(token)


def materialize(
    frame: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``frame`` to a scratch table on shared storage and read it back.

    This truncates the lineage: downstream stages, and tasks retried after executor loss, read from
    the table. It is deleted when the application or the enclosing :func:`scoped_scratch` exits.
    ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    scope = _scratch_scope.get()
    path = (
        files.unique_path(scope, "table")
        if scope
        else files.create_scratch_folder(spark, get_shared_folder(spark))
    )
    frame.write.options(**(options or {})).parquet(path, mode="append")
    return spark.read.schema(frame.schema).parquet(path)


def materialize_narrow(frame: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce and :func:`materialize` a DataFrame of about ``n_rows`` narrow rows, to avoid small files.

    A session's partitions are sized for its widest table, and each file has a fixed cost to commit and open.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return materialize(
        frame.coalesce(max(cores, math.ceil(n_rows / _NARROW_ROWS_PER_TASK)))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config value, such as ``128m``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * _BYTES_PER_UNIT[unit]


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` without scanning the data."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that fits in one wave of tasks, to parallelize expensive per-row work.

    Larger scans already have enough input splits and are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = cores * get_conf_bytes(
        scan.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    return (
        scan.repartition(cores, *keys)
        if estimate_size_bytes(scan) <= threshold_bytes
        else scan
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model weights, that needs no Spark tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run independent steps concurrently so that the cluster is not idle between stages."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
