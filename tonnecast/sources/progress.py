"""Checkpointing for forecast runs, so that an interrupted run can resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.sources import files
from tonnecast.sources.versioned import VersionedTable

# Each forecast is stored with its model (or the error, if it failed) and the run that saved it.
_COLUMN_TYPES = {"tn": "double", "model": "string", "error": "string", "run": "int"}

# Model name assigned to forecasts imported from another run.
IMPORTED = "saved"


def _add_missing_columns(df: DataFrame) -> DataFrame:
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _COLUMN_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


class ForecastCheckpoint:
    """A checkpoint with one row per product, where a null ``tn`` marks pending work. Saves are atomic.

    ``parameters`` are the plain values that determine the forecasts, including input fingerprints.
    A checkpoint saved with different parameters is stale and is treated as missing.

    Completed chunks can be appended between full saves, writing only their own rows. Each chunk is tied to
    the work list version it was appended to, so a later save or a restart supersedes it.
    """

    def __init__(self, spark: SparkSession, path: str, parameters: dict | None = None):
        self.table = VersionedTable(spark, path)
        self._spark = spark
        self._parameters = parameters or {}

    def _is_current(self) -> bool:
        return self.table.exists() and self.table.notes() == self._parameters

    def _chunk_folder(self) -> str:
        (version,) = self.table.folders()
        return files.join(self.table.path, "chunks", version.replace("=", "-"))

    def _saved(self) -> DataFrame:
        base_df = _add_missing_columns(self.table.read())
        chunk_dir = self._chunk_folder()
        if not (names := files.glob_paths(self._spark, chunk_dir, "chunk-*")):
            return base_df
        chunks_df = self._spark.read.schema(base_df.schema).parquet(
            *(files.join(chunk_dir, name) for name in names)
        )
        return chunks_df.unionByName(base_df.join(chunks_df, "product_id", "left_anti"))

    def _computed(self) -> DataFrame:
        return self._saved().filter(~F.col("model").eqNullSafe(IMPORTED))

    def save(self, progress: DataFrame) -> DataFrame:
        """Save a work list and return the stored rows with a ``pending`` flag."""
        stored_df = self.table.replace(
            _add_missing_columns(progress).select("product_id", *_COLUMN_TYPES),
            self._parameters,
        )
        return stored_df.withColumn("pending", F.isnull("tn"))

    def add_chunk(self, progress: DataFrame) -> None:
        """Atomically append the completed rows of ``progress``, which must be pending in the saved work list."""
        if not self._is_current():
            raise ValueError("save a work list before adding chunks to it")
        chunk_dir = self._chunk_folder()
        with files.passing_folder(self._spark, chunk_dir) as temp_path:
            _add_missing_columns(progress).filter("tn IS NOT NULL").select(
                "product_id", *_COLUMN_TYPES
            ).write.parquet(temp_path)
            files.rename(self._spark, temp_path, files.unique_path(chunk_dir, "chunk"))

    def adopt(self, forecasts: DataFrame) -> None:
        """Import another run's completed ``product_id, tn`` rows, keeping local results for all other products."""
        deduped_df = (
            forecasts.filter(F.isnotnull("tn"))
            .groupBy("product_id")
            .agg(F.max("tn").alias("tn"))
        )
        progress = _add_missing_columns(deduped_df.withColumn("model", F.lit(IMPORTED)))
        if self._is_current():
            progress = progress.unionByName(
                self._computed().join(deduped_df, "product_id", "left_anti")
            )
        self.save(progress)

    def work_list(
        self, targets: DataFrame, restart: bool = False, with_adopted: bool = True
    ) -> DataFrame:
        """Join the already distinct ``targets`` to their saved results and add a ``pending`` flag.

        All targets are pending if ``restart`` is set or there is no complete, up-to-date checkpoint.
        """
        if restart or not self._is_current():
            work_df = targets.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in _COLUMN_TYPES.items()}
            )
        else:
            work_df = targets.join(
                self._saved() if with_adopted else self._computed(),
                "product_id",
                "left",
            )
        return work_df.withColumn("pending", F.isnull("tn"))
