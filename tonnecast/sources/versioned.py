"""Versioned Parquet tables with atomic replace and upsert operations.

Each write goes to new ``version=`` folders and becomes visible once a commit record references them.
Files are never overwritten, so a table can be rebuilt from a query on itself, and an interrupted job
leaves the previous version readable. Only one writer per table is supported at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonnecast.sources import files


def new_version_id() -> str:
    return f"v{uuid.uuid4().hex}"


class CommitLog:
    """A log of sequentially numbered JSON commit records. The latest describes the folder's current contents."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = files.join(folder, "_commits")

    def _path(self, commit_id: int) -> str:
        return files.join(self._folder, f"{commit_id:010d}.json")

    def _count(self) -> int:
        """Count commits by exponential search. IDs are contiguous from 1, so no directory listing is needed."""

        def is_missing(commit_id: int) -> bool:
            return not files.exists(self._spark, self._path(commit_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def latest(self) -> dict | None:
        count = self._count()
        return files.read_json(self._spark, self._path(count)) if count else None

    def append(self, record: dict) -> None:
        """Append a record atomically by writing a temporary file and renaming it."""
        temp_path = files.join(self._folder, f"{new_version_id()}.draft")
        files.write_json(self._spark, temp_path, record)
        files.rename(self._spark, temp_path, self._path(self._count() + 1))


class VersionedTable:
    """An optionally partitioned Parquet table with atomic writes."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = list(partition_by)
        self._log = CommitLog(spark, self.path)
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether a committed version exists. Partial writes are ignored."""
        return self._log.latest() is not None

    def folders(self) -> list[str]:
        """Return the current version's data folders, relative to the table path."""
        record = self._log.latest()
        return record["folders"] if record else []

    def notes(self) -> dict:
        """Return the latest commit's metadata, such as the parameters that produced the data."""
        return (self._log.latest() or {}).get("notes") or {}

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes, which can be cleaned up when the table is idle."""
        return sorted(set(self._version_folders("*")) - set(self.folders()))

    def clear_own_superseded(self) -> None:
        """Delete superseded folders written by this instance, so long-running streams do not accumulate them."""
        for folder in self._written - set(self.folders()):
            files.remove_own_folder(self.spark, files.join(self.path, folder))
            self._written.remove(folder)

    def read(self) -> DataFrame:
        record = self._log.latest()
        if record is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self._load(record)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(schema, [])

    def replace(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Create or replace the entire table and return its stored contents."""
        return self._commit(df.schema, self._write(df), notes)

    def replace_partitions(
        self, df: DataFrame, covering: Iterable[str] = (), notes: dict | None = None
    ) -> DataFrame:
        """Replace the partitions present in ``df`` without rewriting the others.

        Partitions listed in ``covering``, such as ``period=2019-01-01``, are replaced even if
        ``df`` has no rows for them.
        """
        new_folders = self._write(df)
        replaced_partitions = {*covering, *map(_partition_of, new_folders)}
        retained_folders = [
            folder
            for folder in self.folders()
            if _partition_of(folder) not in replaced_partitions
        ]
        return self._commit(df.schema, retained_folders + new_folders, notes)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Update rows that match ``changes`` on ``keys`` and insert the rest.

        ``changes`` must have unique, non-null keys. It is read more than once, so it should be cached
        or materialized. Only the affected partitions are read and rewritten. The operation is idempotent.
        """
        if not set(self.partition_by) <= set(keys):
            raise ValueError("the keys must include the partition columns")
        merged_df = changes
        if self.folders():
            unchanged_df = self.partitions_of(changes).join(
                changes, list(keys), "left_anti"
            )
            merged_df = changes.unionByName(unchanged_df)
        if self.partition_by:
            merged_df = merged_df.hint("rebalance", *self.partition_by)
        return self.replace_partitions(merged_df)

    def partitions_of(self, changes: DataFrame) -> DataFrame:
        """Read only the partitions present in ``changes``."""
        stored_df = self.read()
        for column in self.partition_by:
            # Collects at most one value per partition. Filtering on literals guarantees partition pruning.
            partition_values = [
                row[column] for row in changes.select(column).distinct().collect()
            ]
            stored_df = stored_df.filter(F.col(column).isin(partition_values))
        return stored_df

    def _write(self, df: DataFrame) -> list[str]:
        version = new_version_id()
        if self.partition_by:
            writer = df.withColumn("version", F.lit(version)).write.mode("append")
            writer.partitionBy(*self.partition_by, "version").parquet(self.path)
        else:
            df.write.parquet(files.join(self.path, f"version={version}"))
        new_folders = self._version_folders(version)
        self._written.update(new_folders)
        return new_folders

    def _version_folders(self, version: str) -> list[str]:
        path_segments = [f"{column}=*" for column in self.partition_by] + [
            f"version={version}"
        ]
        return files.glob_paths(self.spark, self.path, "/".join(path_segments))

    def _commit(
        self, schema: StructType, folders: list[str], notes: dict | None = None
    ) -> DataFrame:
        record = {
            "schema": schema.jsonValue(),
            "folders": sorted(folders),
            "notes": notes,
        }
        self._log.append(record)
        return self._load(record)

    def _load(self, record: dict) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        paths = [files.join(self.path, folder) for folder in record["folders"]]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*paths)
        return df.select(*schema.names) if self.partition_by else df.drop("version")


def _partition_of(folder: str) -> str:
    return folder.rpartition("/")[0]
