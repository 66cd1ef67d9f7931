"""Storage for forecast runs, partitioned by experiment and variant."""

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.sources.versioned import VersionedTable

# A folder name is a sanitized prefix plus a hash of the full name. This makes it a valid file name that never
# parses as a number, and names that differ only in case do not collide on case-insensitive file systems.
_UNSAFE = "[^A-Za-z0-9_]+"
_READABLE_LENGTH = 64
_DIGEST_LENGTH = 32

FOLDER_COLUMNS = {"experiment": "experiment_folder", "variant": "variant_folder"}


def folder_name(name: str) -> str:
    prefix = re.sub(_UNSAFE, "-", name)[:_READABLE_LENGTH]
    return f"{prefix}~{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def _folder_name_column(column: str) -> Column:
    prefix = F.substring(F.regexp_replace(column, _UNSAFE, "-"), 1, _READABLE_LENGTH)
    return F.concat_ws("~", prefix, F.substring(F.sha2(column, 256), 1, _DIGEST_LENGTH))


def run_folder(experiment: str, variant: str) -> str:
    """Return a run's partition path, relative to a store or a folder of forecast files."""
    partition_values = zip(FOLDER_COLUMNS.values(), (experiment, variant))
    return "/".join(
        f"{column}={folder_name(name)}" for column, name in partition_values
    )


def with_run_folders(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumns(
        {
            folder_col: _folder_name_column(name_col)
            for name_col, folder_col in FOLDER_COLUMNS.items()
        }
    )


class RunStore:
    """A forecast store with one partition per run. Rewriting a run replaces only its own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, list(FOLDER_COLUMNS.values()))

    def write_runs(self, forecasts: DataFrame) -> None:
        """Overwrite every run present in ``forecasts``, which has columns ``experiment, variant, product_id, tn``."""
        self.table.replace_partitions(self._rows(forecasts))

    def write_run(self, forecast: DataFrame, experiment: str, variant: str) -> None:
        """Overwrite one run with the ``product_id, tn`` rows of ``forecast``, even if it is empty."""
        labeled_df = forecast.withColumns(
            {"experiment": F.lit(experiment), "variant": F.lit(variant)}
        )
        self.table.replace_partitions(
            self._rows(labeled_df), covering=[run_folder(experiment, variant)]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*FOLDER_COLUMNS.values())

    @staticmethod
    def _rows(forecasts: DataFrame) -> DataFrame:
        return with_run_folders(forecasts.select(*FOLDER_COLUMNS, "product_id", "tn"))
