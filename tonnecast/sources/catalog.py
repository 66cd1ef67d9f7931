"""Catalog tables, bucketed so that per-series operations need no shuffle.

Every table is external and every write goes to a new directory, so a table can be replaced from a query on
itself, a failed write leaves the table unchanged, and replacing a table deletes no files.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tonnecast.session import get_shuffle_partitions
from tonnecast.sources import files

_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket columns (``keys``), sort columns (``order``) and bucket count. 0 means one per shuffle partition."""

    keys: Sequence[str]
    order: Sequence[str] = ()
    buckets: int = 0


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"{name!r} is not a table name")
    return ".".join(f"`{part}`" for part in name.split("."))


def _check_name_available(spark: SparkSession, name: str, replace: bool) -> None:
    if not spark.catalog.tableExists(_quote_identifier(name)):
        return
    if not replace:
        raise ValueError(f"there is a table {name} already; ask for it to be replaced")
    if spark.catalog.getTable(_quote_identifier(name)).tableType not in (
        "EXTERNAL",
        "TEMPORARY",
    ):
        raise ValueError(
            f"replacing {name} would delete what the catalog itself keeps; drop it first"
        )


def _promote_staging_table(
    spark: SparkSession, staging_name: str, name: str
) -> DataFrame:
    if not spark.catalog.dropTempView(name):
        spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
    spark.sql(
        f"ALTER TABLE {_quote_identifier(staging_name)} RENAME TO {_quote_identifier(name)}"
    )
    return spark.table(_quote_identifier(name))


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def save_table(
    df: DataFrame,
    name: str,
    parent: str,
    bucket_spec: BucketSpec | None = None,
    replace: bool = False,
) -> DataFrame:
    """Save ``df`` as the table ``name`` in a new directory under ``parent``, and return the table.

    Raises before writing if a table or view with that name exists, unless ``replace`` is set.
    """
    spark = df.sparkSession
    staging_name = unique_name(name)
    folder = files.unique_path(parent, name)
    _check_name_available(spark, name, replace)
    writer = df.write
    if bucket_spec:
        keys = list(bucket_spec.keys)
        sort_cols = list(dict.fromkeys([*keys, *bucket_spec.order]))
        bucket_spec = BucketSpec(
            keys, sort_cols, bucket_spec.buckets or get_shuffle_partitions(spark)
        )
        # Buckets and partitions use the same hash, so each task writes one file.
        writer = (
            df.repartition(bucket_spec.buckets, *keys)
            .write.bucketBy(bucket_spec.buckets, keys)
            .sortBy(sort_cols)
        )
    writer.saveAsTable(
        _quote_identifier(staging_name),
        "parquet",
        path=files.qualify_path(spark, folder),
    )
    metadata = {
        "columns": df.schema.toNullable().toDDL(),
        "clustering": bucket_spec and asdict(bucket_spec),
    }
    files.write_json(spark, files.join(folder, _METADATA_FILE), metadata)
    return _promote_staging_table(spark, staging_name, name)


def register_table(
    spark: SparkSession, name: str, folder: str, replace: bool = False
) -> DataFrame:
    """Register a table saved by another application as ``name``, with its bucketing. No data is read or moved."""
    _check_name_available(spark, name, replace)
    metadata = files.read_json(spark, files.join(folder, _METADATA_FILE))
    staging_name = unique_name(name)
    bucket_clause = ""
    if bucket_spec := metadata["clustering"]:
        keys, sort_cols = (
            ", ".join(map(_quote_identifier, bucket_spec[field]))
            for field in ("keys", "order")
        )
        bucket_clause = f"CLUSTERED BY ({keys}) SORTED BY ({sort_cols}) INTO {bucket_spec['buckets']:d} BUCKETS"
    statement = f"CREATE TABLE {_quote_identifier(staging_name)} ({metadata['columns']}) USING parquet {bucket_clause} LOCATION :folder"
    spark.sql(statement, {"folder": files.qualify_path(spark, folder)})
    return _promote_staging_table(spark, staging_name, name)


def read_bucket_spec(spark: SparkSession, folder: str) -> BucketSpec | None:
    """Return the bucket spec of the table saved in ``folder``, or None if it is not bucketed."""
    bucket_spec = files.read_json(spark, files.join(folder, _METADATA_FILE))[
        "clustering"
    ]
    return bucket_spec and BucketSpec(**bucket_spec)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's current storage location."""
    return (
        spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(name)}")
        .filter("col_name = 'Location'")
        .collect()[-1]
        .data_type
    )
