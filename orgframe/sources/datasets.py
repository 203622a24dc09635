"""Publishing several tables as one dataset, all or nothing.

Parquet has no multi-table transaction.  A dataset is a folder holding one
sub-folder per table, a one-row ``schema_version`` table, and a
``_published`` marker table written last.  Readers trust only folders with
the marker.  A run writes into a folder of its own and renames it into place
at the end, which fails if the target exists by then; a run that fails
removes only its own folder.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_published"


class DatasetExists(RuntimeError):
    """The target dataset folder already exists."""


class DatasetNotPublished(RuntimeError):
    """The dataset folder lacks its publication marker."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def _move_into_place(spark: SparkSession, path: str, target: str) -> None:
    """Renames a folder; unlike a plain rename this never moves it into an existing one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, goal = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(target)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf).rename(source, goal, options)


def version_row(spark: SparkSession, version: str) -> DataFrame:
    """One row: db_version and upgraded_on (now, UTC)."""
    return spark.range(1).select(
        F.lit(version).alias("db_version"), F.current_timestamp().alias("upgraded_on")
    )


def publish(spark: SparkSession, target: str, tables: dict[str, DataFrame], version: str | None = None) -> str:
    """Write every table into a new folder, mark it published last, and rename it to ``target``."""
    target = target.rstrip("/")
    if path_exists(spark, target):
        raise DatasetExists(f"dataset already exists: {target}")
    own = f"{target}.{uuid.uuid4().hex}"
    try:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{own}/{name}")
        if version is not None:
            version_row(spark, version).coalesce(1).write.mode("errorifexists").parquet(f"{own}/schema_version")
        stamp = datetime.datetime.now(datetime.timezone.utc).isoformat()
        spark.createDataFrame([(sorted(tables), version, stamp)], "tables array<string>, db_version string, published_at string") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{own}/{MARKER}")
        if path_exists(spark, target):
            raise DatasetExists(f"dataset already exists: {target}")
        _move_into_place(spark, own, target)
    except BaseException:
        _remove_own(spark, own)
        raise
    return target


def is_published(spark: SparkSession, target: str) -> bool:
    return path_exists(spark, f"{target.rstrip('/')}/{MARKER}")


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read one table of a published dataset."""
    if not is_published(spark, target):
        raise DatasetNotPublished(f"dataset not published: {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{table}")
