"""Session-level helpers: work folders for written tables and lineage cuts."""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "orgframe.work.dir"
# Rows of a few numbers that a task of an iterative job should get.
ROWS_A_TASK = 250_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session.  Only a local session
    may leave it unset: the warehouse folder is then used and registered as
    the checkpoint folder, so that ``DataFrame.checkpoint()`` works.  On a
    cluster that folder may lie on one machine's disk, so the job fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_orgframe_checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables a job writes, unique to this call.

    ``orgframe.work.dir`` overrides the location; otherwise it lies in the
    shared checkpoint folder, which every executor can reach.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or (shared_dir(spark) + "/orgframe-work")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Applies ``settings`` to what runs inside, then restores the session's own."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[int]:
    """Keeps shuffled tasks small while tables of about ``rows`` rows of numbers are joined; gives the number of partitions.

    Such rows are compact when shuffled but take many times that in the
    sorters and hash maps of a join.  Adaptive execution judges by the
    shuffled size and would merge them into one task for each core, whose
    memory then grows with the table.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_A_TASK))
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }
    with session_settings(spark, settings):
        yield partitions


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used inside iterative jobs so that plans do not grow with each round and
    a lost executor does not force recomputation from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
