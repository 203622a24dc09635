"""Relational database sink and source over JDBC.

The sink inserts rows in fixed-size batches (one round trip per batch, the
last batch partial); the source reads selected columns split into ranges of
a numeric column so that several tasks read in parallel.  Both need the
database's JDBC driver on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows sent per INSERT batch.
BATCH_ROWS = 200_000
# Column types for the employee table, so strings are VARCHAR(255) rather
# than the driver's default large-object type.
EMPLOYEE_COLUMN_TYPES = (
    "employee_id BIGINT, first_name VARCHAR(255), last_name VARCHAR(255), employee_department INTEGER, "
    "boss BIGINT, salary DECIMAL(10,2), employee_city VARCHAR(255)"
)


def write_batched(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_rows: int = BATCH_ROWS, column_types: str | None = None, writers: int | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_rows`` rows per writer task."""
    w = df.coalesce(writers) if writers else df
    writer = w.write.mode("append").option("batchsize", batch_rows)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_parallel(spark: SparkSession, url: str, table: str, columns: list[str], partition_column: str,
                  lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``columns`` of ``table`` split into ``partitions`` ranges of ``partition_column``.

    Rows outside [lower, upper] are still read (by the first and last range);
    the bounds only shape the split.
    """
    source = f"(SELECT {', '.join(columns)} FROM {table}) src"
    return spark.read.jdbc(
        url, source, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def id_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of ``column``, for choosing read ranges."""
    row = df.selectExpr(f"min({column})", f"max({column})").first()
    return int(row[0] or 0), int(row[1] or 0)
