"""Department and staff CSV feeds, read line by line.

A feed is handled as a table of physical lines: ``(file_name, line_no, line)``
for staff deliveries and ``(line_no, line)`` for the department file.  That is
the form the lake keeps them in, and :func:`read_feed_files` produces the same
form from ``.csv`` / ``.csv.gz`` files.  Parsing follows the loader's rules:
line 1 of each file is a header and is skipped, one trailing carriage return is
removed, and a line is split at every comma with no quoting and no trimming.
Empty fields stay empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgframe.functions.text import strip_one_cr

# Field names of a staff feed record, in file order.
STAFF_FIELDS = ("id", "first_name", "last_name", "department", "city", "boss", "salary")
# Field names of a department feed line, in file order.
DEPARTMENT_FIELDS = ("department_name", "department_city")
# Lines of one delivered file that a task writes, about 60 MB of text.
LINES_A_TASK = 1_000_000


def fail_unless(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Keep every row, but fail the job at the first row where ``ok`` is false.

    The check is a filter, so Catalyst cannot prune it away with unused
    columns, and it runs inside the tasks that already read the rows.
    """
    return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def split_fields(text="text") -> Column:
    """Split at every comma, keeping empty and trailing empty fields."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, ",", -1)


def feed_lines(staff_feed: DataFrame) -> DataFrame:
    """Every staff line with its cleaned text, field list and line kind."""
    return (
        staff_feed.withColumn("text", strip_one_cr("line"))
        .withColumn("fields", split_fields("text"))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("is_header", F.col("line_no") == 1)
        .withColumn("is_blank", F.col("text") == "")
    )


def spread_by_file(lines: DataFrame) -> DataFrame:
    """Gathers each delivered file's lines for writing, a long file's over several tasks."""
    return lines.repartition("file_name", F.floor(F.col("line_no") / LINES_A_TASK))


def data_lines(staff_feed: DataFrame) -> DataFrame:
    """Lines after each file's header that are not blank."""
    return feed_lines(staff_feed).filter(~F.col("is_header") & ~F.col("is_blank"))


def _unpack(df: DataFrame, names, keep) -> DataFrame:
    return df.select(*keep, *[F.col("fields").getItem(i).alias(n) for i, n in enumerate(names)])


def feed_records(staff_feed: DataFrame, strict: bool = False, keep=("file_name", "received_at", "line_no", "line")) -> DataFrame:
    """Data lines with exactly seven fields, unpacked by position.

    With ``strict`` a line with any other field count fails the job instead
    of being left out.
    """
    lines = data_lines(staff_feed)
    if strict:
        lines = fail_unless(
            lines,
            F.col("n_fields") == len(STAFF_FIELDS),
            F.concat(F.lit("staff feed line without 7 fields: "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")),
        )
    else:
        lines = lines.filter(F.col("n_fields") == len(STAFF_FIELDS))
    return _unpack(lines, STAFF_FIELDS, keep)


def bad_field_lines(staff_feed: DataFrame) -> DataFrame:
    """Data lines whose field count is not seven: file_name, line_no, n_fields, line."""
    return data_lines(staff_feed).filter(F.col("n_fields") != len(STAFF_FIELDS)).select(
        "file_name", "line_no", "n_fields", "line"
    )


def department_lines(department_feed: DataFrame, skip_blank: bool = True) -> DataFrame:
    """Department data lines numbered 1..n in file order; a line without two fields fails the job.

    The numbering window has no partition key, which is acceptable because
    the department file is a small dimension that does not grow with the data.
    """
    lines = department_feed.filter(F.col("line_no") > 1).withColumn("text", strip_one_cr("line"))
    if skip_blank:
        lines = lines.filter(F.col("text") != "")
    lines = lines.withColumn("fields", split_fields("text"))
    lines = fail_unless(
        lines,
        F.size("fields") == len(DEPARTMENT_FIELDS),
        F.concat(F.lit("department feed line without 2 fields: "), F.col("line_no").cast("string")),
    )
    numbered = lines.withColumn("department_id", F.row_number().over(Window.orderBy("line_no")).cast("int"))
    return _unpack(numbered, DEPARTMENT_FIELDS, ("line_no", "department_id"))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV or gzipped CSV files as a line table ``(file_name, received_at, line_no, line)``.

    Lines are split on ``\\n`` only, so a carriage return stays in the text
    as it does in the stored feed.  A gzip file is read by one task; plain
    files are split across tasks.  Line numbers come from each row's position
    inside its split plus the line count of the file's earlier splits (a small
    per-split table), so a large file is never numbered by a single task.
    ``received_at`` is the file's modification time.
    """
    from orgframe.operators.sizing import broadcast_if_small

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(broadcast_if_small(splits), ["file_name", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file_name", "received_at", line_no.alias("line_no"), "line")


def read_department_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the department CSV file as ``(line_no, line)``."""
    return read_feed_files(spark, path).select("line_no", "line")
