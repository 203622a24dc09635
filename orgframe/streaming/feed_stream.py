"""Feed jobs over deliveries that keep arriving.

The input is a folder of delivered staff files stored as line tables
(``file_name, received_at, line_no, line``), one Parquet folder per delivery,
as the lake lands them.  Spark's file stream source picks up new deliveries
in arrival order; every job keeps its progress (and any aggregation state) in
a checkpoint folder, so a stopped job resumes where it left off without
double counting, and each output is written idempotently per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgframe.operators import hierarchy
from orgframe.operators.feed import department_lookup, departments_from_lines
from orgframe.operators.loading import (
    REASON_CONFLICT, REASON_ORPHAN, employee_rows, quarantined_lines, records_by_id, typed_lines,
)
from orgframe.operators.sizing import computed_side
from orgframe.runtime import cut_lineage
from orgframe.schemas import EMPLOYEE_COLUMNS
from orgframe.sources import feeds as src
from orgframe.sources.datasets import path_exists

LINE_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming frame of delivered lines, oldest delivery first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# ------------------------------------------------------ department headcount

def department_headcount(lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Running records and distinct ids per department field; each batch writes only what it holds.

    A batch's number of records of each (department, id) goes to
    ``out/batch=<id>``, and :func:`read_headcount` adds the batches up.  A
    replayed batch replaces its folder, so nothing counts twice, and no state
    has to be kept in memory between batches.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("department", "id").agg(F.count(F.lit(1)).alias("records"))
        counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    records = src.feed_records(lines, keep=("file_name", "line_no"))
    return _run(records.writeStream.foreachBatch(keep), checkpoint, once)


def read_headcount(spark: SparkSession, out: str) -> DataFrame:
    """``department``, ``records`` and ``distinct_ids`` after the last batch."""
    people = spark.read.parquet(out).groupBy("department", "id").agg(F.sum("records").alias("records"))
    return people.groupBy("department").agg(
        F.sum("records").cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("distinct_ids")
    )


# ------------------------------------------------------- outside-city count

def outside_city_count(lines: DataFrame, department_feed: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Running count of records whose city differs from their (known) department's city."""
    dept_lines = src.department_lines(department_feed)
    depts = departments_from_lines(dept_lines)
    lookup = department_lookup(dept_lines).join(depts.select("department_id", "department_city"), "department_id")
    records = src.feed_records(lines, keep=("file_name", "line_no"))
    # Put together once, not in every batch.
    lookup = F.broadcast(cut_lineage(lookup.withColumnRenamed("department_name", "department")))
    matched = records.join(lookup, "department")
    counts = matched.filter(F.col("city") != F.col("department_city")).groupBy().agg(F.count(F.lit(1)).alias("outside"))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_result(out)), checkpoint, once)


def read_outside_count(spark: SparkSession, out: str) -> DataFrame:
    """The latest count; zero before any record arrived."""
    if not path_exists(spark, out):
        return spark.range(1).select(F.lit(0).cast("bigint").alias("outside"))
    return spark.read.parquet(out).select(F.col("outside").cast("bigint"))


# ------------------------------------------------------------- quarantine

def quarantine_lines(lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Append malformed data lines (not seven fields) to a Parquet table.

    The file sink records committed batches in its own log, so a restart
    neither loses nor repeats rows.
    """
    bad = src.bad_field_lines(lines).select("file_name", "line_no", F.col("n_fields").cast("int"), "line")
    return _run(bad.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, once)


# ------------------------------------------------------------------ import

LOADED, WAITING, CONFLICTED = STANDINGS = ("loaded", "waiting", "conflicted")
PEOPLE_SCHEMA = "employee_id bigint, boss_id bigint, standing string, batch bigint"
RECORD_SCHEMA = (
    "employee_id bigint, id string, first_name string, last_name string, department string, city string, boss string, salary string, "
    "boss_id bigint, salary_value decimal(10,2), employee_department int, conflicted boolean, batch bigint"
)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest(people: DataFrame) -> DataFrame:
    """Each person's boss, newest standing and the batch in which the person ``arrived``.

    Batch and standing are packed into one number, so that the aggregate only
    holds numbers.  A person's boss never changes before a conflict.
    """
    rank = F.array_position(F.array(*map(F.lit, STANDINGS)), F.col("standing"))
    newest = F.max(F.col("batch") * (len(STANDINGS) + 1) + rank) % (len(STANDINGS) + 1)
    found = people.groupBy("employee_id").agg(F.min("boss_id").alias("boss_id"), newest.cast("int").alias("rank"), F.min("batch").alias("arrived"))
    return found.withColumn("standing", F.element_at(F.array(*map(F.lit, STANDINGS)), F.col("rank"))).drop("rank")


def _loaded_below(people: DataFrame, bosses: DataFrame) -> DataFrame:
    """Ids of loaded people whose chain of bosses leads to ``bosses``; a round for each level."""
    reports = people.where(F.col("standing") == LOADED).select("employee_id", "boss_id")
    frontier, found = bosses, bosses
    while frontier.limit(1).count():
        below = reports.join(frontier.select(F.col("employee_id").alias("boss_id")), "boss_id", "left_semi").select("employee_id")
        frontier = cut_lineage(below.join(found, "employee_id", "left_anti"))
        found = found.unionByName(frontier)
    return found.join(bosses, "employee_id", "left_anti")


def _differing(now: DataFrame, records: DataFrame) -> DataFrame:
    """Ids in ``now`` whose earlier ``records`` hold other fields."""
    again = computed_side(now.select("employee_id", F.struct(*src.STAFF_FIELDS).alias("again")))
    differs = F.struct(*(records[c] for c in src.STAFF_FIELDS)) != F.col("again")
    return records.join(again, "employee_id").where(differs).select("employee_id").distinct()


def changed_people(people: DataFrame, records: DataFrame, now: DataFrame) -> DataFrame:
    """``employee_id``, ``boss_id`` and ``standing`` of those whose standing changes when the records ``now`` come in.

    ``people`` holds all earlier changes and ``records`` all earlier records.
    An id that gets a second, differing record is conflicted from then on,
    and loaded people below it wait again.  New people, and those who already
    wait, are loaded if their chain of bosses stays among themselves and
    loaded people.  Only numbers and standings are moved; whole records are
    compared just for ids that come again.
    """
    state = cut_lineage(_latest(people))
    was = state.select("employee_id", F.col("standing").alias("was"))
    again = now.where("NOT conflicted").join(was.where(F.col("was") != CONFLICTED), "employee_id", "left_semi")
    differing = _differing(again, records).withColumn("differs", F.lit(True))
    news = now.select("employee_id", "boss_id", "conflicted").join(was, "employee_id", "left").join(differing, "employee_id", "left").select(
        "employee_id", "boss_id", F.col("was").isNull().alias("is_new"),
        (F.col("conflicted") & ~F.col("was").eqNullSafe(CONFLICTED) | F.col("differs").isNotNull()).alias("broken"),
    )
    news = cut_lineage(news.where("is_new OR broken"))
    broken = news.where("broken").select("employee_id", "boss_id")
    fallen = cut_lineage(_loaded_below(state, news.where("broken AND NOT is_new").select("employee_id")))

    waited = state.where(F.col("standing") == WAITING).join(broken, "employee_id", "left_anti")
    pool = cut_lineage(news.where("NOT broken").select("employee_id", "boss_id", F.lit(None).cast("string").alias("was")).unionByName(
        waited.select("employee_id", "boss_id", F.col("standing").alias("was"))
    ))
    gone = fallen.unionByName(broken.select("employee_id"))
    held = state.where(F.col("standing") == LOADED).join(gone, "employee_id", "left_anti").select(
        F.col("employee_id").alias("boss_id"), F.lit(True).alias("held")
    )
    nodes = pool.join(held, "boss_id", "left").select("employee_id", F.when(F.col("held").isNull(), F.col("boss_id")).alias("boss_id"))
    orphan_ids = hierarchy.orphans(cut_lineage(nodes)).withColumn("standing", F.lit(WAITING))
    resolved = pool.join(orphan_ids, "employee_id", "left").withColumn("standing", F.coalesce("standing", F.lit(LOADED)))
    return (
        resolved.where(~F.col("was").eqNullSafe(F.col("standing"))).drop("was")
        .unionByName(broken.withColumn("standing", F.lit(CONFLICTED)))
        .unionByName(state.join(fallen, "employee_id", "left_semi").select("employee_id", "boss_id", F.lit(WAITING).alias("standing")))
    )


def import_stream(spark: SparkSession, lines: DataFrame, department_feed: DataFrame, root: str, checkpoint: str, once: bool = True):
    """Continuously import deliveries into employee and quarantine tables.

    Each micro-batch writes its typed lines to ``root/lines/batch=<id>``, one
    record for each id in them to ``root/records/batch=<id>``, and the
    standing of only those people for whom it changes to
    ``root/people/batch=<id>``.  A batch that is replayed after a failure
    looks only at earlier batches and replaces its own folders.  People wait
    until their boss's delivery lands.  The department table is written once.
    :func:`latest_import` puts the tables together.
    """
    dept_lines = src.department_lines(department_feed)
    departments = departments_from_lines(dept_lines)
    if not path_exists(spark, f"{root}/department"):
        departments.write.mode("overwrite").parquet(f"{root}/department")

    def process(batch: DataFrame, batch_id: int) -> None:
        own = f"{root}/lines/batch={batch_id}"
        typed_lines(src.data_lines(batch), dept_lines).write.mode("overwrite").parquet(own)
        people = _stored(spark, f"{root}/people", PEOPLE_SCHEMA).where(F.col("batch") < batch_id)
        arrived = records_by_id(spark.read.parquet(own).where("reason IS NULL"))
        arrived.write.mode("overwrite").parquet(f"{root}/records/batch={batch_id}")
        records = _stored(spark, f"{root}/records", RECORD_SCHEMA)
        changes = changed_people(people, records.where(F.col("batch") < batch_id), records.where(F.col("batch") == batch_id))
        changes.write.mode("overwrite").parquet(f"{root}/people/batch={batch_id}")
        done = spark.createDataFrame([(batch_id,)], "finished bigint")
        done.coalesce(1).write.mode("overwrite").parquet(f"{root}/finished/{batch_id}")

    return _run(lines.writeStream.foreachBatch(process), checkpoint, once)


def latest_import(spark: SparkSession, root: str, table: str = "employee") -> DataFrame:
    """The ``employee`` or ``quarantine`` table after the last completed micro-batch of :func:`import_stream`.

    A batch counts once its marker is written, after all else.
    """
    finished = spark.read.parquet(f"{root}/finished/*").agg(F.max("finished")).first()[0]
    people = _latest(_stored(spark, f"{root}/people", PEOPLE_SCHEMA).where(F.col("batch") <= finished))
    if table == "employee":
        loaded = people.where(F.col("standing") == LOADED).select("employee_id", F.col("arrived").alias("batch"))
        records = _stored(spark, f"{root}/records", RECORD_SCHEMA)
        return employee_rows(records.join(loaded, ["employee_id", "batch"], "left_semi")).select(*EMPLOYEE_COLUMNS)
    why = F.when(F.col("standing") == WAITING, REASON_ORPHAN).when(F.col("standing") == CONFLICTED, REASON_CONFLICT)
    typed = spark.read.parquet(f"{root}/lines").where(F.col("batch") <= finished)
    return quarantined_lines(typed, people.select("employee_id", why.alias("why")).where("why IS NOT NULL"))
