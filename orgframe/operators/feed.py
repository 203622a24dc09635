"""Operators over parsed staff feed records and department lines.

Records come from :func:`orgframe.sources.feeds.feed_records`: one row per
data line with exactly seven text fields.  Ids and bosses are compared as
integers where noted (so ``07`` equals ``7``) and as text elsewhere, each as
the loader step it mirrors did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.functions.text import (
    PADDED_DIGITS,
    digits_to_long,
    is_digits,
    normalize_city,
    salary_is_valid,
    salary_value,
)
from orgframe.operators.sizing import broadcast_if_small
from orgframe.runtime import cut_lineage
from orgframe.sources.feeds import fail_unless

ROOT, MANAGER, WORKER = 0, 1, 2


def _where(file_name: str = "file_name", line_no: str = "line_no") -> Column:
    return F.concat(F.col(file_name), F.lit(":"), F.col(line_no).cast("string"))


# ----------------------------------------------------------- projections

def fill_missing_boss(records: DataFrame) -> DataFrame:
    """boss becomes the record's own id where it is empty (text, unchanged otherwise)."""
    return records.select(
        "file_name", "line_no", "id", F.when(F.col("boss") == "", F.col("id")).otherwise(F.col("boss")).alias("boss")
    )


def update_where(records: DataFrame, column: str = "boss", predicate: Column | None = None, value: Column | None = None) -> DataFrame:
    """Conditional rewrite of one column, everything else unchanged.

    The default rewrite is the staging update: an empty boss takes the id.
    """
    predicate = (F.col("boss") == "") if predicate is None else predicate
    value = F.col("id") if value is None else value
    out = records.withColumn(column, F.when(predicate, value).otherwise(F.col(column)))
    return out.select("file_name", "line_no", "id", "boss", "salary")


def project_employee(records: DataFrame) -> DataFrame:
    """Feed fields renamed and reordered to the employee table order (city last)."""
    return records.select(
        F.col("id").alias("employee_id"), "first_name", "last_name", "department", "boss", "salary",
        F.col("city").alias("employee_city"),
    )


def is_root_text() -> Column:
    return (F.col("boss") == "") | (F.col("boss") == F.col("id"))


def is_root_int() -> Column:
    return (F.col("boss") == "") | (digits_to_long("boss") == digits_to_long("id"))


def filter_roots(records: DataFrame) -> DataFrame:
    """Records of root employees: boss empty or equal to the id as integers."""
    return records.filter(is_digits("id") & is_root_int()).select("file_name", "line_no", "id", "boss")


# ----------------------------------------------------------------- tiers

def _kept(records: DataFrame) -> DataFrame:
    return records.filter(is_digits("id")).withColumn("employee_id", digits_to_long("id"))


def referenced_bosses(records: DataFrame) -> DataFrame:
    """Distinct bosses (as integers) named by records with a digit id."""
    return (
        _kept(records)
        .select(digits_to_long("boss").alias("employee_id"))
        .filter(F.col("employee_id").isNotNull())
        .distinct()
    )


def classify_hierarchy(records: DataFrame) -> DataFrame:
    """Tier per record: 0 root, 1 other record whose id is someone's boss, 2 the rest.

    The referenced-boss set is distinct ids, joined back by a shuffle on the
    id; nothing is collected.  A tier is a loading order, not a depth.
    """
    kept = _kept(records).withColumn("root", is_root_int())
    bosses = referenced_bosses(records).withColumn("is_boss", F.lit(True))
    tiered = kept.join(bosses, "employee_id", "left").withColumn(
        "tier",
        F.when(F.col("root"), F.lit(ROOT)).when(F.col("is_boss").isNotNull(), F.lit(MANAGER)).otherwise(F.lit(WORKER)),
    )
    return tiered


def classify_hierarchy_rows(records: DataFrame) -> DataFrame:
    return classify_hierarchy(records).select("file_name", "line_no", "employee_id", F.col("tier").cast("int"))


def union_tiers(records: DataFrame) -> DataFrame:
    """The three tiers as separate frames, concatenated without removing duplicates.

    The feed is classified once and the narrow (file, line, tier) result is
    checkpointed, so the three branches read it instead of parsing and
    joining the feed once per tier.
    """
    cols = ["file_name", "line_no", "tier"]
    tiered = cut_lineage(classify_hierarchy(records).select(cols))
    parts = [tiered.filter(F.col("tier") == t).select(cols) for t in (ROOT, MANAGER, WORKER)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_boss_ids(records: DataFrame) -> DataFrame:
    """Distinct non-empty boss fields, compared as text."""
    return records.filter(F.col("boss") != "").select("boss").distinct()


def except_roots(records: DataFrame) -> DataFrame:
    """Referenced boss ids (text) minus the ids of root records (text comparison)."""
    roots = records.filter(is_root_text()).select(F.col("id").alias("boss"))
    return distinct_boss_ids(records).subtract(roots)


def load_summary(records: DataFrame) -> DataFrame:
    """Counts of roots (boss empty or equal to the id as text), subordinates and all records."""
    return records.agg(
        F.count_if(is_root_text()).alias("roots"),
        F.count_if(~is_root_text()).alias("subordinates"),
        F.count(F.lit(1)).alias("records"),
    )


# ------------------------------------------------------------ departments

def departments_from_lines(lines: DataFrame) -> DataFrame:
    """Department rows from numbered department lines, with the city normalised."""
    return lines.select(
        "department_id", "department_name", normalize_city("department_city").alias("department_city")
    )


def department_lookup(lines: DataFrame) -> DataFrame:
    """Name -> id map where a repeated name resolves to its highest id (the later line)."""
    return broadcast_if_small(lines.groupBy("department_name").agg(F.max("department_id").alias("department_id")))


def lookup_department(records: DataFrame, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Each record with the id of its department name; NULL when unknown, or a failure with ``strict``."""
    lookup = department_lookup(lines).withColumnRenamed("department_name", "department")
    out = records.join(lookup, "department", "left")
    if strict:
        out = fail_unless(out, F.col("department_id").isNotNull(), F.concat(F.lit("unknown department at "), _where()))
    return out


def lookup_correlated(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Department ids the way a correlated scalar subquery resolves them.

    An unknown name gives NULL; a record whose name matches two or more
    department lines fails the job.
    """
    lookup = broadcast_if_small(
        lines.groupBy(F.col("department_name").alias("department")).agg(
            F.max("department_id").alias("department_id"), F.count(F.lit(1)).alias("matches")
        )
    )
    out = records.join(lookup, "department", "left")
    out = fail_unless(
        out,
        F.coalesce(F.col("matches"), F.lit(0)) <= 1,
        F.concat(F.lit("department name matches more than one department at "), _where()),
    )
    return out.select("file_name", "line_no", "department_id")


# ------------------------------------------------------------------ casts

def cast_columns(records: DataFrame) -> DataFrame:
    """Id, boss (own id when empty) and salary cast to table types; any bad value fails the job.

    The checks are row conditions, so they hold whichever columns are read afterwards.
    """
    out = records.withColumn("boss", F.when(F.col("boss") == "", F.col("id")).otherwise(F.col("boss")))

    def whole(field: str) -> Column:
        return F.col(field).rlike(PADDED_DIGITS) & F.trim(F.col(field)).try_cast("bigint").isNotNull()

    for field, valid, rule in (
        ("id", whole("id"), "a whole number"), ("boss", whole("boss"), "a whole number"),
        ("salary", salary_is_valid("salary"), "a whole number of at most 8 digits"),
    ):
        value = F.coalesce(F.col(field), F.lit(""))
        message = F.concat(F.lit(f"{field} is not {rule} at "), _where(), F.lit(": '"), value, F.lit("'"))
        out = fail_unless(out, F.coalesce(valid, F.lit(False)), message)
    return out.select(
        "file_name", "line_no", F.trim(F.col("id")).try_cast("bigint").alias("employee_id"),
        F.trim(F.col("boss")).try_cast("bigint").alias("boss"), salary_value("salary").alias("salary"),
    )


# -------------------------------------------------------- record handling

def latest_by(df: DataFrame, key: str | Column, *keep: str) -> DataFrame:
    """Per key, the row of the latest received file (then larger file name, then line).

    A ``max`` over a struct is a partial (map-side) aggregate, so a key
    repeated in many files is reduced before the shuffle.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    order = F.struct(F.col("received_at"), F.col("file_name"), F.col("line_no"), *[F.col(c).alias(c) for c in keep])
    latest = df.groupBy(key_col.alias("_key")).agg(F.max(order).alias("_r"))
    return latest.select(F.col("_key"), "_r.*")


def dedupe_feed_records(records: DataFrame) -> DataFrame:
    out = latest_by(records, "id", "line")
    return out.select(F.col("_key").alias("id"), "file_name", "line_no", "received_at", "line")


def reconcile_feed_with_table(records: DataFrame, employee: DataFrame) -> DataFrame:
    """Status per feed id (as integer): new, same as some stored row, or changed."""
    kept = records.filter(is_digits("id")).withColumn("employee_id", digits_to_long("id")).filter(F.col("employee_id").isNotNull())
    fields = ["first_name", "last_name", "city", "boss", "salary", "id"]
    latest = latest_by(kept, "employee_id", *fields).withColumnRenamed("_key", "employee_id")
    latest = latest.select(
        "employee_id",
        F.col("first_name").alias("r_first"),
        F.col("last_name").alias("r_last"),
        F.col("city").alias("r_city"),
        F.when(F.col("boss") == "", F.col("employee_id")).otherwise(digits_to_long("boss")).alias("r_boss"),
        salary_value("salary").alias("r_salary"),
    )
    stored = employee.select("employee_id", "first_name", "last_name", "employee_city", "boss", "salary", F.lit(True).alias("stored"))
    joined = latest.join(stored, "employee_id", "left")
    same = (
        (F.col("first_name") == F.col("r_first"))
        & (F.col("last_name") == F.col("r_last"))
        & (F.col("employee_city") == F.col("r_city"))
        & (F.col("boss") == F.col("r_boss"))
        & (F.col("salary") == F.col("r_salary"))
    )
    per_id = joined.groupBy("employee_id").agg(
        F.max(F.col("stored").isNotNull()).alias("known"), F.max(F.coalesce(same, F.lit(False))).alias("same")
    )
    status = F.when(~F.col("known"), F.lit("new")).when(F.col("same"), F.lit("same")).otherwise(F.lit("changed"))
    return per_id.select("employee_id", status.alias("status"))


def feed_file_profile(lines: DataFrame) -> DataFrame:
    """Per delivered file: line counts by kind, CRLF lines and arrival delay in whole days."""
    name_date = F.to_date(F.regexp_extract("file_name", r"staff_([0-9]{8})", 1), "yyyyMMdd")
    data = ~F.col("is_header") & ~F.col("is_blank")
    per_file = lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_blank") & ~F.col("is_header")).alias("blank"),
        F.count_if(data & (F.col("n_fields") != 7)).alias("bad"),
        F.count_if(data & (F.col("n_fields") == 7)).alias("records"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf"),
        F.first(name_date).alias("name_date"),
    )
    delay = F.floor(F.unix_seconds("received_at") / 86400) - F.unix_date("name_date")
    return per_file.select("file_name", "received_at", "lines", "blank", "bad", "records", "crlf", delay.cast("int").alias("delay_days"))


# ---------------------------------------------------------------- export

def valid_record(c_dept_id: str = "employee_department") -> Column:
    return is_digits("id") & salary_is_valid("salary") & F.col(c_dept_id).isNotNull()


def export_rows(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid records in table column order with their tier, bosses first.

    Valid means a digit id, a whole salary of at most 8 digits and a known
    department.  Tiers are computed over the valid records.
    """
    lookup = department_lookup(lines).select(
        F.col("department_name").alias("department"), F.col("department_id").alias("employee_department")
    )
    valid = records.join(lookup, "department", "left").filter(valid_record())
    tiered = classify_hierarchy(valid)
    boss = F.when(F.col("boss") == "", F.col("employee_id")).otherwise(digits_to_long("boss"))
    return tiered.select(
        F.col("tier").cast("int"), "employee_id", "first_name", "last_name",
        F.col("employee_department").cast("int"), boss.alias("boss"), salary_value("salary").alias("salary"),
        F.col("city").alias("employee_city"),
    )


def order_bosses_first(rows: DataFrame) -> DataFrame:
    """Sort by tier then employee id; a range-partitioned global sort, used only for exports."""
    return rows.orderBy("tier", "employee_id")


def stage_rows(lines: DataFrame) -> DataFrame:
    """Staging form of every data line: field count and the first seven fields as text."""
    data = lines.filter(~F.col("is_header") & ~F.col("is_blank"))
    return data.select(
        "file_name", "line_no", F.col("n_fields").cast("int"),
        *[F.get(F.col("fields"), i).alias(f"f{i + 1}") for i in range(7)],
    )

