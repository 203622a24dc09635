"""Recognising the people of a second register among stored employees.

A record and a stored person are the same if salary and department agree and
first and last name each differ by one character at most.  Two names that
close share the first or the second half of either, so candidates meet by an
equi-join on salary, department and such a half of the last name; no pair
that matches is missed, and none is formed merely because many people share a
department or a salary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.functions.names import strip_accents
from orgframe.runtime import cut_lineage


def plain_name(name: str) -> Column:
    """A name without case, accents and outer spaces; NULL reads as empty."""
    return F.translate(F.lower(strip_accents(F.trim(F.coalesce(F.col(name), F.lit(""))))), "ø", "o")


def spellings(name: str, longer: tuple[int, ...] = (-1, 0, 1)) -> Column:
    """Both halves of the name, as every name that differs by one character at most has at least one of them.

    Where a name of n characters is cut in two, a change leaves one half as
    it is, at the start or at the end of the other name.  ``longer`` lists
    how much longer the names may be whose halves are looked for: 0 gives the
    name's own.
    """
    text, halves = F.col(name), []
    for more in longer:
        size = F.length(text) + more
        start = F.floor(size / 2).cast("int")
        halves += [F.concat(size, F.lit("<"), F.left(text, start)), F.concat(size, F.lit(">"), F.right(text, size - start))]
    return F.array_distinct(F.array(*halves))


def fitting_people(records: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Distinct pairs of ``record_id`` and the ``employee_id`` of a person that fits it.

    ``records`` has ``record_id``, ``first_name``, ``last_name``, ``department``
    (a name) and ``salary``.  A NULL salary fits nobody.
    """
    # Names of departments may repeat; the smallest id stands for the name and is all that is moved of it.
    named = department.groupBy(F.col("department_name").alias("department")).agg(F.min("department_id").alias("home"))
    homes = department.select("department_id", F.col("department_name").alias("department")).distinct().join(named, "department")
    stored = employee.join(homes, F.col("employee_department") == F.col("department_id"))

    def spelled(people: DataFrame, key: str, *longer: int) -> DataFrame:
        plain = people.where("salary IS NOT NULL").select(
            key, "home", "salary", plain_name("first_name").alias(f"{key}_first"), plain_name("last_name").alias(f"{key}_last")
        )
        # The names themselves are compared below, so a hash of the half will do.
        half = F.explode(F.transform(spellings(f"{key}_last", longer), lambda s: F.hash(s)))
        return plain.withColumn("half", half)

    # Spark judges a side by the table it comes from and might broadcast it, though every name stands in it several times.
    known = spelled(stored, "employee_id", 0).hint("merge")
    met = spelled(records.join(named, "department"), "record_id", -1, 0, 1).join(known, ["salary", "home", "half"])
    close = (F.levenshtein(f"record_id_{part}", f"employee_id_{part}") <= 1 for part in ("first", "last"))
    return met.where(next(close) & next(close)).select("record_id", "employee_id").distinct()


def recognise(records: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """``record_id``, ``employee_id`` and ``recognised`` for every record.

    A record takes the id of a stored person if only that one fits it and
    that person fits no other record; all others keep their own id.
    """
    pairs = cut_lineage(fitting_people(records, employee, department))
    single = pairs.groupBy("record_id").agg(F.min("employee_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    claimed_once = pairs.groupBy(F.col("employee_id").alias("stored_id")).agg(F.count(F.lit(1)).alias("records")).where("records = 1")
    known = single.join(claimed_once, "stored_id").select("record_id", "stored_id")
    return records.select("record_id").join(known, "record_id", "left").select(
        "record_id", F.coalesce("stored_id", "record_id").alias("employee_id"), F.col("stored_id").isNotNull().alias("recognised")
    )
