"""Matching feed records to stored employee rows that describe the same person.

People are matched despite case, accents, small spelling changes and a new
id.  Candidate pairs come from several blocking keys, each an equi-join on
attributes that rarely change together (normalised names, salary, city,
boss), so no block pairs every record with every row of a common name.
Each candidate pair is scored on name similarity and agreeing attributes.

Several blocking keys share a place, such as city and salary.  People are
moved once to each place, not once for each key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.functions.names import match_key
from orgframe.functions.text import digits_to_long, salary_value
from orgframe.runtime import bounded_tasks, cut_lineage, session_settings

# Weights of the match score and the cut-offs for reporting a pair.
NAME_WEIGHT, SALARY_WEIGHT, CITY_WEIGHT, BOSS_WEIGHT = 0.55, 0.2, 0.15, 0.1
MIN_NAME_SIMILARITY = 0.75
MIN_SCORE = 0.7

BLOCKING_KEYS = (
    ("first_key", "last_key", "salary"),
    ("last_key", "city_key", "salary"),
    ("first_key", "city_key", "salary"),
    ("first_sound", "last_sound", "city_key", "boss"),
    ("full_key", "city_key", "boss"),
    ("first_sound", "last_sound", "city_key", "salary"),
)
# A key is looked up in the first place whose columns it holds.
PLACES = (("city_key", "salary"), ("city_key", "boss"), ("first_key", "last_key", "salary"))
COMPARED = ("first_key", "last_key", "city_key", "boss", "salary")


def _with_keys(df: DataFrame) -> DataFrame:
    """``df`` with its names and city in comparable form."""
    return df.withColumns({f"{c}_key": match_key(n) for c, n in (("first", "first_name"), ("last", "last_name"), ("city", "city"))})


def _attribute(side: str, name: str) -> Column:
    """A compared column of one side; what follows from others is worked out where it is needed, not moved."""
    if name == "full_key":
        return F.concat_ws(" ", f"{side}_first_key", f"{side}_last_key")
    if name.endswith("_sound"):
        return F.soundex(f"{side}_{name.removesuffix('_sound')}_key")
    return F.col(f"{side}_{name}")


def feed_people(records: DataFrame) -> DataFrame:
    """Feed records as comparable people (one per distinct record content)."""
    return records.select(
        "file_name", "line_no", F.col("id").alias("feed_id"), "first_name", "last_name", "city",
        F.when(F.col("boss") == "", digits_to_long("id")).otherwise(digits_to_long("boss")).alias("boss"),
        salary_value("salary").alias("salary"),
    )


def stored_people(employee: DataFrame) -> DataFrame:
    return employee.select("employee_id", "first_name", "last_name", F.col("employee_city").alias("city"), "boss", "salary")


def _known(side: str, columns: tuple[str, ...]) -> Column:
    return reduce(and_, (_attribute(side, c).isNotNull() for c in columns))


def _at_places(people: DataFrame, side: str) -> DataFrame:
    """One row for each place of a person, with all rows of a place in one partition.

    People without any name have no place.  To filter them out earlier would
    fold the accents of all names twice.
    """
    named = F.trim(_attribute(side, "full_key")) != ""
    places = [
        F.struct(F.lit(i).alias("kind"), F.when(named & _known(side, c), F.hash(*(_attribute(side, n) for n in c))).alias("place"))
        for i, c in enumerate(PLACES)
    ]
    return people.select("*", F.inline(F.array(*places))).where("place IS NOT NULL").repartition("place")


def _in_blocks(placed: DataFrame, side: str) -> DataFrame:
    """One row for each blocking key that is looked up in the row's place."""
    blocks = []
    for i, block in enumerate(BLOCKING_KEYS):
        kind = next(k for k, place in enumerate(PLACES) if set(place) <= set(block))
        usable = (F.col("kind") == kind) & _known(side, block) & (_attribute(side, block[0]) != "")
        code = F.when(usable, F.xxhash64(*(_attribute(side, c) for c in block)))
        blocks.append(F.struct(F.lit(i).alias("block"), code.alias("code")))
    return placed.select("*", F.inline(F.array(*blocks))).where("code IS NOT NULL").drop("kind")


def _matching_pairs(people: DataFrame, employee: DataFrame, key: str) -> DataFrame:
    """Distinct ``key``, ``employee_id``, ``name_similarity`` and ``score`` of people and stored rows that match.

    ``people`` comes from :func:`_with_keys`.  Only ``key`` and what is
    compared go through the join.
    """
    f = people.select(F.col(key).alias("f_id"), *(F.col(c).alias(f"f_{c}") for c in COMPARED))
    e = _with_keys(stored_people(employee)).select("employee_id", *(F.col(c).alias(f"e_{c}") for c in COMPARED))
    f_name, e_name = _attribute("f", "full_key"), _attribute("e", "full_key")
    name_sim = 1 - F.levenshtein(f_name, e_name) / F.greatest(F.length(f_name), F.length(e_name))

    def same(c: str) -> Column:
        return _attribute("f", c) == _attribute("e", c)

    def agree(c: str) -> Column:
        return F.coalesce(same(c), F.lit(False))

    score = (
        F.lit(NAME_WEIGHT) * name_sim
        + F.lit(SALARY_WEIGHT) * agree("salary").cast("double")
        + F.lit(CITY_WEIGHT) * agree("city_key").cast("double")
        + F.lit(BOSS_WEIGHT) * agree("boss").cast("double")
    )
    # Pairs are judged inside the join, and each only under the first key that
    # brings it together.  What leaves the join is the result: no later step
    # moves pairs that do not match, however crowded a block is.
    first_shared = F.coalesce(*(
        F.when((_attribute("f", block[0]) != "") & reduce(and_, map(same, block)), i) for i, block in enumerate(BLOCKING_KEYS)
    ))
    fits = (F.col("f.block") == first_shared) & (name_sim >= MIN_NAME_SIMILARITY) & (score >= MIN_SCORE)
    met = reduce(and_, (F.col(f"f.{c}") == F.col(f"e.{c}") for c in ("place", "block", "code")))
    # Repeated stored rows are dropped where they meet, without another shuffle.
    f, e = _in_blocks(_at_places(f, "f"), "f"), _in_blocks(_at_places(e, "e").distinct(), "e")
    pairs = f.alias("f").join(e.alias("e"), met & fits).select(
        F.col("f_id").alias(key), "employee_id", name_sim.cast("double").alias("name_similarity"), score.cast("double").alias("score")
    ).distinct()
    # The rows of a place lie together already, so the join need not shuffle them by block.
    spark = employee.sparkSession
    with bounded_tasks(spark, len(BLOCKING_KEYS) * employee.count()), session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return cut_lineage(pairs)


def match_people(people: DataFrame, employee: DataFrame) -> DataFrame:
    """Pairs of people and stored rows that probably describe the same person, with their score.

    ``people`` holds ``first_name``, ``last_name``, ``city``, ``boss`` and
    ``salary`` and may have further columns, which are not compared.  People
    without any name match nobody.  Repeated people count once.
    """
    # The numbers must stay the same when the people are read again.
    numbered = cut_lineage(_with_keys(people).withColumn("_person", F.monotonically_increasing_id()))
    pairs = _matching_pairs(numbered, employee, "_person")
    return numbered.select("_person", *people.columns).join(pairs, "_person").drop("_person").distinct()


def duplicate_person_match(records: DataFrame, employee: DataFrame) -> DataFrame:
    people = _with_keys(feed_people(records)).withColumn("record", F.struct("file_name", "line_no", "feed_id"))
    return _matching_pairs(people, employee, "record").select(
        "record.*", "employee_id", "name_similarity", "score",
        (digits_to_long("feed_id") == F.col("employee_id")).alias("same_id"),
    )


def best_matches(people: DataFrame, employee: DataFrame, key: str) -> DataFrame:
    """Every person with ``matched_id``, the stored id that fits best (ties: the smallest), or NULL."""
    best = F.max_by("employee_id", F.struct("score", -F.col("employee_id")))
    pairs = _matching_pairs(_with_keys(people), employee, key)
    return people.join(pairs.groupBy(key).agg(best.alias("matched_id")), key, "left")


def match_quality(matched: DataFrame) -> DataFrame:
    """One row: share of found partners that are true, and share of true partners that are found.

    ``employee_id`` is the true partner and ``matched_id`` the one found.
    """
    right = F.count_if(F.col("employee_id") == F.col("matched_id"))
    return matched.agg(
        F.try_divide(right, F.count("matched_id")).alias("precision"), F.try_divide(right, F.count("employee_id")).alias("recall")
    )
