"""Shards of near equal size by histogram sort.

Every row gets a sortable key: a hash of its text, then one of its id.  Shard
boundaries are keys below which the wanted share of all bytes lies.  They are
found without sorting: the bytes below many candidate keys are counted
exactly, in one aggregate over all partitions, and the interval that holds a
boundary is probed again more finely until the boundary is close enough.  Only
then do the rows move, once, straight to their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgframe.runtime import cut_lineage

TOLERANCE = 0.01  # of a shard's size, by which a boundary may miss its goal
KEY_DIGITS = 32
PROBE_DIGITS = 2  # hexadecimal; each pass divides an interval by 256
CELL_ROWS = 10_000  # rows of a shard that one task numbers


def find_boundaries(sized_keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """Least keys of shards 1 to ``shards - 1``, from the columns ``key`` and ``size``.

    Keys that differ only in their second half belong to equal texts; these
    are separated only where no boundary between texts is close enough.
    """
    total = sized_keys.agg(F.sum("size")).first()[0] or 0
    found = {}
    open_goals = {i: ("", 0) for i in range(1, shards)}  # the interval's common digits and the bytes below it
    while open_goals:
        depth = len(next(iter(open_goals.values()))[0])
        inside = sized_keys.where(F.substring("key", 1, depth).isin({digits for digits, _ in open_goals.values()}))
        probed = inside.groupBy(F.substring("key", 1, depth + PROBE_DIGITS).alias("digits")).agg(
            F.sum("size").alias("size"), F.min("key").alias("least"), F.max("key").alias("last")
        ).orderBy("digits").collect()
        still_open = {}
        for goal, (digits, below) in open_goals.items():
            aim = total * goal / shards
            for part in (p for p in probed if p.digits.startswith(digits)):
                if below + part.size >= aim:
                    break
                below += part.size
            else:  # no rows at all
                found[goal] = digits
                continue
            miss, over = aim - below, below + part.size - aim
            if min(miss, over) <= tolerance * total / shards or part.least == part.last:
                found[goal] = part.least if miss <= over else part.last + "~"  # "~" sorts after every digit
            else:
                still_open[goal] = (part.digits, below)
        open_goals = still_open
    return [found[i] for i in sorted(found)]


def shard_evenly(
    docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text", tolerance: float = TOLERANCE
) -> DataFrame:
    """Places every row in one of ``shards`` shards of near equal bytes.

    Returns one row per input row: ``row`` (a struct of all input columns),
    ``size`` (bytes of the text plus 8; a null text has none), ``shard`` from
    0 and ``slot``, numbering a shard's rows without gaps from 0.  Equal texts
    come to the same shard, unless a boundary must run through them to keep
    shards even.  Rows equal in id and text are never separated.  Every run on
    the same rows places them alike.
    """
    identity, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
    hashes = [F.xxhash64(text), F.xxhash64(identity, F.xxhash64(text))]
    key = F.concat(*(F.lpad(F.hex(h), KEY_DIGITS // 2, "0") for h in hashes))
    sized_keys = cut_lineage(docs.select(key.alias("key"), size.alias("size")))
    boundaries = F.array(*(F.lit(b) for b in find_boundaries(sized_keys, shards, tolerance))).cast("array<string>")
    cells = 1 + sized_keys.count() // (shards * CELL_ROWS)

    def place(keyed: DataFrame) -> DataFrame:
        shard = F.size(F.filter(boundaries, lambda least: least <= F.col("key")))
        return keyed.withColumns({"shard": shard, "cell": F.pmod(F.xxhash64("key"), F.lit(cells))})

    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counted = place(sized_keys).groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
    first = counted.select("shard", "cell", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    placed = place(docs.select(row.alias("row"), size.alias("size"), key.alias("key"))).join(first, ["shard", "cell"])
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key"))
    return placed.select("row", "size", "shard", (F.col("first") + number - 1).alias("slot"))
