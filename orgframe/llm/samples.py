"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of a label that has fewer; the same rows on every run.

    Rows are chosen by their ``key``, a hash of what tells them apart.  ``size``
    is added: the number of all rows with the label.  Labels are few, so their
    counts become part of the filter and no row is moved to be left out.
    """
    sizes = {value: n for value, n in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows.withColumn("size", F.lit(0).cast("long"))
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col(label)].cast("long")
    place = F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("size", size).where(place * F.col("size") < per_label)
