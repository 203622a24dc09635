"""Size-checked broadcasting of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.runtime import cut_lineage

# Largest side that is shipped whole to every executor; anything larger is
# joined by shuffle instead.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 << 20


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` stays within both bounds, reading no more than ``max_rows + 1`` of its rows."""
    width = F.lit(0)
    for name in df.columns:
        width = width + 8 + F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring at most ``max_rows + 1`` of its rows.

    The measuring stops early, so the check costs a small job.  Larger inputs are
    returned unchanged and Spark (with adaptive execution) picks a shuffle join.
    ``small`` passes in the result of an earlier :func:`is_small` check on a
    table that bounds ``df`` (a projection or aggregate of it), saving the job.
    """
    if small is None:
        small = is_small(df, max_rows)
    return F.broadcast(df) if small else df


def computed_side(df: DataFrame) -> DataFrame:
    """One side of a join that is expensive to compute: computed and stored once, then broadcast if small."""
    return broadcast_if_small(cut_lineage(df))
