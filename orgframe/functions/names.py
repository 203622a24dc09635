"""Name normalisation for matching people across sources."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Remove combining marks after compatibility decomposition (é -> e, ß stays)."""
    return s.map(_fold, na_action="ignore")


def match_key(c) -> Column:
    """Lower-cased, accent-free letters and digits with single spaces between words."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(strip_accents(F.coalesce(col, F.lit(""))))
    return F.trim(F.regexp_replace(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "), r"\s+", " "))
