"""File sinks for prepared rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_headerless_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as plain CSV for bulk loading: no header, no quoting, spaces kept.

    Quotes and apostrophes inside values are written as ordinary characters.
    Row order within and across part files follows the input's sort order.
    """
    (
        rows.write.mode(mode)
        .option("header", "false")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
