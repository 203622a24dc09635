"""Text expressions: full names, city normalisation, field checks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-string match of ASCII digits.  ``\z`` is the absolute end of input;
# ``$`` would also match before a trailing line terminator.
DIGITS = r"^[0-9]+\z"
# Digits with optional surrounding spaces (the salary field).
PADDED_DIGITS = r"^ *[0-9]+ *\z"
# Longest text a VARCHAR(255) column accepts.
MAX_TEXT_CHARS = 255
# Largest number of integer digits DECIMAL(10,2) holds.
MAX_SALARY_DIGITS = 8


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first="first_name", last="last_name") -> Column:
    """first || ' ' || last, with a NULL part read as empty (the space stays)."""
    return F.concat(F.coalesce(col_of(first), F.lit("")), F.lit(" "), F.coalesce(col_of(last), F.lit("")))


def normalize_city(city="department_city") -> Column:
    """Remove newline characters at both ends, then upper-case; inner spaces stay."""
    return F.upper(F.btrim(col_of(city), F.lit("\n")))


def strip_one_cr(line="line") -> Column:
    """Drop one trailing carriage return (CRLF line ends).

    A suffix test and a substring rather than a regular expression, so each
    line costs a byte comparison inside generated code.
    """
    c = col_of(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_digits(c) -> Column:
    return F.coalesce(col_of(c).rlike(DIGITS), F.lit(False))


def digits_to_long(c) -> Column:
    """Digits-only text as BIGINT; NULL for anything else or on overflow."""
    return F.when(is_digits(c), col_of(c).try_cast("bigint"))


def salary_is_valid(c) -> Column:
    """Digits with optional surrounding spaces and at most eight digits."""
    t = F.trim(col_of(c))
    return F.coalesce(col_of(c).rlike(PADDED_DIGITS) & (F.length(t) <= MAX_SALARY_DIGITS), F.lit(False))


def salary_value(c) -> Column:
    """A valid salary field as DECIMAL(10,2); NULL when the field is not valid."""
    return F.when(salary_is_valid(c), F.trim(col_of(c)).try_cast("bigint").cast("decimal(10,2)"))


def too_long(c) -> Column:
    """Text longer than 255 characters (characters, not bytes)."""
    return F.coalesce(F.length(col_of(c)) > MAX_TEXT_CHARS, F.lit(False))
