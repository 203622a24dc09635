"""Fill-in-the-middle training texts.

A text is cut at two line ends into prefix, middle and suffix, and the middle
is moved to the back, so that a model learns to write it from what stands on
both sides.  Line ends are found eight bytes at a time: the UTF-8 bytes are
read as 64-bit words, arithmetic on whole words marks the bytes that end a
line, and a running count of the marks leads to the word that holds a given
line end, and then to the byte in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.llm.arrow_text import text_runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)  # 1 in every byte of a word
_HIGH = np.uint64(0x8080808080808080)  # the highest bit of every byte
_LOW = ~_HIGH
_CUTS = "units long, first long, second long, prefix_chars long, middle_chars long"


def line_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of each byte that is a line feed."""
    other = words ^ (_ONES * np.uint64(ord("\n")))
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def inner_bytes(words: np.ndarray) -> np.ndarray:
    """The highest bit of each byte that continues a character."""
    return words & ~(words << np.uint64(1)) & _HIGH


class Marks(NamedTuple):
    """Marked bytes of a text, with the number of marks before each word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Marks:
        return cls(words, np.concatenate([[0], np.bitwise_count(words).cumsum(dtype=np.int64)]))

    def count(self, position: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        word, byte = position >> 3, (position & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The byte position of each mark, by its number from 1."""
        word = np.searchsorted(self.before, number) - 1
        # Byte i of the product is the number of marks in the word up to byte i.
        counts = (self.words[word] >> np.uint64(7)) * _ONES
        reached = ((counts | _HIGH) - (number - self.before[word]).astype(np.uint64) * _ONES) & _HIGH
        return word * 8 + 8 - np.bitwise_count(reached)


def cut_lines(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> list[np.ndarray]:
    """Number of lines, both cuts in bytes, and characters of prefix and middle, of each text in ``data``.

    A text of n lines is cut after as many lines as each draw modulo n + 1 says.
    """
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    ends, inner = Marks.of(line_ends(words)), Marks.of(inner_bytes(words))
    start, stop = offsets[:-1], offsets[1:]
    earlier = ends.count(start)
    lines = ends.count(stop) - earlier
    units = lines + ((stop > start) & (padded[stop - 1] != ord("\n")))
    after = np.sort([d % (units + 1) for d in draws], axis=0)
    cuts = []
    for number in after:
        at = np.where(number > lines, stop, start)
        inside = (number > 0) & (number <= lines)
        at[inside] = ends.find((earlier + number)[inside]) + 1
        cuts.append(at)
    chars = [end - begin - inner.count(end) + inner.count(begin) for begin, end in ((start, cuts[0]), tuple(cuts))]
    return [units, cuts[0] - start, cuts[1] - start, *chars]


def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    draws, parts = [one.to_numpy(), other.to_numpy()], []
    for run in text_runs(text):
        parts.append(cut_lines(run.data, run.offsets, [d[run.rows] for d in draws]))
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 5
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], [c.split()[0] for c in _CUTS.split(", ")])


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "7",
    moved_percent: int = 100, suffix_first_percent: int = 50,
) -> DataFrame:
    """Every text with its middle moved to the back, marked so that :func:`restore` gives the text again.

    Returns one row per input row: ``row`` (a struct of all input columns),
    ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for a text left as it is: an empty or null one, one that holds a
    mark itself, and those beyond ``moved_percent``.  A hash of ``seed`` and
    the id decides everything, so repeated rows get the same cuts; a null id
    counts as empty text.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= moved_percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    cut = docs.select(row.alias("row"), text.alias("text"), form.alias("form"), F.arrow_udf(_cuts, _CUTS)(text.cast("binary"), *draws[:2]).alias("cut"))
    data = F.col("text").cast("binary")
    prefix = F.substring(data, F.lit(1), F.col("cut.first").cast("int"))
    middle = F.substring(data, (F.col("cut.first") + 1).cast("int"), (F.col("cut.second") - F.col("cut.first")).cast("int"))
    suffix = F.substring(data, (F.col("cut.second") + 1).cast("int"), F.length(data))
    parts = {"prefix": (PREFIX, prefix), "suffix": (SUFFIX, suffix), "middle": (MIDDLE, middle)}

    def joined(*order: str) -> Column:
        return F.concat(*(x for name in order for x in (F.lit(parts[name][0]), parts[name][1].cast("string"))))

    output = (
        F.when(F.col("form") == "psm", joined("prefix", "suffix", "middle"))
        .when(F.col("form") == "spm", joined("suffix", "prefix", "middle")).otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "row", F.col("cut.units").alias("n"), "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    def after(mark: str) -> Column:
        return F.substring_index(output, mark, -1)

    def between(mark: str, following: str) -> Column:
        return F.substring_index(after(mark), following, 1)

    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), after(MIDDLE), between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
