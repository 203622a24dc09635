"""Moving the middle of texts to the back, against a version that splits with a regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from orgframe.llm import infill, jobs

# Texts made up for the test: no line end, only line ends, marks in the text, characters of one to four bytes.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo", "one\ntwo\n", "é\n中文\n𝄞 end", "has <S> inside\nand more", "<P", "a<\nM>b\n<",
    "x" * 5000 + "\n" + "y" * 3, "line\r\nline\r\n", "\n".join(str(i) for i in range(3000)), "1234567\n1234567\n", "\x00\n\x0b\n\x8a\n",
]


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_and_restored(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 12)] + [(None, "a\nb\n", None), (3, TEXTS[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string").withColumn("a.b", F.lit(1)).repartition(3)
    made = infill.fill_in_middle(docs).withColumn("back", infill.restore(F.col("output"), F.col("form")))
    found = made.select("row.doc_id", "row.text", "n", "form", "prefix_chars", "middle_chars", "output", "back", "row.`a.b`").collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:7] == _expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_shares_of_forms_are_parameters(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb").alias("text"))
    forms = dict(infill.fill_in_middle(docs, moved_percent=30, suffix_first_percent=0).groupBy("form").count().collect())
    assert forms.keys() == {"plain", "psm"} and 80 < forms["psm"] < 160


def test_marks_are_found_in_every_byte():
    pick = np.random.default_rng(5)
    data = pick.choice(np.frombuffer(b"\n\x0b\x09\x8a\x00\xffa", np.uint8), 4096)
    marks = infill.Marks.of(infill.line_ends(np.append(data.view("<u8"), np.uint64(0))))
    places = np.flatnonzero(data == 10)
    assert (marks.find(np.arange(1, len(places) + 1)) == places).all()
    assert (marks.count(np.arange(4097)) == np.concatenate([[0], (data == 10).cumsum()])).all()


def test_digests_of_stored_documents(spark, odd_dir):
    texts = {}
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        texts.setdefault(r.doc_id, set()).add(r.text)
    found = jobs.infilled_documents(spark, odd_dir).collect()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for r in found:
        options = {(*_expected(r.doc_id, t)[:4], sha(_expected(r.doc_id, t)[4]), sha(t or "")) for t in texts[r.doc_id]}
        assert tuple(r)[1:] in options


def test_no_documents(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
