import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from tallyspark.llm import middle_fill

from .data import SCHEMA, odd_rows, prose


def by_hand(doc, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h4 % 100 < 20:
        return doc, n, "spm", a, b - a, suffix + prefix + middle
    return doc, n, "psm", a, b - a, prefix + suffix + middle


def test_texts_match_cutting_by_characters_and_come_back(spark):
    # Made-up texts with marks, parts of marks and characters of one to four bytes.
    tricky = ["a <P> b", "<S", "<S>", "x<M>", "<P<S<M", "é", "日本語" * 50, "\U0001f600a" * 33, "\0\0\0\0\0\0\0\0\0", "1234567", "12345678", "ßß"]
    docs = odd_rows() + prose(9, 80) + [(1000 + i, tricky[i % len(tricky)], "en", "s", 1, 1, "n") for i in range(120)]
    table = middle_fill.fill_in_middle(spark.createDataFrame(docs, SCHEMA).repartition(3))
    rows = table.withColumn("text", middle_fill.restored("output", "form")).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(by_hand(d[0], d[1]) for d in docs)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((d[0], d[1] or "") for d in docs)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


@given(st.text(max_size=60))
def test_code_points_of_any_text(text):
    points = middle_fill.CodePoints(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert points.place(np.arange(len(text) + 1)).tolist() == places.tolist()
    assert points.count(places).tolist() == list(range(len(text) + 1))


def test_share_of_each_form(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    forms = {r.form: r["count"] / 20_000 for r in middle_fill.fill_in_middle(docs).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 0.1) < 0.01 and abs(forms["spm"] - 0.18) < 0.01
    none = middle_fill.fill_in_middle(docs, percent=0)
    assert none.where("form <> 'plain' or output <> 'some words'").isEmpty()


def test_no_documents(spark):
    assert middle_fill.fill_in_middle(spark.createDataFrame([], SCHEMA)).isEmpty()
