"""HTML extraction on hostile pages and odd rows. All pages here are made up."""

import time

import pytest
from pyspark.sql import functions as F

from ferry.llm.html import page_text, visible_text

MANY = 40_000
HOSTILE = {
    "unclosed blocks": ("<div>x" * 5 * MANY, 5 * MANY), "blocks in a cell under a paragraph": ("<p>x<table><tr><td>" + "<div>x" * MANY, MANY + 1),
    "nested lists": ("<ul><li>x" * MANY, MANY), "nested tables": ("<table><tr><td>x" * MANY, MANY),
    "one long cell over many rows": ("<table><tr><td>" + "x" * MANY + "<td>x</tr>" + "<tr><td>x<td>x</tr>" * 5000 + "</table>", MANY + 10_001),
    "a tall cell beside many": ("<table><tr>" + "<td>x" * 3000 + "<td>" + "<br>x" * 3000 + "</table>", 6000),
    "unclosed comments": ("<!--x" * MANY, MANY), "unclosed tags": ("x<div " * MANY, MANY), "drawings": ("<svg><text>x" * MANY, MANY),
}


@pytest.mark.parametrize("name", HOSTILE)
def test_no_page_takes_long_or_grows_or_loses_text(name):
    html, letters = HOSTILE[name]
    start = time.process_time()
    text = page_text(html)
    assert time.process_time() - start < 30
    assert text.count("x") == letters and len(text) < 50 * len(html)


def test_long_cells_keep_their_text_and_short_ones_stay_aligned():
    row = "<tr><td>{}</td><td>{}</td></tr>"
    text = page_text("<table>" + row.format("ab", 1) + row.format("abcd", 2) + row.format("w" * 500, 3) + "</table>")
    assert text.split("\n") == ["ab    1", "abcd  2", "w" * 500 + "  3"]


def test_column_of_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p>a</p>", "x"), (3, "<p>a</p>", "x"), (None, "<b>b", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = pages.select("page_id", visible_text(F.col("html")).alias("text"))
    assert sorted(map(str, ((r.page_id, r.text) for r in found.collect()))) == sorted(map(str, [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b")]))
    assert found.where("false").count() == 0
