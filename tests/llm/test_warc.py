"""Archives written and read back, and the source on foreign and damaged files. All pages here are made up."""

import gzip
import io

import pytest
from pyspark.sql import functions as F

from ferry.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, id int, key string, payload string"


@pytest.fixture(scope="module")
def pages(spark):
    texts = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "é" * 300_000, "\r\n\r\nWARC/1.1\r\n\r\n", "<p>one</p>", None]
    rows = [(i, f"http://host.example/{i}", t, "x", 1, "x", "x") for i, t in enumerate(texts)]
    odd = [(None, None, "<p>one</p>", *rows[0][3:]), (9, "http://host.example/\r\nWARC-Type: x", "<p>nine</p>", *rows[0][3:]), rows[7]]
    return spark.createDataFrame([*rows, *odd], SCHEMA)


@pytest.fixture(scope="module")
def archive(spark, pages):
    folder = warc.new_archive(spark)
    return folder, warc.archive_pages(pages, folder).collect()


def test_equal_payloads_are_kept_once(pages, archive):
    found = sorted((str(r.page_id), r.record_type, r.refers_to) for r in archive[1])
    wanted = [("0", "revisit", 7), ("1", "response", None), ("2", "revisit", 7), ("3", "revisit", 8), ("4", "revisit", 8), ("5", "response", None),
              ("6", "response", None), ("7", "response", None), ("7", "response", None), ("8", "response", None), ("9", "response", None), ("None", "response", None)]
    assert found == wanted
    sizes = {r.page_id: len((r.html or "").encode()) for r in pages.collect()}
    assert all(r.payload_bytes == sizes[r.page_id] for r in archive[1])


def test_payloads_come_back_byte_for_byte(spark, pages, archive):
    held = {(r.record_id, bytes(r.payload)) for r in spark.read.format("warc").load(archive[0]).where("record_type = 'response'").collect()}
    wanted = {(f"<urn:page:{r.page_id}>", (r.html or "").encode()) for r in pages.collect() if r.page_id in (1, 5, 6, 7, 8, 9)}
    assert held == wanted | {("<urn:page>", b"<p>one</p>")}


def test_filters_on_headers_are_pushed_down(spark, archive):
    table = spark.read.format("warc").load(archive[0])
    for test in ("record_type = 'revisit'", "target_uri like 'http://host.example/1%'", "record_id in ('<urn:page:1>', '<urn:page:5>')", "refers_to is not null"):
        found = table.where(test)
        assert "Filter (" not in found._jdf.queryExecution().executedPlan().toString(), test
        assert found.count() == table.withColumn("row", F.monotonically_increasing_id()).where(f"row >= 0 and ({test})").count() > 0


def test_rejected_records_are_skipped_without_being_inflated():
    rows = [{"record_type": "response", "target_uri": str(i), "payload": bytes(range(256)) * 4000 + str(i).encode()} for i in range(5)]
    data = b"".join(warc.compressed(warc.record_bytes(r)) for r in rows)
    assert gzip.decompress(data) == b"".join(map(warc.record_bytes, rows))

    class Counted(warc._Gzip):
        inflated = 0

        def more(self):
            before, more = len(self.held), super().more()
            self.inflated += len(self.held) - before
            return more

    source = Counted(io.BytesIO(data))
    assert [r["payload"] for r in warc.read_records(source, lambda row: row["target_uri"] == "3")] == [rows[3]["payload"]]
    assert source.inflated < 2 * len(rows[3]["payload"])


def test_archives_of_other_tools(spark, tmp_path):
    """Plain files, members without their length, several records in a member, and records that are not HTTP."""
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 9\r\n\r\nsoft: one\r\n\r\n"
    page = warc.record_bytes({"record_type": "response", "target_uri": "u", "payload": b"text"})
    (tmp_path / "a.warc").write_bytes(info + page)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(info + page) + gzip.compress(page))
    (tmp_path / "notes.txt").write_text("not an archive")
    warc.register(spark)
    found = spark.read.format("warc").load(tmp_path.as_uri()).collect()
    assert sorted((r.record_type, bytes(r.payload)) for r in found) == [("response", b"text")] * 3 + [("warcinfo", b"soft: one")] * 2
    for damaged in (page[:-20], b"no archive\r\n\r\n", page[:30]):
        with pytest.raises(ValueError):
            list(warc.read_records(warc._Plain(io.BytesIO(damaged))))


def test_empty_table_and_least_size(spark, pages):
    assert warc.archive_pages(pages.where("false"), warc.new_archive(spark)).count() == 0
    found = warc.archive_pages(pages, warc.new_archive(spark), least_bytes=11).collect()
    assert {r.record_type for r in found} == {"response"} and len(found) == pages.count()
