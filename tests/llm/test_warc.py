import base64
import hashlib

import pytest

from feedline.llm import warc

PAGES = [
    (5, "http://a.example/x", "<p>one</p>"), (3, "http://b.example/ y", "<p>one</p>"), (9, None, "<p>one</p>"),
    (1, "http://c.example/", None), (2, "http://d.example/", ""), (7, "http://e.example/", "é" * 50_000),
    (7, "http://e.example/", "é" * 50_000), (None, "http://f.example/", "alone"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("archive") / "a")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest")
    warc.write_archive(pages, location)
    return location


def test_round_trip_and_revisits(spark, archive):
    rows = warc.read_archive(spark, archive).collect()
    assert len(rows) == len(PAGES)
    smallest = {}
    for page, _, html in PAGES:
        smallest[html or ""] = min(page if page is not None else 99, smallest.get(html or "", 99))
    for page, _, html in PAGES:
        payload = (html or "").encode()
        got = next(r for r in rows if r.page_id == page)
        first = smallest[html or ""]
        assert bytes(got.payload) == payload and got.payload_bytes == len(payload)
        assert got.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got.record_type, got.refers_to) == (("response", None) if page in (first, None) else ("revisit", first))


def test_records_are_valid_warc(spark, archive):
    for row in warc.record_bytes(warc.read_archive(spark, archive)).collect():
        head, block = bytes(row.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(block) == int(fields["Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        assert " " not in fields["WARC-Target-URI"]


def test_damage_is_found(spark, archive, scratch):
    payloads = spark.read.parquet(f"{archive}/payloads").selectExpr("digest", "first_id", "encode('x', 'UTF-8') AS payload")
    payloads.write.parquet(f"{scratch}/a/payloads")
    spark.read.parquet(f"{archive}/records").write.parquet(f"{scratch}/a/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{scratch}/a").collect()


def test_empty_table(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert warc.read_archive(spark, f"{scratch}/a").count() == 0
