import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from berthline.llm import web_archive as wa

BIG, ODD = "<p>é𝔘</p>" * 150, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
ROWS = [(1, "http://a.test/x?y=1#z", BIG, 7), (2, "https://b.test", BIG, 7), (5, None, BIG, 7), (3, "http://a.test/s", "small", 7),
        (4, "http://a.test/t", "small", 7), (6, "http://bad.test/\r\nX: y", None, 7), (7, "nonsense", "", 7), (8, "u", ODD, 7),
        (9, "u", ODD, 7), (9, "u", ODD, 7), (None, "u", BIG, 7)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives") / "out")
    wa.write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string, digest int"), path)
    return path


def test_round_trip(spark, folder):
    got = wa.assemble_captures(wa.read_archives(spark, folder)).collect()
    seen = {}
    for r in got:
        page = bytes(r.metadata.payload).decode().split(": ")[1].strip()
        seen[int(page) if page else None] = r
    assert len(got) == len(seen) == len({r[0] for r in ROWS})
    response_of = {BIG: 5, ODD: 9}
    for page_id, url, html, _ in ROWS:
        r, payload = seen[page_id].response, (html or "").encode()
        revisit = len(payload) >= 1000 and response_of[html] != page_id
        assert r.record_type == ("revisit" if revisit else "response")
        assert (r.payload_bytes, r.payload_digest) == (len(payload), "sha1:" + hashlib.sha1(payload).hexdigest())
        assert bytes(r.payload) == (b"" if revisit else payload)
        assert (f"urn:page:{response_of[html]}:" in r.refers_to) if revisit else r.refers_to is None
        assert (r.target_uri is None) == (url is None)
        assert seen[page_id].request.http_header.startswith("GET /")


def test_archives_of_other_tools():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for content in (record * 2, gzip.compress(record) * 2, record * 2 + record[:-6]):
        assert [b for _, b in wa.parse_archive(content)] == [b"abc"] * 2
    assert len(list(wa.parse_archive(gzip.compress(record * 3)[:-12]))) <= 3
    with pytest.raises(ValueError):
        list(wa.parse_archive(b"<html>"))


def test_missing_partners_and_empty_table(spark, folder):
    records = wa.read_archives(spark, folder).where("record_type != 'request'")
    assert wa.assemble_captures(records).where(F.col("request").isNull()).count() == len({r[0] for r in ROWS})
    assert wa.assemble_captures(records.limit(0)).count() == 0
