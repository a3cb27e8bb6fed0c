import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cardwise.llm import web_archives
from cardwise.llm.page_archives import archive_pages, archived_pages

PAGES = [(1, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (3, "http://a/3", "<p>one</p>"), (4, None, None),
         (5, "http://b/\r\nX: y", ""), (6, "http://ü/", "é漢\r\n\r\nWARC/1.1\r\n" * 3), (7, "u", "long " * 3_000_000),
         (None, "n", "<p>one</p>"), (None, "n", "only"), (6, "again", "other"), (3, "http://a/3", "<p>one</p>"), (8, "x" * 9000, "other")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, response string, payload int")
    archive_pages(pages.repartition(3), str(tmp_path / "pages"))
    rows = archived_pages(spark, str(tmp_path / "pages")).collect()
    refers = {(1, digest("<p>one</p>")): 3, (2, digest("<p>one</p>")): 3, (None, digest("<p>one</p>")): 3,
              (4, digest("")): 5, (6, digest("other")): 8}
    expected = []
    for i, url, html in PAGES:
        to = refers.get((i, digest(html)))
        expected.append((i, url and url.replace("\r\n", "%0D%0A"), "revisit" if to else "response", to, digest(html),
                         len((html or "").encode()), None if to else (html or "").encode()))
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))
    brief = archived_pages(spark, str(tmp_path / "pages"), payload=False)
    assert sorted(map(repr, map(tuple, brief.collect()))) == sorted(repr(e[:-1]) for e in expected)


def test_filters_are_checked_on_headers(spark, tmp_path):
    """A damaged payload raises when it is read, but not when its record is filtered out."""
    def record(kind, uri, body, length=None):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {uri}\r\nWARC-Payload-Digest: sha1:{digest('made up')}\r\n"
                f"Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n").encode()
    content = [record("resource", "a", "made up"), record("resource", "b", "damaged" * 2000), record("metadata", "c", "made up")]
    (tmp_path / "plain.warc").write_bytes(b"".join(content))
    (tmp_path / "foreign.warc.gz").write_bytes(b"".join(map(gzip.compress, content)))
    (tmp_path / "ours.warc.gz").write_bytes(b"".join(map(web_archives.compressed_record, content)))
    (tmp_path / "notes.txt").write_text("no archive")
    records = web_archives.read_archives(spark, str(tmp_path))
    assert records.where("record_type = 'metadata'").count() == 3
    found = records.where(F.col("target_uri").isin("a", "c") & (F.col("payload_bytes") > 0)).collect()
    assert [bytes(r.payload) for r in found] == [b"made up"] * 6
    with pytest.raises(Exception, match="damaged"):
        records.where("target_uri = 'b'").collect()


def test_members_are_standard_gzip():
    assert gzip.decompress(web_archives.compressed_record(b"abc") * 2) == b"abcabc"
    assert zlib.crc32(b"abc") == int.from_bytes(web_archives.compressed_record(b"abc")[-8:-4], "little")


def test_empty_table(spark, tmp_path):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archived_pages(spark, str(tmp_path / "none")).collect() == []
