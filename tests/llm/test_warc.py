import base64
import hashlib

from brightlake.llm.warc import archive_pages_job, header_field, read_archive, record_bytes, write_archive
from brightlake.session import work_dir
from pyspark.sql import functions as F

SCHEMA = "page_id long, url string, html string, payload string, sha256 int"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_job_matches_plain_grouping(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [(r.page_id, r.html or "") for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        last = {}
        for page_id, html in rows:
            last[html] = max(last.get(html, page_id), page_id)
        want = sorted((p, len(h.encode()), digest(h), "response" if last[h] == p else "revisit",
                       None if last[h] == p else last[h]) for p, h in rows)
        assert sorted(tuple(r) for r in archive_pages_job(spark, folder).collect()) == want


def test_records_come_back_byte_for_byte(spark):
    rows = [(1, "http://a.example/x y\r\nEvil: 1", "<p>é\r\n\r\n</p>", None, 0), (2, None, "<p>é\r\n\r\n</p>", "", 0),
            (2, "u", "<p>é\r\n\r\n</p>", "", 0), (3, "u", None, "", 0), (None, "v", "", "", 0), (4, "w", "z" * 200_000, "", 0)]
    archive = write_archive(spark.createDataFrame(rows, SCHEMA), work_dir(spark, "warc-test"))
    assert spark.read.parquet(archive.payloads).count() == 3
    got = read_archive(spark, archive).select(record_bytes().alias("record"), "payload").collect()
    assert len(got) == len(rows)
    kinds = []
    for record, payload in got:
        head, body = bytes(record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert body.endswith(b"\r\n\r\n") and len(body) - 4 == int(fields[b"Content-Length"])
        kinds.append(fields[b"WARC-Type"])
        assert body[:-4] == (b"" if kinds[-1] == b"revisit" else bytes(payload))
        assert fields[b"WARC-Payload-Digest"].decode() == "sha1:" + digest(bytes(payload).decode())
        assert b"Evil" not in fields
    assert kinds.count(b"response") == 3


def test_short_payloads_are_never_revisited(spark):
    rows = [(i, "u", "ab", "", 0) for i in range(3)] + [(i, "u", "abc", "", 0) for i in range(3, 6)]
    archive = write_archive(spark.createDataFrame(rows, SCHEMA), work_dir(spark, "warc-test"), min_revisit_bytes=3)
    kinds = read_archive(spark, archive).select(header_field(F.col("header"), "WARC-Type").alias("t"), "payload").collect()
    assert sorted((bytes(p), t) for t, p in kinds) == [(b"ab", "response")] * 3 + [(b"abc", "response")] + [(b"abc", "revisit")] * 2


def test_empty_table(spark):
    archive = write_archive(spark.createDataFrame([], SCHEMA), work_dir(spark, "warc-test"))
    assert read_archive(spark, archive).collect() == []
