"""WARC bundles: exact round trips, revisits, seeking, and readability by any Zstandard reader."""

from __future__ import annotations

import base64
import hashlib
import io

import zstandard

from aptirisk.llm import warc
from aptirisk.llm.files import read_files

PAGES = [(5, "http://a.example/ü?q=1", "<p>Ä\r\n\r\nx</p>", 1), (3, None, "<p>Ä\r\n\r\nx</p>", 1), (9, "http://b.example\r\nX: y", None, 1), (2, "u", "", 1),
         (7, "u", "long " * 300_000, 1), (8, "u", "WARC/1.1\r\n\r\n", 1), (3, None, "<p>Ä\r\n\r\nx</p>", 1), (None, "u", "", 1), (11, "u", "only one", 1)]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    warc.write_archives(pages, f"{tmp_path}/a")
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload).decode())
                  for r in warc.read_archives(spark, f"{tmp_path}/a").collect()), key=str)
    first = {}
    for i, _, html, _ in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    wanted = []
    for i, _, html, _ in PAGES:
        again = first[html or ""] != i
        text = html or ""
        wanted.append((i, len(text.encode()), digest(html), "revisit" if again else "response", first[text] if again else None, None if again else text or b""))
    assert got == sorted(wanted, key=str)


def test_small_payloads_are_stored_in_full(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    warc.write_archives(pages, f"{tmp_path}/b", min_revisit_bytes=5)
    kinds = {(r.page_id, r.record_type) for r in warc.read_archives(spark, f"{tmp_path}/b").collect()}
    assert (9, "response") in kinds and (5, "revisit") in kinds
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == len(PAGES)
    warc.write_archives(pages.limit(0), f"{tmp_path}/c")
    assert warc.read_archives(spark, f"{tmp_path}/c").count() == 0


def test_seeking_and_plain_reading(spark, tmp_path):
    rows = [(k, f"http://x.example/{k}", f"page {k} " * 4000) for k in range(60)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/d", date="2020-01-01T00:00:00Z")
    seen = 0
    for r in read_files(spark, f"{tmp_path}/d").collect():
        content = bytes(r.content)
        for k in range(60):
            if found := warc.find_record(content, k):
                assert found[1].decode() == rows[k][2] and found[0]["WARC-Date"] == "2020-01-01T00:00:00Z"
                seen += 1
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
        assert plain.count(b"WARC-Type: response") == sum(warc.find_record(content, k) is not None for k in range(60))
        assert warc.find_record(content, 1000) is None
    assert seen == 60
