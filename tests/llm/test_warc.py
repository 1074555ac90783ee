"""WARC round trips: written pages come back whole, and every record can be read alone."""

import gzip
import hashlib
import io

import pytest

from panelcast.llm import warc


def _expected(rows):
    held = {}
    for page, _, html in rows:
        data = (html or "").encode()
        if len(data) >= 1000:
            held[data] = max(held.get(data, -1), page if page is not None else -1)
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        other = held.get(data, page)
        revisit = other != page and other != -1
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                    other if revisit else None))
    return sorted(out, key=str)


def test_pages_come_back_whole(spark, tmp_path):
    rows = [(1, "http://a/x y", "é" * 600), (2, None, "é" * 600), (9, "http://b", "é" * 600), (3, "u", None), (4, "u", ""),
            (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 80), (8, "u", "\x00" * 3_000_000),
            (9, "http://b", "é" * 600), (10, "u", "\n" * 1000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = warc.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == _expected(rows)


def test_members_stand_alone_and_broken_archives_raise():
    record = lambda body: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    records = [record(b"one"), record(b""), record(b"\r\n\r\n three" * 200_000)]
    target = io.BytesIO()
    places = list(warc.split_stream(io.BytesIO(gzip.compress(b"".join(records))), target))
    data = target.getvalue()
    assert [gzip.decompress(data[a:a + n]) for a, n in places] == records
    assert gzip.decompress(data) == b"".join(records)
    for broken in (b"junk", records[0][:-6]):
        with pytest.raises((ValueError, EOFError)):
            list(warc.split_stream(io.BytesIO(gzip.compress(broken)), io.BytesIO()))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path)).collect() == []
