import pytest

from encore.llm import jobs, warc

HTTP = b"HTTP/1.0 200 OK\r\nX-Page: %d\r\n\r\n"
PAGE = r"cast(regexp_extract(http, 'X-Page: (\\d+)', 1) as bigint)"


def _arc(version, bodies):
    """A made-up archive; bodies are (number, payload)."""
    extra = b"" if version == 1 else b" 200 - - 0 a.arc"
    about = b"%d 0 test\nfields\n" % version
    out = b"filedesc://a.arc 0.0.0.0 20010101 text/plain%s %d\n%s" % (extra, len(about), about)
    for number, payload in bodies:
        body = HTTP % number + payload
        out += b"\nhttp://a.example/with space/%d 192.0.2.7 20010203 text/html%s %d\n%s" % (number, extra, len(body), body)
    return out


def test_both_versions_parse_by_declared_length():
    tricky = b"line\n\nhttp://b.example 1.1.1.1 2001 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
    for version in (1, 2):
        records = list(warc.parse_arc(_arc(version, [(1, tricky), (2, b"")])))
        assert [r["url"] for r in records] == ["http://a.example/with space/1", "http://a.example/with space/2"]
        assert records[0]["body"] == HTTP % 1 + tricky
    with pytest.raises(ValueError, match="ends after"):
        list(warc.parse_arc(_arc(1, [(1, b"abc")])[:-1]))
    with pytest.raises(ValueError, match="not an ARC record header"):
        list(warc.parse_arc(b"filedesc://a 0 2001 text/plain 4\n2 0\n\nhttp://a 1 2001 text/html 1\nx"))


def test_round_trip_and_revisits(spark):
    pages = [(3, b"same"), (1, b"same"), (2, "é\r\n\r\nWARC/1.1\n".encode()), (4, b""), (5, b""), (6, b"same")]
    archives = spark.createDataFrame([(_arc(1, pages[:3]),), (_arc(2, pages[3:]),), (None,), (b"",)], "content binary")
    got = {r["page_id"]: r for r in jobs.converted_archives(archives, PAGE).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 4), 6: ("revisit", 1)}
    assert all(got[k]["payload_bytes"] == len(v) and got[k]["payload_digest"] == warc.base32_sha1(v) for k, v in pages)


def test_read_back_keeps_payloads(spark, tmp_path):
    records = warc.convert_arc(spark.createDataFrame([(_arc(2, [(1, b"one\n"), (2, b"\xff\xfe")]),)], "content binary"))
    warc.write_warc(warc.mark_revisits(records, PAGE), str(tmp_path / "w"))
    back = {r["url"][-1]: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert bytes(back["1"]["payload"]) == b"one\n" and bytes(back["2"]["payload"]) == b"\xff\xfe"
    assert back["1"]["date"] == "2001-02-03T00:00:00Z" and back["1"]["record_id"].startswith("<urn:uuid:")


def test_no_archives(spark):
    assert jobs.converted_archives(spark.createDataFrame([], "content binary"), PAGE).count() == 0
