import gzip

from ledgerline.llm.archives import digest, read_archives, salvage, write_archives


def record(number, body):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Payload-Digest: sha1:{digest(body)}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def read(data):
    found = list(salvage(data))
    at = 0
    for offset, length, _ in sorted({(o, n, None) for o, n, _ in found}):
        assert offset == at  # records and gaps cover the archive
        at += length
    assert at == len(data)
    return [r and r[6] for _, _, r in found]


def test_damaged_archives_lose_only_the_damaged_records():
    # archives made up and damaged on purpose for this test
    bodies = [b"", b"<p>one</p>", b"WARC/1.1\r\nnot a record\r\n\r\n", b"x" * 70_000, b"\x1f\x8b\x08 looks packed"]
    for pack in (lambda r: r, gzip.compress):
        parts = [pack(record(i, b)) for i, b in enumerate(bodies)]
        assert read(b"".join(parts)) == bodies
        cut = parts[1][: len(parts[1]) // 2]
        assert read(b"".join([parts[0], cut, *parts[2:]])) == [bodies[0], None, *bodies[2:]]
        spoilt = parts[3][:-9] + b"?" + parts[3][-8:]
        assert [b for b in read(b"".join([*parts[:3], spoilt, parts[4]])) if b is not None] == [*bodies[:3], bodies[4]]
        assert read(b"junk" + parts[1]) == [None, bodies[1]]
        assert read(parts[1] + parts[3][:-20]) == [bodies[1], None]


def http_record(body, block_digest="", header="Content-Type: text/html"):
    block = f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body
    more = f"WARC-Block-Digest: {block_digest or 'sha1:' + digest(block)}\r\n"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Type: application/http; msgtype=response\r\n{more}"
    return f"{head}WARC-Payload-Digest: sha1:{digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_responses_of_web_servers():
    # archives made up and damaged on purpose for this test
    one, two = http_record(b"<p>one</p>"), http_record(b"<p>two</p>")
    found = [r for _, _, r in salvage(one + gzip.compress(two))]
    assert [(r[1], r[5], r[6], r[7]) for r in found] == [("<urn:x>", 10, b, "HTTP/1.1 200 OK\r\nContent-Type: text/html") for b in (b"<p>one</p>", b"<p>two</p>")]
    assert read(one.replace(b"one", b"0ne") + two) == [None, b"<p>two</p>"]
    assert read(one.replace(b"200", b"404") + two) == [None, b"<p>two</p>"]  # only the digest of the block tells
    assert read(http_record(b"a", "sha256:" + "0" * 64) + http_record(b"b", "unknown:1")) == [None, b"b"]
    chunked = http_record(b"3\r\nabc\r\n0\r\n\r\n", header="Transfer-Encoding: chunked")
    assert read(chunked.replace(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:X")) == [b"3\r\nabc\r\n0\r\n\r\n"]


def test_records_quoted_in_a_damaged_page_are_not_records():
    # archive made up and damaged on purpose for this test
    outer = record(1, b"see " + record(2, b"quoted") + b" here")
    assert read(outer.replace(b"see", b"s??") + record(3, b"next")) == [None, b"next"]


def test_round_trip_with_revisits(spark, tmp_path):
    pages = [(5, "http://a", "same é"), (3, "http://b\r\nX: 1", "same é"), (9, None, None), (8, "http://c", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n"), (-2, "u", "z" * 5000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), archive_bytes=3000)
    rows = {r.record_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == len(pages)
    first = {"same é": 3, "": 8}
    for key, _, html in pages:
        r, body = rows[f"<urn:page:{key}>"], (html or "").encode()
        response = first.get(html or "", key) == key
        assert (r.payload_digest, r.payload_bytes) == (digest(body), len(body))
        assert (r.record_type, r.payload) == (("response", body) if response else ("revisit", b""))
        assert r.refers_to == (None if response else f"<urn:page:{first[html or '']}>")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0
