"""Tests for WARC parsing and revisit resolution, using synthetic records, some deliberately malformed."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import col, length, lit, spark_partition_id

from tallyline.llm.warc import canonical_url, parse_records, read_warc, resolve_revisits
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
BINARY_PAYLOAD = b"\xff\xfe\r\n\r\n\x00" * 300_000


def make_record(
    record_type, record_id, url, minute, status, headers, payload=b"", fields=()
):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    timestamp = (
        "never"
        if minute is None
        else f"{datetime(2024, 1, 1) + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {timestamp}",
    ]
    warc_headers += [
        f"WARC-Target-URI: {url}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(warc_headers).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, url, minute, *headers, status=200, payload=None, fields=()
):
    return make_record(
        "response",
        record_id,
        url,
        minute,
        status,
        headers,
        record_id.encode() if payload is None else payload,
        fields,
    )


def make_revisit(record_id, url, minute, *headers, profile="server-not-modified"):
    return make_record(
        "revisit",
        record_id,
        url,
        minute,
        304,
        headers,
        fields=[PROFILE_HEADER_PREFIX + profile],
    )


def parse_captures(spark, records):
    df = spark.createDataFrame([(content,) for content in records], "record binary")
    return parse_records(with_conflicting_columns(df))


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTP://user@WWW.Example.ORG:80?utm_source=x#top": "example.org/",
        "https://example.org.:443/A/b?z=1&gclid=5&a=2&": "example.org/A/b?a=2&z=1",
        " http://m.example.org:8080/?utm=1": "m.example.org:8080/?utm=1",
        "http:///path": None,
        "": None,
        None: None,
    }
    urls = make_df(spark, [(url,) for url in expected_by_url], "url string")
    assert dict(rows(urls.select("url", canonical_url(col("url"))))) == expected_by_url


def test_record_parsing_is_byte_exact(spark):
    record = make_response(
        "r",
        "<http://é.example/>",
        0,
        "A:1",
        "Folded: x\r\n\t y: z",
        "A:  2 ",
        payload=BINARY_PAYLOAD,
    )
    complete, truncated, *malformed = parse_captures(
        spark, [record, record[:-9], None, b"", b"\xff junk"]
    ).collect()
    assert (complete.url, complete.status, complete.is_truncated, complete.payload) == (
        "http://é.example/",
        200,
        False,
        BINARY_PAYLOAD,
    )
    assert list(map(tuple, complete.headers)) == [
        ("a", "1"),
        ("folded", "x y: z"),
        ("a", "2"),
    ]
    assert truncated.is_truncated and BINARY_PAYLOAD.startswith(truncated.payload)
    assert {
        (row.record_type, row.url, row.status, row.payload) for row in malformed
    } == {(None,) * 4}


def test_reads_plain_and_gzipped_warc_files(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    records = [
        make_response(str(n), "http://a/", n, payload=BINARY_PAYLOAD[:n])
        for n in range(40)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:30]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[30:])))
    assert_same_rows(
        read_warc(spark, str(tmp_path)), rows(parse_captures(spark, records))
    )


def test_revisits_resolve_to_expected_outcomes(spark):
    records = [
        make_response("old", "http://a/", 1, 'ETag: "0"'),
        *[
            make_response(
                "a",
                "http://www.a",
                2,
                'ETag: "1"',
                "Last-Modified: Monday",
                payload=BINARY_PAYLOAD,
            )
        ]
        * 2,
        make_response("error", "http://a/", 3, status=503),
        make_response("cut", "http://a/", 4, fields=["WARC-Truncated: length"]),
        make_response("same time", "http://a/", 5),
        *[
            make_revisit(
                "strong", "https://A/#x", 5, 'ETag: "1"', "Last-Modified: Friday"
            )
        ]
        * 2,
        make_revisit("weak", "http://a/", 5, 'etag: W/"1"'),
        make_revisit("dated", "http://a/", 5, "Last-Modified: Monday"),
        make_revisit("bare", "http://a/", 5),
        make_revisit("stale", "http://a/", 5, 'ETag: "0"', "Last-Modified: Monday"),
        make_revisit("early", "http://a/", 1, 'ETag: "0"'),
        make_revisit("no time", "http://a/", None),
        make_revisit("by digest", "http://a/", 5, profile="identical-payload-digest"),
        make_response("b1", "http://b/", 1, 'ETag: W/"1"'),
        make_response("b2", "http://b/", 1, 'ETag: W/"1"', payload=b""),
        make_revisit("tie", "http://b/", 2, 'ETag: W/"1"'),
        make_revisit("too strong", "http://b/", 2, 'ETag: "1"'),
        make_response("nowhere", "", 1),
        make_revisit("no address", "", 2),
        None,
    ]
    expected = [
        *[("strong", "a", "validated", len(BINARY_PAYLOAD))] * 2,
        ("weak", "a", "validated", len(BINARY_PAYLOAD)),
        ("dated", "a", "validated", len(BINARY_PAYLOAD)),
        ("bare", "a", "unvalidated", len(BINARY_PAYLOAD)),
        ("stale", "a", "mismatch", None),
        ("tie", "b2", "validated", 0),
        ("too strong", "b2", "mismatch", None),
        *[
            (record_id, None, "orphan", None)
            for record_id in ("early", "no time", "no address")
        ],
    ]
    resolved = resolve_revisits(
        with_conflicting_columns(parse_captures(spark, records)).withColumn(
            "version", lit(1)
        )
    )
    assert_same_rows(
        resolved.select("record_id", "response_id", "outcome", length("payload")),
        expected,
    )


def test_only_permitted_headers_are_merged(spark):
    response_headers = (
        "Content-Length: 4",
        "Content-Type: text/html",
        "Link: a",
        "Link: b",
        "Server: old",
        "X-Hop: kept",
    )
    revisit_headers = (
        "Content-Length: 0",
        "LINK: c",
        "Link: d",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Expires: soon",
    )
    records = [
        make_response("page", "http://a/", 1, *response_headers),
        make_revisit("again", "http://a/", 2, *revisit_headers),
    ]
    (resolved,) = resolve_revisits(parse_captures(spark, records)).collect()
    assert resolved.payload == b"page"
    assert [f"{name}: {value}" for name, value in resolved.headers] == [
        "content-length: 4",
        "content-type: text/html",
        "server: old",
        "x-hop: kept",
        "link: c",
        "link: d",
        "expires: soon",
    ]


def test_resolution_with_skewed_urls_matches_brute_force_search(spark, as_if_huge):
    rng = random.Random(7)
    events = [
        (f"{n:03d}", f"http://{max(rng.randint(-6, 5), 0)}/", rng.randrange(200))
        for n in range(500)
    ]
    responses, revisits = events[:15], events[15:]
    expected = []
    for record_id, url, minute in revisits:
        _, latest_id = max(
            [
                (0, ""),
                *(
                    (ts, resp_id)
                    for resp_id, resp_url, ts in responses
                    if resp_url == url and ts < minute
                ),
            ]
        )
        expected.append((record_id, latest_id or None))
    records = [make_response(*event) for event in responses] + [
        make_revisit(*event) for event in revisits
    ]
    resolved = resolve_revisits(parse_captures(spark, records))
    assert_same_rows(
        resolved.select("record_id", col("payload").cast("string")), expected
    )


def test_duplicate_revisits_are_distributed_across_partitions(spark, as_if_huge):
    records = [
        make_response("page", "http://a/", 1),
        *[make_revisit("again", "http://a/", 2)] * 800,
    ]
    resolved = resolve_revisits(parse_captures(spark, records)).select(
        spark_partition_id(), "payload"
    )
    partition_ids, payloads = zip(*rows(resolved))
    assert payloads == (b"page",) * 800
    assert max(Counter(partition_ids).values()) < 800 / 3


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_captures(spark, [])).collect() == []
