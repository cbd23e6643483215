"""All WARC archives in these tests, including the corrupted ones, are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stockscope.llm import queries
from stockscope.llm.revisits import canonical_url, resolve_revisits
from stockscope.llm.warc import parse_records
from stockscope.llm.warc_files import read_archives
from tests.llm import plain
from tests.llm.corpora import to_multiset, with_conflicting_columns

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
URL = "http://example.org/a"


def make_warc_record(
    record_id, minute, status, headers='ETag: "1"', body=b"", url=URL, **fields
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n\r\n".encode() + body
    fetched_at = (
        None
        if minute is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    )
    warc_headers = {
        "Type": "revisit" if status == 304 else "response",
        "Profile": NOT_MODIFIED_PROFILE if status == 304 else None,
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": fetched_at and f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        **{field.replace("_", "-"): value for field, value in fields.items()},
    }
    header_lines = "".join(
        f"WARC-{field}: {value}\r\n" for field, value in warc_headers.items() if value
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_warc_files(spark, *files: bytes | None):
    rows = [(str(index), content) for index, content in enumerate(files)]
    return parse_records(spark.createDataFrame(rows, "path string, content binary"))


def test_parses_uncompressed_gzipped_and_corrupted_files(spark):
    body = b"\r\n\r\nWARC/1.1\r\n\xff" * 100_000
    first = make_warc_record("a", 0, 200, "X-Long: one\r\n\ttwo", body)
    second = make_warc_record("b", 1, 304)
    gzipped = gzip.compress(first) + gzip.compress(second)
    rows = parse_warc_files(
        spark, first + second, gzipped, first + second[:-9], b"junk", b"", None
    ).collect()
    assert to_multiset(
        (row.path, row.record_id, row.status, bool(row.error)) for row in rows
    ) == to_multiset(
        [(path, "a", 200, False) for path in "012"]
        + [(path, "b", 304, False) for path in "01"]
        + [(path, None, None, True) for path in "23"]
    )
    responses = [row for row in rows if row.status == 200]
    assert to_multiset(responses, "headers", "payload") == to_multiset(
        [([("x-long", "one two")], body)] * 3
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User:pw@Example.ORG:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        "<https://example.org:443/A/b?gclid=1>": "https://example.org/A/b",
        " https://example.org:80/a@b ": "https://example.org:80/a@b",
        "example.org/a": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_all_outcomes_and_edge_case_records(spark):
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    archive = [
        make_warc_record("early", 0, 304),
        make_warc_record("old", 1, 200, body=b"old"),
        make_warc_record("same instant", 1, 304),
        make_warc_record("twice", 2, 304, url="HTTP://EXAMPLE.org:80/a#x"),
        make_warc_record("twice", 2, 304),
        make_warc_record("new a", 3, 200, 'ETag: "9"', b"loses the tie"),
        make_warc_record("new b", 3, 200, f'ETag: "2"\r\n{last_modified}', b"new"),
        make_warc_record("partial", 4, 206, 'ETag: "2"', b"ne"),
        make_warc_record("cut", 4, 200, 'ETag: "2"', b"n", Truncated="length"),
        make_warc_record("stale", 5, 304, f'ETag: "1"\r\n{last_modified}'),
        make_warc_record("weak", 5, 304, 'ETag: W/"2"'),
        make_warc_record("by date", 5, 304, last_modified),
        make_warc_record("bare", 5, 304, "Server: x"),
        make_warc_record(
            "moved",
            5,
            304,
            last_modified,
            url="http://other.org/",
            Refers_To_Target_URI=URL,
        ),
        make_warc_record("elsewhere", 5, 304, url="http://other.org/"),
        make_warc_record(
            "digest", 5, 304, last_modified, Profile="identical-payload-digest"
        ),
        make_warc_record("no time", None, 304),
        make_warc_record("no url", 6, 200, url=None),
        make_warc_record(None, 7, 304, url=None),
    ]
    result_df = resolve_revisits(
        with_conflicting_columns(parse_warc_files(spark, *archive), "url", "outcome")
    )
    assert to_multiset(
        result_df, "record_id", "outcome", "response_id", "payload"
    ) == to_multiset(
        [
            ("early", "no_earlier_response", None, None),
            ("same instant", "no_earlier_response", None, None),
            *[("twice", "resolved", "old", b"old")] * 2,
            ("stale", "validator_mismatch", "new b", None),
            *(
                (record_id, "resolved", "new b", b"new")
                for record_id in ("weak", "by date", "moved")
            ),
            ("bare", "no_validator", "new b", None),
            ("elsewhere", "no_earlier_response", None, None),
            ("digest", "other_profile", "new b", None),
            ("no time", "unplaceable", None, None),
            (None, "unplaceable", None, None),
        ]
    )


def test_only_permitted_headers_are_updated(spark):
    response_headers = 'ETag: "1"\r\nContent-Length: 4\r\nVary: a\r\nVary: b\r\nX-Hop: old\r\nServer: s'
    revisit_headers = 'etag: "1"\r\nContent-Length: 0\r\nVARY: c\r\nConnection: close, X-Hop\r\nX-Hop: new'
    records_df = parse_warc_files(
        spark,
        make_warc_record("a", 0, 200, response_headers),
        make_warc_record("b", 1, 304, f"{revisit_headers}\r\nAge: 5"),
    )
    (revisit,) = resolve_revisits(records_df).collect()
    assert revisit.payload == b""
    assert list(map(tuple, revisit.headers)) == [
        *(("content-length", "4"), ("x-hop", "old"), ("server", "s")),
        *(("etag", '"1"'), ("vary", "c"), ("age", "5")),
    ]


def test_resolves_skewed_url_across_range_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    response_ids = set(random.Random(1).sample(range(20, 800), 6))
    archive = [
        make_warc_record(f"r{n}", n, 200 if n in response_ids else 304)
        for n in range(800)
    ]
    prev_response_ids = {
        n: max((r for r in response_ids if r < n), default=None) for n in range(800)
    }
    result_df = resolve_revisits(
        parse_warc_files(spark, b"".join(archive[::2]), b"".join(archive[1::2]))
    )
    assert to_multiset(result_df, "record_id", "response_id") == to_multiset(
        (f"r{n}", prev_id and f"r{prev_id}")
        for n, prev_id in prev_response_ids.items()
        if n not in response_ids
    )


def test_empty_archive(spark):
    assert resolve_revisits(parse_warc_files(spark)).collect() == []


def test_skewed_payload_join_is_distributed_across_tasks(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 16)
    n_revisits = 6_000
    records_df = spark.range(-1, n_revisits + 1).selectExpr(
        "string(id) AS record_id",
        "if(id = 0, 'response', 'revisit') AS record_type",
        "if(id = 0, 200, 304) AS status",
        "'http://example.org/' AS target_uri",
        "timestamp_seconds(id) AS fetched_at",
        "array(named_struct('name', 'etag', 'value', 'first')) AS headers",
        "binary(if(id = 0, 'page', '')) AS payload",
        *(
            f"string(NULL) AS {name}"
            for name in ("profile", "refers_to_uri", "truncated")
        ),
    )

    resolved_df = resolve_revisits(records_df, tile_revisits=50)

    actual = resolved_df.select(
        "outcome", "payload", F.spark_partition_id().alias("task")
    ).collect()
    assert to_multiset(actual, "outcome", "payload") == {
        ("resolved", b"page"): n_revisits,
        ("no_earlier_response", None): 1,
    }
    assert max(to_multiset(actual, "task").values()) < n_revisits / 4


@pytest.mark.parametrize("split_bytes", [333, 20_000])
def test_split_reads_match_whole_file_reads(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    nested_records = [
        make_warc_record(f"inner {n}", n, 200, body=rng.randbytes(300))
        for n in range(8)
    ]
    bodies = [
        b"",
        rng.randbytes(3_000),
        b"".join(nested_records),
        b"".join(map(gzip.compress, nested_records)),
    ]
    records = [
        make_warc_record(f"r{n}", n, 200, body=rng.choice(bodies)) for n in range(30)
    ]
    # Compression level 0 leaves gzip members nested in a payload visible in the outer file's bytes.
    uncompressed = b"".join(records)
    gzipped = b"".join(gzip.compress(r, 0) for r in records)
    files = {
        "a.warc": uncompressed,
        "_b/b.warc.gz": gzipped,
        "whole.WARC.GZ": gzip.compress(uncompressed),
        "blocks.warc.gz": b"".join(
            gzip.compress(r[:99]) + gzip.compress(r[99:]) for r in records
        ),
        "cut.warc.gz": gzipped[:-2_000],
        "torn.warc.gz": gzipped[:30_000] + gzipped[31_000:],
        "torn.warc": uncompressed[:30_000] + uncompressed[31_000:],
        "junk.warc": b"junk" * 500,
        "empty.warc": b"",
    }
    (tmp_path / "_b").mkdir()
    for name, content in {**files, "notes.txt": b"no archive"}.items():
        (tmp_path / name).write_bytes(content)
    file_rows = [
        (f"file:{tmp_path}/{name}", content) for name, content in files.items()
    ]

    result_df = read_archives(spark, str(tmp_path), split_bytes)

    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    expected_df = parse_records(
        spark.createDataFrame(file_rows, "path string, content binary")
    )
    assert to_multiset(rows, *result_df.columns) == to_multiset(expected_df)
    assert len({row.task for row in rows if row.path.endswith("b.warc.gz")}) > 1


def test_query_matches_reference_on_random_crawl(spark, tmp_path):
    rng = random.Random(7)
    captures = []
    files = [b""] * 3
    for index in range(900):
        page, minute, status = (
            rng.randrange(40),
            rng.randrange(12),
            rng.choice([200, 304, 404]),
        )
        etag = rng.choice([None, '"1"', '"2"', 'W/"1"'])
        last_modified = rng.choice([None, "Mon", "Tue"])
        headers = {
            "etag": etag,
            "last-modified": last_modified,
            "content-type": f"text/{index}",
            "age": "1",
        }
        headers = {name: value for name, value in headers.items() if value}
        captures.append((minute, f"r{index}", page, status, headers))
        url = rng.choice(
            ["http://a.org/{}", "HTTP://A.org:80/{}?utm_source=x#y"]
        ).format(page)
        header_lines = "\r\n".join(
            f"{name}: {value}" for name, value in headers.items()
        )
        record = make_warc_record(
            f"r{index}", minute, status, header_lines, f"r{index}".encode(), url
        )
        files[index % 3] += gzip.compress(record)
    for index, content in enumerate(files):
        (tmp_path / f"{index}.warc.gz").write_bytes(content)

    def resolve(minute: int, page: int, revisit_headers: dict) -> tuple:
        earlier_responses = [
            capture
            for capture in captures
            if capture[0] < minute and capture[2:4] == (page, 200)
        ]
        if not earlier_responses:
            return "no_earlier_response", None, None, None
        _, response_id, _, _, response_headers = max(earlier_responses)
        validators = [
            field
            for field in ("etag", "last-modified")
            if field in response_headers and field in revisit_headers
        ]
        if not validators or revisit_headers[validators[0]] not in (
            response_headers[validators[0]],
            f"W/{response_headers[validators[0]]}",
        ):
            return (
                "validator_mismatch" if validators else "no_validator",
                response_id,
                None,
                None,
            )
        merged_headers = (
            response_headers
            | revisit_headers
            | {"content-type": response_headers["content-type"]}
        )
        return (
            "resolved",
            response_id,
            plain.sha256(response_id),
            sorted(map(": ".join, merged_headers.items())),
        )

    result_df = queries.revisit_resolution(spark, str(tmp_path))

    result_df = result_df.withColumn("headers", F.sort_array(F.split("headers", "\n")))
    assert to_multiset(
        result_df, "record_id", "outcome", "response_id", "payload_sha256", "headers"
    ) == to_multiset(
        (record_id, *resolve(minute, page, headers))
        for minute, record_id, page, status, headers in captures
        if status == 304
    )


def test_directory_without_archives(spark, tmp_path):
    assert read_archives(spark, str(tmp_path)).collect() == []
