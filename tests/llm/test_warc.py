import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import array_join, lit

from tablelens.llm import queries, warc
from tablelens.operators import joins
from tablelens.runtime import with_settings
from tests.llm.support import CONFLICTING_COLUMN_NAMES, assert_same_rows

# Synthetic pages, some with text that looks like WARC syntax.
PAGES = [
    (5, "http://a.example/x?y#z", "<p>shared é</p>"),
    (3, "http://b.example", "<p>shared é</p>"),
    (3, "http://b.example", "<p>shared é</p>"),
    (None, "http://c.example/", "<p>shared é</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://d.example/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    ),
    (9, "no scheme", "same id, other page"),
    (None, None, "no id"),
    *((100 + i, "http://hot.example/", "hot") for i in range(300)),
]


def brute_force_warc_records(pages):
    first_id_by_payload = {}
    for page_id, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "revisit" if payload in first_id_by_payload else "response"
        ), first_id_by_payload.get(payload)
        first_id_by_payload.setdefault(payload, page_id)


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "payload", "sha1", "first"]
        ),
    )


def record(record_type, record_id, *concurrent_ids, body="body"):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID:\r\n  <{record_id}>"] if record_id else []),
    ]
    lines += [
        *(f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids),
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join([*lines, "", body, "", ""]).encode()


@pytest.mark.parametrize(
    ("rows", "broadcast_bytes"), [(PAGES, 2**20), (PAGES, 0), ([], 2**20)]
)
def test_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, monkeypatch, rows, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        brute_force_warc_records([row[::2] for row in rows]),
    )


def test_writes_one_gzip_member_per_record_for_any_payload_size(spark, tmp_path):
    rows = [*PAGES[:9], (10, "http://long.example/", "long " * 3_500_000)]
    warc.write_archives(
        create_pages_df(spark, rows), str(tmp_path / "out"), revisit_from_bytes=1
    )
    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [member[:10] + member[-4:] for member in members if member] == [
        b"WARC/1.1\r\n\r\n\r\n"
    ] * 3 * len(rows)

    captures = warc.group_concurrent_records(
        warc.read_records(spark, str(tmp_path / "out"))
    ).collect()
    responses = [
        capture.response
        for capture in captures
        if capture.response.record_type == "response"
    ]
    assert sorted(response.payload.decode() for response in responses) == sorted(
        ["", *{row[2] or "" for row in rows}]
    )
    assert all(
        response.headers["warc-payload-digest"] == f"sha1:{response.payload_digest}"
        for response in responses
    )
    assert [
        (len(capture.requests), len(capture.metadata), len(capture.others))
        for capture in captures
    ] == [(1, 1, 0)] * len(rows)
    assert all(
        capture.requests[0].target_uri == capture.response.target_uri
        for capture in captures
    )


def test_streams_archives_exceeding_binary_file_limit(spark, tmp_path):
    records = [record("response", f"r{i}", body=f"{i} " * 20) for i in range(300)]
    (tmp_path / "large 100%.warc").write_bytes(b"".join(records[:150]))
    (tmp_path / "large.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[150:299]))
    )
    (tmp_path / "small.warc").write_bytes(records[299])
    with with_settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        records_df = warc.read_records(spark, str(tmp_path)).selectExpr(
            "record_id", "string(payload)"
        )
        assert_same_rows(records_df, [(f"<r{i}>", f"{i} " * 20) for i in range(300)])


def test_captures_follow_links_in_either_direction_and_across_files(spark, tmp_path):
    records_a = [record("warcinfo", "i"), record("request", "q1", "r1")]
    records_a += [record("metadata", "m1", "q1"), record("request", "q2")]
    records_b = [
        record("response", "r2", "q2", "m2"),
        record("response", "r1"),
        record("response", "r1", body="again"),
    ]
    records_b += [
        record("metadata", "m2"),
        record("request", "q3", "gone"),
        record("resource", None),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records_b)))
    record_id_columns = [
        array_join(f"{name}.record_id", "")
        for name in ("requests", "metadata", "others")
    ]
    captures_df = warc.group_concurrent_records(warc.read_records(spark, str(tmp_path)))
    assert_same_rows(
        captures_df.select(
            "response.record_type", "response.record_id", *record_id_columns
        ),
        [
            ("response", "<r1>", "<q1>", "<m1>", "<r1>"),
            ("response", "<r2>", "<q2>", "<m2>", ""),
            ("resource", None, "", "", ""),
            (None, None, "<q3>", "", ""),
            (None, None, "", "", "<i>"),
        ],
    )


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"m{i}", "r") for i in range(500)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*metadata_records, record("response", "r")])
    )
    capture_rows = warc.group_concurrent_records(
        warc.read_records(spark, str(tmp_path)), row_records=100
    ).collect()
    sizes = [len(row.metadata) for row in capture_rows]
    assert (
        {row.capture_id for row in capture_rows} == {"<r>"}
        and sum(sizes) == 500
        and max(sizes) < 130
    )


def test_corruption_is_reported_after_preceding_valid_records(spark, tmp_path):
    """The archives are corrupted on purpose."""
    valid_record = record("response", "r")
    compressed = gzip.compress(valid_record)
    corrupt_archives = [
        valid_record + valid_record[:-8],
        valid_record + b"noise\r\n",
        compressed + compressed[:30],
        valid_record + b"WARC/1.0\r\n\r\n",
    ]
    for i, content in enumerate(corrupt_archives):
        (tmp_path / f"{i}.warc").write_bytes(content)
    records_df = warc.read_records(spark, str(tmp_path)).select(
        "position", "record_type"
    )
    assert_same_rows(
        records_df, [(0, "response"), (1, "unreadable")] * len(corrupt_archives)
    )
