"""Write and read web archives (WARC 1.1), and group their records into captures.

A crawler logs one fetch as several records: the request, the response and metadata about both. They
are linked only by ``WARC-Concurrent-To`` headers, which may point in either direction and reference
other files. Grouping is therefore a join on record ids and does not depend on record order.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.functions.columns import nulls_last_key
from tablelens.llm.components import connected_components
from tablelens.llm.frames import bounded_slices, join_salted
from tablelens.operators.joins import LookupTable, join_lookup
from tablelens.runtime import literally, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE_TYPES = ("response", "revisit", "resource")
RECORDS_SCHEMA = (
    "file string, position long, record_type string, record_id string, concurrent_to array<string>, "
    "refers_to string, target_uri string, headers map<string, string>, http_head string, "
    "fields map<string, string>, payload binary, payload_bytes long, payload_digest string"
)

BATCH_BYTES = 4 * 2**20
MAX_LINE_BYTES = 2**24
MAX_WHOLE_FILE_BYTES = 32 * 2**20
GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_from_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write each page as a request, a response and a metadata record to ``.warc.gz`` files in a new directory.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest ``page_id``
    is stored, and the others become revisit records that refer to it. Null ids sort last, ties are broken
    by URL, and only one of a set of duplicate rows becomes the response. The metadata record holds the id.

    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Payloads are
    never truncated. Other columns are ignored, and an empty DataFrame produces an empty archive.
    The executors rename the files to set their extension, so PyArrow must support the output file system.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select("page_id", col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    digests = pages.where(length("payload") >= revisit_from_bytes).drop("payload")
    digests = materialize(digests.withColumn("row", monotonically_increasing_id()))
    first_page = min_by(
        struct("page_id", "url", "row"), nulls_last_key("page_id", "url", "row")
    ).alias("first")
    duplicates = LookupTable.of(
        digests.groupBy("sha1")
        .agg(first_page, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    # Only the stored copy of a duplicated payload is shuffled.
    joined = duplicates.join_to(pages, ["sha1"])
    originals = joined.where(
        "first IS NOT NULL AND page_id <=> first.page_id AND url <=> first.url"
    )
    revisits = (
        duplicates.join_to(digests, ["sha1"], "inner")
        .where("row != first.row")
        .drop("row")
    )
    captures = joined.where("first IS NULL").unionByName(
        originals.dropDuplicates(["sha1"])
    )
    captures = captures.unionByName(revisits, allowMissingColumns=True).select(
        col("page_id").cast("string"),
        "url",
        "sha1",
        "payload",
        col("first.url").alias("first_url"),
        expr(
            "if(first IS NULL OR payload IS NULL, string(monotonically_increasing_id()), sha1)"
        ).alias("name"),
    )

    writer = _CaptureWriter(
        uuid.uuid4(),
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    members = captures.mapInArrow(writer.compress, "members binary").select(
        col("members").cast("string")
    )
    members.write.options(lineSep="\0", compression="none").text(output_dir)
    files = pages.sparkSession.read.load(
        literally(output_dir), "binaryFile"
    ).selectExpr("_metadata.file_path AS uri")
    files.mapInArrow(_rename_archive_files, files.schema).count()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one `RECORDS_SCHEMA` row per record.

    Spark loads archives of up to `MAX_WHOLE_FILE_BYTES` whole. Larger ones, of any size, are streamed
    record by record through PyArrow's file systems. ``payload_bytes`` and ``payload_digest`` are
    computed from the bytes read, not taken from the headers. A corrupt archive yields the records
    parsed so far, followed by one of type ``unreadable`` with the error message in ``fields``.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, uri, content in zip(
                batch["path"].to_pylist(), batch["uri"].to_pylist(), batch["content"]
            ):
                for position, record in enumerate(
                    _parse_archive(uri, content.as_buffer())
                ):
                    rows.append(record | {"file": file, "position": position})
                    if (
                        buffered_bytes := buffered_bytes
                        + record.get("payload_bytes", 0)
                        + 1024
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    max_bytes = min(
        MAX_WHOLE_FILE_BYTES,
        int(spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
    )
    small_files, large_files = (
        files.where(condition).selectExpr(
            "path", "_metadata.file_path AS uri", f"{content} AS content"
        )
        for condition, content in (
            (f"length <= {max_bytes}", "content"),
            (f"length > {max_bytes}", "binary(NULL)"),
        )
    )
    return small_files.union(large_files).mapInArrow(parse_batches, schema)


def group_concurrent_records(records: DataFrame, row_records: int = 1000) -> DataFrame:
    """Group concurrent records into rows of ``capture_id``, ``response``, ``requests``, ``metadata`` and ``others``.

    Records keep all their input columns, so drop ``payload`` first if it is not needed, and are listed
    in file order. A capture takes its id from its response; if it has none, ``response`` is null.
    Additional responses, such as duplicate records, go to ``others``. Records without an id or with a
    dangling reference form their own capture. A capture with more than ``row_records`` records is split
    into rows of about that size, distinguished by ``part``. Empty input gives an empty result.
    """
    is_response = coalesce(col("record_type").isin(*RESPONSE_TYPES), lit(False))
    # Response node ids sort first, so typical captures are already star graphs and need no extra iteration.
    record_key = coalesce("record_id", concat_ws("#", "file", "position"))
    node = concat(when(is_response, "0").otherwise("1"), record_key).alias("node")
    nodes = materialize(records.select(node, struct("*").alias("record")))

    targets = nodes.select("record.record_id", col("node").alias("target")).distinct()
    edges = nodes.select("node", explode("record.concurrent_to").alias("record_id"))
    edges = join_salted(edges, targets, "record_id", "node")
    components = connected_components(
        edges.selectExpr(
            "greatest(node, target) AS node", "least(node, target) AS root"
        )
    )
    members = nodes.join(components, "node", "left").select(
        coalesce("root", "node").alias("root"), "record"
    )
    members = materialize(members)

    oversized = (
        members.groupBy("root")
        .agg(ceil(count("*") / row_records).alias("parts"))
        .where("parts > 1")
    )
    part = pmod(
        xxhash64("record.file", "record.position"), coalesce("parts", lit(1))
    ).alias("part")
    grouped = join_lookup(members, oversized, ["root"]).groupBy("root", part)
    captures = grouped.agg(
        array_sort(collect_list("record"), _compare_by_position).alias("records")
    )

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda record: record["record_type"].isin(*types))

    def is_other_type(record: Column) -> Column:
        return coalesce(
            ~record["record_type"].isin(*RESPONSE_TYPES, "request", "metadata"),
            lit(True),
        )

    responses = filter_by_type(*RESPONSE_TYPES)
    return captures.select(
        expr("substring(root, 2)").alias("capture_id"),
        "part",
        get(responses, 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
        concat(
            F.slice(responses, 2, size("records")), F.filter("records", is_other_type)
        ).alias("others"),
    )


def _compare_by_position(one: Column, other: Column) -> Column:
    left_key, right_key = (
        struct(record["file"], record["position"]) for record in (one, other)
    )
    return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


class _CaptureWriter:
    def __init__(self, namespace: uuid.UUID, date: str):
        self.namespace, self.date = namespace, date

    def compress(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress each record into its own gzip member, as WARC tools expect, omitting each capture's last byte.

        That byte is the high byte of the member's length field, a zero, which Spark's text writer restores
        as the line separator. Its output committer can then write to any file system, safely under task retries.
        """
        for batch in batches:
            for row_slice in bounded_slices(batch["payload"], BATCH_BYTES):
                members = [
                    b"".join(self._capture(**page))
                    for page in batch[row_slice].to_pylist()
                ]
                members = [
                    (data if data[-1] == 0 else data + gzip.compress(b""))[:-1]
                    for data in members
                ]
                yield pa.record_batch({"members": members})

    def _capture(self, page_id, url, sha1, payload, first_url, name) -> list[bytes]:
        uri = _escape_uri(url)
        host, target = re.match(r"(?:.*?://([^/?#]*))?([^#]*)", uri).groups("")
        concurrent_to = {
            "WARC-Concurrent-To": self._record_id(
                name, "response" if payload is not None else "revisit"
            )
        }
        request = _serialize_headers(f"GET {target or '/'} HTTP/1.1", {"Host": host})
        metadata = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()

        http_headers = {"Content-Type": "text/html; charset=utf-8"}
        warc_headers = {"WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(sha1))}"}
        if payload is None:
            record_type = "revisit"
            block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
            warc_headers["WARC-Profile"] = REVISIT_PROFILE
            warc_headers["WARC-Refers-To"] = self._record_id(sha1, "response")
            warc_headers["WARC-Refers-To-Target-URI"] = _escape_uri(first_url)
            warc_headers["WARC-Refers-To-Date"] = self.date
        else:
            record_type = "response"
            block = (
                _serialize_headers(
                    "HTTP/1.1 200 OK", http_headers | {"Content-Length": len(payload)}
                )
                + payload
            )
        return [
            self._record(
                name,
                uri,
                "request",
                concurrent_to,
                "application/http; msgtype=request",
                request,
            ),
            self._record(
                name,
                uri,
                record_type,
                warc_headers,
                "application/http; msgtype=response",
                block,
            ),
            self._record(
                name,
                uri,
                "metadata",
                concurrent_to,
                "application/warc-fields",
                metadata,
            ),
        ]

    def _record(
        self,
        name: str,
        uri: str,
        record_type: str,
        extra_headers: dict,
        content_type: str,
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(name, record_type),
            "WARC-Date": self.date,
            "WARC-Target-URI": uri,
            **extra_headers,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        return zlib.compress(
            _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n",
            GZIP_LEVEL,
            wbits=31,
        )

    def _record_id(self, name: str, record_type: str) -> str:
        return f"<{uuid.uuid5(self.namespace, f'{name} {record_type}').urn}>"


def _rename_archive_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Change the file extensions to ``.warc.gz``. A retried task skips files it has already renamed."""
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            file_system, path = FileSystem.from_uri(uri)
            if file_system.get_file_info(path).is_file:
                file_system.move(path, path.removesuffix(".txt") + ".warc.gz")
        yield batch


def _parse_archive(uri: str, content: pa.Buffer | None) -> Iterator[dict]:
    if content is None:
        file_system, path = FileSystem.from_uri(uri)
        source = file_system.open_input_stream(path, compression=None)
    else:
        source = pa.BufferReader(content)
    with io.BufferedReader(source, 2**20) as reader:
        yield from _parse_records(reader)


def _parse_records(reader: io.BufferedReader) -> Iterator[dict]:
    stream = (
        gzip.GzipFile(fileobj=reader)
        if reader.peek(2).startswith(b"\x1f\x8b")
        else reader
    )
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("expected the start of a record")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"record_type": "unreadable", "fields": {"error": str(error)}}


def _parse_header_fields(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines up to the first blank line, lowercasing names and unfolding multiline values."""
    fields = []
    for line in lines:
        if not (text := line.strip().decode(errors="replace")):
            break
        if line[:1] in b" \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text}".lstrip(" "))
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.lstrip(" \t")))
    return fields


def _parse_record(stream: BinaryIO) -> dict:
    fields = _parse_header_fields(stream)
    headers, chunks = dict(fields), []
    if not headers.get("content-length", "").isdigit():
        raise ValueError("a record has no valid Content-Length")
    remaining_bytes = int(headers["content-length"])
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, BATCH_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise EOFError("the archive ends inside a record")

    payload = b"".join(chunks)
    http_head = None
    content_type = headers.get("content-type", "")
    if content_type.startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http_head = head.decode(errors="replace")
    has_fields = content_type.startswith("application/warc-fields")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "fields": (
            dict(_parse_header_fields(payload.splitlines())) if has_fields else None
        ),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _base32(hashlib.sha1(payload).digest()),
    }
