"""Write pages to WARC archives and read records from them.

Each page is written as a transaction of three records: a request, a response (or a revisit for a
duplicate payload), and a metadata record with the page id. ``transactions`` reassembles them.

A null page gets an empty payload, and a null URL becomes ``about:blank``. Control characters and
spaces in URLs are percent-encoded. Null page ids sort lowest. Rows with the same id, URL and
payload produce identical records, which are assembled into one capture. Other columns are not
archived, and empty input produces archives with no records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.batches import (
    SLICE_BYTES,
    map_batches,
    iter_text_slices,
    encode_utf8,
)
from hearthline.llm.corpus import checkpoint_to_table
from hearthline.llm.warc_format import (
    Record,
    compressed,
    serialize_fields,
    iter_records,
    sha1_base32,
)
from hearthline.operators.joins import SALT_MASK, join_salted, salt_mask_agg
from hearthline.sources import files

PAGE_ID_FIELD = "page-id"

RECORDS_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, declared_digest string, header string,
    payload_bytes bigint, payload_digest string, payload binary
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f\s]")
_HOST_AND_PATH_PATTERN = re.compile(r"(?:[^/?#]*//(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def _make_record_id(capture_hash: str, role: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{capture_hash}/{role}')}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _build_transaction_records(
    page: dict, payload: bytes, date: str
) -> Iterator[Record]:
    target_uri = _encode_target_uri(page["url"])
    original = page["original"]
    ids = {
        role: _make_record_id(page["capture"], role)
        for role in ("request", "capture", "metadata")
    }

    def make_record(
        kind: str, role: str, content_type: str, block: bytes, *extra: tuple
    ) -> Record:
        fields = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", ids[role]),
            ("WARC-Date", date),
        ]
        fields += [
            ("WARC-Target-URI", target_uri),
            *extra,
            ("Content-Type", content_type),
        ]
        return Record(fields, block)

    host, path = _HOST_AND_PATH_PATTERN.match(target_uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield make_record("request", "request", "application/http;msgtype=request", request)

    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    kind, block = "response", b"HTTP/1.1 200 OK\r\n%s\r\n" % serialize_fields(
        http_headers
    )
    capture_fields = [
        ("WARC-Concurrent-To", ids["request"]),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
    ]
    if original and original["capture"] != page["capture"]:
        kind = "revisit"
        capture_fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", _make_record_id(original["capture"], "capture")),
            ("WARC-Refers-To-Target-URI", _encode_target_uri(original["url"])),
            ("WARC-Refers-To-Date", date),
        ]
    else:
        block += payload
    yield make_record(
        kind, "capture", "application/http;msgtype=response", block, *capture_fields
    )

    metadata = serialize_fields([(PAGE_ID_FIELD, page["page_id"])])
    capture_id = ids["capture"]
    yield make_record(
        "metadata",
        "metadata",
        "application/warc-fields",
        metadata,
        ("WARC-Concurrent-To", capture_id),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each payload, or null if the payload is unique or too small."""
    df = pages.select("page_id", "url", encode_utf8("html").alias("text"))
    df = df.withColumn("content", F.unhex(F.sha2("text", 256)))
    df = df.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    by_content = df.where(F.length("text") >= min_revisit_bytes).groupBy("content")
    original = F.max(F.struct("page_id", "capture", "url")).alias("original")
    payload_stats = by_content.agg(
        original, salt_mask_agg("capture"), F.count("*").alias("pages")
    )
    originals = payload_stats.where("pages > 1").select(
        "content", "original", SALT_MASK
    )
    return join_salted(
        df, checkpoint_to_table(originals, "originals"), ["content"], "capture"
    ).drop("content")


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``*.warc.gz`` to the new directory ``location``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores
    the payload and the others become revisit records. Each task writes one archive, which becomes
    visible only once complete.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, payloads in iter_text_slices(batches):
            page_rows = batch.drop_columns("text").to_pylist()
            transactions = map(
                partial(_build_transaction_records, date=date), page_rows, payloads
            )
            yield [
                [b"".join(map(compressed, records))[:-1] for records in transactions]
            ]

    # Spark's text sink writes bytes unchanged on any file system, but appends a separator to each
    # row. Using NUL as the separator restores the zero byte stripped from the gzip data above.
    encoded = map_batches(
        _with_originals(pages, min_revisit_bytes), encode_pages, "data binary"
    )
    encoded.select(F.col("data").cast("string")).write.text(
        location, "none", lineSep="\0"
    )
    for name in files.list_folder(pages.sparkSession, location):
        if name.startswith("part-"):
            archive_path = f"{location}/{name.removesuffix('.txt')}.warc.gz"
            files.move(pages.sparkSession, f"{location}/{name}", archive_path)


def _record_to_row(record: Record) -> tuple:
    fields = dict(record.fields)
    content_type = fields.get("content-type", "").lower()
    header = None
    payload = record.block
    if content_type.startswith("application/http"):
        header, payload = _HEADER_END_PATTERN.split(record.block, maxsplit=1)
    elif content_type.startswith("application/warc-fields"):
        header, payload = record.block.rstrip(), b""
    return (
        *(
            fields.get(f"warc-{name}")
            for name in ("record-id", "type", "target-uri", "date")
        ),
        [value for name, value in record.fields if name == "warc-concurrent-to"],
        fields.get("warc-refers-to"),
        fields.get("warc-payload-digest"),
        None if header is None else header.decode(errors="replace"),
        len(payload),
        sha1_base32(payload),
        payload,
    )


def read_records(
    spark: SparkSession, location: str, payloads: bool = True
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under ``location`` as ``RECORDS_SCHEMA`` rows.

    ``header`` holds the block's HTTP header or named fields, and ``payload`` holds the rest. The
    ``payload`` column is omitted if ``payloads`` is false. Payload size and digest are computed
    from the data, not read from the headers. Each task holds one compressed archive in memory at
    a time. A corrupt archive fails the job.
    """
    schema = RECORDS_SCHEMA if payloads else RECORDS_SCHEMA.rpartition(",")[0]

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for path, archive in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            for record in iter_records(archive.as_py(), path.as_py()):
                rows.append(_record_to_row(record)[: None if payloads else -1])
                if (
                    buffered_bytes := buffered_bytes + len(record.block) + 1
                ) > SLICE_BYTES:
                    yield list(map(list, zip(*rows)))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(map(list, zip(*rows)))

    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_batches(
        reader.load(location, "binaryFile").select("path", "content"),
        decode_archives,
        schema,
    )
