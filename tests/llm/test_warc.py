"""Test lossless WARC round trips, and capture assembly on synthetic third-party archives."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from hearthline.llm import queries, transactions, warc
from hearthline.llm.warc_format import (
    CorruptArchiveError,
    Record,
    compressed,
    iter_records,
)
from tests.llm.support import table, write_tables
from tests.support import assert_same_rows, collect_sorted

WARC_LIKE_CONTENT = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_warc_record(
    record_type: str, record_id: str | None, *concurrent_to: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *[f"WARC-Record-ID:\r\n {record_id}"] * bool(record_id),
    ]
    lines += [f"WARC-Concurrent-To: {linked_id}" for linked_id in concurrent_to]
    return "\r\n".join([*lines, "Content-Length: 2", "", "ok", "", ""]).encode()


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    long_text = "long " * 500_000
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: z", WARC_LIKE_CONTENT),
        (2, None, None),
        (3, "u", ""),
    ]
    pages += [
        (4, "u", long_text),
        (5, "u", long_text),
        (5, "u", long_text),
        (None, "u", long_text),
        (5, "v", "other"),
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(table(spark, "pages", pages), archive_dir, min_revisit_bytes=1)

    captures_df = transactions.assemble_captures(warc.read_records(spark, archive_dir))
    result_df = transactions.resolve_revisits(captures_df).select(
        transactions.get_metadata_field("metadata", warc.PAGE_ID_FIELD),
        "capture.target_uri",
        "capture.payload",
        "original.capture.payload",
        "requests.record_type",
    )
    expected = [
        (
            "1",
            "http://a.example/x%20y%0D%0AWARC-Type:%20z",
            WARC_LIKE_CONTENT.encode(),
            None,
        ),
        ("2", "about:blank", b"", None),
        ("3", "u", b"", None),
        ("4", "u", b"", long_text.encode()),
        ("5", "u", long_text.encode(), None),
        ("5", "v", b"other", None),
        (None, "u", b"", long_text.encode()),
    ]
    assert_same_rows(
        collect_sorted(result_df), [(*row, ["request"]) for row in expected]
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    ]
    assert b"".join(contents).count(b"WARC/1.1\r\nWARC-Type: ") == 3 * len(pages)


def test_stores_duplicate_payload_under_highest_page_id(spark, tmp_path):
    pages = [
        *((page_id, "u", "same") for page_id in range(200)),
        (300, "u", None),
        (301, None, ""),
    ]
    result_df = queries.query_archived_captures(
        spark, write_tables(tmp_path, pages=pages)
    )
    shared_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in (b"same", b"")
    )
    assert collect_sorted(result_df) == [
        *((page_id, 4, shared_digest, "revisit", 199) for page_id in range(199)),
        (199, 4, shared_digest, "response", None),
        (300, 0, empty_digest, "revisit", 301),
        (301, 0, empty_digest, "response", None),
    ]


def test_resolves_record_links_in_both_directions_across_files(spark, tmp_path):
    plain_records = [
        ("warcinfo", "info"),
        ("response", "a", "a-req"),
        ("response", "b"),
        ("response", "b"),
    ]
    gzip_records = [
        ("request", "a-req"),
        ("metadata", "a-meta", "a-req"),
        ("request", "b-req", "b"),
    ]
    gzip_records += [
        ("metadata", "b-meta", "b-req"),
        ("metadata", "both", "a", "b"),
        ("resource", None),
    ]
    gzip_records += [("request", "orphan", "lost"), ("request", "b-req", "b")]
    (tmp_path / "1.warc").write_bytes(
        b"".join(make_warc_record(*record) for record in plain_records)
    )
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(gzip.compress(make_warc_record(*r)) for r in gzip_records)
    )
    captures_df = transactions.assemble_captures(
        warc.read_records(spark, str(tmp_path))
    )
    assert collect_sorted(
        captures_df, "capture.record_type", "requests.record_id", "metadata.record_id"
    ) == [
        ("resource", [], []),
        ("response", ["a-req"], ["a-meta", "both"]),
        ("response", ["b-req"], ["b-meta", "both"]),
        (None, ["orphan"], []),
    ]


def test_duplicate_records_and_shared_link_ids_do_not_fan_out(spark, tmp_path):
    dup_records = [
        ("request", "req"),
        ("response", "copied", "req"),
        ("metadata", "meta", "copied"),
    ]
    record_ids = [str(i) for i in range(3000)]
    records = dup_records * 3000 + [
        ("response", record_id, "crawl") for record_id in record_ids
    ]
    records += [
        ("metadata", f"about-{record_id}", record_id, "crawl")
        for record_id in record_ids
    ]
    (tmp_path / "1.warc").write_bytes(
        b"".join(make_warc_record(*record) for record in records)
    )
    captures_df = transactions.assemble_captures(
        warc.read_records(spark, str(tmp_path))
    )
    assert_same_rows(
        collect_sorted(
            captures_df, "capture_id", "requests.record_id", "metadata.record_id"
        ),
        [
            ("copied", ["req"], ["meta"]),
            *((record_id, [], [f"about-{record_id}"]) for record_id in record_ids),
        ],
    )


def test_large_compressed_record_ends_with_zero_byte():
    data = compressed(Record([], b"x" * 2**24))
    assert data.endswith(b"\0") and [
        len(r.block) for r in iter_records(data, "huge")
    ] == [2**24]


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "archive",
    [
        b"junk",
        make_warc_record("request", "a")[:-5],
        compressed(Record([], b"abc"))[:-9],
    ],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(CorruptArchiveError, match="some-file"):
        list(iter_records(archive, "some-file"))
