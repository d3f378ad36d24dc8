"""Tests that WARC archives are read in full regardless of split boundaries. The pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from factloom.equivalent_sql import load_sql
from factloom.llm import jobs
from factloom.llm.corpus import CORPUS_SCHEMAS
from factloom.llm.warc import (
    build_capture_index,
    build_page_records,
    read_warc,
    write_warc,
)
from factloom.llm.warc_members import WarcReader, CorruptArchiveError, encode_member
from tests.comparison import assert_rows
from tests.llm.samples import LONG_TEXT, random_text

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
TEXT_WITH_WARC_HEADER = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (9, "http://a.example/9", "same"),
    (2, "http://a.example/2", "same"),
    (5, None, "same"),
    (4, "http://a.example/\r\nWARC-Type: other", TEXT_WITH_WARC_HEADER),
    (7, "http://a.example/7", None),
    (8, "", ""),
    (-1, "http://a.example/long", LONG_TEXT),
]


def make_gzip_member(record_id, block, level=6):
    headers = [
        ("WARC-Type", "resource"),
        ("WARC-Record-ID", f"<urn:x:{record_id}>"),
        ("WARC-Date", "2024-01-01"),
    ]
    return gzip.compress(gzip.decompress(encode_member(headers, block)), level)


def read_in_ranges(data, range_bytes, skip_damaged=False):
    reader = WarcReader("test", io.BytesIO(data), len(data))
    ranges = [
        (start, min(start + range_bytes, len(data)))
        for start in range(0, len(data), range_bytes)
    ]
    return [
        record.block
        for start, end in ranges
        for record in reader.members(start, end, skip_damaged)
    ]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_reads_each_record_once_for_any_split_offset():
    blocks = [
        b"",
        b"\x1f\x8b\x08 is no member",
        gzip.compress(b"nor is this a record"),
        b"last",
    ]
    data = b"".join(
        make_gzip_member(record_id, block, level=0)
        for record_id, block in enumerate(blocks)
    )
    for step in range(1, len(data) + 1):
        assert read_in_ranges(data, step) == blocks


@pytest.mark.parametrize("step", [20_011, 70_001, 10**9])
def test_archive_nested_in_payload_is_not_parsed_as_records(step):
    rng = random.Random(0)
    nested_archive = b"".join(
        make_gzip_member(record_id, rng.randbytes(3000)) for record_id in range(60)
    )
    blocks = [
        rng.randbytes(9000),
        nested_archive,
        *(rng.randbytes(9000) for _ in range(20)),
        nested_archive,
    ]
    assert (
        read_in_ranges(
            b"".join(
                make_gzip_member(n, block, level=0) for n, block in enumerate(blocks)
            ),
            step,
        )
        == blocks
    )


@pytest.mark.parametrize("step", [5003, 40_009, 10**9])
def test_reader_raises_or_skips_only_corrupt_records(step):
    blocks = [random.Random(seed).randbytes(4000) for seed in range(50)]
    members = [
        make_gzip_member(record_id, block) for record_id, block in enumerate(blocks)
    ]
    members[25], members[49] = (
        members[25][:2000] + bytes(50) + members[25][2050:],
        members[49][:100],
    )
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(b"".join(members), step)
    assert (
        read_in_ranges(b"".join(members), step, skip_damaged=True)
        == blocks[:25] + blocks[26:49]
    )


def test_reads_third_party_archive_across_multiple_partitions(spark, tmp_path):
    def make_record(record_id, block):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Date: 2020\r\nWARC-Record-ID:\r\n  <urn:x:{record_id}>\r\n"
        return gzip.compress(
            f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    blocks = [random.Random(seed).randbytes(2500) for seed in range(300)]
    (tmp_path / "a b.warc.gz").write_bytes(
        b"".join(make_record(*pair) for pair in enumerate(blocks))
    )
    records = read_warc(spark, str(tmp_path), range_bytes=50_000)
    assert records.select(spark_partition_id()).distinct().count() > 1
    actual = records.selectExpr("headers['warc-record-id']", "http_head", "payload")
    assert_rows(
        actual,
        [
            (f"<urn:x:{record_id}>", None, block)
            for record_id, block in enumerate(blocks)
        ],
    )


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    pages = frame(
        CORPUS_SCHEMAS["pages"],
        [*PAGES, PAGES[1], (None, None, "same"), (None, None, random_text(1))],
    )
    with_name_collisions = pages.withColumns(
        {name: lit(0) for name in ("payload", "page", "row", "rank", "headers")}
    )
    write_warc(build_page_records(with_name_collisions, CAPTURED_AT), str(tmp_path))
    records = read_warc(spark, str(tmp_path), range_bytes=30_000)
    payloads = records.filter("headers['warc-type'] = 'response'").selectExpr(
        "string(payload)"
    )
    assert_rows(
        payloads,
        [("same",), (TEXT_WITH_WARC_HEADER,), ("",), (LONG_TEXT,), (random_text(1),)],
    )
    index = build_capture_index(records).filter(col("payload_digest") == digest("same"))
    revisits = [(page_id, 4, "revisit", "2") for page_id in ("2", "5", "9", None)]
    expected = [("2", 4, "response", None), *revisits]
    assert_rows(
        index.select("page_id", "payload_bytes", "record_type", "refers_to"), expected
    )
    assert (
        records.selectExpr("headers['warc-record-id']").distinct().count()
        == pages.count()
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n") == pages.count()
    )
    with pytest.raises(FileExistsError):
        write_warc(build_page_records(pages, CAPTURED_AT), str(tmp_path))


@pytest.mark.parametrize("pages", [None, PAGES, []], ids=["generated", "odd", "empty"])
def test_job_matches_equivalent_sql(spark, corpus, medium_dir, pages):
    data_dir = medium_dir if pages is None else corpus(pages=pages)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    assert_rows(
        jobs.archived_pages(spark, data_dir),
        connection.sql(load_sql("archived_pages")).fetchall(),
    )
