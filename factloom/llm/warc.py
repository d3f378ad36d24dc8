"""A writer and a splittable reader for web archives (WARC 1.1, one gzip member per record)."""

import io
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    explode,
    format_string,
    isnull,
    lit,
    lpad,
    make_valid_utf8,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    named_struct,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha1,
    struct,
    to_json,
    transform,
    translate,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factloom.files import Folder
from factloom.llm.frames import digest_of, sanitize_text
from factloom.llm.warc_members import WarcReader, encode_member
from factloom.operators.skew import join_lookup
from factloom.scratch import materialize, materialize_with_metrics

# The standard WARC profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MIN_RANGE_BYTES = 1 << 18
_MAX_RANGE_BYTES = 1 << 27
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23

_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 of ``content`` in uppercase base32, the digest format used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one WARC record (``headers`` and ``block``) per page, deduplicating payloads.

    Among pages with the same payload, the first by id (nulls last) and then URL becomes the ``response``. The
    rest, including duplicates of that row, become ``revisit`` records that reference it. Null HTML becomes an empty
    payload and a null URL becomes ``about:blank``. Non-null ids are written to the ``Page-ID`` header.
    Large pages are never split across records. Other columns are ignored, and empty input gives empty output.
    """
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = sanitize_text(html_column).cast("binary")
    url = coalesce(make_valid_utf8(url_column), lit("about:blank"))
    captures_df = pages.select(
        struct(
            isnull(id_column).alias("no_id"),
            col(id_column).alias("id"),
            url.alias("url"),
        ).alias("page"),
        digest_of(html_column).alias("content"),
        payload.alias("payload"),
    )
    payload_metadata = {
        "sha1": base32_sha1("payload"),
        "payload_bytes": octet_length("payload"),
    }

    rank = row_number().over(Window.partitionBy("content").orderBy("page"))
    responses_df = (
        captures_df.withColumn("rank", rank)
        .where("rank = 1")
        .withColumns(payload_metadata)
    )
    indexed_df = captures_df.withColumns(
        {**payload_metadata, "row": monotonically_increasing_id()}
    )
    metadata_df = materialize(indexed_df.drop("payload"), "captures")
    originals_df = metadata_df.groupBy("content").agg(
        F.min(struct("page", "row")).alias("first")
    )
    revisits_df = join_lookup(metadata_df, originals_df, ["content"]).where(
        "row != first.row"
    )

    revisit_headers = {
        "WARC-Record-ID": _record_id(date, "content", "page", "row"),
        "WARC-Profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(date, "content", "first.page"),
        "WARC-Refers-To-Target-URI": col("first.page.url"),
        "WARC-Refers-To-Date": date,
    }
    response_columns = _build_record(
        "response",
        date,
        {"WARC-Record-ID": _record_id(date, "content", "page")},
        col("payload"),
    )
    return responses_df.select(*response_columns).union(
        revisits_df.select(*_build_record("revisit", date, revisit_headers, lit(b"")))
    )


def _record_id(*parts: Column | str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    name = to_json(
        named_struct(
            *chain.from_iterable((lit(str(i)), part) for i, part in enumerate(parts))
        )
    )
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(
    record_type: str, date: Column, extra_headers: dict[str, Column], body: Column
) -> tuple[Column, Column]:
    headers = {
        "WARC-Type": lit(record_type),
        **extra_headers,
        "WARC-Date": date,
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Page-ID": col("page.id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "payload_bytes",
    )
    return (
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(http_head.cast("binary"), body).alias("block"),
    )


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(qualified_path, safe=":/@"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write rows of ``headers`` and ``block`` to a new or empty shared directory, one archive per partition.

    Each task attempt writes to its own hidden temporary file and then renames it, so failed or retried
    tasks leave no partial or duplicate archives. A ``_SUCCESS`` marker is written on completion.
    """
    folder = Folder(records.sparkSession, path)
    if folder.names_in(".") or folder.exists("_SUCCESS"):
        raise FileExistsError(f"{path} is not empty")
    folder.make(".")
    output_uri = folder.qualified_path()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            encode_member(headers.as_py(), block.as_py() or b"")
            for batch in batches
            for headers, block in zip(batch["headers"], batch["block"], strict=True)
        )
        if first_member := next(members, None):
            filesystem, directory = _resolve_filesystem(output_uri)
            task = TaskContext.get()
            name = f"part-{task.partitionId():06}.warc.gz"
            temp_path = f"{directory}/_{name}.{task.taskAttemptId()}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                file.writelines(chain([first_member], members))
            filesystem.move(temp_path, f"{directory}/{name}")
            yield pa.record_batch({"name": [name]})

    records.select("headers", "block").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()
    folder.write_text("_SUCCESS", "")


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the .warc.gz files at ``path``, including those written by other tools. No index is required.

    Files are split into ranges of ``range_bytes``, sized by default to keep the cluster busy. Each task scans its
    range for the gzip magic bytes, validates each candidate by decoding it, and returns the records that start
    in the range, even if they extend past it. Corrupt data raises an error unless ``skip_corrupt`` is set.

    Each row has the record's ``path``, ``offset`` and compressed ``length``, its ``headers`` with lowercase
    names, its ``http_head`` (null unless the block is an HTTP message) and the ``payload`` that follows.
    """
    listing_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files_df, metrics = materialize_with_metrics(
        listing_df.select("path", "length").where("length > 0"),
        "archives",
        total=zeroifnull(F.sum("length")),
    )
    target_split_bytes = metrics["total"] // (4 * spark.sparkContext.defaultParallelism)
    split_bytes = range_bytes or min(
        max(target_split_bytes, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_range(
                split["path"],
                split["length"],
                split["start"],
                split["start"] + split_bytes,
                skip_corrupt,
            )

    return (
        files_df.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        .repartitionByRange(
            math.ceil((metrics["total"] + 1) / max(split_bytes, _MIN_RANGE_BYTES)),
            "path",
            "start",
        )
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _read_range(
    path: str, file_size: int, start: int, end: int, skip_corrupt: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES) as file:
        for member in WarcReader(path, file, file_size).members(
            start, min(end, file_size), skip_corrupt
        ):
            http_head, payload = None, member.block
            if member.headers.get("content-type", "").startswith("application/http"):
                http_head, _, payload = member.block.partition(b"\r\n\r\n")
            rows.append(
                (
                    path,
                    member.offset,
                    member.end - member.offset,
                    member.headers,
                    http_head,
                    payload,
                )
            )
            buffered_bytes += len(member.block) + member.end - member.offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_RECORD_SCHEMA))
                )
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RECORD_SCHEMA))
        )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_warc``, with the size and digest of its full payload.

    Both are computed from the stored bytes. A revisit inherits them from the response it references, whose page
    id is ``refers_to``. All three are null if that response is missing from ``records``.
    """
    get_header = col("headers").getItem
    metadata_df = records.where(
        get_header("warc-type").isin("response", "revisit")
    ).select(
        get_header("page-id").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
            "response_id"
        ),
        get_header("warc-target-uri").alias("url"),
        "path",
        "offset",
        "length",
    )
    captures_df = materialize(metadata_df, "capture-index")
    responses_df = captures_df.where("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits_df = captures_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = join_lookup(
        revisits_df,
        originals_df.dropDuplicates(["response_id"]),
        ["response_id"],
        "left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )
