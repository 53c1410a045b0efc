"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder. ``bundles`` holds the ``.warc.zst`` files, which tasks write directly, and ``index``
is a Parquet table mapping each record id to its bundle, frame and offset within the frame.

Writing the index commits the archive. Each task attempt writes uniquely named bundles, and Spark commits
the index rows of only one attempt, so orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    format_string,
    isnull,
    length,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.distributed.checkpoints import checkpoint_counted
from closebook.distributed.skew import BROADCAST_LIMIT, HotKeys, broadcast_if_small
from closebook.functions.columns import alias_columns, named_struct
from closebook.llm.expressions import null_to_empty
from closebook.llm.seekable_zstd import FrameReader, FrameWriter
from closebook.sources.folders import qualify_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

# Smaller payloads are not deduplicated, since a reference would save no space.
MIN_REVISIT_BYTES = 100

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for pages without a URL, since every record requires a target URI.
UNKNOWN_TARGET = "about:invalid"

BLANK_LINE = b"\r\n\r\n"

INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "refers_to_page_id": pa.int64(),
        "payload": pa.binary(),
    }
)

Fields = dict[str, Any]


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new folder that all executors can access.

    Among pages with identical payloads of 100 bytes or more, the one with the smallest id is a ``response``
    and the rest are ``revisit`` records. Null ids sort last, and ties go to the smallest record id.
    Null html becomes an empty payload. Spaces and control characters in a URL are percent-encoded.
    Duplicate rows are all written, as identical records with the same id. Other columns are
    ignored, and empty input produces an empty archive. ``captured_at`` defaults to now.
    """
    archive_uri = qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundle_dir = FileSystem.from_uri(f"{archive_uri}/bundles")
        page_iter = _iter_rows(batches)
        for first_page in page_iter:
            filesystem.create_dir(bundle_dir)
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            index_rows = []
            with filesystem.open_output_stream(
                f"{bundle_dir}/{bundle}", compression=None
            ) as sink:
                writer = FrameWriter(sink, frame_bytes)
                for page in chain([first_page], page_iter):
                    frame, offset = writer.append(format_record(page, date))
                    if index_rows and not offset:
                        yield pa.RecordBatch.from_pylist(index_rows, INDEX)
                        index_rows = []
                    index_rows.append(
                        {**page, "bundle": bundle, "frame": frame, "offset": offset}
                    )
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield pa.RecordBatch.from_pylist(index_rows, INDEX)

    _deduplicate_payloads(pages).mapInArrow(
        write_bundles, from_arrow_schema(INDEX)
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the bundles, one frame at a time. Revisits have a digest and length but no payload."""
    archive_uri = qualify_path(spark, folder)

    def parse_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with _open_bundle(archive_uri, row["bundle"]) as source:
                reader = FrameReader(source)
                for frame_index in range(len(reader)):
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(reader.frame(frame_index))), RECORDS
                    )

    bundles, count = checkpoint_counted(
        read_index(spark, folder).select("bundle").distinct()
    )
    return bundles.repartitionByRange(max(count, 1), "bundle").mapInArrow(
        parse_bundles, from_arrow_schema(RECORDS)
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id, url, html`` for every record, resolving each revisit to the payload of its response.

    Duplicate rows are preserved, and null html is restored as an empty string. The job fails if a payload
    is missing or does not match its record's digest. Only payloads referenced by revisits are shuffled,
    and heavily referenced ones are replicated across tasks to avoid skew.
    """
    records = read_archive(spark, folder)
    revisits, count = checkpoint_counted(
        records.where("record_type = 'revisit'").select(
            "page_id", "url", "payload_digest", "refers_to"
        )
    )
    responses = records.where("record_type = 'response'").withColumn(
        "refers_to", col("record_id")
    )
    referenced_ids = broadcast_if_small(revisits.select("refers_to").distinct(), count)
    originals = (
        responses.join(referenced_ids, "refers_to", "left_semi")
        .select("refers_to", "payload")
        .distinct()
    )
    # Salt by position in the checkpoint, since nothing else distinguishes duplicate rows.
    numbered_revisits = revisits.withColumn("place", monotonically_increasing_id())
    resolved = HotKeys.find(revisits, ["refers_to"], row_count=count).join(
        numbered_revisits, originals, "place", "left"
    )

    digest_matches = sha2("payload", 256) == col("payload_digest")
    payload_error = raise_error(
        format_string("The payload of page %s is missing or damaged.", "page_id")
    )
    page_columns = (
        "page_id",
        "url",
        when(digest_matches, col("payload").cast("string"))
        .otherwise(payload_error)
        .alias("html"),
    )
    return responses.select(*page_columns).union(resolved.select(*page_columns))


def fetch_records(folder: str, record_ids: DataFrame) -> DataFrame:
    """Look up records by ``record_id``, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    archive_uri = qualify_path(spark, folder)

    def read_indexed_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter("bundle")):
            with _open_bundle(archive_uri, bundle) as source:
                reader = FrameReader(source)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    records = [
                        next(parse_records(frame, row["offset"])) for row in frame_rows
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORDS)

    index_rows = read_index(spark, folder).join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    # Index rows are tiny compared to their frames, so set the partition count to stop AQE coalescing by size.
    partitioned = index_rows.repartition(
        spark.sparkContext.defaultParallelism, "bundle", "frame"
    )
    return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_indexed_records, from_arrow_schema(RECORDS)
    )


def format_record(page: Fields, date: str) -> bytes:
    """Serialize a response with its full HTTP message, or a revisit of ``page["original"]`` with only the HTTP header."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or UNKNOWN_TARGET,
        ),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{original['record_id']}>",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": original and original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(frame: bytes, offset: int = 0) -> Iterator[Fields]:
    """Parse a frame's records starting at ``offset``. Each is delimited by Content-Length, regardless of its payload."""
    while offset < len(frame):
        version, fields, block_start = _parse_header(frame, offset)
        block_end = block_start + int(fields["content-length"])
        if not version.startswith("WARC/") or not frame.startswith(
            BLANK_LINE, block_end
        ):
            raise ValueError(f"No whole WARC record starts at offset {offset}.")
        _, http_fields, payload_start = _parse_header(frame, block_start)
        target_uri = fields["warc-target-uri"]
        refers_to = fields.get("warc-refers-to")
        page_id = fields.get("page-id")
        refers_to_page_id = fields.get("refers-to-page-id")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "page_id": page_id and int(page_id),
            "url": None if target_uri == UNKNOWN_TARGET else target_uri,
            "captured_at": fields["warc-date"],
            "payload_bytes": int(http_fields["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
            "refers_to": refers_to and refers_to.strip("<>"),
            "refers_to_page_id": refers_to_page_id and int(refers_to_page_id),
            "payload": None if refers_to else frame[payload_start:block_end],
        }
        offset = block_end + len(BLANK_LINE)


def _parse_header(frame: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """Return a header's first line, its fields keyed by lowercase name, and the offset of the body."""
    end = frame.index(BLANK_LINE, start)
    first_line, *lines = frame[start:end].decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return first_line, fields, end + len(BLANK_LINE)


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Add record ids and digests, and replace each revisit's payload with a reference to its ``original``.

    Only digests are aggregated. Payloads are not shuffled unless there are too many duplicate digests to broadcast.
    """
    payload = null_to_empty("html").cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", "payload_digest")))
    records = pages.select(
        *alias_columns(
            page_id=col("page_id").cast("bigint"),
            url=make_valid_utf8("url"),
            payload=payload,
            payload_bytes=length(payload),
            payload_digest=sha2(payload, 256),
        )
    ).withColumn(
        "record_id",
        regexp_replace(
            record_hash, "^(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
        ),
    )

    sort_key = named_struct(
        no_id=isnull("page_id"), page_id="page_id", record_id="record_id"
    )
    duplicate_digests, digest_count = checkpoint_counted(
        records.where(col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(*alias_columns(original=F.min(sort_key), pages=F.count("*")))
        .where("pages > 1")
    )
    if digest_count <= BROADCAST_LIMIT:
        joined = records.join(broadcast(duplicate_digests), "payload_digest", "left")
    else:
        joined = HotKeys.find(records, ["payload_digest"]).join(
            records, duplicate_digests, "record_id", "left"
        )
    is_revisit = col("original.record_id") != col("record_id")
    flagged = joined.withColumn("original", when(is_revisit, col("original")))
    return flagged.withColumn("payload", when(isnull("original"), col("payload")))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Fields]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _open_bundle(folder: str, bundle: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(f"{folder}/bundles/{bundle}")
    return filesystem.open_input_file(path)
