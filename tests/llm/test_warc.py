"""Test WARC round trips with our reader and a standard Zstandard decoder, using synthetic pages and corruption."""

import io
import re
import struct
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import SparkRuntimeException

from closebook.llm import warc
from closebook.llm.seekable_zstd import FrameReader, FrameWriter
from tests.building import fail_first_attempt
from tests.llm.corpora import prose, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHARED = "<p>" + "é" * 49
SMALL = "<p>" + "é" * 48
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


@pytest.fixture(scope="module")
def pages():
    rng = Random(1)
    bodies = [
        SHARED,
        SHARED,
        SHARED,
        SMALL,
        SMALL,
        None,
        "",
        FAKE_WARC_HEADER,
        prose(rng, 60_000),
    ]
    bodies += [prose(rng, 100) for _ in range(120)]
    rows = [
        (page_id, f"https://example.org/ü/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    return [
        *rows,
        rows[1],
        (None, None, SHARED),
        (500, "https://example.org/a b\r\nWARC-Type: x", "odd address"),
    ]


@pytest.fixture(scope="module")
def archive(frame, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    pages_df = fail_first_attempt(
        with_clashing_columns(frame(PAGES_SCHEMA, pages[::-1]))
        .drop("a.b")
        .repartition(2)
    )
    warc.write_archive(
        pages_df,
        str(archive_dir),
        datetime(2025, 3, 1, tzinfo=UTC),
        frame_bytes=5_000,
        bundle_bytes=8_000,
    )
    return archive_dir


def test_pages_are_archived_exactly_once_despite_task_retries(spark, pages, archive):
    records = warc.read_archive(spark, str(archive)).collect()
    payloads = {row.record_id: row.payload for row in records}
    restored = [
        (row.page_id, payloads[row.refers_to or row.record_id].decode())
        for row in records
    ]
    assert Counter(restored) == Counter(
        (page_id, html or "") for page_id, _, html in pages
    )
    for row, (_, html) in zip(records, restored):
        assert (row.payload_bytes, row.payload_digest) == (
            len(html.encode()),
            sha256(html.encode()).hexdigest(),
        )

    revisits = Counter(
        (row.page_id, row.refers_to_page_id)
        for row in records
        if row.record_type == "revisit"
    )
    assert revisits == {(1, 0): 2, (2, 0): 1, (None, 0): 1}
    urls = {row.page_id: row.url for row in records}
    assert (urls[0], urls[None], urls[500]) == (
        pages[0][1],
        None,
        "https://example.org/a%20b%0D%0AWARC-Type:%20x",
    )
    assert {row.captured_at for row in records} == {"2025-03-01T00:00:00Z"}


def test_restored_pages_match_input(spark, pages, archive):
    restored = (
        warc.restore_pages(spark, str(archive)).select("page_id", "html").collect()
    )
    assert Counter(restored) == Counter(
        (page_id, html or "") for page_id, _, html in pages
    )


def test_duplicate_responses_do_not_fan_out_revisits(spark, frame, tmp_path):
    rows = [(1, "a", SHARED)] * 3 + [(2, "b", SHARED)] * 2
    warc.write_archive(frame(PAGES_SCHEMA, rows), str(tmp_path))
    assert Counter(warc.restore_pages(spark, str(tmp_path)).collect()) == Counter(rows)


def test_restore_fails_on_corrupted_payload(spark, frame, tmp_path):
    warc.write_archive(frame(PAGES_SCHEMA, [(7, "a", "first")]), str(tmp_path))
    (bundle_path,) = (tmp_path / "bundles").iterdir()
    corrupted_frame = (
        FrameReader(pa.BufferReader(bundle_path.read_bytes()))
        .frame(0)
        .replace(b"first", b"frost")
    )
    with pa.OSFile(str(bundle_path), "wb") as sink:
        writer = FrameWriter(sink, warc.FRAME_BYTES)
        writer.append(corrupted_frame)
        writer.finish()
    with pytest.raises(SparkRuntimeException, match="page 7 is missing or damaged"):
        warc.restore_pages(spark, str(tmp_path)).collect()


def test_bundles_are_valid_zstd_with_seek_table_matching_index(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert (
        len({row.bundle for row in index}) > 2 and max(row.frame for row in index) > 1
    )
    for row in index:
        compressed = (archive / "bundles" / row.bundle).read_bytes()
        frame_count, _, magic = struct.unpack("<IBI", compressed[-9:])
        frame_sizes = [
            size
            for _, size in struct.iter_unpack(
                "<II", compressed[-9 - 8 * frame_count : -9]
            )
        ]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(compressed), read_across_frames=True)
            .read()
        )
        assert magic == 0x8F92EAB1 and sum(frame_sizes) == len(decompressed)
        header_lines = decompressed[sum(frame_sizes[: row.frame]) + row.offset :].split(
            b"\r\n", 3
        )
        assert (header_lines[0], header_lines[2]) == (
            b"WARC/1.1",
            f"WARC-Record-ID: <{row.record_id}>".encode(),
        )
        assert re.fullmatch(r"urn:uuid:\w{8}(-\w{4}){3}-\w{12}", row.record_id)


def test_fetches_individual_records_by_id(spark, archive):
    index_df = warc.read_index(spark, str(archive)).filter("page_id IN (2, 7, 60, 61)")
    expected_df = warc.read_archive(spark, str(archive)).filter(
        "page_id IN (2, 7, 60, 61)"
    )
    assert sorted(warc.fetch_records(str(archive), index_df).collect()) == sorted(
        expected_df.collect()
    )


def test_deduplicates_payloads_above_broadcast_limit(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "BROADCAST_LIMIT", 0)
    warc.write_archive(
        frame(PAGES_SCHEMA, [(3, "c", SHARED), (-2, "b", SHARED), (1, "a", SMALL)]),
        str(tmp_path),
    )
    (tmp_path / "bundles" / "left-behind.warc.zst").write_bytes(b"half a bundle")
    records_df = warc.read_archive(spark, str(tmp_path)).select(
        "page_id", "refers_to_page_id"
    )
    assert dict(records_df.collect()) == {3: -2, -2: None, 1: None}


def test_empty_input_produces_empty_archive(spark, frame, tmp_path):
    warc.write_archive(frame(PAGES_SCHEMA, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
    assert warc.restore_pages(spark, str(tmp_path)).collect() == []


def test_corruption_is_detected_and_other_frames_stay_readable():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, frame_bytes=10)
    assert [writer.append(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    compressed = sink.getvalue().to_pybytes()
    corrupted_reader = FrameReader(
        pa.BufferReader(compressed.replace(b"first", b"frost"))
    )
    assert corrupted_reader.frame(1) == b"third"
    with pytest.raises(zstandard.ZstdError):
        corrupted_reader.frame(0)
    for truncated in (compressed[:-1], compressed[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))
