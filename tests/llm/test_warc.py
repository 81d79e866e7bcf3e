"""Test that pages round-trip through WARC archives. Corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.warc_format import encode_record, read_range, read_records
from lectern.llm.warc_source import WarcReader, WarcWriter, read_warc
from lectern.llm.web_archive import archive_pages, read_manifest, restore_pages
from tests.llm.samples import make_prose
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
    read_table_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOAD_WITH_DELIMITERS = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b"


def make_record(kind, block, level=4, **fields):
    return encode_record({"WARC-Type": kind, **fields}, block, level)


def build_manifest(pages, min_bytes=0):
    rows, original_ids = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            original_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


@pytest.mark.parametrize(
    "packing", ["plain", "own members", "other members", "one stream"]
)
def test_records_round_trip_in_each_compression_layout(packing):
    blocks = [b"", PAYLOAD_WITH_DELIMITERS, Random(1).randbytes(300_000), b"last"]
    headers = {"Note": " a\r\nForged: é" + "x" * 5000, "Absent": None}
    records = [
        make_record("resource", block, 4 if packing == "own members" else 0, **headers)
        for block in blocks
    ]
    data = b"".join(
        map(gzip.compress, records) if packing == "other members" else records
    )
    data = gzip.compress(data) if packing == "one stream" else data
    decoded = [
        (entry.fields, entry.read_block()) for entry in read_records(io.BytesIO(data))
    ]
    assert [block for _, block in decoded] == blocks
    assert all(
        fields.keys() == {"warc-type", "note", "content-length"}
        for fields, _ in decoded
    )
    assert [entry.fields for entry in read_records(io.BytesIO(data))] == [
        fields for fields, _ in decoded
    ]
    with pytest.raises((ValueError, EOFError)):
        list(read_records(io.BytesIO(data[: len(data) // 2])))


@pytest.mark.parametrize(
    "packing", ["plain", "own members", "other members", "one stream"]
)
def test_adjacent_byte_ranges_read_each_record_exactly_once(packing):
    rng = Random(4)
    nested_records = [make_record("inner", rng.randbytes(3000)) for _ in range(100)]
    blocks = [rng.randbytes(rng.randrange(9000)) for _ in range(60)]
    blocks[20:20] = [
        b"",
        PAYLOAD_WITH_DELIMITERS,
        nested_records[0],
        b"".join(nested_records),
    ]
    blocks.append(b"".join(nested_records[:3]))
    records = [
        make_record("resource", block, 4 if packing == "own members" else 0)
        for block in blocks
    ]
    records = (
        [gzip.compress(record, 0) for record in records]
        if packing == "other members"
        else records
    )
    data = (
        gzip.compress(b"".join(records))
        if packing == "one stream"
        else b"".join(records)
    )
    boundary_offsets = range(len(records[0]) - 3, len(records[0]) + 4)
    split_offsets = sorted({*range(0, len(data), 7001), *boundary_offsets, len(data)})
    blocks_by_split = [
        [entry.read_block() for entry in read_range(io.BytesIO(data), start, end)]
        for start, end in pairwise(split_offsets)
    ]
    assert [block for split in blocks_by_split for block in split] == blocks
    assert max(map(len, blocks_by_split)) < 10 or packing in ("plain", "one stream")


def test_large_file_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    blocks = [Random(n).randbytes(2000) for n in range(200)]
    members = [gzip.compress(make_record("resource", block, 0)) for block in blocks]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    rows = collect_rows(
        read_warc(spark, str(tmp_path)).select("payload", F.spark_partition_id())
    )
    assert sorted(payload for payload, _ in rows) == sorted(blocks)
    assert len({partition_id for _, partition_id in rows}) == 4


def test_truncated_file_raises_in_split_reads(tmp_path):
    data = b"".join(
        make_record("resource", Random(n).randbytes(2000)) for n in range(200)
    )
    (tmp_path / "a.warc.gz").write_bytes(data[:-500])
    reader = WarcReader(str(tmp_path), payloads=False, partition_bytes=50_000)
    with pytest.raises(ValueError, match="ends inside"):
        [list(reader.read(partition)) for partition in reader.partitions()]


def test_records_are_valid_gzip_members():
    uncompressed = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    assert gzip.decompress(2 * make_record("resource", b"hi")) == 2 * uncompressed


def test_filtered_and_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(make_record("request", Random(2).randbytes(50_000)))
    corrupt_record[20_000:40_000] = bytes(20_000)
    matching_record = make_record(
        "response", b"fine", **{"WARC-Target-URI": "http://a.example/"}
    )
    (tmp_path / "a.warc.gz").write_bytes(
        matching_record + corrupt_record + make_record("response", b"no address")
    )
    predicate = "record_type <> 'request' AND target_uri LIKE 'http://%' AND content_length < 100"
    filtered_df = read_warc(spark, str(tmp_path), predicate)
    assert collect_rows(filtered_df, "payload") == [(b"fine",)]
    assert "StartsWith" not in get_executed_plan(filtered_df)

    headers_df = read_warc(spark, str(tmp_path), payloads=False)
    assert (
        headers_df.filter("record_type = 'request'").count() == 1
        and headers_df.count() == 3
    )
    reader = WarcReader(str(tmp_path))
    with pytest.raises(ValueError, match="damaged"):
        list(reader.read(reader.partitions()[0]))


def test_pushed_filters_treat_missing_fields_as_null(tmp_path):
    uris = {"a": "x", "b": "y", "c": None}
    data = b"".join(
        make_record(kind, b"", **{"WARC-Target-URI": uri}) for kind, uri in uris.items()
    )
    (tmp_path / "a.warc.gz").write_bytes(data)
    uri_column = ("target_uri",)
    payload_filter = api.IsNull(("payload",))
    cases = [
        (api.Not(api.EqualTo(uri_column, "x")), "b"),
        (api.Not(api.In(uri_column, ("x", None))), ""),
        (api.In(uri_column, ("x", None)), "a"),
        (api.IsNull(uri_column), "c"),
    ]
    for predicate, expected_types in cases:
        reader = WarcReader(str(tmp_path))
        assert reader.pushFilters([predicate, payload_filter]) == [payload_filter]
        batches = reader.read(reader.partitions()[0])
        assert (
            "".join(row["record_type"] for b in batches for row in b.to_pylist())
            == expected_types
        )


def test_files_roll_over_and_uncommitted_attempts_are_ignored(tmp_path):
    fields = {"record_type": "resource", "date": "2025", "payload": 900 * b"x"}
    batches = [
        pa.RecordBatch.from_pylist([fields | {"record_id": str(n)} for n in range(12)])
    ]
    writer = WarcWriter(str(tmp_path), level=0, file_bytes=1500)
    writer.write(iter(batches))
    writer.commit([writer.write(iter(batches))])
    reader = WarcReader(str(tmp_path), partition_bytes=4500)
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == 12
    )


def test_abort_deletes_only_uncommitted_files(tmp_path):
    batch = pa.RecordBatch.from_pylist(
        [{"record_type": "resource", "date": "1", "record_id": "1"}]
    )
    writer = WarcWriter(str(tmp_path), level=4, file_bytes=1500)
    commit_message = writer.write(iter([batch]))
    writer.commit([commit_message])
    writer.abort([writer.write(iter([batch])), None])
    assert [file.name for file in tmp_path.iterdir()] == commit_message.names


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    long_text = make_prose(Random(3), 1_000_000)
    htmls = [
        None,
        "",
        "é",
        "é",
        "\r\n\r\n",
        "\n\n",
        PAYLOAD_WITH_DELIMITERS.decode("latin-1"),
        long_text,
        long_text,
        "会話 \x00",
    ]
    urls = [None, "", "http://a.example/é b"]
    pages = [(20 - n, urls[n % 3], html) for n, html in enumerate(htmls)] + [
        (-1, "u", "twice")
    ] * 2
    pages_df = spark.createDataFrame([*pages, (None, "u", "twice")], PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("payload", "content", "original")}
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes=min_bytes)
    expected_manifest = build_manifest(pages, min_bytes)
    assert_same_rows(
        read_manifest(spark, str(tmp_path)).drop("url"),
        [*expected_manifest, (None, *expected_manifest[0][1:])],
    )
    expected_pages = [
        (page_id, url, html or "")
        for page_id, url, html in [*pages, (None, "u", "twice")]
    ]
    assert_same_rows(restore_pages(spark, str(tmp_path)), expected_pages)


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new folder"))
    assert read_manifest(spark, str(tmp_path / "new folder")).isEmpty()


def test_sample_page_manifest_matches_reference(spark, medium_site):
    manifest_df = queries.archived_pages(spark, medium_site).drop("url")
    assert [dtype for _, dtype in manifest_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_same_rows(manifest_df, build_manifest(read_table_rows(medium_site, "pages")))


def test_manifest_matches_reference_sql(spark, small_site):
    manifest_df = queries.archived_pages(spark, small_site)
    expected = run_sql(small_site, queries.ARCHIVED_PAGES_SQL)
    assert manifest_df.columns == expected.columns
    assert_same_rows(manifest_df, expected.fetchall())
