"""The ``warc`` Spark data source for reading and writing WARC files, one row per record.

Files are accessed through ``pyarrow.fs``, which supports local files, HDFS and object stores.
"""

from __future__ import annotations

import io
import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from os.path import abspath
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lectern.llm.warc_format import BLANK_LINE, encode_record, read_range
from lectern.session import configure_worker_pythonpath
from lectern.sources.files import Folder

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
REQUIRED = "record_type", "record_id", "date"
COLUMNS = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {
        "content_length": pa.int64(),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "file": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
# Minimum split size when files are split only to increase parallelism.
MIN_RANGE_BYTES = 32 << 20

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, path: str, where: str = "true", payloads: bool = True
) -> DataFrame:
    """Read the records matching ``where`` from the ``.warc`` and ``.warc.gz`` files at ``path``.

    Predicates on ``FIELDS`` and ``content_length`` are pushed down to the record header, so blocks
    of non-matching records are not decoded. If ``payloads`` is false, no blocks are decoded. HTTP
    blocks are split into ``http_headers`` and ``payload``. Large files with per-record gzip
    compression are split across tasks. A directory without archives returns no rows.
    """
    _register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    options = {
        "partitionBytes": partition_bytes,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    reader = spark.read.format("warc").options(payloads=payloads, **options)
    records = reader.load(Folder(spark, path).uri)
    # Spark caches pushed filters per loaded source, so one query's filters would leak into the
    # next. The nondeterministic filter is a pushdown barrier: only ``where`` is ever pushed down.
    return records.filter(where).filter("spark_partition_id() >= 0")


def write_warc(
    records: DataFrame, path: str, level: int = 4, file_bytes: int = FILE_BYTES
) -> None:
    """Append WARC files of about ``file_bytes`` to ``path``. ``level`` 0 disables compression.

    ``records`` must have the ``REQUIRED`` columns and may have any others in ``COLUMNS``; extra
    columns are ignored. Files are committed only after all tasks succeed, so task retries do not
    produce duplicates.
    """
    _register(records.sparkSession)
    projected = records.select(
        *(name for name in COLUMNS.names if name in records.columns)
    )
    writer = projected.write.format("warc").options(level=level, fileBytes=file_bytes)
    writer.save(Folder(records.sparkSession, path).uri, mode="append")


def _register(spark: SparkSession) -> None:
    configure_worker_pythonpath(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            payloads=self.options.get("payloads", "true") == "true",
            partition_bytes=int(self.options.get("partitionBytes", FILE_BYTES)),
            min_partitions=int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use mode('append')")
        level = self.options.get("level", 4)
        file_bytes = self.options.get("fileBytes", FILE_BYTES)
        return WarcWriter(self.options["path"], int(level), int(file_bytes))


class FileRange(NamedTuple):
    path: str
    start: int
    size: int


@dataclass
class WarcReader(api.DataSourceReader):
    path: str
    payloads: bool = True
    partition_bytes: int = FILE_BYTES
    min_partitions: int = 1
    filters: tuple[api.Filter, ...] = ()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[api.InputPartition]:
        """Split large files and bin-pack all splits, largest first, into balanced partitions."""
        files = _list_archives(self.path)
        target_bytes = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        split_bytes = min(self.partition_bytes, max(target_bytes, MIN_RANGE_BYTES))
        splits = [
            split for file in files for split in _split_into_ranges(file, split_bytes)
        ]
        bins, bin_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if bins[-1] and bin_bytes + split.size > target_bytes:
                bins.append([])
                bin_bytes = 0
            bins[-1].append(split)
            bin_bytes += split.size
        return [api.InputPartition(bin_splits) for bin_splits in bins]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, COLUMNS)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, COLUMNS)

    def _rows(self, split: FileRange) -> Iterator[dict[str, Any]]:
        path, start, size = split
        field_names = {column: name.lower() for column, name in FIELDS.items()}
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), 1 << 20
        ) as file:
            for fields, read_block in read_range(file, start, start + size):
                row = {
                    column: fields.pop(name, None)
                    for column, name in field_names.items()
                }
                row["content_length"] = int(fields.pop("content-length"))
                if all(_evaluate_filter(condition, row) for condition in self.filters):
                    body = (
                        _split_block(read_block(), row["content_type"])
                        if self.payloads
                        else {}
                    )
                    yield row | body | {"other_fields": fields, "file": path}


@dataclass
class StagedFiles(api.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    path: str
    level: int
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        """Write records to hidden staging files with names unique to this task attempt."""
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        records = self._encode(iterator)
        staged = StagedFiles([])
        for first_record in records:
            staged.names.append(f"{uuid4().hex}.warc{'.gz' if self.level else ''}")
            staging_path = f"{output_dir}/_{staged.names[-1]}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return staged

    def commit(self, messages: list[StagedFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[StagedFiles | None]) -> None:
        """Delete the staging files of tasks that completed before the job failed."""
        filesystem, output_dir = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            if filesystem.get_file_info(f"{output_dir}/_{name}").is_file:
                filesystem.delete_file(f"{output_dir}/_{name}")

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    if not all(map(row.get, REQUIRED)):
                        raise ValueError(f"a WARC record needs {', '.join(REQUIRED)}")
                    fields = {name: row.get(column) for column, name in FIELDS.items()}
                    fields.update(row.get("other_fields") or ())
                    http_headers = row.get("http_headers")
                    header_bytes = (
                        http_headers.encode() + BLANK_LINE if http_headers else b""
                    )
                    yield encode_record(
                        fields, header_bytes + (row.get("payload") or b""), self.level
                    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub("^s3[an]:", "s3:", path) if ":/" in path else abspath(path)
    return fs.FileSystem.from_uri(uri)


def _list_archives(path: str) -> list[fs.FileInfo]:
    """Recursively list non-hidden archives under ``path``, or ``path`` itself if it is a file."""
    filesystem, resolved_path = _resolve_filesystem(path)
    if (file_info := filesystem.get_file_info(resolved_path)).is_file:
        return [file_info]
    return [
        file
        for file in filesystem.get_file_info(
            fs.FileSelector(resolved_path, recursive=True)
        )
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not file.base_name.startswith(("_", "."))
    ]


def _split_into_ranges(file: fs.FileInfo, split_bytes: float) -> list[FileRange]:
    """Split a gzipped file into equal ranges of about ``split_bytes``.

    Uncompressed files are not split, because payload bytes could be mistaken for record headers.
    """
    num_splits = (
        max(round(file.size / split_bytes), 1) if file.base_name.endswith(".gz") else 1
    )
    offsets = [file.size * i // num_splits for i in range(num_splits + 1)]
    return [
        FileRange(file.path, start, end - start) for start, end in pairwise(offsets)
    ]


def _split_block(block: bytes, content_type: str | None) -> dict[str, Any]:
    if not (content_type or "").startswith("application/http"):
        return {"payload": block}
    headers, _, payload = block.partition(BLANK_LINE)
    if b"\n\n" in headers:
        headers, _, payload = block.partition(b"\n\n")
    return {"http_headers": headers.decode(errors="replace"), "payload": payload}


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, api.IsNull, api.IsNotNull)
    return is_supported and condition.attribute in [
        (name,) for name in (*FIELDS, "content_length")
    ]


def _evaluate_filter(condition: api.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a pushed-down filter using SQL three-valued logic."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
