"""The ``warc`` data source: reads and writes web archives on any file system supported by PyArrow."""

import gzip
import io
import json
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.llm.rows import to_record_batch
from duecast.llm.warc_format import encode_record, read_records, parse_http_message

# Header fields that are always included in the schema, keyed by column name.
STANDARD_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "in": lambda value, choices: value in choices,
    "not in": lambda value, choices: value not in choices,
    "startswith": str.startswith,
    "endswith": str.endswith,
    "contains": operator.contains,
}
ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
BATCH_BYTES = 4 * 2**20
BYTES_PER_HEADER = 1024
BUFFER_BYTES = 2**16


class WarcSource(datasource.DataSource):
    """WARC data source with one row per record and one column per standard header field.

    Read options:

    * ``fields``: comma-separated extra header fields, e.g. ``WARC-IP-Address`` adds an ``ip_address`` column.
    * ``payload``: set to false to read headers only.
    * ``maxPartitionBytes``: size limit for packing archives into one partition.
    * ``where``: a JSON list of ``[column, comparison, value]`` predicates on header columns, evaluated
      before a record's block is read. A missing field only matches ``= null``.

    Predicates are a read option because Spark shares one set of pushed-down filters across all uses of
    a Python data source's DataFrame, so two queries with different filters would read the same records.

    Writes require a binary ``block`` column and string columns named after standard columns or header
    fields. Write options are ``gzipLevel`` (0 disables compression) and ``maxFileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [
            *[f"{column} string" for column in self._fields()],
            "content_length bigint",
            "file string",
        ]
        if self.options.get("payload", "true").lower() == "true":
            columns += [
                "http_status int",
                "http_content_type string",
                "http_content_encoding string",
                "payload binary",
            ]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        max_partition_bytes = int(self.options.get("maxPartitionBytes", 2**27))
        conditions = json.loads(self.options.get("where", "[]"))
        return WarcReader(
            self.options["path"],
            schema,
            self._fields(),
            conditions,
            max_partition_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use mode('append')")
        gzip_level = self.options.get("gzipLevel", 1)
        max_file_bytes = self.options.get("maxFileBytes", 10**9)
        return WarcWriter(self.options["path"], int(gzip_level), int(max_file_bytes))

    def _fields(self) -> dict[str, str]:
        extra_names = [
            name.strip().lower()
            for name in self.options.get("fields", "").split(",")
            if name.strip()
        ]
        extra_fields = {
            name.removeprefix("warc-").replace("-", "_"): name for name in extra_names
        }
        return {
            column: name.lower() for column, name in STANDARD_FIELDS.items()
        } | extra_fields


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        fields: dict[str, str],
        conditions: list[list],
        max_partition_bytes: int,
    ):
        self._path = path
        self._schema = schema
        self._fields = fields
        self._conditions = conditions
        self._max_partition_bytes = max_partition_bytes
        for column, comparison, _ in conditions:
            if (
                column not in (*fields, "content_length")
                or comparison not in COMPARISONS
            ):
                raise ValueError(
                    f"'{column} {comparison}' is not one of {list(COMPARISONS)} on a header column"
                )

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack whole archives into partitions, largest first, since gzip is not splittable."""
        filesystem, root = _locate(self._path)
        root_info = filesystem.get_file_info(root)
        if root_info.type == fs.FileType.NotFound:
            raise FileNotFoundError(f"{self._path} does not exist")
        archives = [root_info]
        if not root_info.is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(ARCHIVE_SUFFIXES)
            ]
        groups, remaining_bytes = [], -1
        for archive in sorted(archives, key=lambda entry: (-entry.size, entry.path)):
            if archive.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self._max_partition_bytes
            groups[-1].append(archive.path)
            remaining_bytes -= archive.size
        return [datasource.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _locate(self._path)
        schema = to_arrow_schema(self._schema)
        names = self._schema.names
        rows, estimated_bytes = [], 0
        for row in chain.from_iterable(
            self._read_file(filesystem, path) for path in partition.value
        ):
            rows.append([row.get(name) for name in names])
            estimated_bytes += BYTES_PER_HEADER + len(row.get("payload") or b"")
            if estimated_bytes >= BATCH_BYTES:
                yield to_record_batch(rows, schema)
                rows, estimated_bytes = [], 0
        if rows:
            yield to_record_batch(rows, schema)

    def _value(self, fields: dict[str, str], column: str) -> str | int | None:
        return (
            int(fields["content-length"])
            if column == "content_length"
            else fields.get(self._fields[column])
        )

    def _is_wanted(self, fields: dict[str, str]) -> bool:
        return all(
            _matches_predicate(self._value(fields, column), *args)
            for column, *args in self._conditions
        )

    def _read_file(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with filesystem.open_input_file(path) as file:
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file,
                BUFFER_BYTES,
            )
            try:
                for fields, block in read_records(
                    stream, self._is_wanted, "payload" in self._schema.names
                ):
                    row = {
                        column: self._value(fields, column)
                        for column in (*self._fields, "content_length")
                    }
                    if block and fields.get("content-type", "").startswith(
                        "application/http"
                    ):
                        row["http_status"], http_fields, block = parse_http_message(
                            block
                        )
                        row["http_content_type"] = http_fields.get("content-type")
                        row["http_content_encoding"] = http_fields.get(
                            "content-encoding"
                        )
                    yield row | {"file": path, "payload": block}
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class StagedFilesMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages output as ``.open`` files and renames those from successful tasks on commit.

    Readers ignore staged files, so partial output from a lost executor is never read.
    """

    def __init__(self, path: str, gzip_level: int, max_file_bytes: int):
        self._path = path
        self._gzip_level = gzip_level
        self._max_file_bytes = max_file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFilesMessage:
        filesystem, root = _locate(self._path)
        filesystem.create_dir(root)
        records, paths = self._encode(iterator), []
        for first_record in records:
            paths.append(
                posixpath.join(
                    root,
                    f"{uuid.uuid4().hex}.warc{'.gz' if self._gzip_level else ''}.open",
                )
            )
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._max_file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return StagedFilesMessage(paths)

    def commit(self, messages: list[StagedFilesMessage | None]) -> None:
        filesystem, root = _locate(self._path)
        filesystem.create_dir(root)
        for path in _get_staged_paths(messages):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[StagedFilesMessage | None]) -> None:
        filesystem, _ = _locate(self._path)
        for path in _get_staged_paths(messages):
            # A partially failed commit may have already renamed some files.
            with suppress(FileNotFoundError):
                filesystem.delete_file(path)

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            header = batch.drop_columns("block")
            names = [
                STANDARD_FIELDS.get(column, column) for column in header.column_names
            ]
            for block, *values in zip(
                batch["block"], *[column.to_pylist() for column in header.columns]
            ):
                yield encode_record(
                    dict(zip(names, values)), block.as_py() or b"", self._gzip_level
                )


def _get_staged_paths(messages: list[StagedFilesMessage | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)


def _matches_predicate(value: str | int | None, comparison: str, operand) -> bool:
    return (value is not None or operand is None) and COMPARISONS[comparison](
        value, operand
    )
