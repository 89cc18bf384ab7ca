"""Read and write web pages as WARC archives, with each file handled by a single task.

Tasks open the files with PyArrow, so a folder may be on any storage it supports (HDFS, S3, GCS, a shared mount).
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripsieve.errors import InputError
from tripsieve.llm.arrays import SLICE_BYTES, split_batches
from tripsieve.llm.skew import sized, with_group_minimum
from tripsieve.llm.warc_format import (
    WarcRecord,
    encode_record,
    header,
    read_records,
    parse_int64,
)
from tripsieve.operators.joins import shuffle_partitions
from tripsieve.sources import storage
from tripsieve.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 1024

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Write one record for each row of ``page_id``, ``url`` and ``html``; return each file's ``path`` and ``records``.

    The payload is the UTF-8 HTML, or empty if that is null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the smallest page id become response records and the rest become revisit records. A page
    without an id is always a response. Null URLs are omitted, and spaces and control characters in URLs are
    percent-encoded. Empty input produces no files. The folder must not already contain archives.

    Each file is committed by renaming it after its partition id, so a retried task overwrites its own output.
    """
    folder = storage.qualify_path(pages.sparkSession, folder)
    if storage.find(pages.sparkSession, folder, "*.warc.gz"):
        raise InputError(f"{folder} already holds archives")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    candidates = records.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    references = with_group_minimum(
        materialize(candidates, "digests"), ["digest"], F.col("page_id"), "refers_to"
    )
    revisits = references.where(F.col("page_id") != F.col("refers_to")).distinct()
    records = records.join(sized(revisits, "revisits"), ["page_id", "digest"], "left")

    write_partition = partial(
        _write_file, folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return materialize(
        records.mapInArrow(write_partition, "path string, records long"), "archives"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``*.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(storage.literal(folder)).select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives at ``path``, which may be of any size, into one row per record.

    ``fields`` and ``http_fields`` hold the headers with lowercase names. A revisit has an empty ``payload`` and the
    original's page id in ``refers_to``. ``problem`` is null if the gzip checksum, content length and digests are
    all valid, and describes the error otherwise. A corrupt record does not prevent reading later ones.
    """
    paths = files.select("path").dropna().repartition(shuffle_partitions(files))
    return paths.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def _file_system(path: str) -> tuple[FileSystem, str]:
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(path)


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    fs, root = _file_system(folder)
    name = f"part-{task.partitionId():06}.warc.gz"
    temp_path = f"{root}/.{name}.attempt-{task.taskAttemptId()}"
    fs.create_dir(root)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_encode_page_record(date, **page))
    fs.move(temp_path, f"{root}/{name}")
    yield pa.record_batch(
        {"path": [f"{folder.rstrip('/')}/{name}"], "records": [count]}
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    http_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if refers_to is None:
        return encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return encode_record(fields | revisit_fields, http_header)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _file_system(path)
        with fs.open_input_file(fs_path) as stream:
            for record in read_records(stream):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"") + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    return {
        "path": path,
        "record_type": record.fields.get("warc-type"),
        "page_id": parse_int64(record.fields.get("page-id")),
        "refers_to": parse_int64(record.fields.get("refers-to-page-id")),
        "url": record.fields.get("warc-target-uri"),
        **record._asdict(),
    }
