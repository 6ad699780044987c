"""Write pages to WARC 1.1 archives with revisit records, and read them back.

Tasks stream ``.warc.gz`` files, one gzip member per record, to any folder that ``pyarrow.fs`` can
open. Each task attempt uses new file names, and only files listed in the manifest that Spark commits
belong to the archive, so failed or retried tasks cannot corrupt it or duplicate records.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.joins import sparse_skew_join
from seriesmart.sizing import shuffle_partitions
from seriesmart.sources.files import checkpointed, qualify_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
MANIFEST_SCHEMA = "archive string, records long, bytes long"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_SQL_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
# ASCII punctuation. Other non-alphanumeric URL characters are percent-encoded to keep headers valid.
_URL_SAFE_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class Record:
    """A record's WARC headers, and the headers and payload of its HTTP response."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record to uncompressed WARC bytes."""
        block = _serialise_headers("HTTP/1.1 200 OK", self.http_headers) + self.payload
        header_bytes = _serialise_headers(
            "WARC/1.1", self.headers | {"Content-Length": len(block)}
        )
        return header_bytes + block + b"\r\n\r\n"

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse one record. Raises ``ValueError`` on a length or response digest mismatch."""
        headers, body = _parse_headers(data)
        if body[int(headers["Content-Length"]) :] != b"\r\n\r\n":
            raise ValueError(f"wrong length in record {headers['WARC-Record-ID']}")
        record = cls(headers, *_parse_headers(body[:-4]))
        actual_digest = _format_digest(hashlib.sha1(record.payload).digest())
        if (
            headers["WARC-Type"] == "response"
            and headers["WARC-Payload-Digest"] != actual_digest
        ):
            raise ValueError(
                f"wrong payload digest in record {headers['WARC-Record-ID']}"
            )
        return record


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
    compression_level: int = 1,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html`` row; return the file manifest.

    The folder must not already contain an archive. Payloads of ``min_revisit_bytes`` or more are
    deduplicated: the page with the largest id becomes the response record and the others become
    revisit records. Rows that share that id are also responses, and null ids sort lowest. Null html
    defaults to an empty payload, a null URL to ``about:blank``, and a null time to the Unix epoch.
    """
    timestamp = F.coalesce(captured_at, F.timestamp_seconds(F.lit(0)))
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(NO_URL)).alias("url"),
        F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.unhex(F.sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    by_digest = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    original = F.max(F.struct("page_id", "url", "date")).alias("original")
    digest_summary = by_digest.agg(original, F.count("*").alias("n"))
    originals = checkpointed(digest_summary.filter(F.col("n") > 1).drop("n"))
    folder_uri = qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(folder_uri)
        slices = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            _page_to_record(page).to_bytes()
            for chunk in slices
            for page in chunk.to_pylist()
        )
        members = (
            zlib.compress(record, compression_level, _GZIP_WBITS) for record in records
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            count = 0
            size = 0
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{name}", None, buffer_size=2**20
            ) as stream:
                for member in chain([first_member], members):
                    count, size = count + 1, size + stream.write(member)
                    if size >= file_bytes:
                        break
            yield pa.record_batch(
                {"archive": [name], "records": [count], "bytes": [size]}
            )

    joined = sparse_skew_join(
        captures, originals, ["digest"], F.xxhash64("page_id", "url"), "left"
    )
    joined.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the list of files in an archive folder, with their record and byte counts."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per record, with the columns of ``RECORD_SCHEMA``; raises on corrupt files.

    Size and digest describe the full payload, even for revisit records, whose own payload is empty.
    """
    schema = RECORD_SCHEMA if with_payloads else pa.schema(list(RECORD_SCHEMA)[:-1])
    folder_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(folder_uri)
        rows, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with fs.open_input_stream(
                f"{root}/{name}", None, buffer_size=2**20
            ) as stream:
                for offset, length, data in _iter_gzip_members(stream):
                    location = {"archive": name, "offset": offset, "length": length}
                    rows.append(_record_to_row(Record.parse(data)) | location)
                    buffered_bytes += len(data)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archive_names = read_manifest(spark, folder).select("archive")
    num_partitions = max(min(archive_names.count(), shuffle_partitions(spark)), 1)
    ddl_schema = ", ".join(f"{field.name} {_SQL_TYPES[field.type]}" for field in schema)
    return archive_names.repartition(num_partitions).mapInArrow(
        read_partition, ddl_schema
    )


def fetch_record(folder: str, archive: str, offset: int, length: int) -> Record:
    """Fetch the record that an index row points to. The folder is a URI or an absolute path."""
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_file(f"{root}/{archive}") as stream:
        return Record.parse(
            zlib.decompress(stream.read_at(length, offset), _GZIP_WBITS)
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path, mapping Hadoop's ``s3a`` to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _serialise_headers(first_line: str, headers: dict) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [first_line, *fields]
    return "\r\n".join([*lines, "", ""]).encode()


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = data.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {page['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _page_to_record(page: dict) -> Record:
    digest = _format_digest(page["digest"])
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    if original is None or original["page_id"] == page["page_id"]:
        return Record(headers, http_headers, page["payload"])
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": original["date"],
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(headers, http_headers, b"")


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "captured_at": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(record.http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "payload": record.payload,
    }


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)
