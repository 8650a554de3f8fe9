"""Read and write web pages as WARC 1.1 archives, compressed per record with a shared Zstandard dictionary.

The layout follows the IIPC's "Zstandard compression for WARC files": a skippable frame with the dictionary,
then one frame per record. The dictionary holds the markup and headers that records have in common, so they
compress well while still supporting random access.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from velolake.llm import task_files
from velolake.llm.batches import CHUNK_BYTES, Batches, map_batches, chunk_text_batches
from velolake.llm.corpus import bounded_sample
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize, scratch_scope

# Constants defined by the format specification.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = "<II"
_READ_BYTES = 1 << 15
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F))
# Bytes sampled for dictionary training from each end of a long page, where the shared markup is.
_SAMPLE_END_BYTES = 4096
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no `payload`; its size and digest describe the `refers_to` page."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_samples: int = 2000,
    dictionary_bytes: int = 112_640,
    compression_level: int = 3,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row, plus a manifest of record locations.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is written as
    the response and the others as revisits. Only digests are shuffled to find duplicates. The dictionary is trained
    on at most `max_samples` records. Records are dated `captured_at`, which defaults to the current time.

    A null html becomes an empty payload, a null url becomes `about:blank`, and invalid URI characters are
    percent-encoded. Null ids sort lowest, ties are broken by url, and exact duplicates of the response row are also
    written as responses. Pages are never split across records. Empty input gives no archives and an empty manifest.
    """
    spark = pages.sparkSession
    output_dir = task_files.as_uri(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(coalesce(url, 'about:blank')) AS url",
        "binary(coalesce(html, '')) AS text",
    )

    def write_partition(batches: Batches) -> Iterator[list]:
        compressor = zstandard.ZstdCompressor(
            compression_level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        chunks = chunk_text_batches(batches)
        for file_index, first_chunk in enumerate(chunks):
            file_name = task_files.task_file_name(file_index, ".warc.zst")
            with task_files.create_file(output_dir, file_name) as file:
                file.write(
                    struct.pack(_FRAME_HEADER, DICTIONARY_FRAME, len(dictionary))
                    + dictionary
                )
                for chunk in chain([first_chunk], chunks):
                    offsets, lengths = [], []
                    for page in chunk.to_pylist():
                        offsets.append(file.tell())
                        lengths.append(
                            file.write(
                                compressor.compress(
                                    _serialize_record(warc_date, **page)
                                )
                            )
                        )
                    yield [
                        chunk["page_id"],
                        chunk["url"],
                        [file_name] * len(chunk),
                        offsets,
                        lengths,
                    ]
                    if file.tell() >= file_bytes:
                        break

    with scratch_scope():
        dictionary = _train_dictionary(
            pages, warc_date, max_samples, dictionary_bytes, compression_level
        )
        # Deduplicate on SHA-256 because SHA-1, which the format expects, has known collisions.
        hashed_pages = pages.selectExpr("*", "unhex(sha2(text, 256)) AS content")
        payload_groups = summarize(
            hashed_pages.filter(length("text") >= min_revisit_bytes),
            ["content"],
            "count(*) AS n",
            "max(struct(page_id, url)) AS response",
        )
        records = lookup(
            hashed_pages,
            materialize(payload_groups.filter("n > 1").drop("n")),
            ["content"],
        ).drop("content")
        manifest_schema = (
            "page_id long, url string, file string, offset long, length long"
        )
        task_files.commit_manifest(
            map_batches(records, write_partition, manifest_schema), output_dir
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every `Record` in `input_dir`. Each archive is streamed by one task, which fails if it is corrupt."""

    def read_partition(batches: Batches) -> Iterator[list]:
        records, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with task_files.open_file(path) as file:
                for record in read_records(pa.BufferedInputStream(file, CHUNK_BYTES)):
                    records.append(record)
                    buffered_bytes += record.payload_bytes + len(record.url)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield list(zip(*records))
                        records, buffered_bytes = [], 0
        if records:
            yield list(zip(*records))

    files = materialize(
        task_files.read_manifest(spark, input_dir).select("path").distinct()
    )
    return map_batches(
        task_files.repartition_by_file(files),
        read_partition,
        f"{_RECORD_SCHEMA}, payload binary",
    )


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Yield the records of one archive, optionally starting at an `offset` from the manifest."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(size))
    )
    if offset is not None:
        file.seek(offset)
    for frame in _decompress_frames(file, decompressor):
        stream = io.BytesIO(frame)
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read() != b"\r\n\r\n":
            raise ValueError("a frame is not exactly one record")
        size = int(_read_header_fields(block)["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and (len(payload), _digest(payload)) != (size, digest):
            raise ValueError("a payload does not match its digest")
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        yield Record(
            page_id,
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            refers_to,
            size,
            digest,
            payload,
        )


def _decompress_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError("the archive is cut off")
            parts.append(frame.decompress(chunk))
        buffer = frame.unused_data
        yield b"".join(parts)


def _train_dictionary(
    pages: DataFrame,
    warc_date: str,
    max_samples: int,
    dictionary_bytes: int,
    compression_level: int,
) -> bytes:
    head_and_tail = f"concat(substring(text, 1, {_SAMPLE_END_BYTES}), substring(text, -{_SAMPLE_END_BYTES}))"
    sample_exprs = [
        "page_id",
        "left(url, 512) AS url",
        f"if(length(text) > {2 * _SAMPLE_END_BYTES}, {head_and_tail}, text) AS text",
    ]
    sample = (
        bounded_sample(pages, max_samples, "page_id, url", keep=sample_exprs)
        .toArrow()
        .to_pylist()
    )
    # Training needs several samples. Pad small inputs with empty records, which still contribute their headers.
    sample += [
        {"page_id": page_id, "url": "about:blank", "text": b""}
        for page_id in range(len(sample), 16)
    ]
    records = [_serialize_record(warc_date, **page) for page in sample]
    return zstandard.train_dictionary(
        dictionary_bytes, records, k=1024, d=8, level=compression_level
    ).as_bytes()


def _serialize_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    text: bytes,
    response: dict | None = None,
) -> bytes:
    digest = _digest(text)
    is_revisit = response is not None and response != {"page_id": page_id, "url": url}
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(text)},
    )
    block = http_header if is_revisit else http_header + text
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(warc_date, digest, page_id, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, _PRINTABLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(warc_date, digest, **response),
            "WARC-Refers-To-Target-URI": quote(response["url"], _PRINTABLE_ASCII),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": response["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _make_record_id(warc_date: str, digest: str, page_id: int | None, url: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {warc_date} {page_id} {digest}').urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and parse the header fields, consuming the terminating blank line."""
    stream.readline()
    fields = {}
    while (line := stream.readline()) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise ValueError("a record is cut off")
        name, _, value = line[:-2].decode().partition(": ")
        fields[name] = value
    return fields
