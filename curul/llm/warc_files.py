"""Read and write WARC 1.1 web archives (ISO 28500), with one gzip member per record to allow random access.

Tasks open the files through Arrow's file systems, which support mounted folders, HDFS and the common object stores.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curul.llm.tables import (
    AliasedFrame,
    materialise,
    materialise_result,
    configure_arrow_batch_size,
)
from curul.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Characters allowed in a URI; others, such as spaces and line breaks, are percent-encoded.
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

MIN_REVISIT_BYTES = 1000
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 14
BATCH_BYTES = 2 << 20

RECORD_SCHEMA = """page_id bigint, url string, captured_at string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, path string, offset bigint, length bigint"""


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write one record per page to a new folder, one file per partition, and return each ``path`` and ``records`` count.

    Pages have an integer ``page_id``, a ``url``, ``html`` and an optional ``captured_at`` timestamp. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the largest id gets the response record, the rest get revisits.

    Null html defaults to empty, a null url to ``about:blank``, and a null date to the Unix epoch. Null ids sort lowest.
    Duplicate rows each get a record, and rows that tie for the largest id are all written as responses. Payloads are
    never truncated, other columns are not archived, and empty input produces no files.
    """
    spark = pages.sparkSession
    aliased_pages = AliasedFrame(pages)
    target = Folder(spark, folder)
    if target.names_in(""):
        raise FileExistsError(folder)
    target.make("")
    target_uri = _qualify_path(spark, folder)

    payload = coalesce(aliased_pages["html"].cast("binary"), lit(b""))
    has_captured_at = "captured_at" in map(str.lower, aliased_pages.names)
    epoch_seconds = unix_seconds(
        (aliased_pages["captured_at"] if has_captured_at else lit(None)).try_cast(
            "timestamp"
        )
    )
    captured_at_utc = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    capture = struct(
        aliased_pages["page_id"].cast("bigint").alias("page_id"),
        coalesce(aliased_pages["url"], lit(UNKNOWN_URL)).alias("url"),
        coalesce(
            date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(UNKNOWN_DATE)
        ).alias("date"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in archives is vulnerable to collision attacks.
    hashed_pages = aliased_pages.frame.select(
        capture, payload, sha2(payload, 256)
    ).toDF("capture", "payload", "content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialise_record(**row) for batch in batches for row in batch.to_pylist()
        )
        if first := next(records, None):
            path = f"{target_uri}/part-{TaskContext.get().partitionId():06}.warc.gz"
            yield pa.record_batch(
                {
                    "path": [path],
                    "records": [_write_file(path, chain([first], records))],
                }
            )

    def deduplicate_and_write() -> DataFrame:
        large_pages = hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        payload_groups = large_pages.groupBy("content").agg(
            F.max("capture").alias("original"), F.count("*").alias("copies")
        )
        joined = hashed_pages.join(
            materialise(payload_groups.where("copies > 1")), "content", "left"
        )
        original = when(
            ~col("capture.page_id").eqNullSafe(col("original.page_id")), col("original")
        )
        records = joined.select("capture", "payload", original.alias("original"))
        return records.mapInArrow(write_partition, "path string, records bigint")

    return materialise_result(spark, deduplicate_and_write)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every compressed archive in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in each ``path``, with their location and optionally their ``payload``.

    Files are streamed, so they can be any size. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed for
    responses. A revisit has a null payload and reports the values of the page that it ``refers_to``. Other record
    types are skipped. A corrupt record fails the job with an error that gives its file and offset.
    """
    spark = files.sparkSession
    schema = StructType.fromDDL(
        RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for record in chain.from_iterable(map(_read_file, paths)):
            buffer.append(record)
            buffered_bytes += record["length"] + len(record["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    configure_arrow_batch_size(spark)
    return (
        files.select("path")
        .repartitionByRange(max(1, files.count()), "path")
        .mapInArrow(read_partition, schema)
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, since a bare path refers to the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _record_id(capture: Mapping, digest: str) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialise_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _serialise_record(
    capture: Mapping, payload: bytes, original: Mapping | None
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], URI_SAFE_CHARS),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    return (
        _serialise_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def _write_file(path: str, records: Iterable[bytes]) -> int:
    """Write to a hidden temporary file and rename it, so a failed or retried task never leaves a partial archive."""
    filesystem, final_path = _resolve_filesystem(path)
    temp_path = f"{final_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.pending"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for count, record in enumerate(records, 1):
            stream.write(gzip.compress(record, compresslevel=6, mtime=0))
    filesystem.move(temp_path, final_path)
    return count


def _read_file(path: str) -> Iterator[dict]:
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(
        resolved_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        offset, buffer = 0, stream.read(READ_BYTES)
        while buffer:
            try:
                content, length, buffer = _inflate_member(buffer, stream)
                record = _parse_record(content)
            except (zlib.error, KeyError, ValueError) as error:
                raise ValueError(
                    f"damaged record at offset {offset} of {path}"
                ) from error
            if record:
                yield record | {"path": path, "offset": offset, "length": length}
            offset += length


def _inflate_member(buffer: bytes, stream: pa.NativeFile) -> tuple[bytes, int, bytes]:
    """Decompress the next gzip member and return its content, its compressed length and any bytes read past it."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    length = 0
    while not decompressor.eof:
        if not buffer:
            raise ValueError("the file ends within a record")
        chunks.append(decompressor.decompress(buffer))
        length += len(buffer) - len(decompressor.unused_data)
        buffer = decompressor.unused_data or stream.read(READ_BYTES)
    return b"".join(chunks), length, buffer


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = content.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(content: bytes) -> dict | None:
    headers, body = _parse_headers(content)
    content_length = int(headers["content-length"])
    record_type = headers["warc-type"]
    if not content.startswith(b"WARC/") or body[content_length:] != BLANK_LINE:
        raise ValueError("a gzip member must hold exactly one record")
    if record_type not in ("response", "revisit"):
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    algorithm, _, header_digest = headers.get("warc-payload-digest", "").partition(":")
    header_digest = (
        (
            base64.b32decode(header_digest).hex()
            if len(header_digest) == 32
            else header_digest.lower()
        )
        if algorithm == "sha1"
        else None
    )

    def parse_optional_int(text: str | None) -> int | None:
        return int(text) if text else None

    is_response = record_type == "response"
    return {
        "page_id": parse_optional_int(headers.get("page-id")),
        "url": headers["warc-target-uri"].strip("<>"),
        "captured_at": headers["warc-date"],
        "record_type": record_type,
        "refers_to": parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else parse_optional_int(http_headers.get("content-length"))
        ),
        "payload_digest": (
            hashlib.sha1(payload).hexdigest() if is_response else header_digest
        ),
        "payload": payload if is_response else None,
    }
