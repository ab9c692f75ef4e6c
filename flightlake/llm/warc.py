"""Read and write web pages as indexed WARC 1.1 files (ISO 28500) with one gzip member per record.

An *index* has one row per record with its ``file``, zero-based ``number`` in that file, ``offset``, ``length``
and the SHA-256 ``digest`` of that byte range. Tasks access the files through ``pyarrow.fs``.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from flightlake.sources.filesystem import Location

INDEX_FOLDER = "index.parquet"
# Files are read in byte ranges of this size so that a large file is split across tasks.
RANGE_BYTES = 1 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "number": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"


def open_filesystem(folder: str, create: bool = False) -> fs.FileSystem:
    """Return a PyArrow filesystem rooted at the ``folder`` URI, for use inside tasks."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )
    if create:
        filesystem.create_dir(path)
    return fs.SubTreeFileSystem(path, filesystem)


def encode_record(
    page_id: int | None, url: str | None, html: str | None, fetched_at: str
) -> bytes:
    """Build a gzipped ``response`` record. URL line breaks are percent-encoded because headers cannot contain them."""
    if html is None:
        block = b"HTTP/1.1 204 No Content" + _BLANK_LINE
    else:
        block = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
            + _BLANK_LINE
            + html.encode()
        )
    block_digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {fetched_at} {block_digest}').urn}>",
        "WARC-Date": fetched_at,
        "WARC-Target-URI": (
            "about:blank"
            if url is None
            else url.replace("\r", "%0D").replace("\n", "%0A")
        ),
        "WARC-Block-Digest": f"sha256:{block_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


def decode_html(member: bytes) -> str | None:
    """Return the HTML of a gzipped ``response`` record, or None if the response had no content."""
    _, http_headers, body = (
        gzip.decompress(member).removesuffix(_BLANK_LINE).split(_BLANK_LINE, 2)
    )
    return None if http_headers.split()[1] == b"204" else body.decode(errors="replace")


def _write_files(
    folder: str, fetched_at: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(folder, create=True)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_number, first_page in enumerate(pages):
        temp_name, entries, content_hash = (
            f".{uuid.uuid4().hex}.open",
            [],
            hashlib.sha256(),
        )
        with filesystem.open_output_stream(
            temp_name, compression=None, buffer_size=RANGE_BYTES
        ) as stream:
            for record_number, page in enumerate(chain([first_page], pages)):
                member = encode_record(**page, fetched_at=fetched_at)
                digest = hashlib.sha256(member).digest()
                metadata = {
                    "number": record_number,
                    "offset": stream.tell(),
                    "length": len(member),
                    "digest": digest,
                }
                entries.append(
                    {"page_id": page["page_id"], "url": page["url"], **metadata}
                )
                content_hash.update(digest)
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
        file_name = f"pages-{TaskContext.get().partitionId():05}-{file_number:03}-{content_hash.hexdigest()[:20]}.warc.gz"
        filesystem.move(temp_name, file_name)
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in entries], _INDEX_SCHEMA
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files of about ``file_bytes``, and return their stored index.

    No shuffle is needed. Each file gets its final, content-derived name only once it is complete, so task
    retries are idempotent. The index is committed last and serves as the archive's manifest. The write
    fails if the folder already contains an index.

    Every row becomes a record regardless of size, including duplicates. A null ``html`` becomes a 204 No Content
    response, and a null URL is written as ``about:blank``. Other columns are ignored, and empty input produces
    an empty index.
    """
    spark = pages.sparkSession
    target = Location(spark, str(folder)).absolute()
    records = pages.select(col("page_id").cast("long"), "url", "html").toDF(
        "page_id", "url", "html"
    )
    index = records.mapInArrow(
        partial(_write_files, target.uri, fetched_at, file_bytes),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet((target / INDEX_FOLDER).uri)
    return spark.read.schema(index.schema).parquet((target / INDEX_FOLDER).uri)


def partition_by_file_range(index: DataFrame) -> DataFrame:
    """Repartition the index by file and byte range, sorting each partition for sequential reads."""
    return index.repartition(
        "file", expr(f"offset DIV {RANGE_BYTES}")
    ).sortWithinPartitions("file", "offset")


def read_ranges(folder: str, ranges: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes at each ``file``, ``offset`` and ``length``, truncated at EOF or empty if the file is missing."""
    filesystem = open_filesystem(folder)
    for file_name, file_ranges in groupby(
        ranges.select(["file", "offset", "length"]).to_pylist(), itemgetter("file")
    ):
        if not (file_size := filesystem.get_file_info(file_name).size):
            yield from (b"" for _ in file_ranges)
            continue
        with filesystem.open_input_file(file_name) as file:
            for byte_range in file_ranges:
                yield (
                    file.read_at(byte_range["length"], byte_range["offset"])
                    if byte_range["offset"] < file_size
                    else b""
                )


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the records in ``index``. A corrupt record fails the job."""
    archive_uri = Location(index.sparkSession, str(folder)).absolute().uri

    def read_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                chunk = batch.slice(start, 256)
                html = pa.array(
                    map(decode_html, read_ranges(archive_uri, chunk)), pa.string()
                )
                yield chunk.select(["page_id", "url"]).append_column("html", html)

    ranges = index.select("page_id", "url", "file", "offset", "length")
    return partition_by_file_range(ranges).mapInArrow(
        read_pages, "page_id long, url string, html string"
    )
