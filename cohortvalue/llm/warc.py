"""Write web pages to dictionary-compressed WARC files and read them back.

Each record is a separate Zstandard frame, which allows random access. A dictionary, trained on a sample of the records
and stored at the start of each file, recovers the compression ratio lost by compressing records individually.

Tasks write directly to the output folder, using a hidden temporary name until a file is complete. The final name
includes a content hash, so a retried task can only overwrite a file with an identical one. Spark commits an index of
all records to ``_index``, which is the source of truth for the files that belong to the archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortvalue.llm import warc_format
from cohortvalue.llm.corpus import (
    broadcast_if_small,
    is_sampled,
    map_batches,
    share,
    get_shuffle_partitions,
    materialize_and_deduplicate,
    sanitize_text,
)
from cohortvalue.llm.salting import salted_join
from cohortvalue.sources import files
from cohortvalue.sources.workspace import stage_table

RESPONSE, REVISIT = "response", "revisit"
FILE_SUFFIX = ".warc.zst"
INDEX_DIR = "_index"
# Approximate size, in compressed bytes, of the ranges a file is split into for reading.
RANGE_BYTES = 32 * 2**20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Non-alphanumeric characters that are allowed in a URI.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;=-._~"
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 * 2**20


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication, compression and file size settings for an archive.

    Identical payloads of at least ``min_revisit_bytes`` are stored once. The dictionary is trained on up to
    ``sample_records`` records, using up to ``sample_chars`` characters of each payload. The writer rolls over to a new
    file on reaching ``file_bytes`` or ``file_records``.
    """

    min_revisit_bytes: int = 1000
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 2000
    sample_chars: int = 8192
    file_bytes: int = 2**30
    file_records: int = 200_000


DEFAULT_SETTINGS = ArchiveSettings()


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    record_type: str = RESPONSE
    original_id: int | None = None
    original_url: str | None = None


def write_archive(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = DEFAULT_SETTINGS,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads that meet the size threshold
    are deduplicated: the page with the highest ID is written as a response and the others as revisits of it. Duplicate
    rows produce duplicate records, a page without an ID is always a response, and a page without a URL gets
    ``urn:page:<id>``. Other columns are ignored, and an empty input produces an archive with no WARC files.

    The pages are scanned twice, and are shuffled only if the revisit table is too large to broadcast.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        F.col("page_id").cast("long"), sanitize_text("url"), sanitize_text("html")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    is_dedup_candidate = (F.octet_length("html") >= settings.min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    hashed_df = pages.withColumn(
        "content", F.when(is_dedup_candidate, F.sha2("html", 256))
    )
    in_sample = is_sampled(
        settings.sample_records, pages.count(), "page_id", "url", "content"
    )
    summary_df = hashed_df.withColumn(
        "html", F.when(in_sample, F.left("html", F.lit(settings.sample_chars)))
    )
    summary_df = stage_table(summary_df, "warc-outline")

    sample = summary_df.where(F.col("html").isNotNull()).drop("content").take(
        settings.sample_records
    ) or pages.take(1)
    sample_pages = [
        _Page(page_id, url, html.encode())
        for page_id, url, html in sample or [(None, None, "")]
    ]
    records = sorted(_serialize_page(page, date) for page in sample_pages)
    dictionary = share(
        spark,
        warc_format.train_dictionary(
            records, settings.dictionary_bytes, settings.level
        ),
    )

    records_df = hashed_df.join(
        broadcast_if_small(_find_revisits(summary_df)), ["page_id", "content"], "left"
    )
    record_type = F.when(F.col("original_id").isNull(), RESPONSE).otherwise(REVISIT)
    records_df = records_df.withColumns(
        {"payload": F.col("html").cast("binary"), "record_type": record_type}
    ).select(*_Page._fields)
    files.make_dir(spark, folder)
    write_fn = partial(
        _write_files,
        folder=_resolve_uri(spark, folder),
        dictionary=dictionary,
        date=date,
        settings=settings,
    )
    map_batches(records_df, write_fn, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/{INDEX_DIR}/records"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: one row per record with its page, type, file, frame offset and frame length."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{folder}/{INDEX_DIR}/records"
    )


def read_archive(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read and decode every record in an archive, splitting large files into byte ranges. See ``fetch_records``."""
    ranges = read_index(spark, folder).groupBy(
        "file", F.floor(F.col("offset") / range_bytes)
    )
    return fetch_records(
        ranges.agg(F.min("offset").alias("offset"), F.sum("length").alias("length")),
        folder,
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc.zst`` files in a folder that has no index, such as one written by another tool."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{FILE_SUFFIX}")
        .load(folder)
    )
    file_name = F.substring_index("path", "/", -1)
    return fetch_records(
        files_df.select(file_name.alias("file"), F.lit(0).alias("offset"), "length"),
        folder,
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the response and revisit records in the byte ranges (``file``, ``offset``, ``length``) given by ``index``.

    A revisit has a null ``payload``, the size and hex SHA-1 of the original payload, and the response's page ID in
    ``refers_to``. A corrupt frame fails its checksum and raises an error.
    """
    spark = index.sparkSession
    ranges_df = index.select("file", "offset", "length").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        ranges_df,
        partial(_read_ranges, folder=_resolve_uri(spark, folder)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a URI that Arrow file systems accept."""
    return quote(files.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _find_revisits(summary_df: DataFrame) -> DataFrame:
    """Match each page with a duplicate payload to its response. The join is salted to handle skewed payloads."""
    pages = summary_df.where(F.col("content").isNotNull()).select(
        "page_id", "url", "content"
    )
    groups = pages.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("rows")
    )
    original_cols = [
        F.col("last.page_id").alias("original_id"),
        F.col("last.url").alias("original_url"),
    ]
    originals_df = stage_table(
        groups.where(F.col("rows") > 1).select("content", *original_cols),
        "warc-originals",
    )
    duplicates_df = salted_join(
        pages.select("page_id", "content"), originals_df, "content", "inner"
    )
    return materialize_and_deduplicate(
        duplicates_df.where(F.col("page_id") < F.col("original_id")), "warc-revisits"
    )


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, target: str, digest: str, date: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target} {page_id} {digest} {date}').urn}>"
    )


def _serialize_page(page: _Page, date: str) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(page.payload).digest()).decode()
    target = _target_uri(page.page_id, page.url)
    http_header = _HTTP_HEADER_TEMPLATE % len(page.payload)
    fields = {
        "WARC-Type": page.record_type,
        "WARC-Record-ID": _record_id(page.page_id, target, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page.record_type == RESPONSE:
        return warc_format.serialize(fields, http_header + page.payload)
    original_target = _target_uri(page.original_id, page.original_url)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(page.original_id, original_target, digest, date),
        "WARC-Refers-To-Target-URI": original_target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page.original_id,
    }
    return warc_format.serialize(fields | revisit_fields, http_header)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: Broadcast,
    date: str,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    compressor = warc_format.create_record_compressor(dictionary.value, settings.level)
    dict_frame = warc_format.build_dictionary_frame(dictionary.value)
    pages = map(_Page._make, _rows(batches))
    for file_index, first_page in enumerate(pages):
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        hasher = hashlib.sha256(dict_frame)
        offset = len(dict_frame)
        entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            file.write(dict_frame)
            for page in chain([first_page], pages):
                frame = compressor.compress(_serialize_page(page, date))
                file.write(frame)
                hasher.update(frame)
                entries.append(
                    (page.page_id, page.url, page.record_type, offset, len(frame))
                )
                offset += len(frame)
                if (
                    offset >= settings.file_bytes
                    or len(entries) >= settings.file_records
                ):
                    break
        file_name = f"{TaskContext.get().partitionId():05d}-{file_index:03d}-{hasher.hexdigest()[:16]}{FILE_SUFFIX}"
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            [*zip(*entries), [file_name] * len(entries)], schema=INDEX_SCHEMA
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    rows, buffered_bytes = [], 0
    for file_name, offset, length in _rows(batches):
        with fs.open_input_file(f"{root}/{file_name}") as file:
            if file.size() < offset + length:
                raise ValueError(f"{file_name} is shorter than the index says")
            decompressor = warc_format.open_decompressor(file)
            for record in warc_format.decompress_records(
                decompressor, file.get_stream(offset, length)
            ):
                if record.fields.get("warc-type") not in (RESPONSE, REVISIT):
                    continue
                rows.append(_record_to_row(record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)


def _record_to_row(record: warc_format.Record) -> tuple:
    fields, (http_headers, payload) = record.fields, record.http_message()
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        base64.b32decode(encoded_digest).hex()
        if algorithm == "sha1" and len(encoded_digest) == 32
        else None
    )
    if fields["warc-type"] == RESPONSE:
        return (
            page_id,
            fields["warc-target-uri"],
            RESPONSE,
            None,
            len(payload),
            digest,
            payload,
        )
    payload_bytes = (
        int(http_headers["content-length"])
        if "content-length" in http_headers
        else None
    )
    return (
        page_id,
        fields["warc-target-uri"],
        REVISIT,
        refers_to,
        payload_bytes,
        digest,
        None,
    )
