"""Test WARC archives by round trip, and check spec compliance by reading them with only the Zstandard library."""

import hashlib
import struct
from dataclasses import replace
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from cohortvalue.llm import queries, warc
from tests.llm.samples import sorted_rows, generate_text
from tests.llm.statements import run_corpus_sql

LARGE, JUST_SMALL = "é" * 500, "e" * 999
PAGES = [
    (1, "http://example.net/a", LARGE),
    (9, "http://example.net/ü ?q=1", LARGE),
    (5, "http://example.net/\r\nWARC-Type: forged", LARGE),
    (5, "http://example.net/\r\nWARC-Type: forged", LARGE),
    (None, None, LARGE),
    (2, None, JUST_SMALL),
    (3, "", JUST_SMALL),
    (4, "http://example.net/null", None),
    (6, "http://example.net/empty", ""),
    (
        1,
        "http://example.net/same-id",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40,
    ),
    (7, "http://example.net/long", generate_text(0, 900_000)),
]
WHEN = datetime(2024, 5, 1, tzinfo=UTC)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.withColumns(
        dict.fromkeys(
            ["content", "payload", "record_type", "original_id"], F.lit("extra")
        )
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    return archive_dir, warc.write_archive(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        replace(warc.DEFAULT_SETTINGS, file_records=3),
        WHEN,
    )


def expected_record(page_id, html):
    payload = (html or "").encode()
    is_revisit = html == LARGE and page_id in (1, 5)
    type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
    return (
        page_id,
        *type_and_reference,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        None if is_revisit else payload,
    )


@pytest.mark.parametrize("range_bytes", [100, warc.RANGE_BYTES])
def test_edge_case_pages_round_trip(spark, archive, range_bytes):
    records_df = warc.read_archive(spark, str(archive[0]), range_bytes).drop("url")
    assert sorted_rows(records_df) == sorted_rows(
        expected_record(page_id, html) for page_id, _, html in PAGES
    )


def test_each_record_is_one_frame_compressed_with_file_header_dictionary(archive):
    archive_dir, index_df = archive
    headers_by_page_id = {}
    entries = index_df.collect()
    assert {entry.file for entry in entries} == {
        path.name for path in archive_dir.iterdir() if path.is_file()
    }
    for entry in entries:
        content = (archive_dir / entry.file).read_bytes()
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        frame_params = zstandard.get_frame_parameters(frame)
        assert (
            magic == 0x184D2A5D
            and frame_params.has_checksum
            and frame_params.dict_id == dictionary.dict_id() != 0
        )

        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        headers_by_page_id[entry.page_id] = fields = dict(
            line.split(": ", 1) for line in lines
        )
        assert (version, fields["WARC-Type"]) == ("WARC/1.1", entry.record_type)
        assert (
            fields["WARC-Date"] == "2024-05-01T00:00:00Z"
            and len(body) == int(fields["Content-Length"]) + 4
        )
    assert (
        headers_by_page_id[5]["WARC-Refers-To"]
        == headers_by_page_id[9]["WARC-Record-ID"]
    )
    assert (
        headers_by_page_id[5]["WARC-Refers-To-Target-URI"]
        == headers_by_page_id[9]["WARC-Target-URI"]
        == "http://example.net/%C3%BC%20?q=1"
    )
    assert headers_by_page_id[2]["WARC-Target-URI"] == "urn:page:2"


def test_fetches_single_record_by_index_entry(archive):
    archive_dir, index_df = archive
    assert (
        warc.fetch_records(index_df.filter("page_id = 3"), str(archive_dir))
        .first()
        .payload
        == JUST_SMALL.encode()
    )


def test_reads_own_and_third_party_files_without_index(spark, archive, tmp_path):
    archive_dir = str(archive[0])
    assert sorted_rows(warc.read_files(spark, archive_dir)) == sorted_rows(
        warc.read_archive(spark, archive_dir)
    )
    record_template = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Target-URI: dns:example.net\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    frames = [
        zstandard.compress(record_template % record_type)
        for record_type in (b"warcinfo", b"response")
    ]
    (tmp_path / "no dictionary.warc.zst").write_bytes(b"".join(frames))
    (row,) = warc.read_files(spark, str(tmp_path)).collect()
    assert tuple(row) == (None, "dns:example.net", "response", None, 2, None, b"hi")


def test_write_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archive(make_pages_df(spark, PAGES[:1]), str(archive[0]))


def test_dictionary_improves_compression_and_corruption_is_detected(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://example.net/{page_id}",
            generate_text("menu", 300) + generate_text(page_id, 20),
        )
        for page_id in range(200)
    ]
    index_df = warc.write_archive(make_pages_df(spark, rows), str(tmp_path))
    size_without_dictionary = sum(
        len(zstandard.compress(html.encode())) for *_, html in rows
    )
    assert index_df.agg(F.sum("length")).first()[0] < size_without_dictionary / 2

    # Deliberately corrupt one byte.
    entry = index_df.first()
    content = bytearray((tmp_path / entry.file).read_bytes())
    content[entry.offset + entry.length // 2] ^= 0xFF
    (tmp_path / entry.file).write_bytes(content)
    with pytest.raises(PythonException):
        warc.read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [PAGES[0]] * 4])
def test_write_handles_empty_input_null_pages_and_identical_partitions(
    spark, tmp_path, rows
):
    warc.write_archive(make_pages_df(spark, rows), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == len(rows)


def test_query_matches_sql_when_revisits_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "broadcast_if_small", lambda df: df.hint("merge"))
    rows = [
        (
            page_id,
            None,
            LARGE if page_id % 3 else generate_text(page_id % 20, page_id * 5),
        )
        for page_id in range(90)
    ]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archive_pages(spark, str(tmp_path))
    expected = run_corpus_sql(queries.ARCHIVE_PAGES_SQL, tmp_path)
    assert (
        result_df.toArrow().sort_by("page_id").to_pylist()
        == expected.sort_by("page_id").to_pylist()
    )
