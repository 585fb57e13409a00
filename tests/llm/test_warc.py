import hashlib

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, prose
from trendlake.llm import jobs, warc
from trendlake.plain_sql import load_plain_sql

pytestmark = pytest.mark.concurrent
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def archived_sample(spark, sample_dir, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    return (
        archive_dir,
        jobs.page_archives(spark, sample_dir, str(archive_dir)).collect(),
    )


def test_sample_archives_match_reference_sql(archived_sample, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    assert sort_rows(archived_sample[1]) == sort_rows(
        connection.sql(load_plain_sql("page_archives")).fetchall()
    )


def test_each_record_decompresses_independently_with_file_dictionary(archived_sample):
    file = max(
        archived_sample[0].glob("*.warc.zst"), key=lambda path: path.stat().st_size
    )
    data = file.read_bytes()
    assert int.from_bytes(data[:4], "little") == 0x184D2A5D
    dict_end = 8 + int.from_bytes(data[4:8], "little")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8:dict_end]))
    )
    with file.open("rb") as stream:
        records = dict(warc.read_frames(stream))
    for offset, record in records.items():
        assert decompressor.decompress(data[offset:]) == record
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(
            b"\r\n\r\n"
        )
    with file.open("rb") as stream:
        assert next(warc.read_frames(stream, max(records))) == (
            max(records),
            records[max(records)],
        )
    assert len(data) < 0.85 * sum(
        len(zstandard.compress(record)) for record in records.values()
    )


@pytest.mark.parametrize(
    ("first_words", "others"), [(0, 0), (3, 1), (900_000, 0), (900_000, 300)]
)
def test_archive_has_dictionary_regardless_of_first_page_size(
    spark, tmp_path, first_words, others
):
    rows = [(0, "http://a/", prose(0, first_words // 100) * 100)]
    rows += [
        (page_id, "http://b/", prose(-1, 200) + prose(page_id, 5))
        for page_id in range(1, others + 1)
    ]
    (archive,) = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    ).collect()
    assert (
        (tmp_path / archive.file).read_bytes().startswith(warc.DICTIONARY_FRAME_MAGIC)
    )
    offsets = sorted(
        row.offset for row in warc.read_archives(spark, str(tmp_path)).collect()
    )
    assert len(offsets) == len(rows)
    if others > 1:
        # The 1,000 bytes that the small pages share are in the dictionary.
        assert offsets[-1] - offsets[-2] < 250


def test_edge_case_pages_round_trip(shuffling_spark, tmp_path):
    spark = shuffling_spark
    at_limit = "é" * 500
    below_limit = "x" * 999
    rows = [
        (1, None, None),
        (2, "http://a/\r\nWARC-Type: x", ""),
        *(
            (page_id, f"http://a/{page_id}", at_limit)
            for page_id in (3, 3, 4, 5, 5, None)
        ),
        *((page_id, "http://b/", below_limit) for page_id in (6, 7)),
        (8, "http://c/", prose(8, 300_000) + "\r\n\r\nWARC/1.1\r\n\r\n"),
        *((page_id, "http://d/", prose(page_id)) for page_id in range(10, 60)),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "size", "refers_to"], F.lit(0))
    )
    assert warc.write_archives(pages_df, str(tmp_path), file_bytes=8000).count() > 2

    def make_expected_record(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_and_reference = ("revisit", 5) if page_id in (3, 4) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in records) == sort_rows(
        make_expected_record(row[0], row[2]) for row in rows
    )
    sanitized_urls = {1: "about:blank", 2: "http://a/%0D%0AWARC-Type:%20x"}
    expected_pages = [
        (page_id, sanitized_urls.get(page_id, url), html or "")
        for page_id, url, html in rows
    ]
    assert sort_rows(warc.restore_pages(spark, str(tmp_path)).collect()) == sort_rows(
        expected_pages
    )


def test_id_with_multiple_payloads_gets_revisit_record_only_for_duplicate(
    spark, tmp_path
):
    duplicate_html = "a" * 1000
    unique_html = "b" * 1001
    rows = [
        (1, "http://a/", html) for html in (duplicate_html, unique_html, "short")
    ] + [(2, None, duplicate_html), (3, None, duplicate_html)]
    warc.write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))
    records = (
        warc.read_archives(spark, str(tmp_path))
        .select("page_id", "payload_bytes", "refers_to")
        .collect()
    )
    assert sort_rows(records) == [
        (1, 1000, 3),
        (1, 1001, None),
        (1, 5, None),
        (2, 1000, 3),
        (3, 1000, None),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_reading_truncated_archive_raises(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([(1, "http://a/", prose(1))], PAGES_SCHEMA), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.warc.zst")
    # The archive is corrupted on purpose.
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="CorruptArchiveError"):
        warc.read_archives(spark, str(tmp_path)).collect()
