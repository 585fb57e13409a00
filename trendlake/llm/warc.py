"""WARC 1.1 archives, compressed record by record with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files 1.0": a skippable frame that holds the
dictionary, then one frame per record. This allows random access by offset, while markup shared between pages is
stored once. Each file's dictionary is trained on the leading bytes of its first records, in the task that writes it.
A folder holds ``part-*.warc.zst`` files and a Parquet ``manifest`` that is written last and lists them.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import id_sets, tasks
from trendlake.llm.corpus import normalize_pages
from trendlake.operators.skew import broadcast_if_small, lookup_join, salted_join
from trendlake.session import materialize

MANIFEST_SCHEMA = "file string, n_records bigint, record_bytes bigint, file_bytes bigint, dictionary_bytes bigint"
RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, file string, offset bigint"
)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_HEAD_BYTES = 32 << 10  # Maximum bytes sampled per record for dictionary training
_MAX_BUFFERED_BYTES = (
    64 << 20
)  # Size limit for records buffered until the dictionary is trained


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or does not match its lengths, its digests or the manifest."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    training_bytes: int = 4 << 20,
    level: int = 3,
) -> DataFrame:
    """Write a record for every row of ``pages`` to a new ``folder``, and return the manifest.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest
    ``page_id`` becomes a response record and the rest become revisits. Dictionaries are trained on ``training_bytes``
    of records. Files are sorted by URL, so a retried task writes the same bytes to the same paths.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; invalid URI characters are
    percent-encoded. Pages are never split across records. Duplicate rows are all written, and rows tied for the largest
    id or with a null id are all responses. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    uri = tasks.resolve_task_uri(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (_record(date, *row) for row in rows)
        for file_index, first_record in enumerate(records):
            file = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.zst"
            )
            with tasks.new_file(f"{uri}/{file}") as stream:
                file_stats = _write_file(
                    stream,
                    chain([first_record], records),
                    file_bytes,
                    training_bytes,
                    level,
                )
            yield file, *file_stats

    planned = _plan_records(
        normalize_pages(pages), min_revisit_bytes
    ).sortWithinPartitions("url", "page_id", "digest")
    tasks.map_rows(planned, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, with_html: bool = False
) -> DataFrame:
    """Return one row per record, validating its frame, length and digest; a corrupt archive fails the job.

    ``payload_bytes`` and the hexadecimal SHA-1 ``payload_digest`` describe the full payload, even for revisits. A
    revisit has null ``html`` and its response's page id in ``refers_to``. ``file`` and ``offset`` locate the frame.
    """
    uri = tasks.resolve_task_uri(spark, folder)

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file, n_records in files:
            with tasks.open_seekable(f"{uri}/{file}") as stream:
                for offset, record in read_frames(stream):
                    *fields, html = _parse_record(record)
                    n_records -= 1
                    yield (
                        (*fields, file, offset, html)
                        if with_html
                        else (*fields, file, offset)
                    )
            if n_records:
                raise CorruptArchiveError(
                    f"{file} does not hold as many records as the manifest says"
                )

    files = tasks.repartition_by_file(
        read_manifest(spark, folder).select("file", "n_records")
    )
    return tasks.map_rows(
        files, read_files, RECORD_SCHEMA + ", html string" * with_html
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to their response's HTML."""
    records = materialize(read_archives(spark, folder, with_html=True))
    responses = records.filter("refers_to IS NULL")
    revisits = records.filter("refers_to IS NOT NULL").drop("html")
    join_keys = ["refers_to", "payload_digest"]
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "html"
    ).dropDuplicates(join_keys)
    resolved = salted_join(
        revisits, payloads, join_keys, spread_by="page_id", how="left"
    )
    return responses.unionByName(resolved).select("page_id", "url", "html")


def read_frames(stream, offset: int | None = None) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record in a seekable archive, from the start or the frame at ``offset``."""
    dictionary = None
    if stream.read(4) == DICTIONARY_FRAME_MAGIC:
        dict_data = stream.read(int.from_bytes(stream.read(4), "little"))
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    if offset is None:
        offset = 0 if dictionary is None else stream.tell()
    stream.seek(offset)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        input_bytes = len(buffer)
        while not frame.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise CorruptArchiveError(f"the frame at offset {offset} is cut off")
            parts.append(frame.decompress(buffer))
            input_bytes += len(buffer)
        yield offset, b"".join(parts)
        buffer = frame.unused_data
        offset += input_bytes - len(buffer)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``digest`` and ``size`` and, for a revisit, the id and URL of its response.

    Duplicates are detected by digest alone and revisits are written without their HTML, so no task has to collect a
    whole duplicate group. Responses are written without a shuffle.
    """

    def add_digest_and_size(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"digest": F.sha1("html"), "size": F.octet_length("html")}
        )

    page_digests = materialize(
        add_digest_and_size(pages).drop("html").dropna(subset="page_id")
    )
    large_pages = page_digests.filter(F.col("size") >= min_revisit_bytes)
    latest = F.max(
        F.struct(
            F.col("page_id").alias("refers_to"), F.col("url").alias("refers_to_url")
        )
    ).alias("latest")
    canonical_pages = (
        large_pages.groupBy("digest")
        .agg(latest, F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "latest.*")
    )
    duplicates = lookup_join(
        large_pages, materialize(canonical_pages), ["digest"], "page_id", how="inner"
    )
    revisits = materialize(duplicates.filter("page_id < refers_to"))

    # Match revisits on page_id alone, unless the id maps to several payloads and the digest is needed too.
    join_keys = ["page_id", "digest"]
    ambiguous_ids = (
        page_digests.select(join_keys)
        .distinct()
        .groupBy("page_id")
        .count()
        .filter("count > 1")
    )
    ambiguous_revisits = materialize(
        revisits.select(join_keys)
        .join(ambiguous_ids, "page_id", "left_semi")
        .distinct()
    )
    ambiguous_revisits = broadcast_if_small(ambiguous_revisits)
    remaining_pages = id_sets.anti_join(
        pages, revisits.join(ambiguous_revisits, "page_id", "left_anti"), "page_id"
    )
    responses = (
        add_digest_and_size(remaining_pages)
        .join(ambiguous_revisits, join_keys, "left_anti")
        .withColumn("payload", F.col("html").cast("binary"))
    )
    planned = responses.unionByName(revisits, allowMissingColumns=True)
    return planned.select(
        "page_id", "url", "payload", "digest", "size", "refers_to", "refers_to_url"
    )


def _record(
    date, page_id, url, payload, digest, size, refers_to, refers_to_url
) -> bytes:
    http_headers = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode()
        + _HEADER_TERMINATOR
    )
    block = http_headers + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _to_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(date, refers_to, refers_to_url, digest),
            "WARC-Refers-To-Target-URI": _to_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def _record_id(date: str, page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest} {url}').urn}>"


def _to_uri(url: str | None) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") if url else "about:blank"


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_header(record)
    if len(body) != int(fields["Content-Length"]) + len(_HEADER_TERMINATOR):
        raise CorruptArchiveError(
            f"{fields['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, payload = _split_header(body[: -len(_HEADER_TERMINATOR)])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    size = int(http_headers["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (
        len(payload) != size or hashlib.sha1(payload).digest() != digest
    ):
        raise CorruptArchiveError(
            f"{fields['WARC-Record-ID']} does not match its payload digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    html = payload if is_response else None
    return (
        page_id,
        size,
        digest.hex(),
        fields["WARC-Type"],
        refers_to,
        fields["WARC-Target-URI"],
        html,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _write_file(
    stream, records: Iterator[bytes], file_bytes: int, training_bytes: int, level: int
) -> tuple:
    """Train a dictionary, write ``records`` until the file reaches ``file_bytes``, and return its manifest stats."""
    buffered, buffered_bytes, sampled_bytes = [], 0, 0
    for record in records:
        buffered.append(record)
        buffered_bytes = buffered_bytes + len(record)
        sampled_bytes = sampled_bytes + min(len(record), _HEAD_BYTES)
        if (
            sampled_bytes >= min(training_bytes, file_bytes)
            or buffered_bytes - len(buffered[0]) >= _MAX_BUFFERED_BYTES
        ):
            break
    dictionary = _train_dictionary([record[:_HEAD_BYTES] for record in buffered], level)
    dict_data = zstandard.compress(dictionary.as_bytes())
    written_bytes = dictionary_bytes = stream.write(
        DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(dict_data)) + dict_data
    )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    n_records = record_bytes = 0
    for record in chain(buffered, records):
        written_bytes += stream.write(compressor.compress(record))
        n_records = n_records + 1
        record_bytes = record_bytes + len(record)
        if written_bytes >= file_bytes and n_records >= len(buffered):
            break
    return n_records, record_bytes, written_bytes, dictionary_bytes


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on one or more samples, repeating small inputs because the trainer requires several."""
    size = min(max(sum(map(len, samples)) // 32, 1 << 10), 110 << 10)
    return zstandard.train_dictionary(
        size, samples * -(-16 // len(samples)), k=256, d=8, split_point=1.0, level=level
    )
