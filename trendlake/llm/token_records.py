"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset folder holds ``part-*.rec`` files, a ``.idx`` sidecar for each, and a Parquet ``manifest`` that is written
last and lists them. All numbers are little-endian.

* record: ``u64 length, u32 masked CRC-32 of the length, payload, u32 masked CRC-32 of the payload``
* payload: ``i64 doc_id, u8 has_id, u8 bytes per token``, then the token ids as u16, or u32 if the vocabulary needs it
* index entry: ``i64 doc_id, u8 has_id, u64 byte offset of the record, u64 token offset within the file``

Checksums are rotated and offset ("masked"), because the plain CRC of data that embeds CRCs detects errors poorly.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm import tasks
from trendlake.llm.corpus import texts
from trendlake.llm.encoding import ENCODING_CHUNK_BYTES, Encoder, broadcast_tokenizer
from trendlake.session import resolve_hadoop_path, materialize

MANIFEST_SCHEMA = "file string, n_records bigint, n_tokens bigint, start bigint"
_INDEX_ENTRY = "<q?QQ"
_LENGTH = "<Q"
_CHECKSUM = "<I"
_SEQUENCE = "<q?B"
_CRC_MASK_DELTA = 0xA282EAD8

Record = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a record file is truncated or does not match its checksums or the manifest."""


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write one record per row to a new ``folder``.

    Records are in ascending ``doc_id`` order within and across files. Returns the manifest, where ``start`` is the
    number of tokens in all earlier files. Task retries are idempotent: they write the same bytes to the same paths.

    A null or empty text produces only ``end_id``. Texts are never split, so a file may exceed ``file_bytes`` by one
    record. Rows with duplicate ids are all written, ordered by text, and null ids sort first. Empty input produces
    an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    file_system, manifest_path = resolve_hadoop_path(spark, f"{folder}/manifest")
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{folder} holds token records already")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    uri = tasks.resolve_task_uri(spark, folder)

    def encode_records(chunks: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        encoder = Encoder(tokenizer)
        token_dtype = (
            "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        )
        for chunk in chunks:
            token_ids, offsets = encoder.encode(chunk["text"])
            terminated_ids = np.insert(
                token_ids.astype(token_dtype), offsets[1:], end_id
            )
            doc_ids = chunk["doc_id"].to_pylist()
            yield from zip(
                doc_ids,
                np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(chunk))),
            )

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = encode_records(chunks)
        for file_index, first_record in enumerate(records):
            file = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}"
            n_records, n_tokens = _write_file(
                f"{uri}/{file}", chain([first_record], records), file_bytes
            )
            yield [file], [n_records], [n_tokens]

    sorted_docs = (
        texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    schema = "file string, n_records bigint, n_tokens bigint"
    files = materialize(
        tasks.map_chunks(sorted_docs, write_partition, schema, ENCODING_CHUNK_BYTES)
    )
    # The unpartitioned window is small: one row per file, not per document.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files.withColumn("start", start).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read each file sequentially and verify every checksum; a corrupt file fails the job.

    Returns one row per record: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, ``ids_crc32`` (of its
    token ids as little-endian u32, regardless of the stored width) and, if ``with_ids`` is set, ``ids``.
    """
    uri = tasks.resolve_task_uri(spark, folder)

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file, n_records, _, start in files:
            with tasks.open_stream(f"{uri}/{file}.rec") as stream:
                for _ in range(n_records):
                    doc_id, token_ids = read_record(stream)
                    summary = (
                        doc_id,
                        start,
                        len(token_ids),
                        zlib.crc32(token_ids.astype("<u4")),
                    )
                    yield (
                        (*summary, token_ids.astype(np.int32)) if with_ids else summary
                    )
                    start += len(token_ids)
                if stream.read(1):
                    raise CorruptRecordError(
                        f"{file} holds more than its {n_records} records"
                    )

    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return tasks.map_rows(
        tasks.repartition_by_file(read_manifest(spark, folder)), read_files, schema
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``doc_id``, ``start``, ``file`` and byte ``offset`` without opening the record files."""
    uri = tasks.resolve_task_uri(spark, folder)

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file, _, _, start in files:
            with tasks.open_stream(f"{uri}/{file}.idx") as stream:
                for doc_id, has_id, offset, token_offset in struct.iter_unpack(
                    _INDEX_ENTRY, stream.read()
                ):
                    yield doc_id if has_id else None, start + token_offset, file, offset

    files = tasks.repartition_by_file(read_manifest(spark, folder))
    return tasks.map_rows(
        files, read_files, "doc_id bigint, start bigint, file string, offset bigint"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return every record once as ``draw``, ``doc_id`` and ``ids``, in a pseudo-random order determined by ``seed``.

    ``draw`` is the sort key. Only index entries are shuffled; each task then reads its records by offset, file by file.
    """
    uri = tasks.resolve_task_uri(spark, folder)

    def fetch_records(entries: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_entries in groupby(entries, itemgetter(0)):
            with tasks.open_seekable(f"{uri}/{file}.rec") as stream:
                for _, offset, sort_key in file_entries:
                    stream.seek(offset)
                    doc_id, token_ids = read_record(stream)
                    yield sort_key, doc_id, token_ids.astype(np.int32)

    keyed_index = read_index(spark, folder).select(
        "file", "offset", F.xxhash64(F.lit(seed), "start").alias("draw")
    )
    shuffled_index = keyed_index.repartitionByRange("draw").sortWithinPartitions(
        "file", "offset"
    )
    return tasks.map_rows(
        shuffled_index, fetch_records, "draw bigint, doc_id bigint, ids array<int>"
    ).sortWithinPartitions("draw")


def read_record(stream) -> Record:
    """Read the ``doc_id`` and token ids of the next record in a binary ``stream``. Also usable from training code."""
    (length,) = struct.unpack(_LENGTH, _read_checked(stream, struct.calcsize(_LENGTH)))
    payload = _read_checked(stream, length)
    doc_id, has_id, bytes_per_token = struct.unpack_from(_SEQUENCE, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_SEQUENCE)
    )
    return doc_id if has_id else None, token_ids


def _read_checked(stream, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(struct.calcsize(_CHECKSUM)) != _masked_crc(
        data
    ):
        raise CorruptRecordError("a record is cut off or does not match its checksum")
    return data


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _write_file(
    path_prefix: str, records: Iterator[Record], file_bytes: int
) -> tuple[int, int]:
    """Write ``records`` and their index until the file reaches ``file_bytes``; return the record and token counts."""
    offset = n_records = n_tokens = 0
    with tasks.new_file(f"{path_prefix}.idx") as index_file, tasks.new_file(
        f"{path_prefix}.rec"
    ) as record_file:
        for doc_id, token_ids in records:
            doc_id_fields = doc_id or 0, doc_id is not None
            payload = (
                struct.pack(_SEQUENCE, *doc_id_fields, token_ids.itemsize)
                + token_ids.tobytes()
            )
            length = struct.pack(_LENGTH, len(payload))
            index_file.write(
                struct.pack(_INDEX_ENTRY, *doc_id_fields, offset, n_tokens)
            )
            offset += record_file.write(
                length + _masked_crc(length) + payload + _masked_crc(payload)
            )
            n_records, n_tokens = n_records + 1, n_tokens + len(token_ids)
            if offset >= file_bytes:
                break
    return n_records, n_tokens
