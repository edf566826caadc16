"""Read and write web archives in the `.warc.zst` format.

Each record is a separate Zstandard frame, which allows random access. Independent frames compress
poorly, so they share a dictionary that is trained on the records being archived and stored in a
skippable frame at the start of each file.

Tasks write archives to their final paths through PyArrow file systems. The manifest is the commit
marker for the folder: it lists the files from each task's single successful attempt, and Spark
commits it last.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.llm import warc_records
from barvault.llm.documents import bounded_sample, digest, exclude_rows
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.scratch import materialize
from barvault.sources import files
from barvault.sources.file_sets import list_files

SUFFIX = ".warc.zst"
MANIFEST = "manifest.parquet"
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 110 << 10
# Zstandard requires at least this many records, and this dictionary size, for training.
_MIN_TRAINING_RECORDS = 8
_MIN_TRAINED_BYTES = 1024
_RECORDS_AT_A_TIME = 256
_MANIFEST_SCHEMA = "file string, length long, n_records long"
_RECORD_SCHEMA = pa.schema(
    [("page_id", pa.int64())]
    + [
        (name, pa.string())
        for name in ("url", "record_type", "record_id", "original_id")
    ]
    + [("payload", pa.binary())]
)


class IncompleteArchivesError(OSError):
    """A folder's writing did not finish, or a file has been lost or cut short since."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_records: int = 2000,
    level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
    sample_bytes: int = 16 << 10,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    written as a response, and the others as revisits that refer to it. Files roll over after the
    record that reaches `archive_bytes`, regardless of partition size, so each fits in memory.

    Every file includes the dictionary. It is trained on at most `dictionary_records` records, using
    the first `sample_bytes` of each payload, where a frame has little history to reference. If the
    sample is too small to train on, it is used as a raw-content dictionary.

    Null html becomes an empty payload, and long payloads are not truncated. A null URL becomes
    `about:invalid`, and a null id sorts lowest. Rows tied for the highest id are all responses, and
    duplicate rows produce duplicate records. Other columns are ignored. Empty input produces no
    records.
    """
    if archive_bytes < 1:
        raise ValueError("archive_bytes must be positive")
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    records = (
        pages.select(F.col("page_id").cast("long"), "url", payload)
        .withColumn("content", F.sha2("payload", 256))
        .withColumn(
            "record_id",
            _deterministic_uuid(F.to_json(F.struct("page_id", "url", "content")), date),
        )
    )
    with workspace(spark) as scratch:
        size = F.length("payload").alias("size")
        metadata = scratch.table(
            records.select("page_id", "url", "record_id", "content", size)
        )
        samples = _sample_training_records(
            records, metadata.count(), dictionary_records, sample_bytes, date
        )
        originals = scratch.table(
            _find_original_records(metadata.filter(F.col("size") >= min_revisit_bytes))
        )
        is_revisit = ~F.col("page_id").eqNullSafe(F.col("original_page"))
        with_originals = splittable_join(
            records, originals, ["content"], "left", is_revisit
        )
        write_partition = partial(
            _store,
            uri=files.as_uri(spark, folder),
            dictionary=_train_dictionary(samples, level),
            date=date,
            level=level,
            limit=archive_bytes,
        )
        manifest = with_originals.drop("content", "original_page").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
        files.write_new_parquet(manifest.write, f"{folder}/{MANIFEST}")


def read_archives(
    spark: SparkSession, folder: str, has_manifest: bool = True
) -> DataFrame:
    """Read the response and revisit records in an archive folder, failing on corrupt records.

    Returns `page_id`, `url`, `record_type`, `record_id` and `payload`. A revisit has an empty
    payload, and its `original_id` identifies the record that stores the content.

    Raises `IncompleteArchivesError` unless the manifest and all listed files are present. Orphan
    files from failed task attempts are skipped. Pass `has_manifest=False` for archives from other
    writers, which have no manifest.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    archives = reader.load(files.literally(folder)).select(
        "_metadata.file_name", "content"
    )
    if has_manifest:
        archives = exclude_rows(
            archives, _check_manifest(spark, folder), digest(F.col("file_name"))
        )
    return archives.select("content").mapInArrow(
        _parse_archives,
        "page_id long, url string, record_type string, record_id string, original_id string,"
        " payload binary",
    )


def build_archive_index(records: DataFrame) -> DataFrame:
    """Index the records from `read_archives`, resolving revisits to their responses.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type`, `refers_to` (the
    page id of a revisit's response) and `url`. Size and digest are computed from the stored bytes,
    and are null for a revisit whose response is missing from `records`.
    """
    is_response = F.col("record_type") == "response"
    entries = materialize(
        records.select(
            "page_id",
            "url",
            "record_type",
            F.when(is_response, F.col("record_id"))
            .otherwise(F.col("original_id"))
            .alias("holder"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = entries.filter(is_response).select(
        "holder", F.col("page_id").alias("page"), *payload_cols
    )
    resolved = splittable_join(
        entries.drop(*payload_cols), responses.distinct(), ["holder"], "left"
    )
    refers_to = F.when(~is_response, F.col("page")).alias("refers_to")
    return resolved.select("page_id", *payload_cols, "record_type", refers_to, "url")


def _deterministic_uuid(name: Column, date: str) -> Column:
    """Derive a version 8 UUID from a hash, so ids are stable across task retries."""
    hex_digest = F.sha2(F.concat(name, F.lit(date)), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def _find_original_records(metadata: DataFrame) -> DataFrame:
    """Select the record that stores each duplicated payload."""
    payloads = metadata.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("last"),
        F.count("*").alias("pages"),
    )
    return payloads.filter("pages > 1").select(
        "content",
        F.col("last.page_id").alias("original_page"),
        F.col("last.record_id").alias("original_id"),
        F.col("last.url").alias("original_url"),
    )


def _sample_training_records(
    records: DataFrame, n_pages: int, n_records: int, n_bytes: int, date: str
) -> list[bytes]:
    """Sample records for dictionary training, prepending a record for an empty page."""
    truncated = records.withColumn("payload", F.substring("payload", 1, n_bytes))
    sample_hash = F.xxhash64("page_id", "url", "payload")
    sample = bounded_sample(truncated, sample_hash, n_records, n_pages).collect()
    empty_page = {"page_id": None, "url": None, "record_id": "", "payload": b""}
    return [
        warc_records.build_page_record(x, date)
        for x in [empty_page, *(row.asDict() for row in sample)]
    ]


def _train_dictionary(samples: list[bytes], level: int) -> bytes:
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    if len(samples) < _MIN_TRAINING_RECORDS or size < _MIN_TRAINED_BYTES:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


def _store(
    pages: Iterable[pa.RecordBatch],
    uri: str,
    dictionary: bytes,
    date: str,
    level: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives and yield their manifest entries.

    File names end in a content hash, so a task attempt cannot overwrite a file with different data.
    """
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=zstd_dict, write_checksum=True
    )
    frames = (
        compressor.compress(warc_records.build_page_record(page, date))
        for batch in pages
        for offset in range(0, len(batch), _RECORDS_AT_A_TIME)
        for page in batch.slice(offset, _RECORDS_AT_A_TIME).to_pylist()
    )
    task = TaskContext.get()
    header = warc_records.build_dictionary_frame(dictionary)
    fs, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    for file_index, chunk in enumerate(_up_to(frames, limit - len(header))):
        archive = b"".join([header, *chunk])
        name = f"part-{task.partitionId():05}-{file_index:05}-{hashlib.sha1(archive).hexdigest()[:16]}"
        temp_path = f"{folder}/.{name}-{task.taskAttemptId()}"
        with fs.open_output_stream(temp_path) as output:
            output.write(archive)
        fs.move(temp_path, f"{folder}/{name}{SUFFIX}")
        entry = {"file": name + SUFFIX, "length": len(archive), "n_records": len(chunk)}
        yield pa.RecordBatch.from_pylist([entry])


def _up_to(frames: Iterable[bytes], limit: int) -> Iterator[list[bytes]]:
    """Group frames into chunks, closing each chunk once it reaches or exceeds `limit` bytes."""
    chunk, size = [], 0
    for frame in frames:
        chunk.append(frame)
        size += len(frame)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a folder against its manifest and return digests of unlisted archive file names."""
    manifest_path = f"{files.literally(folder)}/{MANIFEST}"
    if not files.list_committed_folders(spark, manifest_path):
        raise IncompleteArchivesError(f"the writing of {folder} did not finish")
    expected_files = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
    actual_files = list_files(spark, files.literally(folder))
    actual_files = actual_files.select(
        F.col("_metadata.file_name").alias("file"), "length"
    )
    for missing in expected_files.join(actual_files, ["file", "length"], "anti").take(
        1
    ):
        raise IncompleteArchivesError(
            f"{missing.file} is missing from {folder}, or has another size"
        )
    orphan_files = actual_files.filter(F.col("file").endswith(SUFFIX)).join(
        expected_files, "file", "anti"
    )
    return materialize(orphan_files.select(digest(F.col("file")).alias("row_key")))


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (content.as_py() for batch in batches for content in batch["content"])
    rows = (
        {
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "record_id": headers.get("warc-record-id"),
            "original_id": headers.get("warc-refers-to"),
            "payload": payload,
        }
        for archive in archives
        for headers, payload in warc_records.read_records(archive)
        if headers.get("warc-type") in ("response", "revisit")
    )
    for chunk in batched(rows, _RECORDS_AT_A_TIME):
        yield pa.RecordBatch.from_pylist(list(chunk), _RECORD_SCHEMA)
