"""Read and write indexed web archives (WARC).

The writer stores the file, offset, length, URL and digest of every record in a Parquet index. The reader sorts
the selected index entries and coalesces nearby records into byte ranges, so its cost scales with the selection
and it never scans an archive. Files from an external crawler are scanned once to build their index.

Every task attempt writes uniquely named files, and Spark commits the index rows of only one attempt.
Orphaned files from a lost executor are not referenced by the index and are never read.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_valid_utf8,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bidlens.llm.batches import slice_texts
from bidlens.llm.shipping import ship_code
from bidlens.llm.tables import join_findings, stored, clean_text
from bidlens.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
    scan_page_records,
)
from bidlens.scaling.joins import join_skewed
from bidlens.sources.files import Files
from bidlens.sources.parquet import write_parquet

_COMMON_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    _COMMON_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)

_BATCH_ROWS, _BATCH_BYTES = 4096, 8 * 2**20


@dataclass(frozen=True)
class WriteOptions:
    """Payloads of at least ``min_revisit_bytes`` are deduplicated. Files roll over at ``file_bytes``."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 2**30
    gzip_level: int = 4


@dataclass(frozen=True)
class ReadOptions:
    """Range reads span gaps up to ``gap_bytes`` and grow to ``range_bytes``. A task reads about ``task_bytes``."""

    gap_bytes: int = 64 * 2**10
    range_bytes: int = 8 * 2**20
    task_bytes: int = 64 * 2**20


def coalesce_ranges(
    entries: Iterable[dict], options: ReadOptions
) -> Iterator[tuple[int, int, list[dict]]]:
    """Coalesce one file's index entries, sorted by offset, into ``(start, end, entries)`` byte ranges."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        entry_start = entry["offset"]
        entry_end = entry["offset"] + entry["length"]
        if range_entries and (
            entry_start - end > options.gap_bytes
            or entry_end - start > options.range_bytes
        ):
            yield start, end, range_entries
            range_entries = []
        start = start if range_entries else entry_start
        end = entry_end
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"")
        if len(batch) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _write_files(
    pages: Iterator[dict], folder_uri: str, date: str, options: WriteOptions
) -> Iterator[dict]:
    """Write a partition's pages to WARC files, rolling over by size, and yield their index entries."""
    fs, folder = _open_folder(folder_uri)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(
                build_warcinfo_record(file_name, date, options.gzip_level)
            )
            for page in chain([first_page], pages):
                capture = Capture(page["page_id"], page["url"], page["payload_digest"])
                is_revisit = page["record_type"] == "revisit"
                original = (
                    Capture(page["refers_to"], page["original_url"], capture.digest)
                    if is_revisit
                    else None
                )
                length = file.write(
                    build_page_record(
                        capture, page.pop("payload"), original, date, options.gzip_level
                    )
                )
                yield page | {"file": file_name, "offset": offset, "length": length}
                offset += length
                if offset >= options.file_bytes:
                    break


def _index_files(
    file_names: Iterable[str], folder_uri: str, max_record_bytes: int
) -> Iterator[dict]:
    fs, folder = _open_folder(folder_uri)
    for file_name in file_names:
        with fs.open_input_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            yield from scan_page_records(file, file_name, max_record_bytes)


def _read_files(
    entries: Iterator[dict], folder_uri: str, options: ReadOptions
) -> Iterator[dict]:
    """Read the records for the given index entries, which must be sorted by file and offset."""
    fs, folder = _open_folder(folder_uri)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for start, end, range_entries in coalesce_ranges(file_entries, options):
                content = memoryview(file.read_at(end - start, start))
                for entry in range_entries:
                    gzip_member = content[entry["offset"] - start :][: entry["length"]]
                    yield parse_page_record(gzip_member, entry["payload_digest"]) | {
                        "url": entry["url"]
                    }


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and record type. Deduplication shuffles digests, not payloads."""
    payload = clean_text("html").cast("binary")
    page_id = col("page_id").cast("long")
    url = make_valid_utf8(col("url").cast("string"))
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    dedup_key = {"digest": sha1(payload), "checksum": xxhash64(payload)}
    originals = (
        pages.where(F.length(payload) >= min_revisit_bytes)
        .groupBy(*[value.alias(name) for name, value in dedup_key.items()])
        .agg(
            F.max(struct(page_id.alias("id"), url.alias("url"))).alias("page"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined, original_cols = join_findings(
        pages, stored(originals, "repeated-payloads"), dedup_key
    )
    refers_to = when(
        ~page_id.eqNullSafe(original_cols["page"]["id"]), original_cols["page"]["id"]
    )
    return joined.select(
        page_id.alias("page_id"),
        url.alias("url"),
        when(refers_to.isNull(), "response").otherwise("revisit").alias("record_type"),
        refers_to.alias("refers_to"),
        original_cols["page"]["url"].alias("original_url"),
        dedup_key["digest"].alias("payload_digest"),
        payload.alias("payload"),
    )


class WebArchive:
    """A folder of WARC files and their index, on storage accessible to all executors.

    The WARC files can be in a separate ``warc_folder``, such as a read-only crawl.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warc_folder: str | None = None
    ):
        ship_code()
        self._spark = spark
        self._index_path = f"{folder}/index"
        self._files_path = warc_folder or f"{folder}/warc"
        self._files_uri = Files(spark, self._files_path).uri(self._files_path)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        options: WriteOptions = WriteOptions(),
    ) -> None:
        """Write one record per row to a new folder, with ``html`` as the UTF-8 payload (empty if null).

        Among duplicate payloads that meet the size threshold, the row with the largest ``page_id`` is a response
        and the others are revisits of it. Null ids sort lowest, and rows tied for the largest id are all
        responses. Other columns are not archived. ``captured_at`` is the record timestamp and defaults to now.
        Payloads are never truncated, a null ``url`` is read back as null, and an empty DataFrame produces
        an archive with an empty index.
        """
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        uri = self._files_uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                batch[row_slice].to_pylist()
                for batch in batches
                for row_slice in slice_texts(batch["payload"])
            )
            return _to_record_batches(
                _write_files(chain.from_iterable(slices), uri, date, options),
                INDEX_SCHEMA,
            )

        records = _plan_records(pages, options.min_revisit_bytes)
        write_parquet(
            records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
            self._index_path,
        )

    def index_files(self, max_record_bytes: int = 256 * 2**20) -> None:
        """Build the index for unindexed ``*.warc.gz`` files, scanning them in parallel.

        Responses and revisits are indexed, with a null ``page_id`` unless ``write`` created them. Payloads are
        used as stored, without decoding any HTTP encoding. A corrupt file, a file without per-record
        compression, or a record larger than ``max_record_bytes`` fails the job with ``CorruptRecord``.
        """
        uri = self._files_uri

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_names = chain.from_iterable(
                batch["name"].to_pylist() for batch in batches
            )
            return _to_record_batches(
                _index_files(file_names, uri, max_record_bytes), INDEX_SCHEMA
            )

        # Spark assigns files to partitions by size, and does not open them when only the path is selected.
        files = self._spark.read.load(
            self._files_path, "binaryFile", pathGlobFilter="*.warc.gz"
        )
        file_names = files.select(substring_index("path", "/", -1).alias("name"))
        write_parquet(
            file_names.mapInArrow(index_partition, from_arrow_schema(INDEX_SCHEMA)),
            self._index_path,
        )

    def index(self, condition: Column | str = "true") -> DataFrame:
        """Return the index entries that match ``condition``, with the columns of ``INDEX_SCHEMA``."""
        return (
            self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA))
            .parquet(self._index_path)
            .where(condition)
        )

    def read_records(
        self, entries: DataFrame, options: ReadOptions = ReadOptions()
    ) -> DataFrame:
        """Read the records for the given ``index`` entries as ``RECORD_SCHEMA``. A revisit's ``payload`` is null.

        A record that is corrupt or does not match its index entry fails the job with ``CorruptRecord``.
        """
        uri = self._files_uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_entries = chain.from_iterable(
                batch.to_pylist() for batch in batches
            )
            return _to_record_batches(
                _read_files(partition_entries, uri, options), RECORD_SCHEMA
            )

        # Spark would size partitions by the small index rows, not by the records they reference.
        selected_bytes = entries.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            math.ceil(selected_bytes / options.task_bytes),
            self._spark.sparkContext.defaultParallelism,
        )
        locations = entries.select("file", "offset", "length", "url", "payload_digest")
        sorted_locations = locations.repartitionByRange(
            num_partitions, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return sorted_locations.mapInArrow(
            read_partition, from_arrow_schema(RECORD_SCHEMA)
        )

    def read_pages(
        self, entries: DataFrame, options: ReadOptions = ReadOptions()
    ) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for ``index`` entries. Revisits resolve to the original payload."""
        join_key = ["holder", "payload_digest"]
        requested = entries.select(
            "page_id",
            "url",
            coalesce("refers_to", "page_id").alias("holder"),
            "payload_digest",
        )
        responses = self.index("record_type = 'response'").withColumn(
            "holder", col("page_id")
        )
        matched_responses = join_skewed(
            responses, requested.select(join_key).distinct(), join_key, "left_semi"
        ).dropDuplicates(join_key)
        records = self.read_records(stored(matched_responses, "responses"), options)
        payloads = records.select(
            "page_id", "payload_digest", col("payload").cast("string")
        ).toDF(*join_key, "html")
        return join_skewed(requested, payloads, join_key).drop(*join_key)
