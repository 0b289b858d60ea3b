import gzip
import hashlib
import io
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from bidlens.llm.queries import archived_pages, read_table
from bidlens.llm.statements import ARCHIVED_PAGES_SQL
from bidlens.llm.warc import ReadOptions, WebArchive, WriteOptions, coalesce_ranges
from bidlens.llm.warc_records import CorruptRecord, scan_page_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_pages_df,
    run_duckdb_query,
    with_extra_columns,
)
from tests.support import assert_rows_equal

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
PAGES = [
    *[
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    *[
        (page_id, f"http://example.com/{page_id}", "é" * 500)
        for page_id in (31, 33, 32, 33, None)
    ],
    *[(page_id, None, "x" * 999) for page_id in (41, 42)],
    *[(None, "", "y" * 1000)] * 2,
    (
        50,
        "http://example.com/a b\r\nWARC-Type: revisit/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (51, "http://example.com/long", generate_text(1, 200_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("with space") / "archive"
    pages_df = with_extra_columns(
        create_pages_df(spark, PAGES), "payload", "digest", "offset"
    ).repartition(2)
    WebArchive(spark, str(path)).write(
        pages_df, datetime(2024, 5, 6, tzinfo=UTC), WriteOptions(file_bytes=3000)
    )
    return path


@pytest.fixture(scope="module")
def archive(spark, folder):
    return WebArchive(spark, str(folder))


def test_edge_case_pages_round_trip(spark, archive):
    assert_rows_equal(
        archive.read_pages(archive.index()),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    records_df = archive.read_records(
        archive.index(), ReadOptions(gap_bytes=0, range_bytes=700)
    )
    assert_rows_equal(
        records_df.select(COLUMNS),
        run_duckdb_query(ARCHIVED_PAGES_SQL, pages=create_pages_df(spark, PAGES)),
    )


def test_selected_revisit_record_resolves_to_response_payload(archive):
    assert_rows_equal(
        archive.read_pages(archive.index("page_id = 31")),
        [(31, "http://example.com/31", "é" * 500)],
    )


def test_files_are_valid_warc_and_match_index_offsets(archive, folder):
    entries, headers = archive.index().collect(), []
    files = {
        entry.file: (folder / "warc" / entry.file).read_bytes() for entry in entries
    }
    assert len(files) > 2
    for content in map(gzip.decompress, files.values()):
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): (.*?)(?=\r|$)", header.decode()))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                rest[length : length + 4] == b"\r\n\r\n"
                and headers[-1]["WARC-Date"] == "2024-05-06T00:00:00Z"
            )
            content = rest[length + 4 :]
    assert len(headers) == len(PAGES) + len(files)
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert [
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [True] * 3
    for entry in entries:
        gzip_member = files[entry.file][entry.offset :][: entry.length]
        assert f"WARC-Type: {entry.record_type}".encode() in gzip.decompress(
            gzip_member
        )


def test_rebuilt_index_matches_written_index(spark, archive, folder, tmp_path):
    reindexed_archive = WebArchive(spark, str(tmp_path), str(folder / "warc"))
    reindexed_archive.index_files()
    assert_rows_equal(
        reindexed_archive.index().drop("url"),
        [tuple(row) for row in archive.index().drop("url").collect()],
    )


def make_third_party_record(record_type, block, extra_headers=""):
    """Build a synthetic WARC record in a third-party crawler's format."""
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: <http://example.com/{record_type}>\r\n{extra_headers}"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_indexes_and_reads_third_party_files(spark, tmp_path):
    records = [
        make_third_party_record("request", b"GET / HTTP/1.1\r\n\r\n"),
        make_third_party_record(
            "response", b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n<p>hello"
        ),
        make_third_party_record(
            "revisit",
            b"",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'<p>hello').hexdigest()}\r\n",
        ),
    ]
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "a crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    archive = WebArchive(spark, str(tmp_path))
    archive.index_files()
    expected = [
        (None, f"http://example.com/{record_type}", "<p>hello")
        for record_type in ("response", "revisit")
    ]
    assert_rows_equal(archive.read_pages(archive.index()), expected)


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (
            gzip.compress(make_third_party_record("response", b"cut"))[:-3],
            "ends within",
        ),
        (
            gzip.compress(make_third_party_record("response", b"twice") * 2),
            "exactly one record",
        ),
        (
            gzip.compress(make_third_party_record("response", b"long" * 500)),
            "more than 1000 bytes",
        ),
    ],
    ids=["cut", "joined", "long"],
)
def test_indexing_error_includes_file_name(content, fault):
    with pytest.raises(CorruptRecord, match=f"byte 0 of some.warc.gz.*{fault}"):
        list(scan_page_records(io.BytesIO(content), "some.warc.gz", 1000))


def test_coalesces_only_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 0, 10, 25, 100, 110, 120, 130, 140)
    ]
    ranges = coalesce_ranges(entries, ReadOptions(gap_bytes=5, range_bytes=40))
    assert [(start, end, len(members)) for start, end, members in ranges] == [
        (0, 35, 4),
        (100, 140, 4),
        (140, 150, 1),
    ]


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(
        create_pages_df(spark, [(1, "a", "first"), (2, "b", "second")]).coalesce(1)
    )
    entry = archive.index("page_id = 1").first()
    # Simulate a corrupt record and an orphaned file left by a failed task.
    with open(tmp_path / "warc" / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    (tmp_path / "warc" / "abandoned.warc.gz").write_bytes(b"half a record")

    assert_rows_equal(
        archive.read_pages(archive.index("page_id = 2")), [(2, "b", "second")]
    )
    with pytest.raises(PythonException, match="CorruptRecord"):
        archive.read_records(archive.index()).collect()
    with pytest.raises(AnalysisException):
        archive.write(create_pages_df(spark, []))


def test_empty_table(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_pages_df(spark, []))
    assert archive.read_pages(archive.index()).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(
        ARCHIVED_PAGES_SQL, pages=read_table(spark, small_dir, "pages")
    )
    assert_rows_equal(archived_pages(spark, small_dir), expected)
