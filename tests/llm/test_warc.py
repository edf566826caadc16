"""All pages in these tests are synthetic."""

import hashlib
import random
import shutil
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from barvault.llm import warc
from barvault.llm.warc import (
    IncompleteArchivesError,
    build_archive_index,
    read_archives,
    write_archives,
)
from barvault.llm.warc_records import build_page_record, read_records
from tests.llm.corpora import (
    make_df,
    generate_prose,
    to_sorted_tuples,
    with_colliding_columns,
)


def pages(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, page_id="int64", url="string", html="string")
    )


def read_frames(archive: bytes):
    """Yield each record and its compressed size, decoding one frame at a time per the .warc.zst format."""
    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    remaining = archive[8 + dict_size :]
    while remaining:
        header = zstandard.get_frame_parameters(remaining)
        assert header.dict_id == dictionary.dict_id() and header.has_checksum
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        yield decompressor.decompress(remaining), len(remaining) - len(
            decompressor.unused_data
        )
        remaining = decompressor.unused_data


def test_writes_one_dictionary_compressed_frame_per_record(spark, tmp_path):
    template = f"<html><nav>{generate_prose(-1, 60)}</nav><p>%s</p></html>"
    rows = [
        (n, f"http://example.org/{n}", template % generate_prose(n, 40))
        for n in range(300)
    ]
    output_dir = tmp_path / "archives"
    write_archives(
        pages(spark, rows), str(output_dir), datetime(2026, 1, 2, tzinfo=UTC)
    )
    records = [
        frame
        for path in output_dir.glob("*.warc.zst")
        for frame in read_frames(path.read_bytes())
    ]
    assert len(records) == 300
    for record, _ in records:
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert (
            record.endswith(b"</html>\r\n\r\n")
            and b"WARC-Date: 2026-01-02T00:00:00Z" in record
        )
    size_without_dict = sum(len(zstandard.compress(record)) for record, _ in records)
    assert sum(size for _, size in records) < 0.6 * size_without_dict
    actual_rows = read_archives(spark, str(output_dir)).collect()
    assert to_sorted_tuples(
        (x.page_id, x.url, x.payload.decode()) for x in actual_rows
    ) == to_sorted_tuples(rows)
    with pytest.raises(AnalysisException):
        write_archives(pages(spark, rows), str(output_dir))


@pytest.mark.parametrize("archive_bytes", [1, 25_000])
def test_splits_large_partition_into_self_contained_archives(
    spark, tmp_path, archive_bytes
):
    rows = [
        (n, f"http://example.org/{n}", generate_prose(n, 30_000 if n == 9 else 400))
        for n in range(70)
    ]
    output_dir = tmp_path / "archives"
    write_archives(
        pages(spark, rows).coalesce(1), str(output_dir), archive_bytes=archive_bytes
    )
    archives = [path.read_bytes() for path in sorted(output_dir.glob("*.warc.zst"))]
    assert len(archives) > 2
    for archive in archives:
        *_, (_, last_frame_size) = read_frames(archive)
        size = len(archive)
        assert (
            size - last_frame_size < archive_bytes
            or len(list(read_frames(archive))) == 1
        )
        assert size >= archive_bytes or archive is archives[-1]
    actual_rows = read_archives(spark, str(output_dir)).collect()
    assert to_sorted_tuples(
        (x.page_id, x.url, x.payload.decode()) for x in actual_rows
    ) == to_sorted_tuples(rows)


def test_archive_index_handles_revisits_and_edge_cases(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    tied_id_html = "t" * 2000
    cases = [
        (1, "http://example.org/a", large_html, 9),
        (9, "http://example.org/é b\r\nWARC-Type: revisit", large_html, None),
        (None, None, large_html, 9),
        (2, "", small_html, None),
        (3, None, small_html, None),
        (4, None, None, None),
        (5, None, "", None),
        *[(7, None, tied_id_html, None)] * 2,
        *[(6, None, tied_id_html, 7)] * 2,
        (8, None, "\r\n\r\nWARC/1.1\r\n\x00" + generate_prose(1, 300_000), None),
    ]
    output_dir = str(tmp_path / "archives")
    write_archives(pages(spark, [case[:3] for case in cases]), output_dir)
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    index_df = build_archive_index(read_archives(spark, output_dir))
    assert to_sorted_tuples(index_df.drop("url")) == to_sorted_tuples(expected)


def test_revisits_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    output_dir = str(tmp_path / "100% of [the] páges")
    payloads = [
        letter * size for letter in "abcdefgh" for size in (999, 1000, 1001, 3000)
    ]
    rows = [(n, None, rng.choice(payloads)) for n in rng.sample(range(1000), 120)]
    expected = []
    for page_id, _, html in rows:
        max_id = max(other_id for other_id, _, other_html in rows if other_html == html)
        type_and_ref = (
            ("revisit", max_id)
            if len(html) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(html), hashlib.sha1(html.encode()).hexdigest(), *type_and_ref)
        )
    write_archives(pages(spark, rows), output_dir)
    assert to_sorted_tuples(
        build_archive_index(read_archives(spark, output_dir)).drop("url")
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("n_pages", "n_words"), [(0, 0), (1, 0), (6, 900), (7, 900)])
def test_small_inputs_are_written_with_a_dictionary(spark, tmp_path, n_pages, n_words):
    rows = [
        (n, "http://example.org", generate_prose(n, n_words)) for n in range(n_pages)
    ]
    write_archives(pages(spark, rows), str(tmp_path))
    records = [
        x
        for path in tmp_path.glob("*.warc.zst")
        for x in read_frames(path.read_bytes())
    ]
    assert (
        build_archive_index(read_archives(spark, str(tmp_path))).count()
        == len(records)
        == n_pages
    )


def test_read_ignores_files_not_in_manifest_and_rejects_truncated_files(
    spark, tmp_path
):
    write_archives(pages(spark, [(n, None, "<p>") for n in range(6)]), str(tmp_path))
    archive_path = min(tmp_path.glob("*.warc.zst"))
    shutil.copy(archive_path, tmp_path / "from-a-failed-attempt.warc.zst")
    assert read_archives(spark, str(tmp_path)).count() == 6
    assert read_archives(spark, str(tmp_path), has_manifest=False).count() > 6
    archive_path.write_bytes(archive_path.read_bytes()[:-1])
    with pytest.raises(IncompleteArchivesError, match=archive_path.name):
        read_archives(spark, str(tmp_path))


def test_read_rejects_output_of_failed_write(spark, tmp_path, monkeypatch):
    def fail_after_first_frame(frames, limit):
        yield [next(frames)]
        raise OSError("the disk is full")

    monkeypatch.setattr(warc, "_up_to", fail_after_first_frame)
    with pytest.raises(PythonException, match="the disk is full"):
        write_archives(
            pages(spark, [(n, None, "<p>") for n in range(6)]), str(tmp_path)
        )
    assert list(tmp_path.glob("*.warc.zst"))
    with pytest.raises(IncompleteArchivesError, match="did not finish"):
        read_archives(spark, str(tmp_path))


def test_read_records_raises_on_truncated_record():
    record = build_page_record(
        {"page_id": 1, "url": None, "record_id": "0", "payload": b"<p>"}, ""
    )
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(zstandard.compress(record[:-5])))
