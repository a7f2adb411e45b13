"""Tests for writing and reading WARC archives. All pages and URLs defined here are synthetic."""

import base64
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, id_order, make_edge_case_rows
from volute.functions.arrow import create_local_df
from volute.llm import queries, warc

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    (page_id, f"https://example.com/{page_id}", html)
    for page_id, html in make_edge_case_rows()
]
ROWS += [
    (60, None, "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"),
    (61, "https://example.com/é a\r\nWARC-Type: x", "b"),
]
ROWS += [(100 + n, "", "<p>the same page</p>") for n in range(90)]


def expected_records(rows):
    for page_id, _, html in rows:
        first_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "")
            ),
            key=id_order,
        )
        yield page_id, (html or "").encode(), *(
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )


@pytest.fixture(scope="module")
def archive(strained, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archive") / "with space"
    return output_dir, warc.write_archives(
        create_documents_df(strained, ROWS, PAGES_SCHEMA), str(output_dir)
    )


def test_edge_case_pages_round_trip(archive):
    pages_df = warc.resolve_revisits(warc.read_records(archive[1]))
    assert_same_rows(
        pages_df.select("page_id", "payload", "record_type", "refers_to_page"),
        expected_records(ROWS),
    )
    urls = dict(pages_df.select("page_id", "url").collect())
    assert (urls[60], urls[61]) == (
        "about:blank",
        "https://example.com/%C3%A9%20a%0D%0AWARC-Type:%20x",
    )


def test_archives_can_be_read_sequentially_without_index(archive):
    record_types = []
    for file in (archive[0] / "records").iterdir():
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[size : size + 4] == b"\r\n\r\n"
            )
            record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1].decode())
            assert record_types[-1] != "revisit" or data[:size].endswith(b"\r\n\r\n")
            data = data[size + 4 :]
    assert sorted(
        record_type for record_type in record_types if record_type != "warcinfo"
    ) == sorted(row[2] for row in expected_records(ROWS))


def test_filtered_index_reads_only_selected_records_and_referenced_responses(archive):
    index_df = archive[1]
    pages_df = warc.resolve_revisits(
        warc.read_records(
            warc.with_responses(index_df.filter("page_id in (3, 150)"), index_df)
        )
    )
    shared_payload = b"<p>the same page</p>"
    assert_same_rows(
        pages_df.select("page_id", "payload"),
        [(3, b"x"), (100, shared_payload), (150, shared_payload)],
    )


def test_coalesces_nearby_byte_ranges_within_same_file_and_span(spark):
    entries = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 60),
        ("a", 91, 20),
        ("a", 111, 5),
        ("b", 25, 5),
    ]
    ranges_df = warc.coalesce_byte_ranges(
        create_local_df(spark, entries[::-1], "file string, offset long, length long"),
        5,
        100,
    )
    expected = [
        ("a", 0, 25, 2),
        ("a", 31, 111, 2),
        ("a", 111, 116, 1),
        ("b", 25, 30, 1),
    ]
    assert_same_rows(ranges_df.withColumn("records", F.size("records")), expected)


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    pages_df = create_documents_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    index_df = warc.write_archives(
        pages_df.coalesce(1), str(tmp_path), least_revisit_bytes=3
    )
    assert [
        row.page_id for row in index_df.filter("record_type = 'revisit'").collect()
    ] == [4]
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, str(tmp_path))

    # Deliberately corrupt the archive.
    [file] = (tmp_path / "records").iterdir()
    file.write_bytes(file.read_bytes()[:-30] + bytes(30))
    with pytest.raises(PythonException):
        warc.read_records(index_df).collect()


def test_archive_metadata_matches_sample_pages(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url", "html"]
    )
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *rest,
        )
        for page_id, payload, *rest in expected_records(
            list(zip(*table.to_pydict().values()))
        )
    ]
    assert_same_rows(queries.archive_pages(spark, sample_dir), expected)


def test_empty_input_yields_empty_index_and_no_archive(spark, tmp_path):
    index_df = warc.write_archives(
        create_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        warc.resolve_revisits(warc.read_records(index_df)).count() == 0
        and not (tmp_path / "records").exists()
    )
