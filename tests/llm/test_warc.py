"""Tests that WARC archives round-trip and that normalization only changes their compression."""

import gzip
import hashlib
import zlib
from types import SimpleNamespace

import pytest

from rollvault.llm import queries, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    normalize_texts_by_id,
    sample_dir,
)
from tests.support.tables import assert_rows

SCHEMA = "page_id long, html string, url string"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def make_third_party_record(record_id, block):
    """Build a synthetic third-party WARC record with a folded header line and nonstandard header casing."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n"
    header += f"CONTENT-LENGTH: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path):
    # The fourth payload and the URL deliberately mimic record boundaries.
    boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    payloads = ["é" * 50, "x" * 99, "<p>" * 1_000_000, boundary * 3] * 2
    rows = [*enumerate(payloads), *EDGE_CASE_TEXTS]
    pages = [
        (*row, "http://example.org/é\r\nWARC-Type: revisit" if row[0] == 1 else None)
        for row in rows
    ]
    documents(spark, pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    revisit_targets = {4: 0, 6: 2, 7: 3}
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            record_type,
            revisit_targets.get(page_id),
        )
        for page_id, html in normalize_texts_by_id(rows).items()
        for data, record_type in [
            (html.encode(), "revisit" if page_id in revisit_targets else "response")
        ]
    ]
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_writes_one_gzip_member_per_archive_and_refuses_to_overwrite(spark, tmp_path):
    pages_df = documents(
        spark, [(page_id, f"page {page_id}", None) for page_id in range(30)], SCHEMA
    )
    archives = warc.write_archives(
        pages_df, f"{tmp_path}/with space", archive_bytes=1000
    ).collect()
    assert len(archives) > 5 and sum(row.n_records for row in archives) == 30
    for row in archives:
        assert (
            len(
                list(
                    iter_gzip_members(
                        (tmp_path / "with space" / row.archive).read_bytes()
                    )
                )
            )
            == 1
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, f"{tmp_path}/with space")


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [b"", b"\x1f\x8b\0\xff", b"WARC/1.0\r\n\r\n", b"last"]
    records = [
        make_third_party_record(record_id, block)
        for record_id, block in enumerate(blocks)
    ]
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole" / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (report,) = warc.normalize_archives(
        spark, f"{tmp_path}/whole", f"{tmp_path}/seekable"
    ).collect()

    data = (tmp_path / "seekable" / report.archive).read_bytes()
    index_df = warc.read_index(spark, f"{tmp_path}/seekable")
    assert list(iter_gzip_members(data)) == records
    assert [
        gzip.decompress(data[row.offset :][: row.length]) for row in index_df.collect()
    ] == records
    assert_rows(
        warc.fetch_records(index_df.where("record_id = '<urn:x:2>'")).select("payload"),
        [(blocks[2],)],
    )


def test_reports_corruption_and_ignores_uncommitted_task_output(spark, tmp_path):
    # These archives are corrupted on purpose.
    record = make_third_party_record(1, b"whole")
    contents = {
        "cut": gzip.compress(record + record[:-8]),
        "junk": gzip.compress(record + b"junk"),
        "plain": record,
    }
    for name, content in contents.items():
        (tmp_path / "whole" / name).mkdir(parents=True)
        (tmp_path / "whole" / name / "crawl.warc.gz").write_bytes(content)
    (tmp_path / "seekable" / "_drafts").mkdir(parents=True)
    warc._normalize_archive(
        f"file:{tmp_path}/whole/cut/crawl.warc.gz", f"file:{tmp_path}/seekable", 1
    )

    report = warc.normalize_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/seekable")
    report = report.orderBy("source").collect()
    assert [(row.n_records, bool(row.error)) for row in report] == [
        (1, True),
        (1, True),
        (0, True),
    ]
    assert_rows(
        warc.fetch_records(warc.read_index(spark, f"{tmp_path}/seekable")).select(
            "payload"
        ),
        [(b"whole",)] * 2,
    )


def test_recovers_valid_records_after_malformed_record(spark, tmp_path):
    # These records are corrupted on purpose: wrong lengths, a truncated header, a truncated block and garbage bytes.
    base_record = make_third_party_record(0, b"ten bytes.")
    corrupt_records = [
        base_record.replace(b"10", length)
        for length in (b"4", b"40", b"9999", b"9" * 12, b"ten")
    ]
    corrupt_records += [base_record[:31], base_record[:-9], b"junk\r\n\r\nmore"]
    valid_records = [
        make_third_party_record(record_id, b"whole")
        for record_id in range(len(corrupt_records))
    ]
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole" / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(map(bytes.__add__, corrupt_records, valid_records)))
    )
    (report,) = warc.normalize_archives(
        spark, f"{tmp_path}/whole", f"{tmp_path}/seekable"
    ).collect()
    assert (
        list(iter_gzip_members((tmp_path / "seekable" / report.archive).read_bytes()))
        == valid_records
    )
    assert report.error and report.skipped_bytes == sum(map(len, corrupt_records))


def test_empty_input_returns_no_records(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark):
    assert_matches_sql(queries.warc_round_trip(spark, sample_dir()), "warc_round_trip")


@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("s3a://bucket/a b", "s3://bucket/a%20b"),
        ("hdfs://host:8020/50%/#1", "hdfs://host:8020/50%25/%231"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(monkeypatch, location, uri):
    # The locations are fake; no connection is made.
    monkeypatch.setattr(warc, "FileSystem", SimpleNamespace(from_uri=str))
    assert warc._resolve_location(location) == uri
