"""Tests for writing and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest

from fleettally.llm.warc import read_archives, resolve_revisits, write_archives
from fleettally.llm.warc_format import format_record
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import collect_records, rows

FORGED_RECORD = format_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"forged " * 9, False
)


def create_pages_df(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return with_conflicting_columns(df)


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_small_byte_ranges(
    spark, tmp_path, compress, tiny_hot_keys
):
    rng = random.Random(18)
    location = str(tmp_path / "web archives")
    htmls = [
        *EDGE_CASE_TEXTS,
        FORGED_RECORD.decode() * 50,
        "WARC/1.1\r\n" * 20_000,
        *["popular"] * 30,
    ]
    htmls += [generate_prose(rng, 10_000)]
    htmls += [generate_prose(rng, rng.randrange(200), "fr") for _ in range(40)]
    pages = [
        (n, f"https://example.com/{n} é\r\nX: y", html) for n, html in enumerate(htmls)
    ]
    write_archives(
        create_pages_df(spark, pages).coalesce(2), location, compress=compress
    )

    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {payload: n for n, payload in enumerate(payloads)}
    expected = []
    for n, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if last_id_by_payload[payload] == n
            else ("revisit", last_id_by_payload[payload])
        )
        expected.append(
            (
                n,
                f"https://example.com/{n}%20%C3%A9%0D%0AX:%20y",
                payload,
                digest,
                *type_and_ref,
            )
        )
    records_df = read_archives(spark, location, range_bytes=1000)
    resolved_df = resolve_revisits(records_df, ["payload", "payload_digest"])
    columns = "page_id", "url", "payload", "payload_digest", "record_type", "refers_to"
    assert rows(resolved_df, *columns) == expected


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    pages = [
        (1, None, "ab"),
        (2, None, "ab"),
        (None, "u", "abc"),
        (3, "u", "abc"),
        (3, "u", "abc"),
    ]
    write_archives(create_pages_df(spark, pages), str(tmp_path), min_revisit_bytes=3)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)), ["payload"])
    assert rows(resolved_df, "page_id", "url", "record_type", "payload") == [
        (None, "u", "revisit", b"abc"),
        *((page_id, None, "response", b"ab") for page_id in (1, 2)),
        *[(3, "u", "response", b"abc")] * 2,
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_gzip_members_inside_a_payload_are_not_parsed_as_records(spark, tmp_path):
    nested = gzip.compress(FORGED_RECORD) * 20
    outer = [
        format_record({"WARC-Type": "resource"}, block, False)
        for block in (nested, b"next")
    ]
    content = b"".join(gzip.compress(record, compresslevel=0) for record in outer)
    assert nested in content
    (tmp_path / "nested.warc.gz").write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), range_bytes=300)
    assert rows(records_df, "payload") == [(nested,), (b"next",)]


def test_reports_file_and_offset_of_corrupt_records(spark, tmp_path):
    bad_digest_record = format_record(
        {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"changed", False
    )
    (tmp_path / "cut.warc").write_bytes((FORGED_RECORD * 5)[:-3])
    (tmp_path / "junk.warc").write_bytes(b"junk" + FORGED_RECORD * 5)
    (tmp_path / "wrong.warc").write_bytes(bad_digest_record)
    (tmp_path / "empty.warc").touch()
    records = collect_records(read_archives(spark, str(tmp_path), range_bytes=300))
    errors = {
        (row["path"].rpartition("/")[2], row["offset"])
        for row in records
        if row["error"]
    }
    assert errors == {
        ("cut.warc", 4 * len(FORGED_RECORD)),
        ("junk.warc", 0),
        ("wrong.warc", 0),
    }
    assert len(records) == len(errors) + 4


def test_empty_table_produces_no_records(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path))
    assert (
        rows(resolve_revisits(read_archives(spark, str(tmp_path)), ["payload"])) == []
    )
