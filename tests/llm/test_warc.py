import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest

from tests.comparing import assert_matches_definition, to_multiset, records
from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tripsieve.errors import InputError
from tripsieve.llm import queries
from tripsieve.llm.warc import list_archives, read_archives, write_archives
from tripsieve.llm.warc_format import (
    encode_record,
    header,
    labelled_digest,
    read_records,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One payload contains text that looks like a WARC record boundary.
WARC_LIKE_PAYLOAD = "é" * 40 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", WARC_LIKE_PAYLOAD),
    (3, "http://a.example/x y\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (9, "", WARC_LIKE_PAYLOAD),
    (None, "http://a.example/", WARC_LIKE_PAYLOAD),
    (-1, "u", "é" * 50),
    (11, "u", "é" * 50),
    (12, "u", "s" * 99),
    (13, "u", "s" * 99),
    (14, "u", random.Random(1).randbytes(1_500_000).hex()),
    *((20 + i, "u", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


def resource(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def read(data: bytes, read_bytes: int = 64) -> list[tuple]:
    return [
        (record.payload, record.problem)
        for record in read_records(io.BytesIO(data), read_bytes)
    ]


@pytest.mark.parametrize("read_bytes", [1, 7, 100_000])
def test_records_and_offsets_are_independent_of_read_size(read_bytes):
    blocks = [b"", b"\r\n\r\n", random.Random(2).randbytes(3000), b"\x1f\x8b\x08"]
    members = [resource(block) for block in blocks]
    actual = list(read_records(io.BytesIO(b"".join(members)), read_bytes))
    assert [(record.payload, record.problem) for record in actual] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in actual] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


# Deliberately corrupted records.
@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (resource(b"abc")[:-6] + b"\0" * 6, "corrupt gzip member"),
        (b"not gzip at all", "corrupt gzip member"),
        (gzip.compress(b"plain text"), "no WARC header"),
        (
            gzip.compress(header("WARC/1.1", {"Content-Length": 2}) + b"abc\r\n\r\n"),
            "wrong content length",
        ),
        (
            gzip.compress(header("WARC/1.1", {"Content-Length": "many"}) + b"\r\n\r\n"),
            "wrong content length",
        ),
        (
            gzip.compress(gzip.decompress(resource(b"xyz")).replace(b"xyz", b"xyy")),
            "wrong block digest",
        ),
        (
            encode_record({"WARC-Payload-Digest": labelled_digest(b"other")}, b"abc"),
            "wrong payload digest",
        ),
    ],
    ids=range(7),
)
def test_reader_reports_corrupt_record_and_continues(member, problem):
    before, corrupt, after = read(resource(b"before") + member + resource(b"after"), 5)
    assert (before, corrupt[1], after) == ((b"before", None), problem, (b"after", None))


def test_reads_complete_records_from_truncated_file():
    assert read(resource(b"whole") + resource(b"cut")[:-3]) == [
        (b"whole", None),
        (None, "truncated gzip member"),
    ]
    assert read(b"") == []


def test_verifies_base32_sha1_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    fields = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    assert read(encode_record(fields, b"HTTP/1.1 200 OK\r\n\r\nbody")) == [
        (b"body", None)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "crawl [1]")
    pages_df = with_conflicting_columns(
        table(spark, PAGES, PAGE_SCHEMA).repartition(3),
        "digest",
        "payload",
        "refers_to",
    )
    assert sum(
        row["records"] for row in records(write_archives(pages_df, output_dir))
    ) == len(PAGES)

    warc_table = read_archives(list_archives(spark, output_dir)).toArrow()
    revisits = {5: 3, 9: 3, 11: -1}
    expected = [
        (
            (n, "revisit", revisits[n], b"", None)
            if n in revisits
            else (n, "response", None, (html or "").encode(), None)
        )
        for n, _, html in PAGES
    ]
    actual = to_multiset(
        warc_table.select(["page_id", "record_type", "refers_to", "payload", "problem"])
    )
    assert sorted(actual.elements(), key=repr) == sorted(expected, key=repr)
    assert (
        "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
        in warc_table["url"].to_pylist()
    )

    record_ids = {
        row["page_id"]: dict(row["fields"])["warc-record-id"]
        for row in records(warc_table)
    }
    for row in records(warc_table):
        assert dict(row["fields"]).get("warc-refers-to") == (
            row["refers_to"] and record_ids[row["refers_to"]]
        )
        with open(row["path"].removeprefix("file:"), "rb") as file:
            file.seek(row["offset"])
            assert (
                zlib.decompressobj(31)
                .decompress(file.read())
                .startswith(b"WARC/1.1\r\n")
            )
    with pytest.raises(InputError, match="already"):
        write_archives(pages_df, output_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )


def test_query_matches_definition(spark, small_dir, tmp_path):
    table(spark, PAGES, PAGE_SCHEMA).toPandas().astype({"page_id": "Int64"}).to_parquet(
        tmp_path / "pages.parquet"
    )
    for data_dir in (small_dir, str(tmp_path)):
        assert_matches_definition(
            queries.archived_pages(spark, data_dir), data_dir, "archive_records"
        )
