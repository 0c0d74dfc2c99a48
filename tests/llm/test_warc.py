"""Test WARC writing, reading and indexing with synthetic pages and deliberately corrupted records."""

import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns
from tests.support import bag, make_df
from ticketlens.llm.warc.archives import read_archives, write_archives
from ticketlens.llm.warc.index import build_capture_index, merge_runs, url_key
from ticketlens.llm.warc.records import WarcRecord, decode_records, encode_record


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(
            spark, rows, "page_id bigint, url string, html string, fetched_at string"
        )
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_loser_tree_makes_one_comparison_per_level():
    comparisons = []

    class CountingInt(int):
        def __lt__(self, other):
            comparisons.append(1)
            return int(self) < int(other)

    assert list(
        merge_runs([map(CountingInt, range(run, 6400, 64)) for run in range(64)])
    ) == list(range(6400))
    assert len(comparisons) <= 6 * 6400 + 63


def test_equivalent_urls_normalize_to_same_key():
    url_variants = [
        "http://Example.org/A?y=2&x=1#top",
        "https://me@www.example.org.:443/a?x=1&y=2",
    ]
    assert set(map(url_key, url_variants)) == {"org,example)/a?x=1&y=2"}
    assert [url_key(url) for url in ("m.example.org:81", "", "::")] == [
        "org,example,m:81)/",
        ")/",
        ")::",
    ]


def test_pages_round_trip_and_duplicate_payloads_become_revisits_of_last_page(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    adversarial = "\r\n\r\nWARC/1.1\r\n\x00\N{BEETLE}"
    expected = [
        (1, large, 7),
        (7, large, None),
        (7, large, None),
        (None, large, 7),
        (2, small, None),
        (3, small, None),
    ]
    expected += [
        (4, None, None),
        (5, "", None),
        (6, adversarial, None),
        (8, "y" * 17_000_000, None),
    ]
    urls = [None, "http://example.org/a b\r\nPage-ID: 0", *["http://example.org/"] * 8]
    write_archives(
        make_pages_df(
            spark, [(row[0], url, row[1], None) for row, url in zip(expected, urls)]
        ),
        f"{tmp_path}/w",
    )
    records_df = read_archives(spark, f"{tmp_path}/w")

    def make_expected_record(page_id, html, refers_to) -> tuple:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            stored_payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert bag(records_df.select(*columns)) == bag(
        make_expected_record(*row) for row in expected
    )
    records = records_df.drop("payload").collect()
    assert {"about:blank", "http://example.org/a%20b%0D%0APage-ID:%200"} < {
        record.url for record in records
    }
    for record in records:
        archive = (tmp_path / "w" / record.file).read_bytes()
        member = gzip.decompress(archive[record.offset : record.offset + record.length])
        assert (
            member.startswith(b"WARC/1.1\r\n")
            and member.endswith(b"\r\n\r\n")
            and member in gzip.decompress(archive)
        )


def test_corrupt_record_raises_error_with_byte_offset():
    valid = encode_record(
        WarcRecord(
            1, "a:b", "", "response", None, 2, hashlib.sha1(b"hi").hexdigest(), b"hi"
        )
    )
    tampered = gzip.compress(gzip.decompress(valid).replace(b"hi\r\n", b"ho\r\n"))
    for corrupt in (valid[:-5], valid[:30] + b"????" + valid[34:], tampered):
        with pytest.raises(ValueError, match=f"at byte {len(valid)}"):
            list(decode_records(memoryview(valid + corrupt)))


def test_capture_index_is_sorted_across_archives_and_ranges(
    spark, many_partitions, tmp_path
):
    rng = random.Random(0)
    paths = ["hot"] * 20 + ["hot!", "hot/a", *map(str, range(30))]
    rows = [
        (
            page_id,
            f"http://example.org/{rng.choice(paths)}",
            "x",
            f"2025-01-{rng.randint(1, 9):02}T00:00:00Z",
        )
        for page_id in rng.sample(range(-300, 300), 600)
    ]
    write_archives(make_pages_df(spark, rows), f"{tmp_path}/w", records_per_file=50)
    index = (
        build_capture_index(spark, f"{tmp_path}/w", range_captures=40)
        .orderBy("position")
        .collect()
    )
    expected, capture_counts = [], Counter()
    for key, fetched_at, page_id in sorted(
        (url_key(url), fetched_at, page_id) for page_id, url, _, fetched_at in rows
    ):
        expected.append((len(expected), key, fetched_at, page_id, capture_counts[key]))
        capture_counts[key] += 1
    assert [
        (row.position, row.url_key, row.fetched_at, row.page_id, row.capture_no)
        for row in index
    ] == expected
    assert len({row.file for row in index}) >= 12
