import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from camtally.llm import loser_tree, warc
from camtally.llm.capture_index import url_key
from tests.compare import collect_multiset
from tests.llm.made_up import table

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE_TEXT = "é" * 500


def read_warc_records(path: Path):
    """Read a WARC file sequentially, without using the index or the library's reader."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1) for line in lines
            )
            yield headers, stream.read(int(headers["Content-Length"])).split(
                b"\r\n\r\n", 1
            )[1]
            assert stream.read(4) == b"\r\n\r\n"


@given(st.lists(st.lists(st.integers(0, 9) | st.sampled_from([1.0, 2.0]))))
@settings(deadline=None, database=None)
def test_loser_tree_merge_matches_stable_sort(runs):
    runs = [sorted(run) for run in runs]
    assert repr(list(loser_tree.merge(runs))) == repr(sorted(sum(runs, [])))


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://www.Example.org:80/A/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("https://me@blog.example.org:8443", "org,example,blog:8443)/"),
        ("http://[::1]/x", "[::1])/x"),
        ("about:blank", "about:blank)/"),
        ("?#", ")/"),
    ],
)
def test_url_key_returns_canonical_surt(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, folder):
    # The forged WARC header lines are synthetic test data.
    forged_payload = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    responses = [
        (1, None, None),
        (2, "", ""),
        (3, "http://example.org/a b\tü\r\nWARC-Type: revisit", forged_payload),
        *((n, "http://example.org/small", LARGE_TEXT[:-1] + "x") for n in (4, 5)),
        *[(9, "http://example.org/last", LARGE_TEXT)] * 2,
        (-7, "http://example.org/long", "<p>long</p>" * 300_000),
    ]
    revisits = [(n, f"http://example.org/{n}", LARGE_TEXT) for n in (None, 6, 8)]
    index_df = warc.write_archives(
        table(spark, responses + revisits, PAGE_SCHEMA), folder
    )
    records_df = warc.read_records(index_df, folder)

    expected = [(n, "response", (html or "").encode()) for n, _, html in responses]
    expected += [(n, "revisit", None) for n, _, _ in revisits]
    assert collect_multiset(records_df, "page_id", "record_type", "payload") == Counter(
        expected
    )
    referenced_ids = collect_multiset(
        records_df.filter("record_type = 'revisit'"), "refers_to_record"
    )
    assert set(referenced_ids) == set(
        collect_multiset(records_df.filter("page_id = 9"), "record_id")
    )

    stored_records = [
        record
        for path in Path(folder).glob("archives/*.gz")
        for record in read_warc_records(path)
    ]
    assert len(stored_records) == len(expected)
    for headers, body in stored_records:
        payload = LARGE_TEXT.encode() if headers["WARC-Type"] == "revisit" else body
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"


@pytest.mark.parametrize("fan_in", [3, 256])
def test_index_is_globally_sorted_and_splits_hot_url(
    spark, folder, monkeypatch, fan_in
):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 700)
    hosts = ["hot" if n % 3 == 0 else f"h{n % 101}" for n in range(6_000)]
    timestamps = [datetime.fromtimestamp(n * 7_919 % 5_003, UTC) for n in range(6_000)]
    pages = [
        (n, f"http://{hosts[n]}.example.org/", "", timestamps[n]) for n in range(6_000)
    ]
    pages_df = table(spark, pages, f"{PAGE_SCHEMA}, at timestamp")
    index_df = warc.write_archives(pages_df, folder, time_column="at", fan_in=fan_in)

    parts = [
        pq.read_table(path) for path in sorted(Path(folder).glob("index/*.parquet"))
    ]
    index_rows = [row for part in parts for row in part.to_pylist()]
    expected = [
        (f"org,example,{host})/", f"{ts:%Y%m%d%H%M%S}")
        for host, ts in zip(hosts, timestamps)
    ]
    assert [(row["url_key"], row["timestamp"]) for row in index_rows] == sorted(
        expected
    )
    positions = [(row["index_part"], row["index_line"]) for row in index_rows]
    assert positions == sorted(set(positions))
    assert (
        max(collect_multiset(index_df, "index_part").values()) < 2_000
        and len(collect_multiset(index_df, "archive")) >= 9
    )
