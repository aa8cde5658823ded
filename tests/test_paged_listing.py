"""Tests for paginated object store listing by key range."""

import hashlib
from bisect import bisect_right
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from atrium.sources import folders, paged_listing
from atrium.sources.paged_listing import Page, S3PageFetcher, list_by_ranges
from tests.support import collect_sorted_tuples

FILE_NAME_GENERATORS = {
    "timed": lambda n: f"drop/x/cupons_{datetime(2025, 1, 1) + timedelta(seconds=97 * n):%Y_%m_%d_%H_%M_%S}.csv",
    "numbered": lambda n: f"{n}.csv",
    "hashed": lambda n: f"in/{hashlib.md5(str(n).encode()).hexdigest()}.csv",
    "one busy exporter": lambda n: f"drop/{'busy' if n % 3 == 0 else f'loja {n % 500}'}/ação_{n:07d}.csv",
}


def make_fake_page_lister(names, page_size):
    """Return a page fetcher for a fake object store where each file's size is the length of its name."""
    sorted_names = sorted(names)

    def fetch_page(after):
        start = bisect_right(sorted_names, after)
        files = [
            (name, len(name), 7) for name in sorted_names[start : start + page_size]
        ]
        return Page(files, start + page_size < len(sorted_names))

    return fetch_page


def make_fake_s3_client(object_sizes, page_size=2):
    """Return a factory for a fake S3 client. Every initial request gets an empty page, which can also happen on S3."""

    def list_objects_v2(Bucket, Prefix, StartAfter=None, ContinuationToken=None):
        if ContinuationToken is None:
            return {"IsTruncated": True, "NextContinuationToken": StartAfter}
        keys = sorted(
            key
            for key in object_sizes
            if key.startswith(Prefix) and key > ContinuationToken
        )
        modified_at = datetime(1970, 1, 2, microsecond=1000, tzinfo=UTC)
        objects = [
            {"Key": key, "Size": object_sizes[key], "LastModified": modified_at}
            for key in keys[:page_size]
        ]
        return {"IsTruncated": len(keys) > page_size} | (
            {"Contents": objects} if objects else {}
        )

    return lambda: SimpleNamespace(list_objects_v2=list_objects_v2)


def run_paged_listing(fetch_page, pages_per_range):
    """Run the listing tasks locally and return the file names found and the number of rounds needed."""
    key_ranges, names, n_rounds = [("", None)], [], 0
    while key_ranges:
        batches = (
            batch
            for key_range in key_ranges
            for batch in paged_listing._list_range(
                fetch_page, pages_per_range, *key_range
            )
        )
        rows = [row for batch in batches for row in batch.to_pylist()]
        names += [row["file_path"] for row in rows if row["after"] is None]
        key_ranges = [
            (row["after"], row["up_to"]) for row in rows if row["after"] is not None
        ]
        n_rounds += 1
    return names, n_rounds


@settings(max_examples=300, deadline=None)
@given(
    st.sets(
        st.text("01a/ ~\x7f\ud7ff\uffff\U0010ffff", min_size=1, max_size=5), max_size=80
    ),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_each_file_is_listed_once_regardless_of_range_boundaries(
    names, page_size, pages_per_range
):
    assert sorted(
        run_paged_listing(make_fake_page_lister(names, page_size), pages_per_range)[0]
    ) == sorted(names)


@pytest.mark.parametrize("naming", FILE_NAME_GENERATORS)
def test_large_listing_uses_bounded_rounds_and_requests(naming):
    names = sorted(map(FILE_NAME_GENERATORS[naming], range(50_000)))
    requests = []
    fetch_page = make_fake_page_lister(names, page_size=50)
    listed_names, n_rounds = run_paged_listing(
        lambda after: requests.append(after) or fetch_page(after), pages_per_range=10
    )
    assert sorted(listed_names) == names
    assert n_rounds <= 8
    assert len(requests) <= 2 * 1000


@pytest.mark.parametrize("n_files", [0, 3000])
def test_list_by_ranges_lists_flat_folder_on_executors(spark, n_files):
    names = sorted(map(FILE_NAME_GENERATORS["timed"], range(n_files)))
    files_df = list_by_ranges(
        spark, make_fake_page_lister(names, page_size=50), pages_per_range=5
    )
    assert sorted(map(tuple, files_df.collect())) == [
        (name, len(name), 7) for name in names
    ]


def test_task_retry_does_not_duplicate_files(spark, tmp_path):
    names = [f"{n:03d}.csv" for n in range(300)]
    failure_marker = tmp_path / "failed"
    fetch_page = make_fake_page_lister(names, page_size=10)

    def fetch_page_failing_once(after):
        if after == "019.csv" and not failure_marker.exists():
            failure_marker.touch()
            raise OSError("connection reset")
        return fetch_page(after)

    assert (
        sorted(
            row.file_path
            for row in list_by_ranges(spark, fetch_page_failing_once).collect()
        )
        == names
    )
    assert failure_marker.exists()


@pytest.mark.parametrize("page", [Page([("a.csv", 1, 1)], True), Page([], True)])
def test_listing_raises_when_pagination_does_not_advance(page):
    with pytest.raises(ValueError, match="does not get past"):
        run_paged_listing(lambda after: page, pages_per_range=3)


def test_s3_page_fetcher_returns_paths_relative_to_prefix():
    object_sizes = {
        "in box/": 0,
        "in box/a.csv": 1,
        "in box/b/c.csv": 2,
        "in box/d.csv": 0,
        "in boxes/e.csv": 4,
    }
    fetch_page = S3PageFetcher(
        "s3a://deliveries/in%20box/", make_fake_s3_client(object_sizes)
    )
    assert fetch_page("") == Page(
        [("a.csv", 1, 86_400_001_000), ("b/c.csv", 2, 86_400_001_000)], True
    )
    assert fetch_page("b/c.csv") == Page([("d.csv", 0, 86_400_001_000)], False)
    assert fetch_page("d.csv") == Page([], False)


def test_get_page_fetcher_requires_s3_uri_and_installed_client(monkeypatch):
    monkeypatch.setattr(paged_listing, "find_spec", lambda name: None)
    assert paged_listing.get_page_fetcher("s3a://deliveries/in") is None
    monkeypatch.setattr(paged_listing, "find_spec", lambda name: name)
    assert paged_listing.get_page_fetcher("s3a://deliveries/in") == S3PageFetcher(
        "s3a://deliveries/in"
    )
    assert paged_listing.get_page_fetcher("hdfs://cluster/in") is None
