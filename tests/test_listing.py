"""Tests for file listing on a mounted filesystem, a fake object store and a fake NameNode."""

import io
import json
import sys
from bisect import bisect_right
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import parse_qsl, unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from candleflow.runtime import default_setting
from candleflow.sources import files, listing
from candleflow.sources.listing import (
    WEBHDFS_ADDRESS_KEY,
    HdfsPaginator,
    S3Paginator,
    list_files,
)
from tests.compare import records

cloudpickle.register_pickle_by_value(sys.modules[__package__])
FOLDER = "s3a://bucket/landing"
HDFS_FOLDER = "hdfs://names:8020/new files"
ADDRESS = "http://names.invalid:9870?user.name=tester"
LANDED_AT = datetime(2024, 1, 1, 12, 30)


class FakeObjectStore:
    """Serve paginated listings of the given keys. An object's size is its key's dash count."""

    def __init__(self, keys):
        self.keys = sorted(f"landing/{key}" for key in keys)
        self.requests = 0

    def list_objects_v2(self, *, Bucket, Prefix, StartAfter, MaxKeys):
        assert Bucket == "bucket"
        self.requests += 1
        start = bisect_right(self.keys, StartAfter)
        keys = [
            key
            for key in self.keys[start : start + MaxKeys + 1]
            if key.startswith(Prefix)
        ]
        modified_at = LANDED_AT.replace(tzinfo=timezone.utc)
        objects = [
            {"Key": key, "Size": key.count("-"), "LastModified": modified_at}
            for key in keys
        ]
        contents = {"Contents": objects[:MaxKeys]} if objects else {}
        return {"IsTruncated": len(objects) > MaxKeys, **contents}


class FakeNameNode:
    """Serve WebHDFS listings for one market folder. The entry ``Q`` is a directory."""

    def __init__(self, names, page_size):
        self.names = sorted(names, key=signed_bytes)
        self.page_size = page_size

    def open(self, url, timeout):
        request = urlsplit(url)
        params = dict(parse_qsl(request.query))
        assert (params["op"], params["user.name"]) == (
            "LISTSTATUS_BATCH",
            "tester",
        ) and timeout
        if unquote(request.path) != "/webhdfs/v1/new files/spot":
            body = (
                b"FileNotFoundException"
                if request.path.startswith("/webhdfs/")
                else b"Nothing"
            )
            raise HTTPError(url, 404, "Not Found", {}, io.BytesIO(body))
        start_after = signed_bytes(params.get("startAfter", ""))
        remaining = self.names[
            bisect_right(self.names, start_after, key=signed_bytes) :
        ]
        modified_ms = int(LANDED_AT.replace(tzinfo=timezone.utc).timestamp() * 1_000)
        statuses = [
            {
                "pathSuffix": name,
                "length": name.count("-"),
                "modificationTime": modified_ms,
            }
            | {"type": "DIRECTORY" if name == "Q" else "FILE"}
            for name in remaining[: self.page_size]
        ]
        page = {
            "partialListing": {"FileStatuses": {"FileStatus": statuses}},
            "remainingEntries": len(remaining) - len(statuses),
        }
        return io.BytesIO(json.dumps({"DirectoryListing": page}).encode())


def signed_bytes(name):
    return memoryview(name.encode()).cast("b").tolist()


def make_market_file_names():
    """Return skewed file names, a third of which belong to one symbol."""
    days = [
        f"{2_000 + n // 300}-{n // 25 % 12 + 1:02}-{n % 25 + 1:02}"
        for n in range(6_000)
    ]
    symbols = [f"{first}{second}" for first in "1AKQXZ" for second in "ABCDEFGHIJ"]
    names = [f"{symbol}USDT-1m-{day}.zip" for symbol in symbols for day in days[:200]]
    return [
        *names,
        *(f"HOTUSDT-1m-{day}.zip" for day in days),
        "_a.zip",
        ".b.zip",
        "币 é.zip",
    ]


def collect_listing_rounds(store, **options):
    """For each listing round, yield the file names returned by each key range."""
    paginator, folder = S3Paginator(lambda: store, **options), FOLDER
    if isinstance(store, FakeNameNode):
        paginator, folder = (
            HdfsPaginator(lambda: store, address=ADDRESS, **options),
            HDFS_FOLDER,
        )
    key_ranges = [{"market": "spot", "after": "", "upto": None}]
    while key_ranges:
        results = [
            list(paginator.findings(folder, [key_range])) for key_range in key_ranges
        ]
        key_ranges = [row for rows in results for row in rows if "after" in row]
        yield [
            [row["file_name"] for row in rows if "after" not in row] for rows in results
        ]


def test_listing_respects_task_page_limit_and_finishes_in_few_rounds():
    store = FakeObjectStore(f"spot/{name}" for name in make_market_file_names())
    rounds = list(collect_listing_rounds(store, page_size=20, pages=25))
    batches = [batch for round_batches in rounds for batch in round_batches]
    assert sorted(sum(batches, [])) == sorted(make_market_file_names())
    assert max(map(len, batches)) == 500 and len(rounds) <= 4
    assert store.requests < 2 * len(store.keys) / 20


@settings(deadline=None)
@given(st.sets(st.text("0AZaz-._é😀", min_size=1, max_size=4)), st.integers(1, 3))
def test_each_file_is_listed_exactly_once_for_any_range_split(names, max_pages):
    store = FakeObjectStore(
        [*(f"spot/{name}" for name in names), "spot/", "spot/Q/inner", "spots/x"]
    )
    listed = (
        batch
        for batches in collect_listing_rounds(store, page_size=1, pages=max_pages)
        for batch in batches
    )
    assert sorted(sum(listed, [])) == sorted(names)


def test_object_store_is_listed_on_executors(spark):
    store = FakeObjectStore(
        [
            *(f"spot/{name}" for name in make_market_file_names()),
            "swap/x.zip",
            "swap/x.tmp",
        ]
    )
    paginator = S3Paginator(lambda: store, page_size=100, pages=10)
    rows = records(
        list_files(spark, FOLDER, "*.zip", ["spot", "swap", "none"], paginator), "path"
    )
    assert [row["file_name"] for row in rows] == [
        *sorted(make_market_file_names()),
        "x.zip",
    ]
    assert list(rows[-1].values()) == [
        "swap",
        "x.zip",
        0,
        LANDED_AT,
        f"{FOLDER}/swap/x.zip",
    ]
    assert store.requests == 0


@settings(deadline=None)
@given(st.sets(st.text("0AZaz-+ &é😀", min_size=1, max_size=4)), st.integers(1, 3))
def test_key_ranges_follow_hdfs_sort_order(names, max_pages):
    rounds = collect_listing_rounds(
        FakeNameNode([*names, "Q"], page_size=2), page_size=1, pages=max_pages
    )
    assert sorted(
        sum((batch for batches in rounds for batch in batches), [])
    ) == sorted(names)


def test_signed_byte_order_matches_hdfs_client(spark):
    compare = spark._jvm.org.apache.hadoop.hdfs.DFSUtilClient.compareBytes
    names = sorted(["A", "AB", "Aé", "a", "0", "_", "é", "币", "😀"], key=signed_bytes)
    assert all(
        compare(left.encode(), right.encode()) < 0
        for left, right in zip(names, names[1:])
    )


def test_hdfs_is_listed_on_executors_when_webhdfs_address_is_set(spark, monkeypatch):
    name_node = FakeNameNode(make_market_file_names(), page_size=1_000)
    batches = [
        batch
        for round_batches in collect_listing_rounds(name_node, pages=1)
        for batch in round_batches
    ]
    assert max(map(len, batches)) == 1_000

    monkeypatch.setattr(listing, "build_opener", lambda: name_node)
    with default_setting(spark, WEBHDFS_ADDRESS_KEY, ADDRESS):
        rows = records(list_files(spark, HDFS_FOLDER, markets=["spot", "none"]), "path")
    assert [row["file_name"] for row in rows] == sorted(make_market_file_names())
    assert list(rows[0].values()) == [
        "spot",
        ".b.zip",
        0,
        LANDED_AT,
        f"{HDFS_FOLDER}/spot/.b.zip",
    ]


def test_wrong_webhdfs_address_raises_instead_of_returning_empty_listing():
    paginator = HdfsPaginator(
        lambda: FakeNameNode(["a"], 1), address=ADDRESS.replace("?", "/wrong?")
    )
    with pytest.raises(HTTPError):
        list(
            paginator.findings(
                HDFS_FOLDER, [{"market": "spot", "after": "", "upto": None}]
            )
        )


@pytest.mark.parametrize("prefix", ["", "mock://"])
def test_unpaginated_listing_includes_empty_and_hidden_files(tmp_path, prefix):
    for name in ("_a", ".b", "inner/c"):
        files.write_bytes(f"{prefix}{tmp_path}/spot/{name}", b"")
    tasks = [{"market": market, "share": 0} for market in ("spot", "none")]
    rows = listing._list_market_folders(f"{prefix}{tmp_path}", 1, tasks)
    assert sorted((row["file_name"], row["size_bytes"]) for row in rows) == [
        (".b", 0),
        ("_a", 0),
    ]
