"""Distributed listing of the files under ``<folder>/<market>/`` as a DataFrame.

The listing is a separate table, so joins can prune it before any file is read. Unlike Spark's
``binaryFile`` source, it includes empty files and names that start with ``_`` or ``.``, which must
be reported rather than silently skipped.

Object stores and HDFS return sorted, paginated listings that can start after any key, so each
market is listed by key range. A task that reaches its page limit splits the rest of its range into
subranges, which are redistributed in the next round. Mounted directories are streamed instead.
"""

import json
import os
import string
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce
from http import HTTPStatus
from importlib import import_module, util
from itertools import islice, pairwise
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import build_opener

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleflow.runtime import save_with_metrics, scratch_table, task_count
from candleflow.sources import files
from candleflow.sources.tables import empty_table

LISTING_SCHEMA = "market STRING, file_name STRING, size_bytes BIGINT, landed_at TIMESTAMP, path STRING"
# The NameNode's WebHDFS URL, including any required query parameters such as ``?user.name=``.
WEBHDFS_ADDRESS_KEY = "spark.candleflow.webhdfs.address"

_FILE_METADATA_FIELDS = {
    "size_bytes": pa.int64(),
    "landed_at": pa.timestamp("us", "UTC"),
}
# Each result row is either a file or a key range that remains to be listed.
_LISTING_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("market", "file_name", "after", "upto"), pa.string())
    | _FILE_METADATA_FIELDS
)
# Key ranges are split at these characters. Names may contain others, at the cost of more skew.
_RANGE_SPLIT_CHARS = string.digits + string.ascii_uppercase
_TASKS_PER_MOUNTED_MARKET = 32
_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class Paginator(ABC):
    """Base class for paginated storage listing by key range.

    ``connect`` is called in each task and returns a client. A task reads up to ``pages`` pages of
    ``page_size`` keys per range.
    """

    connect: Callable[[], Any]
    page_size: int = 1_000
    pages: int = 50

    def findings(self, folder: str, ranges: Iterator[dict]) -> Iterator[dict]:
        """Yield the files in each ``(after, upto]`` key range, plus subranges for any remainder."""
        client, sort_key = self.connect(), self._order
        for key_range in ranges:
            market = key_range["market"]
            upto = key_range["upto"]
            first = None
            last = None
            entries = self._entries(client, f"{folder}/{market}", key_range["after"])
            for entry in islice(entries, self.pages * self.page_size):
                if entry is None or (
                    upto is not None and sort_key(entry["file_name"]) > sort_key(upto)
                ):
                    break
                first = first or entry["file_name"]
                last = entry["file_name"]
                if entry["size_bytes"] is not None:
                    yield {"market": market, **entry}
            else:
                for lower_bound, upper_bound in self._smaller_ranges(first, last, upto):
                    yield {"market": market, "after": lower_bound, "upto": upper_bound}

    def _smaller_ranges(
        self, first: str, last: str, upto: str | None
    ) -> Iterator[tuple[str, str | None]]:
        """Split the keys after ``last`` at the prefix depth shared by ``first`` and ``last``."""
        prefix_length = len(os.path.commonprefix([first, last]))
        sort_key = self._order
        split_points = {
            last[:length] + char
            for length in range(prefix_length + 1)
            for char in _RANGE_SPLIT_CHARS
        }
        points_after_last = (
            point
            for point in sorted(split_points, key=sort_key)
            if sort_key(point) > sort_key(last)
        )
        points_in_range = (
            point
            for point in points_after_last
            if upto is None or sort_key(point) < sort_key(upto)
        )
        return pairwise([last, *points_in_range, upto])

    def _order(self, name: str) -> bytes:
        """Return a sort key that matches the storage's listing order."""
        return name.encode()

    @abstractmethod
    def _entries(self, client: Any, folder: str, after: str) -> Iterator[dict | None]:
        """Yield sorted entries, then a None sentinel. Only files directly in ``folder`` have a size."""


class S3Paginator(Paginator):
    """Lists S3-compatible object stores using a boto3-style client."""

    def _entries(self, client: Any, folder: str, after: str) -> Iterator[dict | None]:
        _, bucket, path = files.split_uri(folder)
        prefix, is_truncated = f"{path}/", True
        while is_truncated:
            page = client.list_objects_v2(
                Bucket=bucket,
                Prefix=prefix,
                StartAfter=prefix + after,
                MaxKeys=self.page_size,
            )
            for obj in page.get("Contents", ()):
                after = obj["Key"].removeprefix(prefix)
                yield _make_file_record(
                    after, None if "/" in after else obj["Size"], obj["LastModified"]
                )
            is_truncated = page["IsTruncated"]
        yield None


@dataclass(frozen=True, kw_only=True)
class HdfsPaginator(Paginator):
    """Lists through WebHDFS at the NameNode ``address``. The server controls the page size.

    The client is a ``urllib`` opener, which must handle authentication on a secured cluster.
    """

    address: str

    def _order(self, name: str) -> bytes:
        """Return the HDFS sort key. HDFS compares signed bytes, so non-ASCII characters sort first."""
        return bytes(byte ^ 0x80 for byte in name.encode())

    def _entries(self, client: Any, folder: str, after: str) -> Iterator[dict | None]:
        while page := self._page(client, folder, after):
            for status in page["partialListing"]["FileStatuses"]["FileStatus"]:
                after = status["pathSuffix"]
                size = status["length"] if status["type"] == "FILE" else None
                yield _make_file_record(after, size, status["modificationTime"] * 1_000)
            if not page["remainingEntries"]:
                break
        yield None

    def _page(self, client: Any, folder: str, after: str) -> dict | None:
        """Fetch the next page of entries, or return None if the directory does not exist."""
        base_url = urlsplit(self.address)
        path = files.split_uri(folder)[2].lstrip("/")
        params = {"op": "LISTSTATUS_BATCH"} | ({"startAfter": after} if after else {})
        request_url = base_url._replace(
            path=f"{base_url.path.rstrip('/')}/webhdfs/v1/{quote(path)}",
            query="&".join(
                filter(None, [base_url.query, urlencode(params, quote_via=quote)])
            ),
        )
        try:
            with client.open(
                request_url.geturl(), timeout=_TIMEOUT_SECONDS
            ) as response:
                return json.load(response)["DirectoryListing"]
        except HTTPError as error:
            # A misconfigured URL also returns 404 and must not be treated as an empty directory.
            if (
                error.code == HTTPStatus.NOT_FOUND
                and b"FileNotFoundException" in error.read()
            ):
                return None
            raise


def get_default_paginator(spark: SparkSession, folder: str) -> Paginator | None:
    """Return a paginator for S3 if ``boto3`` is installed, or for HDFS if WebHDFS is configured."""
    scheme = files.split_uri(folder)[0]
    if scheme == "s3" and util.find_spec("boto3"):
        return S3Paginator(lambda: import_module("boto3").client("s3"))
    if scheme == "hdfs" and (address := spark.conf.get(WEBHDFS_ADDRESS_KEY, None)):
        return HdfsPaginator(build_opener, address=address)
    return None


def list_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    markets: Sequence[str] | None = None,
    pages: Paginator | None = None,
) -> DataFrame:
    """Return one :data:`LISTING_SCHEMA` row for each file that matches a glob pattern.

    The listing is materialized eagerly, so later directory changes do not affect it and joins are
    planned with accurate size statistics. On storage that is not mounted and has no paginator
    (``pages``), each market's listing must fit in the memory of a single task.
    """
    selected_markets = (
        files.list_subfolders(folder) if markets is None else sorted(set(markets))
    )
    if not selected_markets:
        return empty_table(spark, LISTING_SCHEMA)
    if pages := pages or get_default_paginator(spark, folder):
        list_fn = partial(pages.findings, folder)
        shares = 1
    else:
        # Only mounted storage needs a stat call per file, which can be sharded across tasks. Every
        # shard scans all names, so using more tasks than cores would only duplicate that work.
        max_shards = _TASKS_PER_MOUNTED_MARKET if files.get_local_path(folder) else 1
        shares = min(
            max(spark.sparkContext.defaultParallelism // len(selected_markets), 1),
            max_shards,
        )
        list_fn = partial(_list_market_folders, folder, shares)

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = list_fn(task for batch in batches for task in batch.to_pylist())
        filtered_results = (
            row
            for row in results
            if "after" in row or fnmatchcase(row["file_name"], pattern)
        )
        while rows := list(islice(filtered_results, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, _LISTING_RESULT_SCHEMA)

    ranges_df = spark.range(
        len(selected_markets) * shares, numPartitions=len(selected_markets) * shares
    ).select(
        F.lit(selected_markets)[(F.col("id") / shares).cast("int")].alias("market"),
        (F.col("id") % shares).alias("share"),
        F.lit("").alias("after"),
        F.lit(None).cast("string").alias("upto"),
    )
    listing_dfs, pending_counts = [], {"ranges": 1}
    while pending_counts["ranges"]:
        results_df = ranges_df.mapInArrow(
            list_ranges, from_arrow_schema(_LISTING_RESULT_SCHEMA)
        )
        materialized_df, pending_counts = save_with_metrics(
            results_df, partial(scratch_table, name="listing"), ranges=F.count("after")
        )
        listing_dfs.append(
            materialized_df.filter(F.col("after").isNull()).drop("after", "upto")
        )
        ranges_df = materialized_df.filter(F.col("after").isNotNull()).repartition(
            task_count(spark), "after"
        )
    return in_folder(reduce(DataFrame.union, listing_dfs), folder)


def look_up_files(named: DataFrame, folder: str) -> DataFrame:
    """Return listing rows for the files in ``named`` that exist, without listing the directory."""

    def stat_file(file: files.File) -> Iterator[dict]:
        if info := files.get_file_info(file.path):
            yield _make_file_record(info.base_name, info.size, info.mtime_ns // 1_000)

    return in_folder(
        files.map_files(
            in_folder(named, folder), stat_file, _FILE_METADATA_FIELDS, "path"
        ),
        folder,
    )


def in_folder(named: DataFrame, folder: str) -> DataFrame:
    """Add a ``path`` column built from ``folder``, ``market`` and ``file_name``."""
    return named.withColumn(
        "path", F.concat_ws("/", F.lit(folder), "market", "file_name")
    )


def _make_file_record(file_name: str, size_bytes: int, landed_at: Any) -> dict:
    return {"file_name": file_name, "size_bytes": size_bytes, "landed_at": landed_at}


def _list_market_folders(
    folder: str, shares: int, tasks: Iterator[dict]
) -> Iterator[dict]:
    for task in tasks:
        market_dir = f"{folder}/{task['market']}"
        if path := files.get_local_path(market_dir):
            records = (
                _list_mounted_files(path, task["share"], shares)
                if os.path.isdir(path)
                else ()
            )
        else:
            file_infos = (info for info in files.entries(market_dir) if info.is_file)
            records = (
                _make_file_record(info.base_name, info.size, info.mtime_ns // 1_000)
                for info in file_infos
            )
        yield from ({"market": task["market"], **record} for record in records)


def _list_mounted_files(path: str, share: int, shares: int) -> Iterator[dict]:
    """Yield the files whose names hash to shard ``share``, skipping any deleted during the scan."""
    for entry in os.scandir(path):
        if zlib.crc32(entry.name.encode()) % shares == share and entry.is_file():
            with suppress(FileNotFoundError):
                yield _make_file_record(
                    entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1_000
                )
