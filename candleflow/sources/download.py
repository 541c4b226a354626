"""Download the archives in a manifest, and their checksum sidecar files, on the executors."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleflow.functions.names import CHECKSUM_SUFFIX
from candleflow.operators.landing import (
    HTTP_NOT_FOUND,
    MAX_CHECKSUM_ATTEMPTS,
    MAX_DOWNLOAD_ATTEMPTS,
    checksum_status,
)
from candleflow.runtime import checkpoint_and_coalesce, task_count
from candleflow.schema import FILE
from candleflow.sources import files
from candleflow.sources.archives import listed_digest

# Download statuses. A missing file is not retried and reports -1 attempts.
SUCCESS = "success"
FAILED = "failed"
NOT_FOUND = "Not_Found"

OUTCOME_COLUMNS = (
    "market",
    "symbol",
    "file_name",
    "status",
    "attempts",
    "size_bytes",
    "verdict",
    "checks",
)
_URL_SAFE_CHARS = ":/?&=%@"
_OUTCOME_SCHEMA = pa.schema(
    {
        "market": pa.string(),
        "symbol": pa.string(),
        "file_name": pa.string(),
        "status": pa.string(),
        "attempts": pa.int32(),
        "size_bytes": pa.int64(),
        "checks": pa.int32(),
        "digest": pa.string(),
        "listed_digest": pa.string(),
        "sidecar_status": pa.string(),
        "sidecar_attempts": pa.int32(),
        "refusal": pa.string(),
    }
)


class ArchiveSource(Protocol):
    """Interface for a source that archives are downloaded from."""

    def pieces(self, market: str, file_name: str, url: str) -> Iterable[bytes]:
        """Stream the file in chunks. Any ``OSError`` except ``FileNotFoundError`` is retried."""


@dataclass(frozen=True)
class HttpSource:
    """Reads the manifest URLs, optionally through ``proxies`` (scheme to proxy address)."""

    proxies: Mapping[str, str] | None = None
    timeout_seconds: float = 60

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        # Cached because building an opener loads CA certificates, which is slower than most requests.
        return urllib.request.build_opener(urllib.request.ProxyHandler(self.proxies))

    def __reduce__(self) -> tuple:
        return HttpSource, (self.proxies, self.timeout_seconds)

    def pieces(self, market: str, file_name: str, url: str) -> Iterable[bytes]:
        encoded_url = urllib.parse.quote(url, safe=_URL_SAFE_CHARS)
        try:
            with self._opener.open(
                encoded_url, timeout=self.timeout_seconds
            ) as response:
                while chunk := response.read(files.PIECE_BYTES):
                    yield chunk
                # Partial reads do not raise on a truncated response, so check for remaining bytes.
                if getattr(response, "length", None):
                    raise http.client.IncompleteRead(b"", response.length)
        except urllib.error.URLError as error:
            is_not_found = getattr(error, "code", None) == HTTP_NOT_FOUND
            if is_not_found or isinstance(error.reason, FileNotFoundError):
                raise FileNotFoundError(url) from error
            raise
        except http.client.HTTPException as error:
            raise ConnectionError(f"broken transfer of {url}") from error


@dataclass(frozen=True)
class MirrorSource:
    """Reads from a mirror of the source with one directory per market."""

    folder: str

    def pieces(self, market: str, file_name: str, url: str) -> Iterable[bytes]:
        return files.read_chunks(files.file_uri(self.folder, market, file_name))


class DownloadResult(NamedTuple):
    """The status and attempt count of a download, plus its content on success."""

    status: str
    attempts: int
    content: bytes | files.TempFile | None = None


@dataclass(frozen=True)
class Fetcher:
    """Downloads archives from a source, at most ``tasks * connections`` at a time."""

    source: ArchiveSource
    max_tries: int = MAX_DOWNLOAD_ATTEMPTS
    max_checks: int = MAX_CHECKSUM_ATTEMPTS
    pause_seconds: float = 0.2
    connections: int = 4
    tasks: int | None = None

    def land(
        self, manifest_df: DataFrame, landing_dir: str, quarantine_dir: str
    ) -> DataFrame:
        """Eagerly download every archive in the manifest and return one outcome row per archive.

        An archive is published to ``landing_dir`` only after checksum verification, so downstream
        readers can trust that directory; one that fails every check goes to ``quarantine_dir``.
        Writes are atomic, so task retries are idempotent. Each archive is hashed while it streams
        to a temporary file and is never fully loaded into memory.
        """

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.connections) as pool:
                map_fn = pool.map if self.connections > 1 else map
                for batch in batches:
                    outcomes = map_fn(
                        lambda row: self._land_one(row, landing_dir, quarantine_dir),
                        batch.to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(list(outcomes), _OUTCOME_SCHEMA)

        checksum_status_col = checksum_status(F.col("digest"), F.col("listed_digest"))
        return checkpoint_and_coalesce(
            manifest_df.select(*FILE, "symbol", "url", "checksum_url")
            .repartition(self.tasks or task_count(manifest_df.sparkSession), *FILE)
            .mapInArrow(download_partition, from_arrow_schema(_OUTCOME_SCHEMA))
            .withColumn(
                "verdict", F.when(F.col("status") == SUCCESS, checksum_status_col)
            )
        )

    def download(
        self,
        market: str,
        file_name: str,
        url: str,
        sink: Callable[[Iterable[bytes]], bytes | files.TempFile] = b"".join,
    ) -> DownloadResult:
        """Download one file, into memory by default, retrying with linear backoff."""
        for attempt in range(1, self.max_tries + 1):
            try:
                return DownloadResult(
                    SUCCESS, attempt, sink(self.source.pieces(market, file_name, url))
                )
            except (FileNotFoundError, files.InvalidFileNameError):
                return DownloadResult(NOT_FOUND, -1)
            except OSError:
                if attempt < self.max_tries:
                    time.sleep(self.pause_seconds * attempt)
        return DownloadResult(FAILED, self.max_tries)

    def _land_one(self, row: dict, landing_dir: str, quarantine_dir: str) -> dict:
        market = row["market"]
        file_name = row["file_name"]
        try:
            files.file_uri(landing_dir, market, file_name + CHECKSUM_SUFFIX)
        except files.InvalidFileNameError:
            return {
                **row,
                "status": NOT_FOUND,
                "attempts": -1,
                "checks": 0,
                "refusal": files.BAD_NAME,
            }
        with ExitStack() as stack:

            def write_temp_file(chunks: Iterable[bytes]) -> files.TempFile:
                temp_file = stack.enter_context(
                    files.TempFile(f"{landing_dir}/{market}")
                )
                for chunk in chunks:
                    temp_file.write(chunk)
                return temp_file

            download_archive = partial(
                self.download, market, file_name, row["url"], write_temp_file
            )
            return row | self._check_and_place(
                download_archive, row, landing_dir, quarantine_dir
            )

    def _check_and_place(
        self,
        download_archive: Callable[[], DownloadResult],
        row: dict,
        landing_dir: str,
        quarantine_dir: str,
    ) -> dict:
        market = row["market"]
        file_name = row["file_name"]
        archive = download_archive()
        outcome = {"status": archive.status, "attempts": archive.attempts, "checks": 0}
        if archive.status != SUCCESS:
            return outcome

        temp_file = archive.content
        for checksum_attempt in range(1, self.max_checks + 1):
            if checksum_attempt > 1:
                temp_file = download_archive().content or temp_file
            sidecar = self.download(
                market, file_name + CHECKSUM_SUFFIX, row["checksum_url"]
            )
            if (expected_digest := listed_digest(sidecar.content)) == temp_file.digest:
                break

        target_uri = files.file_uri(
            landing_dir if expected_digest == temp_file.digest else quarantine_dir,
            market,
            file_name,
        )
        if sidecar.status == SUCCESS:
            files.write_bytes(target_uri + CHECKSUM_SUFFIX, sidecar.content)
        temp_file.publish(target_uri)
        return outcome | {
            "size_bytes": temp_file.size_bytes,
            "checks": checksum_attempt,
            "digest": temp_file.digest,
            "listed_digest": expected_digest,
            "sidecar_status": sidecar.status,
            "sidecar_attempts": sidecar.attempts,
        }
