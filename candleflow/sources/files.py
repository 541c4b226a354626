"""Single files on shared storage, and tables of files that lie in a folder per market.

Folders are local paths or URIs of shared storage (``hdfs://``, ``s3a://``, ``gs://``). Files are
read and written as streams, so a task's memory does not depend on their size. Nothing is ever
removed that this process did not make itself.
"""

import hashlib
import io
import math
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import timedelta
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleflow.runtime import default_setting, discard, save_with_metrics, task_count
from candleflow.schema import FILE

# Approximate sizes of the chunks and batches in which tasks pass text and bytes to Spark.
PIECE_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
# Optional record key for bytes that count toward the batch size in addition to the main field.
MORE_BYTES = "more_bytes"

# Rejection reason for an invalid file name.
BAD_NAME = "bad_name"

# Maximum file name length on common file systems.
_MAX_NAME_BYTES = 255
_URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?/?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}
# A lock file this much older than the caller's own is considered stale, left by a crashed writer.
_LOCK_TTL = timedelta(minutes=10)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class InvalidFileNameError(ValueError):
    """Raised when a name from the input data is not a valid file name."""


class StorageError(RuntimeError):
    """A storage failure. Not an ``OSError``, so it cannot be mistaken for a corrupt file."""


class File(NamedTuple):
    """A file backed by either a ``path`` or in-memory ``content``."""

    path: str | None
    content: bytes | None = None

    @contextmanager
    def open(self) -> Iterator[BinaryIO]:
        """Open a seekable stream. Raises ``FileNotFoundError`` if the file does not exist."""
        if self.content is not None:
            yield io.BytesIO(self.content)
            return
        filesystem, path = _resolve(self.path)
        with filesystem.open_input_file(path) as stream:
            # Buffer small files in a single request so that later seeks need no extra I/O.
            if stream.size() <= PIECE_BYTES:
                yield io.BytesIO(stream.read())
            else:
                yield io.BufferedReader(_RawReader(stream), PIECE_BYTES)


class _RawReader(io.RawIOBase):
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stream.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors():
            return self._stream.readinto(buffer)


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(str(error)) from error


class _ProcessLocalCache(dict):
    """A dict that pickles as empty, so its entries are not serialized into task closures."""

    def __reduce__(self) -> tuple:
        return dict, ()


_connections: dict[tuple[str, str], fs.FileSystem] = _ProcessLocalCache()
_made_here: dict[str, bool] = _ProcessLocalCache()


def split_uri(uri: str) -> tuple[str, str, str]:
    """Return scheme, authority and path. Local paths are made absolute, with scheme ``file``."""
    match = _URI_PATTERN.fullmatch(uri)
    if not match or match["scheme"] == "file":
        return "file", "", os.path.abspath(f"/{match['path']}" if match else uri)
    scheme, authority, path = match.groups(default="")
    return _ARROW_SCHEMES.get(scheme, scheme), authority, path


def get_local_path(uri: str) -> str | None:
    """Return the local file system path for a URI, or None if it is remote."""
    scheme, _, path = split_uri(uri)
    return path if scheme == "file" else None


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = split_uri(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if (scheme, authority) not in _connections:
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        _connections[scheme, authority] = fs.SubTreeFileSystem(root, filesystem)
    return _connections[scheme, authority], path


def file_uri(folder: str, market: str, file_name: str) -> str:
    """Build the URI of a market's file. Names come from input data, so reject path traversal."""
    for part in (market, file_name):
        if (
            part in ("", ".", "..")
            or set(part) & set("/\0")
            or len(part.encode()) > _MAX_NAME_BYTES
        ):
            raise InvalidFileNameError(f"{part!r} cannot be the name of a file")
    return f"{folder}/{market}/{file_name}"


def is_valid_name(name: Column) -> Column:
    """Return whether :func:`file_uri` accepts the value as a market or file name."""
    is_unsafe = name.isin("", ".", "..") | name.contains("/") | name.contains("\0")
    return ~is_unsafe & (F.octet_length(name) <= _MAX_NAME_BYTES)


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield a file's content in chunks. Raises ``FileNotFoundError`` if it does not exist."""
    filesystem, path = _resolve(uri)
    with filesystem.open_input_file(path) as stream:
        size = stream.size()
        for offset in range(0, size, PIECE_BYTES):
            yield stream.read(min(PIECE_BYTES, size - offset))


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory. Raises ``FileNotFoundError`` if it does not exist."""
    return b"".join(read_chunks(uri))


def compute_size_and_digest(stream: BinaryIO) -> dict:
    """Return the ``size_bytes`` and SHA-256 ``digest`` of a seekable stream."""
    size = stream.seek(0, io.SEEK_END)
    stream.seek(0)
    return {
        "size_bytes": size,
        "digest": hashlib.file_digest(stream, "sha256").hexdigest(),
    }


def read_marker(uri: str) -> str | None:
    """Return the text of a small marker file, or None if it does not exist."""
    with suppress(FileNotFoundError):
        return read_bytes(uri).decode()
    return None


class TempFile(AbstractContextManager):
    """A temporary file in ``folder`` that is deleted on exit unless it has been published."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/.{uuid.uuid4().hex}.part"
        self.size_bytes = 0
        self._digest = hashlib.sha256()
        self._stream = None
        self._system, self._path = _resolve(self.uri)

    @property
    def digest(self) -> str:
        """The SHA-256 hex digest of the bytes written so far."""
        return self._digest.hexdigest()

    def stream(self) -> BinaryIO:
        """Return the output stream, creating the file on first use."""
        if self._stream is None:
            self._system.create_dir(posixpath.dirname(self._path))
            self._stream = self._system.open_output_stream(self._path, compression=None)
        return self._stream

    def write(self, chunk: bytes) -> None:
        """Append a chunk to the file and update its size and digest."""
        with _wrap_storage_errors():
            self.stream().write(chunk)
        self.size_bytes += len(chunk)
        self._digest.update(chunk)

    def publish(self, uri: str) -> None:
        """Move the file to ``uri`` on the same file system, overwriting any existing file."""
        _, path = _resolve(uri)
        self.stream().close()
        if posixpath.dirname(path) != posixpath.dirname(self._path):
            self._system.create_dir(posixpath.dirname(path))
        self._system.move(self._path, path)
        self._stream = None

    def __exit__(self, *_exc_info: object) -> None:
        if self._stream is not None:
            self._stream.close()
            self._system.delete_file(self._path)
            self._stream = None


@contextmanager
def replacing(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically by writing to a temporary file and renaming it on success."""
    with TempFile(posixpath.dirname(uri)) as temp_file:
        yield temp_file.stream()
        temp_file.publish(uri)


def _write_in_place(uri: str) -> AbstractContextManager[BinaryIO]:
    """Write a new file on mounted storage directly; otherwise fall back to :func:`replacing`.

    Existing files are never truncated, so a task retry cannot corrupt a complete file.
    """
    if path := get_local_path(uri):
        with suppress(FileExistsError, FileNotFoundError):
            return open(path, "xb")
    return replacing(uri)


def write_bytes(uri: str, content: bytes) -> None:
    """Atomically create or overwrite a file."""
    with replacing(uri) as stream:
        stream.write(content)


def create_new(uri: str, content: bytes) -> None:
    """Atomically create a file or raise ``FileExistsError``. At most one concurrent writer wins."""
    if path := get_local_path(uri):
        with TempFile(posixpath.dirname(uri)) as temp_file:
            temp_file.write(content)
            temp_file.stream().close()
            os.link(get_local_path(temp_file.uri), path)
    else:
        with _lock_path(uri):
            write_bytes(uri, content)
    _made_here[uri] = True


@contextmanager
def _lock_path(uri: str) -> Iterator[None]:
    """Lock an unused path on storage that has no atomic create-if-absent operation.

    Each writer creates its lock file before checking for others, so at least one of any two
    concurrent writers detects the conflict.
    """
    folder, name = posixpath.split(uri)
    lock_uri = generate_unique_name(f"{folder}/_claims", f"{name}-")
    write_bytes(lock_uri, b"")
    try:
        stale_cutoff = get_file_info(lock_uri).mtime - _LOCK_TTL
        active_locks = (
            entry
            for entry in entries(f"{folder}/_claims")
            if entry.mtime >= stale_cutoff
        )
        if sum(
            entry.base_name.startswith(f"{name}-") for entry in active_locks
        ) > 1 or get_file_info(uri):
            raise FileExistsError(uri)
        yield
    finally:
        remove_own(lock_uri)


def generate_unique_name(parent: str, prefix: str = "") -> str:
    """Return a random URI for a new file or directory, registered as owned by this process."""
    uri = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _made_here[uri] = True
    return uri


def remove_own(uri: str, *subpath_parts: str) -> bool:
    """Delete ``uri``, or a subpath of it, if this process owns it. Return whether it was allowed.

    Only URIs registered by :func:`generate_unique_name` or :func:`create_new` can be deleted.
    """
    if uri not in _made_here or any(
        part in ("", "..") or "/" in part for part in subpath_parts
    ):
        return False
    filesystem, path = _resolve("/".join([uri, *subpath_parts]))
    file_type = filesystem.get_file_info(path).type
    if file_type == fs.FileType.Directory:
        filesystem.delete_dir(path)
    elif file_type == fs.FileType.File:
        filesystem.delete_file(path)
    if not subpath_parts:
        _made_here.pop(uri, None)
    return True


@contextmanager
def temporary_folder(parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary directory URI. It is deleted on success and kept on failure."""
    uri = generate_unique_name(parent, prefix)
    yield uri
    remove_own(uri)


def get_file_info(uri: str) -> fs.FileInfo | None:
    """Return a file's metadata, such as size and modification time, or None if it is missing."""
    filesystem, path = _resolve(uri)
    info = filesystem.get_file_info(path)
    return info if info.is_file else None


def entries(folder: str) -> list[fs.FileInfo]:
    """Eagerly list a directory's direct children, or return an empty list if it is missing."""
    filesystem, path = _resolve(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def list_subfolders(folder: str) -> list[str]:
    """Return the sorted names of direct subdirectories, or an empty list if ``folder`` is missing."""
    return sorted(
        info.base_name for info in entries(folder) if info.type == fs.FileType.Directory
    )


def batched_discovery(spark: SparkSession) -> AbstractContextManager:
    """Limit Spark's partition discovery parallelism to avoid launching one task per path."""
    return default_setting(spark, _LISTING_PARALLELISM_KEY, task_count(spark))


def to_record_batches(
    records: Iterator[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, sized by the total length of ``payload_field``."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.get(payload_field) or "") + record.get(
            MORE_BYTES, 0
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_files(
    files_df: DataFrame,
    read_fn: Callable[[File], Iterable[dict]],
    fields: dict[str, pa.DataType],
    payload_field: str,
    tasks: int | None = None,
) -> DataFrame:
    """Map each file, given by ``path`` or ``content``, to records with its market and file name.

    Paths are repartitioned into ``tasks`` partitions (``task_count`` by default), and each task
    opens one file at a time. File content is never shuffled.
    """
    schema = pa.schema({**dict.fromkeys(FILE, pa.string()), **fields})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row | record
            for batch in batches
            for row in batch.to_pylist()
            for record in read_fn(File(row.get("path"), row.get("content")))
        )
        return to_record_batches(records, schema, payload_field)

    if "content" in files_df.columns:
        files_df = files_df.select(*FILE, "content")
    else:
        tasks = tasks or task_count(files_df.sparkSession)
        files_df = files_df.select(*FILE, "path").repartition(tasks, "path")
    return files_df.mapInArrow(read_partition, from_arrow_schema(schema))


def with_content(listing_df: DataFrame) -> DataFrame:
    """Return the ``market``, ``file_name`` and ``content`` of each listed file."""
    fields = {"content": pa.binary()}
    return map_files(
        listing_df, lambda file: [{"content": read_bytes(file.path)}], fields, "content"
    )


def with_digests(listing_df: DataFrame) -> DataFrame:
    """Return ``market``, ``file_name``, ``size_bytes`` and SHA-256 ``digest`` per listed file."""

    def hash_file(file: File) -> Iterator[dict]:
        with file.open() as stream:
            yield compute_size_and_digest(stream)

    return map_files(
        listing_df,
        hash_file,
        {"size_bytes": pa.int64(), "digest": pa.string()},
        "digest",
    )


def map_text_files(
    files_df: DataFrame,
    read_fn: Callable[[File], Iterable[dict]],
    *labels: str,
    per_line: Sequence[str] = (),
) -> DataFrame:
    """Map files to text chunks with ``read_fn``, in the format of :func:`read_text_chunks`.

    Parsing is much more expensive than reading, so to avoid skew, chunks of a listed file larger
    than one task's share of the total bytes are repartitioned; other chunks are not shuffled.
    ``labels`` names extra string columns, and ``per_line`` names array columns with one string
    per line of a chunk.
    """
    fields = {**dict.fromkeys((*labels, "text"), pa.string()), "first_line": pa.int64()}
    fields |= dict.fromkeys(per_line, pa.list_(pa.string()))

    def to_chunks(df: DataFrame, tasks: int | None = None) -> DataFrame:
        return map_files(df, read_fn, fields, "text", tasks)

    if "size_bytes" not in files_df.columns:
        return to_chunks(files_df)
    size_col, tasks = F.col("size_bytes"), task_count(files_df.sparkSession)
    _, size_metrics = save_with_metrics(
        files_df, discard, largest=F.max(size_col), total=F.sum(size_col)
    )
    bytes_per_task = max(PIECE_BYTES, (size_metrics["total"] or 0) // tasks)
    if (size_metrics["largest"] or 0) <= bytes_per_task:
        return to_chunks(files_df)
    # Task startup is expensive, so scale the task count to the total size of the large files.
    large_files_df = files_df.filter(size_col > bytes_per_task)
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    _, large_file_metrics = save_with_metrics(
        large_files_df, discard, total=F.sum(size_col)
    )
    tasks = min(
        tasks, max(num_cores, math.ceil(large_file_metrics["total"] / bytes_per_task))
    )
    repartitioned_df = to_chunks(large_files_df, tasks).repartition(
        tasks, *FILE, *labels, "first_line"
    )
    return to_chunks(files_df.filter(size_col <= bytes_per_task)).unionByName(
        repartitioned_df
    )


def read_text_chunks(
    stream: BinaryIO, encoding: str, first_line: int = 1
) -> Iterator[dict]:
    """Decode a stream into line-aligned chunks: ``text`` with LF endings and its ``first_line``.

    The encoding must be ASCII-compatible, as pure ASCII chunks use the much faster ASCII decoder.
    """
    while chunk := stream.read(PIECE_BYTES) + stream.readline():
        text = chunk.decode("ascii" if chunk.isascii() else encoding)
        yield {"first_line": first_line, "text": text.replace("\r\n", "\n")}
        first_line += chunk.count(b"\n")


def explode_lines(chunks_df: DataFrame, per_line: Sequence[str] = ()) -> DataFrame:
    """Explode text chunks into one row per non-empty line, with ``line_no`` and ``line``.

    Rows with null text are kept with nulls. Each ``per_line`` array is replaced by the element
    for that line.
    """
    lines_col = F.split("text", "\n")
    array_col = (
        F.arrays_zip(lines_col.alias("line"), *per_line) if per_line else lines_col
    )
    lines_df = chunks_df.select(
        "*", F.posexplode_outer(array_col).alias("line_no", "line")
    )
    if per_line:
        lines_df = lines_df.withColumns(
            {name: F.col("line")[name] for name in ("line", *per_line)}
        )
    return (
        lines_df.filter(~F.col("line").eqNullSafe(""))
        .withColumn("line_no", F.col("first_line") + F.col("line_no"))
        .drop("first_line", "text")
    )


def write_files(files_df: DataFrame, folder: str, in_place: bool = False) -> None:
    """Write each row's ``content``, or copy the file at its ``path``, to its market directory.

    On mounted storage, the modification time is set to ``landed_at`` if present; other storage
    assigns its own. Use ``in_place`` only if nothing reads the directory until this call succeeds.
    It writes new files directly, avoiding renames, which serialize tasks within a directory.
    """
    open_output = _write_in_place if in_place else replacing

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                uri = file_uri(folder, row["market"], row["file_name"])
                with open_output(uri) as stream:
                    for chunk in (
                        read_chunks(row["path"]) if "path" in row else [row["content"]]
                    ):
                        stream.write(chunk)
                if row.get("micros") is not None and (path := get_local_path(uri)):
                    os.utime(path, ns=(1_000 * row["micros"],) * 2)
            yield batch.select(list(FILE))

    columns = [*FILE, "content" if "content" in files_df.columns else "path"]
    if "landed_at" in files_df.columns:
        columns.append(F.unix_micros("landed_at").alias("micros"))
    discard(
        files_df.select(*columns).mapInArrow(
            write_partition, "market string, file_name string"
        )
    )
