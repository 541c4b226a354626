"""Tests that fetching and reading a file use bounded memory regardless of file size."""

import hashlib
import io
import tracemalloc
import urllib.request
import zipfile
from contextlib import contextmanager

import pytest

from candleflow.schema import TIME_COLUMN
from candleflow.sources import archives, banner_csv, files
from candleflow.sources.download import Fetcher, HttpSource, MirrorSource
from tests.builders import BASE_URL, at, csv_line, minute_row

LINE_COUNT = 500_000
TEXT = f"{csv_line(minute_row(at()))}\n" * LINE_COUNT


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Create an uncompressed ZIP archive of about 30 MB and its checksum file."""
    path = tmp_path_factory.mktemp("mirror") / "spot" / "large.zip"
    path.parent.mkdir()
    with zipfile.ZipFile(path, "w") as zip_file:
        zip_file.writestr("bars.csv", TEXT)
    path.with_suffix(".zip.CHECKSUM").write_text(
        hashlib.sha256(path.read_bytes()).hexdigest()
    )
    return path


@contextmanager
def little_memory():
    tracemalloc.start()
    try:
        yield
        assert (
            tracemalloc.get_traced_memory()[1] < 10 * files.PIECE_BYTES < len(TEXT) / 3
        )
    finally:
        tracemalloc.stop()


def count_lines(chunks):
    return sum(chunk.get("text", "").count("\n") for chunk in chunks)


@pytest.mark.parametrize("is_mirror", [True, False])
def test_fetch_uses_bounded_memory(archive, tmp_path, is_mirror):
    fetcher = Fetcher(
        MirrorSource(str(archive.parents[1])) if is_mirror else HttpSource()
    )
    urls = {"url": archive.as_uri(), "checksum_url": f"{archive.as_uri()}.CHECKSUM"}
    with little_memory():
        row = {"market": "spot", "file_name": archive.name, **urls}
        result = fetcher._land_one(row, str(tmp_path), str(tmp_path / "held"))
    assert result["digest"] == result["listed_digest"]
    assert (tmp_path / "spot" / archive.name).read_bytes() == archive.read_bytes()


def test_archive_verification_and_extraction_use_bounded_memory(archive, monkeypatch):
    monkeypatch.setattr(archives, "HELD_BYTES", files.PIECE_BYTES)
    with little_memory():
        assert (
            count_lines(archives._read_archive_chunks(files.File(str(archive)), True))
            == LINE_COUNT
        )


def test_history_file_decoding_uses_bounded_memory(tmp_path):
    (tmp_path / "large.csv").write_text(f"行情\n{TIME_COLUMN}\n{TEXT}", "gbk")
    with little_memory():
        assert (
            count_lines(
                banner_csv._read_file_chunks(files.File(f"{tmp_path}/large.csv"))
            )
            == LINE_COUNT
        )


def test_storage_error_propagates_instead_of_marking_archive_corrupt(archive):
    class FailingStream(io.FileIO):
        def readinto(self, buffer):
            raise ConnectionResetError("made-up failure")

    with FailingStream(archive) as stream, pytest.raises(files.StorageError):
        archives._unpack_archive(io.BufferedReader(files._RawReader(stream)))


def test_truncated_response_is_retried(monkeypatch):
    class TruncatedResponse(io.BytesIO):
        length = 3

    monkeypatch.setattr(
        urllib.request.OpenerDirector,
        "open",
        lambda *_, **__: TruncatedResponse(b"arch"),
    )
    assert (
        Fetcher(HttpSource(), pause_seconds=0).download("spot", "a", BASE_URL).attempts
        == 10
    )
