"""Tests for working directory resolution and single-file writes."""

import tempfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from candleflow import runtime
from candleflow.plans.workspace import Workspace
from candleflow.sources import files


@pytest.fixture
def cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    return session


def test_work_folders_are_unique_and_under_configured_directory(spark):
    base_dir = spark.conf.get(runtime.CHECKPOINT_SETTING, None) or tempfile.gettempdir()
    first, second = (runtime.new_work_folder(spark, "job") for _ in range(2))
    assert first != second
    assert urlparse(first).path.startswith(urlparse(base_dir).path)


def test_cluster_does_not_fall_back_to_local_folder(cluster):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(cluster)
    with pytest.raises(ValueError, match="full URI"):
        Workspace(cluster, "/data/run")
    assert Workspace(cluster, "hdfs://name/run").landing == "hdfs://name/run/landing"


def test_cluster_rejects_local_folder_not_shared_with_executors(
    spark, cluster, tmp_path
):
    cluster.sparkContext.defaultParallelism = 4
    cluster.sparkContext.getCheckpointDir.return_value = tmp_path.as_uri()
    with pytest.raises(ValueError, match="shared storage"):
        runtime.get_shared_folder(cluster)
    assert runtime._is_shared_mount(spark, tmp_path.as_uri())
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("prefix", ["", "file:", "file://", "mock://"])
def test_interrupted_write_leaves_existing_file_intact(tmp_path, prefix):
    folder = f"{prefix}{tmp_path}"
    target = files.file_uri(folder, "spot", "a %20b.csv")
    assert files.read_marker(target) is None
    files.write_bytes(target, b"old")
    with pytest.raises(InterruptedError), files.replacing(target) as stream:
        stream.write(b"ne")
        raise InterruptedError
    assert files.read_bytes(target) == b"old"
    assert files.list_subfolders(folder) == ["spot"]


@pytest.mark.parametrize("prefix", ["", "mock://"])
def test_at_most_one_concurrent_create_succeeds(tmp_path, prefix):
    def try_create(name, content):
        with suppress(FileExistsError):
            files.create_new(f"{prefix}{tmp_path}/{name}", content)
            return content

    assert [try_create("alone", content) for content in (b"a", b"b")] == [b"a", None]
    with ThreadPoolExecutor(4) as pool:
        for name in range(30):
            successful_writes = list(
                filter(None, pool.map(try_create, [name] * 4, (b"a", b"b", b"c", b"d")))
            )
            text = files.read_marker(f"{prefix}{tmp_path}/{name}")
            assert successful_writes == ([text.encode()] if text else [])


def test_removes_only_folders_created_by_this_process(tmp_path):
    owned_dir = files.generate_unique_name(str(tmp_path))
    external_dir = str(tmp_path / "foreign")
    for folder in (owned_dir, external_dir):
        files.write_bytes(f"{folder}/note", b"text")
    assert not files.remove_own(external_dir) and not files.remove_own(
        owned_dir, "..", "foreign"
    )
    assert files.remove_own(owned_dir)
    assert files.list_subfolders(str(tmp_path)) == ["foreign"]


def test_in_place_write_replaces_files_without_truncating(spark, tmp_path):
    def write_and_read_back(content):
        rows = [("spot", f"{index}.zip", content) for index in range(20)]
        files_df = spark.createDataFrame(
            rows, "market STRING, file_name STRING, content BINARY"
        )
        files.write_files(files_df, str(tmp_path), in_place=True)
        return [path.read_bytes() for path in (tmp_path / "spot").iterdir()]

    assert write_and_read_back(b"first") == [b"first"] * 20
    with (tmp_path / "spot" / "7.zip").open("rb") as reader:
        assert write_and_read_back(b"new") == [b"new"] * 20
        assert reader.read() == b"first"
