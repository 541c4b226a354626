"""Tests for download retries, checksum rechecks, quarantine and resume. Failures are simulated."""

import http.client
import sys
import urllib.error
import urllib.request
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark import cloudpickle

from candleflow.plans import markets
from candleflow.plans.acquire import acquire, get_remaining_archives
from candleflow.sources import files
from candleflow.sources.download import Fetcher, HttpSource, MirrorSource
from tests.builders import (
    BASE_URL,
    at,
    make_hourly_row,
    write_archive,
    make_sidecar,
    snapshot,
    table,
)
from tests.compare import records

cloudpickle.register_pickle_by_value(sys.modules[__package__])
CONTENT = b"archive bytes"


class FaultySource:
    """Fake download source that simulates a failure mode based on the file name."""

    def __init__(self):
        self.tries = Counter()

    def pieces(self, market, file_name, url):
        assert url == f"{BASE_URL}/{file_name}"
        self.tries[file_name] += 1
        attempt = self.tries[file_name]
        if file_name in ("absent.zip", "lonely.zip.CHECKSUM"):
            raise FileNotFoundError(url)
        if file_name == "down.zip" or (file_name.startswith("flaky") and attempt < 3):
            yield CONTENT[:5]
            raise ConnectionError(url)
        if file_name.endswith(".CHECKSUM"):
            yield make_sidecar(file_name, CONTENT).encode()
            return
        is_corrupt = file_name == "damaged.zip" or (
            file_name == "healing.zip" and attempt < 4
        )
        yield from (CONTENT[:5], b"damaged" if is_corrupt else CONTENT[5:])


def make_manifest(spark, *symbols, market="spot"):
    rows = [
        {
            "market": market,
            "symbol": symbol,
            "file_name": f"{symbol}.zip",
            "url": f"{BASE_URL}/{symbol}.zip",
            "checksum_url": f"{BASE_URL}/{symbol}.zip.CHECKSUM",
        }
        for symbol in symbols
    ]
    return table(spark, ", ".join(f"{column} STRING" for column in rows[0]), rows)


def list_file_stems(directory, pattern="*.zip"):
    return sorted(path.stem for path in Path(directory).rglob(pattern))


def test_failure_modes_produce_expected_outcomes_and_audit_events(spark, workspace):
    expected = {
        "fine": ("success", 1, "match", 1),
        "flaky": ("success", 3, "match", 1),
        "healing": ("success", 1, "match", 4),
        "damaged": ("success", 1, "mismatch", 10),
        "lonely": ("success", 1, "no_sidecar", 10),
        "absent": ("Not_Found", -1, None, 0),
        "down": ("failed", 10, None, 0),
    }
    fetcher = Fetcher(FaultySource(), pause_seconds=0)
    outcomes = acquire(make_manifest(spark, *expected), fetcher, workspace).collect()
    assert {
        row.symbol: (row.status, row.attempts, row.verdict, row.checks)
        for row in outcomes
    } == expected

    assert list_file_stems(workspace.landing) == ["fine", "flaky", "healing"]
    assert list_file_stems(workspace.held) == ["damaged", "lonely"]
    assert list_file_stems(workspace.root, "*.part") == []
    assert Path(workspace.landing, "spot", "healing.zip").read_bytes() == CONTENT
    events = workspace.audit.read("download_events").collect()
    assert {(row.symbol, row.event) for row in events} == {
        ("flaky", "retried"),
        ("flaky", "sidecar_retried"),
        ("healing", "rechecked"),
        ("damaged", "rechecked"),
        ("lonely", "rechecked"),
        ("down", "failed"),
    }


def test_restart_downloads_only_unverified_archives(spark, workspace):
    write_archive(workspace.landing, "down.zip", CONTENT)
    verified_files = snapshot(workspace.landing)
    write_archive(
        workspace.landing, "cut.zip", b"arch", sidecar=make_sidecar("cut.zip", CONTENT)
    )
    manifest_df = make_manifest(spark, "cut", "down", "new").union(
        make_manifest(spark, "other", market="swap")
    )

    outcomes = acquire(
        manifest_df, Fetcher(FaultySource()), workspace, markets=["spot"]
    ).collect()
    assert sorted((row.symbol, row.attempts, row.verdict) for row in outcomes) == [
        ("cut", 1, "match"),
        ("down", 0, "match"),
        ("new", 1, "match"),
    ]
    assert verified_files.items() <= snapshot(workspace.landing).items()


def test_rejects_path_traversal_in_file_name(tmp_path):
    write_archive(tmp_path, "a.zip", CONTENT, "swap")
    write_archive(tmp_path, "b.zip", CONTENT, "spot")
    fetcher = Fetcher(MirrorSource(str(tmp_path)))
    assert fetcher.download("spot", "../swap/a.zip", "").status == "Not_Found"


@pytest.mark.parametrize(
    ("error", "outcome"),
    [
        (
            urllib.error.HTTPError(BASE_URL, 404, "Not Found", None, None),
            ("Not_Found", -1),
        ),
        (
            urllib.error.HTTPError(BASE_URL, 503, "Unavailable", None, None),
            ("failed", 10),
        ),
        (http.client.IncompleteRead(b"arch"), ("failed", 10)),
        (TimeoutError(), ("failed", 10)),
    ],
)
def test_retries_http_errors_except_not_found(monkeypatch, error, outcome):
    def raise_error(*_args, **_kwargs):
        raise error

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_error)
    assert (
        Fetcher(HttpSource(), pause_seconds=0).download("spot", "a.zip", BASE_URL)[:2]
        == outcome
    )


def test_market_settings_checks_whether_last_month_is_published(spark, tmp_path):
    write_archive(
        tmp_path / "spot/monthly/klines/BTCUSDT",
        "BTCUSDT-1m-2023-12.zip",
        CONTENT,
        "1m",
    )
    base_urls = {market: (tmp_path / market).as_uri() for market in ("spot", "swap")}
    settings_df = markets.market_settings(
        spark, base_urls, date(2024, 1, 31), Fetcher(HttpSource())
    )
    assert [row["last_month_published"] for row in records(settings_df, "market")] == [
        True,
        False,
    ]


def test_restart_does_not_open_staged_or_unplanned_archives(
    spark, workspace, monkeypatch
):
    for name in ("staged", "unplanned", "landed"):
        write_archive(workspace.landing, f"{name}.zip", CONTENT)
    staged_rows = [make_hourly_row(at(), symbol="staged", staged_at=at())]
    workspace.staging.write(table(spark, "staged_bars", staged_rows))
    original_open = files.File.open

    def guarded_open(file):
        assert "staged.zip" not in file.path and "unplanned.zip" not in file.path
        return original_open(file)

    monkeypatch.setattr(files.File, "open", guarded_open)
    remaining_df = get_remaining_archives(
        make_manifest(spark, "staged", "landed", "missing"), workspace
    )
    assert [(row.symbol, row.reason) for row in remaining_df.collect()] == [
        ("missing", "absent")
    ]
    with pytest.raises(Exception, match="AssertionError"):
        get_remaining_archives(make_manifest(spark, "unplanned"), workspace).collect()


def test_invalid_file_names_are_logged_without_failing_the_run(spark, workspace):
    manifest_df = make_manifest(spark, "x" * 300, "a/b", "fine")
    outcomes = records(
        acquire(manifest_df, Fetcher(FaultySource()), workspace), "symbol"
    )
    assert [row["status"] for row in outcomes] == ["Not_Found", "success", "Not_Found"]
    events = workspace.audit.read("download_events").collect()
    assert [row.event for row in events] == ["bad_name"] * 2
