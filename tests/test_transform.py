"""Tests for the transform stage: staged output, skipped data and restart behavior."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candleflow.functions.barriers import BarrierGrid
from candleflow.plans import transform as transform_plan
from candleflow.plans.acquire import acquire
from candleflow.plans.transform import transform
from candleflow.schema import CSV_COLUMNS, TIME_COLUMN
from candleflow.sources import archives, files
from candleflow.sources.download import Fetcher, MirrorSource
from tests.builders import (
    make_archive,
    at,
    make_hourly_row,
    to_epoch_millis,
    minute_row,
    write_archive,
    snapshot,
    table,
    make_zip,
)
from tests.compare import records

THREE_HOUR_ARCHIVE = make_archive([minute_row(at(2)), minute_row(at())])


def land(workspace, base_asset, content=THREE_HOUR_ARCHIVE, market="spot", day="01"):
    write_archive(
        workspace.landing, f"{base_asset}USDT-1m-2024-01-{day}.zip", content, market
    )


def collect_states(report_df):
    return {row.symbol: row.state for row in report_df.collect()}


def test_staged_files_have_sorted_rows_and_headers_with_grid_labels(workspace):
    land(workspace, "AAA")
    land(workspace, "AAA", market="swap")
    land(workspace, "BAD")
    # Synthetic line with too few fields.
    land(workspace, "BAD", make_zip(("a.csv", "1,2,3")), day="02")
    landing_snapshot = snapshot(workspace.landing)

    report_df = transform(workspace, ["spot"], BarrierGrid((0.1, 2), (-0.05, -1)))
    assert collect_states(report_df) == {"AAA-USDT": "made", "BAD-USDT": "quarantined"}
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(workspace.staging.folder).rglob("*.csv"))
    ]
    label_columns = ["stop[0.1_-0.05]", "stop[0.1_-1]", "stop[2_-0.05]", "stop[2_-1]"]
    assert {part[0] for part in parts} == {",".join([*CSV_COLUMNS, *label_columns])}
    timestamps = [line[:19] for part in parts for line in part[1:]]
    assert timestamps == [str(at(hour)) for hour in range(3)]
    [reject] = workspace.audit.read("archive_rejects").collect()
    assert (reject.symbol, reject.reason, reject.line) == (
        "BADUSDT",
        "field_count",
        "1,2,3",
    )
    assert snapshot(workspace.landing) == landing_snapshot


def test_restart_keeps_committed_output_and_reprocesses_partial_writes(
    spark, workspace, monkeypatch
):
    def stage_symbol(symbol):
        workspace.staging.write(
            table(
                spark,
                "staged_bars",
                [make_hourly_row(at(), symbol=symbol, staged_at=at())],
            )
        )

    def raise_interrupted(*_args):
        raise InterruptedError

    stage_symbol("DONE-USDT")
    committed_snapshot = snapshot(workspace.staging.folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", raise_interrupted)
        stage_symbol("HALF-USDT")
    land(workspace, "DONE")
    land(workspace, "HALF")

    assert collect_states(transform(workspace, labels=False)) == {
        "DONE-USDT": "kept",
        "HALF-USDT": "made",
    }
    staged_df = workspace.staging.read()
    assert dict(staged_df.groupBy("symbol").count().collect()) == {
        "DONE-USDT": 1,
        "HALF-USDT": 3,
    }
    assert "stop_2_2" not in staged_df.columns
    restart_snapshot = snapshot(workspace.staging.folder)
    assert set(collect_states(transform(workspace, labels=False)).values()) == {"kept"}
    assert (
        committed_snapshot.items()
        <= restart_snapshot.items()
        <= snapshot(workspace.staging.folder).items()
    )
    assert workspace.staging.read().count() == 4


def test_large_archive_streams_in_chunks_and_fails_atomically(spark, monkeypatch):
    monkeypatch.setattr(files, "PIECE_BYTES", 16)
    monkeypatch.setattr(files, "BATCH_BYTES", 64)
    monkeypatch.setattr(archives, "HELD_BYTES", 16)
    lines = [f"é{i}" * (i % 3) for i in range(200)]
    payload = "\r\n".join(lines).encode()
    # The second archive's payload ends with a synthetic byte that is invalid UTF-8.
    contents = {
        "good.zip": make_zip(("a", payload)),
        "bad.zip": make_zip(("a", payload + b"\xff")),
    }
    archive_rows = [
        {"market": "spot", "file_name": name, "content": data}
        for name, data in contents.items()
    ]

    rejected_row, *valid_rows = records(
        archives.read_archive_lines(table(spark, "archive_files", archive_rows)),
        "file_name",
        "line_no",
    )
    assert (rejected_row["file_name"], rejected_row["reason"]) == (
        "bad.zip",
        "unreadable",
    )
    assert [(row["line_no"], row["line"]) for row in valid_rows] == [
        item for item in enumerate(lines, 1) if item[1]
    ]


def test_interruption_between_batches_keeps_completed_batches(workspace, monkeypatch):
    for i in range(6):
        land(workspace, f"S{i}")
    original_stage = transform_plan.stage

    def stage_then_interrupt(*args):
        original_stage(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(transform_plan, "WAVE_BYTES", 3 * len(THREE_HOUR_ARCHIVE))
        patch.setattr(transform_plan, "stage", stage_then_interrupt)
        transform(workspace, labels=False)
    assert set(collect_states(transform(workspace, labels=False)).values()) == {
        "kept",
        "made",
    }
    assert workspace.staging.read().count() == 6 * 3


def test_oversized_archive_is_split_across_partitions(spark, workspace, monkeypatch):
    monkeypatch.setattr(files, "PIECE_BYTES", 500)
    land(workspace, "AAA")
    land(
        workspace,
        "HOT",
        make_archive(minute_row(at(minutes=minute)) for minute in range(1_000)),
    )
    lines_df = archives.read_archive_lines(
        archives.list_archives(spark, workspace.landing)
    )
    partition_sizes = [
        row["count"]
        for row in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_002 and max(partition_sizes) < 300


def test_series_is_quarantined_until_failed_archive_is_refetched(
    spark, workspace, tmp_path
):
    mirror_dir = tmp_path / "mirror"
    file_names = [f"AAAUSDT-1m-2024-01-0{day}.zip" for day in (1, 2)]
    plan_rows = [
        {"market": "spot", "symbol": "AAAUSDT", "file_name": name}
        for name in file_names
    ]
    schema = "market STRING, symbol STRING, file_name STRING, url STRING, checksum_url STRING"

    def fetch_and_transform():
        acquire(
            table(spark, schema, plan_rows),
            Fetcher(MirrorSource(str(mirror_dir))),
            workspace,
        )
        return collect_states(transform(workspace, labels=False))

    write_archive(mirror_dir, file_names[0], THREE_HOUR_ARCHIVE)
    # Use a dummy digest to force a checksum mismatch.
    write_archive(mirror_dir, file_names[1], THREE_HOUR_ARCHIVE, sidecar="0" * 64)
    assert fetch_and_transform() == {"AAA-USDT": "quarantined"}
    write_archive(mirror_dir, file_names[1], THREE_HOUR_ARCHIVE)
    assert fetch_and_transform() == {"AAA-USDT": "made"}


def test_microsecond_timestamps_require_explicit_unit(workspace):
    land(
        workspace,
        "AAA",
        make_archive([minute_row(at(5), open_time=to_epoch_millis(at(5)) * 1000)]),
    )
    assert collect_states(transform(workspace, labels=False)) == {
        "AAA-USDT": "quarantined"
    }
    assert collect_states(transform(workspace, labels=False, unit="us")) == {
        "AAA-USDT": "made"
    }
    assert [row[TIME_COLUMN] for row in records(workspace.staging.read())] == [at(5)]


def test_restart_finds_committed_batches_without_listing_their_directories(
    spark, workspace
):
    workspace.staging.write(
        table(spark, "staged_bars", [make_hourly_row(at(), staged_at=at())])
    )
    [path] = Path(workspace.staging.folder).rglob("*.csv")
    path.with_name("stray.csv").write_bytes(path.read_bytes())
    land(workspace, "AAA")
    [row] = transform_plan.with_staged_stats(
        transform(workspace, labels=False), workspace
    ).collect()
    assert (row.state, row.hours) == ("kept", 1)


def test_parse_lines_codegen_stays_under_jit_method_size_limit(spark, capsys):
    archive_rows = [
        {"market": "spot", "file_name": "AAAUSDT.zip", "content": THREE_HOUR_ARCHIVE}
    ]
    lines_df = archives.read_archive_lines(table(spark, "archive_files", archive_rows))
    archives.parse_lines(lines_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8_000


def test_only_decimal_numbers_that_fit_their_type_are_accepted(spark):
    # Synthetic (open price, trade count) strings mapped to their expected parsed values.
    valid_cases = {("1.", "007"): (1, 7), (".5", ""): (0.5, None), ("", "1"): (None, 1)}
    valid_cases |= {("+1e3", "-2"): (1_000, -2)}
    invalid_cases = [
        (price, "1")
        for price in (".", "1.2.3", "..1", "1d", " 1", "NaN", "1e999", "9" * 400)
    ]
    invalid_cases += [("1", count) for count in ("1.0", "1.", "1e3", "9" * 19)]
    csv_text = "\n".join(
        f"{to_epoch_millis(at())},{price},1,1,1,1,1,1,{count},1,1,0"
        for price, count in [*valid_cases, *invalid_cases]
    )
    archive_rows = [
        {
            "market": "spot",
            "file_name": "AAAUSDT.zip",
            "content": make_zip(("a", csv_text)),
        }
    ]

    lines_df = archives.read_archive_lines(table(spark, "archive_files", archive_rows))
    rows = records(archives.parse_lines(lines_df), "line_no")
    assert [row["reason"] for row in rows] == [None] * len(valid_cases) + [
        "bad_number"
    ] * len(invalid_cases)
    assert [(row["open"], row["count"]) for row in rows[: len(valid_cases)]] == list(
        valid_cases.values()
    )


def test_oversized_archive_gets_only_its_share_of_partitions(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(files, "PIECE_BYTES", 500)
    monkeypatch.setattr(files, "task_count", lambda _spark: 40)
    for i in range(100):
        land(workspace, f"S{i}")
    land(
        workspace,
        "HOT",
        make_archive(minute_row(at(minutes=minute)) for minute in range(100)),
    )
    lines_df = archives.read_archive_lines(
        archives.list_archives(spark, workspace.landing)
    )
    assert lines_df.rdd.getNumPartitions() == 40 + spark.sparkContext.defaultParallelism
    assert lines_df.count() == 300
