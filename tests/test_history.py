"""Tests for storing and merging history in the Parquet store and in legacy CSV files."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candleflow.functions.barriers import BarrierGrid
from candleflow.operators.labels import with_provisional_flag
from candleflow.operators.merge import replace_tail, compute_restatements
from candleflow.plans import merge
from candleflow.schema import CSV_COLUMNS, TIME_COLUMN
from candleflow.sources import banner_csv, files
from candleflow.sources.store import Store
from tests.builders import (
    at,
    make_hourly_row,
    snapshot,
    corrupt_partitions,
    table,
    written_to,
)
from tests.compare import assert_tables_equal, records

OLD, NEW = 1.0, 2.0


def make_history(spark, *symbols):
    rows = [
        make_hourly_row(at(hour), OLD, symbol)
        for symbol in symbols
        for hour in (3, 1, 5, 0, 4, 2)
    ]
    return table(spark, "hourly_history", rows)


def batch(spark, hours, symbol="AAA-USDT", staged=99):
    rows = [
        make_hourly_row(at(hour), NEW, symbol, staged_at=at(staged)) for hour in hours
    ]
    return table(spark, "staged_bars", rows)


def collect_closes(df, symbol="AAA-USDT"):
    return [
        (row[TIME_COLUMN].hour, row["close"])
        for row in records(df, TIME_COLUMN)
        if row["symbol"] == symbol
    ]


def expected_closes(old_hours, new_hours):
    return [(hour, OLD) for hour in old_hours] + [(hour, NEW) for hour in new_hours]


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.replace(make_history(spark, "AAA-USDT", "007"))
    return seeded_store


@pytest.mark.parametrize(
    ("new", "kept"),
    [(range(3, 8), range(3)), (range(2, 4), range(2)), (range(8, 10), range(6))],
)
def test_batch_replaces_history_from_its_first_hour(spark, new, kept):
    merged_df = replace_tail(make_history(spark, "AAA-USDT"), batch(spark, new))
    assert collect_closes(merged_df) == expected_closes(kept, new)


def test_merge_is_idempotent_and_rewrites_only_affected_series(spark, store, workspace):
    for _ in range(2):
        with written_to(store) as written_rows:
            [report] = records(
                merge.merge_into_store(batch(spark, [3, 4]), store, workspace.audit)
            )
        assert (report["symbol"], report["last_hour"]) == ("AAA-USDT", at(4))
        assert collect_closes(store.read()) == expected_closes(range(3), [3, 4])
        assert {row["symbol"] for row in written_rows} == {"AAA-USDT"}
    assert [
        row.stop_3_6 for row in store.read().filter("symbol = '007'").collect()
    ] == [None] * 6
    assert compute_restatements(
        store.read(), batch(spark, [3, 4]), "stop_3_3"
    ).isEmpty()
    assert store.expire() == []
    assert len(files.list_subfolders(f"{store.folder}/writes")) == 2


def test_incremental_merge_rewrites_only_tail_of_long_history(
    spark, tmp_path, workspace
):
    store = Store(spark, str(tmp_path / "long"))
    num_hours = 3 * 365 * 24
    store.replace(
        table(
            spark,
            "hourly_history",
            [make_hourly_row(at(hour)) for hour in range(num_hours)],
        )
    )
    with written_to(store) as written_rows:
        batch_df = batch(spark, range(num_hours - 12, num_hours + 12))
        [report] = records(merge.merge_into_store(batch_df, store, workspace.audit))
    assert report["stored_hours"] == store.read().count() == num_hours + 12
    assert sum(row["close"] == NEW for row in written_rows) == 24
    assert len(written_rows) <= (store.chunk_days + 1) * 24


def test_merge_spans_partitions_and_gaps(spark, store):
    def collect_stored_hours():
        return [
            (row[TIME_COLUMN] - at()).total_seconds() / 3_600
            for row in records(read_series(), TIME_COLUMN)
        ]

    def read_series():
        return store.read().filter("symbol = 'AAA-USDT'")

    merge.merge_tails(batch(spark, [4, 2_010, 5_000], staged=2), store)
    # An older batch arrives late and falls within a gap in the newer batch.
    merge.merge_tails(batch(spark, [2_009], staged=1), store)
    assert collect_stored_hours() == [0, 1, 2, 3, 4, 2_010, 5_000]
    merge.merge_tails(batch(spark, [1_000], staged=3), store)
    assert collect_stored_hours() == [0, 1, 2, 3, 4, 1_000]


def test_series_is_sorted_on_write_and_read_with_partition_pruning(spark, store):
    with written_to(store) as written_rows:
        store.replace(make_history(spark, "007"))
    assert [row[TIME_COLUMN].hour for row in written_rows] == list(range(6))
    corrupt_partitions(store, "symbol = '007'")
    assert_tables_equal(
        store.read_series(batch(spark, [1])), make_history(spark, "AAA-USDT")
    )


def test_failed_write_leaves_store_unchanged(spark, store):
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            store.read().withColumn(
                "close", F.raise_error("made-up failure").cast("double")
            )
        )
    assert_tables_equal(store.read(), make_history(spark, "AAA-USDT", "007"))


def test_interruption_before_commit_loses_no_data(spark, store, workspace, monkeypatch):
    def interrupt(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_new", interrupt)
        merge.merge_into_store(batch(spark, [3, 4]), store, workspace.audit)
    assert_tables_equal(store.read(), make_history(spark, "AAA-USDT", "007"))
    merge.merge_into_store(batch(spark, [3, 4]), store, workspace.audit)
    assert collect_closes(store.read()) == expected_closes(range(3), [3, 4])


def test_in_place_relabel_preserves_values_and_existing_labels(spark, store):
    merge.relabel(store.read(), store, BarrierGrid((0.025,), (-0.5,), horizon=2))
    original_df = make_history(spark, "AAA-USDT", "007")
    assert_tables_equal(store.read().select(*original_df.columns), original_df)
    assert (
        with_provisional_flag(store.read(), 2)
        .filter("stop_2p5_50 = 0 AND provisional")
        .count()
        == 4
    )
    merge.merge_tails(batch(spark, [6]), store)
    assert collect_closes(
        with_provisional_flag(store.read(), 2).filter("provisional")
    ) == expected_closes([5], [6])


def test_doubles_round_trip_through_export_and_import(spark, tmp_path, workspace):
    values = [
        0.1 + 0.2,
        1 / 3,
        5e-324,
        2e23,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [
        make_hourly_row(at(hour), close=value, stop_3_3=None)
        for hour, value in enumerate(values)
    ]
    original_df = table(spark, "hourly_history", rows)
    banner_csv.export_history(original_df, str(tmp_path / "files"))
    imported_store = Store(spark, str(tmp_path / "imported"))
    merge.import_files(str(tmp_path / "files"), imported_store, workspace.audit)
    assert_tables_equal(imported_store.read(), original_df)


def test_file_merge_preserves_existing_labels_and_quarantines_corrupt_data(
    spark, tmp_path, workspace
):
    folder = tmp_path / "files"
    banner_csv.export_history(make_history(spark, "BBB-USDT"), str(folder))
    unaffected_files = snapshot(folder)
    banner_csv.export_history(make_history(spark, "AAA-USDT"), str(folder))
    # Simulate corruption: a truncated last line and a file that is not valid GBK.
    with open(folder / "spot/AAA-USDT.csv", "ab") as file:
        file.write(b"2024-01-01 06:00:00,1")
    (folder / "spot/CCC-USDT.csv").write_bytes(b"\xff\xff")
    workspace.staging.write(batch(spark, [3, 4]).union(batch(spark, [1], "CCC-USDT")))

    write_results = records(
        merge.merge_into_files(workspace, str(folder), ["spot"], banner="行情 ☃"),
        "file_name",
    )
    content = (folder / "spot/AAA-USDT.csv").read_bytes()
    banner, header, *lines = content.decode("gbk").splitlines()
    assert banner == "行情 ?"
    assert header.split(",") == [
        *CSV_COLUMNS,
        "stop[0.03_-0.03]",
        "stop[0.06_-0.03]",
        "stop[0.03_-0.06]",
    ]
    assert [line[:19] for line in lines] == [str(at(hour)) for hour in range(5)]
    assert lines[0].endswith(",0,1,") and lines[-1].endswith(",0,,-1")
    assert (write_results[0]["last_time"], write_results[0]["size_bytes"]) == (
        str(at(4)),
        len(content),
    )
    assert unaffected_files.items() <= snapshot(folder).items()
    reasons = {row.reason for row in workspace.audit.read("history_rejects").collect()}
    assert reasons == {"field_count", "undecodable"}
    assert (
        Path(workspace.path("unreadable_history/spot/CCC-USDT.csv")).read_bytes()
        == b"\xff\xff"
    )

    merge.merge_into_files(workspace, str(folder), banner="行情 ☃")
    assert (folder / "spot/AAA-USDT.csv").read_bytes() == content


def write_file_with_custom_columns(folder):
    lines = [f" 0.10 ,{at(hour)},1.50,1,0,2" for hour in range(4)]
    header = (
        f"funding_rate,{TIME_COLUMN},close,stop[manual],stop[0.1_-0.1],stop[0.2_-0.2]"
    )
    files.write_bytes(
        f"{folder}/spot/AAA-USDT.csv", "\n".join(["banner", header, *lines]).encode()
    )
    return header, lines


def test_file_merge_preserves_existing_columns_and_raw_line_text(
    spark, tmp_path, workspace
):
    old_header, old_lines = write_file_with_custom_columns(tmp_path)
    for hours in ([3, 4], [4, 5]):
        workspace.staging.write(batch(spark, hours, staged=hours[0]))
        merge.merge_into_files(workspace, str(tmp_path))
    _, header, *lines = (tmp_path / "spot/AAA-USDT.csv").read_text("gbk").splitlines()
    assert header.startswith(old_header) and set(CSV_COLUMNS) <= set(header.split(","))
    assert {line.count(",") for line in lines} == {header.count(",")}
    assert [line.rstrip(",") for line in lines[:3]] == old_lines[:3]
    assert [line.split(",")[:4] for line in lines[3:]] == [
        ["", str(at(hour)), "2.0", ""] for hour in (3, 4, 5)
    ]


def test_columns_outside_store_schema_round_trip_through_import_and_export(
    spark, tmp_path, workspace
):
    source_dir = str(tmp_path / "before")
    export_dir = str(tmp_path / "after")
    write_file_with_custom_columns(source_dir)
    store = Store(spark, str(tmp_path / "store"))
    merge.import_files(source_dir, store, workspace.audit, label_columns=1)
    row = store.read().first()
    assert row.stop_10_10 == 0
    assert row.other_fields == {
        "funding_rate": " 0.10 ",
        "stop[manual]": "1",
        "stop[0.2_-0.2]": "2",
    }

    merge.export_files(store.read(), export_dir, workspace.audit)
    serialized_cols = list(map(banner_csv.joined_fields, ("labels", "other_fields")))
    assert_tables_equal(
        *(
            banner_csv.read_history_files(spark, folder).select(
                TIME_COLUMN, "close", *serialized_cols
            )
            for folder in (export_dir, source_dir)
        )
    )


def test_export_skips_and_reports_series_with_invalid_file_name(
    spark, tmp_path, workspace
):
    history_df = make_history(spark, "AAA-USDT", "X" * 300)
    write_results_df = merge.export_files(
        history_df, str(tmp_path / "files"), workspace.audit
    )
    assert [row.file_name for row in write_results_df.collect()] == ["AAA-USDT.csv"]
    [skipped] = workspace.audit.read("skipped_series").collect()
    assert (skipped.symbol, skipped.reason) == ("X" * 300, "bad_name")


def test_series_layout_includes_only_labels_from_its_own_batches(spark, workspace):
    workspace.staging.write(batch(spark, [1]).drop("stop_3_6"))
    workspace.staging.write(batch(spark, [1], "BBB-USDT").drop("stop_3_3", "stop_3_6"))
    workspace.staging.write(batch(spark, []))
    labels_by_symbol = {
        row.symbol: row.label_names for row in workspace.staging.layouts().collect()
    }
    assert labels_by_symbol == {"AAA-USDT": ["stop[0.03_-0.03]"], "BBB-USDT": []}


def test_store_rejects_unmanaged_folders_and_column_type_changes(
    spark, store, tmp_path
):
    unmanaged_dir = tmp_path / "foreign"
    (unmanaged_dir / "market=spot").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        Store(spark, str(unmanaged_dir)).replace(make_history(spark, "AAA-USDT"))
    with pytest.raises(TypeError, match="close"):
        store.replace(store.read().withColumn("close", F.lit("text")))


def test_file_merge_does_not_checkpoint_staged_bars(
    spark, workspace, tmp_path, monkeypatch
):
    checkpointed_columns = []
    original_checkpoint = merge.checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(merge, "checkpoint", spy_checkpoint)
    workspace.staging.write(batch(spark, [3, 4]))
    [write_result] = merge.merge_into_files(
        workspace, str(tmp_path / "files")
    ).collect()
    assert write_result.data_rows == 2 and TIME_COLUMN not in checkpointed_columns
