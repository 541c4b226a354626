"""Tests for the staging area: one file per batch, located without listing series directories."""

import json
import math
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from candleflow.runtime import default_setting
from candleflow.schema import CSV_COLUMNS, SERIES_KEY, TIME_COLUMN
from candleflow.sources import files
from tests.builders import at, make_hourly_row, table
from tests.compare import assert_tables_equal, records


def make_staged_batches(spark, *rows):
    return table(spark, "staged_bars", [{"staged_at": at(99), **row} for row in rows])


def test_special_symbols_and_values_round_trip(spark, workspace):
    # Synthetic symbols that are unsafe as directory names or CSV fields without escaping.
    staged_df = make_staged_batches(
        spark,
        *(
            make_hourly_row(at(), symbol=symbol)
            for symbol in ("007", "../é", 'a,"b"\n', " x=%41 ", "")
        ),
        make_hourly_row(
            at(), open=math.nan, high=math.inf, low=-math.inf, close=None, volume=5e-324
        ),
        make_hourly_row(at(20_000), 1 / 3, trade_num=2**63 - 1),
        make_hourly_row(at(), staged_at=at(100)),
    )
    workspace.staging.write(staged_df)
    assert_tables_equal(workspace.staging.read().select(*staged_df.columns), staged_df)


def test_read_ignores_untracked_files_and_fails_on_malformed_line(spark, workspace):
    workspace.staging.write(
        make_staged_batches(spark, make_hourly_row(at()), make_hourly_row(at(1)))
    )
    [path] = Path(workspace.staging.folder).rglob("*.csv")
    assert path.parent.name == "series=AAA-USDT"
    path.with_name("stray.csv").write_bytes(path.read_bytes())
    assert workspace.staging.read().count() == 2

    # Append a synthetic line with too few fields.
    path.write_text(path.read_text() + "1,2,3\n")
    with pytest.raises(PythonException, match="columns"):
        workspace.staging.read().collect()


def test_write_without_file_manifest_is_readable(spark, workspace):
    write_dir = f"{workspace.staging.folder}/earlier"
    csv_text = f"{','.join(CSV_COLUMNS)},stop[0.03_-0.03]\n{at(1)},1,1,1,1,1,1,1,1,1,007,1,1,-1\n"
    files.write_bytes(
        f"{write_dir}/market=spot/batch=0/series=007/part-0.csv", csv_text.encode()
    )
    spark.sql("SELECT 'spot' AS market, '007' AS symbol").write.parquet(
        f"{write_dir}/_index/series"
    )
    files.write_bytes(
        f"{write_dir}/_labels.json", json.dumps(["stop[0.03_-0.03]"]).encode()
    )

    [row] = records(workspace.staging.read())
    assert (row["market"], row["symbol"], row[TIME_COLUMN], row["stop_3_3"]) == (
        "spot",
        "007",
        at(1),
        -1,
    )
    assert [row.symbol for row in workspace.staging.finished_series().collect()] == [
        "007"
    ]


def test_read_prunes_unrequested_columns(spark, workspace, capsys):
    staged_df = make_staged_batches(
        spark, make_hourly_row(at()), make_hourly_row(at(1), 7.0)
    )
    workspace.staging.write(staged_df)
    pruned_df = workspace.staging.read(values=["quote_volume"])
    assert_tables_equal(
        pruned_df,
        staged_df.select(*SERIES_KEY, "staged_at", TIME_COLUMN, "quote_volume"),
    )
    pruned_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "quote_volume" in plan and "trade_num" not in plan and "stop[" not in plan


def test_file_spanning_multiple_arrow_batches_is_written_completely(spark, workspace):
    rows = (
        make_hourly_row(at(hour), symbol=f"S{size}")
        for size in range(20)
        for hour in range(size)
    )
    staged_df = make_staged_batches(
        spark,
        *rows,
        make_hourly_row(at(), market=None),
        make_hourly_row(at(1), market=None),
    )
    with default_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 500):
        workspace.staging.write(staged_df)
    assert_tables_equal(workspace.staging.read().select(*staged_df.columns), staged_df)
