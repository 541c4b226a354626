"""End-to-end pipeline tests through the library API and the CLI."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candleflow.cli import main
from candleflow.functions.barriers import BarrierGrid
from candleflow.operators.minutes import clean_minutes
from candleflow.operators.repair import upsert_repaired_hours
from candleflow.plans import refresh
from candleflow.plans.acquire import Selection
from candleflow.plans.merge import merge_tails
from candleflow.plans.repair import upsert_repairs_into_store
from candleflow.plans.transform import labelled_hours
from candleflow.plans.workspace import Workspace
from candleflow.schema import TIME_COLUMN
from candleflow.sources.download import Fetcher, MirrorSource
from candleflow.sources.store import Store
from tests.builders import (
    BASE_URL,
    make_archive,
    at,
    catalog,
    make_catalog_body,
    make_hourly_row,
    minute_row,
    write_archive,
    settings,
    snapshot,
    corrupt_partitions,
    table,
    written_to,
)
from tests.compare import to_normalized_arrow, assert_tables_equal, records

RECIPE = refresh.Recipe(BarrierGrid((0.02, 0.05), (-0.03,)))


def test_incremental_refreshes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(5)
    minutes = sorted(rng.sample(range(7 * 1_440), 90))
    rows = [
        minute_row(at(minutes=minute), rng.randint(385, 415) / 4) for minute in minutes
    ]
    store = Store(spark, str(tmp_path / "store"))
    for row_count in (60, 90):
        workspace = Workspace(spark, str(tmp_path / f"run{row_count}"))
        refresh.refresh_from_minutes(
            table(spark, "minute_rows", rows[:row_count]),
            store,
            workspace,
            recipe=RECIPE,
        )

    assert store.read().select("staged_at").distinct().count() == 2
    rebuilt_df = labelled_hours(
        clean_minutes(table(spark, "minute_rows", rows)), RECIPE.grid
    )
    assert_tables_equal(store.read().select(*rebuilt_df.columns), rebuilt_df)


def test_failed_run_leaves_store_unchanged_and_restart_skips_completed_work(
    spark, workspace, tmp_path, monkeypatch
):
    mirror = tmp_path / "mirror"
    base_assets = ["GOOD", "UNVERIFIED", "FAULTY", "GONE", "STALE"]
    daily_archive = make_archive([minute_row(at(4 * 24, 30))])
    for asset in base_assets[:3]:
        write_archive(mirror, f"{asset}USDT-1m-2024-01-05.zip", daily_archive)
    # Synthetic faults: a checksum mismatch, an invalid ZIP file, and rows from the wrong day.
    write_archive(
        mirror, "UNVERIFIEDUSDT-1m-2024-01-04.zip", daily_archive, sidecar="0" * 64
    )
    write_archive(mirror, "FAULTYUSDT-1m-2024-01-04.zip", b"not a zip")
    write_archive(
        mirror, "STALEUSDT-1m-2024-01-04.zip", make_archive([minute_row(at())])
    )
    store = Store(spark, str(tmp_path / "store"))
    stored_rows = [
        make_hourly_row(at(hour), symbol=f"{asset}-USDT")
        for asset in base_assets
        for hour in range(96)
    ]
    store.replace(table(spark, "hourly_history", stored_rows))
    initial_snapshot = snapshot(store.folder) | snapshot(mirror)

    def run_refresh():
        catalog_df = catalog(spark, [f"{asset}USDT" for asset in base_assets])
        upstream = refresh.Upstream(
            catalog_df, settings(spark), Fetcher(MirrorSource(str(mirror)))
        )
        return refresh.refresh_from_source(upstream, store, workspace, recipe=RECIPE)

    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "merge_into_store", raise_interrupted)
        run_refresh()
    assert snapshot(store.folder) | snapshot(mirror) == initial_snapshot
    assert {
        row.symbol: row.reason
        for row in workspace.audit.read("skipped_series").collect()
    } == {
        "UNVERIFIED-USDT": "mismatch",
        "FAULTY-USDT": "unreadable",
        "GONE-USDT": "no_archives",
        "STALE-USDT": "no_minutes",
    }

    landing_snapshot = snapshot(workspace.landing)
    with written_to(store) as written_rows:
        report = records(run_refresh())
    assert [(row["symbol"], row["last_hour"]) for row in report] == [
        ("GOOD-USDT", at(96))
    ]
    assert snapshot(workspace.landing) == landing_snapshot
    assert workspace.staging.read().select("staged_at").distinct().count() == 1
    refreshed_rows = records(store.read().filter("symbol = 'GOOD-USDT'"), TIME_COLUMN)
    assert [row["volume"] for row in refreshed_rows] == [2] * 24 + [0] * 72 + [2]
    assert {row["symbol"] for row in written_rows} == {"GOOD-USDT"}
    assert snapshot(mirror).items() <= initial_snapshot.items()


def make_january_mirror(mirror_dir, days, *symbols):
    """Write daily archives that each hold one row at 05:00 and return a fetcher for them."""
    for symbol in symbols:
        for day in days:
            content = make_archive([minute_row(at(24 * day - 19))])
            write_archive(mirror_dir, f"{symbol}-1m-2024-01-{day:02}.zip", content)
    return Fetcher(MirrorSource(str(mirror_dir)))


def test_sentinel_refresh_preserves_lagging_series_across_restart(
    spark, workspace, tmp_path
):
    stored_rows = [
        make_hourly_row(at(hour), symbol="LEAD-USDT") for hour in range(10 * 24)
    ]
    stored_rows += [
        make_hourly_row(at(hour), symbol="LAG-USDT") for hour in range(4 * 24)
    ]
    store = Store(spark, str(tmp_path / "store"))
    store.replace(table(spark, "hourly_history", stored_rows))
    fetcher = make_january_mirror(
        tmp_path / "mirror", range(1, 16), "LEADUSDT", "LAGUSDT"
    )

    # The first attempt merges only the sentinel, which advances its watermark to the 15th.
    for symbols in (["LEADUSDT"], ["LEADUSDT", "LAGUSDT"]):
        upstream = refresh.Upstream(
            catalog(spark, symbols), settings(spark, date(2024, 1, 16)), fetcher
        )
        selection = Selection(sentinels={"spot": "LEAD-USDT"})
        refresh.refresh_from_source(upstream, store, workspace, selection, RECIPE)

    lagging_df = store.read().filter("symbol = 'LAG-USDT'")
    original_df = table(spark, "hourly_history", stored_rows[10 * 24 :])
    assert_tables_equal(
        lagging_df.filter("staged_at IS NULL").select(*original_df.columns), original_df
    )
    new_hours = [
        row[TIME_COLUMN]
        for row in records(lagging_df.filter("staged_at IS NOT NULL"), TIME_COLUMN)
    ]
    assert new_hours == [at(hour) for hour in range(7 * 24 + 5, 14 * 24 + 6)]


def test_repair_is_incremental_idempotent_and_survives_later_merge(
    spark, workspace, tmp_path
):
    def merge_hours(hours, staged_hour):
        rows = [make_hourly_row(at(hour), staged_at=at(staged_hour)) for hour in hours]
        merge_tails(table(spark, "staged_bars", rows), store)

    store = Store(spark, str(tmp_path / "store"))
    merge_hours([hour for hour in range(2_000) if hour not in (53, 54)], staged_hour=1)
    make_january_mirror(tmp_path / "mirror", [2, 4], "AAAUSDT")
    # Synthetic fault: the daily archive is unreadable, forcing a fallback to the monthly one.
    write_archive(tmp_path / "mirror", "AAAUSDT-1m-2024-01-03.zip", b"not a zip")
    monthly_archive = make_archive(map(minute_row, [at(30), at(53), at(80)]))
    write_archive(tmp_path / "mirror", "AAAUSDT-1m-2024-01.zip", monthly_archive)

    source_args = [
        "--base-url",
        f"spot={BASE_URL}",
        "--mirror",
        str(tmp_path / "mirror"),
    ]
    repair_args = [
        "repair",
        "--workspace",
        workspace.root,
        "--store",
        store.folder,
        *source_args,
    ]
    with written_to(store) as written_rows:
        main([*repair_args, "--profits", "0.1", "--losses", "-0.1"])
    assert len(written_rows) <= store.chunk_days * 24
    downloaded_files = sorted(
        path.name for path in Path(workspace.landing, "spot").glob("*.zip")
    )
    assert downloaded_files == ["AAAUSDT-1m-2024-01-03.zip", "AAAUSDT-1m-2024-01.zip"]
    assert [
        row[TIME_COLUMN] for row in records(workspace.audit.read("unrepaired_hours"))
    ] == [at(54)]

    first_repair_df = store.read()
    main([*repair_args, "--profits", "0.1", "--losses", "-0.1"])
    assert_tables_equal(store.read(), first_repair_df)
    merge_hours([60], staged_hour=2)
    assert [
        row[TIME_COLUMN] for row in records(store.read().filter("is_repaired"))
    ] == [at(53)]


def test_repair_upsert_reads_only_nearby_partitions(spark, tmp_path):
    rng = random.Random(2)
    store = Store(spark, str(tmp_path / "store"))
    # Sparse data around the gaps makes the label horizon span several partitions.
    near_hours = [*range(9_000, 12_000, 50), *range(12_800, 16_000, 50)]
    far_hours = [*range(8_000), *range(17_000, 3 * 365 * 24)]

    def make_bars(hours):
        rows = [make_hourly_row(at(hour), rng.randint(385, 415) / 4) for hour in hours]
        return table(spark, "hourly_history", rows)

    for hours in (far_hours, near_hours):
        store.replace_parts(make_bars(hours))
    repaired_df = make_bars([12_400, 12_801]).drop("stop_3_3", "stop_6_3")
    is_near = F.col(TIME_COLUMN).between(at(8_500), at(16_500))
    expected = upsert_repaired_hours(store.read(), repaired_df, RECIPE.grid).drop(
        "is_restated"
    )
    expected = to_normalized_arrow(expected.filter(is_near))

    is_far = ~F.col("first_time").between(at(8_500), at(16_500))
    corrupt_partitions(store, is_far)
    with written_to(store) as written_rows:
        upsert_repairs_into_store(repaired_df, store, RECIPE.grid)
    assert len(written_rows) < 50
    upserted_df = store.read(store.parts().filter(~is_far)).fillna(
        {"is_repaired": False}
    )
    assert_tables_equal(upserted_df.select(*expected.column_names), expected)


def test_standalone_acquire_lookback_covers_label_horizon(spark, workspace, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.replace(table(spark, "hourly_history", [make_hourly_row(at(9 * 24))]))
    make_january_mirror(tmp_path / "mirror", range(1, 11), "AAAUSDT")
    (tmp_path / "catalog.json").write_text(make_catalog_body(["AAAUSDT"]))
    main(
        [
            *("acquire", "--workspace", workspace.root, "--store", store.folder),
            *("--base-url", f"spot={BASE_URL}", "--mirror", str(tmp_path / "mirror")),
            *("--catalog-url", f"spot={(tmp_path / 'catalog.json').as_uri()}"),
            *(
                "--catalogs",
                str(tmp_path / "catalogs"),
                "--as-of",
                "2024-01-11",
                "--horizon",
                "168",
            ),
        ]
    )
    assert (
        min(Path(workspace.landing, "spot").iterdir()).name
        == "AAAUSDT-1m-2024-01-02.zip"
    )


def test_cli_runs_stages_individually(spark, tmp_path, capsys):
    write_archive(
        tmp_path / "mirror",
        "AAAUSDT-1m-2024-01-01.zip",
        make_archive(map(minute_row, [at(), at(2)])),
    )
    (tmp_path / "catalog.json").write_text(make_catalog_body(["AAAUSDT", "BBBUSDT"]))
    workspace_args = ["--workspace", str(tmp_path / "run")]
    history_args = ["--history-files", str(tmp_path / "files")]
    store_args = ["--store", str(tmp_path / "store")]
    source_args = [
        *("--base-url", f"spot={BASE_URL}", "--mirror", str(tmp_path / "mirror")),
        *("--catalog-url", f"spot={(tmp_path / 'catalog.json').as_uri()}"),
        *(
            "--catalogs",
            str(tmp_path / "catalogs"),
            "--as-of",
            "2024-01-02",
            "--first-symbols",
            "1",
        ),
    ]
    main(["acquire", *workspace_args, *source_args, *history_args])
    main(["transform", *workspace_args, "--profits", "0.1", "--losses", "-0.1", "-1"])
    main(["merge", *workspace_args, *history_args])
    assert "2024-01-01 02:00:00" in capsys.readouterr().out

    main(["import", *workspace_args, *history_args, *store_args])
    main(["relabel", *store_args, "--profits", "0.2", "--losses", "-0.2"])
    main(["export", *history_args, *store_args, "--banner", "note"])
    banner, header, *lines = (
        Path(tmp_path, "files/spot/AAA-USDT.csv").read_text("gbk").splitlines()
    )
    assert (banner, len(lines)) == ("note", 3)
    assert header.endswith("avg_price_5m,stop[0.1_-0.1],stop[0.1_-1],stop[0.2_-0.2]")


def test_cli_runs_query(spark, data_root, tmp_path):
    main(
        [
            "query",
            "first_n_symbols",
            f"{data_root}/sf0.01",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
