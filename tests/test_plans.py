"""Tests for the structure of the physical plans, which determines how the jobs scale."""

import re

import pytest

from candleflow import runtime
from candleflow.operators import labels, merge, minutes, resample
from candleflow.queries import history as history_queries
from candleflow.queries import inputs
from candleflow.queries import labels as label_queries
from candleflow.queries import minutes as minute_queries
from candleflow.queries import research as research_queries
from candleflow.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_hourly_resample_shuffles_and_sorts_minutes_once(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def spy_checkpoint(df):
        plans.append(plan_of(df))
        return runtime.checkpoint(df)

    monkeypatch.setattr(resample, "checkpoint", spy_checkpoint)
    hourly_df = resample.hourly_bars(inputs.minutes(spark, awkward_dir))
    [agg_plan] = plans
    assert [
        extract_operators(agg_plan).count(name) for name in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert re.search(
        r"hashpartitioning\(symbol#\d+, market#\d+, minute_block", agg_plan
    )
    assert "GreaterThanOrEqual(open_time" in agg_plan and "landed_at" not in agg_plan
    full_plan = agg_plan + plan_of(labels.with_grid_labels(hourly_df, has_holes=False))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", full_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "dense_minutes",
        "minute_vwap",
        "gap_report",
        "realized_volatility",
        "turnover_bars",
    ],
)
def test_block_aggregates_reuse_single_scan_and_exchange(
    spark, awkward_dir, plan_of, name
):
    df = getattr(minute_queries, name)(spark, awkward_dir)
    df.toArrow()
    final_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert [final_plan.count(node) for node in ("Scan parquet", "ReusedExchange")] == [
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("query", "sides"),
    [
        (label_queries.first_touch, 1),
        (label_queries.forward_excursions, 1),
        (minute_queries.price_spikes, 2),
    ],
)
def test_block_boundary_rows_reuse_single_scan_and_exchange(
    spark, awkward_dir, plan_of, query, sides
):
    df = query(spark, awkward_dir)
    df.toArrow()
    final_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert [final_plan.count(node) for node in ("Scan parquet", "ReusedExchange")] == [
        1,
        sides,
    ]
    assert "Exchange" not in final_plan.partition("Union")[0]


def add_skewed_duplicates(raw_df):
    hot_key_df = raw_df.filter("symbol = 'FARUSDT' AND line_no < 5000").limit(1)
    return raw_df.union(
        hot_key_df.selectExpr("*", "explode(sequence(1, 60000)) AS copy").drop("copy")
    )


def test_skewed_duplicates_are_partially_deduplicated_before_shuffle(
    spark, awkward_dir, plan_of
):
    raw_df = read_table(spark, awkward_dir, "minute_rows")
    cleaned_df = minutes.clean_minutes(add_skewed_duplicates(raw_df))
    assert re.search(r"row_number\(\), 1, Partial", plan_of(cleaned_df))
    assert cleaned_df.count() == minutes.clean_minutes(raw_df).count()


def test_dedup_query_applies_map_side_deduplication_in_single_scan(
    spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.delattr(minutes, "_has_crowded_day")
    plan = plan_of(minute_queries.dedup_minutes(spark, awkward_dir))
    assert [extract_operators(plan).count(name) for name in ("Scan", "Exchange")] == [
        1,
        1,
    ]
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_end_to_end_refresh_runs_fewer_than_70_jobs(spark, data_root):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "whole-refresh")
    try:
        runtime.discard(history_queries.refresh_markets(spark, f"{data_root}/sf0.01"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("whole-refresh"))
        < 70
    )


def test_small_result_is_coalesced_to_one_partition_before_join(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = runtime.checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(runtime, "checkpoint", spy_checkpoint)
    coalesced_df = runtime.checkpoint_and_coalesce(spark.range(50, numPartitions=20))
    assert checkpointed_dfs[-1].rdd.getNumPartitions() == 1
    assert (
        coalesced_df.join(spark.range(10).hint("broadcast"), "id", "left_anti").count()
        == 40
    )


def test_seeding_detects_duplicate_skew_without_extra_scan(
    spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.delattr(minutes, "_has_crowded_day")
    raw_df = read_table(spark, awkward_dir, "minute_rows")
    restart_points_df = merge.get_restart_points(
        inputs.read_history(spark, awkward_dir).limit(0)
    )
    baseline_df, skewed_df = (
        merge.build_seeded_minutes(
            minutes.to_valid_bars(df), minutes.delivery_priority(), restart_points_df
        )
        for df in (raw_df, add_skewed_duplicates(raw_df))
    )
    assert ["1, Partial" in plan_of(df) for df in (baseline_df, skewed_df)] == [
        False,
        True,
    ]
    assert skewed_df.count() == baseline_df.count()


@pytest.mark.parametrize(
    "query",
    [
        label_queries.barrier_trades,
        label_queries.volatility_scaled_labels,
        research_queries.rolling_features,
        research_queries.spot_swap_basis,
    ],
)
def test_hourly_windows_share_one_shuffle_by_block(spark, awkward_dir, plan_of, query):
    [partition_keys] = re.findall(
        r"hashpartitioning\((.*?)\)", plan_of(query(spark, awkward_dir))
    )
    assert "hour_block" in partition_keys


def test_query_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(minute_queries.price_spikes(spark, awkward_dir))
    scanned_columns = set(
        re.findall(r"(\w+):\w", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "market",
        "symbol",
        "file_name",
        "line_no",
        "open_time",
        "close",
    }
