"""Check that results with tiny blocks or forced skew handling match full-series computation."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candleflow.operators.indicators import with_ema
from candleflow.operators.skew import join_lookup, with_group_rank
from candleflow.operators.timeline import (
    Timeline,
    running_max,
    running_last,
    preceding_frame,
    total,
)
from tests.builders import table
from tests.compare import assert_tables_equal, records

SMALL_TIMELINE = Timeline(("key",), "slot", seconds=60, block_size=4)


def full_series_window():
    return Window.partitionBy("key").orderBy("slot")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = [
        {"key": key, "slot": slot, "value": rng.choice([None, 1.0, 2.0, 5.0, 9.0])}
        for key, count in {"hot": 110, "thin": 14, "single": 1}.items()
        for slot in rng.sample(range(-60, 60), count)
    ]
    return table(spark, "key STRING, slot BIGINT, value DOUBLE", data)


@pytest.mark.parametrize("by_rows", [False, True])
def test_block_overlap_covers_window_frames(rows, by_rows):
    def collect_frame_slots(df, window):
        frame = (window.rowsBetween if by_rows else window.rangeBetween)(-3, 9)
        return df.withColumn("seen", F.collect_list("slot").over(frame).cast("string"))

    overlapped_df = (
        SMALL_TIMELINE.overlap_rows if by_rows else SMALL_TIMELINE.overlap
    )(rows, before=3, after=9)
    blockwise_df = collect_frame_slots(overlapped_df, SMALL_TIMELINE.window()).filter(
        SMALL_TIMELINE.is_home()
    )
    assert_tables_equal(
        blockwise_df.drop(SMALL_TIMELINE.block),
        collect_frame_slots(rows, full_series_window()),
    )


def test_running_aggregates_cover_all_preceding_rows(rows):
    value = F.col("value")
    preceding = preceding_frame(full_series_window())
    expected_df = rows.withColumns(
        {
            "last": F.last(value, ignorenulls=True).over(preceding),
            "sum": F.zeroifnull(F.sum(value).over(preceding)),
            "max": F.max(value).over(preceding),
        }
    )
    actual_df = SMALL_TIMELINE.carry(
        rows, last=running_last(value), sum=total(value), max=running_max(value)
    )
    assert_tables_equal(actual_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(("block_size", "weight"), [(4, 0.1), (1_000, 0.99)])
def test_ema_matches_pandas_ewm(rows, block_size, weight):
    timeline = Timeline(("key",), "slot", 60, block_size)
    ema_pdf = pd.DataFrame(
        records(with_ema(rows.dropna(), timeline, mean=("value", weight)), "slot")
    )
    for _, series in ema_pdf.groupby("key"):
        expected = series["value"].ewm(alpha=weight, adjust=False).mean()
        assert series["mean"].to_list() == pytest.approx(expected.to_list(), rel=1e-12)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, rows, how):
    lookup_df = table(
        spark,
        "key STRING, tag INT",
        [{"key": key, "tag": 1} for key in ("hot", "single", "x")],
    )
    salted_df = join_lookup(
        rows,
        lookup_df,
        ["key"],
        how,
        spread_by=["slot"],
        broadcast_bytes=0,
        rows_per_salt=9,
    )
    assert_tables_equal(salted_df, rows.join(lookup_df, "key", how))


def test_group_rank_is_consecutive_across_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = with_group_rank(rows, ["key"], ["value", "slot"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    group_window = Window.partitionBy("key")
    expected_df = rows.withColumns(
        {
            "place": F.row_number()
            .over(group_window.orderBy("value", "slot"))
            .cast("bigint"),
            "group_size": F.count("*").over(group_window),
        }
    )
    assert_tables_equal(ranked_df, expected_df)
