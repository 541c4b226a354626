import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleflow.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix, sample_mix
from tests.llm.corpora import documents, make_edge_case_rows


def make_source_rows(counts_by_source: dict) -> list[tuple]:
    rng = random.Random(3)
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1) + 1), source)
        for doc_id, source in enumerate(sources)
    ]


ROWS = make_source_rows(
    {"big": 3_000, "b": 400, "Zed": 700, "é": 900, None: 500, "tiny": 3}
)


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = documents(spark, ROWS)
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 12) / 2.0**52
    return (
        plan_mix(docs_df, assign_cyclic_weights(docs_df))
        .withColumn("draw", uniform_draw)
        .toPandas()
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    weights = dict(assign_cyclic_weights(documents(spark, ROWS)).collect())
    assert weights == {"Zed": 1, "b": 2, "big": 3, "tiny": 1, "é": 2, None: 3}


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"a": 10, "b": 90, "c": 500, "d": 300, "unweighted": 100, "empty": 0}
    docs_df = documents(
        spark,
        [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())],
    )
    weights = [
        ("a", 3.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        ("d", 3.0),
        ("empty", 1.0),
        ("x", 9.0),
    ]
    actual = plan_mix(
        docs_df, spark.createDataFrame(weights, ["source", "weight"])
    ).collect()
    assert {row.source: row.target for row in actual} == pytest.approx(
        {"a": 30, "b": 270, "c": 175, "d": 525, "unweighted": 0, "empty": 0}
    )
    assert {row.source: row.copies for row in actual if row.copies} == {
        "a": 3,
        "b": 3,
        "d": 2,
    }


def test_each_source_is_within_half_a_document_of_target(plan):
    assert plan["copies"].between(0, 3).all()
    assert plan.groupby("source", dropna=False)[
        "target"
    ].first().sum() == pytest.approx(plan["size"].sum())
    for _, group in plan.groupby("source", dropna=False):
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group["size"].max() / 2
        )


def test_sample_is_prefix_of_pareto_ranking(plan):
    for _, group in plan.groupby("source", dropna=False):
        target = group["target"].iloc[0]
        full_passes = target // group["source_size"].iloc[0]
        assert (
            (full_passes + group["inclusion"]) * group["size"]
        ).sum() == pytest.approx(target)

        guaranteed_copies = full_passes + (group["inclusion"] == 1)
        candidates = group[group["inclusion"].between(0, 1, inclusive="neither")]
        odds = candidates[["draw", "inclusion"]] / (
            1 - candidates[["draw", "inclusion"]]
        )
        ranked_sizes = candidates["size"][
            (odds["draw"] / odds["inclusion"]).sort_values().index
        ]
        is_sampled = (
            ranked_sizes.cumsum() - ranked_sizes / 2
            <= target - (guaranteed_copies * group["size"]).sum()
        )
        assert (
            group["copies"]
            == guaranteed_copies + is_sampled.reindex(group.index, fill_value=False)
        ).all()


def test_sampling_rates_match_unequal_inclusion_probabilities(plan):
    source_plan = plan[plan["source"] == "big"].sort_values("inclusion")
    assert source_plan["inclusion"].quantile(0.9) > 2 * source_plan[
        "inclusion"
    ].quantile(0.1)
    for quartile in np.array_split(source_plan[["copies", "inclusion"]].to_numpy(), 4):
        assert quartile[:, 0].mean() == pytest.approx(quartile[:, 1].mean(), abs=0.06)


def test_sample_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = documents(spark, [*ROWS[::10], *make_edge_case_rows()])
    weights_df = assign_cyclic_weights(docs_df)
    config = MixConfig(total_share=1.7, seed=5)
    planned_copies = Counter()
    for row in plan_mix(docs_df, weights_df, config).collect():
        planned_copies[row.doc_id] += row.copies
    sampled_rows = sample_mix(docs_df.repartition(5), weights_df, config).collect()
    assert Counter(row.doc_id for row in sampled_rows) == +planned_copies
    assert set(sampled_rows) <= set(docs_df.collect())
    assert all(row.text.strip() for row in sampled_rows)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect() == []
