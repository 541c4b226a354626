import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleflow.llm.bloom import build_bloom_filter, build_duplicate_filter
from candleflow.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

ROWS = [
    *((doc_id, generate_text(doc_id % 150, 12)) for doc_id in range(200)),
    *((doc_id, "one hot text") for doc_id in range(300, 400)),
    *enumerate(["a b", "a  b", "a\t\r\n\x0b\x0cb", "a b ", "A b", "a\xa0b", "ab"], 500),
    (None, "a b"),
    *make_edge_case_rows(),
]


def expected_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    return {
        digest: sorted(ids, key=lambda x: (x is None, x))
        for digest, ids in groups.items()
    }


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_duplicate_groups_are_exact_even_if_bloom_filter_is_saturated(
    spark, filter_bytes
):
    expected = Counter(
        (doc_id, ids[0], len(ids), position == 0, digest)
        for digest, ids in expected_duplicate_groups().items()
        for position, doc_id in enumerate(ids)
    )
    actual = find_duplicate_groups(documents(spark, ROWS), filter_bytes).collect()
    assert Counter(map(tuple, actual)) == expected


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        ids[0] for ids in expected_duplicate_groups().values()
    )
    assert set(rows) <= set(docs_df.collect())


def test_duplicate_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(0, 60_000, 1, 7).select(F.xxhash64(F.col("id") % 55_000))
    values, counts = np.unique(keys_df.toArrow()[0].to_numpy(), return_counts=True)
    flagged = build_duplicate_filter(keys_df).holds(values)
    assert flagged[counts > 1].all()
    assert flagged[counts == 1].mean() < 0.01


def test_bloom_filter_respects_size_limit_without_false_negatives(spark):
    keys_df = spark.range(20_000).select(F.xxhash64("id"))
    bloom_filter = build_bloom_filter(keys_df, max_bytes=1_000)
    assert bloom_filter.words.value.nbytes <= 1_000
    assert bloom_filter.holds(keys_df.toArrow()[0].to_numpy()).all()


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_only_duplicate_candidates_are_shuffled(spark, capsys):
    drop_exact_duplicates(documents(spark, ROWS)).explain()
    unshuffled_plan, _, shuffled_plan = capsys.readouterr().out.partition("Exchange")
    assert "Filter NOT pythonUDF" in unshuffled_plan
    assert "Filter pythonUDF" in shuffled_plan and "Exchange" not in shuffled_plan
