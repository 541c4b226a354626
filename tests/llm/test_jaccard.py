import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from candleflow.llm import jaccard
from candleflow.llm.components import connected_components
from candleflow.llm.shingles import shingle_corpus
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def texts():
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 60)
    chain_words = [f"w{i}" for i in range(400)]
    yield from (generate_text(seed, 10 + seed % 90) for seed in range(100, 160))
    # Near-duplicates above and below the threshold, excluding the base text itself.
    yield from (
        replace_random_words(base_text, 1 + seed % 7, seed) for seed in range(140)
    )
    yield from (
        f"{shared_passage} {generate_text(seed, seed % 40)}" for seed in range(200, 260)
    )
    # A chain of overlapping texts whose first and last texts share no shingles.
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    )
    # Pairs with a Jaccard similarity of exactly 3/4 and 3/5.
    yield from (
        "a b c d e f g",
        "a b c d e f g h",
        "i j k l m n o",
        "i j k l m n o p q",
    )
    yield from ("Short One", "short\tone", "short one two", "É", "é", base_text.upper())


ROWS = [
    *zip(random.Random(0).sample(range(1_000), 1_000), texts()),
    *make_edge_case_rows(),
]


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words
    )


def brute_force_jaccard(rows, n=5, percent=75):
    shingle_sets = [shingles(text, n) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    ids_by_group = [
        [rows[i][0] for i in group if rows[i][0] is not None] for group in groups
    ]
    return Counter(
        (row[0], len(shingle_set), min(doc_ids, default=None), len(group))
        for row, shingle_set, doc_ids, group in zip(
            rows, shingle_sets, ids_by_group, groups
        )
    )


@pytest.mark.parametrize("n, percent", [(5, 75), (2, 50)])
def test_similarity_groups_match_brute_force(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    rows = [*ROWS, (ROWS[0][0], "one id with a second and quite different text")]
    actual = jaccard.find_similarity_groups(
        documents(spark, rows), n, percent
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard(rows, n, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(row for row in set(ROWS) if row[0] is not None)
    canonical_ids = {}
    for doc_id, text in rows:
        canonical_ids.setdefault(shingles(text), doc_id)
    expected = {
        (canonical_ids[left], canonical_ids[right], len(left & right))
        for left, right in itertools.combinations(canonical_ids, 2)
        if 7 * len(left & right) >= 3 * (len(left) + len(right))
    }
    pairs_df, members_df = jaccard.find_similar_pairs(documents(spark, rows))
    assert sorted(row[:3] for row in pairs_df.collect()) == sorted(expected)
    assert dict(members_df.collect()) == {
        doc_id: canonical_ids[shingles(text)] if shingles(text) else doc_id
        for doc_id, text in rows
    }


def test_prefix_filter_prunes_candidates_without_losing_pairs_when_sentences_are_shared(
    spark,
):
    rng = random.Random(4)
    variants = [rng.choices(range(4), k=20) for _ in range(3_900)]
    variants += [
        [variant ^ (rng.random() < 0.1) for variant in doc_variants]
        for doc_variants in variants[:100]
    ]
    texts = [
        " ".join(f"w{i}v{doc_variants[i // 10]}" for i in range(200))
        for doc_variants in variants
    ]
    corpus = shingle_corpus(documents(spark, enumerate(texts)), 5, 75)
    postings_df = jaccard._build_prefix_postings(corpus, 75).selectExpr(
        "*", "node AS root"
    )
    posting_lists = jaccard._find_multi_component_postings(corpus, postings_df)
    assert jaccard._generate_candidates(posting_lists).count() < 0.6 * math.comb(
        len(texts), 2
    )

    # Texts that differ in six or more sentences cannot reach the threshold, so skip those pairs.
    variant_matrix = np.array(variants, np.int8)
    shingle_sets = list(map(shingles, texts))
    candidates = (
        (i, j)
        for i in range(4_000)
        for j in np.flatnonzero((variant_matrix == variant_matrix[i]).sum(1) > 14)
    )
    expected = {
        frozenset((texts[i], texts[j]))
        for i, j in candidates
        if shingle_sets[i] != shingle_sets[j]
        and 4 * len(shingle_sets[i] & shingle_sets[j])
        >= 3 * len(shingle_sets[i] | shingle_sets[j])
    }
    text_by_node = {row.node: texts[row.doc_id] for row in corpus.members.collect()}
    edges = jaccard._verify_candidate_pairs(
        corpus, jaccard._find_cross_component_pairs(posting_lists, 75), 75
    ).collect()
    assert {
        frozenset((text_by_node[row.node], text_by_node[row.partner])) for row in edges
    } == expected
    assert len(expected) > 20


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_rows = jaccard.drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        {row[2] for row in brute_force_jaccard(ROWS)}
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(1).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (7, 7), (201, 200)], "a LONG, b LONG"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | {201: 200}


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similarity_groups(documents(spark, [])).collect() == []
