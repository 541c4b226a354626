import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candleflow.llm.fingerprints import (
    LexiconSubsetConfig,
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

ROWS = [(doc_id, f"the {generate_text(doc_id, 300)}") for doc_id in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, ROWS))


def test_lexicon_contains_only_terms_in_idf_range(spark):
    texts = [
        "all half pair",
        "All, HALF pair pair",
        "all half once",
        "all half",
        *["all"] * 3,
        None,
    ]
    lexicon_df = build_lexicon(
        documents(spark, enumerate(texts)), math.log(1.9), math.log(100)
    )
    expected = (
        spark.range(1).select(F.hash(F.lit("half")), F.hash(F.lit("pair"))).first()
    )
    assert {row.term for row in lexicon_df.collect()} == set(expected)


def test_signatures_match_iff_reference_imatch_term_sets_match(spark):
    texts = [
        replace_random_words(generate_text(n % 40, 6 + n % 40 * 3), n % 5, n)
        for n in range(200)
    ]
    term_sets = [set(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    doc_frequency = Counter(
        term for terms in dict(zip(texts, term_sets)).values() for term in terms
    )
    lexicon_terms = {
        term for term, count in doc_frequency.items() if 1 < count <= len(texts) / 10
    }
    terms_df = spark.createDataFrame(list(doc_frequency), "string")
    terms_df = terms_df.select("value", F.hash(F.hash("value")), F.hash("value"))
    hashes = {row[0]: row[1:] for row in terms_df.collect()}

    def get_signature_terms(terms):
        num_missing = max(math.ceil(len(terms) / 4), 8) - len(terms & lexicon_terms)
        selected = terms & lexicon_terms | set(
            sorted(terms - lexicon_terms, key=hashes.get)[: max(num_missing, 0)]
        )
        ranges = [(-math.inf, math.inf), *LexiconSubsetConfig().ranges()]
        return [
            frozenset(term for term in selected if low <= hashes[term][1] <= high)
            for low, high in ranges
        ]

    docs_df = documents(spark, enumerate(texts))
    fingerprints = sorted(
        compute_fingerprints(docs_df, build_lexicon(docs_df)).collect()
    )
    signatures = zip(*(row.fingerprint.split("-") for row in fingerprints))
    for actual, expected in zip(
        signatures, zip(*map(get_signature_terms, term_sets)), strict=True
    ):
        assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))
    assert (
        0
        < sum(get_signature_terms(terms)[0] <= lexicon_terms for terms in term_sets)
        < len(term_sets)
    )


def test_fingerprint_ignores_word_order_repetition_and_non_lexicon_terms(
    spark, lexicon
):
    text = ROWS[0][1]
    variants = [
        text,
        " ".join(reversed(text.split())),
        f"{text} {text} unheardof",
        text[4:],
    ]
    fingerprints = dict(
        compute_fingerprints(
            documents(spark, enumerate([*variants, ROWS[1][1]])), lexicon
        ).collect()
    )
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
    )


def test_similarity_decreases_with_edit_count(spark, lexicon):
    edit_counts = (0, 3, 30, 100, 301)
    rows = [
        (1_000 * num_edits + n, replace_random_words(text, num_edits, n))
        for num_edits in edit_counts
        for n, text in ROWS[:50]
    ]
    fingerprints_df = compute_fingerprints(documents(spark, rows), lexicon)
    mean_similarity_df = (
        fingerprints_df.toDF("edit_id", "other")
        .join(fingerprints_df, F.col("edit_id") % 1_000 == F.col("doc_id"))
        .groupBy(F.floor(F.col("edit_id") / 1_000))
        .agg(F.avg(fingerprint_similarity("fingerprint", "other")))
    )
    unedited, light_edit, medium_edit, heavy_edit, rewritten = (
        mean for _, mean in sorted(mean_similarity_df.collect())
    )
    assert (
        1 == unedited > light_edit > 0.7 > medium_edit > heavy_edit > 0.05 > rewritten
    )


def test_exact_duplicates_do_not_remove_terms_from_lexicon(spark, lexicon):
    duplicates = [(1_000 + n, ROWS[0][1]) for n in range(150)]
    assert lexicon.subtract(
        build_lexicon(documents(spark, ROWS + duplicates))
    ).isEmpty()


def test_near_duplicates_stay_similar_when_they_are_a_third_of_the_corpus(spark):
    text = generate_text(777, 300)
    docs_df = documents(
        spark,
        ROWS
        + [(1_000 + n, replace_random_words(text, 3 * (n > 0), n)) for n in range(150)],
    )
    fingerprints_df = compute_fingerprints(docs_df, build_lexicon(docs_df))
    original = fingerprints_df.filter("doc_id = 1000").first().fingerprint
    scores = dict(
        fingerprints_df.select(
            "doc_id", fingerprint_similarity("fingerprint", F.lit(original))
        ).collect()
    )
    near_duplicate_scores = [scores[1_000 + n] for n in range(1, 150)]
    assert sum(near_duplicate_scores) / len(near_duplicate_scores) > 0.6
    assert min(near_duplicate_scores) > max(scores[doc_id] for doc_id, _ in ROWS)


def test_fingerprints_edge_case_rows_without_python_udfs(spark, lexicon):
    fingerprints_df = compute_fingerprints(
        documents(spark, make_edge_case_rows()), lexicon
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
    rows = fingerprints_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    fingerprints = dict(rows)
    assert fingerprints[9_000] == fingerprints[9_001] == fingerprints[9_002]
    assert (
        len(
            {
                fingerprints[doc_id]
                for doc_id in (9_000, 9_003, 9_004, 9_005, 9_006, None)
            }
        )
        == 6
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert compute_fingerprints(docs_df, build_lexicon(docs_df)).collect() == []
