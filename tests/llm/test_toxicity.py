import numpy as np
import pyarrow as pa
import pytest

from candleflow.llm import toxicity
from candleflow.llm.toxicity import fit_chain, build_labelled_examples, score_toxicity
from candleflow.llm.words import PUNCTUATION_LOWERCASE_TABLE, TokenizedTexts, hash_words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic toxic phrases, one per subtype.
TOXIC_PHRASES = {0: "you idiot", 1: "such trash", 2: "pathetic", 3: "grumbx"}
ROWS = [
    (i, f"{generate_text(i, 20 + i % 80)} {TOXIC_PHRASES.get(i % 12, '')}")
    for i in range(900)
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def examples(spark):
    train_labels = [
        (doc_id, int(doc_id % 12 in TOXIC_PHRASES)) for doc_id in range(600)
    ]
    edge_case_labels = [train_labels[0], (601, None), (None, 1), (9_000, 0), (9_006, 0)]
    return build_labelled_examples(
        documents(spark, ROWS),
        spark.createDataFrame(train_labels + edge_case_labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def chain(examples):
    return fit_chain(examples, kinds=len(TOXIC_PHRASES))


def test_predicts_toxicity_and_subtype_for_held_out_documents(spark, chain):
    scores_df = score_toxicity(documents(spark, ROWS), chain)
    assert scores_df.count() == len(ROWS)
    scores_by_id = collect_by_id(scores_df)
    subtypes_by_phrase = {}
    for doc_id in range(600, 900):
        row = scores_by_id[doc_id]
        assert row.predicted == (doc_id % 12 in TOXIC_PHRASES)
        subtypes = tuple(
            subtype for subtype in range(1, 5) if row[f"p_kind_{subtype}"] > 0.5
        )
        assert (
            subtypes_by_phrase.setdefault(TOXIC_PHRASES.get(doc_id % 12), subtypes)
            == subtypes
        )
    assert subtypes_by_phrase.pop(None) == () and sorted(
        subtypes_by_phrase.values()
    ) == [(1,), (2,), (3,), (4,)]
    assert not any(
        scores_by_id[doc_id].predicted for doc_id, _ in make_edge_case_rows()
    )
    assert [scores_by_id[doc_id].score for doc_id in (9_000, 9_001, 9_002)] == [0, 0, 0]


def test_classifies_unseen_word_forms_by_stem(spark):
    # Synthetic words: each form occurs once, and the benign and toxic stems share a prefix.
    stems = ("snarfelt", "snarguul", "", "", "", "")
    rows = [
        (i, f"{generate_text(i, 30)} {stems[i % 6]}{i}", int(i % 6 == 1))
        for i in range(900)
    ]
    train_df = spark.createDataFrame(
        rows[:600], "doc_id BIGINT, text STRING, toxic INT"
    )
    test_df = documents(spark, [row[:2] for row in rows[600:]])
    scores_by_id = collect_by_id(
        score_toxicity(test_df, fit_chain(train_df, ["toxic"]))
    )
    assert [scores_by_id[doc_id].predicted for doc_id, _, _ in rows[600:]] == [
        toxic for _, _, toxic in rows[600:]
    ]


def test_detects_toxic_phrase_in_very_long_text(chain):
    benign_text = " ".join(f"x{i}" for i in range(50_000))
    benign_probs, toxic_probs = chain.probabilities(
        pa.array([benign_text, f"{benign_text} {TOXIC_PHRASES[0]}"])
    ).to_pylist()
    assert benign_probs[-1] < 0.5 < toxic_probs[-1]


def test_final_classifier_uses_subtype_predictions_as_features(chain):
    assert [len(weights) - len(chain.vocabulary) for weights in chain.weights] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (chain.weights[-1][-4:] > 1).all()


def test_clustering_recovers_imbalanced_subtypes():
    rng = np.random.default_rng(0)
    cluster_sizes = [600, 60, 20]
    true_subtypes = np.repeat(range(3), cluster_sizes)
    rows = [
        (10 * subtype + rng.choice(10, 4, replace=False)).tolist()
        for subtype in true_subtypes
    ]
    # Append a toxic row with no terms, a non-toxic row and an unlabelled row.
    features = toxicity._Features.of(pa.array([*rows, [], [1], [1]]), 30)
    actual = toxicity._cluster_subtype_labels(
        features, np.array([*np.ones(len(rows)), 1, 0, np.nan]), 3
    )
    np.testing.assert_equal(
        actual, [[*(true_subtypes == subtype), 0, 0, np.nan] for subtype in range(3)]
    )


def test_unused_subtype_clusters_stay_empty():
    features = toxicity._Features.of(pa.array([[0, 1]] * 5), 2)
    assert [
        sum(labels)
        for labels in toxicity._cluster_subtype_labels(features, np.ones(5), 3)
    ] == [5, 0, 0]


def test_stem_adds_extra_term_only_when_shared_by_distinct_words():
    texts = pa.array(["abcd1", "abcd1 abcd1", "", "abcd1 abcd2", "abcd1 abcd2 abcd3"])
    terms = toxicity._extract_term_hashes(
        TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
    ).to_pylist()
    assert (
        [len(set(doc_terms)) for doc_terms in terms]
        == list(map(len, terms))
        == [2, 2, 0, 4, 5]
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    features = toxicity._Features.of(pa.array([[i] for i in range(60)]), 60)
    labels = np.arange(60) % 2 * 1.0
    in_sample_probs = features.probabilities(
        toxicity._fit_logistic(features, labels, 0.01)
    )
    assert np.abs(in_sample_probs - labels).max() < 0.1
    out_of_fold_probs = toxicity._predict_out_of_fold(
        features, labels, np.arange(60) % 3, np.ones((3, 60), bool), 0.01
    )
    assert out_of_fold_probs == pytest.approx(0.5, abs=0.1)


def test_sample_respects_row_limit(examples):
    assert 90 <= toxicity._sample_examples(examples, ["toxic"], 100).count() <= 100


def fit_dense_logistic_regression(matrix, labels, n_terms):
    """Fit a reference logistic regression by coordinate descent.

    The objective matches the implementation under test, with an L1 penalty on the first
    ``n_terms`` columns.
    """
    weights = np.zeros(matrix.shape[1])
    logits = np.zeros(len(labels))
    for _ in range(400):
        for i, column in enumerate(matrix.T):
            probs = 1 / (1 + np.exp(-logits))
            curvature = column**2 @ (probs * (1 - probs)) + 1
            new_weight = weights[i] - column @ (probs - labels) / curvature
            new_weight -= np.clip(new_weight, -1 / curvature, 1 / curvature) * (
                i < n_terms
            )
            logits += (new_weight - weights[i]) * column
            weights[i] = new_weight
    return weights


def test_chain_matches_dense_reference_with_per_fold_feature_selection(spark):
    rng = np.random.default_rng(0)
    label_cols = ["rude", "toxic"]
    has_word = rng.random((3_000, 30)) < np.geomspace(0.002, 0.1, 30)
    is_rude = rng.random(3_000) < np.where(has_word[:, :16].any(1), 0.7, 0.01)
    labels = np.column_stack(
        [is_rude, rng.random(3_000) < np.where(is_rude, 0.8, 0.02)]
    )
    rows = [
        (
            i,
            " ".join(f"{i} w{word}" for word in [99, *np.flatnonzero(word_mask)]),
            *map(int, labels[i]),
        )
        for i, word_mask in enumerate(has_word)
    ]
    examples_df = spark.createDataFrame(rows, ["doc_id", "text", *label_cols])
    sample = toxicity._sample_examples(examples_df, label_cols, len(rows)).collect()
    chain = fit_chain(examples_df, label_cols)
    hashes = hash_words(pa.array([f"w{word}".encode() for word in range(30)]))
    term_matrix = np.array([np.isin(hashes, row.terms) for row in sample], float)
    labels = np.array([row.labels for row in sample])
    fold_ids = np.array([row.family % 3 for row in sample])

    def select_terms(train_mask):
        odds = 3 * labels[train_mask].mean(0) / (1 - labels[train_mask].mean(0))
        rate = odds / (1 + odds)
        doc_counts = term_matrix[train_mask].sum(0)[:, None]
        positives = term_matrix[train_mask].T @ labels[train_mask]
        is_significant = positives - rate * doc_counts >= 3 * np.sqrt(
            rate * (1 - rate) * doc_counts
        )
        return (is_significant & (positives > 1)).any(1)

    def fit_predict(
        train_mask, target, chain_features, eval_terms, eval_chain_features
    ):
        term_mask = select_terms(train_mask)
        matrix = np.column_stack([term_matrix[:, term_mask], chain_features])[
            train_mask
        ]
        weights = fit_dense_logistic_regression(
            matrix, target[train_mask], term_mask.sum()
        )
        return 1 / (
            1
            + np.exp(
                -np.column_stack([eval_terms[:, term_mask], eval_chain_features])
                @ weights
            )
        )

    term_masks = np.array(
        [select_terms(fold_ids != held_out_fold) for held_out_fold in range(4)]
    )
    assert sorted(hashes[term_masks.any(0)]) == chain.vocabulary.to_pylist()
    assert (term_masks.any(0) != term_masks.all(0)).any()

    chain_features, expected = np.ones((len(term_matrix), 1)), np.ones((len(rows), 1))
    for target in labels.T:
        final_probs = fit_predict(
            fold_ids < 3, target, chain_features, has_word, expected
        )
        probs_by_fold = [
            fit_predict(
                fold_ids != fold, target, chain_features, term_matrix, chain_features
            )
            for fold in range(3)
        ]
        chain_features = np.column_stack(
            [chain_features, np.choose(fold_ids, probs_by_fold)]
        )
        expected = np.column_stack([expected, final_probs])
    actual = chain.probabilities(pa.array([row[1] for row in rows])).to_pylist()
    assert np.array(actual) == pytest.approx(expected[:, 1:], abs=0.02)


def test_predicts_non_toxic_without_training_examples(spark, examples):
    scores_df = score_toxicity(
        documents(spark, ROWS[:20]), fit_chain(examples.limit(0), kinds=2)
    )
    assert {row.predicted for row in scores_df.collect()} == {0}


def test_empty_input_returns_no_rows(spark, chain):
    assert score_toxicity(documents(spark, []), chain).collect() == []
