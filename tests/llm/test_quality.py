import numpy as np
import pyarrow as pa
import pytest

from candleflow.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def text_of(number: int) -> str:
    """Generate a synthetic text, which is low quality when ``number`` is a multiple of four."""
    words = generate_text(number, 40 + number % 200).split()
    low_quality_texts = (
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(words[:4] * 30),
    )
    return " ".join(words) if number % 4 else low_quality_texts[number // 4 % 3]


ROWS = [*((doc_id, text_of(doc_id)) for doc_id in range(400)), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def model(spark):
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(250)]
    edge_case_labels = [
        train_labels[1],
        (251, None),
        (None, 1),
        (9_000, 1),
        (123_456, 0),
    ]
    return fit_quality_model(
        documents(spark, ROWS),
        spark.createDataFrame(train_labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark, model):
    scores = score_quality(documents(spark, ROWS), model).collect()
    assert len(scores) == len(ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    scores_by_id = {row.doc_id: row for row in scores}
    assert (
        np.mean(
            [
                scores_by_id[doc_id].predicted == (doc_id % 4 > 0)
                for doc_id in range(250, 400)
            ]
        )
        >= 0.98
    )
    assert [scores_by_id[doc_id].score for doc_id in (9_000, 9_001, 9_002)] == [0, 0, 0]


def test_drops_low_quality_rows_and_keeps_others_unchanged(spark, model):
    docs_df = documents(spark, ROWS)
    scores_by_id = collect_by_id(score_quality(docs_df, model))
    expected = [row for row in docs_df.collect() if scores_by_id[row.doc_id].predicted]
    assert drop_low_quality(docs_df, model).collect() == expected


def test_aggregated_normal_equations_match_direct_ridge_solution(model):
    features = model.features(
        compute_document_statistics(pa.array(map(text_of, range(250))))
    )
    penalty = np.sqrt(0.1) * np.eye(features.shape[1])[:-1]
    targets = np.append(np.arange(250) % 4 > 0, np.zeros(len(penalty)))
    expected_weights = np.linalg.lstsq(np.vstack([features, penalty]), targets)[0]
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    feature_map = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)) / 2
    )
    features = feature_map(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    scores, rates = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 3, 0, 2]), np.array([2, 3, 1, 2])
    )
    assert (scores.tolist(), rates.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, ROWS[:8])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {score}


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
