"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, so the model is linear and each partition
can compute a partial sum of the normal equations. The sums are kept per fold, which gives
out-of-fold scores for all labelled rows without a second fit. The calibration is fitted on those.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import map_text_batches, apply_text_udf
from candleflow.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    distinct_per_group,
)
from candleflow.operators.skew import join_lookup
from candleflow.runtime import scratch_table

DEFAULT_QUALITY_THRESHOLD = 0.3

# Character classes whose relative frequencies are included in the document statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ]
)
NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7

# Statistics are clipped to this many standard deviations from the mean.
_Z_SCORE_LIMIT = 4.0
_NUM_SCORE_BINS = 1_000
# Number of partial sums that each task merges in the tree aggregation.
_FAN_IN = 4
_ROWS_PER_CHUNK = 2_048


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``NUM_STATISTICS`` values per text.

    The first value is ``log1p`` of the word count, which is 0 for a text without words.
    """
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    text_bytes = np.split(np.frombuffer(words.data, np.uint8), words.text_offsets[1:-1])
    byte_freqs = np.array(
        [np.bincount(text, minlength=256) / max(len(text), 1) for text in text_bytes]
    )
    word_lengths = words.ends - words.starts
    trigram_doc_indices, trigrams = words.shingles(3)

    def mean_per_word(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)) / np.maximum(
            words.counts, 1
        )

    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(mean_per_word(words.owner, word_lengths)),
            mean_per_word(words.owner[word_lengths <= 3]),
            mean_per_word(words.owner[word_lengths >= 12]),
            mean_per_word(words.terms()[0]),
            mean_per_word(trigram_doc_indices)
            - mean_per_word(distinct_per_group(trigram_doc_indices, trigrams)[0]),
            -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            np.sqrt(byte_freqs @ _BYTE_CLASS_LOOKUP),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, followed by an intercept column."""
        z_scores = np.clip(
            (statistics - self.mean) / self.spread, -_Z_SCORE_LIMIT, _Z_SCORE_LIMIT
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality, or 0 if it is null or has no words."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            statistics = compute_document_statistics(texts)
            uncalibrated = self.features(statistics) @ self.weights
            calibrated = np.interp(uncalibrated, self.raw_scores, self.probabilities)
            return pa.array(np.where(statistics[:, 0] > 0, calibrated, 0.0))

        return apply_text_udf(predict_probabilities, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
    num_folds: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    All labelled documents are used, except those with a null label, a null id or no words. Multiple
    labels for an id are averaged, and duplicate documents each count. Without training data, every
    text that has words scores 0.5. ``bandwidth`` is the kernel width in standard deviations.
    """
    examples = scratch_table(
        _build_training_examples(docs, labels, num_folds), "quality-examples"
    )
    columns = [F.col("statistics")[index] for index in range(NUM_STATISTICS)]
    mean, stddev = examples.agg(
        F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
        F.array(*(F.zeroifnull(F.stddev_pop(column)) for column in columns)),
    ).first()
    frequencies = (
        np.random.default_rng(seed).normal(size=(NUM_STATISTICS, num_frequencies))
        / bandwidth
    )
    feature_map = FourierFeatures(np.array(mean), np.maximum(stddev, 0.02), frequencies)

    equations = _compute_normal_equations(examples, feature_map, num_folds)
    total = equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, ridge_penalty) for held_out in equations]
    )
    calibration_curve = fit_isotonic_curve(
        *_compute_score_bins(examples, feature_map, out_of_fold_weights)
    )
    return QualityModel(
        feature_map, _solve_ridge(total, ridge_penalty), *calibration_curve
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``)."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Null and empty texts score 0."""
    return docs.filter(model.score() >= threshold)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools or [(0.0, 0.5, 1.0)]).T
    return score_sums / counts, positives / counts


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, num_folds: int
) -> DataFrame:
    """Return the statistics, label and fold of each labelled text. Duplicate texts share a fold."""
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    labelled = join_lookup(
        docs.select("doc_id", "text"), valid_labels, ["doc_id"], spread_by=["text"]
    )

    def extract_statistics(batch: pa.RecordBatch) -> dict:
        statistics = list(compute_document_statistics(batch["text"]))
        return {
            "label": batch["label"],
            "fold": batch["fold"],
            "statistics": statistics,
        }

    return map_text_batches(
        labelled.select(
            "text", "label", F.pmod(F.xxhash64("text"), num_folds).alias("fold")
        ),
        extract_statistics,
        "label DOUBLE, fold BIGINT, statistics ARRAY<DOUBLE>",
    ).filter(F.col("statistics")[0] > 0)


def _featurise_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            statistics = (
                chunk["statistics"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)
            )
            yield feature_map(statistics), chunk["label"].to_numpy(), chunk[
                "fold"
            ].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, num_folds: int
) -> np.ndarray:
    """Compute each fold's augmented matrix [Z'Z | Z'y] by tree-aggregating per-partition sums."""
    num_features = 2 * feature_map.frequencies.shape[1] + 1
    shape = (num_folds, num_features, num_features + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for features, labels, fold_ids in _featurise_batches(batches, feature_map):
            for fold in range(num_folds):
                in_fold = fold_ids == fold
                sums[fold] += features[in_fold].T @ np.column_stack(
                    [features[in_fold], labels[in_fold]]
                )
        if sums.any():
            yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_sums = (
            np.frombuffer(value.as_py()) for batch in batches for value in batch["sums"]
        )
        return sum(
            (partial_sum.reshape(shape) for partial_sum in partial_sums),
            np.zeros(shape),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [merge_sums(batches).tobytes()]})

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    sums = examples.coalesce(num_partitions).mapInArrow(sum_partition, "sums BINARY")
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        sums = sums.repartition(num_partitions).mapInArrow(
            merge_partition, "sums BINARY"
        )
    return merge_sums(sums.toArrow().to_batches())


def _solve_ridge(equations: np.ndarray, ridge_penalty: float) -> np.ndarray:
    """Solve for the ridge weights, with a negligible penalty on the intercept."""
    penalties = np.append(np.full(len(equations) - 1, ridge_penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _compute_score_bins(
    examples: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> list[np.ndarray]:
    """Return the mean out-of-fold score, positive count and row count for each score bin.

    Bins are in ascending order, and scores are clipped to bound the number of bins.
    """

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels, fold_ids in _featurise_batches(batches, feature_map):
            raw_scores = np.clip(
                (features * out_of_fold_weights[fold_ids]).sum(axis=1), -1, 2
            )
            yield pa.record_batch({"raw": raw_scores, "label": labels})

    bins = (
        examples.mapInArrow(score_out_of_fold, "raw DOUBLE, label DOUBLE")
        .groupBy(F.floor(F.col("raw") * _NUM_SCORE_BINS).alias("bin"))
        .agg(F.avg("raw"), F.sum("label"), F.count("*"))
        .toArrow()
        .sort_by("bin")
    )
    return [column.to_numpy() for column in bins.columns[1:]]
