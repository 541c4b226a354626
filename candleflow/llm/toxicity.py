"""Toxicity scoring with a classifier chain.

The chain has one logistic regression per category, and each model also takes the probabilities of
the preceding categories as features. Training uses out-of-fold predictions for these, so a later
model learns how reliable an earlier one is on unseen documents. The term features are the words
and word stems that Spark finds to be associated with a category; the models are small and are
fitted on a bounded sample.

Labels are often just a binary toxic flag. In that case the earlier categories are learned by
clustering: toxic examples that share discriminative terms form one subtype (*kind*) of abuse,
regardless of language.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import build_list_array, map_text_batches, apply_text_udf
from candleflow.llm.words import (
    PUNCTUATION_LOWERCASE_TABLE,
    TokenizedTexts,
    distinct_per_group,
    hash_words,
)
from candleflow.operators.skew import join_lookup
from candleflow.runtime import scratch_table

# Stem (prefix) lengths in bytes. Stems let a rare word form benefit from examples of related forms.
_STEM_BYTES = (4, 6, 8)
# A term is selected as a feature if its odds ratio for a category exceeds this minimum by this many
# standard errors. This excludes words that only indicate a language or a topic.
_MIN_ODDS_RATIO = 3.0
_MIN_Z_SCORE = 3.0
_MAX_ITERATIONS = 300
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class _Features:
    """Feature matrix: sparse term indicators, then a dense intercept and earlier probabilities."""

    rows: np.ndarray
    terms: np.ndarray
    width: int
    dense: np.ndarray

    @classmethod
    def of(cls, term_indices: pa.ListArray, width: int) -> "_Features":
        rows = pc.list_parent_indices(term_indices).to_numpy()
        return cls(
            rows,
            term_indices.flatten().to_numpy(),
            width,
            np.ones((len(term_indices), 1)),
        )

    def only(self, feature_mask: np.ndarray) -> "_Features":
        selected = feature_mask[self.terms]
        return _Features(
            self.rows[selected], self.terms[selected], self.width, self.dense
        )

    def followed_by(self, probabilities: np.ndarray) -> "_Features":
        dense = np.column_stack([self.dense, probabilities])
        return _Features(self.rows, self.terms, self.width, dense)

    def terms_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.terms], len(self.dense))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.terms_times(weights) + self.dense @ weights[self.width :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(self.terms, values[self.rows], self.width), values @ self.dense
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.times(weights) / 2)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with per-category weights over ``vocabulary`` and earlier probabilities."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return a list of per-category probabilities for each text."""
        terms = _extract_term_hashes(TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE))
        features = _Features.of(
            _terms_to_indices(terms, self.vocabulary), len(self.vocabulary)
        )
        for weights in self.weights:
            features = features.followed_by(features.probabilities(weights))
        has_words = terms.value_lengths().to_numpy() > 0
        return pa.array(list(features.dense[:, 1:] * has_words[:, None]))


def build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their binary ``toxic`` labels to build examples for :func:`fit_chain`.

    Null labels are dropped. A ``doc_id`` with several labels is toxic if any of them is positive.
    """
    doc_labels = (
        labels.dropna(subset=["toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return join_lookup(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], spread_by=["text"]
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str] = ("toxic",),
    kinds: int = 0,
    max_examples: int = 50_000,
    l1_penalty: float = 1.0,
    num_folds: int = 3,
) -> ClassifierChain:
    """Fit a chain on rows of ``doc_id``, ``text`` and a 0/1 column for each of ``categories``.

    The chain starts with ``kinds`` learned subtypes of the last category, in descending order of
    frequency from ``kind_1``. Like the supplied labels, they are fixed before the split into folds.

    At most ``max_examples`` rows are sampled by a hash of their id, which bounds the data collected
    to the driver. Every term that passes the significance test is a feature; each out-of-fold model
    uses only the terms that pass without its held-out fold. Exact duplicates and most
    near-duplicates with the same labels count once. A null label excludes its row from that
    category's model. With no examples, nothing is predicted toxic. ``l1_penalty`` applies to the
    term weights only.
    """
    sample = _sample_examples(examples, categories, max_examples).withColumn(
        "fold", F.pmod("family", num_folds)
    )
    sample = scratch_table(sample, "toxicity-examples")
    vocabulary, feature_masks = _select_vocabulary(sample, len(categories), num_folds)

    def index_terms(terms: pa.Array) -> pa.Array:
        return _terms_to_indices(terms, vocabulary)

    table = sample.withColumn(
        "terms", F.arrow_udf(index_terms, "array<int>")("terms")
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("family", "ascending")])
    features = _Features.of(table["terms"].combine_chunks(), len(vocabulary))
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    fold_ids, (*fold_masks, full_mask) = table["fold"].to_numpy(), feature_masks

    categories = [*(f"kind_{n + 1}" for n in range(kinds)), *categories]
    weights = []
    for label in [
        *_cluster_subtype_labels(features.only(full_mask), labels[:, -1], kinds),
        *labels.T,
    ]:
        weights.append(_fit_logistic(features.only(full_mask), label, l1_penalty))
        if len(weights) < len(categories):
            oof_predictions = _predict_out_of_fold(
                features, label, fold_ids, fold_masks, l1_penalty
            )
            features = features.followed_by(oof_predictions)
    return ClassifierChain(tuple(categories), vocabulary, tuple(weights))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and each ``p_<category>`` for every row.

    The score is the probability of the chain's last category, and ``predicted`` is 1 when it is at
    least ``threshold``. All probabilities are 0 for a text that is null or has no words.
    """
    probabilities = apply_text_udf(chain.probabilities, "array<double>").alias(
        "chained"
    )
    category_cols = [F.col("chained")[i] for i in range(len(chain.categories))]
    return docs.select("doc_id", probabilities).select(
        "doc_id",
        category_cols[-1].alias("score"),
        (category_cols[-1] >= threshold).cast("int").alias("predicted"),
        *(
            column.alias(f"p_{name}")
            for name, column in zip(chain.categories, category_cols)
        ),
    )


def _extract_term_hashes(words: TokenizedTexts) -> pa.ListArray:
    """Return the distinct hashes of each text's words and word stems.

    A stem shared by several distinct words of a text yields a second term: a long text may contain
    one word with that stem by chance, but is unlikely to contain two.
    """
    encoded = words.values.dictionary_encode()
    stem_hashes = (
        ~hash_words(pc.binary_slice(encoded.dictionary, 0, size))
        for size in _STEM_BYTES
    )
    hashes = np.column_stack([hash_words(encoded.dictionary), *stem_hashes])
    has_form = pc.binary_length(encoded.dictionary).to_numpy()[:, None] >= (
        0,
        *_STEM_BYTES,
    )

    text_ids, word_ids = distinct_per_group(words.owner, encoded.indices.to_numpy())
    word_idx, form_idx = np.nonzero(has_form[word_ids])
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    pairs = (
        text_ids[word_idx] * np.int64(len(unique_hashes))
        + codes[word_ids[word_idx], form_idx]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    pair_idx, is_repeat = np.nonzero(counts[:, None] > (0, 1))
    text_ids, term_codes = np.divmod(pairs[pair_idx], len(unique_hashes))
    return build_list_array(
        text_ids, unique_hashes[term_codes] ^ is_repeat, len(words.counts)
    )


def _terms_to_indices(terms: pa.ListArray, vocabulary: pa.Array) -> pa.ListArray:
    indices = pc.index_in(terms.flatten(), vocabulary)
    text_ids = pc.list_parent_indices(terms).filter(indices.is_valid()).to_numpy()
    return build_list_array(text_ids, indices.drop_null(), len(terms))


def _sample_examples(
    examples: DataFrame, categories: Sequence[str], size: int
) -> DataFrame:
    """Sample ``terms`` and ``labels`` for up to ``size`` examples, dropping near-duplicates."""
    labels = F.array(*(F.col(name).cast("double") for name in categories))
    hashed_df = examples.select(
        F.xxhash64("doc_id").alias("draw"), labels.alias("labels"), "text"
    )
    cutoff_hash = (
        hashed_df.select("draw")
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )

    def featurize(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], PUNCTUATION_LOWERCASE_TABLE)
        return {
            "draw": batch["draw"],
            "labels": batch["labels"],
            "family": words.families(),
            "terms": _extract_term_hashes(words),
        }

    schema = "draw BIGINT, labels ARRAY<DOUBLE>, family BIGINT, terms ARRAY<BIGINT>"
    # Any number of rows with the same id can tie at the cutoff, so treat them as duplicates.
    is_at_cutoff = F.col("draw") == F.lit(cutoff_hash)
    return (
        map_text_batches(
            hashed_df.filter(F.col("draw") <= F.lit(cutoff_hash)), featurize, schema
        )
        .groupBy(
            F.when(is_at_cutoff, 0).otherwise(F.col("family")).alias("family"), "labels"
        )
        .agg(F.min("draw").alias("draw"), F.min_by("terms", "draw").alias("terms"))
    )


def _select_vocabulary(
    sample: DataFrame, num_categories: int, num_folds: int
) -> tuple[pa.Array, np.ndarray]:
    """Select the terms that are significantly over-represented in at least one category.

    Also returns masks of the terms that pass the test: one per held-out fold, then one for the
    full sample.
    """
    labels = [
        F.when(F.col("fold") != held_out_fold, F.col("labels")[i])
        for held_out_fold in range(num_folds + 1)
        for i in range(num_categories)
    ]
    rates = sample.agg(
        *(_apply_min_odds_ratio(F.avg(label)) for label in labels)
    ).first()
    tests = [_is_significant(label, rate) for label, rate in zip(labels, rates)]
    passed = (
        reduce(or_, tests[i : i + num_categories])
        for i in range(0, len(tests), num_categories)
    )

    occurrences = sample.select(
        "draw", "fold", "labels", F.explode("terms").alias("term")
    )
    positive_counts = (
        occurrences.filter(F.array_max("labels") > 0).groupBy("term").count()
    )
    candidates = positive_counts.filter(F.col("count") > 1).select("term")
    selected = (
        join_lookup(occurrences, candidates, ["term"], "left_semi", spread_by=["draw"])
        .groupBy("term")
        .agg(F.array(*passed).alias("passed"))
        .filter(F.array_contains("passed", True))
        .toArrow()
        .sort_by("term")
    )
    feature_masks = (
        pc.list_flatten(selected["passed"]).to_numpy().reshape(-1, num_folds + 1).T
    )
    return selected["term"].combine_chunks(), feature_masks


def _is_significant(label: Column, rate: float | None) -> Column:
    if not rate or rate >= 1:
        return F.lit(False)
    positives, total = F.sum(label), F.count(label)
    z_score = F.try_divide(positives - rate * total, F.sqrt(rate * (1 - rate) * total))
    return ((positives > 1) & (z_score >= _MIN_Z_SCORE)).eqNullSafe(True)


def _apply_min_odds_ratio(rate: Column) -> Column:
    """Return the rate whose odds are ``_MIN_ODDS_RATIO`` times those of ``rate``."""
    return _MIN_ODDS_RATIO * rate / (1 + (_MIN_ODDS_RATIO - 1) * rate)


def _cluster_subtype_labels(
    features: _Features, label: np.ndarray, kinds: int
) -> list[np.ndarray]:
    """Split a label into subtypes by spherical k-means on its positive rows, largest first.

    Each cluster is seeded from the term whose rows are least similar to the existing clusters,
    favouring frequent terms. Rows without terms are unassigned, and surplus clusters stay empty.
    """
    term_counts = np.bincount(features.rows, minlength=len(label))
    scale = ((label == 1) & (term_counts > 0)) / np.sqrt(np.maximum(term_counts, 1))

    def sum_by_term(weights: np.ndarray) -> np.ndarray:
        return features.transposed_times(weights)[: features.width]

    def cosine_similarity(is_member: np.ndarray) -> np.ndarray:
        centroid = sum_by_term(is_member * scale)
        return scale * features.terms_times(centroid) / (np.linalg.norm(centroid) or 1)

    cluster_ids, max_similarity = np.full(len(label), -1), np.zeros(len(label))
    for new_cluster in range(kinds):
        seed_scores = sum_by_term((scale > 0) * (1 - max_similarity) ** 2) / (
            sum_by_term(scale > 0) + 2
        )
        if np.isclose(seed_scores.max(initial=0), 0):
            break
        cluster_ids[features.rows[features.terms == seed_scores.argmax()]] = new_cluster
        for _ in range(_KMEANS_ITERATIONS):
            similarities = np.array(
                [cosine_similarity(cluster_ids == i) for i in range(new_cluster + 1)]
            )
            max_similarity = similarities.max(0)
            cluster_ids = np.where(max_similarity > 0, similarities.argmax(0), -1)
    return sorted((label * (cluster_ids == i) for i in range(kinds)), key=np.nansum)[
        ::-1
    ]


def _predict_out_of_fold(
    features: _Features,
    label: np.ndarray,
    fold_ids: np.ndarray,
    fold_masks: Sequence[np.ndarray],
    l1_penalty: float,
) -> np.ndarray:
    """Predict each row's probability with its fold held out of feature selection and fitting."""
    predictions = np.zeros(len(label))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        fold_features = features.only(fold_masks[fold])
        weights = _fit_logistic(
            fold_features, np.where(is_held_out, np.nan, label), l1_penalty
        )
        predictions[is_held_out] = fold_features.probabilities(weights)[is_held_out]
    return predictions


def _fit_logistic(
    features: _Features, label: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit a logistic regression by accelerated proximal gradient descent, ignoring NaN labels.

    Each weight has its own step size, derived from a diagonal bound on the Hessian, so rare terms
    converge as fast as common ones.
    """
    has_label = ~np.isnan(label)
    label = np.nan_to_num(label)
    weights = np.zeros(features.width + features.dense.shape[1])
    weights[features.width] = np.log(
        (label.sum() + 0.1) / (has_label.sum() - label.sum() + 1)
    )
    step = 1 / (
        features.transposed_times(has_label * features.times(np.ones(len(weights)))) / 4
        + 0.1
    )
    soft_threshold = step * l1_penalty * (np.arange(len(weights)) < features.width)

    lookahead = weights
    for iteration in range(_MAX_ITERATIONS):
        errors = has_label * (features.probabilities(lookahead) - label)
        updated = lookahead - step * features.transposed_times(errors)
        prev_weights = weights
        weights = updated - np.clip(updated, -soft_threshold, soft_threshold)
        lookahead = weights + (weights - prev_weights) * iteration / (iteration + 3)
    return weights
