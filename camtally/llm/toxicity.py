"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression model over the words of the full text and the probabilities
of the preceding categories. Training uses out-of-fold probabilities, so each classifier weights
them according to how well they generalise to unseen texts.

Term counts are capped at two and their weights are non-negative, so padding an insult with benign
text cannot hide it. Word prefixes are also features, which covers inflected forms. Each training
step applies feature dropout, so a model does not depend on all of an example's features at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from camtally.llm.arrays import distinct, lookup_sorted, is_in, segment_ids
from camtally.llm.learning import optimize_adam, sigmoid
from camtally.llm.sampling import collect_labelled_sample
from camtally.llm.tasks import make_sliced_udf, slice_batches
from camtally.llm.words import WITHOUT_PUNCTUATION, Words

_STEM_LENGTH_BYTES = 6
_NON_ASCII_PUNCTUATION = r"[^\pL\pN\pM\x00-\x7F]"
_MAX_FEATURES_PER_CLASSIFIER = 20_000
_MIN_LIFT = 4.0
_MIN_EVIDENCE = (
    7.0  # Log-likelihood ratio, equivalent to odds of about 1000:1 against chance.
)
_DROPOUT = 0.25
_L1_PENALTY = 0.3
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse COO matrix: text `rows[i]` has the feature whose hash is `features[columns[i]]`.

    A feature that occurs more than once in a text has two entries.
    """

    n_texts: int
    rows: np.ndarray
    columns: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, vocabulary: np.ndarray | None = None
    ) -> SparseFeatures:
        """Extract word and prefix features, restricted to the hashes in `vocabulary` if given."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        words = Words.of(normalized, WITHOUT_PUNCTUATION)
        rows = segment_ids(words.bounds)
        has_stem = words.ends - words.starts >= _STEM_LENGTH_BYTES
        hashes = np.concatenate(
            [words.hashes(), ~words.hashes(_STEM_LENGTH_BYTES)[has_stem]]
        )
        rows = np.concatenate([rows, rows[has_stem]])
        if vocabulary is not None:
            in_vocabulary = is_in(hashes, vocabulary)
            hashes = hashes[in_vocabulary]
            rows = rows[in_vocabulary]
        features, columns = distinct(hashes)
        coords, counts = pc.value_counts(rows << 32 | columns).flatten()
        coords = np.repeat(coords.to_numpy(), np.minimum(counts.to_numpy(), 2))
        return cls(
            len(texts),
            (coords >> 32).astype(np.int32),
            coords.astype(np.int32),
            features,
        )

    @classmethod
    def stacked(cls, parts: Sequence[SparseFeatures]) -> SparseFeatures:
        features = np.sort(
            pc.unique(pa.chunked_array([part.features for part in parts]))
        )
        row_offsets = np.cumsum([0, *(part.n_texts for part in parts)]).tolist()
        rows = [part.rows + offset for part, offset in zip(parts, row_offsets)]
        columns = [
            np.searchsorted(features, part.features).astype(np.int32)[part.columns]
            for part in parts
        ]
        return cls(
            row_offsets[-1], np.concatenate(rows), np.concatenate(columns), features
        )

    def only(self, features: np.ndarray) -> SparseFeatures:
        """Project the matrix onto `features`, which must be sorted."""
        found, indices = lookup_sorted(features, self.features)
        column_map = np.zeros(len(self.features), np.int32)
        column_map[found] = indices
        mask = found[self.columns]
        return SparseFeatures(
            self.n_texts, self.rows[mask], column_map[self.columns[mask]], features
        )

    @cached_property
    def _is_first(self) -> np.ndarray:
        return (np.diff(self.rows, prepend=-1) != 0) | (
            np.diff(self.columns, prepend=-1) != 0
        )

    def texts_with(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the texts selected by `row_mask`."""
        columns = self.columns[self._is_first & row_mask[self.rows]]
        return np.bincount(columns, minlength=len(self.features))

    def thinned(self, rng: np.random.Generator) -> SparseFeatures:
        retained = np.flatnonzero(rng.random(len(self.rows), np.float32) >= _DROPOUT)
        return SparseFeatures(
            self.n_texts, self.rows[retained], self.columns[retained], self.features
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_texts)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], len(self.features))


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category, over text features and preceding category scores."""

    cues: np.ndarray
    cue_weights: np.ndarray
    chain_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: SparseFeatures,
        chain_scores: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> CategoryClassifier:
        """Select features and fit the model using only the rows in `train_mask`."""
        features, log_ratios = _select_features(
            matrix, train_mask & labels, train_mask & ~labels
        )
        inputs = matrix.only(features)
        is_significant = log_ratios >= _MIN_EVIDENCE + np.log1p(len(matrix.features))
        model = cls(
            inputs.features,
            *map(np.zeros, (len(inputs.features), chain_scores.shape[1], 1)),
        )
        rng = np.random.default_rng(0)

        def compute_gradients() -> list[np.ndarray]:
            dropout_inputs = inputs.thinned(rng)
            dropout_errors, full_errors = (
                (model._probabilities(x, chain_scores) - labels) * train_mask
                for x in (dropout_inputs, inputs)
            )
            # Features that fail the multiple-testing correction may be spurious, so they must not
            # learn to compensate for dropped features.
            feature_gradients = np.where(
                is_significant,
                dropout_inputs.transposed_times(dropout_errors),
                inputs.transposed_times(full_errors),
            )
            # A negative pseudo-example with no features keeps the bias low when data is scarce.
            return [
                feature_gradients + _L1_PENALTY,
                dropout_errors @ chain_scores + _L2_PENALTY * model.chain_weights,
                dropout_errors.sum() + sigmoid(model.bias),
            ]

        weights = [model.cue_weights, model.chain_weights, model.bias]
        optimize_adam(
            weights,
            compute_gradients,
            300,
            0.4,
            lambda: model.cue_weights.clip(0, out=weights[0]),
        )
        nonzero = model.cue_weights > 0
        return cls(
            model.cues[nonzero],
            model.cue_weights[nonzero],
            model.chain_weights,
            model.bias,
        )

    def predict(self, matrix: SparseFeatures, chain_scores: np.ndarray) -> np.ndarray:
        return self._probabilities(matrix.only(self.cues), chain_scores)

    def _probabilities(
        self, inputs: SparseFeatures, chain_scores: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            inputs.times(self.cue_weights)
            + chain_scores @ self.chain_weights
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        matrix = SparseFeatures.of(
            texts, np.concatenate([model.cues for model in self.links.values()])
        )
        scores = np.zeros((len(texts), len(self.links)))
        for i, model in enumerate(self.links.values()):
            scores[:, i] = model.predict(matrix, scores[:, :i])
        return scores


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    sample_rows: int = 12_000,
    sample_bytes: int = 24 << 20,
) -> ClassifierChain:
    """Fit a classifier chain on the 0/1 columns `categories` of `labels`, in that order.

    The sample has at most `sample_rows` labelled documents and `sample_bytes` of untruncated text,
    split equally across label combinations. A category without positive examples scores near 0.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds")
    sample = collect_labelled_sample(
        documents, labels, categories, sample_rows, sample_bytes
    )
    parts = [
        SparseFeatures.of(batch["text"]) for batch in slice_batches(sample.to_batches())
    ]
    matrix = SparseFeatures.stacked(
        parts or [SparseFeatures.of(pa.array([], pa.string()))]
    )
    models = {}
    chain_scores = np.zeros((len(sample), 0))
    for category in categories:
        is_positive = sample[category].to_numpy() == 1
        models[category] = CategoryClassifier.fit(
            matrix, chain_scores, is_positive, np.ones_like(is_positive)
        )
        if category != categories[-1]:
            chain_scores = np.column_stack(
                [
                    chain_scores,
                    predict_out_of_fold(matrix, chain_scores, is_positive, folds),
                ]
            )
    return ClassifierChain(models)


def predict_out_of_fold(
    matrix: SparseFeatures, chain_scores: np.ndarray, labels: np.ndarray, folds: int
) -> np.ndarray:
    """Predict each row's probability with a classifier trained on the other folds."""
    scores = np.zeros(matrix.n_texts)
    for fold in range(folds):
        held_out = np.arange(matrix.n_texts) % folds == fold
        model = CategoryClassifier.fit(matrix, chain_scores, labels, ~held_out)
        scores[held_out] = model.predict(matrix, chain_scores)[held_out]
    return scores


def score_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `<category>_score` column from 0 to 1 for each category, without a shuffle.

    Rows are scored independently. Null or empty text is scored as having no features. Existing
    score columns of the same name are replaced, and all other columns are passed through.
    """
    spark = documents.sparkSession
    chain_broadcast = spark.sparkContext.broadcast(chain)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = chain_broadcast.value.predict(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * scores.shape[1]
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    scores = make_sliced_udf(spark, score_batch, "array<double>")(
        make_valid_utf8("text")
    )
    return documents.withColumns(
        {f"{category}_score": scores[i] for i, category in enumerate(chain.links)}
    )


def _select_features(
    matrix: SparseFeatures, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent predictors of the positive class and their log-likelihood ratios.

    Features correlated only by chance are excluded, as their weights would add up in long texts.
    """
    pos_counts = matrix.texts_with(is_positive)
    neg_counts = matrix.texts_with(is_negative)
    prior = (is_positive.sum() + 1) / (is_positive.sum() + is_negative.sum() + 2)
    log_ratios = sum(
        count
        * np.log(
            np.maximum(count, 1) / np.maximum(pos_counts + neg_counts, 1) / expected
        )
        for count, expected in ((pos_counts, prior), (neg_counts, 1 - prior))
    )
    has_min_lift = pos_counts * (1 - prior) >= _MIN_LIFT * neg_counts * prior
    candidates = np.flatnonzero(has_min_lift & (log_ratios >= _MIN_EVIDENCE))
    most_frequent = np.argsort(-pos_counts[candidates], kind="stable")[
        :_MAX_FEATURES_PER_CLASSIFIER
    ]
    selected = np.sort(candidates[most_frequent])
    return matrix.features[selected], log_ratios[selected]
