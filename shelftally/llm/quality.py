"""Grade documents by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent score, and ordered
thresholds map that score to a grade: P(grade >= g) = sigmoid(score - threshold of g).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelftally.llm import ragged
from shelftally.llm.columns import valid_text
from shelftally.llm.fitting import (
    SampleLimit,
    SparseRows,
    dot,
    minimize,
    sigmoid,
    training_sample,
)
from shelftally.llm.texts import TOKEN_BYTES, WORD_BYTES, Words, mix64, make_text_udf

# Character class of each byte for token shape features: letters map to "a", digits to "0", symbols to themselves.
_CHAR_SHAPES = np.where(list(WORD_BYTES), ord("a"), np.arange(256))
_CHAR_SHAPES[list(b"0123456789")] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending `grades`, a threshold for each grade but the lowest, and shared `weights`."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def tails(self, text: Column) -> Column:
        """Return an array column with the tail probability P(grade >= g) for each g in `grades`."""
        weights = self.weights
        thresholds = np.array([-np.inf, *self.thresholds])

        def predict_tail_probs(texts: pa.Array) -> pa.Array:
            tail_probs = sigmoid(
                _extract_features(texts, len(weights)).times(weights)[:, None]
                - thresholds
            )
            return ragged.to_lists(
                tail_probs.ravel(), np.arange(0, tail_probs.size + 1, len(thresholds))
            )

        return make_text_udf(predict_tail_probs, "array<double>")(text)


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    bucket_bits: int = 17,
    l2_penalty: float = 0.05,
    max_iter: int = 80,
) -> QualityModel:
    """Fit the model to `ratings` (`doc_id`, numeric `grade`) by maximum likelihood with L2 regularization.

    Training uses a random sample of the rated documents, capped by `sample_limit`. Ratings with a null
    id or grade are ignored, and the highest grade is used for duplicate ids. If there are no ratings,
    the model has the single grade 0.
    """
    n_features = 1 << bucket_bits
    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    features, targets = training_sample(
        docs, labels, lambda texts: _extract_features(texts, n_features), sample_limit
    )
    grades, grade_idx = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()) or (0.0,), (), np.zeros(n_features, np.float32)
        )

    def to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        """Build thresholds from the lowest one and the log gaps above it, which guarantees ascending order."""
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        threshold_params = params[n_features:]
        scores = features.times(weights.astype(np.float32))
        cutpoints = np.concatenate(
            [[-np.inf], to_thresholds(threshold_params), [np.inf]]
        )
        p_at_least = sigmoid(scores - cutpoints[grade_idx])
        p_above = sigmoid(scores - cutpoints[grade_idx + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        cutpoint_grad = (
            np.bincount(grade_idx, lower, len(cutpoints))
            - np.bincount(grade_idx + 1, upper, len(cutpoints))
        )[1:-1]
        threshold_param_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        weight_grad = (
            features.transposed_times(upper - lower, n_features) + l2_penalty * weights
        )
        loss = l2_penalty / 2 * dot(weights, weights) - np.log(likelihood).sum()
        return loss / len(grade_idx), np.append(
            weight_grad, threshold_param_grad
        ) / len(grade_idx)

    fitted_params = minimize(
        objective, np.zeros(n_features + len(grades) - 1), max_iter
    )
    thresholds = to_thresholds(fitted_params[n_features:])
    return QualityModel(
        tuple(grades.tolist()),
        tuple(thresholds.tolist()),
        fitted_params[:n_features].astype(np.float32),
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` (of `min_grade` or higher) and `kept` for each row.

    A document is kept if that probability is at least `min_probability`. Null text is treated as empty.
    Null or duplicate ids and extra columns do not affect grading. Empty input returns no rows.
    """
    tail_probs = [col("tails")[grade_idx] for grade_idx in range(len(model.grades))]
    increments = np.diff(model.grades, prepend=0).tolist()
    min_grade_prob = next(
        (prob for prob, grade in zip(tail_probs, model.grades) if grade >= min_grade),
        lit(0.0),
    )
    return docs.select("doc_id", model.tails(valid_text()).alias("tails")).select(
        "doc_id",
        sum(increment * prob for increment, prob in zip(increments, tail_probs)).alias(
            "expected_grade"
        ),
        min_grade_prob.alias("tail_probability"),
        (min_grade_prob >= min_probability).alias("kept"),
    )


def _extract_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Return square-root term frequencies of tokens and token shapes, hashed into `n_features` columns.

    A shape encodes the classes of a token's first and last characters and whether it repeats the previous token.
    """
    tokens = Words.of(texts, TOKEN_BYTES)
    hashes = tokens.hashes()
    text_indices = ragged.parent_indices(tokens.offsets)
    is_repeat = ~(ragged.run_starts(hashes) | ragged.run_starts(text_indices))
    first = _CHAR_SHAPES[tokens.data[tokens.starts]]
    last = _CHAR_SHAPES[tokens.data[tokens.starts + tokens.lengths - 1]]
    shape_hashes = mix64(~(first << 9 | last << 1 | is_repeat).astype(np.uint64))
    columns = (np.append(hashes, shape_hashes) & np.uint64(n_features - 1)).astype(
        np.int64
    )
    counts = SparseRows.counting(np.tile(text_indices, 2), columns, len(texts))
    totals = np.repeat(tokens.counts.astype(np.float32), np.diff(counts.offsets))
    return SparseRows(counts.columns, np.sqrt(counts.values / totals), counts.offsets)
