"""Score documents for toxicity after their spelling has been restored by `deobfuscation`.

A few words can make a long document toxic, so the score does not average over the text. Spark first
selects a vocabulary of words and word prefixes that are more common in toxic documents, using all
labelled documents. A logistic regression with sparse, non-negative weights then scores the vocabulary
terms found in a text, so harmless text around them cannot lower the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, xxhash64, zeroifnull

from shelftally.llm import ragged
from shelftally.llm.columns import valid_text
from shelftally.llm.deobfuscation import CharacterModel, train_character_model
from shelftally.llm.fitting import (
    SampleLimit,
    SparseRows,
    dot,
    labelled_texts,
    minimize,
    sigmoid,
    training_sample,
)
from shelftally.llm.texts import Words, mix64, make_text_udf, text_slices
from shelftally.sinks.scratch import materialize

# Prefix lengths, in bytes, used to approximate word stems.
_STEM_BYTES = (4, 5, 6, 7, 8)
# A selected term must be at least this many times as common in toxic documents as in clean ones.
_MIN_ODDS_RATIO = 4
# Above this log-likelihood ratio, a term's L1 penalty is scaled down in inverse proportion to it.
_STRONG_G_SCORE = 30
_COUNT_SLICE_BYTES = 2 << 20
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, the sorted vocabulary hashes (`cues`), and their `weights`."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts match no terms and score lowest."""

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            features = _extract_features(self.characters.restore(texts), self.cues)
            return pa.array(sigmoid(features.times(self.weights) + self.bias))

        return make_text_udf(predict_toxicity, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    l1_penalty: float = 0.3,
    max_iter: int = 200,
) -> ToxicityModel:
    """Train a toxicity model from `docs` and `labels` (`doc_id`, `toxic` 0 or 1).

    The character model is trained on all documents. The vocabulary includes every qualifying term from
    the labelled documents, deduplicated by text. Only the weights are fitted on a sample, capped by
    `sample_limit` and regularised by `l1_penalty`. Null ids and labels are ignored, and an id or a text
    with conflicting labels is treated as toxic. Unless both classes are present, the vocabulary is empty
    and every text is scored with the smoothed class prior.
    """
    char_model = train_character_model(docs)
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    labelled = (
        labelled_texts(docs, labels).groupBy("text").agg(F.max("label").alias("label"))
    )
    labelled = materialize(labelled.withColumn("doc_id", xxhash64("text")))
    vocab, g_scores = _select_toxic_terms(
        labelled, labelled_texts(labelled, labelled, sample_limit.rows), char_model
    )
    penalties = l1_penalty * np.minimum(1, _STRONG_G_SCORE / g_scores)
    features, y = training_sample(
        labelled,
        labelled,
        lambda texts: _extract_features(char_model.restore(texts), vocab),
        sample_limit,
    )
    prior_logit = float(np.log((y.sum() + 0.1) / (len(y) - y.sum() + 0.9)))
    if not len(features.columns):
        return ToxicityModel(char_model, vocab, np.zeros(len(vocab)), prior_logit)

    # Parameterise the weights as squares, which keeps them non-negative and makes their L1 penalty smooth.
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, bias = params[:-1], params[-1]
        logits = features.times(sqrt_weights**2) + bias
        errors = sigmoid(logits) - y
        loss = (np.logaddexp(0, logits) - y * logits).sum() + dot(
            penalties, sqrt_weights**2
        )
        gradient = (
            2
            * sqrt_weights
            * (features.transposed_times(errors, len(sqrt_weights)) + penalties)
        )
        return loss / len(y), np.append(gradient, errors.sum()) / len(y)

    best_params = minimize(
        objective, np.append(np.full(len(vocab), 0.1), prior_logit), max_iter
    )
    return ToxicityModel(
        char_model, vocab, best_params[:-1] ** 2, float(best_params[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, regardless of its id. Other columns are ignored."""
    return docs.select("doc_id", model.score(valid_text()).alias("score"))


def _select_toxic_terms(
    labelled: DataFrame, sample: DataFrame, char_model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of terms overrepresented in the toxic `labelled` texts, and their G-test scores.

    Only terms that occur in the training `sample` are collected to the driver, with no cap on their number.
    Any other term's weight would depend on the penalty alone, so it would be zero and not affect scores.
    """
    class_counts = dict(labelled.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.uint64), np.empty(0)
    base_rate = class_counts[1] / (class_counts[0] + class_counts[1])

    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    g_score = toxic * log(toxic_rate / base_rate) + clean * zeroifnull(
        log((1 - toxic_rate) / (1 - base_rate))
    )
    counts = _term_counts(labelled, char_model)
    candidates = counts.filter(
        (toxic >= 2) & (toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * clean * base_rate)
    )
    selected = candidates.join(
        _term_counts(sample, char_model).select("term").hint("merge"),
        "term",
        "left_semi",
    )
    term_scores = selected.select("term", g_score.alias("evidence")).toArrow()
    vocab, order = np.unique(
        term_scores["term"].to_numpy().view(np.uint64), return_index=True
    )
    return vocab, term_scores["evidence"].to_numpy()[order]


def _term_counts(labelled: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Return the document frequency of each `term` in `toxic` and in `clean` texts."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            labels = batch["label"].to_numpy()
            for chunk in text_slices(texts, _COUNT_SLICE_BYTES):
                terms_by_label = [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
                for subchunk in text_slices(texts[chunk]):
                    terms, offsets = _hash_terms(
                        char_model.restore(texts[chunk][subchunk])
                    )
                    for label, doc_terms in zip(
                        labels[chunk][subchunk], np.split(terms, offsets[1:-1])
                    ):
                        doc_terms.sort()
                        terms_by_label[label].append(
                            doc_terms[ragged.run_starts(doc_terms)]
                        )
                for label in (0, 1):
                    terms, counts = np.unique(
                        np.concatenate(terms_by_label[label]), return_counts=True
                    )
                    counts_by_label = {
                        "toxic": counts * label,
                        "clean": counts * (1 - label),
                    }
                    yield pa.record_batch(
                        {"term": terms.view(np.int64), **counts_by_label}
                    )

    counts = labelled.select("text", "label").mapInArrow(
        count_documents, "term long, toxic long, clean long"
    )
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and each text's offset into them."""
    words = Words.of(texts)
    prefixes = words.heads()
    stems = [mix64(~(prefixes << np.uint64(64 - 8 * size))) for size in _STEM_BYTES]
    mask = words.lengths[:, None] > np.array([0, *_STEM_BYTES])
    return (
        np.column_stack([words.hashes(), *stems])[mask],
        ragged.lengths_to_offsets(mask.sum(axis=1))[words.offsets],
    )


def _extract_features(texts: pa.Array, vocab: np.ndarray) -> SparseRows:
    """Return a sparse document-term matrix of log2(1 + count) for the terms in `vocab`."""
    terms, offsets = _hash_terms(texts)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocab % _PREFILTER_SIZE] = True
    indices = np.flatnonzero(prefilter[terms.view(np.int64) & (_PREFILTER_SIZE - 1)])
    columns = np.searchsorted(vocab, terms[indices])
    in_vocab = vocab.take(columns, mode="clip") == terms[indices]
    counts = SparseRows.counting(
        np.searchsorted(offsets, indices[in_vocab], "right") - 1,
        columns[in_vocab],
        len(texts),
    )
    return SparseRows(counts.columns, np.log2(1 + counts.values), counts.offsets)
