"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelftally.llm import ragged
from shelftally.llm.columns import valid_text
from shelftally.llm.texts import (
    letter_mask,
    lower_code_points,
    make_text_udf,
    text_slices,
)

UNDETERMINED = "und"

# Cap on the number of log-probabilities in a model (64 MB), since the full matrix is broadcast to every task.
MAX_MODEL_CELLS = 1 << 24

_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram bucket log-probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    def identify(self, text: Column) -> Column:
        """Return a struct of the most likely language (`lang_pred`) and its posterior probability (`score`).

        Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
        Ties resolve to the language that sorts first.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors
        max_order = self.max_order
        broadcast_log_probs = SparkSession.active().sparkContext.broadcast(
            self.log_probabilities
        )

        def identify_language(texts: pa.Array) -> pa.Array:
            log_probs = broadcast_log_probs.value
            predictions = np.full(len(texts), len(log_probs))
            score = np.zeros(len(texts))
            if len(log_probs):
                bucket_ids, offsets = _ngram_buckets(
                    texts, max_order, log_probs.shape[1]
                )
                log_joint = np.array(
                    [
                        ragged.segment_sums(sum(map(row.take, bucket_ids)), offsets)
                        for row in log_probs
                    ]
                )
                log_joint += log_priors[:, None]
                has_letter = np.maximum.reduceat(bucket_ids[0], offsets[:-1]) > 0
                predictions[has_letter] = log_joint.argmax(axis=0)[has_letter]
                score[has_letter] = (
                    1
                    / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letter]
                )
            return ragged.to_structs(lang_pred=labels.take(predictions), score=score)

        return make_text_udf(identify_language, "lang_pred string, score double")(text)


def train_language_model(
    docs: DataFrame, max_order: int = 3, bucket_bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Train on n-grams of 1 to `max_order` characters from the full `text` of every row with a non-null `lang`.

    Counts are pre-aggregated per task, so a dominant language costs no more to shuffle than a rare
    one. Duplicate rows are counted each time. Languages whose texts have no letters are excluded.
    Raises `ValueError` if the number of languages times the number of buckets exceeds `MAX_MODEL_CELLS`.
    """
    n_buckets = 1 << bucket_bits
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_text()
    )
    docs_per_lang = dict(
        labelled.groupBy("lang").count().take(MAX_MODEL_CELLS // n_buckets + 1)
    )
    if len(docs_per_lang) * n_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"more than {MAX_MODEL_CELLS // n_buckets} languages: lower bucket_bits or clean up lang"
        )
    languages = sorted(docs_per_lang)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets), np.int64)
        for langs, texts in (batch.columns for batch in batches):
            for lang in pc.unique(langs):
                lang_texts = texts.filter(pc.equal(langs, lang)).drop_null()
                row = counts[languages.index(lang.as_py())]
                for text_slice in text_slices(lang_texts):
                    for bucket_ids in _ngram_buckets(
                        lang_texts[text_slice], max_order, n_buckets
                    )[0]:
                        row += np.bincount(bucket_ids, minlength=n_buckets)
        counts[:, 0] = 0
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts.ravel()[cells]], ["cell", "n"])

    cells = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[nonempty_rows] + np.float32(smoothing)
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_probabilities[:, 0] = 0
    labels = tuple(languages[row] for row in nonempty_rows)
    doc_counts = np.array([docs_per_lang[label] for label in labels], float)
    return LanguageModel(
        labels, np.log(doc_counts / doc_counts.sum()), log_probabilities, max_order
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, regardless of its id. Other columns are ignored."""
    return docs.select("doc_id", model.identify(valid_text()).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` (default: all model languages) with score >= `min_score`."""
    prediction = model.identify(valid_text())
    allowed_languages = list(model.languages if wanted is None else wanted)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _ngram_buckets(
    texts: pa.Array, max_order: int, n_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a sparse count matrix: per-order bucket ids of the n-gram ending at each character, and row offsets.

    All non-letters map to the same separator symbol. Bucket 0 is reserved for n-grams without
    letters and has zero weight.
    """
    characters, offsets = lower_code_points(texts, " " * max_order)
    is_letter = letter_mask(characters)
    symbols = characters * is_letter
    hashes = np.ones(len(symbols), np.uint32)
    has_letter = np.zeros(len(symbols), bool)
    bucket_ids = []
    for _ in range(max_order):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + symbols) * _HASH_FACTOR
        has_letter = np.roll(has_letter, 1) | is_letter
        bucket_ids.append(
            (
                np.maximum(hashes >> (33 - n_buckets.bit_length()), 1) * has_letter
            ).astype(np.intp)
        )
    return bucket_ids, offsets
