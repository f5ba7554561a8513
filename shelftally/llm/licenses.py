"""Detect license text in documents using diagonal voting.

Each rolling word k-gram of a document is joined to its positions in the templates. The k-grams of a
template occurrence all share one diagonal: the document position minus the template position.
Insertions and deletions shift the diagonal slightly, so neighbouring diagonals are merged. Spans with
enough votes are then aligned with their templates word by word.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from shelftally.llm import ragged
from shelftally.llm.license_templates import DEFAULT_TEMPLATES, Template
from shelftally.llm.texts import Words, gram_hashes, make_text_udf
from shelftally.operators.joins import materialize_lookup

GRAM_WORDS = 3

_SCAN_TYPE = "n_words long, matches array<struct<start: long, stop: long, label: string, similarity: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the verified `matches`, sorted by position, for each input row.

    A match covers the zero-based word range [`start`, `stop`) and carries its template's `label`. Its
    `similarity` is the longest common subsequence length divided by the length of the span or template,
    whichever is longer. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Every occurrence of an exact template is reported; when matches of the same fuzzy
    template overlap, only the best is kept.

    Null and empty texts have no matches. Null or duplicate ids and extra columns do not affect matching.
    Empty input returns no rows.
    """
    template_words = Words.of(
        pa.array([template.text for template in templates], pa.string())
    )
    if not templates or not template_words.counts.all():
        raise ValueError("a scan needs templates, each with at least one word")

    keyed_docs = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("row"))
    spans = _find_candidate_spans(
        keyed_docs, _template_grams(templates, template_words, gram_words)
    )
    spans = spans.groupBy("row").agg(
        collect_list(struct("template", "start", "stop")).alias("spans")
    )
    scan_result = _verify_candidate_spans(
        col("text"), col("spans"), templates, template_words
    )
    scanned_docs = keyed_docs.join(materialize_lookup(spans), "row", "left").withColumn(
        "scan", scan_result
    )
    return scanned_docs.select("doc_id", "scan.*")


def _template_grams(
    templates: Sequence[Template], template_words: Words, gram_words: int
) -> pa.Table:
    """Index each template's k-grams with their positions (`place`). A template shorter than k is a single gram."""
    rows, hashes = [], template_words.hashes()
    for template_id, (template, length) in enumerate(
        zip(templates, template_words.counts.tolist())
    ):
        size = min(gram_words, length)
        grams, _ = gram_hashes(
            hashes, template_words.offsets[template_id : template_id + 2], size
        )
        # Up to `slack` words may differ, and each one invalidates at most `size` grams.
        slack = int(length / template.min_similarity) - length
        match_params = {
            "template": template_id,
            "length": length,
            "slack": slack,
            "quorum": max(len(grams) - size * slack, 1),
        }
        for position, gram in enumerate(grams.view(np.int64)):
            rows.append({"gram": gram, "size": size, "place": position, **match_params})
    return pa.Table.from_pylist(rows)


def _find_candidate_spans(keyed_docs: DataFrame, gram_index: pa.Table) -> DataFrame:
    """Return the word ranges [`start`, `stop`) of each `row` that may contain a `template`."""
    sizes = sorted(set(gram_index["size"].to_pylist()))

    def hash_rolling_grams(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        hashes = words.hashes()
        gram_lists = [gram_hashes(hashes, words.offsets, size) for size in sizes]
        by_size = pa.concat_arrays(
            [
                ragged.to_lists(grams.view(np.int64), offsets)
                for grams, offsets in gram_lists
            ]
        )
        by_text = by_size.take(
            np.arange(len(by_size)).reshape(len(sizes), -1).T.ravel()
        )
        return ragged.to_lists(by_text, np.arange(0, len(by_text) + 1, len(sizes)))

    grams_by_size = make_text_udf(hash_rolling_grams, "array<array<long>>")("text")
    gram_lists = keyed_docs.select("row", explode_outer(grams_by_size).alias("grams"))
    grams = gram_lists.select("row", posexplode("grams").alias("word", "gram"))
    votes = grams.join(
        materialize_lookup(
            keyed_docs.sparkSession.createDataFrame(gram_index).coalesce(1)
        ),
        "gram",
    )

    group_cols = ["row", "template", "length", "slack", "quorum"]
    diagonals = votes.groupBy(*group_cols, expr("word - place AS diagonal")).agg(
        count("*").alias("votes")
    )
    window = Window.partitionBy(group_cols).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("slack")
    bands = diagonals.withColumn("band", count_if(is_band_start).over(window)).groupBy(
        *group_cols, "band"
    )
    spans = bands.agg(
        greatest(F.min("diagonal") - col("slack"), lit(0)).alias("start"),
        (F.max("diagonal") + col("length") + col("slack")).alias("stop"),
        F.sum("votes").alias("votes"),
    )
    return spans.filter(col("votes") >= col("quorum"))


def _verify_candidate_spans(
    text: Column, spans: Column, templates: Sequence[Template], template_words: Words
) -> Column:
    words_by_template = ragged.to_lists(
        template_words.spellings(), template_words.offsets
    ).to_pylist()
    match_type = pa.struct(
        {
            "start": pa.int64(),
            "stop": pa.int64(),
            "label": pa.string(),
            "similarity": pa.float64(),
        }
    )

    def verify_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = Words.of(texts)
        words_by_row = ragged.to_lists(words.spellings(), words.offsets)
        matches = []
        for row, row_spans in enumerate(spans.to_pylist()):
            row_matches = []
            for span in row_spans or ():
                template_id = span["template"]
                span_start = span["start"]
                span_words = (
                    words_by_row[row].values[span_start : span["stop"]].to_pylist()
                )
                if alignment := _align(
                    span_words,
                    words_by_template[template_id],
                    templates[template_id].min_similarity,
                ):
                    start, stop, similarity = alignment
                    row_matches.append(
                        (template_id, span_start + start, span_start + stop, similarity)
                    )
            matches.append(sorted(_resolve_overlapping_matches(row_matches, templates)))
        return ragged.to_structs(
            n_words=words.counts, matches=pa.array(matches, pa.list_(match_type))
        )

    return make_text_udf(verify_spans, _SCAN_TYPE)(text, spans)


def _resolve_overlapping_matches(
    matches: list[tuple], templates: Sequence[Template]
) -> list[tuple]:
    """Return labelled matches, keeping only the best where matches of the same fuzzy template overlap.

    A phrase repeated within a notice makes a single occurrence vote on several diagonals.
    """
    resolved = []
    for template_id, start, stop, similarity in sorted(set(matches)):
        if not (
            resolved
            and resolved[-1][0] == template_id
            and start < resolved[-1][2]
            and templates[template_id].min_similarity < 1
        ):
            resolved.append((template_id, start, stop, similarity))
        elif similarity > resolved[-1][3]:
            resolved[-1] = (template_id, start, stop, similarity)
    return [
        (start, stop, templates[template_id].label, similarity)
        for template_id, start, stop, similarity in resolved
    ]


def _align(
    span_words: list[bytes], template_words: list[bytes], min_similarity: float
) -> tuple[int, int, float] | None:
    """Return (start, stop, similarity) for the range of `span_words` that best matches `template_words`.

    Ties go to the shortest range. Returns None if no range reaches `min_similarity`. Uses a bit-parallel
    longest common subsequence algorithm with one bit per template word (Crochemore et al., 2001).
    """
    word_masks = {}
    for position, word in enumerate(template_words):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    hits = [
        (word_idx, word_masks[word])
        for word_idx, word in enumerate(span_words)
        if word in word_masks
    ]
    best = None
    full_mask = (1 << len(template_words)) - 1
    for first_hit in range(len(hits) - int(min_similarity * len(template_words)) + 1):
        unmatched = full_mask
        for word_idx, word_mask in hits[
            first_hit : first_hit + int(len(template_words) / min_similarity)
        ]:
            matched = unmatched & word_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
            start, stop = hits[first_hit][0], word_idx + 1
            similarity = (len(template_words) - unmatched.bit_count()) / max(
                len(template_words), stop - start
            )
            if similarity >= min_similarity and (
                not best or (similarity, start - stop) > (best[2], best[0] - best[1])
            ):
                best = start, stop, similarity
    return best
