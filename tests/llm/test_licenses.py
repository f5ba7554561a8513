"""Test license scanning against a naive search and on modified notices."""

import random

import pytest

from shelftally.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LICENSE_VARIANTS,
    Template,
)
from shelftally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    tokenize_words,
)


def test_finds_all_exact_matches(spark, as_if_large):
    rng = random.Random(5)
    fragments = [
        "CC",
        "by",
        "BY-NC",
        "MIT",
        "license",
        "Apache",
        "gnu general\npublic",
        "licenses",
        "the",
        "é",
    ]
    rows = [(doc_id, " ".join(rng.choices(fragments, k=40))) for doc_id in range(80)]
    rows += [
        (80, "ends with cc"),
        (81, "by starts"),
        (None, "cc by cc by"),
        *[(82, "MIT License")] * 2,
        *make_edge_case_rows(),
    ]
    templates = (*LICENSE_NAMES, *LICENSE_VARIANTS, Template("accent", "é"))

    def naive_scan(text):
        words, matches = tokenize_words(text), []
        for label, phrase in (
            (template.label, tokenize_words(template.text)) for template in templates
        ):
            starts = (start for start, word in enumerate(words) if word == phrase[0])
            matches += [
                (i, i + len(phrase), label, 1.0)
                for i in starts
                if words[i : i + len(phrase)] == phrase
            ]
        return len(words), [
            dict(zip(("start", "stop", "label", "similarity"), match))
            for match in sorted(matches)
        ]

    result_df = scan_licenses(make_docs_df(spark, rows), templates)
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *naive_scan(text)) for doc_id, text in rows
    )


def test_matches_notices_with_insertions_and_deletions_but_not_fragments(spark):
    rng = random.Random(6)
    (mit_words,) = (
        tokenize_words(template.text)
        for template in LICENSE_NOTICES
        if template.label == "mit-notice"
    )
    modified_words = [
        *mit_words[:10],
        "two",
        "more",
        *mit_words[10:20],
        *mit_words[23:30],
        "other",
        *mit_words[31:],
    ]
    rows = [
        (1, " ".join([generate_text(rng, 7), *modified_words, generate_text(rng, 20)])),
        (2, " ".join(mit_words + mit_words)),
        (3, " ".join([*mit_words[:25], generate_text(rng, 50)])),
        (4, " ".join(rng.sample(mit_words, len(mit_words)))),
    ]
    matches_df = scan_licenses(make_docs_df(spark, rows)).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert collect_sorted_rows(matches_df) == [
        (
            1,
            7,
            7 + len(modified_words),
            "mit-notice",
            (len(mit_words) - 4) / len(mit_words),
        ),
        (2, 0, len(mit_words), "mit-notice", 1.0),
        (2, len(mit_words), 2 * len(mit_words), "mit-notice", 1.0),
    ]


def test_each_notice_matches_only_its_own_label(spark):
    rows = [(doc_id, template.text) for doc_id, template in enumerate(LICENSE_NOTICES)]
    result_df = scan_licenses(make_docs_df(spark, rows), LICENSE_NOTICES)
    assert collect_sorted_rows(result_df, "doc_id", "matches.label") == [
        (doc_id, [template.label]) for doc_id, template in enumerate(LICENSE_NOTICES)
    ]


def test_accepts_empty_input_and_rejects_template_without_words(spark):
    assert collect_sorted_rows(scan_licenses(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(make_docs_df(spark, []), [Template("none", "...")])
