"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelftally.llm import deobfuscation
from shelftally.llm.texts import letter_mask, lower_code_points
from shelftally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!d!0t": "idiot",
    "$TUP1D": "stupid",
    "1053r": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l 0 s 3 r": "loser",
    "id iot": "idiot",
    "stu-pid": "stupid",
    "stuuuuupid": "stupid",
    "stuupid": "stupid",
    "l0000ser": "loser",
    "worthle$$": "worthless",
}


def make_labelled_rows(seed, num_docs):
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        is_toxic = rng.random() < 0.3
        words = (
            generate_text(rng, 60).split()
            + rng.choices(INSULTS, k=rng.randint(1, 2)) * is_toxic
        )
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))) + ".", int(is_toxic))
        )
    return rows


def make_labels_df(spark, rows):
    doc_ids, labels = (
        pa.array([row[field] for row in rows], pa.int64()) for field in (0, -1)
    )
    return make_df(spark, doc_id=doc_ids, toxic=labels)


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(1, 1200)
    labels_df = make_labels_df(
        spark, [*rows, rows[0], (None, 1), (9001, 0), (9002, None)]
    )
    return train_toxicity_model(
        make_docs_df(spark, [row[:2] for row in rows] + make_edge_case_rows()),
        labels_df,
    )


def deobfuscate_texts(model, *texts):
    return model.characters.restore(pa.array(texts)).to_pylist()


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words(model, disguise):
    assert deobfuscate_texts(model, f"Skor {disguise} vinald") == [
        f"skor {OBFUSCATIONS[disguise]} vinald"
    ]


def test_plain_text_and_numbers_are_unchanged(model):
    texts = [
        "",
        "skor, vinald! 2024 (hei) 1 2 3 $5.",
        generate_text(random.Random(2), 500),
    ]
    assert deobfuscate_texts(model, *texts) == texts


@pytest.mark.parametrize("text", ["1d1", "s k 0 r", "aaa1", "v1n-4", "e3k||"])
def test_decoder_finds_minimum_cost_path(model, text):
    def get_ngram_costs(code_points):
        code_points = np.array(code_points, np.uint32)
        symbols = deobfuscation._encode_symbols(code_points, letter_mask(code_points))
        return model.characters.costs[deobfuscation._ngram_ids(symbols)]

    code_points, _ = lower_code_points(pa.array([text]), "\n" * 4)
    high_surprisal = get_ngram_costs(code_points) >= deobfuscation._SURPRISAL_THRESHOLD
    positions, candidates, costs = deobfuscation._build_lattice(
        code_points, letter_mask(code_points), high_surprisal
    )
    path_costs = {}
    for path in product(*[np.flatnonzero(row < np.inf) for row in costs]):
        decoded = code_points.copy()
        path_indices = (np.arange(len(positions)), list(path))
        decoded[positions] = candidates[path_indices]
        decoded = decoded[decoded != deobfuscation._DELETION_SENTINEL]
        path_costs.setdefault("".join(map(chr, decoded[4:-4])), []).append(
            costs[path_indices].sum() + get_ngram_costs(decoded).sum()
        )
    assert min(path_costs[deobfuscate_texts(model, text)[0]]) == pytest.approx(
        min(map(min, path_costs.values())), abs=1e-3
    )


def test_classifies_held_out_and_obfuscated_documents(spark, model, as_if_large):
    rng, rows = random.Random(3), make_labelled_rows(4, 200)
    rows += [
        (doc_id, f"{generate_text(rng, 30)} {word} {generate_text(rng, 30)}", 1)
        for doc_id, word in enumerate(OBFUSCATIONS, 200)
    ]
    rows.append((300, f"{generate_text(rng, 80_000)} 1d10t", 1))
    scores = sorted(
        collect_sorted_rows(
            score_toxicity(make_docs_df(spark, [row[:2] for row in rows]), model)
        )
    )
    assert [int(score >= 0.3) for _, score in scores] == [label for _, _, label in rows]


def train_with_toxic_texts(spark, toxic_texts):
    rows = make_labelled_rows(1, 600) + [
        (doc_id, text, 1) for doc_id, text in enumerate(toxic_texts, 1000)
    ]
    return train_toxicity_model(
        make_docs_df(spark, [row[:2] for row in rows]), make_labels_df(spark, rows)
    )


def make_long_toxic_text():
    # Synthetic test data: one insult plus 1,000 benign words that appear in no other text.
    rng = random.Random(5)
    syllables = ["".join(letters) for letters in product("bcfgpwz", "aeiou", "bcfgpwz")]
    return " ".join(
        ["idiot", *("".join(rng.sample(syllables, 3)) for _ in range(1000))]
    )


def test_training_deduplicates_repeated_long_toxic_text(spark):
    text = make_long_toxic_text()
    rows = make_labelled_rows(4, 200)
    trained_model = train_with_toxic_texts(spark, [text] * 300)
    rows.append((200, text.removeprefix("idiot "), 0))
    scores = sorted(
        collect_sorted_rows(
            score_toxicity(
                make_docs_df(spark, [row[:2] for row in rows]), trained_model
            )
        )
    )
    assert [int(score >= 0.3) for _, score in scores] == [label for _, _, label in rows]
    assert len(trained_model.cues) < 1000


def test_thousands_of_stronger_features_do_not_displace_insults(spark):
    text = make_long_toxic_text()
    rows = make_labelled_rows(4, 200)
    trained_model = train_with_toxic_texts(spark, [f"{text} {i}" for i in range(300)])
    scores = sorted(
        collect_sorted_rows(
            score_toxicity(
                make_docs_df(spark, [row[:2] for row in rows]), trained_model
            )
        )
    )
    assert [int(score >= 0.3) for _, score in scores] == [label for _, _, label in rows]
    assert len(trained_model.cues) > 5000


def test_edge_cases_have_low_scores(spark, model):
    rows = [*make_edge_case_rows(), (1, "a 1 " * 3000), (2, "x" + "$" * 5000)]
    scores = collect_sorted_rows(score_toxicity(make_docs_df(spark, rows), model))
    assert len(scores) == len(rows) and all(0 <= score < 0.1 for _, score in scores)


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_toxicity_model(
        make_docs_df(spark, []), make_labels_df(spark, [])
    )
    assert collect_sorted_rows(
        score_toxicity(make_docs_df(spark, [(1, "idiot")]), empty_model)
    ) == [(1, pytest.approx(0.1))]
    assert collect_sorted_rows(score_toxicity(make_docs_df(spark, []), model)) == []
