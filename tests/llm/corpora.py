"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept digest keep_id line lines document bucket class_id matches scan row label grade ids piece start "
    "length rank offset sequence_id n_removed held_out tails guess part _document_0 _gone_0 _scan_0 _stays_0 a.b"
).split()

SYLLABLES = {
    "northern": "sk or vin ald ur hei mj stra nd ek".split(),
    "southern": "la mi to que ra ño ción be lu sa".split(),
    "eastern": "жи ва ко сто ль не пра ду ем ши".split(),
}


def generate_text(
    rng: random.Random, num_words: int, language: str = "northern"
) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1, "southern")
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, empty, wordless and very long texts, ties, and duplicate IDs and rows."""
    rng = random.Random(0)
    base_text = generate_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "?! -- 12"),
        (9005, "..."),
        (9006, "İ ΑΣ é́ 𝒳 😀 \x00 it's <|endoftext|> x y"),
        (9007, "z" * 5000),
        (9008, generate_text(rng, 90_000)),
        (9009, base_text),
        (9009, base_text),
        (9010, base_text.upper()),
        (9011, generate_text(rng, 30)),
        (9011, generate_text(rng, 30)),
        (None, generate_text(rng, 25)),
        (None, None),
        (-(2**63), "lowest id"),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, optionally adding `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(3)
    return (
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))
        if add_conflicting_columns
        else docs_df
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def meets_jaccard_threshold(left: set, right: set) -> bool:
    """Return whether two sets have a Jaccard similarity of at least 0.8."""
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def find_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components
