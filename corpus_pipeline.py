"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --py-files shelftally.zip corpus_pipeline.py DATA OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns, including any
extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelftally.llm.decontamination import remove_contaminated
from shelftally.llm.jaccard_join import deduplicate_by_cluster
from shelftally.llm.language import filter_by_language, train_language_model
from shelftally.llm.line_dedup import is_non_blank, remove_duplicate_lines
from shelftally.llm.packing import tokenize_and_chunk, pack
from shelftally.llm.queries import PACKING_END_ID, TOKENIZER_FILE, read_table
from shelftally.llm.tokenizing import tokenizer_path
from shelftally.session import build_session, changed_settings
from shelftally.sinks.scratch import materialize_with_cleanup

# Arrow batches are held off-heap on both the JVM and Python sides, alongside the models cached by the workers.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "5m"}


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labeled rows and drop documents that clearly match no known language.

    Drops text that is null, empty or has no letters. A null `lang` only excludes a row from training.
    """
    with changed_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first; drop blank or null documents and recompute `n_chars`."""
    deduplicated = remove_duplicate_lines(docs).filter(is_non_blank("text"))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Identical rows collapse to one."""
    with changed_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return deduplicate_by_cluster(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in `sf_dir` or contain a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` of each document chunk and its position in a packed 2,048-token sequence."""
    with changed_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return pack(
            tokenize_and_chunk(docs, tokenizer_path(TOKENIZER_FILE), PACKING_END_ID)
        )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
