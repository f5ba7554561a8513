"""Predefined queries that run each operator on a data directory with `documents`, `benchmark` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from shelftally.llm.decontamination import find_contamination
from shelftally.llm.exact_dedup import DigestIndex
from shelftally.llm.jaccard_join import link_documents
from shelftally.llm.language import identify_languages, train_language_model
from shelftally.llm.license_templates import LICENSE_NAMES
from shelftally.llm.licenses import scan_licenses
from shelftally.llm.line_dedup import remove_duplicate_lines
from shelftally.llm.packing import tokenize_and_chunk, pack
from shelftally.llm.quality import grade_documents, train_quality_model
from shelftally.llm.token_store import TokenStore
from shelftally.llm.tokenizing import tokenizer_path
from shelftally.llm.toxicity import score_toxicity, train_toxicity_model
from shelftally.sinks.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_END_ID = 0
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's verbatim overlap with the benchmark."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        array_min("matches.start").alias("first_hit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the corpus to a new digest index and return each document's deduplication result."""
    dedup_results = DigestIndex(spark, create_scratch_folder(spark)).add(
        read_table(spark, data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document with a model trained without the labels of the 20% marked `held_out`.

    Labels map to three grades: 0 for low quality, 1 for good quality but toxic, and 2 for other good
    quality text. A document is kept if it is more likely to be good quality than low quality.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    grade = col("quality") * (2 - zeroifnull("toxic"))
    ratings = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", grade.alias("grade"))
    )
    return grade_documents(
        docs, train_quality_model(docs, ratings), min_grade=1
    ).withColumn("held_out", held_out)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark))
    store.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE),
        STORE_END_ID,
    )
    return _with_checksum(store.documents())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack(
        _with_checksum(
            tokenize_and_chunk(docs, tokenizer_path(TOKENIZER_FILE), PACKING_END_ID)
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 25% marked `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links with similarity of at least 0.8."""
    return link_documents(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of license family mentions, all labels and the best match similarity per document."""
    matches = col("matches")
    name_matches = F.filter(
        matches,
        lambda match: match["label"].isin([name.label for name in LICENSE_NAMES]),
    )

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["similarity"])).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% marked `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and return each document's text and removed line count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(docs, count_as="n_removed")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
