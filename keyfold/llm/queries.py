"""Predefined queries that run the corpus operators over a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html). Each query takes ``(spark, data_dir)`` and returns one row per input
row. Long values are returned as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import pathlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.bpe import Vocabulary, with_decoded_text, with_token_ids
from keyfold.llm.corpus import text_or_empty, resolve_tokenizer_path, extract_words
from keyfold.llm.exact import flag_exact_duplicates
from keyfold.llm.jaccard import cluster_near_duplicates
from keyfold.llm.mixing import cycled_weights, plan_source_mix
from keyfold.llm.quality import QualityModel, fit_quality_model, with_quality_scores
from keyfold.llm.substrings import remove_duplicate_passages
from keyfold.llm.templates import extract_main_text
from keyfold.session import configure_session
from keyfold.sources.sizing import repartition_for_parsing

JUNK, TOXIC, CLEAN = range(3)
SOURCE_WEIGHTS = (5, 2, 1)
WORD_VOCABULARY = "word_bpe_49k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_duckdb_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. The SQL expects views named after the tables."""
    return (pathlib.Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def fit_model_from_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model with three grades: junk, well-formed but toxic, and clean."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 1, CLEAN)
    )
    return fit_quality_model(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").select(
            "doc_id", grade.alias("grade")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with round-robin source weights of 5, 2, 1."""
    plan = plan_source_mix(
        read_table(spark, data_dir, "documents"), cycled_weights(SOURCE_WEIGHTS)
    )
    return plan.usage().drop("identity")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        repartition_for_parsing(read_table(spark, data_dir, "pages"), "page_id")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    scored_df = with_quality_scores(docs, fit_model_from_labels(docs, data_dir), CLEAN)
    return scored_df.select(
        "doc_id", "expected_grade", "tail_probability", F.col("selected").alias("keep")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, flagging the document with the largest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    hashed_df = docs.select(
        "doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return flag_exact_duplicates(hashed_df, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY))
    return with_decoded_text(
        with_token_ids(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages (35+ words) and a digest of the remaining words."""
    kept_digest = F.sha2(F.array_join(extract_words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"), "doc_id")
