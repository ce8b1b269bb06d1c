"""Corpus preparation pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return rows of ``docs`` unchanged, including any extra columns. Handling of nulls, empty and long texts,
ties, duplicate rows and empty tables is defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.bpe import Vocabulary, with_token_ids
from keyfold.llm.corpus import resolve_tokenizer_path
from keyfold.llm.exact import drop_exact_duplicates
from keyfold.llm.jaccard import drop_near_duplicates
from keyfold.llm.mixing import cycled_weights, plan_source_mix
from keyfold.llm.quality import filter_by_quality
from keyfold.llm.queries import (
    CLEAN,
    SOURCE_WEIGHTS,
    WORD_VOCABULARY,
    fit_model_from_labels,
    read_table,
)
from keyfold.sources.scratch import new_folder, scratch_scope
from keyfold.sources.sizing import repartition_for_parsing


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic. Keep all documents if none is labeled."""
    docs = repartition_for_parsing(docs, "doc_id")
    return filter_by_quality(docs, fit_model_from_labels(docs, sf_dir), CLEAN)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, preserving ids. Each document appears up to three times; empty ones are dropped."""
    return plan_source_mix(docs, cycled_weights(SOURCE_WEIGHTS)).whole_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids. Null or empty text produces no tokens."""
    encoded = with_token_ids(
        repartition_for_parsing(docs, "doc_id"),
        Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY)),
    )
    return encoded.select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet to the checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        output_dir = new_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_dir.root)
        output_dir.remove_at_exit()
        docs = spark.read.parquet(output_dir.root)
    return docs
