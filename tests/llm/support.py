"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.corpus import resolve_tokenizer_path
from tests.support import get_env_dir_or_skip

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "identity",
        "size",
        "count",
        "digest",
        "shard",
        "node",
        "tokens",
        "host",
        "key",
        "entry",
        "part",
    ),
    *(
        "kept",
        "keep_id",
        "group_size",
        "copies",
        "repeat",
        "weight",
        "start",
        "fingerprint",
        "n_near",
        "secrets",
    ),
    *(
        "token_ids",
        "decoded",
        "selected",
        "expected_grade",
        "grade",
        "features",
        "spans",
        "constant",
        "odd.name",
    ),
)


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def write_tables(output_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def get_vocabulary_path(name: str) -> str:
    return resolve_tokenizer_path(name, get_env_dir_or_skip("TOKENIZER_DIR"))


def prose(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of `num_words` synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions to the text."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(3)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


LONG_TEXT = prose("long", 60_000)

EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE",
        "one\x0b",
        "Één twee",
        "één twee",
        "a\xa0b c\x1cd e f g\0h 😀",
    ),
    *(
        "x " * 80,
        "x " * 81,
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 0, 50),
        "1 2 3 4",
        "1 2 3 4 5",
        "1 2\r\n3\f4 5",
    ),
]
