"""Tests for the predefined queries and the corpus pipeline, using synthetic tables."""

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyfold.llm import queries
from keyfold.llm.corpus import checkpoint_and_cleanup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    sha256,
    table,
    get_vocabulary_path,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

CLEAN_TEXTS = [prose(n, 80) for n in range(60)]
LOW_QUALITY_TEXTS = [prose(-n, 80).replace(" ", "$$$ ") for n in range(1, 31)]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1],
    replace_random_words(CLEAN_TEXTS[2], 0, 1),
    replace_random_words(CLEAN_TEXTS[3], 1, 1),
]
# The credential is a dummy test value.
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    *DUPLICATE_TEXTS,
    f"é token = {'ab' * 16}",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    documents = table(
        (n, text, ["a", "b", None][n % 3]) for n, text in enumerate(TEXTS)
    )
    labels = table(
        [
            *((n, int(n < 60), 0) for n in range(0, 90, 2)),
            (1, None, None),
            (3, 1, None),
        ],
        LABELS_SCHEMA,
    )
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_vocabulary_path(queries.WORD_VOCABULARY))


@pytest.mark.parametrize(
    "name", ["exact_copy_groups", "near_copy_components", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = sorted(connection.sql(queries.get_duckdb_sql(name)).fetchall())
    assert collect_sorted_tuples(getattr(queries, name)(spark, folder)) == expected


def test_bpe_round_trip_matches_reference_tokenizer(spark, folder, library):
    encoded = (
        library.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, folder)) == [
        (
            n,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for n, ids in enumerate(encoded)
    ]


def test_quality_and_mix_reports_include_every_document(spark, folder):
    keep_by_id = dict(
        collect_sorted_tuples(queries.quality_grades(spark, folder), "doc_id", "keep")
    )
    assert [keep_by_id[n] for n in range(90)] == [True] * 60 + [False] * 30
    ids, sizes, sampled_words = zip(
        *collect_sorted_tuples(
            queries.source_mix(spark, folder), "doc_id", "size", "taken"
        )
    )
    assert (
        list(ids) == list(keep_by_id) == list(range(len(TEXTS)))
        and abs(sum(sampled_words) - sum(sizes)) <= 1
    )


def test_each_pipeline_stage_produces_expected_documents(spark, folder, library):
    source_df = queries.read_table(spark, folder, "documents")
    null_id_df = source_df.filter("doc_id = 5").selectExpr("NULL", "text", "source")
    docs, ids_by_stage = (
        with_conflicting_columns(
            source_df.union(source_df.filter("doc_id = 4")).union(null_id_df)
        ),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = checkpoint_and_cleanup(stage(spark, docs, folder))
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs.filter("doc_id IS NULL OR doc_id < 94"), "doc_id"
                )
            ]
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = ids_by_stage
    assert filtered == [None, *range(5), *range(4, 60), 90, 91, 92, 93]
    assert exact_deduped == [*range(60), 92, 93] and near_deduped == list(range(60))
    assert (
        set(mixed) <= set(near_deduped)
        and 1 < max(map(mixed.count, mixed)) <= 3
        and encoded == mixed
    )
    for doc_id, token_ids in collect_sorted_tuples(docs, "doc_id", "token_ids"):
        assert token_ids == library.encode(TEXTS[doc_id], add_special_tokens=False).ids


def test_pipeline_runs_on_empty_tables(spark, tmp_path, library):
    assert corpus_pipeline.run(
        spark,
        write_tables(tmp_path, documents=table([]), labels=table([], LABELS_SCHEMA)),
    ).isEmpty()
