"""Measure the impact of documents admitted by the first-match gate but rejected by the entity gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import watermark_key
from keyfold.functions.sql import literal
from keyfold.operators.integrity import TableFrames
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.ordered import over_preceding, with_running_aggregates
from keyfold.operators.shred import IS_VALID, shred
from keyfold.operators.tagged import select_table_rows
from keyfold.operators.upsert import ARRIVAL_ORDER
from keyfold.plans.catalog import CUSTOMER_MAPPING, CUSTOMERS
from keyfold.plans.tables import Table
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize
from keyfold.sources.sieve import prefilter_by_keys

# The entity's own watermark is checked first, so the entity gate admits exactly the documents that pass that check.
_IS_NON_CUSTOMER_MATCH = f"gate_table <> {literal(CUSTOMERS.name)}"


def measure_first_match_regressions(
    gate_results: DataFrame, table_dfs: TableFrames, watermarks: DataFrame
) -> DataFrame:
    """Count the ``documents`` admitted only by the first-match gate, and their stale overwrites, per ``gate_table``.

    ``gate_results`` holds customer documents with their payloads and first-match verdicts. With admitted documents
    upserted in arrival order, ``values_turned_back`` counts values replaced by a different value from an older document.
    Existing values are assumed to have the timestamp of their customer's watermark.
    """
    admitted_docs = gate_results.filter("admitted")
    metadata_columns = ("document_time", "gate_table")
    valid_rows = materialize(
        shred(admitted_docs, CUSTOMER_MAPPING, "seq", *metadata_columns).filter(
            IS_VALID
        ),
        read_by="table_name",
    )
    watermark_times = watermarks.selectExpr(
        "entity_name", "last_timestamp AS document_time"
    )

    def count_regressions(table: Table, existing_rows: DataFrame) -> DataFrame:
        upserts = select_table_rows(
            valid_rows, table, *ARRIVAL_ORDER, *metadata_columns
        )
        # These regressions can only affect keys written by a document that the entity gate would reject.
        affected_keys = materialize(
            upserts.filter(_IS_NON_CUSTOMER_MATCH).select(*table.key)
        )
        existing_rows, upserts = (
            prefilter_by_keys(df, affected_keys)[0] for df in (existing_rows, upserts)
        )
        with_entity_name = existing_rows.selectExpr(
            "*", f"{watermark_key(CUSTOMERS.name, 'customer_id')} AS entity_name"
        )
        versions = [
            lookup_join(with_entity_name, watermark_times, ["entity_name"]),
            upserts,
        ]
        previous_values = {
            f"_held_{name}": over_preceding(
                "nearest",
                f"IF({name} IS NULL, NULL, struct({name} AS value, document_time))",
            )
            for name in table.value_names
        }
        regression_flags = (
            f"IF(_held_{name}.value <> {name} AND _held_{name}.document_time > document_time, 1L, 0L)"
            for name in table.value_names
        )
        history = with_running_aggregates(
            union_all(versions).drop("entity_name"),
            table.key,
            ARRIVAL_ORDER,
            **previous_values,
        )
        return history.selectExpr(
            "gate_table",
            "0L AS documents",
            f"{' + '.join(regression_flags)} AS values_turned_back",
        )

    doc_counts = admitted_docs.selectExpr(
        "gate_table", "1L AS documents", "0L AS values_turned_back"
    )
    regression_counts = run_concurrently(
        gate_results.sparkSession,
        lambda table: count_regressions(table, table_dfs[table]),
        table_dfs,
    )
    return (
        union_all([doc_counts, *regression_counts])
        .filter(_IS_NON_CUSTOMER_MATCH)
        .groupBy("gate_table")
        .agg(*(F.sum(name).alias(name) for name in doc_counts.columns[1:]))
    )
