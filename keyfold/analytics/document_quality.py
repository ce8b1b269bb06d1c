"""Data quality reports for a message archive: conformance to its mapping and ingestion outcomes."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import watermark_prefix
from keyfold.functions.json_values import as_array, cast_to_column_type
from keyfold.functions.paths import plain_path
from keyfold.functions.times import parse_date, parse_timestamp, to_utc_date
from keyfold.operators.gate import check_freshness
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.messages import (
    PAYLOAD_TEXT,
    documents,
    raw_time_expr,
    triage,
    get_usable_documents,
)
from keyfold.operators.ordered import with_running_aggregates, over_cumulative
from keyfold.operators.shred import HAS_ALL_IDS, shred
from keyfold.operators.tagged import per_table, select_table_rows
from keyfold.plans.catalog import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CUSTOMER_MAPPING,
    CUSTOMERS,
    DEVICES,
    USAGE,
)
from keyfold.plans.mapping import Mapping
from keyfold.plans.tables import Table, required
from keyfold.sources.scratch import materialize

REPAIRED_USAGE = Table(
    "repaired_usage",
    required(
        seq="bigint",
        time_repaired="boolean",
        period_repaired="boolean",
        document_time="timestamp",
    )
    + USAGE.columns,
    key=("seq",),
)


def compute_fill_rates(messages: DataFrame, mapping: Mapping) -> DataFrame:
    """Count the values that are missing, of the wrong type, empty or too long for each mapped column."""
    fields = {mapped.table: mapped.fields for mapped in mapping.mapped_tables}
    column_metadata = per_table(
        mapping.tables,
        lambda table: [
            {
                "name": column.name,
                "is_text": column.type == "string",
                "is_mapped": bool(field.path or field.is_id),
            }
            for column, field in zip(table.columns, fields[table])
        ],
        "array<struct<name: string, is_text: boolean, is_mapped: boolean>>",
    )
    is_double = per_table(
        mapping.tables,
        lambda table: [c.type == "double" for c in table.columns],
        "array<boolean>",
    )
    is_infinite = f"flaw IS NULL AND {is_double}[place] AND {cast_to_column_type('text', 'double')} IS NULL"
    return (
        shred(documents(messages, mapping), mapping)
        .selectExpr("table_name", "texts", "posexplode(flaws) AS (place, flaw)")
        .selectExpr(
            "table_name",
            "place",
            "flaw",
            "IF(flaw = 'missing_id', NULL, texts[place]) AS text",
        )
        .selectExpr("*", "char_length(text) AS length")
        .groupBy("table_name", "place")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(text IS NULL OR {is_infinite}) AS missing"),
            F.expr("count_if(flaw = 'wrong_type') AS wrong_type"),
            F.expr("count_if(length = 0 AND flaw IS NULL) AS empty"),
            F.expr("count_if(flaw = 'too_long') AS too_long"),
            F.expr("max(length) AS max_length"),
        )
        .selectExpr("*", f"{column_metadata}[place] AS declared")
        .filter("declared.is_mapped")
        .selectExpr(
            "table_name",
            "declared.name AS column_name",
            *("row_count", "missing", "wrong_type", "empty", "too_long"),
            "IF(declared.is_text, max_length, NULL) AS max_length",
        )
    )


def profile_document_paths(messages: DataFrame, mapping: Mapping) -> DataFrame:
    """Profile every JSON path and type in the documents, with occurrence counts and the first ``seq`` seen.

    Built-in functions cannot traverse arbitrarily nested JSON in one pass, so each task traverses its
    documents in Python and returns only partial counts for Spark to aggregate.
    """
    column_names = [
        "document_type",
        "path",
        "json_type",
        "occurrences",
        "documents",
        "first_seq",
    ]
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def extract_path_types(payload: str) -> list[tuple[str, type]]:
        nodes = list(json.loads(payload, parse_int=float).items())
        for path, value in nodes:
            if type(value) is dict:
                nodes.extend([(f"{path}.{key}", child) for key, child in value.items()])
            elif type(value) is list:
                nodes.extend([(f"{path}[]", element) for element in value])
        return [(path, type(value)) for path, value in nodes]

    def sanitize_path(path: str) -> str:
        """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
        return path.encode(errors="replace").decode()

    def count_paths(batches):
        for batch in batches:
            stats_by_type: dict[str, tuple[Counter, Counter, dict]] = {}
            for seq, doc_type, payload in sorted(
                zip(*batch.to_pydict().values()), reverse=True
            ):
                occurrences, doc_counts, first_seq = stats_by_type.setdefault(
                    doc_type, (Counter(), Counter(), {})
                )
                path_types = extract_path_types(payload)
                seq_by_path_type = dict.fromkeys(path_types, seq)
                occurrences.update(path_types)
                doc_counts.update(seq_by_path_type.keys())
                first_seq.update(seq_by_path_type)
            rows = [
                (
                    doc_type,
                    sanitize_path(path),
                    json_types[cls],
                    count,
                    doc_counts[path, cls],
                    first_seq[path, cls],
                )
                for doc_type, (
                    occurrences,
                    doc_counts,
                    first_seq,
                ) in stats_by_type.items()
                for (path, cls), count in occurrences.items()
            ]
            if rows:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows)], names=column_names
                )

    schema = "document_type string, path string, json_type string, occurrences long, documents long, first_seq long"
    return (
        documents(messages, mapping)
        .selectExpr("seq", "document_type", f"{PAYLOAD_TEXT} AS text")
        .mapInArrow(count_paths, schema)
        .groupBy("document_type", "path", "json_type")
        .agg(
            *map(
                F.expr,
                [
                    "sum(occurrences) occurrences",
                    "sum(documents) documents",
                    "min(first_seq) first_seq",
                ],
            )
        )
    )


def find_replays_and_conflicts(messages: DataFrame, mapping: Mapping) -> DataFrame:
    """Classify documents sharing an entity and timestamp as replays if byte-identical, otherwise as conflicts.

    The freshness gate keeps only the first document of each group, so a conflict indicates silent data loss.
    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    return (
        get_usable_documents(messages, mapping)
        .groupBy("entity_name", "document_time", F.expr("unhex(sha2(payload, 256))"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
        )
        .groupBy("entity_name", "document_time")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("count(*) AS distinct_payloads"),
            F.expr("min(first_seq) AS first_seq"),
            F.expr("max(last_seq) AS last_seq"),
        )
        .filter("messages > 1")
        .selectExpr("*", "IF(distinct_payloads = 1, 'replay', 'conflict') AS kind")
    )


def summarize_daily_progress(
    messages: DataFrame, watermarks: DataFrame, mapping: Mapping
) -> DataFrame:
    """Count messages, usable and admitted documents, and new and cumulative watermarks per publish day."""
    triaged = materialize(
        triage(messages, mapping).selectExpr(
            "seq",
            f"{to_utc_date('publish_time')} AS publish_day",
            "entity_name",
            "document_time",
        )
    )
    usable_docs = triaged.dropna()
    first_seen = usable_docs.groupBy("entity_name").agg(
        F.expr("min(publish_day) AS publish_day")
    )
    events = [
        triaged.selectExpr("publish_day", "1 AS messages"),
        check_freshness(usable_docs, watermarks).selectExpr(
            "publish_day", "1 usable", "int(verdict = 'admitted') admitted"
        ),
        first_seen.join(watermarks, "entity_name", "left_anti").selectExpr(
            "publish_day", "1 AS new_marks"
        ),
        watermarks.selectExpr("1 AS new_marks"),
    ]
    metric_columns = ("messages", "usable", "admitted", "new_marks")
    daily_counts = (
        union_all(events)
        .groupBy("publish_day")
        .agg(*(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in metric_columns))
    )
    # Existing watermarks have a null publish_day, so they sort first and seed the running total.
    return with_running_aggregates(
        daily_counts,
        [],
        ["publish_day"],
        total_marks=over_cumulative("sum", "new_marks"),
    ).filter("publish_day IS NOT NULL")


def repair_usage_rows(messages: DataFrame) -> DataFrame:
    """Return usage rows that become valid when a naive timestamp is parsed as UTC and a year-month as its first day."""
    mapping = CUSTOMER_MAPPING.only(USAGE.name)
    utc_timestamp = parse_timestamp(f"concat({raw_time_expr(mapping)}, 'Z')")
    docs = documents(messages, mapping).withColumns(
        {
            "time_repaired": F.expr("document_time IS NULL"),
            "document_time": F.expr(f"coalesce(document_time, {utc_timestamp})"),
        }
    )
    metadata_columns = ("seq", "time_repaired", "document_time")
    rows = shred(
        docs.filter("entity_id IS NOT NULL AND document_time IS NOT NULL"),
        mapping,
        *metadata_columns,
    )

    period_index = USAGE.column_names.index("period")
    period_start = f"concat(texts[{period_index}], '-01')"
    repaired_texts = f"transform(texts, (_text, _i) -> IF(_i = {period_index} AND period_repaired, {period_start}, _text))"
    has_no_other_errors = "cardinality(array_compact(flaws)) = int(period_repaired)"
    repaired_rows = (
        rows.selectExpr(
            "*", f"{parse_date(period_start)} IS NOT NULL AS period_repaired"
        )
        .filter(f"(time_repaired OR period_repaired) AND {has_no_other_errors}")
        .withColumn("texts", F.expr(repaired_texts))
    )
    return select_table_rows(
        repaired_rows, USAGE, "seq", "time_repaired", "period_repaired", "document_time"
    )


def find_unreconciled_customers(
    watermarks: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find customers with a watermark but no row (data loss), or a row but no watermark (risk of stale writes)."""
    prefix = watermark_prefix(CUSTOMERS.name)
    customer_watermarks = watermarks.filter(f"startswith(entity_name, {prefix})")
    sources = [
        customer_watermarks.selectExpr(
            f"substring(entity_name, length({prefix}) + 1) AS customer_id",
            "last_timestamp",
        ),
        customers.selectExpr("customer_id", "true AS is_stored"),
        accounts.selectExpr("customer_id", "true AS is_account"),
    ]
    return (
        union_all(sources)
        .groupBy("customer_id")
        .agg(
            F.expr("max(last_timestamp) AS last_timestamp"),
            F.expr("max(is_stored) AS is_stored"),
            F.expr("count(is_account) AS accounts"),
        )
        .filter("(last_timestamp IS NULL) <> (is_stored IS NULL)")
        .selectExpr(
            "customer_id",
            "IF(is_stored, 'row_without_mark', 'mark_without_row') problem",
            "last_timestamp",
            "accounts",
        )
    )


def find_stale_devices(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Find stored devices missing from their account's latest device list. Upserts never delete these rows."""
    mapping = CUSTOMER_MAPPING.only(ACCOUNTS.name, DEVICES.name).ids_only()
    devices_path = mapping.mapped_tables[-1].items_path
    device_list_docs = get_usable_documents(messages, mapping, [devices_path]).filter(
        f"{as_array(plain_path('document', devices_path))} IS NOT NULL"
    )
    rows = materialize(
        shred(device_list_docs, mapping, "seq", "document_time"), read_by="table_name"
    )
    latest_per_account = (
        select_table_rows(
            rows.filter(HAS_ALL_IDS),
            mapping.table(ACCOUNTS.name),
            "seq",
            "document_time",
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(F.expr("max(struct(document_time, seq)) AS newest"))
        .selectExpr(*ACCOUNT_KEY, "newest.*")
    )
    rows_with_id = rows.filter(
        f"get(flaws, {DEVICES.key.index('device_id')}) IS DISTINCT FROM 'missing_id'"
    )
    listed_devices = select_table_rows(
        rows_with_id, mapping.table(DEVICES.name), "seq"
    ).selectExpr("seq", "device_id")
    stale_devices = lookup_join(devices, latest_per_account, ACCOUNT_KEY, "inner").join(
        listed_devices, ["seq", "device_id"], "left_anti"
    )
    return stale_devices.selectExpr(*DEVICES.key, "status", "seq", "document_time")
