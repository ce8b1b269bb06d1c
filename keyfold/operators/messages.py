"""Decode, parse and route raw messages."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from keyfold.functions.ids import extract_id, concat_key, watermark_key
from keyfold.functions.json_values import (
    as_text,
    is_json,
    exceeds_parser_limit,
    read_framed,
    unwrap_object,
)
from keyfold.functions.paths import Path, first_element_path, plain_path
from keyfold.functions.sql import literal, is_in, switch
from keyfold.functions.text import strip
from keyfold.functions.times import parse_timestamp
from keyfold.operators.derive import derive_columns
from keyfold.plans.mapping import DocumentType, Mapping
from keyfold.session import configure_session
from keyfold.sources.sizing import repartition_for_parsing

# End-of-delivery control message. It is matched as text, so with different spacing it is a regular message.
SENTINEL = '{"done": true}'

TYPE_FIELD = "document_type"

# The decoded, trimmed payload, or null for invalid UTF-8. Trimming is expensive and few long payloads need it.
_DECODED = "CAST(payload AS string)"
PAYLOAD_TEXT = f"""CASE WHEN NOT is_valid_utf8({_DECODED}) THEN NULL
                        WHEN startswith({_DECODED}, '{{') AND endswith({_DECODED}, '}}') THEN {_DECODED}
                        ELSE {strip(_DECODED)} END"""


def by_document_type(
    mapping: Mapping, build_expr: Callable[[DocumentType], str]
) -> str:
    """Build an expression that dispatches on the row's ``document_type``."""
    return switch(
        "document_type",
        {kind.name: build_expr(kind) for kind in mapping.document_types},
    )


def _get_path_resolver(mapping: Mapping) -> Callable[[str, Path], str]:
    return first_element_path if mapping.through_arrays else plain_path


def raw_time_expr(mapping: Mapping) -> str:
    """Return an expression for a document's unparsed timestamp."""
    return by_document_type(
        mapping,
        lambda kind: as_text(_get_path_resolver(mapping)("document", kind.time_path)),
    )


def _entity_id(mapping: Mapping, kind: DocumentType) -> str:
    if kind.entity is None:
        return "CAST(NULL AS string)"
    resolvers = (
        partial(_get_path_resolver(mapping), path=path) for path in kind.entity.paths
    )
    return concat_key(
        [extract_id("document", PAYLOAD_TEXT, resolver) for resolver in resolvers]
    )


def _entity_name(kind: DocumentType) -> str:
    return (
        watermark_key(kind.entity.table_name, "entity_id")
        if kind.entity
        else "CAST(NULL AS string)"
    )


def triage(
    messages: DataFrame, mapping: Mapping, extra_paths: Iterable[Path] = ()
) -> DataFrame:
    """Validate each message's ``payload`` and classify whether it can be ingested.

    Adds ``verdict``, the first match among bad_utf8, sentinel, over_limit (exceeds Spark's parser
    limits), bad_json, not_object, no_type, unknown_type, no_entity, bad_time and usable, and the
    ``stated_type`` of any JSON object. A message of a mapped type is a document, and also
    gets ``document_type``, ``entity_id``, ``entity_name`` (its watermark key) and
    ``document_time``, where available. ``document`` holds the top-level fields these were extracted
    from, plus those needed to resolve ``extra_paths``.
    """
    configure_session(messages.sparkSession)
    paths = [(TYPE_FIELD,), *extra_paths]
    for kind in mapping.document_types:
        paths += [kind.time_path, *(kind.entity.paths if kind.entity else ())]
    is_mapped = is_in("stated_type", [kind.name for kind in mapping.document_types])
    verdict = f"""CASE
        WHEN document_type IS NOT NULL THEN
            CASE WHEN entity_id IS NULL THEN 'no_entity' WHEN document_time IS NULL THEN 'bad_time' ELSE 'usable' END
        WHEN {PAYLOAD_TEXT} IS NULL THEN 'bad_utf8'
        WHEN {PAYLOAD_TEXT} = {literal(SENTINEL)} THEN 'sentinel'
        WHEN document IS NULL AND {is_json(PAYLOAD_TEXT)} THEN 'not_object'
        WHEN document IS NULL THEN IF({exceeds_parser_limit(_DECODED)}, 'over_limit', 'bad_json')
        WHEN coalesce(stated_type, '') = '' THEN 'no_type'
        ELSE 'unknown_type'
    END"""
    return derive_columns(
        repartition_for_parsing(messages, "seq"),
        {"_read": read_framed(PAYLOAD_TEXT, (path[0] for path in paths))},
        {"document": unwrap_object("_read")},
        {"stated_type": as_text(plain_path("document", (TYPE_FIELD,)))},
        {"document_type": f"IF({is_mapped}, stated_type, NULL)"},
        {
            "entity_id": by_document_type(mapping, partial(_entity_id, mapping)),
            "_time": raw_time_expr(mapping),
        },
        {
            "entity_name": by_document_type(mapping, _entity_name),
            "document_time": parse_timestamp("_time"),
        },
        {"verdict": verdict},
    )


def documents(
    messages: DataFrame, mapping: Mapping, extra_paths: Iterable[Path] = ()
) -> DataFrame:
    """Return the triaged messages that have a mapped document type, whether or not they are usable."""
    # A document contains its type name either literally or with an escape sequence. Skip parsing other messages.
    substrings = [*(kind.name for kind in mapping.document_types), "\\"]
    candidates = messages.filter(
        " OR ".join(
            f"contains(CAST(payload AS string), {literal(substring)})"
            for substring in substrings
        )
    )
    return triage(candidates, mapping, extra_paths).filter("document_type IS NOT NULL")


def get_usable_documents(
    messages: DataFrame, mapping: Mapping, extra_paths: Iterable[Path] = ()
) -> DataFrame:
    """Return the documents that have both an entity ID and a timestamp."""
    return documents(messages, mapping, extra_paths).filter(
        "entity_id IS NOT NULL AND document_time IS NOT NULL"
    )
