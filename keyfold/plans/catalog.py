"""Built-in catalog: the bundled mappings, their tables, and the tables shared by all jobs."""

from __future__ import annotations

import pathlib
from dataclasses import replace

from keyfold.plans.mapping import load_mapping
from keyfold.plans.tables import Table, optional, required

MAPPINGS_FOLDER = pathlib.Path(__file__).parent / "mappings"
CUSTOMER_MAPPING_FILE = MAPPINGS_FOLDER / "customers.yml"
PRODUCT_MAPPING_FILE = MAPPINGS_FOLDER / "products.yml"
SUPPORT_DESK_MAPPING_FILE = MAPPINGS_FOLDER / "support_desk.yml"
PREFERENCES_MAPPING_FILE = MAPPINGS_FOLDER / "customer_preferences.yml"
LAUNCHES_MAPPING_FILE = MAPPINGS_FOLDER / "product_launches.yml"

CUSTOMER_MAPPING = load_mapping(CUSTOMER_MAPPING_FILE)
PRODUCT_MAPPING = load_mapping(PRODUCT_MAPPING_FILE)
FULL_MAPPING = load_mapping(
    CUSTOMER_MAPPING_FILE, PRODUCT_MAPPING_FILE, gate="entity", precedence="time"
)

CUSTOMER_TABLES = CUSTOMER_MAPPING.tables
CUSTOMERS, ADDRESS, ACCOUNTS, PLANS, USAGE, BILLING, DEVICES, TICKETS = CUSTOMER_TABLES
PRODUCT_TABLES = PRODUCT_MAPPING.tables
PRODUCTS, FEATURES, MANUFACTURERS = PRODUCT_TABLES

ACCOUNT_KEY = list(ACCOUNTS.key)

DOCUMENT_FILES = Table(
    "document_files", required(file_id="bigint", file_name="string", body="string")
)

# A message topic. seq is the message offset: unique and increasing in arrival order.
MESSAGES = Table(
    "messages",
    required(seq="bigint", publish_time="timestamp", payload="binary"),
    ordered_by="seq",
)

# Watermarks: the latest accepted document timestamp for each entity name.
MARKS = Table(
    "marks",
    required(entity_name="string", last_timestamp="timestamp"),
    key=("entity_name",),
)

# A change feed. A record holds one mod per modified row, and may be delivered more than once.
CHANGE_FEED = Table(
    "change_feed",
    required(
        record_id="bigint",
        table_name="string",
        mod_type="string",
        commit_timestamp="timestamp",
        mods="array<struct<keys_json: string, new_values_json: string>>",
    ),
)

HISTORY_SUFFIX = "_changes"

_ORIGIN_COLUMNS = optional(record_id="bigint", mod_position="int")

# Staged changes for all tables, with the row data as JSON.
STAGING = Table(
    "staging",
    required(table_name="string", mod_type="string", record_timestamp="timestamp")
    + optional(data_json="string"),
    hidden=_ORIGIN_COLUMNS + optional(record_date="date"),
    partition_by=("record_date",),
    cluster_by=("table_name", "mod_type"),
)


def history_table(table: Table) -> Table:
    """Return the append-only change history table for a keyed table, partitioned by month and sorted by time."""
    columns = tuple(
        replace(column, max_length=None, nullable=column.name not in table.key)
        for column in table.columns
    )
    metadata_columns = optional(record_timestamp="timestamp", mod_type="string")
    return Table(
        table.name.lower() + HISTORY_SUFFIX,
        columns + metadata_columns,
        hidden=_ORIGIN_COLUMNS + optional(record_month="date"),
        partition_by=("record_month",),
        cluster_by=("record_timestamp",),
    )
