"""Row-by-row reference model for messages, mapped rows and change records."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

import pyarrow.parquet as pq

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
UNPARSEABLE = object()
TYPE_MISMATCH = object()
CUSTOMER = "CustomerProfile"
PRODUCT = "ProductProfile"
MOD_TYPES = ("INSERT", "UPDATE", "DELETE")
PARTITION_METADATA_COLUMNS = {
    "PartitionToken",
    "State",
    "ScheduledAt",
    "RunningAt",
    "FinishedAt",
    "Watermark",
}

SHARED_ID_PATHS = {
    "customer_id": "customer_id",
    "account_id": "account_info.account_id",
    "plan_id": "plan_details.plan_id",
    "product_id": "product.product_id",
    "manufacturer_id": "product.manufacturer_info.manufacturer_id",
}
FIELD_NAMES = {
    "postal_code": "zip_code",
    "plan_name": "name",
    "plan_type": "type",
    "call_minutes_spent": "call_minutes_used",
}


@dataclass
class TableSpec:
    """Table schema and source mapping. `kinds` maps each column to its type name, or max length for strings."""

    parent: str | None
    place: str
    key: list[str]
    kinds: dict[str, str | int]
    repeated: bool

    @property
    def values(self):
        return [name for name in self.kinds if name not in self.key]


TABLE_SPECS: dict[str, TableSpec] = {}


def _register_table(
    table, parent, source_path, key_types, repeated=False, **value_types
):
    parent_key_types = (
        {name: TABLE_SPECS[parent].kinds[name] for name in TABLE_SPECS[parent].key}
        if parent
        else {}
    )
    TABLE_SPECS[table] = TableSpec(
        parent,
        source_path,
        [*parent_key_types, *key_types],
        {**parent_key_types, **key_types, **value_types},
        repeated,
    )


_register_table(
    "Customers",
    None,
    "personal_info",
    {"customer_id": 30},
    first_name=20,
    last_name=20,
    date_of_birth="date",
    gender=10,
    email=50,
    phone=30,
)
_register_table(
    "Address",
    "Customers",
    "personal_info.address",
    {"address_id": 30},
    street=50,
    city=30,
    state=20,
    postal_code=10,
    country=20,
)
_register_table(
    "Accounts",
    "Customers",
    "account_info",
    {"account_id": 30},
    status=10,
    start_date="date",
    balance="double",
    last_payment_date="date",
)
_register_table(
    "Plans",
    "Accounts",
    "plan_details",
    {"plan_id": 30},
    plan_name=20,
    plan_type=20,
    price_per_month="double",
    data_limit_gb="bigint",
    call_minutes="bigint",
    sms_limit="bigint",
)
_register_table(
    "Usage",
    "Plans",
    "usage",
    {"period": "date"},
    data_used_gb="double",
    call_minutes_spent="bigint",
    sms_sent="bigint",
)
_register_table(
    "Billing",
    "Accounts",
    "billing",
    {"billing_id": 30},
    billing_period="date",
    total_amount="double",
    due_date="date",
    payment_status=20,
    payment_method=20,
)
_register_table(
    "Devices",
    "Accounts",
    "devices",
    {"device_id": 30},
    True,
    brand=20,
    model=20,
    sim_number=30,
    status=10,
)
_register_table(
    "Tickets",
    "Accounts",
    "support_tickets",
    {"ticket_id": 30},
    True,
    device_id=30,
    issue_type=20,
    description=100,
    status=20,
    created_at="date",
    resolved_at="date",
)
_register_table(
    "ProductsProfile",
    None,
    "product",
    {"product_id": 64},
    product_name=100,
    category=50,
    price="double",
    manufacturer_id=64,
)
_register_table(
    "ProductFeatures",
    "ProductsProfile",
    "product.features",
    {"feature_id": 64},
    True,
    name=100,
    value=100,
)
_register_table(
    "Manufacturers",
    None,
    "product.manufacturer_info",
    {"manufacturer_id": 64},
    name=100,
    country=50,
)

TABLES_BY_DOCUMENT_TYPE = {
    CUSTOMER: list(TABLE_SPECS)[:8],
    PRODUCT: list(TABLE_SPECS)[8:],
}
STORED_TABLES = TABLES_BY_DOCUMENT_TYPE[CUSTOMER]


def strip(text):
    return text.strip(WHITESPACE_CHARS)


def is_blank(text):
    return text is None or not strip(text)


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return UNPARSEABLE


def to_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def normalize_id(value):
    return (strip(to_text(value)) or None) if isinstance(value, (str, int)) else None


def parse_timestamp(value):
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(value).astimezone(timezone.utc)
    except ValueError:
        return None


def cast_value(value, data_type):
    """Cast the value to the column's type, returning TYPE_MISMATCH if it is incompatible."""
    if value is None or isinstance(data_type, int):
        return to_text(value)
    if data_type == "date":
        try:
            return date.fromisoformat(
                re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII)[0]
            )
        except (TypeError, ValueError):
            return TYPE_MISMATCH
    number = (
        parse(value) if isinstance(value, str) and value == value.strip() else value
    )
    if data_type == "bigint":
        return (
            number
            if type(number) is int and -(2**63) <= number < 2**63
            else TYPE_MISMATCH
        )
    if type(number) not in (int, float):
        return TYPE_MISMATCH
    return float(number) if math.isfinite(number) else None


def to_scaled_int(amount, scale_factor):
    return int(Decimal(repr((amount or 0) * scale_factor)).quantize(1, ROUND_HALF_UP))


def cents(amount):
    return to_scaled_int(amount, 100)


def month(day):
    return day and date(day.year, day.month, 1)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def get_primary_key(table, row):
    return tuple(row[name] for name in TABLE_SPECS[table].key)


def joined(key):
    return "/".join(map(str, key))


def resolve_scoped_path(value, path, root):
    for segment in path.split("."):
        if isinstance(value, dict):
            value = value.get(segment, root.get(segment))
        elif isinstance(value, list) and segment.isdigit():
            value = dict(enumerate(value)).get(int(segment))
        else:
            return None
    return value


def resolve_plain_path(value, path, into_arrays=False):
    for segment in path.split("."):
        node = value[0] if into_arrays and isinstance(value, list) and value else value
        value = node.get(segment) if isinstance(node, dict) else None
    return value


def to_item_list(value):
    return (
        value
        if isinstance(value, list)
        else [value] if isinstance(value, dict) and value else []
    )


class GeneratedId(str):
    """Placeholder for a generated ID. Two placeholders are equal exactly when the real IDs must be."""


@dataclass
class Message:
    seq: int
    publish_time: datetime
    payload: bytes
    verdict: str = "usable"
    document: dict | None = None
    type: str | None = None
    entity: str | None = None
    time: datetime | None = None

    def __post_init__(self):
        self.verdict = self._read()

    def _read(self):
        try:
            text = strip(self.payload.decode())
        except UnicodeDecodeError:
            return "bad_utf8"
        value = parse(text)
        if text == '{"done": true}':
            return "sentinel"
        if not isinstance(value, dict):
            return "bad_json" if value is UNPARSEABLE else "not_object"
        document_type = value.get("document_type")
        if document_type not in (CUSTOMER, PRODUCT):
            return "no_type" if document_type in (None, "") else "unknown_type"
        self.document, self.type, self.time = (
            value,
            document_type,
            parse_timestamp(value.get("created_at")),
        )
        self.entity = normalize_id(
            resolve_plain_path(
                value,
                "customer_id" if document_type == CUSTOMER else "product.product_id",
            )
        )
        return (
            "no_entity"
            if not self.entity
            else "bad_time" if not self.time else "usable"
        )

    @property
    def name(self):
        return f"{TABLES_BY_DOCUMENT_TYPE[self.type][0]}_{self.entity}"

    @cached_property
    def rows(self) -> list[MappedRow]:
        rows = []
        for table in TABLES_BY_DOCUMENT_TYPE[self.type]:
            spec = TABLE_SPECS[table]
            source_nodes = (
                to_item_list(
                    resolve_scoped_path(self.document, spec.place, self.document)
                )
                if spec.repeated
                else [self.document]
            )
            rows += [
                MappedRow(self, table, position, node)
                for position, node in enumerate(source_nodes)
            ]
        return rows

    def row(self, table):
        return next(row for row in self.rows if row.table == table)


class MappedRow:
    def __init__(self, message, table, position, start):
        self.message = message
        self.table = table
        self.position = position
        self.values, self.flaws, self.raw = {}, {}, {}
        spec = TABLE_SPECS[table]
        for column, data_type in spec.kinds.items():
            default_path = (
                "" if spec.repeated else spec.place + "."
            ) + FIELD_NAMES.get(column, column)
            value = resolve_scoped_path(
                start, SHARED_ID_PATHS.get(column, default_path), message.document
            )
            self.raw[column] = value = strip(value) if isinstance(value, str) else value
            if (table, column) == ("Tickets", "device_id"):
                value = None
            elif column.endswith("_id"):
                generated_id = GeneratedId(
                    repr((table, column, position, message.entity or message.seq))
                )
                value = (
                    generated_id
                    if column == "address_id"
                    else normalize_id(value) or generated_id
                )
            value = cast_value(value, data_type)
            if value is TYPE_MISMATCH:
                self.flaws[column], value = "wrong_type", None
            elif value is None and column in spec.key:
                self.flaws[column] = "null_key"
            elif type(value) is str and len(value) > data_type:
                self.flaws[column] = "too_long"
            self.values[column] = value
        self.key = get_primary_key(table, self.values)
        self.made = [
            column
            for column, value in self.values.items()
            if isinstance(value, GeneratedId)
        ]
        self.place = {
            "seq": message.seq,
            "table_name": table,
            "item_position": position,
        }

    @property
    def parent(self):
        parent_table = TABLE_SPECS[self.table].parent
        return parent_table and (
            parent_table,
            get_primary_key(parent_table, self.values),
        )


def mask_generated_ids(values):
    return {
        column: None if isinstance(value, GeneratedId) else value
        for column, value in values.items()
    }


def upsert(rows_by_key, row):
    """Upsert a mapped row by primary key, keeping existing values where the new ones are null."""
    existing_row = rows_by_key.get(row.key, row.values)
    rows_by_key[row.key] = {
        column: existing_row[column] if value is None else value
        for column, value in row.values.items()
    }


def write_rows_individually(tables, messages, by_time=False):
    """Upsert the messages' valid, non-orphan rows and return outcome counts per table and per message."""
    existing_keys = {(table, key) for table, rows in tables.items() for key in rows}
    accepted_rows, outcome_counts = [], Counter()
    for row in (row for m in messages for row in m.rows):
        outcome = (
            "invalid"
            if row.flaws
            else (
                "orphan"
                if row.parent and row.parent not in existing_keys
                else "accepted"
            )
        )
        outcome_counts.update([(row.table, outcome), (row.message.seq, outcome)])
        if outcome == "accepted":
            existing_keys.add((row.table, row.key))
            accepted_rows.append(row)
    for row in (
        sorted(accepted_rows, key=lambda row: row.message.time)
        if by_time
        else accepted_rows
    ):
        upsert(tables.setdefault(row.table, {}), row)
    return outcome_counts


def flatten_tables(tables):
    return [
        dict(mask_generated_ids(row), table_name=name)
        for name, rows in tables.items()
        for row in rows.values()
    ]


def advance_first_watermark(marks, entity_names, event_time):
    """Advance the first watermark that is missing or older than `event_time`; return its entity name, if any."""
    for name in entity_names:
        if name not in marks or marks[name] < event_time:
            marks[name] = event_time
            return name
    return None


@dataclass
class Mod:
    record_id: int
    position: int
    sent_table: str
    mod_type: str
    time: datetime
    defect: str | None
    cut_off: bool
    data: dict | None
    values: dict = field(default_factory=dict)

    def __post_init__(self):
        self.table = next(
            (name for name in TABLE_SPECS if name.lower() == self.sent_table.lower()),
            None,
        )
        if self.table and self.data is not None:
            column_types = TABLE_SPECS[self.table].kinds
            self.values = {
                name: cast_value(value, column_types[name])
                for name, value in self.data.items()
                if name in column_types
            }
        self.origin = {"record_id": self.record_id, "mod_position": self.position}

    def verdict(self, tables=STORED_TABLES, mod_types=MOD_TYPES):
        if self.defect or self.table not in tables:
            return self.defect or "no_destination"
        if mod_types and self.mod_type not in mod_types:
            return "bad_mod_type"
        if any(self.data.get(name) is None for name in TABLE_SPECS[self.table].key):
            return "null_key"
        return "wrong_type" if TYPE_MISMATCH in self.values.values() else "ok"

    @property
    def key(self):
        return get_primary_key(self.table, self.values)


def read_mods(record) -> list[Mod]:
    table_name = record["table_name"]
    mods = []
    has_prior_defect = False
    for position, mod in enumerate(record["mods"]):
        keys_json, values_json = (
            (mod["keys_json"], mod["new_values_json"]) if mod else (None, None)
        )
        keys = None if is_blank(keys_json) else parse(keys_json)
        values = parse(values_json)
        if (
            table_name.startswith("change_stream_")
            or table_name.lower() == "spanner_sys"
        ):
            defect = "system"
        elif not isinstance(values, dict):
            defect = "blank" if is_blank(values_json) else "bad_json"
        elif PARTITION_METADATA_COLUMNS & values.keys():
            defect = "bookkeeping"
        else:
            defect = None if keys is None or isinstance(keys, dict) else "bad_keys"
        data = None if defect else {**values, **(keys or {})}
        envelope = (
            record["record_id"],
            position,
            table_name,
            record["mod_type"],
            record["commit_timestamp"],
        )
        mods.append(Mod(*envelope, defect, has_prior_defect, data))
        has_prior_defect = has_prior_defect or defect not in (None, "system")
    return mods


def get_valid_mods_in_commit_order(mods):
    return sorted(
        (mod for mod in mods if mod.verdict() == "ok"),
        key=lambda m: (m.time, m.record_id, m.position),
    )


def apply_change(tables, change):
    """Apply a row change and return the row's before and after images."""
    rows = tables[change.table]
    before = rows.pop(change.key, None)
    if change.mod_type != "DELETE":
        base_row = (
            before
            if before and change.mod_type == "UPDATE"
            else dict.fromkeys(TABLE_SPECS[change.table].kinds)
        )
        rows[change.key] = {**base_row, **change.values}
    return before, rows.get(change.key)


class ExportedDataset:
    """Reader for a directory of tables exported as Parquet."""

    def __init__(self, folder):
        self.folder = str(folder)

    def read(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            {
                k: None if isinstance(v, float) and not math.isfinite(v) else v
                for k, v in r.items()
            }
            for r in rows
        ]

    @cached_property
    def exported(self):
        return {table: self.read(f"stored_{table.lower()}") for table in STORED_TABLES}

    def stored(self, table):
        return {get_primary_key(table, row): row for row in self.exported[table]}

    def tables(self):
        return {table: self.stored(table) for table in STORED_TABLES}

    def marks(self):
        return {
            row["entity_name"]: row["last_timestamp"]
            for row in self.read("ingest_marks")
        }

    @cached_property
    def messages(self):
        return sorted(
            (Message(**row) for row in self.read("topic_messages")),
            key=lambda message: message.seq,
        )

    def documents(self, document_type=None):
        return [
            message
            for message in self.messages
            if message.type and document_type in (None, message.type)
        ]

    def usable(self, document_type=None):
        return [
            message
            for message in self.documents(document_type)
            if message.verdict == "usable"
        ]

    def fresh(self, document_type=None, marks=None):
        marks = self.marks() if marks is None else marks
        return [
            message
            for message in self.usable(document_type)
            if advance_first_watermark(marks, [message.name], message.time)
        ]

    @cached_property
    def mods(self):
        records_by_id = {
            record["record_id"]: record for record in self.read("change_records")
        }
        return [mod for record in records_by_id.values() for mod in read_mods(record)]

    def changes(self, *tables):
        return get_valid_mods_in_commit_order(
            mod for mod in self.mods if not tables or mod.table in tables
        )

    def applied(self, *tables):
        """Replay the changes on the stored tables and return (change, before image, after image) for each."""
        state = self.tables()
        return [
            (change, *apply_change(state, change)) for change in self.changes(*tables)
        ]

    def file_elements(self):
        bodies = sorted(
            (file["file_id"], file["body"]) for file in self.read("document_files")
        )
        arrays = [
            (file_id, value)
            for file_id, body in bodies
            if isinstance(value := parse(body), list)
        ]
        return [
            (file_id, position, element)
            for file_id, array in arrays
            for position, element in enumerate(array)
        ]
