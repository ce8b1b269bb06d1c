"""Generate a small directory of exported tables covering the edge cases each format allows.

All data is synthetic, including the people, their contact details, and the malformed bytes and JSON.
Low-cardinality keys and timestamps make ties, replays and conflicts common, and the data is skewed so
that one customer accounts for a third of it.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.model import (
    CUSTOMER,
    FIELD_NAMES,
    PRODUCT,
    TABLE_SPECS,
    STORED_TABLES,
)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MODS_TYPE = pa.list_(
    pa.struct([("keys_json", pa.string()), ("new_values_json", pa.string())])
)
ARROW_TYPES = {"date": pa.date32(), "double": pa.float64(), "bigint": pa.int64()}
SCHEMAS = {
    "topic_messages": dict(
        seq=pa.int64(), publish_time=TIMESTAMP_TYPE, payload=pa.binary()
    ),
    "document_files": dict(file_id=pa.int64(), file_name=pa.string(), body=pa.string()),
    "ingest_marks": dict(entity_name=pa.string(), last_timestamp=TIMESTAMP_TYPE),
    "change_records": dict(
        record_id=pa.int64(),
        table_name=pa.string(),
        mod_type=pa.string(),
        commit_timestamp=TIMESTAMP_TYPE,
        mods=MODS_TYPE,
    ),
    **{
        f"stored_{table.lower()}": {
            name: ARROW_TYPES.get(data_type, pa.string())
            for name, data_type in TABLE_SPECS[table].kinds.items()
        }
        for table in STORED_TABLES
    },
}

WIDE_SPACE = chr(0x2003)
HARD_SPACE = chr(0xA0)
EMOJI = chr(0x1F61E)
TEXTS = [
    "Active",
    "Closed",
    "closed",
    "Paid",
    "PAID",
    "Overdue",
    "pending",
    "",
    " ",
    "7",
    'a"}{b',
    "null",
    EMOJI * 10,
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    0,
    42,
    "42",
    7.5,
    7.0,
    "7.5",
    True,
    10**25,
    [],
    {"ref": "c1"},
    "x" * 70,
    f"{HARD_SPACE}c1\n",
]
EDGE_CASE_VALUES = {
    "text": [
        f"\t padded{WIDE_SPACE}",
        "x" * 120,
        12,
        1.25,
        False,
        {"b": [1, None], "a": "é"},
        [],
        '{"b": 1}',
        "\x1f",
    ],
    "date": [
        "2025-02",
        "2025-02-30",
        "",
        "1975",
        "2025-1-5",
        "2025-01-01T00:00:00Z",
        20250101,
        " 2024-03-01 ",
        "0000-01-01",
    ],
    "double": [
        "12.5",
        " 3 ",
        "12,50",
        "NaN",
        "Infinity",
        "1e2",
        "1e999",
        "",
        True,
        {"amount": 1},
        1e-7,
        -0.0,
        "1.",
        "1d",
    ],
    "bigint": [
        "15",
        "-3",
        1.5,
        20.0,
        "20.0",
        "007",
        "+5",
        2**63,
        str(2**63),
        True,
        "",
        1e20,
    ],
}
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        1736445923,
        "2025-02",
        "2025-01-03T17:05:47",
        "2025-01-03T17:05:47.25",
        "2025-02-30T00:00:00Z",
    ),
    *(
        "2025-01-03 17:05:47Z",
        "2025-01-03T17:05:47Z\n",
        "2025-01-03T24:00:00Z",
        "2025-01-03T17:05:47.1234567Z",
    ),
    *("2025-01-03T17:05:60Z", "2025-01-03T17:05:47+0100", "1969-12-31T23:59:59.5Z"),
]
EDGE_CASE_PAYLOADS = [
    *(b"", b"  ", b"\xff\xfe", b"null", b"17", b'"ping"', b"[1]", b"{}", b"{'a': 1}"),
    *(b'{"a": NaN}', b"1,2", b"\xed\xa0\x80"),
    *(
        b'{"done": true}',
        b'{"done": true}',
        b' {"done": true}\n',
        b'{"done":true}',
        b'{"a":1} x',
        b'{"a":1},0] x',
    ),
    *(
        b'{"document_type": 0}',
        b'{"document_type": null}',
        b'{"document_type": " CustomerProfile"}',
        b"\xef\xbb\xbf{}",
    ),
]
EDGE_CASE_JSON = [
    None,
    "",
    " ",
    HARD_SPACE,
    "null",
    " null ",
    "{}",
    "[]",
    "7",
    '{"status": "Act',
    '{"a": 1} x',
    '{"State": null}',
]


def write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    """Write each exported table to a Parquet file in ``output_dir``. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.side_random = random.Random(-seed)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def instant(self, progress: float | None = None) -> datetime:
        """Return a timestamp from a coarse grid covering query boundary dates, usually increasing with ``progress``."""
        progress = (
            self.random.random()
            if progress is None or self.sometimes(0.25)
            else progress
        )
        day = datetime(2024, 12, 28, tzinfo=timezone.utc) + timedelta(
            weeks=int(progress * 15)
        )
        return day + self.pick(
            [timedelta(minutes=m) for m in (0, 0, 30, 60, 91)]
            + [timedelta(microseconds=-1)]
        )

    def stored_value(self, name: str, data_type):
        if name == "customer_id":
            return (
                "c1"
                if self.sometimes(0.3)
                else self.pick(["42", "0", "c_2", "c/3", "Z", "é", *"abdefghijk"])
            )
        if name.endswith("_id"):
            return f"{name[0]}{self.random.randrange(8 if name == 'product_id' else 3)}"
        if data_type == "date":
            return date(2024, self.random.randint(7, 12), self.pick([1, 1, 2, 3]))
        if data_type == "double":
            return self.pick([0.0, 0.125, -0.125, 2.0, 10.5, 61.65, -3.75, 0.0005])
        if data_type == "bigint":
            return self.pick([0, 2, 10, -1])
        if name == "email" and self.sometimes(0.7):
            return self.pick(["{}@x.example", " {}@X.example", "{}"]).format(
                self.random.randrange(10)
            )
        if name == "phone" and self.sometimes(0.7):
            return self.pick(["+999 {}", "(999)-{}", "{}"]).format(
                self.random.randrange(10)
            )
        return self.pick(TEXTS)

    def json_value(self, name: str, data_type):
        if self.sometimes(0.06):
            return self.pick(
                EDGE_CASE_IDS
                if name.endswith("_id")
                else EDGE_CASE_VALUES.get(data_type, EDGE_CASE_VALUES["text"])
            )
        if self.sometimes(0.1) and not name.endswith("_id"):
            return None
        value = self.stored_value(name, data_type)
        return str(value) if data_type == "date" else value

    def section(self, table: str, **nested):
        spec = TABLE_SPECS[table]
        if self.sometimes(0.04):
            return self.pick(
                [
                    None,
                    "none",
                    3,
                    [],
                    {},
                    [{"billing_id": "b0", "manufacturer_id": "m0"}],
                ]
            )
        inherited_keys = [
            *(TABLE_SPECS[spec.parent].key if spec.parent else []),
            "customer_id",
        ]
        fields = {
            FIELD_NAMES.get(n, n): self.json_value(n, data_type)
            for n, data_type in spec.kinds.items()
            if n not in inherited_keys
        }
        return {
            name: value
            for name, value in (fields | nested).items()
            if not self.sometimes(0.06)
        }

    def items(self, table: str):
        items = [self.section(table) for _ in range(self.random.randrange(4))]
        if items and isinstance(items[0], dict) and self.sometimes(0.08):
            items[0] |= self.pick(
                [
                    {"customer_id": "c1"},
                    {"customer_id": None},
                    {"account_info": {}},
                    {"product": 1},
                ]
            )
        return self.section(table) if self.sometimes(0.15) else items

    def document(self, progress: float) -> dict:
        if self.sometimes(0.3):
            sections = dict(
                features=self.items("ProductFeatures"),
                manufacturer_info=self.section("Manufacturers"),
            )
            document = dict(
                document_type=PRODUCT,
                product=self.section("ProductsProfile", **sections),
            )
        else:
            document = dict(
                document_type=CUSTOMER, customer_id=self.json_value("customer_id", 30)
            )
            document["personal_info"] = self.section(
                "Customers", address=self.section("Address")
            )
            for table in (
                table for table in STORED_TABLES[2:] if not self.sometimes(0.05)
            ):
                document[TABLE_SPECS[table].place] = (
                    self.items(table)
                    if TABLE_SPECS[table].repeated
                    else self.section(table)
                )
        if self.sometimes(0.15):
            document |= dict(
                status="Root",
                name="Root",
                account_id="a0",
                address={"city": "Root"},
                email=None,
            )
        if self.sometimes(0.1):
            document |= {
                "extra": {"a.b": [[1, {}], None], "a": {"b": [True]}, "": 1},
                "Extra": "x" * 20_000,
            }
        self.add_late_fields(document)
        tz = timezone(timedelta(minutes=self.pick([0, 0, 330, -300])))
        timestamp = (
            self.instant(progress)
            .astimezone(tz)
            .isoformat()
            .replace("+00:00", self.pick(["Z", "+00:00"]))
        )
        return dict(
            document,
            created_at=(
                self.pick(EDGE_CASE_TIMESTAMPS) if self.sometimes(0.15) else timestamp
            ),
        )

    def add_late_fields(self, document: dict) -> None:
        """Add fields that the bundled mappings do not store: customer preferences or a product-level timestamp."""
        pick = self.side_random.choice
        flags = [True, False, True, False, None, "true", 1, ""]
        if document["document_type"] == CUSTOMER:
            channel_kinds = ["email", "sms", " sms ", "", None, 7, ["post"]]
            channels = [
                dict(kind=pick(channel_kinds), consent={"given": pick(flags)})
                for _ in range(pick([1, 2, 3]))
            ]
            variants = [
                channels,
                channels,
                channels[0],
                [*channels, "sms", {"kind": "fax", "consent": True}],
                None,
            ]
            document["preferences"] = dict(
                paperless=pick(flags), channels=pick(variants)
            )
        elif isinstance(document["product"], dict):
            document["product"]["created_at"] = pick(
                [*(f"2024-0{n}-01T00:00:00Z" for n in range(1, 10)), "2024", None]
            )

    def payload(self, progress: float) -> bytes:
        text = json.dumps(self.document(progress), ensure_ascii=self.sometimes(0.5))
        variants = [
            f"{WIDE_SPACE}{text}\n",
            text[:-9],
            '{"customer_id": "overruled", "usage": 1, ' + text[1:],
            text.replace(
                '": {"', '": {"product_id": "repeated", "status": "repeated", "'
            ),
            text.replace("CustomerProfile", "\\" + "u0043ustomerProfile"),
        ]
        return (self.pick(variants) if self.sometimes(0.1) else text).encode()

    def messages(self, count: int) -> list[dict]:
        payloads = [self.payload(index / count) for index in range(count)]
        for payload in (
            EDGE_CASE_PAYLOADS + self.random.sample(payloads, count // 20) * 4
        ):
            payloads.insert(self.random.randrange(len(payloads)), payload)
        payloads[50:50] = [b'{"done": true}'] * 2
        return [
            dict(
                seq=(index - 20) ** 3,
                publish_time=self.instant(index / len(payloads)),
                payload=payload,
            )
            for index, payload in enumerate(payloads)
        ]

    def files(self, count: int) -> list[dict]:
        edge_case_elements = [
            None,
            'a "text"',
            1.5,
            [1, {"a": None}],
            {"done": True},
            {"done": 1},
            {"document_type": 5},
        ]
        arrays = [
            [self.document(index / count) for _ in range(6)]
            + [self.pick(edge_case_elements)]
            for index in range(count)
        ]
        bodies = [
            json.dumps(array, indent=self.pick([None, 2]))
            for array in [*arrays, edge_case_elements]
        ]
        bodies += [
            bodies[0],
            bodies[1][:-5],
            "",
            "[]",
            "{}",
            "null",
            "[1] x",
            '[{"done": 1, "done"' + " " * 200 + ": true}]",
        ]
        return [
            dict(file_id=index * 10**12 - 5, file_name=f"{index % 9}.json", body=body)
            for index, body in enumerate(bodies)
        ]

    def marks(self) -> list[dict]:
        id_columns = dict(
            Customers="customer_id",
            Address="customer_id",
            Billing="billing_id",
            ProductsProfile="product_id",
        )
        entity_names = {
            f"{table}_{self.stored_value(column, 30)}"
            for table, column in id_columns.items()
            for _ in range(6)
        }
        return [
            dict(entity_name=name, last_timestamp=self.instant(0.2))
            for name in sorted(entity_names | {"Customers_", "x"})
        ]

    def mod(self, table: str) -> dict | None:
        spec = TABLE_SPECS[table]
        keys = {
            name: self.json_value(name, spec.kinds[name])
            for name in spec.key
            if not self.sometimes(0.02)
        }
        changed_columns = [
            name
            for name in spec.kinds
            if self.sometimes(0.1 if name in spec.key else 0.5)
        ]
        values = {
            name: self.json_value(name, spec.kinds[name]) for name in changed_columns
        }
        mod = dict(
            keys_json=json.dumps(keys),
            new_values_json=json.dumps(values | self.pick([{}, {}, {"Status": 1}])),
        )
        if self.sometimes(0.1):
            field = self.pick(list(mod))
            mod[field] = mod[field].replace(
                '{"', f'{{"{self.pick(list(spec.kinds))}": "repeated", "', 1
            )
        if self.sometimes(0.1):
            mod[self.pick(list(mod))] = self.pick(EDGE_CASE_JSON)
        return None if self.sometimes(0.01) else mod

    def records(self, count: int) -> list[dict]:
        records = []
        for index in range(count):
            table = self.pick([*TABLE_SPECS, "Accounts", "Accounts", "Billing"])
            edge_case_names = [
                table.upper(),
                table.lower(),
                "change_stream_x",
                "Change_Stream_x",
                "SPANNER_SYS",
                "Other",
            ]
            record = dict(
                record_id=index * 7 - 100, commit_timestamp=self.instant(index / count)
            )
            record["table_name"] = (
                self.pick(edge_case_names) if self.sometimes(0.12) else table
            )
            record["mod_type"] = self.pick(
                ["INSERT"] * 6 + ["UPDATE"] * 10 + ["DELETE", "DELETE", "insert"]
            )
            records.append(
                dict(
                    record,
                    mods=[
                        self.mod(table) for _ in range(self.pick([0, 1, 1, 1, 2, 5]))
                    ],
                )
            )
        return records + self.random.sample(records, count // 10)

    def stored(self, table: str, count: int) -> list[dict]:
        spec, rows_by_key = TABLE_SPECS[table], {}
        for _ in range(count):
            row = {
                name: self.stored_value(name, data_type)
                for name, data_type in spec.kinds.items()
            }
            for name in (
                name
                for name in spec.values
                if self.sometimes(0.85 if table == "Address" else 0.15)
            ):
                row[name] = (
                    self.pick([None, float("nan"), float("inf")])
                    if spec.kinds[name] == "double"
                    else None
                )
            rows_by_key[tuple(row[name] for name in spec.key)] = row
        duplicates = (
            self.random.sample(list(rows_by_key.values()), 10) * 2
            if table in ("Usage", "Billing")
            else []
        )
        return [*rows_by_key.values(), *duplicates]

    def tables(self) -> dict[str, list[dict]]:
        sizes = dict(zip(STORED_TABLES, (30, 60, 60, 150, 400, 150, 100, 150)))
        tables = {
            f"stored_{table.lower()}": self.stored(table, size)
            for table, size in sizes.items()
        }
        tables.update(
            topic_messages=self.messages(600),
            document_files=self.files(25),
            ingest_marks=self.marks(),
        )
        tables.update(change_records=self.records(1200))
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables
