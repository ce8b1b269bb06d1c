"""Reference implementations that compute the expected rows for the document queries."""

from collections import Counter

from tests.brute_force import model
from tests.brute_force.model import CUSTOMER, PRODUCT, TABLE_SPECS, group_by


def triage_messages(data):
    for m in data.messages:
        yield dict(
            seq=m.seq,
            verdict=m.verdict,
            document_type=m.type,
            entity_id=m.entity,
            document_time=m.time,
        )


def freshness_gate_verdicts(data):
    watermarks = data.marks()
    for m in data.usable():
        prior_watermark = watermarks.get(m.name)
        verdict = (
            "admitted"
            if model.advance_first_watermark(watermarks, [m.name], m.time)
            else "repeat" if prior_watermark == m.time else "stale"
        )
        yield dict(
            seq=m.seq,
            entity_name=m.name,
            document_time=m.time,
            prior_mark=prior_watermark,
            verdict=verdict,
        )


def first_match_gate(data):
    watermarks = data.marks()
    for m in (m for m in data.documents(CUSTOMER) if m.time):
        id_paths = dict.fromkeys(
            ["Customers", "Address", "Accounts", "Plans"], "customer_id"
        )
        id_paths["Billing"] = "billing.billing_id"
        if isinstance(m.document.get("devices"), list) and m.document["devices"]:
            id_paths.update(
                Devices="devices.device_id", Tickets="support_tickets.ticket_id"
            )
        ids = {
            table: model.normalize_id(
                model.resolve_plain_path(m.document, path, into_arrays=True)
            )
            for table, path in id_paths.items()
        }
        name = model.advance_first_watermark(
            watermarks,
            [f"{table}_{entity_id}" for table, entity_id in ids.items() if entity_id],
            m.time,
        )
        yield dict(
            seq=m.seq,
            admitted=bool(name),
            gate_table=name and name.split("_")[0],
            entity_name=name,
        )


def gate_by_table_times(data):
    watermarks = data.marks()
    product_id_path = model.SHARED_ID_PATHS["product_id"]
    paths = dict(
        ProductsProfile=(product_id_path, "created_at"),
        ProductLaunches=(product_id_path, "product.created_at"),
    )
    paths["Manufacturers"] = model.SHARED_ID_PATHS["manufacturer_id"], "created_at"
    for m in data.documents(PRODUCT):
        row = dict(seq=m.seq, admitted=False)
        for table, table_paths in paths.items():
            raw_id, raw_time = (
                model.resolve_plain_path(m.document, path, into_arrays=True)
                for path in table_paths
            )
            key = model.normalize_id(raw_id)
            time = model.parse_timestamp(raw_time)
            if (
                not row["admitted"]
                and key
                and time
                and (
                    name := model.advance_first_watermark(
                        watermarks, [f"{table}_{key}"], time
                    )
                )
            ):
                row.update(
                    admitted=True, gate_table=table, entity_name=name, gate_time=time
                )
        yield dict(row, primary_id=key)


def compare_gate_rules(data):
    gate_table_by_seq = {
        row["seq"]: row["gate_table"]
        for row in first_match_gate(data)
        if row["admitted"]
    }
    fresh_seqs = {m.seq for m in data.fresh(CUSTOMER)}
    watermarks = data.marks()
    document_counts = Counter()
    stale_overwrites = Counter()
    current_values = {
        (table, key, column): (value, watermarks.get(f"Customers_{key[0]}"))
        for table, rows in data.tables().items()
        for key, row in rows.items()
        for column, value in row.items()
    }
    for m in (m for m in data.messages if m.seq in gate_table_by_seq):
        gate_table = None if m.seq in fresh_seqs else gate_table_by_seq[m.seq]
        document_counts[gate_table] += 1
        for row in (row for row in m.rows if not row.flaws):
            for column, value in (
                (column, value)
                for column, value in row.values.items()
                if value is not None
            ):
                old_value, old_time = current_values.get(
                    (row.table, row.key, column), (None, None)
                )
                stale_overwrites[gate_table] += (
                    old_value not in (None, value)
                    and old_time is not None
                    and old_time > m.time
                )
                current_values[row.table, row.key, column] = value, m.time
    for gate_table in filter(None, document_counts):
        yield dict(
            gate_table=gate_table,
            documents=document_counts[gate_table],
            values_turned_back=stale_overwrites[gate_table],
        )


def shred_customer_documents(data):
    for row in (row for m in data.documents(CUSTOMER) for row in m.rows):
        yield dict(
            row.place,
            misfits=list(row.flaws.values()).count("wrong_type"),
            **model.mask_generated_ids(row.values),
        )


def shred_product_documents(data):
    return [
        row.place | model.mask_generated_ids(row.values)
        for m in data.documents(PRODUCT)
        for row in m.rows
    ]


def shred_with_custom_mapping(data):
    for m in data.documents(CUSTOMER):

        def extract_text(path, start=m.document, default=None, root=m.document):
            text = model.to_text(model.resolve_scoped_path(start, path, root))
            return default if text is None else model.strip(text)

        contact = dict(
            email=extract_text("personal_info.email", default="unknown"),
            phone=extract_text("personal_info.phone", default=""),
        )
        rows = [
            (
                "Contacts",
                0,
                dict(contact, city=extract_text("personal_info.address.city")),
            ),
            (
                "Spares",
                0,
                dict(
                    brand=extract_text("devices.1.brand"),
                    model=extract_text("devices.1.model"),
                ),
            ),
        ]
        for position, ticket in enumerate(
            model.to_item_list(m.document.get("support_tickets"))
        ):
            issues = dict(
                first_issue=extract_text("support_tickets.0.issue_type", ticket),
                issue=extract_text("issue_type", ticket),
            )
            rows.append(("Issues", position, issues))
        for table, position, values in rows:
            if any(value is not None for value in values.values()):
                yield dict(values, seq=m.seq, table_name=table, item_position=position)


def order_entity_writes(data):
    for name, messages in group_by(data.usable(), lambda m: m.name).items():
        rows = [row for m in sorted(messages, key=lambda m: m.time) for row in m.rows]
        for rank, row in enumerate(
            sorted(rows, key=lambda row: list(TABLE_SPECS).index(row.table)), 1
        ):
            yield dict(
                row.place,
                entity_name=name,
                document_time=row.message.time,
                apply_rank=rank,
                group_size=len(rows),
            )


def latest_non_null_customers(data):
    valid_messages = [m for m in data.usable(CUSTOMER) if not m.row("Customers").flaws]
    for key, messages in group_by(
        valid_messages, lambda m: m.row("Customers").key
    ).items():
        rows = {}
        for m in sorted(messages, key=lambda m: m.time):
            model.upsert(rows, m.row("Customers"))
        yield dict(
            rows[key], versions=len(messages), last_time=max(m.time for m in messages)
        )


def validate_mapped_rows(data):
    for row in (row for m in data.documents() for row in m.rows):
        for column, violation in row.flaws.items():
            length = len(row.values[column]) if violation == "too_long" else None
            yield dict(
                row.place, column_name=column, violation=violation, text_length=length
            )


def mapping_fill_rates(data):
    for table, rows in group_by(
        (row for m in data.documents() for row in m.rows), lambda row: row.table
    ).items():
        for column in (
            column
            for column in TABLE_SPECS[table].kinds
            if (table, column) != ("Tickets", "device_id")
        ):
            violation_counts = Counter(row.flaws.get(column) for row in rows)
            values = [
                None if column in row.made else row.values[column] for row in rows
            ]
            lengths = [len(value) for value in values if isinstance(value, str)]
            yield dict(
                table_name=table,
                column_name=column,
                row_count=len(rows),
                missing=values.count(None) - violation_counts["wrong_type"],
                wrong_type=violation_counts["wrong_type"],
                empty=lengths.count(0),
                too_long=violation_counts["too_long"],
                max_length=max(lengths, default=None),
            )


def _walk_json_paths(path, value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    yield path, json_types.get(type(value), "null")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from _walk_json_paths(f"{path}.{name}", member)
    elif isinstance(value, list):
        for element in value:
            yield from _walk_json_paths(path + "[]", element)


def discover_document_paths(data):
    path_records = [
        (m.type, *typed_path, m.seq)
        for m in data.documents()
        for root_field in m.document.items()
        for typed_path in _walk_json_paths(*root_field)
    ]
    for (document_type, path, json_type), records in group_by(
        path_records, lambda record: record[:3]
    ).items():
        seqs = {record[3] for record in records}
        counts = dict(
            occurrences=len(records), documents=len(seqs), first_seq=min(seqs)
        )
        yield dict(counts, document_type=document_type, path=path, json_type=json_type)


def replays_and_conflicts(data):
    for (name, time), messages in group_by(
        data.usable(), lambda m: (m.name, m.time)
    ).items():
        distinct_payloads = len({m.payload for m in messages})
        if len(messages) > 1:
            counts = dict(
                messages=len(messages),
                distinct_payloads=distinct_payloads,
                first_seq=messages[0].seq,
                last_seq=messages[-1].seq,
            )
            yield dict(
                counts,
                entity_name=name,
                document_time=time,
                kind="replay" if distinct_payloads == 1 else "conflict",
            )


def ingest_progress_by_day(data):
    seen_entities = set(data.marks())
    fresh_seqs = {m.seq for m in data.fresh()}
    for day, messages in sorted(
        group_by(data.messages, lambda m: m.publish_time.date()).items()
    ):
        usable_messages = [m for m in messages if m.verdict == "usable"]
        new_entities = {m.name for m in usable_messages} - seen_entities
        seen_entities |= new_entities
        counts = dict(
            messages=len(messages),
            usable=len(usable_messages),
            admitted=sum(m.seq in fresh_seqs for m in messages),
        )
        yield dict(
            counts,
            publish_day=day,
            new_marks=len(new_entities),
            total_marks=len(seen_entities),
        )


def repair_rejected_usage(data):
    for m in (m for m in data.documents(CUSTOMER) if m.entity):
        row = m.row("Usage")
        time = m.time or model.parse_timestamp(f"{m.document.get('created_at')}Z")
        period_start = model.cast_value(f"{row.raw['period']}-01", "date")
        repaired_values = (
            {} if period_start is model.TYPE_MISMATCH else {"period": period_start}
        )
        if (
            time
            and (repaired_values or not m.time)
            and not row.made
            and row.flaws.keys() == repaired_values.keys()
        ):
            repair_flags = dict(
                time_repaired=not m.time, period_repaired=bool(repaired_values)
            )
            yield dict(
                row.values | repaired_values | repair_flags,
                seq=m.seq,
                document_time=time,
            )


def reconcile_marks_with_store(data):
    customer_watermarks = {
        name[10:]: time
        for name, time in data.marks().items()
        if name.startswith("Customers_")
    }
    account_counts = Counter(customer_id for customer_id, _ in data.stored("Accounts"))
    for customer_id in customer_watermarks.keys() ^ {
        key[0] for key in data.stored("Customers")
    }:
        problem = (
            "mark_without_row"
            if customer_id in customer_watermarks
            else "row_without_mark"
        )
        yield dict(
            customer_id=customer_id,
            problem=problem,
            last_timestamp=customer_watermarks.get(customer_id),
            accounts=account_counts[customer_id],
        )


def unlisted_devices(data):
    device_messages = [
        m for m in data.usable(CUSTOMER) if isinstance(m.document.get("devices"), list)
    ]
    latest_by_account = {
        m.row("Accounts").key: m for m in sorted(device_messages, key=lambda m: m.time)
    }
    for (*account_key, device_id), device in data.stored("Devices").items():
        m = latest_by_account.get(tuple(account_key))
        if m and device_id not in [
            row.values["device_id"] for row in m.rows if row.table == "Devices"
        ]:
            device_fields = {
                name: device[name] for name in (*TABLE_SPECS["Devices"].key, "status")
            }
            yield dict(device_fields, seq=m.seq, document_time=m.time)


def balance_by_account_status(data):
    rows = [
        row
        for m in data.fresh(CUSTOMER)
        if not (row := m.row("Accounts")).flaws and not row.made
    ]
    accounts = {}
    version_counts = Counter(row.key for row in rows)
    for row in rows:
        model.upsert(accounts, row)
    for status, keys in group_by(accounts, lambda key: accounts[key]["status"]).items():
        balance_cents = sum(model.cents(accounts[key]["balance"]) for key in keys)
        yield dict(
            status=status,
            accounts=len(keys),
            balance_cents=balance_cents,
            versions=sum(version_counts[key] for key in keys),
        )


def product_price_changes(data):
    price_history, latest_by_product = [], {}
    for m in data.fresh(PRODUCT):
        row = m.row("ProductsProfile")
        price = row.values["price"]
        previous = latest_by_product.get(m.entity, {})
        if not row.flaws and price is not None and price != previous.get("price"):
            previous["valid_to"] = m.time
            latest_by_product[m.entity] = dict(
                product_id=m.entity, seq=m.seq, valid_from=m.time, price=price
            )
            latest_by_product[m.entity]["previous_price"] = previous.get("price")
            price_history.append(latest_by_product[m.entity])
    return price_history


def catalog_by_manufacturer(data):
    tables = {table: {} for table in model.TABLES_BY_DOCUMENT_TYPE[PRODUCT]}
    for row in (
        row
        for m in sorted(data.usable(PRODUCT), key=lambda m: m.time)
        for row in m.rows
    ):
        if not row.flaws and not row.made:
            model.upsert(tables[row.table], row)
    feature_counts = Counter(product_id for product_id, _ in tables["ProductFeatures"])
    product_groups = group_by(
        tables["ProductsProfile"].values(),
        lambda p: (p["manufacturer_id"], p["category"]),
    )
    for (manufacturer_id, category), products in product_groups.items():
        manufacturer = tables["Manufacturers"].get((manufacturer_id,), {})
        prices = [
            product["price"] for product in products if product["price"] is not None
        ]
        yield dict(
            manufacturer_id=manufacturer_id,
            category=category,
            manufacturer_name=manufacturer.get("name"),
            country=manufacturer.get("country"),
            products=len(products),
            features=sum(feature_counts[product["product_id"]] for product in products),
            min_price=min(prices, default=None),
            mean_price=model.mean(prices),
            max_price=max(prices, default=None),
        )
