"""Compare reports on a small synthetic dataset with manually calculated results."""

from datetime import date

import pytest

from keyfold.queries import named_queries
from tests.odd_data import write_tables
from tests.support import make_change_record, collect_sorted_tuples

OCT, NOV, DEC = (date(2024, month, 1) for month in (10, 11, 12))
SECONDS_PER_DAY = 86_400


def make_account_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from tuples that start with an account ID, using its first letter as the customer ID."""
    return [
        dict(zip(["account_id", *columns.split()], row), customer_id=row[0][0])
        for row in rows
    ]


TABLES = dict(
    stored_customers=[dict(customer_id=customer_id) for customer_id in "abc"],
    stored_address=[
        dict(customer_id=customer_id, address_id=address_id, state=state)
        for customer_id, address_id, state in ("a1X", "a2Y", "a3 ", "b1Y")
    ],
    stored_accounts=make_account_rows(
        "start_date balance", ("a1", OCT, 0.125), ("a2", OCT, None), ("b1", None, -2.0)
    ),
    stored_plans=make_account_rows(
        "plan_id data_limit_gb call_minutes sms_limit",
        ("a1", "p", 2, 0, None),
        ("b1", "p", 5, 10, 1),
    ),
    stored_usage=make_account_rows(
        "plan_id period data_used_gb call_minutes_spent sms_sent",
        *[("a1", "p", OCT, 2.5, 1, 99)] * 2,
        ("a1", "q", DEC, 1.0, 0, 0),
        ("a2", "p", NOV, 0.0, 0, None),
        ("b1", "p", OCT, 5.0, None, 2),
    ),
    stored_billing=make_account_rows(
        "billing_id billing_period total_amount due_date payment_status payment_method",
        *[("a1", "1", OCT, 10.0, date(2024, 12, 2), "overdue", "card")] * 2,
        ("a1", "2", OCT, 5.0, DEC, "Pending", None),
        ("b1", "3", NOV, -1.0, OCT, "PAID", "card"),
    ),
    stored_devices=make_account_rows(
        "device_id brand model",
        ("a1", "d", "B", "m"),
        ("b1", "d", "B", "m"),
        ("b1", "e", "B"),
    ),
    stored_tickets=make_account_rows(
        "ticket_id device_id issue_type created_at resolved_at",
        ("a1", "1", "d", "net", OCT, date(2024, 10, 2)),
        ("a1", "2", "d", "net", OCT, date(2024, 10, 5)),
        ("a1", "3", "e", "net", OCT, None),
        ("b1", "4", None, None, NOV, OCT),
    ),
    change_records=[
        make_change_record(record_id, "Plans", "UPDATE", second)
        for record_id, second in [
            (1, 9 * SECONDS_PER_DAY),
            (2, 9 * SECONDS_PER_DAY - 60),
            (2, 9 * SECONDS_PER_DAY - 60),
            (3, 8 * SECONDS_PER_DAY),
            (4, SECONDS_PER_DAY),
        ]
    ],
)

EXPECTED = dict(
    change_feed_lateness=[("plans", 4, 1, 3, 2, 1, 1, 8.0 * SECONDS_PER_DAY)],
    cohort_retention=[(OCT, OCT, 0, 2, 1, 0.5), (OCT, DEC, 2, 2, 1, 0.5)],
    customer_overview=[
        ("a", 2, 13, 3.5, 2, 1500, OCT, 1, 1),
        ("b", 1, -200, 5.0, 1, -100, NOV, 2, 0),
        ("c", 0, 0, 0, 0, 0, None, 0, 0),
    ],
    device_ticket_rates=[("B", None, 1, 0, 0, 0.0), ("B", "m", 2, 1, 2, 1.0)],
    monthly_billing_rollup=[
        *[
            (0, OCT, None, 1, 1, 500, 0),
            (0, OCT, "card", 1, 1, 1000, 0),
            (0, NOV, "card", 1, 1, -100, -100),
        ],
        *[
            (1, OCT, None, 2, 1, 1500, 0),
            (1, NOV, None, 1, 1, -100, -100),
            (2, None, None, 3, 2, 1400, -100),
        ],
    ],
    plan_allowance_use=[("p", OCT, 2, 1, 1, 1, 0.5)],
    plan_migrations=[("p", "q", 1, 1, DEC)],
    receivables_aging=[("a", 2, DEC, 0, 1000, 500, 0, 0)],
    ticket_resolution_times=[
        (OCT, "net", 3, 1, 2, 2.5, 1, 4),
        (NOV, None, 1, 0, 0, None, None, None),
    ],
    top_data_users_by_state=[
        ("Y", OCT, 1, "b", 5000),
        ("Y", OCT, 2, "a", 2500),
        ("Y", NOV, 1, "a", 0),
        ("Y", DEC, 1, "a", 1000),
    ],
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_sorted_tuples(named_queries()[name](spark, folder)) == EXPECTED[name]
