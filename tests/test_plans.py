"""Test that physical plans include the optimizations needed at scale."""

import re

import pytest

from keyfold.queries import change_feed, documents, keyed_tables, reports


@pytest.fixture
def plan(spark, data, capsys):
    def explain_query(query) -> str:
        query(spark, data.folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_shredding_eight_tables_uses_single_scan_without_python_udfs(plan):
    operators = parse_plan_operators(plan(documents.shred_customer_documents))
    assert operators.count("Scan") == 1 and operators.count("Exchange") <= 1
    assert set(operators) <= {
        "Scan",
        "Filter",
        "Project",
        "Generate",
        "Exchange",
        "ColumnarToRow",
        "AdaptiveSparkPlan",
    }


@pytest.mark.parametrize(
    "query", [documents.balance_by_account_status, change_feed.accounts_as_of]
)
def test_filters_do_not_reparse_json(plan, query):
    plan_text = plan(query)
    assert plan_text.count("from_json(") == 2 and not re.search(
        r"^Condition : .*from_json", plan_text, re.MULTILINE
    )


def test_as_of_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(commit_timestamp",
        plan(change_feed.accounts_as_of),
    )


def test_foreign_key_checks_read_only_key_columns(plan):
    scanned_columns = set(
        re.findall(
            r"(\w+):\w+",
            " ".join(
                re.findall(r"ReadSchema: (.*)", plan(keyed_tables.foreign_key_orphans))
            ),
        )
    )
    assert all(name.endswith("_id") or name == "period" for name in scanned_columns)


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(reports.top_data_users_by_state)
    )
