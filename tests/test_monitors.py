"""Test that streaming monitors resume after a restart and are not blocked by a bad change record."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from keyfold.plans.catalog import ACCOUNTS
from keyfold.plans.tables import schema_ddl
from keyfold.queries import monitors
from keyfold.streaming import feed_monitors, topic_monitors
from keyfold.streaming.runner import CATCH_UP, start_stream
from tests.brute_force import monitors as expected
from tests.support import (
    assert_same_rows,
    write_stream_file,
    make_change_record,
    make_record_table,
    collect_sorted_tuples,
)


def test_all_monitors_resume_after_restart(spark, data, monkeypatch):
    def start_with_restart(stream, store, name, step, schedule, **options):
        single_batch_schedule = replace(schedule, stop_when=lambda snapshot: True)
        start_stream(
            stream, store, name, step, single_batch_schedule, **options
        ).awaitTermination()
        return start_stream(stream, store, name, step, schedule, **options)

    def assert_matches_reference(name):
        assert_same_rows(
            getattr(monitors, name)(spark, data.folder, batches=2),
            getattr(expected, name)(data),
        )

    for module in (feed_monitors, topic_monitors):
        monkeypatch.setattr(module, "start_stream", start_with_restart)
    with ThreadPoolExecutor(3) as pool:
        assert (
            len(
                list(
                    pool.map(
                        assert_matches_reference,
                        [name for name in dir(monitors) if name.startswith("stream_")],
                    )
                )
            )
            == 6
        )


def test_out_of_range_amounts_do_not_block_balance_totals(spark, store, tmp_path):
    def run_balance_totals(first_id, **balances):
        changes = [
            make_change_record(
                n,
                "Accounts",
                "UPDATE",
                n,
                (dict(customer_id="c", account_id=account_id), {"balance": balance}),
            )
            for n, (account_id, balance) in enumerate(balances.items(), first_id)
        ]
        feed = write_stream_file(tmp_path / "feed", make_record_table(changes))
        schema = schema_ddl(ACCOUNTS.columns)
        feed_monitors.start_balance_totals(
            feed, spark.createDataFrame([], schema), store, CATCH_UP
        ).awaitTermination()
        return collect_sorted_tuples(
            store.read("balance_totals"), "accounts", "balance_cents"
        )

    assert run_balance_totals(0, a=1e17, b=9e16, c=9e16) == [(2, None)]
    assert run_balance_totals(3, b=1.0, c=2.0) == [(2, 300)]
    assert collect_sorted_tuples(
        store.read("rejected_account_changes"), "account_id", "reason"
    ) == [("a", "amount_out_of_range")]
