"""Test that each record's cut-off is computed without a shuffle. All mods, including malformed ones, are synthetic."""

from keyfold.plans.catalog import CUSTOMERS
from keyfold.streaming.replicate import route_mods
from tests.support import (
    write_stream_file,
    make_change_record,
    make_record_table,
    collect_sorted_tuples,
    work_done,
)


def test_routes_mods_without_buffering_or_shuffling(spark, tmp_path):
    valid = ({"customer_id": "c"}, {})
    blank = ({"customer_id": "c"}, " ")
    bad_keys = ("[", {})
    records = [
        make_change_record(0, "Customers", "UPDATE", 0, valid, blank, valid, bad_keys),
        make_change_record(1, "Customers", "UPDATE", 0, bad_keys, valid),
        make_change_record(2, "Customers", "UPDATE", 0, valid, valid, blank),
        make_change_record(3, "Customers", "UPDATE", 0),
    ]
    feed_df = spark.read.parquet(
        write_stream_file(tmp_path / "feed", make_record_table(records))
    )
    with work_done(spark) as metrics:
        routed_df = route_mods(feed_df, [CUSTOMERS], stop_at_defect=True)
    routes = [
        route
        for _, _, route in collect_sorted_tuples(
            routed_df, "record_id", "mod_position", "route"
        )
    ]
    assert routes == [
        "ok",
        "blank",
        "cut_off",
        "bad_keys",
        "bad_keys",
        "cut_off",
        "ok",
        "ok",
        "blank",
    ]
    assert metrics["memory"] == metrics["shuffled"] == 0
