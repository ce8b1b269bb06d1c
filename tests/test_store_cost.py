"""Test that shuffle cost for a large keyed table scales with the number of changes, not the table size."""

from keyfold.plans.tables import Table, required
from tests.support import LARGE_INPUT_CONF, settings, collect_sorted_tuples, work_done

NAMES = Table("names", required(name="string", version="int"), key=("name",))


def test_find_and_read_shuffle_only_affected_rows(spark, store):
    def make_names_df(count, version):
        return spark.range(count).selectExpr(
            "string(id) AS name", f"{version} AS version"
        )

    store.load({NAMES: make_names_df(20_000, 1)})
    snapshot = (
        store.begin()
        .put("names", make_names_df(10, 2).selectExpr("*", "name = '0' AS _deleted"))
        .publish()
    )
    with settings(spark, LARGE_INPUT_CONF), work_done(spark) as metrics:
        assert (
            collect_sorted_tuples(
                snapshot.find("names", make_names_df(12, 0).select("name")), "version"
            )
            == [(1,)] * 2 + [(2,)] * 9
        )
        assert collect_sorted_tuples(
            snapshot.read("names").groupBy("version").count()
        ) == [(1, 19_990), (2, 9)]
    assert metrics["shuffled"] < 1_000
