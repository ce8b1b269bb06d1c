"""Test that write validation stays exact on the large-input path, which mostly shuffles keys. All data is synthetic."""

import pytest
from keyfold.plans.tables import Table, required
from keyfold.queries import named_queries
from tests.brute_force import ingestion
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings

OWNERS = Table("owners", required(owner_id="string"), key=("owner_id",))
PETS = Table(
    "pets",
    required(owner_id="string", pet_id="string"),
    key=("owner_id", "pet_id"),
    parent="owners",
)


def test_failed_writes_match_reference_on_large_input_path(spark, data):
    with settings(spark, LARGE_INPUT_CONF):
        writes_df = named_queries()["isolate_failed_writes"](spark, data.folder)
        assert_same_rows(writes_df, ingestion.isolate_failed_writes(data))
