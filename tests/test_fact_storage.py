"""Tests for writing the fact table to the warehouse."""

from unittest import mock

from salesmill.incremental.transactions import append_facts
from salesmill.sources.scratch import materialize
from salesmill.sources.stored_table import StoredTable
from tests.support import get_physical_plan


def test_append_facts_does_not_shuffle(shop, warehouse):
    with mock.patch.object(StoredTable, "add") as mock_add:
        append_facts(warehouse, "raw", materialize(shop.facts))
    _, build_df = mock_add.call_args.args
    assert "Exchange" not in get_physical_plan(build_df())
