"""Jobs that run at the same time and share a table."""

from __future__ import annotations

from strata.context import side_by_side
from strata.sinks.tables import Warehouse


def test_threads_may_append_to_one_table(spark):
    wh = Warehouse.scratch(spark, "threads")
    side_by_side(lambda i: wh.append(spark.range(i * 10, i * 10 + 10), "control.numbers"), range(6))
    assert sorted(r.id for r in wh.read("control.numbers").collect()) == list(range(60))
