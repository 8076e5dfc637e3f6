"""Event streams on small made-up files that arrive one after the other."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.sinks.tables import Warehouse

SCHEMA = "event_id long, event_ts timestamp, received_ts timestamp, event_type string, note string"


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, minute)


def test_an_upsert_leaves_other_days_alone(spark):
    wh = Warehouse.scratch(spark, "parts")
    frame = lambda *rows: spark.createDataFrame(rows, "k string, t timestamp, n int")
    day = lambda d: dt.datetime(2024, 1, d)
    files = lambda: {r.t: r.f for r in spark.table(wh.ident("g.t")).select("t", F.col("_metadata.file_path").alias("f")).collect()}
    wh.upsert_parts(frame(("a", day(1), 1), (None, day(2), 2), ("b", day(2), 3), ("a", None, 4)), "g.t", ["k", "t"], F.to_date("t"))
    before = files()
    for _ in range(2):  # a repeated upsert changes nothing
        wh.upsert_parts(frame((None, day(2), 5), ("c", day(3), 6), ("a", None, 7)), "g.t", ["k", "t"], F.to_date("t"))
    assert {tuple(r) for r in wh.read("g.t").collect()} == {
        ("a", day(1), 1), (None, day(2), 5), ("b", day(2), 3), ("c", day(3), 6), ("a", None, 7)}
    after = files()
    assert wh.read("g.t").count() == 5 and after[day(1)] == before[day(1)] and after[day(2)] != before[day(2)]
