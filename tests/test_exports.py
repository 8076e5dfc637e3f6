"""Exported text files on small made-up rows."""

from __future__ import annotations

import pytest

from strata.plans.exports import APPROVED_TXN_EXPORT, run_export
from strata.plans.pipelines import apply_steps


def test_texts_survive_the_export(spark, tmp_path):
    texts = [None, "", " ", 'a "b", c', "x\ny", "x\r\ny", "\r", "\\", '\\"', "é, ñ", "'", ",", '"', "#a", " lead", "NULL"]
    df = spark.createDataFrame([("k", t) for t in texts] + [("", None), (None, None)], "txn_a string, b string")
    spec = {"transform": {"steps": [{"replace_in_names": ["txn_", "transaction_"]}]}, "destination": {}}
    got = run_export(spark, spec, df, str(tmp_path / "out"))
    assert got.columns == ["transaction_a", "b"]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, (tuple(r) for r in df.collect())))


def test_approved_export_steps(spark):
    df = spark.sql("""SELECT * FROM VALUES
        ('f1', 't', timestamp'2024-01-02 03:04:05.500', -3.50BD, null, 'APPROVED', null, '4'),
        ('f2', 't', timestamp'2024-01-02 03:04:05.500', -3.50BD, 'USD', 'APPROVED', null, '5'),
        ('f2', 'u', timestamp'2024-01-02 03:04:05', 1.00BD, 'USD', 'DECLINED', null, '5'),
        ('f2', 'v', timestamp'2024-01-02 03:04:05', 1.00BD, 'USD', 'APPROVED', array('bad'), '5')
        AS (file_path, txn_id, txn_time, amount, currency, status, dq_errors, card_number)""").selectExpr("*", "'US' AS country")
    rows = apply_steps(df, APPROVED_TXN_EXPORT["transform"]["steps"])
    assert [r.asDict() for r in rows.collect()] == [{"transaction_id": "t", "transaction_time": "2024-01-02 03:04:05.5", "amount": "-3.50",
                                                    "currency": "USD", "status": "APPROVED", "country": "US"}]
    with pytest.raises(ValueError):
        apply_steps(df, [{"unknown": 1}])
