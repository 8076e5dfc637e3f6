"""Exports of silver tables as text files for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strata.context import work_dir
from strata.plans.pipelines import apply_steps
from strata.plans.silver import silver_refine_txn
from strata.sinks.exports import read_delimited, write_delimited

APPROVED_TXN_EXPORT = {
    "transform": {"steps": [
        {"filter": ["status = 'APPROVED'", "dq_errors IS NULL"]},
        {"drop": ["file_path", "card_number", "auth_code", "memo", "dq_errors", "dq_warnings"]},
        {"fill_nulls": {"currency": "USD", "country": "ZZ"}},
        {"distinct": True},
        {"cast_all": "string"},
        {"replace_in_names": ["txn_", "transaction_"]},
    ]},
    "destination": {"format": "csv", "sep": ","},
}


def run_export(spark: SparkSession, spec: Mapping, source: DataFrame, path: str) -> DataFrame:
    """Writes the rows of ``source``, which are read from tables, to the new folder ``path`` after the
    spec's steps, and reads them back."""
    out = apply_steps(source, spec["transform"]["steps"], stored=True)
    sep = spec["destination"].get("sep", ",")
    write_delimited(out, path, sep)
    return read_delimited(spark, path, out.columns, sep)


def downstream_export_txn(spark: SparkSession, tables: str) -> DataFrame:
    """Approved transactions without errors, each once and without card data, as exported."""
    return run_export(spark, APPROVED_TXN_EXPORT, silver_refine_txn(spark, tables), work_dir(spark, "export"))
