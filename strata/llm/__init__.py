"""Operators for preparing language-model training text with Spark.

Each module holds one operator over tables such as ``documents (doc_id, text, ...)`` and a
function of ``(spark, tables)`` that applies it to a folder of Parquet tables.
"""
