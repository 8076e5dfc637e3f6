"""Delimited text files for consumers outside the warehouse, and their way back.

An unquoted empty field is NULL and ``""`` is an empty text. Quotes inside quoted fields are
doubled, and white space and line breaks stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.files import LANDED_CSV_OPTIONS

_AS_WRITTEN = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Writes text columns as files with a header line each; ``path`` must not exist."""
    df.write.options(**_AS_WRITTEN, sep=sep, nullValue="", emptyValue='""').csv(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """The rows of ``write_delimited``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**{**LANDED_CSV_OPTIONS, **_AS_WRITTEN}, sep=sep).schema(schema).csv(path)
