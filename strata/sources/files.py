"""File discovery and scans with file lineage.

A *manifest* is a DataFrame of files (``file_path, file_name, file_size, modified_ts``):
either Spark's own listing (the ``binaryFile`` source without its ``content`` column) or
a listing table. File selection (by suffix, by dated folder) is a filter over it, so
nothing walks folders on the driver. Scans attach ``file_path`` and ``file_name`` from
``_metadata`` at the scan, before any union or aggregate can lose it.

A landing zone may be mounted under another name than the storage path (for example
storage ``s3://bucket/raw`` seen as ``/mnt/raw``). ``Landing`` maps between the two so
that lineage and audit rows carry the logical path.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import listing_files
from strata.functions.parsing import file_folder, folder_date

FORMATS = ("csv", "parquet", "json", "text", "binaryFile", "orc", "xml")

# CSV defaults for landed files: RFC 4180 quoting, records may span lines, an unquoted
# empty field is NULL and a quoted empty field is the empty string.
CSV_NULL_SENTINEL = "\u0000"
LANDED_CSV_OPTIONS = {"multiLine": "true", "escape": '"', "nullValue": CSV_NULL_SENTINEL, "emptyValue": ""}


@dataclass(frozen=True)
class Landing:
    """Storage root ``physical`` seen by users as ``logical``."""

    physical: str
    logical: str = ""

    def to_physical(self, path: str) -> str:
        if self.logical and path.startswith(self.logical):
            return self.physical.rstrip("/") + path[len(self.logical.rstrip("/")):]
        return path

    def logical_col(self, c: Column) -> Column:
        """Storage URI to logical path, e.g. ``file:/data/raw/x`` to ``/mnt/raw/x``."""
        if not self.logical:
            return c
        phys = re.sub(r"^file:(//)?", "", self.physical.rstrip("/"))
        return F.regexp_replace(c, "^(file:(//)?)?" + re.escape(phys), self.logical.rstrip("/"))


IDENTITY = Landing("", "")


def manifest(spark: SparkSession, base: str, landing: Landing = IDENTITY, glob: str | None = None) -> DataFrame:
    """All files under ``base`` (recursively) as a manifest. A missing base is an empty one.

    Zero-byte files give the binary source no row, so they are added from its listing, without
    their modification time."""
    schema = "file_path string, file_name string, file_size bigint, modified_ts timestamp"
    path = landing.to_physical(base)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        files = reader.load(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    listed = [(re.sub("^file:/+", "file:/", unquote(p)),) for p in files.inputFiles()]
    known = files.select("path", "length", "modificationTime")
    empty = spark.createDataFrame(listed, "path string").join(known, "path", "left_anti")
    p = landing.logical_col(F.col("path"))
    return known.unionByName(empty.withColumn("length", F.lit(0).cast("long")), allowMissingColumns=True).select(
        p.alias("file_path"),
        F.regexp_extract(p, r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_ts"),
    )


def _under(base: str) -> Column:
    prefix = base if base.endswith("/") else base + "/"
    return F.col("file_path").startswith(prefix)


def select_by_extension(files: DataFrame, base: str, suffix: str | None) -> DataFrame:
    """Files in the tree under ``base`` whose name ends with ``suffix`` (case-sensitive);
    no suffix selects every file."""
    out = files.filter(_under(base))
    return out.filter(F.col("file_name").endswith(suffix)) if suffix else out


def select_date_window(
    files: DataFrame,
    base: str,
    as_of: dt.date,
    last_n_days: int = 1,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Files in dated folders (YYYY/M/D, padded or not) on or after
    ``as_of - (n - 1)`` days and, if given, on or before ``end_date``. When no dated
    file qualifies, the files directly in ``base`` are selected instead."""
    start = as_of - dt.timedelta(days=last_n_days - 1)
    dated = files.filter(_under(base)).withColumn("folder_date", folder_date("file_path"))
    cond = F.col("folder_date") >= F.lit(start)
    if end_date is not None:
        cond = cond & (F.col("folder_date") <= F.lit(end_date))
    picked = dated.filter(cond)
    if picked.isEmpty():
        prefix = base if base.endswith("/") else base + "/"
        return dated.filter(file_folder("file_path") == prefix)
    return picked


def paths_of(files: DataFrame, landing: Landing = IDENTITY) -> list[str]:
    """Physical paths of a selected manifest, for the scan (one string per file)."""
    return [landing.to_physical(r.file_path) for r in files.select("file_path").collect()]


def with_file_lineage(df: DataFrame, landing: Landing = IDENTITY) -> DataFrame:
    p = landing.logical_col(F.col("_metadata.file_path"))
    return df.select("*", F.substring_index(p, "/", -1).alias("file_name"), p.alias("file_path"))


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    fmt: str,
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
    landing: Landing = IDENTITY,
    lineage: bool = True,
) -> DataFrame | None:
    """Reads the files in any supported format with pass-through options; no files
    gives None. Adds ``file_name`` and ``file_path``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    if not paths:
        return None
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in (options or {}).items()})
    if schema is not None:
        reader = reader.schema(schema)
    with listing_files(spark):
        df = reader.load(list(paths))
    return with_file_lineage(df, landing) if lineage else df


def scan_csv(spark, paths, options=None, schema=None, landing=IDENTITY, columns: Sequence[str] | None = None):
    """Delimited files; ``columns`` names headerless fields by position."""
    opts = {**LANDED_CSV_OPTIONS, **(options or {})}
    if columns is not None and schema is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return scan_files(spark, paths, "csv", opts, schema, landing)


def scan_parquet(spark, paths, merge_schema: bool = False, landing=IDENTITY):
    return scan_files(spark, paths, "parquet", {"mergeSchema": str(merge_schema).lower()}, None, landing)


def scan_json(spark, paths, schema=None, options=None, landing=IDENTITY):
    return scan_files(spark, paths, "json", options, schema, landing)


def scan_text(spark, paths, options=None, landing=IDENTITY):
    """One ``value`` row per line, ended by a line feed alone unless ``lineSep`` says otherwise
    (``wholetext`` passes through)."""
    return scan_files(spark, paths, "text", {"lineSep": "\n", **(options or {})}, None, landing)


def scan_binary(spark, paths, landing=IDENTITY):
    """One row per file: path, modification time, length and content."""
    df = scan_files(spark, paths, "binaryFile", None, None, landing, lineage=False)
    if df is None:
        return None
    return df.select(
        landing.logical_col(F.col("path")).alias("file_path"),
        F.col("length"), F.col("content"), F.col("modificationTime").alias("modification_time"),
    )


def fixed_width(df: DataFrame, layout: Sequence[tuple[str, int, int]], source: str = "value") -> DataFrame:
    """Splits a text line into fields by (name, 1-based start, length)."""
    return df.select("*", *[F.substring(source, start, length).alias(name) for name, start, length in layout])
