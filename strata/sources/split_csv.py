"""Split CSV deliveries: one logical file delivered as parts ``<stem>_1.csv``, ``_2``, ...

Header modes:

- ``no_header``: every line of every part is data, fields named ``_c0``, ``_c1``, ...
- ``all_header``: every part starts with the header line.
- ``one_header``: only the ``_1`` parts (suffix matched ignoring case) have the header;
  the other parts take its columns. No ``_1`` part is a ``ValueError``.
- ``auto``: decided per part. The first row of a delivery's ``_1`` part gives the
  reference columns. If one of them holds a space, tab, newline or one of ``,;{}()=``, all
  its parts are headerless. Otherwise another part has a header only if its first row
  equals the reference columns. Without a ``_1`` part, a part has a header only if its
  first row holds none of those characters. A part that cannot be probed is headerless.

Each delivery has its own column order; a headerless part whose delivery shows no header
takes the columns of the first delivery that does. Header detection is a single
distributed job over the list of parts that reads the first record of each, however long;
the data itself is read by one scan per distinct header, joined by ``unionByName``.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.context import listing_files, ship_library
from strata.operators.columns import sanitized_names
from strata.sources.files import IDENTITY, LANDED_CSV_OPTIONS, Landing, with_file_lineage

MODES = ("no_header", "all_header", "one_header", "auto")
HEADER_UNSAFE = re.compile(r"[ \t\n,;{}()=]")
FIRST_PART = re.compile(r"_1\.[^./]+$", re.IGNORECASE)
DELIVERY = re.compile(r"_[0-9]+(?=\.[^./]+$)")


def header_mode(cfg) -> str:
    """``multi_split`` may be a bool or ``{enabled, header}``; unknown modes are auto."""
    mode = cfg.get("header", "auto") if isinstance(cfg, Mapping) else "auto"
    return mode if mode in MODES else "auto"


def is_first_part(path: str) -> bool:
    return bool(FIRST_PART.search(path))


def delivery_of(path: str) -> str:
    """The path without its part number: equal for all parts of a delivery."""
    return DELIVERY.sub("", path)


def _first_row(path: str, sep: str, quote: str) -> list[str] | None:
    from pyarrow import fs

    csv.field_size_limit(1 << 40)
    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    with filesystem.open_input_stream(inner) as f, io.TextIOWrapper(f, "utf-8-sig", errors="replace", newline="") as lines:
        return next(csv.reader(lines, delimiter=sep, quotechar=quote), None)


def probe_first_rows(spark: SparkSession, paths: Sequence[str], sep: str = ",", quote: str = '"',
                     headers_only: bool = False) -> dict[str, list[str] | None]:
    """First record of each part, read in one job: each task opens only its files' heads.
    With ``headers_only``, a record that can't be a header comes back as None, so that no
    data reaches the driver."""
    if not paths:
        return {}
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("fields", T.ArrayType(T.StringType()))])

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for p in b["path"]:
                try:
                    row = _first_row(p, sep, quote)
                except OSError:
                    row = None
                rows.append(None if headers_only and any(HEADER_UNSAFE.search(c) for c in row or []) else row)
            yield pd.DataFrame({"path": b["path"], "fields": rows})

    ship_library(spark)
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4))
    parts = spark.createDataFrame([(p,) for p in paths], "path string").repartition(n)
    return {r.path: (list(r.fields) if r.fields is not None else None) for r in parts.mapInPandas(probe, schema).collect()}


def classify_parts(paths: Sequence[str], first_rows: Mapping[str, list[str] | None]) -> tuple[list[str], list[str], list[str] | None]:
    """(parts with a header line, parts without, reference columns) under the auto rules."""
    firsts = {p for p in paths if is_first_part(p)}
    reference = next((first_rows[p] for p in paths if p in firsts and first_rows.get(p)), None)
    if firsts:
        if reference is None or any(HEADER_UNSAFE.search(c or "") for c in reference):
            return [], list(paths), None
        with_header = [p for p in paths if p in firsts or first_rows.get(p) == reference]
    else:
        with_header = [p for p in paths if first_rows.get(p) and not any(HEADER_UNSAFE.search(c or "") for c in first_rows[p])]
        reference = first_rows[with_header[0]] if with_header else None
    headed = set(with_header)
    return with_header, [p for p in paths if p not in headed], reference


def read_split_csv(
    spark: SparkSession,
    paths: Sequence[str],
    mode: str = "auto",
    options: Mapping[str, str] | None = None,
    landing: Landing = IDENTITY,
    columns: Sequence[str] | None = None,
) -> DataFrame | None:
    """Reads the parts of split deliveries under a header mode; adds ``file_name`` and
    ``file_path``. Explicit ``columns`` name the fields and override header detection."""
    if not paths:
        return None
    opts = {**LANDED_CSV_OPTIONS, **{k: v for k, v in (options or {}).items() if k != "header"}}
    sep, quote = opts.get("sep", opts.get("delimiter", ",")), opts.get("quote", '"')
    mode = mode if mode in MODES else "auto"

    def scan(files: Sequence[str], header: bool, names: Sequence[str] | None) -> DataFrame:
        reader = spark.read.options(**opts).option("header", str(header).lower())
        if names is not None:
            reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in names]))
        with listing_files(spark):
            return with_file_lineage(reader.csv(list(files)), landing)

    if mode == "no_header":
        return scan(paths, False, columns)
    deliveries: dict[str, list[str]] = {}
    for p in paths:
        deliveries.setdefault(delivery_of(p), []).append(p)
    if mode == "one_header" and not any(map(is_first_part, paths)):
        raise ValueError("one_header mode needs at least one *_1 part")
    rows = {} if columns is not None else probe_first_rows(spark, paths, sep, quote, headers_only=mode == "auto")

    # Parts by whether they begin with a header line, and by their columns.
    scans: dict[tuple[bool, tuple[str, ...] | None], list[str]] = {}
    nameless: list[str] = []
    for parts in deliveries.values():
        if mode == "all_header":
            for p in parts:
                names = tuple(columns if columns is not None else sanitized_names(rows.get(p) or []))
                scans.setdefault((True, names), []).append(p)
            continue
        if mode == "one_header" or columns is not None:
            headed = [p for p in parts if is_first_part(p)]
            rest = [p for p in parts if not is_first_part(p)]
            reference = columns if columns is not None else next((rows[p] for p in headed if rows.get(p)), None)
        else:
            headed, rest, reference = classify_parts(parts, rows)
        if reference is None:
            if any(map(is_first_part, parts)):
                scans.setdefault((False, None), []).extend(parts)
            else:
                nameless += parts
            continue
        names = tuple(columns if columns is not None else sanitized_names(reference))
        for header, some in ((True, headed), (False, rest)):
            if some:
                scans.setdefault((header, names), []).extend(some)
    if nameless:
        scans.setdefault((False, next((names for _, names in scans if names), None)), []).extend(nameless)
    frames = [scan(some, header, names) for (header, names), some in scans.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_checked_parts(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    header: bool,
    options: Mapping[str, str] | None = None,
    landing: Landing = IDENTITY,
) -> tuple[DataFrame | None, list[str]]:
    """Rows of delimited files that must hold exactly ``columns``, and the files that can't be
    read because the header they depend on is missing or names other columns.

    With ``header``, the first record of a whole file or of a delivery's part ``_1`` names the
    columns, in any order; the other parts follow it, also when it was loaded before. A row
    with another number of fields has its text in ``bad_record``, which is NULL otherwise.
    """
    opts = {**LANDED_CSV_OPTIONS, **(options or {}), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad_record"}
    named_by = {p: DELIVERY.sub("_1", p) for p in paths}
    found = probe_first_rows(spark, sorted(set(named_by.values())), opts.get("sep", ","), opts.get("quote", '"')) if header else {}
    scans: dict[tuple[bool, tuple[str, ...]], list[str]] = {}
    unreadable = []
    for path, first in named_by.items():
        names = found.get(first) if header else columns
        if sorted(names or []) == sorted(columns):
            scans.setdefault((header and path == first, tuple(names)), []).append(path)
        else:
            unreadable.append(path)
    out = None
    for (headed, names), some in scans.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*names, "bad_record")])
        with listing_files(spark):
            rows = with_file_lineage(spark.read.options(**opts).option("header", str(headed).lower()).schema(schema).csv(some), landing)
        out = rows if out is None else out.unionByName(rows)
    return out, unreadable
