"""Column expressions that read raw landing-zone text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
push down where the optimizer can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money text: optional minus, digits, optional point with one or two digits.
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"

# The three transaction time layouts, each with the exact shape it must have.
TXN_TIME_LAYOUTS = (
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "MM/dd/yyyy HH:mm:ss"),
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z", "yyyy-MM-dd'T'HH:mm:ss.SSS"),
)

# Dated landing folders: .../YYYY/M/D/<file>, month and day padded or not.
FOLDER_DATE_PATTERN = r"/([0-9]{4}/[0-9]{1,2}/[0-9]{1,2})/[^/]*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_value(c: Column | str, precision: str = "decimal(18,2)") -> Column:
    """Trimmed money text as a decimal, NULL unless it has the plain numeric shape."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(precision))


def txn_time(c: Column | str) -> Column:
    """Trimmed time text in any of the three layouts; NULL for junk or impossible dates."""
    t = F.trim(col_of(c))
    parsed = []
    for shape, fmt in TXN_TIME_LAYOUTS:
        text = F.regexp_replace(t, "Z$", "") if fmt.endswith(".SSS") else t
        parsed.append(F.when(t.rlike(shape), F.try_to_timestamp(text, F.lit(fmt))))
    return F.coalesce(*parsed)


def folder_date(path: Column | str) -> Column:
    """The date of the YYYY/M/D folders just above the file, NULL when absent or invalid."""
    return F.try_to_date(F.regexp_extract(col_of(path), FOLDER_DATE_PATTERN, 1), "yyyy/M/d")


def file_folder(path: Column | str) -> Column:
    """Everything up to and including the last slash."""
    return F.regexp_extract(col_of(path), r"^(.*/)", 1)


def file_name(path: Column | str) -> Column:
    """The last path element."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def txn_feed(path: Column | str) -> Column:
    """The folder after /txn/ (credit, debit, prepaid)."""
    return F.regexp_extract(col_of(path), r"/txn/([^/]+)/", 1)


def path_env(path: Column | str) -> Column:
    """The second folder of a relative path such as configs/<env>/..."""
    return F.split(col_of(path), "/").getItem(1)


def normalize_path(c: Column | str) -> Column:
    """Spelling-insensitive folder key: outer whitespace removed, backslashes to slashes,
    lower case, trailing slashes removed. NULL stays NULL and a blank path becomes empty."""
    t = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    t = F.lower(F.translate(t, "\\", "/"))
    return F.regexp_replace(t, "/+$", "")


def glob_to_regex(pattern: Column) -> Column:
    """A full-match regular expression for a file glob in which only * is special."""
    escaped = F.regexp_replace(pattern, r"([\\^$.|?+()\[\]{}])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(escaped, r"\*", ".*"), F.lit("$"))
