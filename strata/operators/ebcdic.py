"""Decoding of fixed-layout mainframe records with Spark expressions.

A layout is a list of ``Field(name, offset, length, kind, scale)`` with 0-based byte
offsets. Kinds:

- ``text``: code page 037 characters, trailing spaces removed;
- ``char``: code page 037 characters kept as they are;
- ``zoned``: unsigned zoned digits (every byte F0-F9, else NULL) as a long;
- ``zoned_date``: zoned YYYYMMDD as a date, NULL if invalid;
- ``packed``: signed packed decimal (digit nibbles 0-9, sign nibble C or F positive,
  D negative, else NULL) with ``scale`` decimals;
- ``binary``: big-endian signed two's-complement integer.

Text decodes through ISO-8859-1, which maps every byte to one character, then
``translate`` maps those characters to code page 037's. Numbers go through ``hex``.
"""

from __future__ import annotations

import codecs
import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.copybook import Item, parse_copybook

# Byte b (1..255) read as ISO-8859-1 is chr(b); code page 037 reads it as CP037[b - 1].
# Byte 0 maps to itself in both and is left out, as translate would delete it.
_BYTES = bytes(range(1, 256))
LATIN1_CHARS = _BYTES.decode("latin-1")
CP037_CHARS = codecs.decode(_BYTES, "cp037")


@dataclass(frozen=True)
class Field:
    name: str
    offset: int
    length: int
    kind: str
    scale: int = 0


def _slice(record: Column, f: Field) -> Column:
    return F.substring(record, f.offset + 1, f.length)


def cp037_text(raw: Column) -> Column:
    return F.translate(F.decode(raw, "ISO-8859-1"), LATIN1_CHARS, CP037_CHARS)


def zoned_digits(raw: Column) -> Column:
    h = F.hex(raw)
    return F.when(h.rlike("^(F[0-9])+$"), F.regexp_replace(h, "F([0-9])", "$1"))


def packed_decimal(raw: Column, length: int, scale: int) -> Column:
    h = F.hex(raw)
    digits, sign = F.substring(h, 1, 2 * length - 1), F.substring(h, 2 * length, 1)
    precision = 2 * length - 1
    value = digits.try_cast(f"decimal({precision},0)") / F.lit(10 ** scale)
    value = value.cast(f"decimal({precision},{scale})")
    ok = digits.rlike("^[0-9]+$") & sign.isin("C", "D", "F")
    return F.when(ok, F.when(sign == "D", -value).otherwise(value)).cast(f"decimal({precision},{scale})")


def binary_int(raw: Column, length: int) -> Column:
    unsigned = F.conv(F.hex(raw), 16, 10).cast("decimal(20,0)")
    half, full = 2 ** (8 * length - 1), 2 ** (8 * length)
    signed = F.when(unsigned >= F.lit(half), unsigned - F.lit(full)).otherwise(unsigned)
    return signed.cast("int" if length <= 4 else "long")


def field_expr(record: Column, f: Field) -> Column:
    raw = _slice(record, f)
    if f.kind == "text":
        return F.regexp_replace(cp037_text(raw), " +$", "")
    if f.kind == "char":
        return cp037_text(raw)
    if f.kind == "zoned":
        return zoned_digits(raw).cast("long")
    if f.kind == "zoned_date":
        return F.try_to_date(zoned_digits(raw), "yyyyMMdd")
    if f.kind == "packed":
        return packed_decimal(raw, f.length, f.scale)
    if f.kind == "binary":
        return binary_int(raw, f.length)
    raise ValueError(f"unknown field kind {f.kind!r}")


def decode_records(df: DataFrame, layout: Sequence[Field], record: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """One decoded row per record; ``keep`` carries other columns through."""
    rec = F.col(record)
    return df.select(*[field_expr(rec, f).alias(f.name) for f in layout], *keep)


# --- layouts from copybooks -------------------------------------------------------------

def _number(raw: Column, item: Item) -> Column:
    """A zoned, packed or binary number, NULL if a digit or the sign is invalid."""
    h = F.hex(raw)
    if item.kind == "binary":
        # Subtracting the sign bit's weight twice gives the negative values.
        unsigned = F.conv(h, 16, 10).cast("decimal(20,0)")
        value = F.when(F.lit(item.signed) & (F.substring(h, 1, 1) >= "8"), unsigned - F.lit(Decimal(2 ** (8 * item.length)))).otherwise(unsigned)
        whole = F.when(F.length(h) == 2 * item.length, value)
    else:
        n = 2 * item.length
        if item.kind == "packed":
            digits, sign = F.substring(h, 1, n - 1), F.substring(h, n, 1)
        else:
            digits = F.concat(F.regexp_replace(F.substring(h, 1, n - 2), "F([0-9])", "$1"), F.substring(h, n, 1))
            sign = F.substring(h, n - 1, 1)
        length = n - 1 if item.kind == "packed" else item.digits
        ok = (F.length(digits) == length) & digits.rlike(r"\A[0-9]+\z") & sign.isin(*(("C", "D", "F") if item.signed or item.kind == "packed" else ("F",)))
        value = digits.try_cast("decimal(31,0)")
        whole = F.when(ok, F.when(sign == "D", -value).otherwise(value))
    if not item.scale:
        return whole.cast("long")
    return (whole.cast(f"decimal({item.digits + 10 - item.scale},0)") / F.lit(10**item.scale)).try_cast(f"decimal({item.digits},{item.scale})")


def _list(item: Item, record: Column, first: Column, times: Column) -> Column:
    """The entries of an item that occurs ``times`` times, as structs of its fields."""
    one = item if item.kind is None else Item(item.level, "", children=[dataclasses.replace(item, occurs=None, depending=None)])
    entry = lambda k: F.struct(*(v.alias(n) for n, v in _columns(one, record, first + (k - 1) * item.length, {})[0]))
    return F.when(times > 0, F.transform(F.sequence(F.lit(1), times), entry)).otherwise(F.array())


def _columns(group: Item, record: Column, at: Column, known: dict[str, Column]):
    """``name, value`` of every field under ``group``, and the place behind it."""
    out, places = [], {}
    for item in group.children:
        behind = at
        if item.redefines:
            at = places[item.redefines]
        places[item.name] = at
        if item.occurs:
            times = F.lit(item.occurs)
            if item.depending:
                times = F.greatest(F.lit(0), F.least(times, F.coalesce(known[item.depending], F.lit(0)))).cast("int")
            value, end = _list(item, record, at, times), at + times * item.length
            pairs = [(item.name, value)]
        elif item.kind is None:
            pairs, end = _columns(item, record, at, known)
        else:
            raw = F.substring(record, at, F.lit(item.length))
            value = F.regexp_replace(cp037_text(raw), " +$", "") if item.kind == "text" else _number(raw, item)
            pairs, end = [(item.name, value)], at + item.length
            known[item.name] = value
        out += [p for p in pairs if p[0] != "filler"]
        at = behind if item.redefines else end
    return out, at


def decode_copybook(df: DataFrame, copybook: str, holds: Mapping[str, str] | None = None, record: str = "record",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per record with the fields of a copybook as columns; a list is an array of structs.

    Where groups redefine each other, ``holds`` gives the condition, over the other fields, under
    which a group's fields count; they are NULL otherwise. A list of varying length has as many
    entries as its count field says, and later fields follow its last entry.
    """
    fields, _ = _columns(parse_copybook(copybook), F.col(record), F.lit(1), {})
    plain = df.select(*(v.alias(n) for n, v in fields), *keep)
    groups = {}

    def members(item: Item, inside: str | None) -> None:
        for child in item.children:
            group = child.name if child.name in (holds or {}) else inside
            groups[child.name] = group
            if not child.occurs:
                members(child, group)

    members(parse_copybook(copybook), None)
    return plain.select(*(F.when(F.expr(holds[groups[c]]), F.col(c)).alias(c) if groups.get(c) else F.col(c) for c in plain.columns))


# The account-master layout of the ledger feed (offset, length, kind).
ACCOUNT_MASTER_LAYOUT = (
    Field("account_number", 0, 12, "zoned"),
    Field("holder_name", 12, 30, "text"),
    Field("branch_code", 42, 4, "text"),
    Field("balance", 46, 7, "packed", 2),
    Field("open_date", 53, 8, "zoned_date"),
    Field("status", 61, 1, "char"),
    Field("credit_limit", 62, 4, "binary"),
)
ACCOUNT_MASTER_RECORD_LENGTH = 80
