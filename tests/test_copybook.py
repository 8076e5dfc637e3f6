"""Copybooks and records of varying length against a sequential decoder in plain Python."""

from __future__ import annotations

import decimal
import random

import pytest

from strata.operators import ebcdic

BOOK = """
000010* MADE UP FOR THE TEST                                            IGNORED
000020 01  REC.                                                         IGNORED
000030     05  KIND                  PIC X.
000040     05  ITEM-COUNT            PIC 9(3) COMP-3.
000050     05  FIRST-GROUP.
000060         10  NAME-A            PIC X(6).
000070     05  SECOND-GROUP REDEFINES FIRST-GROUP.
000080         10  CODE-B            PIC 9(4).
000090         10  FILLER            PIC XX.
000100     05  ITEMS OCCURS 0 TO 5 TIMES
000110             DEPENDING ON ITEM-COUNT.
000120         10  WORTH             PIC S9(5)V99 COMP-3.
000130         10  PLACE             PIC S9(4) COMP.
000140     05  TOTAL                 PIC S9(3)V9.
"""


def packed(value: int, digits: int, sign: str) -> bytes:
    return bytes.fromhex(f"{abs(value):0{digits // 2 * 2 + 1}d}{sign}")


def make(rng: random.Random, k: int) -> tuple[bytes, tuple]:
    kind, items = rng.choice("AB"), [(rng.randint(-99_999, 99_999), rng.randint(-9_999, 9_999)) for _ in range(rng.randint(0, 5))]
    total, name = rng.randint(-9_999, 9_999), f"né{k % 1000}"
    data = kind.encode("cp037") + packed(len(items), 3, "F") + (name.ljust(6).encode("cp037") if kind == "A" else f"{k % 9999:04d}  ".encode("cp037"))
    for worth, place in items:
        data += packed(worth, 7, "D" if worth < 0 else "C") + place.to_bytes(2, "big", signed=True)
    digits = f"{abs(total):04d}".encode("cp037")
    data += digits[:-1] + bytes([(0xD0 if total < 0 else 0xC0) | digits[-1] & 15])
    money = lambda v, places: decimal.Decimal(v).scaleb(-places)
    row = (kind, len(items), name if kind == "A" else None, k % 9999 if kind == "B" else None, [(money(w, 2), p) for w, p in items], money(total, 1))
    return data, row


def test_damaged_numbers_are_null(spark):
    book = BOOK[: BOOK.index("000050")] + "000050     05  A PIC S9(3).\n000060     05  B PIC S9(3)V99 COMP-3.\n000070     05  C PIC 99."
    cases = [(b"\xc1\x00\x0f" + "12".encode("cp037") + b"\xd3\x12\x34\x5d" + b"\xf1\xf2", (-123, decimal.Decimal("-123.45"), 12)),
             (b"\xc1\x00\x0f" + b"\x40\x40\x40" + b"\xff\xff\xff" + b"\xf1\xd2", (None, None, None)), (b"\xc1\x00\x0f\xf1", (None, None, None))]
    got = ebcdic.decode_copybook(spark.createDataFrame([(c,) for c, _ in cases], "record binary"), book).select("a", "b", "c").collect()
    assert [tuple(r) for r in got] == [w for _, w in cases]
