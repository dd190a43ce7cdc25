"""Plain-Python restatements of the text rules, used as independent checks in tests."""

from __future__ import annotations

import csv
import math
import struct


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def _int(cell: str, bits: int):
    cell = cell.strip(" ")
    if not cell or not (cell.lstrip("+-").isdigit()) or not cell.isascii():
        return None
    v = int(cell)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def _float(cell: str):
    cell = cell.strip(" ")
    try:
        v = float(cell)
    except ValueError:
        return None
    if math.isnan(v) or math.isinf(v):
        return None
    return f32(v)


def parse_listing_line(line: str):
    """Typed fields of a listing line, or None when malformed or blank."""
    if line is None or line.strip(" ") == "":
        return None
    cells = next(csv.reader([line], quotechar='"', doublequote=True, skipinitialspace=True))
    if len(cells) != 6:
        return None
    lid, title, city, price, age, rating = cells
    out = (_int(lid, 64), title.strip(" "), city.strip(" "), _int(price, 32), _int(age, 32), _float(rating))
    if any(v is None for v in out):
        return None
    return out


def listing_rows(rows):
    """``[(file, line_no, *fields)]`` for well-formed lines of ``(file, line_no, line)`` rows."""
    seen = {}
    for file, line_no, line in rows:
        seen[(file, line_no)] = line
    out = []
    for (file, line_no), line in seen.items():
        p = parse_listing_line(line)
        if p is not None:
            out.append((file, line_no, *p))
    return out
