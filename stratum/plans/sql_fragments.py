"""DuckDB SQL fragments shared by the DuckDB check queries of the arrival jobs.

They restate the address rule in plain SQL so that each job's result can be compared with an
independent formulation over the same tables.
"""

from __future__ import annotations


def duck_octet(s: str, i: int) -> str:
    part = f"split_part({s}, '.', {i})"
    digits = f"(CASE WHEN ltrim({part}, '0') = '' THEN '0' ELSE ltrim({part}, '0') END)"
    return f"(CASE WHEN length({digits}) <= 3 THEN TRY_CAST({digits} AS INTEGER) END)"


def duck_ip(col: str) -> tuple[str, str, str]:
    """``(valid, addr, octet)`` SQL expressions for a dotted address column."""
    s = f"trim({col}, ' ')"
    o = [duck_octet(s, i) for i in range(1, 5)]
    shape = f"regexp_full_match({s}, '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')"
    valid = f"coalesce({shape} AND " + " AND ".join(f"{x} <= 255" for x in o) + ", false)"
    addr = f"(CASE WHEN {valid} THEN {o[0]}::BIGINT * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END)"
    octet = f"(CASE WHEN {valid} THEN {o[0]} END)"
    return valid, addr, octet


_V, _A, _O = duck_ip("src_ip")

# Valid arrivals once per seq: seq, src_ip (trimmed), addr, octet.
ARRIVALS_CTE = f"""
arrivals AS (
    SELECT DISTINCT seq, trim(src_ip, ' ') AS src_ip, {_A} AS addr, {_O} AS octet
    FROM arrival_log WHERE {_V}
)"""
