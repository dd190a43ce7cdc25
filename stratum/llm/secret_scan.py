"""Finding secrets in texts: patterns first, then candidates confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed. The first three are found by
#: pattern alone, the others by decoding.
KINDS = ("assign", "access", "hex", "jwt", "pem", "der", "ssh")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]++|\\++[nr/])++)-----END \1-----")
# The older form of encrypted keys names the cipher; its content is whole blocks of it.
_LOCKED_PEM = re.compile(
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----\s++Proc-Type: 4,ENCRYPTED\s++DEK-Info: [A-Z0-9-]++,[0-9A-Fa-f]++\s++([A-Za-z0-9+/=\s]++)-----END \1-----"
)
# Line ends and slashes as they stand in JSON strings.
_ESCAPE = re.compile(r"\\+(?:[nr]|(?=/))")
# Base64 of a DER sequence starts with M, that of a private SSH key with b3Bl.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))(?:M|b3Bl)[A-Za-z0-9+/_-]{36,}={0,2}")
_NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
# The same beginnings in hexadecimal.
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee])[0-9A-Fa-f]{40,}")
_OPENSSH = b"openssh-key-v1\0"


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with or without padding; empty if it isn't any."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _item(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """``(tag, start, end)`` of the DER value at ``at``, if its length fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at : at + n]), at + n
    return (tag, at, at + size) if at + size <= end else None


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence whose nested lengths fill it exactly and which is a
    private key: it starts with the version number 0 or 1, or it holds just the two parts of an
    encrypted key, a method and a string of bytes. Public keys and certificates are neither."""
    outer = _item(data, 0, len(data))
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    at, parts = outer[1], []
    while at < outer[2]:
        inner = _item(data, at, outer[2])
        if inner is None or inner[0] not in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1):
            return False
        at = inner[2]
        parts.append((inner[0], data[inner[1] : at]))
    return len(parts) >= 2 and (parts[0] in ((0x02, b"\0"), (0x02, b"\1")) or [tag for tag, _ in parts] == [0x30, 0x04])


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key."""
    fields = data[len(_OPENSSH) :]
    return data.startswith(_OPENSSH) and len(fields) >= 4 and int.from_bytes(fields[:4]) <= len(fields) - 4


def _fills_openssh(data: bytes) -> bool:
    """Whether the fields of an OpenSSH private key end where the bytes do."""
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4])
    keys, at = int.from_bytes(data[at : at + 4]), at + 4
    while keys >= 0 and at < len(data):
        keys, at = keys - 1, at + 4 + int.from_bytes(data[at : at + 4])
    return keys == -1 and at == len(data)


def _key_kind(data: bytes) -> int | None:
    """The place in ``KINDS`` of the key that the bytes are."""
    return 5 if is_der_key(data) else 6 if is_ssh_key(data) else None


def _wrapped_key(text: str, first: re.Match[str]) -> tuple[int, int] | None:
    """``(place of the kind, end)`` of a key that starts with this line of base64 and goes on over
    others. All lines but the last are equally long; a line after the key may look like its last."""
    head, width = decode_base64(first[0][:36]), len(first[0])
    if head[:1] == b"0":
        n = head[1] & 0x7F if head[1] >= 0x80 else 0
        most = (2 + n + (int.from_bytes(head[2 : 2 + n]) if n else head[1])) * 4 // 3 + 4
        if n > 4 or most > len(text):
            return None
    elif head.startswith(_OPENSSH):
        most = len(text)
    else:
        return None
    lines, ends = [first[0]], [first.end()]
    while len(lines[-1]) == width and len(lines) * width < most and (line := _NEXT_LINE.match(text, ends[-1])) and len(line[1]) <= width:
        lines.append(line[1])
        ends.append(line.end())
    for n in range(len(lines), max(1, len(lines) - 2), -1):
        data = decode_base64("".join(lines[:n]))
        kind = _key_kind(data)
        if kind is not None and (not data.startswith(_OPENSSH) or _fills_openssh(data)):
            return kind, ends[n - 1]
    return None


def is_signed_token(head: str, body: str) -> bool:
    """Whether the first two parts of a token are JSON objects and the header names an algorithm."""
    try:
        header, claims = json.loads(decode_base64(head)), json.loads(decode_base64(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, place of the kind in KINDS, end)`` of every secret, in that order; offsets count
    characters and the end is exclusive. Matches of one kind don't overlap."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in _JWT.finditer(text) if is_signed_token(m[1], m[2])]
    if "-----BEGIN" in text:
        for m in _PEM.finditer(text):
            data = decode_base64(_ESCAPE.sub("", m[2]))
            if is_der_key(data) or is_ssh_key(data):
                found.append((m.start(), 4, m.end()))
        for m in _LOCKED_PEM.finditer(text):
            data = decode_base64(m[2])
            if data and len(data) % 8 == 0:
                found.append((m.start(), 4, m.end()))
    blocks, last = [(start, end) for start, kind, end in found if kind == 4], 0
    for m in _BASE64.finditer(text):
        if m.start() < last:
            continue
        # The lines of a key block are already reported as one.
        wrapped = None if any(a < m.start() < b for a, b in blocks) else _wrapped_key(text, m)
        kind, last = wrapped or (_key_kind(decode_base64(m[0])), m.end())
        if kind is not None:
            found.append((m.start(), kind, last))
    for m in _HEX_KEY.finditer(text):
        kind = _key_kind(bytes.fromhex(m[0])) if len(m[0]) % 2 == 0 else None
        if kind is not None:
            found.append((m.start(), kind, m.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, secrets`` for every row of ``docs``; ``secrets`` is an array of ``kind, start, end``
    sorted by start and then by the order of ``KINDS``. Null and empty texts have none.

    Kinds: ``assign`` (a password, token or key given a value), ``access`` (cloud access key
    ids), ``hex`` (long hexadecimal strings), and, confirmed by decoding, ``jwt`` (signed tokens
    whose header names an algorithm), ``pem`` (private key blocks, also inside JSON strings),
    ``der`` (private keys in DER) and ``ssh`` (private SSH keys), both in hexadecimal or base64, also over lines.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = pa.array(KINDS)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, flat = [0], []
            for text in batch.column(1):
                flat += find_secrets(text.as_py())
                offsets.append(len(flat))
            start, k, end = (pa.array([x[i] for x in flat], pa.int32()) for i in range(3))
            spans = pa.StructArray.from_arrays([kind.take(k), start, end], fields=list(item))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "secrets"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {id_type}, secrets array<struct<kind: string, start: int, end: int>>")
    return found.withColumnRenamed("id", id_col)
