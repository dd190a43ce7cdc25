"""Web archives: WARC files with revisit records, and the index that merges their captures.

Spark's text writer makes the archives, as a WARC record is text that ends in two line breaks:
each row is one record and the line separator closes it. They lie wherever Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import unquote_plus, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.storage import stored

#: About so many bytes of payload go into one archive file, and so many captures into one range.
ARCHIVE_BYTES = 16 << 20
RANGE_CAPTURES = 100_000
BREAK = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32 without a prefix, as WARC digests are written."""
    code = F.sha1(data)
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    digits = [F.lpad(F.conv(F.substring(code, at, n), 16, 32), size, "0") for at, n, size in parts]
    return F.translate(F.concat(*digits), _DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   time_col: str | None = None, least_revisit: int = 0) -> None:
    """Write one WARC record per row of ``pages`` to gzipped files in the new folder ``path``.

    Of records with equal payloads of at least ``least_revisit`` bytes, the one with the largest
    id is a response and the others are revisits that refer to it; smaller payloads are always
    responses. A null payload is empty. ``time_col`` is the capture time, by default the start of
    1970. Rows without an id are responses that nothing refers to; null URLs leave out their header.
    """
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    time = F.to_timestamp(F.lit("1970-01-01 00:00:00")) if time_col is None else F.col(time_col)
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(body_col), F.lit("")).alias("body"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        base32_sha1(body).alias("digest"), F.octet_length(body).alias("bytes"),
    )
    payloads = stored(
        rows.groupBy("digest", "bytes").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")), "payloads"
    )
    total, n = payloads.agg(F.sum(F.col("n") * F.col("bytes")), F.sum("n")).first()
    per_file = max(1, int(ARCHIVE_BYTES / max(1.0, (total or 0) / (n or 1))))
    holders = payloads.filter((F.col("n") > 1) & (F.col("bytes") >= least_revisit)).select("digest", "bytes", "holder")

    named = lambda i: F.concat(F.lit("<urn:page:"), F.url_encode(i.cast("string")), F.lit(">"))
    header = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))).otherwise(F.lit(""))
    revisit = F.col("holder").isNotNull() & F.col("id").isNotNull() & (F.col("holder") != F.col("id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("bytes").cast("string"), F.lit(BREAK + BREAK),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), F.lit(BREAK),
        header("WARC-Record-ID", named(F.col("id"))),
        header("WARC-Target-URI", uri),
        header("WARC-Date", F.col("time")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, named(F.col("holder")))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK + BREAK), block,
    )
    (
        rows.join(holders, ["digest", "bytes"], "left").select(record.alias("value"))
        .write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)
    )


def url_key(url: str) -> str:
    """The sort key of a URL: host labels from the last to the first, then path and query."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    tail = parts.path + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + (tail or "/")


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, headers, block)`` of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split(BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        stop = start + int(headers["Content-Length"])
        yield at, headers, content[start:stop]
        at = stop + 4


def _page(name: str | None) -> str | None:
    return None if name is None else unquote_plus(name[len("<urn:page:") : -1])


def _capture(offset: int, headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(head.rsplit(b"Content-Length: ", 1)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload at byte {offset} doesn't match its digest")
    url = headers.get("WARC-Target-URI")
    return {
        "url_key": "" if url is None else url_key(url), "captured_at": headers.get("WARC-Date") or "",
        "page": _page(headers.get("WARC-Record-ID")), "url": url, "offset": offset, "payload_bytes": size,
        "payload_digest": digest, "record_type": kind, "refers_to": _page(headers.get("WARC-Refers-To")),
    }


_FIELDS = [
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page", pa.string()), ("url", pa.string()), ("offset", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
]
_RUN = pa.schema([("archive", pa.string()), ("place", pa.int32()), *_FIELDS])
_RUN_DDL = ("archive string, place int, url_key string, captured_at string, page string, url string, offset bigint, "
            "payload_bytes bigint, payload_digest string, record_type string, refers_to string")


def _order(capture: dict) -> tuple[str, str, str, int]:
    return capture["url_key"], capture["captured_at"], capture["page"] or "", capture["offset"]


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of each archive below ``path``, sorted within it by URL key, time and page;
    ``archive, place`` say which run and where in it. Payloads are checked against their digests."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                records = parse_records(zlib.decompress(content.as_buffer(), 31))
                captures = sorted((_capture(*record) for record in records), key=_order)
                rows = [{"archive": name.as_py(), "place": i, **capture} for i, capture in enumerate(captures)]
                yield pa.RecordBatch.from_pylist(rows, schema=_RUN)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(runs, _RUN_DDL)


class LoserTree:
    """Merges ``k`` sorted runs: inner nodes keep the loser of each match, so that the next
    smallest item costs one match per level."""

    def __init__(self, runs: int, key: Callable[[int, int], tuple | None]) -> None:
        """``key(run, i)`` is the sort key of item ``i`` of a run, or None past its end."""
        self.key, self.k, self.at = key, runs, [0] * runs
        self.head = [key(r, 0) for r in range(runs)]
        self.loser = [0] * runs
        winner = [0] * runs + list(range(runs))
        for node in range(runs - 1, 0, -1):
            a, b = winner[2 * node], winner[2 * node + 1]
            winner[node], self.loser[node] = (a, b) if self._before(a, b) else (b, a)
        self.best = winner[1] if runs > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        if self.head[a] is None or self.head[b] is None:
            return self.head[b] is None
        return (self.head[a], a) < (self.head[b], b)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        while self.k and self.head[self.best] is not None:
            run = self.best
            yield run, self.at[run]
            self.at[run] += 1
            self.head[run] = self.key(run, self.at[run])
            node = (run + self.k) // 2
            while node:
                if self._before(self.loser[node], run):
                    run, self.loser[node] = self.loser[node], run
                node //= 2
            self.best = run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches), schema=_RUN)
    # Bring the rows of each run together again, in the order that they have in it.
    table = table.take(pc.sort_indices(table, sort_keys=[("archive", "ascending"), ("place", "ascending")]))
    archive = table["archive"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = [i for i in range(len(archive)) if i == 0 or archive[i] != archive[i - 1]] + [len(archive)]
    keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured_at")),
                    (p or "" for p in table["page"].to_pylist()), table["offset"].to_pylist()))
    key = lambda run, i: keys[first[run] + i] if first[run] + i < first[run + 1] else None
    order = [first[run] + i for run, i in LoserTree(len(first) - 1, key)]
    if order:
        yield from table.take(pa.array(order)).combine_chunks().to_batches()


def merge_captures(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs into capture histories ordered by URL key, time and page over all
    partitions.

    Ranges of about ``RANGE_CAPTURES`` captures are cut by the whole sort key, so even one URL
    with most captures spreads over many, and each range merges its part of every run.
    """
    runs = stored(runs, "capture-runs")
    ranges = -(-runs.count() // RANGE_CAPTURES) or 1
    keys = ["url_key", "captured_at", F.coalesce("page", F.lit("")), "offset"]
    return runs.repartitionByRange(ranges, *keys).mapInArrow(_merge, _RUN_DDL)
