"""Byte-level BPE over token tables: recursive DuckDB queries inside each Spark task contract
words to tokens, and joining the tokens' bytes in order turns them back into text. Very long words,
which would take as many steps as they have tokens, are contracted by a heap instead."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from contextlib import closing
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary; words are contracted one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The query takes a step for every contraction, so longer words are contracted outside it.
LONG_WORD = 48
#: Words of more bytes than this are contracted in pieces, which bounds their memory.
PIECE = 1 << 18
#: Fragments that a Python worker keeps, words in one query, and characters or tokens handled at once.
KEPT = 500_000
WORDS_AT_ONCE = 50_000
SLICE = 4 << 20

_SPACES = regex.compile(r" \s")

# Each step contracts the leftmost of the pairs with the lowest rank in every word.
CONTRACT_WORDS = """
WITH RECURSIVE state(word, ids, done) AS (
  SELECT word, ids, false FROM words
  UNION ALL
  SELECT s.word, CASE WHEN best IS NULL THEN s.ids ELSE s.ids[:spot - 1] || [merged] || s.ids[spot + 2:] END, best IS NULL
  FROM state s LEFT JOIN (
    SELECT word, min(m.merged::BIGINT << 32 | pos) AS best, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS spot
    FROM (
      SELECT word, unnest(ids[:-2]) AS tok, unnest(ids[2:]) AS follows, generate_subscripts(ids[2:], 1) AS pos
      FROM state WHERE NOT done
    ) p
    JOIN merges m ON m.l = p.tok AND m.r = p.follows
    GROUP BY word
  ) b ON b.word = s.word
  WHERE NOT done
)
SELECT word, ids FROM state WHERE done ORDER BY word
"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The tokens of a rank file (base64 and rank on each line) in memory; by default the 50,256
    byte-level tokens in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_bytes(ranks: dict[bytes, int]) -> tuple[pa.Array, pa.Array]:
    """The ids of a vocabulary, and the bytes of each id in its place."""
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(by_rank, pa.int32()), pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())


def contract_piece(text: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of a word: pairs wait in a heap, the lowest rank and then the leftmost first."""
    n = len(text)
    parts: list[bytes | None] = [text[i : i + 1] for i in range(n)]
    follows, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [(ranks[text[i : i + 2]], i) for i in range(n - 1) if text[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        rank, i = heappop(pairs)
        j = follows[i]
        if parts[i] is None or j == n or ranks.get(parts[i] + parts[j]) != rank:
            continue
        parts[i], parts[j], follows[i] = parts[i] + parts[j], None, follows[j]
        if follows[i] < n:
            before[follows[i]] = i
        for a in (before[i], i):
            if a >= 0 and follows[a] < n and (rank := ranks.get(parts[a] + parts[follows[a]])) is not None:
                heappush(pairs, (rank, a))
    return [p for p in parts if p is not None]


def contract_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of a word of any length, contracted piece by piece.

    Tokens in a row are those of their word exactly if every two neighbours are those of their own
    bytes. So the last tokens of what is done are contracted again with the next piece, more of them
    until the new tokens fit behind the rest.
    """
    done: list[bytes] = []
    for at in range(0, len(word), PIECE):
        again, fits = 8, False
        while not fits:
            cut = max(0, len(done) - again)
            new = contract_piece(b"".join(done[cut:]) + word[at : at + PIECE], ranks)
            border = [*done[:cut][-1:], new[0]]
            fits = contract_piece(b"".join(border), ranks) == border
            again *= 2
        done[cut:] = new
    return done


#: Fragments with their tokens, by vocabulary. They serve the later tasks of a worker as well.
_fragments: dict[int, dict[str, bytes]] = {}


class _Vocabulary:
    """The merge and token tables of one vocabulary in a DuckDB session, with known words."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        pairs = [
            (ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.db.register("pairs", pa.table({"l": left, "r": right, "merged": merged}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        self.ranks = ranks
        self.byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.fragments = _fragments.setdefault(hash(frozenset(ranks.items())), {})

    def _contract(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        data = [w.encode("utf-8") for w in words]
        offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int32)
        ids = self.byte[np.frombuffer(b"".join(data), np.uint8)]
        if (ids < 0).any():
            raise ValueError("the vocabulary lacks single bytes")
        table = pa.table({"word": np.arange(len(words), dtype=np.int32), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))})
        self.db.register("words", table)
        result = self.db.sql(CONTRACT_WORDS).to_arrow_table()["ids"].combine_chunks()
        flat, cuts = result.values.to_numpy().astype(np.int32).tobytes(), result.offsets.to_numpy() * 4
        return zip(words, (flat[i:j] for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())))

    def contract(self, words: set[str]) -> dict[str, bytes]:
        """The tokens of each word, as the bytes of 32-bit integers."""
        short = [w for w in words if len(w) <= LONG_WORD]
        found: dict[str, bytes] = {}
        for at in range(0, len(short), WORDS_AT_ONCE):
            found.update(self._contract(short[at : at + WORDS_AT_ONCE]))
        for w in words:
            if len(w) > LONG_WORD:
                tokens = contract_long(w.encode("utf-8"), self.ranks)
                found[w] = np.fromiter(map(self.ranks.__getitem__, tokens), np.int32, len(tokens)).tobytes()
        return found

    def encode(self, texts: list[str], split: Callable[[str], list[str]]) -> list[bytes]:
        """The tokens of each text, as the bytes of 32-bit integers.

        A space before another character than white space always starts a word, so texts are cut
        there first, and fragments seen before need no splitting into words.
        """
        cut = [split(t) if "\0" in t or _SPACES.search(t) else t.replace(" ", "\0 ").split("\0") for t in texts]
        new = set().union(*cut).difference(self.fragments)
        if len(new) + len(self.fragments) > KEPT:
            needed = {f: self.fragments[f] for f in set().union(*cut) - new}
            self.fragments.clear()
            self.fragments.update(needed)
        words = {f: split(f) for f in new}
        tokens = self.contract(set().union(*words.values()))
        self.fragments.update((f, b"".join([tokens[w] for w in ws])) for f, ws in words.items())
        return [b"".join(map(self.fragments.__getitem__, c)) for c in cut]

    def close(self) -> None:
        self.db.close()


def joined_bytes(lists: pa.ListArray, known: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of tokens: their own bytes joined in the order of the list."""
    ids = lists.flatten()
    if ids.null_count or not pc.all(pc.is_in(ids, known)).as_py() and len(ids):
        raise ValueError("a token isn't in the vocabulary")
    cuts = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(cuts, tokens.take(ids)), pa.scalar(b"", pa.binary()))


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE`` characters or tokens, one row at least."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PATTERN) -> DataFrame:
    """``id, ids`` for every row of ``docs``: the tokens of the whole text, without special ones.

    ``pattern`` splits the text into words; in each, pairs of tokens that together are a token
    are contracted, lowest rank and then leftmost first. Null and empty texts have no tokens. The
    vocabulary is a broadcast of a size that doesn't depend on the texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        # Workers outlive their tasks, so the session ends with the task that opened it.
        with closing(_Vocabulary(shared.value)) as vocabulary:
            for batch in batches:
                texts = batch.column(1)
                for a, b in _slices(pc.utf8_length(texts).to_numpy(zero_copy_only=False)):
                    parts = vocabulary.encode(texts.slice(a, b - a).to_pylist(), split)
                    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
                    ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(offsets), ids)], names=["id", "ids"]
                    )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id, ids, bytes`` for every row of ``encoded``: the bytes that the tokens stand for, which
    are UTF-8 where the tokens come from a text. A null list counts as empty, and an id that the
    vocabulary lacks is an error."""
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = token_bytes(shared.value)
        for batch in batches:
            for a, b in _slices(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, joined_bytes(part.column(1), known, tokens)], names=["id", "ids", "bytes"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {id_type}, ids array<int>, bytes binary").withColumnRenamed("id", id_col)
