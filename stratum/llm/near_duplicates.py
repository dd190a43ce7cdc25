"""Near duplicates by a chosen-path set similarity join.

Independent trees branch the texts by minwise tokens: texts that share the chosen token of a
level go to the same child. Texts of a similarity ``s`` stay together with probability ``s`` per
level, so a few levels part unlike texts, and several trees together miss hardly any pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import components
from stratum.llm.storage import numbered, stored

#: The least similarity in percent.
SIMILAR = 80
#: Trees, their most levels, and the size up to which a node is compared exhaustively. A pair of
#: similarity 0.8 is missed in all trees with a probability of 0.0002 if none ends before the last level.
TREES = 16
DEPTH = 4
NODE = 64
#: One-bit minwise hashes of a text, and how many of them may differ in a pair worth reading: 12.8
#: do on average at a similarity of 0.8, and more than 29 in one pair of 100,000.
BITS = 128
DIFFERENT = 29
#: Texts of a large node that all others in it are compared with before any other pair is.
PIVOTS = 8
#: Shingles of such a group that meet as many others in one task.
BLOCK = 1 << 18
#: Bytes of text that are hashed at once.
SLICE = 1 << 20

_random = np.random.default_rng(5)
_ODD = _random.integers(0, 1 << 63, BITS, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_STEP, _FAR_STEP = _random.integers(0, 1 << 63, (2, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_NEAR = np.cumprod(np.full(1 << 12, _STEP[0], np.uint64))
# Starts with 1, so that a word's hash doesn't depend on longer words beside it.
_FAR = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << 12) - 1, _FAR_STEP[0], np.uint64)]))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: ASCII white space becomes 0 and capital letters small ones.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[9, 10, 11, 12, 13, 32]] = 0
_PLAIN[65:91] += 32
_BYTE[0] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, hashes)`` of the words of a text: polynomials over their bytes."""
    plain = _PLAIN[np.frombuffer(data, np.uint8)]
    inside = plain != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    plain, at = plain[starts[0] :], starts - starts[0]
    place = np.arange(len(plain)) - np.repeat(at, np.diff(np.append(at, len(plain))))
    value = _BYTE[plain] * _NEAR[place & 4095]
    if place.max() > 4095:
        value *= _FAR[(place >> 12) & 4095]
    return starts, _mixed(np.add.reduceat(value, at))


def _word_lists(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each text, hashed about ``SLICE`` bytes at a time."""
    at = 0
    while at < len(texts):
        if len(texts[at]) > SLICE:
            yield np.concatenate([_hash_words(part)[1] for part in _cut(texts[at])])
            at += 1
            continue
        end, size = at, 0
        while end < len(texts) and size + len(texts[end]) <= SLICE:
            size += len(texts[end]) + 1
            end += 1
        end = max(end, at + 1)
        starts, hashes = _hash_words(b" ".join(texts[at:end]))
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[at:end]])
        cuts = np.searchsorted(starts, begins)
        yield from (hashes[i:j] for i, j in zip(cuts[:-1], cuts[1:]))
        at = end


def _cut(text: bytes) -> Iterator[bytes]:
    """Parts of about ``SLICE`` bytes, cut at spaces or line ends; a longer word stays whole."""
    at = 0
    while at < len(text):
        end = at + SLICE
        while end < len(text) and text[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        yield text[at:end]
        at = end


def shingle_sets(texts: list[str | None], shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``shingle`` words of each text as 64-bit hashes."""
    for words in _word_lists([(t or "").encode("utf-8") for t in texts]):
        n = min(shingle, len(words))
        total = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
        for i in range(n):
            total = (total + words[i : len(words) - n + i + 1]) * _ODD[i]
        yield np.unique(_mixed(total + np.uint64(n)))


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The chosen shingle under each of ``BITS`` orders, hashed."""
    lowest = np.full(BITS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(lowest, (shingles[at : at + 512, None] * _ODD).min(0), out=lowest)
    return _mixed(lowest)


def profile_texts(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id, n, set, tokens, bits`` for every row: the number of shingles, a digest of their set,
    the tokens that choose the paths, and one bit of each minwise hash in two longs."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                n, digest, tokens, bits = [], [], [], []
                for shingles in shingle_sets(batch.column(1).to_pylist(), shingle):
                    chosen = minwise(shingles)
                    n.append(len(shingles))
                    digest.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    tokens.append((chosen[: TREES * DEPTH] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                    bits.append(np.packbits((chosen & np.uint64(1)).astype(np.uint8)).view(np.int64))
                both = np.array(bits).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(tokens, pa.list_(pa.int32())),
                     pa.array(both[:, 0]), pa.array(both[:, 1])], names=["id", "n", "set", "tokens", "bits_a", "bits_b"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(profile, f"id {id_type}, n bigint, set binary, tokens array<int>, bits_a bigint, bits_b bigint")


def _node(level: int, tree: Column) -> Column:
    """The node of a tree that the first ``level`` chosen tokens lead to."""
    return F.xxhash64(tree, F.slice("tokens", tree * DEPTH + 1, level))


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs ``a, b``, those whose sizes and bits allow the least similarity."""
    sketch = texts.select("id", "n", "bits_a", "bits_b")
    for side in "ab":
        pairs = pairs.join(sketch.select(F.col("id").alias(side), F.struct("n", "bits_a", "bits_b").alias(f"s{side}")), side)
    return pairs.filter(_allowed(F.col("sa"), F.col("sb"))).select("a", "b")


def _allowed(x: Column, y: Column) -> Column:
    differ = F.bit_count(x["bits_a"].bitwiseXOR(y["bits_a"])) + F.bit_count(x["bits_b"].bitwiseXOR(y["bits_b"]))
    return (F.least(x["n"], y["n"]) * 100 >= F.greatest(x["n"], y["n"]) * SIMILAR) & (differ <= DIFFERENT)


def confirm(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Of the pairs ``a, b``, those whose full shingle sets are similar enough."""
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "texts-asked")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(asked, "id", "left_semi")
    texts = stored(texts.groupBy("id").agg(F.first("text").alias("text")), "texts-compared")
    side = lambda s: texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    rows = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 64):
                batch = whole.slice(at, 64)
                same = []
                for x, y in zip(*(shingle_sets(batch.column(side).to_pylist(), shingle) for side in (2, 3))):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    same.append(common > 0 and 100 * common >= SIMILAR * (len(x) + len(y) - common))
                yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    id_type = rows.schema["a"].dataType.simpleString()
    return rows.mapInArrow(compare, f"a {id_type}, b {id_type}")


def _branch(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(stars, leaves)``: pairs of each text with the first one of its nodes, and the members
    ``node, id, size`` of the last nodes of all paths."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    level = texts.select("id", "tokens", tree.alias("tree"))
    stars, leaves = [], []
    for depth in range(1, DEPTH + 1):
        rows = level.select("id", "tree", _node(depth, F.col("tree")).alias("node"))
        rows = stored(rows, "tree-level") if depth > 1 else rows
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).filter("size > 1")
        members = stored(rows.join(stored(sizes, "tree-nodes"), "node"), "tree-members")
        stars.append(members.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))
        large = F.col("size") > NODE
        leaves.append((members if depth == DEPTH else members.filter(~large)).select("node", "id", "size"))
        wide = members.filter(large).select("id", "tree")
        if depth == DEPTH or wide.isEmpty():
            break
        level = wide.join(texts.select("id", "tokens"), "id")
    pairs, ends = stars[0], leaves[0]
    for more, last in zip(stars[1:], leaves[1:]):
        pairs, ends = pairs.union(more), ends.union(last)
    return pairs.distinct(), ends


def _apart(leaves: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of the leaves that hold more than one component: ``node, size, x``, where ``x``
    has the id, the component and the sketch of the text."""
    labelled = leaves.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = stored(labelled, "leaf-members")
    mixed = labelled.groupBy("node").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("node")
    rows = labelled.join(stored(mixed, "mixed-leaves"), "node", "left_semi")
    sketch = texts.select("id", "n", "bits_a", "bits_b")
    return stored(rows.join(sketch, "id").select("node", "size", F.struct("id", "component", "n", "bits_a", "bits_b").alias("x")), "apart")


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of rows ``x, y`` in different components whose sketches allow a link."""
    x, y = F.col("x"), F.col("y")
    worth = met.filter((x["component"] != y["component"]) & _allowed(x, y))
    return worth.select(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")).distinct()


def _with_pivots(rows: DataFrame) -> DataFrame:
    """Pairs of a few texts of each large leaf, the same ones wherever they meet, with all others. They
    join most of a large group of near copies whose first text is far from many."""
    draw = F.pmod(F.xxhash64(F.lit("pivot"), F.col("x.id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = rows.filter(F.col("size") > NODE)
    pivots = rows.filter(draw * F.col("size") < PIVOTS).select("node", F.col("x").alias("y"))
    return _candidates(rows.join(pivots, "node"))


def _exhaustive(rows: DataFrame) -> DataFrame:
    """All pairs of each leaf that have no cloud in common."""
    others = rows.filter(F.col("size") <= NODE).withColumnRenamed("x", "y").withColumnRenamed("cloud", "cloud_y").drop("size")
    pairs = rows.filter(F.col("size") <= NODE).join(others, "node").filter(F.col("x.id") < F.col("y.id"))
    return _candidates(pairs.filter("cloud is null or cloud_y is null or cloud <> cloud_y"))


def _with_clouds(rows: DataFrame) -> DataFrame:
    """Add ``cloud``: leaves that stayed large and share texts form one, named by its first text."""
    large = rows.filter(F.col("size") > NODE).select("node", F.col("x.id").alias("id"))
    if large.isEmpty():
        return rows.withColumn("cloud", F.lit(None).cast(rows.schema["x"].dataType["id"].dataType))
    firsts = large.groupBy("node").agg(F.min("id").alias("a"))
    clouds = components(large.join(stored(firsts, "cloud-firsts"), "node").select("a", F.col("id").alias("b")))
    return stored(rows.join(clouds.select("node", "component").toDF("id", "cloud"), F.col("x.id") == F.col("id"), "left").drop("id"), "clouds")


def _common(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """The number of common members of each set of ``x`` with each of ``y``."""
    members = [np.concatenate(side) if side else np.empty(0, np.uint64) for side in (x, y)]
    shared = np.intersect1d(np.unique(members[0]), np.unique(members[1]), assume_unique=True)
    total = np.zeros((len(x), len(y)), np.float32)
    for at in range(0, len(shared), 8192):
        part = shared[at : at + 8192]
        tables = []
        for side, values in zip((x, y), members):
            owner = np.repeat(np.arange(len(side)), [len(s) for s in side])
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            there = part[place] == values
            table = np.zeros((len(side), len(part)), np.float32)
            table[owner[there], place[there]] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def _cloud_links(rows: DataFrame, docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """The links inside each cloud between texts that aren't connected yet.

    A cloud is a large group of texts that resemble each other, but may be too far apart to be
    linked. Its texts are dealt into blocks and each two blocks meet in one task, which compares the
    sketches of all pairs, then the full sets of those that may be linked, and returns links only.
    """
    members = rows.filter("cloud is not null").select("cloud", "x.*").distinct()
    sizes = members.groupBy("cloud").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    members = stored(members.join(sizes, "cloud"), "cloud-members")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        texts.join(members, "id").withColumn("own", own).withColumn("other", other)
        .select("cloud", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") > F.col("other")).alias("second"), "id", "component", "n", "bits_a", "bits_b", "text")
    )
    kind = members.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids, labels, n, *bits = (table[c].to_numpy() for c in ("id", "component", "n", "bits_a", "bits_b"))
        second = table["second"].to_numpy(zero_copy_only=False)
        left = np.flatnonzero(~second)
        right = left if table["i"][0] == table["j"][0] else np.flatnonzero(second)
        a, b = [ids[:0]], [ids[:0]]
        for at in range(0, len(left), 256):
            x = left[at : at + 256, None]
            differ = sum(np.bitwise_count(side[x] ^ side[right]).astype(np.int16) for side in bits)
            near = np.minimum(n[x], n[right]) * 100 >= np.maximum(n[x], n[right]) * SIMILAR
            worth = near & (differ <= DIFFERENT) & (labels[x] != labels[right])
            rows, columns = left[at : at + 256][worth.any(1)], right[worth.any(0)]
            if not len(rows):
                continue
            sets = [list(shingle_sets(table["text"].take(pa.array(side)).to_pylist(), shingle)) for side in (rows, columns)]
            common = _common(*sets)
            linked = 100 * common >= SIMILAR * (n[rows][:, None] + n[columns] - common)
            u, v = np.nonzero(linked & (labels[rows][:, None] != labels[columns]))
            a.append(ids[rows[u]])
            b.append(ids[columns[v]])
        a, b = np.concatenate(a), np.concatenate(b)
        column = table.schema.field("id").type
        return pa.table({"a": pa.array(np.minimum(a, b), column), "b": pa.array(np.maximum(a, b), column)})

    return dealt.groupBy("cloud", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are sets of distinct shingles of ``shingle`` words (runs of characters other than ASCII
    white space, A-Z in lower case); a shorter text is one shingle. Two are linked when they share
    ``SIMILAR`` percent of their union. ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks that row. Null and empty texts, and rows without an id, are linked with nothing.
    Rows repeated under one id count as one document.

    Texts with equal sets stand for one. In every node of every tree, each text is compared with
    the first one, and in the last nodes with a few others, which joins groups of copies without
    listing their pairs. Then all texts of the last nodes that are still apart are compared
    exhaustively. Full sets confirm each link.
    """
    profile = stored(profile_texts(docs, id_col, text_col, shingle), "shingle-profile")
    texts = stored(
        profile.filter("n > 0 and id is not null").groupBy("set").agg(
            F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "tokens", "bits_a", "bits_b")]
        ),
        "distinct-texts",
    )
    stars, leaves = _branch(texts)
    tried = stored(_alike(stars, texts), "star-pairs")
    links = stored(confirm(tried, docs, id_col, text_col, shingle), "links")
    labels = components(links)
    for last in (False, True):
        apart = _apart(leaves, texts, labels)
        if last:
            apart = _with_clouds(apart)
            links = links.union(stored(_cloud_links(apart, docs, id_col, text_col, shingle), "links"))
        pairs = stored((_exhaustive if last else _with_pivots)(apart).join(tried, ["a", "b"], "left_anti"), "leaf-pairs")
        links = links.union(stored(confirm(pairs, docs, id_col, text_col, shingle), "links"))
        labels, tried = components(links), tried.union(pairs)

    classes = stored(
        texts.join(labels.withColumnRenamed("node", "id"), "id", "left").select("set", F.coalesce("component", "id").alias("component")),
        "text-classes",
    )
    linked = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return profile.select("id", "n", "set").join(classes, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), linked.alias("component_id"), F.col("id").eqNullSafe(linked).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; all columns are kept as they are.

    The row with the smallest id stays (null ids last). Rows are told apart by a number of their
    own, so missing and repeated ids neither save a copy nor drop another text.
    """
    rows, key = numbered(docs, "numbered-documents")
    groups = stored(near_duplicates(rows, key, text_col, shingle).select(key, "component_id"), "row-groups")
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(key).alias("key"))
    best = groups.join(rows.select(key, id_col), key).groupBy("component_id").agg(F.min(order).alias("best"))
    dropped = groups.select(key).join(best.select(F.col("best.key").alias(key)), key, "left_anti")
    return rows.join(stored(dropped, "dropped-near-duplicates"), key, "left_anti").select(*docs.columns)
