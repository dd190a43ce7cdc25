"""Randomised checks against brute force: range covers, dominance counts, as-of counts."""

import random

from helpers import bag
from stratum.operators import ranges
from stratum.operators import skyline as S
from stratum.operators.prefix import asof_agg
from pyspark.sql import functions as F


def test_random_covers_tile_ranges(spark):
    rng = random.Random(7)
    top = (1 << 32) - 1
    rows = [(0, 0, top), (1, 0, 0), (2, top, top), (3, 1, top - 1)]
    for q in range(4, 400):
        a, b = rng.randrange(0, top + 1), rng.randrange(0, top + 1)
        if rng.random() < 0.3:
            b = a + rng.randrange(0, 5000)
        rows.append((q, min(a, b), min(max(a, b), top)))
    got = {}
    for r in ranges.cover(spark.createDataFrame(rows, "qid long, lo long, hi long")).collect():
        got.setdefault(r.qid, []).append((r.level, r.block))
    for q, lo, hi in rows:
        blocks = sorted(got[q], key=lambda b: b[1] << b[0])
        assert len(blocks) <= 62
        pos = lo
        for level, block in blocks:
            assert block << level == pos
            pos = (block + 1) << level
        assert pos == hi + 1
        # Minimal: two blocks that could merge into their parent never both appear.
        seen = set(blocks)
        assert not any((lv, b ^ 1) in seen and b % 2 == 0 for lv, b in blocks)


def test_random_dominance_counts(spark):
    rng = random.Random(11)
    pts = [(i, rng.choice("ab"), rng.randrange(0, 12), rng.randrange(0, 9)) for i in range(300)]
    pts += [(300, "a", None, 3), (301, "b", 4, None)]
    df = spark.createDataFrame(pts, "id long, g string, x int, y int")
    got = S.dominance_counts_2d(df, "id", "x", "y", group="g").collect()
    live = [p for p in pts if p[2] is not None and p[3] is not None]

    def dom(p, q):
        return p[2] <= q[2] and p[3] <= q[3] and (p[2] < q[2] or p[3] < q[3])

    want = [(p[0], p[1], sum(dom(p, q) for q in live if q[1] == p[1]), sum(dom(q, p) for q in live if q[1] == p[1]),
             sum(q[1] == p[1] for q in live)) for p in live]
    assert bag([tuple(r) for r in got]) == bag(want)
    sky3 = S.skyline_3d(df.withColumn("z", (F.col("id") % 5).cast("float")), "x", "y", "z").collect()
    z = {p[0]: float(p[0] % 5) for p in pts}

    def dom3(p, q):
        a, b = (p[2], p[3], -z[p[0]]), (q[2], q[3], -z[q[0]])
        return all(u <= v for u, v in zip(a, b)) and a != b

    want3 = sorted(p[0] for p in live if not any(dom3(q, p) for q in live))
    assert sorted(r.id for r in sky3) == want3


def test_random_asof_sums_with_hot_key(spark):
    rng = random.Random(5)
    # One key holds about a third of the events.
    events = [(rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6]), s, rng.randrange(1, 4)) for s in range(3000)]
    requests = [(i, rng.randrange(0, 7), rng.randrange(-5, 3100)) for i in range(200)]
    ev = spark.createDataFrame(events, "k int, seq long, w long")
    rq = spark.createDataFrame(requests, "rid long, k int, t long")
    got = {r.rid: r.value for r in asof_agg(ev, rq, ["k"], ["rid"], F.col("w"), "sum", chunk=64).collect()}
    want = {i: sum(w for k2, s, w in events if k2 == k and s < t) for i, k, t in requests}
    assert got == want
    top = {r.rid: r.value for r in asof_agg(ev, rq, ["k"], ["rid"], F.col("w") * 1000 + F.col("seq"), "max", chunk=64).collect()}
    want_top = {i: max([w * 1000 + s for k2, s, w in events if k2 == k and s < t], default=None) for i, k, t in requests}
    assert top == want_top
