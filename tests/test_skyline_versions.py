"""Skylines, dominance counts and the change-log audits."""

from collections import defaultdict, deque

import pytest

from helpers import assert_same_bag, bag, data_dir, duck
from stratum.operators import skyline as S
from stratum.operators import versions as V
from stratum.plans import skyline_jobs as sj
from stratum.plans import version_jobs as vj


def test_skyline_hand_case(spark):
    pts = [(1, 9), (2, 7), (2, 7), (3, 8), (5, 3), (5, 4), (9, 1)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id long, x int, y int")
    got = sorted((r.x, r.y) for r in S.skyline_2d(df, "x", "y", chunk=2).collect())
    assert got == [(1, 9), (2, 7), (2, 7), (5, 3), (9, 1)]


def test_skyline_all_points_survive(spark):
    # Anti-correlated points: every one is on the skyline.
    df = spark.createDataFrame([(i, i, 1000 - i) for i in range(1000)], "id long, x int, y int")
    assert S.skyline_2d(df, "x", "y", chunk=8).count() == 1000
    assert S.skyline_3d(df.withColumn("z", df.x * 0), "x", "y", "z").count() == 1000


@pytest.mark.parametrize("job,sql", [
    (sj.skyline, sj.SKYLINE_SQL),
    (sj.skyline_by_group, sj.SKYLINE_BY_GROUP_SQL),
    (sj.skyline_three_dims, sj.SKYLINE_3D_SQL),
    (sj.dominance_counts, sj.DOMINANCE_SQL),
    (sj.incomparable_counts, sj.INCOMPARABLE_SQL),
])
def test_skyline_jobs_match_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("odd")), sql, data_dir("odd"))


HAND_LOG = [
    (0, 1, "insert", 10, 100), (1, 1, "commit", None, None), (2, 3, "read", 10, None),
    (3, 2, "write", 10, 200), (4, 2, "abort", None, None), (5, 3, "write", 10, 300),
    (6, 4, "read", 10, None), (7, 4, "commit", None, None), (8, 3, "abort", None, None),
    (9, 5, "read", 10, None), (9, 5, "read", 10, None),
]


def test_change_log_hand_case(spark):
    log = V.distinct_log(spark.createDataFrame(HAND_LOG, "seq long, xact long, op string, key long, value long"))
    res = vj.resolved_ops(log)
    reads = {r.seq: r.value for r in res.filter("op = 'read'").collect()}
    assert reads == {2: 100, 6: 300, 9: 100}
    marks = {(r.key, r.wts): r.rts for r in vj.read_marks(log, res).collect()}
    assert marks == {(10, 1): 5, (10, 2): 2, (10, 3): 4}
    assert [(r.seq, r.reader) for r in vj.late_writes(res).collect()] == [(3, 3)]
    deps = vj.edges(log, res)
    aborted = {r.xact: r.depth for r in V.closure(deps, log.filter("op = 'abort'").select("xact")).collect()}
    assert aborted == {2: 0, 3: 0, 4: 1}
    status = {r.xact: r.status for r in vj.statuses(log, deps).collect()}
    assert status == {1: "committed", 2: "aborted", 3: "aborted", 4: "aborted", 5: "open"}


def test_waiting_and_cycles(spark):
    # Made-up log: 3 never ends; 4 reads 3's write; 4 and 5 depend on each other through a
    # creator edge (4 writes a key 5 created) and a read (5 reads 4's write).
    log = [(0, 1, "insert", 1, 1), (1, 1, "insert", 2, 1), (2, 1, "commit", None, None),
           (3, 3, "write", 1, 7), (4, 4, "read", 1, None), (5, 4, "write", 2, 8),
           (6, 5, "insert", 9, 9), (7, 4, "write", 9, 9), (8, 5, "read", 2, None),
           (9, 4, "commit", None, None), (10, 5, "commit", None, None)]
    df = V.distinct_log(spark.createDataFrame(log, "seq long, xact long, op string, key long, value long"))
    res = vj.resolved_ops(df)
    deps = {(r.xact, r.dep, r.kind) for r in vj.edges(df, res).collect()}
    assert {(4, 3, "read"), (4, 5, "creator"), (5, 4, "read")} <= deps
    status = {r.xact: r.status for r in vj.statuses(df, vj.edges(df, res)).collect()}
    assert status == {1: "committed", 3: "open", 4: "waiting", 5: "waiting"}


@pytest.mark.parametrize("job,sql", [
    (vj.version_history, vj.VERSION_HISTORY_SQL),
    (vj.snapshot_as_of, vj.SNAPSHOT_SQL),
    (vj.snapshot_diff, vj.SNAPSHOT_DIFF_SQL),
    (vj.as_of_reads, vj.AS_OF_READS_SQL),
    (vj.version_read_marks, vj.READ_MARKS_SQL),
    (vj.late_write_audit, vj.LATE_WRITES_SQL),
    (vj.invalid_op_audit, vj.INVALID_OPS_SQL),
    (vj.dependency_edges, vj.EDGES_SQL),
])
def test_version_jobs_match_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("odd")), sql, data_dir("odd"))


def _bfs(edges, seeds):
    rev = defaultdict(set)
    for x, d, _ in edges:
        rev[d].add(x)
    depth = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for x in rev[u]:
            if x not in depth:
                depth[x] = depth[u] + 1
                q.append(x)
    return depth


def test_closures_match_breadth_first_search(spark):
    base = data_dir("odd")
    _, e = duck(vj.EDGES_SQL, base)
    _, ab = duck("SELECT DISTINCT xact FROM txn_log WHERE op = 'abort'", base)
    depth = _bfs(e, [r[0] for r in ab])
    assert bag(vj.abort_cascade(spark, base).collect()) == bag(depth.items())
    _, xs = duck("SELECT DISTINCT xact FROM txn_log", base)
    _, cm = duck("SELECT DISTINCT xact FROM txn_log WHERE op = 'commit'", base)
    committed = {r[0] for r in cm}
    waiting = _bfs(e, [r[0] for r in xs if r[0] not in committed])
    want = {x: "aborted" if x in depth else "open" if x not in committed else "waiting" if x in waiting else "committed"
            for (x,) in xs}
    got = dict((r.xact, r.status) for r in vj.commit_status(spark, base).collect())
    assert got == want
    _, hist = duck(vj.VERSION_HISTORY_SQL, base)
    kept = [(k, w, v) for k, w, v, _ in hist if w not in depth]
    assert bag(vj.rollback_versions(spark, base).collect()) == bag(kept)
    final = {}
    for k, w, v, _ in hist:
        if want.get(w) == "committed" and (k not in final or w > final[k][0]):
            final[k] = (w, v)
    assert bag(vj.final_store_state(spark, base).collect()) == bag([(k, w, v) for k, (w, v) in final.items()])


def test_rows_after_the_end_are_refused(spark):
    # Made-up log: transaction 1 commits twice and writes after committing.
    log = [(0, 1, "insert", 1, 1), (1, 1, "commit", None, None), (2, 1, "write", 1, 2), (3, 1, "commit", None, None),
           (4, 2, "read", 7, None)]
    df = V.distinct_log(spark.createDataFrame(log, "seq long, xact long, op string, key long, value long"))
    got = {(r.seq, r.label) for r in vj.invalid_ops(df, vj.resolved_ops(df)).collect()}
    assert got == {(2, "not_running"), (3, "not_running"), (4, "missing_key")}


def test_every_read_has_a_row(spark):
    base = data_dir("odd")
    _, reads = duck("SELECT count(DISTINCT seq) FROM txn_log WHERE op = 'read'", base)
    assert vj.as_of_reads(spark, base).count() == reads[0][0]


def test_far_apart_versions_are_found_in_one_round(spark):
    # Invented log: few rows to a key, and transaction ids far apart.
    rows = [(1, 1, "insert", 7, 10), (2, 500_000, "write", 7, 20), (3, 900_000, "read", 7, None), (4, 400_000, "read", 7, None)]
    log = spark.createDataFrame(rows, "seq long, xact long, op string, key long, value long")
    found = V.resolve(log.filter("op = 'read'").select("seq", "xact", "key"), log, max_rounds=1).collect()
    assert sorted((r.seq, r.wts, r.value) for r in found) == [(3, 500_000, 20), (4, 1, 10)]


def test_committed_transactions_are_found_from_the_nearest_open_or_aborted_one(spark, monkeypatch):
    # Each depends on the one before. The first is aborted and every third open, so none is far from one.
    log = spark.createDataFrame([(x, "abort" if x == 0 else "write" if x % 3 == 1 else "commit") for x in range(12)] + [(20, "commit"), (21, "commit")], "xact long, op string")
    deps = spark.createDataFrame([(x, x - 1) for x in range(1, 12)] + [(20, 21), (21, 20)], "xact long, dep long")
    closure = V.closure
    monkeypatch.setattr(V, "closure", lambda *a, **b: closure(*a, **b, max_rounds=4))
    assert sorted(r.xact for r in vj.committed_xacts(log, deps).collect()) == [20, 21]
