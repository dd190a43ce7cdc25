"""Serial reads and clean-up of the versioned store against plain Python."""

from collections import defaultdict

import pytest

from helpers import bag, data_dir, duck
from stratum.plans import version_jobs as vj


def _reached(deps, start):
    seen, todo = set(), [start]
    while todo:
        new = deps[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


@pytest.fixture(scope="module")
def store():
    """The folder, log rows by seq, and the status of each transaction."""
    base = data_dir("odd")
    log = sorted(set(duck("SELECT seq, xact, op, key, value FROM txn_log", base)[1]), key=lambda r: r[0])
    deps = defaultdict(set)
    for xact, dep, _ in duck(vj.EDGES_SQL, base)[1]:
        deps[xact].add(dep)
    aborted, ended = ({r[1] for r in log if r[2] == op} for op in ("abort", "commit"))
    status = {}
    for xact in {r[1] for r in log}:
        needs = _reached(deps, xact) | {xact}
        status[xact] = "aborted" if needs & aborted else "open" if xact not in ended else "waiting" if needs - ended else "committed"
    return base, log, status


def test_serial_reads(spark, store):
    base, log, status = store
    aborted = {}
    for seq, xact, op, _, _ in log:
        if op == "abort":
            aborted.setdefault(xact, seq)
    rows = defaultdict(list)
    for seq, xact, op, key, value in log:
        if op in ("insert", "write") and key is not None:
            rows[key].append((xact, seq, value))
    expected = []
    for seq, xact, op, key, _ in log:
        if op == "read" and status[xact] == "committed":
            mine = rows.get(key, []) if key is not None else []
            seen = [r for r in mine if r[1] < seq and r[0] <= xact and aborted.get(r[0], seq + 1) > seq]
            serial = [r for r in mine if status[r[0]] == "committed" and (r[0] < xact or r[0] == xact and r[1] < seq)]
            a, b = (max(r, key=lambda r: r[:2], default=(None, None, None)) for r in (seen, serial))
            expected.append((seq, xact, key, a[0], a[2], b[0], b[2], a[1] == b[1]))
    assert bag(vj.serial_read_audit(spark, base).collect()) == bag(expected)


def test_version_cleanup(spark, store):
    base, log, status = store
    versions = {(key, xact) for _, xact, op, key, _ in log if op in ("insert", "write") and key is not None}
    readers = [x for x, s in status.items() if s == "open"] + [1 << 60]
    committed = defaultdict(list)
    for key, wts in versions:
        if status[wts] == "committed":
            committed[key].append(wts)
    needed = {(key, max(w for w in held if w <= r)) for key, held in committed.items() for r in readers if min(held) <= r}
    expected = [(k, w, status[w], status[w] in ("open", "waiting") or (k, w) in needed) for k, w in versions]
    got = vj.version_cleanup(spark, base)
    assert bag(got.collect()) == bag(expected)
