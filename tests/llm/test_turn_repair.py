"""Conversation repair against an exhaustive search on small conversations."""

import hashlib
import re
from itertools import groupby

import numpy as np

from stratum.llm import turn_repair
from stratum.llm.jobs import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, fault int"


def _faults(rows):
    seen = set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        yield "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _cheapest(rows, faults):
    """All edit sequences, shortest first by cost: keeps every way of equal cost, not just one."""
    ways = {("", ""): (0, ())}  # roles so far, audit -> cost, repaired turns

    def inserted(ways):
        out = dict(ways)
        for (roles, audit), (cost, done) in ways.items():
            for more in ("u", "a", "ua", "au"):
                name = {"u": "user:", "a": "assistant:"}
                out[roles + more, audit + "I" * len(more)] = cost + 5 * len(more), (*done, *(name[m] for m in more))
        return out

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for (roles, audit), (cost, done) in inserted(ways).items():
            extra = 5 if fault == "truncated" else 0
            options = [(roles, "D", 2, ())]
            if fault not in ("blank", "duplicate"):
                options += [(roles + (role[:1] or "?"), "K", extra, (f"{role}:{text}",))]
                options += [(roles + r[0], "R", 1 + extra, (f"{r}:{text}",)) for r in ("user", "assistant")]
            for to, edit, price, turn in options:
                if re.fullmatch("s?(ua)*u?", to):
                    after[to, audit + edit] = cost + price, (*done, *turn)
        # Only the place in the pattern matters for what may follow, so dear ways can go.
        least = min(c for c, _ in after.values())
        ways = {k: v for k, v in after.items() if v[0] <= least + 12}
    ends = [(cost, audit, done) for (roles, audit), (cost, done) in inserted(ways).items() if re.fullmatch("(s?(ua)+)?", roles)]
    return min(ends)


def _expected(rows):
    rows = sorted(((t if t is not None else -(1 << 62), r or "", x or "") for t, r, x in rows))
    faults = list(_faults(rows))
    cost, audit, done = _cheapest(rows, faults)
    numbers = {t for t, *_ in rows if t != -(1 << 62)}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(done).encode()).hexdigest(),
    )


def test_repairs_match_an_exhaustive_search(spark):
    # Invented turns with all faults, odd roles, equal and missing turn numbers.
    rng = np.random.default_rng(5)
    roles = ["user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", None, "Well. "]
    rows = []
    for conv in range(150):
        for turn in range(rng.integers(1, 8)):
            role = roles[turn % 2] if rng.random() < 0.6 else roles[rng.integers(6)]
            text = f"{conv} {turn}." if rng.random() < 0.6 else texts[rng.integers(8)]
            rows.append((conv, None if rng.random() < 0.05 else int(turn + rng.integers(0, 2)), role, text))
    rows.append((None, 3, "user", "é" * 100_000))
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    empty = spark.createDataFrame([(900, None, None, None, None, None)], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(table, table.union(empty)).collect()}
    expected = {c: _expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    expected[900] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == expected
    assert repaired_conversations(table.limit(0), table.limit(0)).count() == 0


def test_rows_tell_the_repaired_conversation(spark):
    # An invented conversation: a cut answer, a repeated question and one without an answer.
    turns = [(1, "user", "A?"), (2, "user", "A?"), (3, "assistant", "Yes."), (4, "user", "B?"), (5, "user", "C?"), (6, "assistant", "No.")]
    table = spark.createDataFrame([(7, *t, None, None) for t in turns], SCHEMA)
    rows = turn_repair.repair_turns(table).collect()
    assert [(r.turn, r.edit, r.role, r.text) for r in rows] == [
        (1, "keep", "user", "A?"), (2, "delete", None, None), (3, "keep", "assistant", "Yes."), (4, "delete", None, None),
        (5, "keep", "user", "C?"), (6, "keep", "assistant", "No."),
    ]


def test_certain_edits_leave_memory():
    # A long invented conversation with a fault in every tenth turn.
    search, waiting, most, done = turn_repair.EditSearch(), 0, 0, []
    for i in range(20_000):
        waiting += 1
        for edits in search.add("ua"[i % 2] if i % 10 else "u", "truncated" if i % 30 == 7 else None):
            done.append(edits)
            waiting -= 1
        most = max(most, waiting)
    done += search.finish()
    assert most < 50
    assert sum(e != "I" for e in "".join(done)) == 20_000
    assert max(len(list(g)) for k, g in groupby("".join(done)) if k == "D") <= 2
