"""Shared test helpers: the test-data folder, DuckDB views and bag comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, base: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``base`` as a view; rows as tuples."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_bag(spark_df, sql: str, base: str) -> None:
    cols, expected = duck(sql, base)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    b1, b2 = bag(got), bag(expected)
    if b1 != b2:
        only_got = [r for r in b1 if r not in b2][:5]
        only_exp = [r for r in b2 if r not in b1][:5]
        raise AssertionError(f"{len(b1)} vs {len(b2)} rows; only ours {only_got}; only in the SQL result {only_exp}")


def generated_rows(df) -> int:
    """Rows that the exploded arrays of ``df`` gave while it was computed."""
    df.collect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "Generate":
            rows += node.metrics().apply("numOutputRows").value()
        elif name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows
