"""Bit-filter joins, typed CSV lines, dictionaries, positions and CSV output."""

from pathlib import Path

import pytest
from brute import f32, listing_rows, parse_listing_line
from helpers import assert_same_bag, bag, data_dir, duck
from stratum.operators import joins, positions
from stratum.plans import join_jobs as jj
from stratum.plans import listing_jobs as lj
from stratum.session import job_dir
from stratum.sources import delimited


def test_bloom_join_hand_case(spark):
    r = spark.createDataFrame([(2 * i, 3 * i) for i in range(100)] + [(7, -5), (8, -5)], "a int, b int")
    s = spark.createDataFrame([(3 * i, 4 * i) for i in range(100)] + [(10003, 0), (-5, 1), (9995, 2)], "b int, c int")
    plain = joins.equi_join(r, s, "b")
    reduced = joins.bucket_reduce(s, "b", joins.bucket_filter(r, "b", 10000), 10000)
    assert bag(joins.equi_join(r, reduced, "b").collect()) == bag(plain.collect())
    assert plain.count() == 102
    passed = {row.b for row in reduced.collect()}
    assert 10003 in passed and -5 in passed and 9995 in passed


@pytest.mark.parametrize("job,sql", [
    (jj.equi_join, jj.EQUI_JOIN_SQL),
    (jj.bloom_semi_reduce, jj.BUCKET_REDUCE_SQL),
    (jj.bloom_join_stats, jj.BUCKET_STATS_SQL),
    (jj.bloom_join_report, jj.EQUI_JOIN_SQL),
])
def test_join_jobs_match_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_sized_filter_laws(spark):
    base = data_dir("odd")
    rows = jj.sized_bloom_semi_reduce(spark, base).collect()
    _, joinable = duck("SELECT count(*) FROM rel_s WHERE b IN (SELECT b FROM rel_r)", base)
    assert sum(r.matched for r in rows) == joinable[0][0]
    _, absent = duck("SELECT count(DISTINCT b) FROM rel_s WHERE b IS NOT NULL AND b NOT IN "
                     "(SELECT b FROM rel_r WHERE b IS NOT NULL)", base)
    assert 10 * len({r.b for r in rows if not r.matched}) <= absent[0][0]


def test_dictionary_belongs_to_its_tables(spark):
    for scale in ("sf0.001", "sf0.01"):
        base = data_dir(scale)
        _, cities = duck("SELECT DISTINCT city FROM listings ORDER BY city", base)
        codes = {r.value: r.code for r in lj.dictionary_extend(spark, base).collect() if not r.is_new}
        assert codes == {city: i for i, (city,) in enumerate(cities)}


def test_csv_keeps_empty_texts_nulls_and_line_ends(spark, tmp_path):
    rows = [(1, "", None), (2, None, 1.5), (3, "a\nb\r\nc", 2.0), (4, ' x "q", ', None), (None, "\\", 0.0)]
    table = spark.createDataFrame(rows, "a int, b string, c double")
    delimited.write_csv(table, str(tmp_path / "t"))
    back = delimited.read_csv(spark, str(tmp_path / "t"), table.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_csv_lines_hand_cases(spark):
    # Made-up listing lines covering quoting, padding and malformed shapes.
    lines = [
        ("f", 1, '1,"a, ""b""",C,10,20,2.5'),
        ("f", 2, " 2 , x ,C, 10,20 ,2.50 "),
        ("f", 3, "3,t,C,12k,1,1"),
        ("f", 4, ""),
        ("f", 5, "5,t,C,1,2,3,"),
        ("f", 6, "6,t,C,1,2,-0.0"),
        ("f", 7, "7,t,C,1,,3"),
        ("f", 8, "8,t,C,1,2"),
        ("f", 8, "8,t,C,1,2"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    parsed = delimited.parse_csv(df)
    typed = {r.line_no: r for r in delimited.typed_rows(parsed).collect()}
    assert sorted(typed) == [1, 2, 6]
    assert typed[1].title == 'a, "b"' and typed[2].title == "x" and typed[2].rating == 2.5
    assert typed[6].rating == 0.0
    bad = sorted(r.line_no for r in delimited.malformed_rows(parsed).collect())
    assert bad == [3, 5, 7, 8]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_listing_jobs_match_plain_python(spark, scale):
    base = data_dir(scale)
    _, lines = duck("SELECT file, line_no, line FROM listing_lines", base)
    ref = listing_rows(lines)
    assert bag(lj.csv_typed_scan(spark, base).collect()) == bag(ref)
    assert bag(lj.typed_filter(spark, base).collect()) == bag([(r[0], r[1], r[2], r[7]) for r in ref if r[7] == f32(4.1)])
    assert bag(lj.select_project(spark, base).collect()) == bag([(r[7], r[4], r[2]) for r in ref])
    sel = [(r[2], r[3], r[5]) for r in ref if r[5] <= 250000 and 10 < r[6] <= 40 and r[7] >= f32(2.5) and r[4] == "Korvessa"]
    assert bag(lj.column_store_select(spark, base).collect()) == bag(sel)
    coded = [(r[2], r[4], r[5]) for r in ref if r[4] == "Korvessa" and r[5] < 200000 and r[6] >= 5]
    assert bag(lj.compressed_column_store_select(spark, base).collect()) == bag(coded)
    assert bag(lj.uncoded_select(spark, base).collect()) == bag(coded)
    ids = {k: i for i, k in enumerate(sorted({(r[0], r[1]) for r in lines}))}
    pos = [(ids[(r[0], r[1])], r[3], r[5]) for r in ref if r[5] <= 150000 and r[4] == "Quillmarsh"]
    assert bag(lj.positional_join(spark, base).collect()) == bag(pos)


def test_union_and_dictionary_extend(spark):
    base = data_dir("odd")
    _, lines = duck("SELECT file, line_no, line FROM listing_lines", base)
    ref = listing_rows(lines)
    _, lst = duck("SELECT listing_id, city, price, age, rating FROM listings", base)
    expected = [("table", *r) for r in lst] + [("lines", r[2], r[4], r[5], r[6], r[7]) for r in ref]
    assert bag(lj.union_all(spark, base).collect()) == bag(expected)
    old = sorted({r[1] for r in lst})
    new = sorted({r[4] for r in ref} - set(old))
    want = [(v, i, False) for i, v in enumerate(old)] + [(v, len(old) + i, True) for i, v in enumerate(new)]
    assert bag(lj.dictionary_extend(spark, base).collect()) == bag(want)
    assert bag(lj.dictionary_extend(spark, base).collect()) == bag(want)


@pytest.mark.parametrize("job,sql", [
    (lj.row_ids, lj.ROW_IDS_SQL),
    (lj.dictionary_build, lj.DICTIONARY_SQL),
    (lj.dictionary_encode, lj.DICTIONARY_ENCODE_SQL),
    (lj.csv_sink, lj.CSV_SINK_SQL),
    (lj.pipe_table_scan, lj.PIPE_TABLE_SQL),
    (lj.customer_order_semijoin, lj.CUSTOMER_ORDER_SQL),
    (lj.order_quarantine, lj.ORDER_QUARANTINE_SQL),
])
def test_listing_jobs_match_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_customer_orders_are_one_file_but_read_by_many_tasks(spark):
    rows = lj.customer_order_semijoin(spark, data_dir("odd"))
    assert all(f.endswith(".parquet") for f in rows.inputFiles())
    written = delimited.read_csv(spark, job_dir(spark, "customer_order_semijoin") + "/result", rows.schema)
    assert len(written.inputFiles()) == 1
    assert bag(written.collect()) == bag(rows.collect())


def test_positions_do_not_depend_on_split(spark):
    rows = [("b", i) for i in range(300)] + [("a", i * 3) for i in range(200)] + [("a", 3)]
    df = spark.createDataFrame(rows, "file string, line_no long")
    one = positions.ordered_positions(df.repartition(1), "file", "line_no", chunk=16).collect()
    many = positions.ordered_positions(df.repartition(7), "file", "line_no", chunk=16).collect()
    assert bag(one) == bag(many)
    assert sorted(r.row_id for r in one) == list(range(500))
    codes = positions.dense_codes(spark.createDataFrame([("b",), ("a",), ("B",), ("a",), (" a",)], "v string"), "v")
    assert {r.value: r.code for r in codes.collect()} == {" a": 0, "B": 1, "a": 2, "b": 3}


def test_csv_round_trip(spark):
    # Made-up rows with commas, quotes, padding, non-ASCII letters and nulls.
    t = spark.createDataFrame([(1, " lead", 'q "x", y', None, 2.5), (2, None, "ü ß", 3, None)],
                              "id long, a string, b string, n int, r float")
    path = job_dir(spark, "test_csv_round_trip", fresh=True)
    delimited.write_csv(t, path, single_file=True)
    assert bag(delimited.read_csv(spark, path, t.schema).collect()) == bag(t.collect())
    assert len([f for f in spark.read.text(path).inputFiles()]) == 1


def test_listing_quarantine_matches_plain_python(spark):
    base = data_dir("odd")
    _, lines = duck("SELECT DISTINCT file, line_no, line FROM listing_lines", base)
    want = [(f, n, t) for f, n, t in lines if t.strip(" ") != "" and parse_listing_line(t) is None]
    assert want and bag(lj.listing_quarantine(spark, base).collect()) == bag(want)


def test_the_one_file_of_orders_is_written_from_a_packed_copy(spark):
    folder = Path(job_dir(spark, "customer_order_semijoin").removeprefix("file:"))
    rows = lj.customer_order_semijoin(spark, data_dir("sf0.001"))
    assert all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
    assert len(list(folder.glob("result/*.csv"))) == 1
