"""Small hand-made tables with odd rows, checked against worked-out results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filingmart import schemas
from filingmart.functions.stats import describe_numeric
from filingmart.operators import explore, facts, quality, submissions
from filingmart.sources import sinks
from filingmart.sources.tables import parse_quarter, scan_quarter

SUB = [("A", 1, "APPLE INC", 3571), ("B", 2, "Pineapple Farms", None), ("C", 3, "O'NEIL 100% CO", 6022)]
NUM = [("A", "Cash", "2023-09-30", 0, "60"), ("A", "Cash", "2022-09-30", 0, "41"),
       ("A", "Debt", "2023-09-30", 0, None), ("A", "Revenue", "2023-09-30", 4, "500"),
       ("A", "Unlisted", "2023-09-30", 0, "7"), ("B", "Cash", "2023-09-30", 0, "25"),
       ("B", "Debt", "2023-09-30", 0, "-25"), ("C", "Cash", "2023-09-30", 5, "10"),
       ("D", "Cash", "2023-09-30", 0, "3")]
PRE = [("A", 2, 1, "BS", "Cash", "v1", "Cash"), ("A", 2, 2, "BS", "Debt", "v1", "Debt"),
       ("A", 4, 1, "IS", "Revenue", "v1", "Net sales"), ("A", 6, 1, "CF", "Cash", "v1", "Opening cash"),
       ("A", 6, 9, "CF", "Cash", "v1", "Closing cash"), ("B", 2, 1, "BS", "Cash", "v1", "Cash"),
       ("B", 2, 2, "BS", "Debt", "v2", "Debt"), ("C", 5, 1, "EQ", "Cash", "v1", "Cash"),
       ("D", 2, 1, "BS", "Cash", "v1", "Cash")]


@pytest.fixture(scope="module")
def tables(spark):
    sub = spark.createDataFrame(SUB, "adsh string, cik bigint, name string, sic int")
    num = spark.createDataFrame(
        [(a, t, "v1", dt.date.fromisoformat(d), q, "USD", None, None, Decimal(v) if v else None, None)
         for a, t, d, q, v in NUM], schemas.NUM)
    pre = spark.createDataFrame(PRE, schemas.PRE)
    return num, pre, sub


def test_fact_counts(tables):
    num, pre, _ = tables
    assert [facts.fact_table(num, pre, c).count() for c in ("BS", "IS", "CF")] == [6, 1, 4]


def test_filing_total_and_share(tables):
    num, pre, _ = tables
    bs = facts.fact_balance_sheet(num, pre)
    totals = {r.adsh: r.total_value for r in facts.filing_total(bs).collect()}
    assert totals == {"A": Decimal("100"), "B": Decimal("0"), "D": Decimal("3")}
    shares = sorted((r.adsh, r.percentage_of_total) for r in facts.share_of_total(bs).collect())
    assert shares == [("A", -1.0), ("A", 41.0), ("A", 60.0), ("B", None), ("B", None), ("D", 100.0)]


def test_cross_statement_rows(tables):
    num, pre, _ = tables
    mart = facts.cross_statement_metrics(facts.statement_facts(num, pre), rows_per_slice=2)
    counts = {r.adsh: r["count"] for r in mart.groupBy("adsh").count().collect()}
    assert counts == {"A": 12, "B": 2, "D": 1}


def test_company_views(tables):
    num, pre, sub = tables
    bs = facts.fact_balance_sheet(num, pre)
    assert explore.company_facts(bs, sub).count() == 5
    assert explore.company_search(bs, sub, "apple").count() == 5
    assert explore.company_search(bs, sub, "").count() == 5
    assert explore.company_facts(bs, sub, limit=2).count() == 2


def test_search_text_is_literal(spark, tables):
    num, pre, sub = tables
    extra = spark.createDataFrame([("C", 2, 1, "BS", "Cash", "v1", "Cash")], schemas.PRE)
    bs = facts.fact_balance_sheet(num, pre.unionByName(extra))
    for text in ("o'neil", "100%", "O'NEIL 100% co"):
        names = {r.company_name for r in explore.company_search(bs, sub, text).collect()}
        assert names == {"O'NEIL 100% CO"}
    assert explore.company_search(bs, sub, "1_0").count() == 0
    assert explore.company_search(bs, sub, "%").count() == 1


def test_quality_checks(spark, tables):
    num, pre, sub = tables
    assert quality.check_not_null(sub, "sic").count() == 1
    assert quality.check_not_null(num, "value").count() == 1
    assert {r.adsh for r in quality.check_unique(num, "adsh").collect()} == {"A", "B", "C"} - {"C"}
    assert [(r.qtrs, r.row_count) for r in quality.check_accepted_values(num, "qtrs", [0, 1, 2, 3, 4]).collect()] \
        == [(5, 1)]
    assert [r.adsh for r in quality.check_relationship(num, sub, "adsh").collect()] == ["D"]
    assert quality.check_column_exists(spark, sub, "stg_sub", "SIC").first().present is True
    assert quality.check_column_exists(spark, sub.drop("sic"), "stg_sub", "sic").first().present is False


def test_relationship_keeps_null_and_repeats(spark):
    child = spark.createDataFrame([("X",), ("X",), (None,), ("A",)], "adsh string")
    parent = spark.createDataFrame([("A",), (None,)], "adsh string")
    got = sorted(quality.check_relationship(child, parent, "adsh").collect(), key=lambda r: str(r.adsh))
    assert [r.adsh for r in got] == [None, "X", "X"]


def test_verify_load_counts_multisets(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    r = quality.verify_load(a, b).first()
    assert (r.source_rows, r.target_rows, r.missing_in_target, r.missing_in_source) == (3, 2, 2, 1)
    assert tuple(quality.verify_load(a, a.orderBy("k", ascending=False)).first()) == (3, 3, 0, 0)
    assert tuple(quality.verify_load(a, a.limit(0)).first()) == (3, 0, 3, 0)
    assert tuple(quality.verify_load(a.limit(0), a.limit(0)).first()) == (0, 0, 0, 0)
    swapped = [spark.createDataFrame(rows, "a int, b int") for rows in ([(1, None), (2, 2)], [(None, 1), (2, 2)])]
    assert tuple(quality.verify_load(*swapped).first()) == (2, 2, 1, 1)


def test_search_filters_filings_or_builds_all_facts(spark, monkeypatch):
    num = spark.createDataFrame([(a, "T", Decimal(v)) for v, a in enumerate("XYZ", 1)], "adsh string, tag string, value decimal(28,4)") \
        .withColumns({c: F.lit(None).cast("string") for c in ("version", "ddate", "qtrs", "uom", "segments", "coreg", "footnote")})
    pre = spark.createDataFrame([(a, "BS", "T", "l") for a in "XYYZ"], "adsh string, stmt string, tag string, plabel string")
    sub = spark.createDataFrame([("X", "An Apple"), ("Y", "apples"), ("Y", "APPLES"), ("Z", "Pear"), (None, "apple")], "adsh string, name string")
    for most in (5, 0):
        monkeypatch.setattr(explore, "FILTER_FILINGS", most)
        found = explore.search_statement(num, pre, sub, "BS").collect()
        assert sorted((r.company_name, int(r.value)) for r in found) == [
            ("APPLES", 2), ("APPLES", 2), ("An Apple", 1), ("apples", 2), ("apples", 2)]


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    r = describe_numeric(df).first()
    assert (r["count"], r.p25, r.p50, r.p75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    only_null = describe_numeric(spark.createDataFrame([(None,), (None,)], "x double")).first()
    assert only_null["count"] == 0 and only_null.mean is None and only_null.std is None
    assert describe_numeric(spark.createDataFrame([("a",)], "s string")).count() == 0


def test_to_records_keeps_nulls_and_refuses_repeats(spark):
    df = spark.createDataFrame([("é", None, Decimal("1.5000"))], "a string, b string, c decimal(28,4)")
    assert sinks.to_records(df).first().record == '{"a":"é","b":null,"c":1.5000}'
    with pytest.raises(ValueError):
        sinks.to_records(df.select("a", F.col("b").alias("a")))


def test_export_csv_one_file(spark, tmp_path):
    df = spark.createDataFrame([("a,b", " lead ", None, 'q"x'), ("line\nbreak", "x", "", "z")],
                               "w string, x string, y string, z string")
    path = sinks.export_csv(df, str(tmp_path), dt.datetime(2024, 1, 2, 3, 4, 5))
    assert path.endswith("query_results_20240102_030405.csv")
    files = [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")]
    assert files == ["query_results_20240102_030405.csv"]
    text = (tmp_path / files[0]).read_text()
    assert text == 'w,x,y,z\n"a,b", lead ,,"q""x"\n"line\nbreak",x,,z\n'


def test_scan_quarter_text(spark):
    df = spark.createDataFrame([(2023, 4), (2023, 3)], "src_year int, src_quarter int")
    assert parse_quarter("2023Q4") == (2023, 4)
    assert scan_quarter(df, "2023q4").count() == 1
    for bad in ("2023q5", "23q1", "2023-4"):
        with pytest.raises(ValueError):
            parse_quarter(bad)


def test_amendment_chains_with_cycle(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"),
            ("x", "y"), ("y", "z"), ("z", "x"), ("t", "x"), ("s", "s")]
    current = spark.createDataFrame(rows, "adsh string, amends_adsh string")
    got = {r.adsh: (r.root_adsh, r.depth) for r in submissions.resolve_amendment_chains(current).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0),
                   "x": ("x", None), "y": ("x", None), "z": ("x", None), "t": ("x", None), "s": ("s", None)}


def test_upsert_order_does_not_matter(spark):
    cols = "adsh string, cik bigint, name string, sic int, form string, period date, fy int, fp string, " \
           "filed date, accepted timestamp, amends_adsh string, src_year int, src_quarter int"
    t = dt.datetime(2023, 1, 1, 10)
    d = dt.date(2023, 1, 1)
    rows = [("a", 1, "Old", 1, "10-K", d, 2022, "FY", d, t, None, 2023, 1),
            ("a", 1, "New", 1, "10-K", d, 2022, "FY", d, t, None, 2023, 2),
            ("a", 1, "Alpha", 1, "10-K", d, 2022, "FY", d, t, None, 2023, 2),
            ("b", 2, "B", None, "10-Q", d, 2022, "Q1", d, t, None, 2023, 1),
            ("b", 2, "B", None, "10-Q", d, 2022, "Q1", d, t, None, 2023, 1)]
    whole = submissions.current_submissions(spark.createDataFrame(rows, cols))
    step = submissions.current_submissions(spark.createDataFrame(rows[3:], cols))
    for r in (rows[1], rows[0], rows[2]):
        step = submissions.merge_submissions(step, spark.createDataFrame([r], cols))
    assert sorted(whole.collect()) == sorted(step.collect())
    assert {r.adsh: r.name for r in whole.collect()} == {"a": "Alpha", "b": "B"}


def test_exact_percentiles_many_passes(spark, monkeypatch):
    """Forced narrowing passes give numpy's interpolated quantiles."""
    import random

    import numpy as np

    from filingmart.functions import stats

    monkeypatch.setattr(stats, "SELECT_GATHER", 40)
    rng = random.Random(7)
    rows = [("a", rng.choice([rng.gauss(0, 1e6), float(rng.randint(0, 3)), 2.0 ** rng.randint(-20, 40)]))
            for _ in range(3000)] + [("b", 5.0)] * 500 + [("c", 1.0), ("c", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in stats.exact_percentiles(df, ["g"], "x", [0.25, 0.5, 0.9]).collect()}
    assert set(got) == {"a", "b", "c"}
    for g, (n, *qs) in got.items():
        xs = np.array([x for k, x in rows if k == g and x is not None])
        assert n == len(xs)
        assert qs == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.9])), rel=1e-12)


def test_name_history_across_range_partitions(spark):
    """One busy company spread over many range partitions keeps its runs whole."""
    import random

    rng = random.Random(3)
    d0 = dt.date(2020, 1, 1)
    rows = []
    for i in range(400):
        cik = 1 if i % 4 else rng.randint(2, 6)
        name = rng.choice(["Acme", " Acme ", "ACME", "Beta"]) if cik == 1 else f"Co{cik}"
        rows.append((f"{i:05d}", cik, name, d0 + dt.timedelta(days=i // 3),
                     dt.datetime(2020, 1, 1, i % 24)))
    current = spark.createDataFrame(rows, "adsh string, cik bigint, name string, filed date, accepted timestamp")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = sorted(tuple(r) for r in submissions.company_name_history(current).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = []
    by_cik = {}
    for adsh, cik, name, filed, accepted in rows:
        by_cik.setdefault(cik, []).append((filed, accepted, adsh, name.strip()))
    for cik, filings in by_cik.items():
        filings.sort()
        periods = []
        for filed, _, _, name in filings:
            if periods and periods[-1][1] == name:
                periods[-1][2] += 1
            else:
                periods.append([filed, name, 1])
        for i, (start, name, n) in enumerate(periods):
            end = periods[i + 1][0] if i + 1 < len(periods) else None
            want.append((cik, start, name, end, n))
    assert got == sorted(want)


def test_salted_join_equals_plain_join(spark):
    from filingmart.operators import skew

    big = spark.createDataFrame([("h", i % 7) for i in range(500)] + [("h", 1)] * 50 + [("c", 1), (None, 2)],
                                "k string, v int")
    small = spark.createDataFrame([("h", "x"), ("h", "y"), ("c", "z"), (None, "n")], "k string, w string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_keys(counts, "k", "n", rows_per_split=40)
    assert hot.first()["_parts"] == 14
    for how in ("inner", "left"):
        got = skew.salted_join(big, small, "k", hot, how)
        want = big.join(small, "k", how)
        assert sorted(map(tuple, got.select("k", "v", "w").collect()), key=str) == \
            sorted(map(tuple, want.select("k", "v", "w").collect()), key=str)


def test_salted_join_anti_and_hot_quantiles(spark, monkeypatch):
    import numpy as np

    from filingmart.functions import stats
    from filingmart.operators import skew

    monkeypatch.setattr(skew, "ROWS_PER_SPLIT", 30)
    big = spark.createDataFrame([("h", i) for i in range(300)] + [("c", 1), (None, 2)], "k string, v int")
    small = spark.createDataFrame([("c",), (None,)], "k string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = skew.salted_join(big, small, "k", skew.hot_keys(counts, "k", "n"), "left_anti")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, big.join(small, "k", "left_anti").collect()), key=str)
    rows = [("h", float(i % 97)) for i in range(900)] + [("c", 2.0), ("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    q = {r.g: (r.q0, r.q1) for r in stats.exact_percentiles(df, ["g"], "x", [0.25, 0.75]).collect()}
    for g in ("h", "c"):
        xs = [x for k, x in rows if k == g]
        assert q[g] == pytest.approx(tuple(np.quantile(xs, [0.25, 0.75])))


@pytest.mark.parametrize("accuracy, room_is_enough", [(60, True), (100_000, True), (60, False)])
def test_quartiles_near_the_sketch_are_exact(spark, monkeypatch, accuracy, room_is_enough):
    import random

    import numpy as np

    from filingmart.functions import stats

    monkeypatch.setattr(stats, "APPROX_ACCURACY", accuracy)
    if not room_is_enough:  # a sketch that is wrong at first
        monkeypatch.setattr(stats.F, "percentile_approx", lambda x, around, _, real=F.percentile_approx: (
            real(x, [0.9] * len(around), 1000) if around[1] - around[0] < 0.5 else real(x, around, 1000)))
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1) * 10 ** rng.randint(0, 12), rng.choice([1, 1, 1, 2, 5]), None, "text", 7 if i % 900 == 0 else None)
            for i in range(4001)]
    df = spark.createDataFrame(rows, "wide double, ties int, empty double, name string, few long").repartition(5)
    found = {r.column_name: r for r in stats.describe_numeric(df).collect()}
    assert set(found) == {"wide", "ties", "empty", "few"}
    assert tuple(found["empty"])[1:] == (0,) + (None,) * 7
    for i, name in ((0, "wide"), (1, "ties"), (4, "few")):
        xs = [r[i] for r in rows if r[i] is not None]
        got = found[name]
        assert (got["count"], got.min, got.max) == (len(xs), min(xs), max(xs))
        assert [got.p25, got.p50, got.p75] == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.75])), rel=1e-12)
