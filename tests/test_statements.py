"""Statement comparisons, peers and the refresh from archives on hand-worked rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from filingmart import session
from filingmart.operators import facts, fundamentals, statements
from filingmart.plans import catalog, interactive, refresh
from filingmart.sources import archives
from filingmart.sources.tables import read_table
from tests.conftest import data_root

NUM = "adsh string, tag string, ddate date, qtrs int, uom string, segments string, coreg string, value decimal(28,4)"
DAY = dt.date(2023, 12, 31)


def test_filing_diff_finds_each_kind_of_change(spark):
    def row(adsh, tag, value, segments=None):
        return adsh, tag, DAY, 0, "USD", segments, None, None if value is None else Decimal(value)

    numbers = spark.createDataFrame([
        row("old", "Same", 1), row("new", "Same", 1), row("new", "Same", 1),
        row("old", "Moved", 1), row("old", "Moved", 2), row("new", "Moved", 3),
        row("old", "Gone", None), row("new", "Fresh", 5, "Axis=A;"), row("new", None, 9), row("lone", "Same", 4),
    ], NUM)
    current = spark.createDataFrame([("new", "old"), ("lone", "missing"), ("old", None), (None, "old")],
                                    "adsh string, amends_adsh string")
    got = {r.tag: (r.adsh, r.amends_adsh, r.segments, r.change, r.old_values, r.new_values)
           for r in statements.filing_diff(numbers, current).collect()}
    assert got == {
        "Moved": ("new", "old", None, "changed", [1, 2], [3]),
        "Gone": ("new", "old", None, "removed", [], None),
        "Fresh": ("new", "old", "Axis=A;", "added", None, [5]),
    }


def test_peers_share_ranks_and_medians(spark):
    series = spark.createDataFrame([(c, "Assets", DAY, 0, "USD", Decimal(v)) for c, v in
                                    ((1, 10), (2, 30), (3, 30), (4, 7), (5, 1))],
                                   "cik long, tag string, ddate date, qtrs int, uom string, value decimal(28,4)")
    filings = [(1, 100, 1), (1, 200, 2), (1, None, 3), (2, 200, 1), (3, 200, 1), (4, 100, 1), (5, None, 1)]
    current = spark.createDataFrame(
        [(f"f{i}", cik, sic, dt.date(2024, 1, day), dt.datetime(2024, 1, day)) for i, (cik, sic, day) in enumerate(filings)],
        "adsh string, cik long, sic int, filed date, accepted timestamp")
    got = {r.cik: (r.sic, r.n_companies, r.rank_no, r.median_value)
           for r in fundamentals.peer_benchmark(series, current).collect()}
    assert got == {1: (200, 3, 3, median([10, 30, 30])), 2: (200, 3, 1, 30.0), 3: (200, 3, 1, 30.0), 4: (100, 1, 1, 7.0)}


def test_refresh_from_archives_pairs_loaded_numbers_and_lines(spark, tmp_path):
    stored = read_table(spark, data_root("sf0.001"), "fsds_archives")
    got = Counter(tuple(r) for r in refresh.refresh_from_archives(spark, stored, str(tmp_path / "all")).collect())
    lines = archives.archive_lines(stored)
    num = archives.typed_rows(lines, "num.txt").select("adsh", "tag", "value").collect()
    shown = {}
    for r in archives.typed_rows(lines, "pre.txt").select("adsh", "tag", "stmt", "plabel").collect():
        if r.stmt in ("BS", "IS", "CF"):
            shown.setdefault((r.adsh, r.tag), []).append((r.stmt, r.plabel))
    want = Counter((n.adsh, n.tag, Decimal(-1) if n.value is None else n.value, *line)
                   for n in num if n.adsh is not None and n.tag is not None for line in shown.get((n.adsh, n.tag), ()))
    assert got == want and got
    assert refresh.published_table(spark, str(tmp_path / "all/warehouse"), "quality_report").count() == 21


def test_catalog_publishes_tables_views_and_their_new_rows(spark, tmp_path):
    stored = read_table(spark, data_root("sf0.001"), "fsds_archives")
    publish = lambda: {(r.namespace, r.name): (r.kind, r.n_rows)
                       for r in catalog.publish_query_catalog(spark, stored, str(tmp_path / "catalog")).collect()}
    got = publish()
    assert len(got) == 13 and sum(kind == "view" for kind, _ in got.values()) == 2
    lines = session.checkpoint(archives.archive_lines(stored))
    for name in catalog.TYPED_TABLES:
        texts = lines.where((F.col("member") == f"{name}.txt") & (F.col("line_no") > 1) & (F.col("line") != "")).count()
        assert got["raw_staging", f"raw_{name}"] == ("table", texts)
        assert got["fact_table_staging", name] == ("table", archives.typed_rows(lines, f"{name}.txt").count())
    assert got["fact_table_staging", "stg_num"][1] == got["fact_table_staging", "num"][1] > 0
    assert publish() == got
    spark.sql("INSERT INTO fact_table_staging.num SELECT * FROM fact_table_staging.num LIMIT 1")
    assert spark.table("fact_table_staging.stg_num").count() == got["fact_table_staging", "num"][1] + 1
    for name in catalog.TYPED_TABLES:
        assert interactive.run_template(spark, None, "RAW_STAGING", f"raw_{name}", "sample").count() == 10

    # a quarter that nobody had seen shows in tables and views as soon as it is loaded
    old = stored.orderBy("archive_path").limit(1).withColumns({"src_year": F.lit(1999), "src_quarter": F.lit(1)})
    archives.load_archives(spark, old, str(tmp_path / "catalog/archive_load"), quarter=(1999, 1))
    new = archives.typed_rows(archives.archive_lines(old), "num.txt").count()
    assert spark.table("fact_table_staging.num").where("src_year = 1999").count() == new > 0
    assert spark.table("fact_table_staging.stg_num").count() >= got["fact_table_staging", "num"][1] + new


def test_refresh_stores_the_cross_statement_mart_as_lists(spark, tmp_path):
    """Readers and the catalog view give the mart's rows; what is stored holds each fact once."""
    num, pre, sub = (read_table(spark, data_root("odd"), name).where("adsh like '%1'") for name in ("fs_num", "fs_pre", "fs_sub"))
    store = str(tmp_path / "warehouse")
    refresh.refresh_warehouse(spark, num, pre, sub, store, with_cross_statement=True, register=True)
    built = facts.statement_facts(num, pre)
    want = facts.cross_statement_size(num, pre).agg(F.sum("mart_rows")).first()[0]
    read = refresh.published_table(spark, store, "cross_statement_metrics")
    assert read.count() == want > built.count()
    assert read.exceptAll(facts.cross_statement_metrics(built, rows_per_slice=50)).isEmpty()
    assert spark.table(f"{interactive.FACT_TABLE_STAGING}.cross_statement_metrics").exceptAll(read).isEmpty()
    stored = refresh.published_table(spark, store, refresh.CROSS_STATEMENT_LISTS)
    assert stored.agg(F.sum(F.size("facts"))).first()[0] == built.count()
