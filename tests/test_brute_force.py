"""Jobs without reference SQL against plain-Python versions over the stored tables."""

import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from filingmart.operators import explore, profiling, submissions
from filingmart.plans import interactive
from filingmart.sources.tables import read_table
from tests.conftest import data_root

ROOTS = ["sf0.001", "odd"]


def current_rows(root):
    sql = f"""SELECT adsh, amends_adsh FROM (
                SELECT *, row_number() OVER (PARTITION BY adsh ORDER BY src_year DESC, src_quarter DESC,
                       accepted DESC, name) AS rn FROM read_parquet('{root}/fs_sub.parquet') WHERE adsh IS NOT NULL)
              WHERE rn = 1"""
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("name", ROOTS)
def test_amendment_chains(spark, name):
    root = data_root(name)
    parent = dict(current_rows(root))
    want = {}
    for start in parent:
        seen, node, depth = [start], start, 0
        while parent.get(node) is not None and parent[node] in parent:
            node = parent[node]
            depth += 1
            if node in seen:
                cycle = seen[seen.index(node):]
                want[start] = (min(cycle), None)
                break
            seen.append(node)
        else:
            want[start] = (node, depth)
    got = {r.adsh: (r.root_adsh, r.depth) for r in submissions.resolve_amendment_chains_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("name", ROOTS)
def test_label_variants(spark, name):
    root = data_root(name)
    rows = duckdb.sql(f"SELECT tag, plabel FROM read_parquet('{root}/fs_pre.parquet')").fetchall()
    per = defaultdict(list)
    for tag, label in rows:
        per[tag].append(label)
    norm = lambda s: " ".join(unicodedata.normalize("NFKC", s).split()).lower()
    want = {}
    for tag, labels in per.items():
        counts = Counter(norm(x) for x in labels if x is not None)
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0] if counts else None
        want[tag] = (len(labels), len({x for x in labels if x is not None}), len(counts), top)
    got = {r.tag: (r.n_lines, r.n_raw_labels, r.n_labels, r.top_label)
           for r in profiling.label_variants_per_tag_job(spark, root).collect()}
    assert got == want


def test_preview_and_sample_are_sub_multisets(spark):
    root = data_root("odd")
    table = Counter(tuple(r) for r in read_table(spark, root, "fs_sub").collect())
    for job, n in ((explore.preview_table_job, 100), (explore.sample_rows_job, 10)):
        got = Counter(tuple(r) for r in job(spark, root, table="fs_sub", n=n).collect())
        assert sum(got.values()) == min(n, sum(table.values()))
        assert not got - table


def test_run_sql_is_isolated_and_binds_values(spark):
    root = data_root("sf0.001")
    spark.range(1).createOrReplaceTempView("fs_sub")
    got = interactive.run_sql(spark, root, "SELECT COUNT(*) AS n FROM fs_sub WHERE name = :name",
                              args={"name": "x' OR '1'='1"}).first().n
    assert got == 0
    assert spark.table("fs_sub").count() == 1
    assert spark.catalog.currentDatabase() == "default"
    facts = interactive.run_sql(spark, root, "SELECT COUNT(*) AS n FROM fact_balance_sheet",
                                namespace="FACT_TABLE_STAGING").first().n
    assert facts > 0
    with pytest.raises(Exception):
        interactive.run_sql(spark, root, "SELECT * FROM no_such_table").collect()
    spark.catalog.dropTempView("fs_sub")


def test_templates(spark):
    root = data_root("sf0.001")
    assert interactive.run_template(spark, root, "RAW_STAGING", "fs_num", "preview").count() == 100
    assert interactive.run_template(spark, root, "RAW_STAGING", "fs_tag", "sample").count() == 10
    basic = interactive.run_template(spark, root, "FACT_TABLE_STAGING", "fact_cashflow", "basic_view")
    assert basic.columns == explore.COMPANY_COLUMNS
    search = interactive.run_template(spark, root, "FACT_TABLE_STAGING", "fact_cashflow", "company_search",
                                      text="INC", limit=5)
    assert search.count() <= 5
    with pytest.raises(ValueError):
        interactive.run_template(spark, root, "RAW_STAGING", "fs_num", "basic_view")


def test_catalog_namespaces(spark, tmp_path):
    from filingmart.plans import refresh
    from filingmart.sources.tables import read_table

    root = data_root("sf0.001")
    interactive.register_raw_namespace(spark, root)
    n = interactive.run_sql(spark, None, "SELECT COUNT(*) AS n FROM fs_num").first().n
    assert n == read_table(spark, root, "fs_num").count()
    num, pre, sub = (read_table(spark, root, t) for t in ("fs_num", "fs_pre", "fs_sub"))
    refresh.refresh_warehouse(spark, num, pre, sub, str(tmp_path / "wh"), register=True)
    got = interactive.run_sql(spark, None, "SELECT COUNT(*) AS n FROM fact_balance_sheet",
                              namespace="FACT_TABLE_STAGING").first().n
    assert got == interactive.run_sql(spark, root, "SELECT COUNT(*) AS n FROM fact_balance_sheet",
                                      namespace="FACT_TABLE_STAGING").first().n
    assert spark.catalog.currentDatabase() == "default"
