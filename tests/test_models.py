"""Staging, fact and mart models against reference SQL on the stored tables."""

import pytest

from filingmart.operators import facts, staging
from filingmart.operators.explore import COMPANY_FACTS_SQL, COMPANY_SEARCH_SQL, company_facts_job, company_search_job
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

ROOTS = ["sf0.001", "odd"]

CASES = [
    (staging.stg_num_job, staging.STG_NUM_SQL),
    (staging.stg_pre_job, staging.STG_PRE_SQL),
    (staging.stg_sub_job, staging.STG_SUB_SQL),
    (staging.filter_statement_job, staging.FILTER_STATEMENT_BS_SQL),
    (facts.fact_balance_sheet_job, facts.FACT_BALANCE_SHEET_SQL),
    (facts.fact_income_statement_job, facts.FACT_INCOME_STATEMENT_SQL),
    (facts.fact_cashflow_job, facts.FACT_CASHFLOW_SQL),
    (facts.filing_total_job, facts.FILING_TOTAL_SQL),
    (facts.share_of_total_job, facts.SHARE_OF_TOTAL_SQL),
    (facts.cross_statement_size_job, facts.CROSS_STATEMENT_SIZE_SQL),
    (facts.build_statement_facts_job, facts.BUILD_STATEMENT_FACTS_SQL),
    (company_facts_job, COMPANY_FACTS_SQL),
    (company_search_job, COMPANY_SEARCH_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_reference_sql(spark, root, job, sql):
    path = data_root(root)
    assert_same_rows(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("root", ["sf0.001"])
def test_cross_statement_metrics_equals_plain_joins(spark, root):
    """Salted slices give exactly the rows of the two plain left joins."""
    from pyspark.sql import functions as F
    from filingmart.sources.tables import read_table
    path = data_root(root)
    f = facts.statement_facts(read_table(spark, path, "fs_num"), read_table(spark, path, "fs_pre"))
    b = f.where(F.col("stmt") == "BS").select("adsh", F.col("tag").alias("balance_sheet_tag"),
                                              F.col("value").alias("balance_sheet_value"))
    i = f.where(F.col("stmt") == "IS").select("adsh", F.col("tag").alias("income_stmt_tag"),
                                              F.col("value").alias("income_stmt_value"))
    c = f.where(F.col("stmt") == "CF").select("adsh", F.col("tag").alias("cashflow_tag"),
                                              F.col("value").alias("cashflow_value"))
    brute = b.join(i, "adsh", "left").join(c, "adsh", "left")
    sliced = facts.cross_statement_metrics(f, rows_per_slice=5000)
    assert sliced.count() == brute.count()
    assert sliced.exceptAll(brute).isEmpty()
    assert brute.exceptAll(sliced).isEmpty()


def test_cross_statement_metrics_fingerprint(spark):
    path = data_root("sf0.001")
    from pyspark.sql import functions as F
    mart = facts.cross_statement_metrics_job(spark, path)
    got = mart.groupBy("adsh").agg(F.count(F.lit(1)), F.sum("balance_sheet_value"), F.sum("income_stmt_value"),
                                  F.sum("cashflow_value"), F.count("income_stmt_tag"), F.count("cashflow_tag"))
    sql = f"""SELECT adsh, COUNT(*), SUM(balance_sheet_value), SUM(income_stmt_value), SUM(cashflow_value),
                     COUNT(income_stmt_tag), COUNT(cashflow_tag)
              FROM ({facts.CROSS_STATEMENT_METRICS_SQL}) GROUP BY adsh"""
    assert_same_rows(got, duck(path), sql)


def test_share_of_filing_sums_to_100(spark):
    path = data_root("sf0.001")
    from pyspark.sql import functions as F
    mart = facts.share_of_total_job(spark, path)
    sums = (mart.where(F.col("total_value") != 0).groupBy("adsh")
            .agg(F.sum("percentage_of_total").alias("s")).collect())
    assert sums and all(abs(r.s - 100.0) < 1e-6 for r in sums)
