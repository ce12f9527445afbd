"""The analyst's views: company facts and search, previews, counts, statistics.

Company queries join a fact table to the filing dimension on ``adsh``.  The
search filter is applied to the filing dimension before the join, and the
text is matched as a literal substring after lower-casing both sides, so
``%``, ``_`` and quotes are ordinary characters and nothing is spliced into
SQL.  Limits are unordered: any ``n`` rows of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import session
from filingmart.functions.stats import describe_numeric, describe_numeric_approx
from filingmart.operators.facts import fact_table, filing_totals, share_of_total
from filingmart.operators.skew import hot_keys, salted_join
from filingmart.sources import sinks
from filingmart.sources.tables import read_table

DEFAULT_SEARCH = "APPLE"
# Filings that a search filters the number and line tables by.
FILTER_FILINGS = 1_000_000
COMPANY_COLUMNS = ["company_name", "tag", "value", "stmt", "plabel"]


def with_company(rows: DataFrame, sub: DataFrame, per_filing: DataFrame | None = None) -> DataFrame:
    """Rows of filings with the ``company_name`` of each of their submission rows.

    ``per_filing`` (``adsh``, ``n``: rows per filing) decides which filings are split
    over several tasks for the join; when it is not given it is counted from ``rows``.
    """
    companies = sub.select("adsh", F.col("name").alias("company_name"))
    if per_filing is None:
        per_filing = rows.groupBy("adsh").agg(F.count(F.lit(1)).alias("n"))
    return salted_join(rows, companies, "adsh", hot_keys(per_filing, "adsh", "n"))


def company_facts(fact: DataFrame, sub: DataFrame, limit: int | None = None,
                  per_filing: DataFrame | None = None) -> DataFrame:
    """Facts labelled with their filing company's name.

    Facts built from lines that :func:`with_company` labelled have the name already
    and are not joined again.  ``per_filing`` is passed on to it for other facts.
    """
    named = fact if "company_name" in fact.columns else with_company(fact, sub, per_filing)
    result = named.select(*COMPANY_COLUMNS)
    return result.limit(int(limit)) if limit is not None else result


def matching_filings(sub: DataFrame, text: str | None) -> DataFrame:
    return sub.where(F.lower(F.col("name")).contains(F.lower(F.lit(text if text else DEFAULT_SEARCH))))


def search_statement(num: DataFrame, pre: DataFrame, sub: DataFrame, statement: str, text: str | None = DEFAULT_SEARCH,
                     limit: int | None = None) -> DataFrame:
    """:func:`company_search` over facts that are only built for the matching filings.

    Up to ``FILTER_FILINGS`` filings are sent to all tasks, which drop other filings'
    numbers and lines as they read them, before any shuffle.  More match too much of the
    tables for that to pay, and all facts are built.
    """
    filings = session.checkpoint(matching_filings(sub, text).select("adsh").distinct())
    if filings.count() <= FILTER_FILINGS:
        num, pre = (df.join(F.broadcast(filings), "adsh", "left_semi") for df in (num, pre))
    return company_search(fact_table(num, pre, statement), sub, text, limit)


def company_search(fact: DataFrame, sub: DataFrame, text: str | None = DEFAULT_SEARCH,
                   limit: int | None = None) -> DataFrame:
    """Facts of companies whose name contains ``text``, ignoring case.

    The name filter runs on the filing dimension first, so the join meets
    only the matching filings; that side is small and is broadcast at run
    time, or split by adaptive execution when it is not.
    """
    companies = matching_filings(sub, text).select("adsh", F.col("name").alias("company_name"))
    result = fact.join(companies, "adsh", "inner").select(*COMPANY_COLUMNS)
    return result.limit(int(limit)) if limit is not None else result


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows with all columns, in no particular order."""
    return df.limit(int(n))


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows, in no particular order; not a random sample."""
    return df.limit(int(n))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def company_statement(num: DataFrame, pre: DataFrame, sub: DataFrame, statement: str, limit: int | None = None) -> DataFrame:
    """:func:`company_facts` of one statement, with the names put on its lines.

    A statement has far fewer lines than facts, so the facts need no shuffle of their own.
    """
    lines = with_company(pre.where(F.col("stmt") == statement).select("adsh", "tag", "stmt", "plabel"), sub)
    return company_facts(fact_table(num, lines, statement, ["company_name"]), sub, limit)


def company_facts_job(spark: SparkSession, root: str, statement: str = "BS",
                      limit: int | None = None) -> DataFrame:
    num, pre, sub = (read_table(spark, root, name) for name in ("fs_num", "fs_pre", "fs_sub"))
    return company_statement(num, pre, sub, statement, limit)


def company_search_job(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH,
                       statement: str = "BS", limit: int | None = None) -> DataFrame:
    num, pre, sub = (read_table(spark, root, name) for name in ("fs_num", "fs_pre", "fs_sub"))
    return search_statement(num, pre, sub, statement, text, limit)


def preview_table_job(spark: SparkSession, root: str, table: str = "fs_num", n: int = 100) -> DataFrame:
    return preview(read_table(spark, root, table), n)


def sample_rows_job(spark: SparkSession, root: str, table: str = "fs_sub", n: int = 10) -> DataFrame:
    return sample_rows(read_table(spark, root, table), n)


def row_count_job(spark: SparkSession, root: str, table: str = "fs_num") -> DataFrame:
    return row_count(read_table(spark, root, table))


def _share_mart(spark: SparkSession, root: str) -> DataFrame:
    num, pre = read_table(spark, root, "fs_num"), read_table(spark, root, "fs_pre")
    return share_of_total(fact_table(num, pre, "BS"), filing_totals(num, pre))


def describe_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric(_share_mart(spark, root))


def describe_numeric_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric_approx(_share_mart(spark, root))


def export_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the default company search as one CSV file and read it back."""
    result = company_search_job(spark, root)
    path = sinks.export_csv(result, session.table_path(spark, root, "exports"))
    return sinks.read_csv_export(spark, path, COMPANY_COLUMNS)


def to_records_job(spark: SparkSession, root: str) -> DataFrame:
    return sinks.to_records(company_facts_job(spark, root))


_BS_FACT = """
SELECT n.adsh, n.tag, COALESCE(n.value, CAST(-1 AS DECIMAL(28,4))) AS value, p.stmt, p.plabel
FROM fs_num n JOIN fs_pre p ON n.adsh = p.adsh AND n.tag = p.tag WHERE p.stmt = 'BS'
"""

COMPANY_FACTS_SQL = f"""
SELECT s.name AS company_name, f.tag, f.value, f.stmt, f.plabel
FROM ({_BS_FACT}) f JOIN fs_sub s ON f.adsh = s.adsh
"""

COMPANY_SEARCH_SQL = f"""
SELECT s.name AS company_name, f.tag, f.value, f.stmt, f.plabel
FROM ({_BS_FACT}) f JOIN fs_sub s ON f.adsh = s.adsh
WHERE contains(lower(s.name), lower('APPLE'))
"""

ROW_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM fs_num"

DESCRIBE_NUMERIC_SQL = f"""
WITH f AS ({_BS_FACT}),
     t AS (SELECT *, SUM(value) OVER (PARTITION BY adsh) AS total_value FROM f),
     m AS (SELECT CAST(value AS DOUBLE) AS value, CAST(total_value AS DOUBLE) AS total_value,
                  CASE WHEN total_value = 0 THEN NULL
                       ELSE CAST(value AS DOUBLE) / CAST(total_value AS DOUBLE) * 100.0 + 0.0 END
                  AS percentage_of_total FROM t),
     u AS (UNPIVOT m ON value, total_value, percentage_of_total INTO NAME column_name VALUE x)
SELECT column_name, CAST(COUNT(x) AS BIGINT) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std,
       MIN(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM u GROUP BY column_name
"""
