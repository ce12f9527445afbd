"""Fundamental analysis on company time series: ratios, and standing among peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart.operators.submissions import current_submissions
from filingmart.operators.timeseries import COMPANY_METRIC_TIMESERIES_SQL, company_metric_timeseries
from filingmart.sources.tables import read_table

#: Each ratio's numerator and denominator.
RATIOS = {
    "gross_margin": ("GrossProfit", "Revenues"),
    "net_margin": ("NetIncome", "Revenues"),
    "return_on_assets": ("NetIncome", "Assets"),
    "debt_ratio": ("Liabilities", "Assets"),
}
#: Balances, which are known at a date; the other metrics cover one to four quarters.
BALANCES = ("Assets", "Liabilities")
RATIO_TAGS = sorted({tag for pair in RATIOS.values() for tag in pair})


def fundamental_ratios(series: DataFrame) -> DataFrame:
    """Margins, return on assets and debt ratio per company, period end and unit.

    ``series`` has one value per company, tag, period and unit.  The few values
    of one period end form a map, from which all ratios are taken at once.
    Returns are not annualised; a ratio over 0 is NULL.
    """
    held = series.where(F.col("tag").isin(RATIO_TAGS) & F.col("qtrs").between(0, 4)).groupBy("cik", "ddate", "uom").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "tag", "qtrs"), "value"))).alias("held"))

    def value(tag: str, quarters: int):
        return F.try_element_at("held", F.lit(f"{tag} {0 if tag in BALANCES else quarters}"))

    ratios = [F.struct(F.lit(quarters).alias("qtrs"), F.lit(name).alias("ratio"),
                       value(top, quarters).alias("numerator"), value(bottom, quarters).alias("denominator"))
              for name, (top, bottom) in RATIOS.items()
              for quarters in ((0,) if top in BALANCES else (1, 2, 3, 4))]
    quotient = F.when(F.col("denominator") != 0, F.col("numerator").cast("double") / F.col("denominator").cast("double"))
    return (held.select("cik", "ddate", "uom", F.inline(F.array(*ratios)))
            .where("numerator is not null and denominator is not null")
            .select("cik", "ddate", "qtrs", "uom", "ratio", "numerator", "denominator", quotient.alias("ratio_value")))


def with_industry(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of companies with the ``sic`` of the company's latest filing that names one; others drop out."""
    latest = F.struct("filed", "accepted", "adsh")
    industry = current.where("sic is not null").groupBy("cik").agg(F.max_by("sic", latest).alias("sic"))
    return rows.drop("sic").join(industry, "cik")


def company_peers(num: DataFrame, current: DataFrame) -> DataFrame:
    """:func:`peer_benchmark` of all numbers, with the industries put on the filings.

    There are far fewer filings than facts, so the facts need no shuffle for their industry.
    """
    return peer_benchmark(company_metric_timeseries(num, with_industry(current, current), ["sic"]), current)


def peer_benchmark(series: DataFrame, current: DataFrame) -> DataFrame:
    """Rank and industry median of every company value among companies of its industry.

    Series that have a ``sic`` keep it, others get it from :func:`with_industry`.  A group of
    peers holds at most one row per company, so the windows stay small however
    many numbers are reported.
    """
    peers = Window.partitionBy("sic", "tag", "ddate", "qtrs", "uom")
    return (series if "sic" in series.columns else with_industry(series, current)).select(
        "cik", "tag", "ddate", "qtrs", "uom", "sic", "value",
        F.count(F.lit(1)).over(peers).alias("n_companies"),
        F.rank().over(peers.orderBy(F.desc("value"))).cast("long").alias("rank_no"),
        F.median(F.col("value").cast("double")).over(peers).alias("median_value"))


def fundamental_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    numbers = read_table(spark, root, "fs_num").where(F.col("tag").isin(RATIO_TAGS))
    return fundamental_ratios(company_metric_timeseries(numbers, current_submissions(read_table(spark, root, "fs_sub"))))


def peer_benchmark_job(spark: SparkSession, root: str) -> DataFrame:
    return company_peers(read_table(spark, root, "fs_num"), current_submissions(read_table(spark, root, "fs_sub")))


FUNDAMENTAL_RATIOS_SQL = f"""
WITH s AS ({COMPANY_METRIC_TIMESERIES_SQL}),
     r(ratio, top, bottom) AS (VALUES ('gross_margin', 'GrossProfit', 'Revenues'), ('net_margin', 'NetIncome', 'Revenues'),
                               ('return_on_assets', 'NetIncome', 'Assets'), ('debt_ratio', 'Liabilities', 'Assets'))
SELECT a.cik, a.ddate, a.qtrs, a.uom, r.ratio, a.value AS numerator, b.value AS denominator,
       CASE WHEN b.value <> 0 THEN CAST(a.value AS DOUBLE) / CAST(b.value AS DOUBLE) END AS ratio_value
FROM r JOIN s a ON a.tag = r.top JOIN s b ON b.tag = r.bottom AND a.cik = b.cik AND a.ddate = b.ddate AND a.uom = b.uom
WHERE CASE WHEN r.top = 'Liabilities' THEN a.qtrs = 0 ELSE a.qtrs BETWEEN 1 AND 4 END
  AND CASE WHEN r.bottom = 'Assets' THEN b.qtrs = 0 ELSE b.qtrs = a.qtrs END
"""
