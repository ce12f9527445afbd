"""Company metric time series taken from the latest filing reporting each fact.

Numbers are first joined to the current submissions for the company key and
filing order and dealt out by company fact.  There they are reduced per filing
(the filing's largest value) and then per company fact with
``max_by``/``min_by``, without another shuffle.  The period arithmetic of the derived series (fourth
quarter, trailing twelve months) is done with equi-joins on computed month
keys, never with a range join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import session
from filingmart.operators.skew import hot_keys, salted_join
from filingmart.operators.submissions import current_submissions
from filingmart.sources import versions
from filingmart.sources.tables import read_table

FACT_KEY = ["cik", "tag", "ddate", "qtrs", "uom"]


def per_filing_values(num: DataFrame, current: DataFrame, carried=()) -> DataFrame:
    """One row per (filing, tag, ddate, qtrs, uom): the filing's largest value.

    ``nth`` is the filing's place among its company's filings by filed, accepted and
    adsh; it travels with every fact in their stead.  ``carried`` names further columns
    of the filings that their facts keep.

    Only whole-entity numbers (no segments, no co-registrant) with a tag and
    a value count; filings without a current submission drop out.  Filings
    with very many facts are split over several tasks for the join.  The rows come
    dealt out by company fact (``FACT_KEY``), as all that is done with them needs.
    """
    whole = num.where(F.col("tag").isNotNull() & F.col("value").isNotNull()
                      & F.col("segments").isNull() & F.col("coreg").isNull()).select(
        "adsh", "uom", "value", "qtrs", "ddate", "tag")
    in_order = Window.partitionBy("cik").orderBy("filed", "accepted", "adsh")
    filings = current.select("adsh", "cik", *carried, F.row_number().over(in_order).alias("nth"))
    # The tag, whose length varies, comes last: the rest of all rows then looks alike and is compressed better.
    # Numbers per filing bound its fact count and decide which filings are split.
    per_filing = whole.groupBy("adsh").agg(F.count(F.lit(1)).alias("_n"))
    facts = salted_join(whole, filings, "adsh", hot_keys(per_filing, "adsh", "_n")).select(
        "adsh", "uom", "value", "qtrs", "ddate", "cik", "nth", *carried, "tag")
    return facts.repartition(*FACT_KEY).groupBy(*FACT_KEY, "adsh", "nth", *carried).agg(F.max("value").alias("value"))


def company_metric_timeseries(num: DataFrame, current: DataFrame, carried=()) -> DataFrame:
    """One value per (cik, tag, ddate, qtrs, uom) from the latest reporting filing.

    ``carried`` names further columns of the filings, the same in all filings of a company,
    that its series keep.
    """
    values = per_filing_values(num, current, carried)
    series = values.groupBy(*FACT_KEY).agg(
        F.max_by(F.struct("value", "adsh"), "nth").alias("latest"),
        F.count(F.lit(1)).alias("n_filings"), *(F.max(c).alias(c) for c in carried))
    return series.select(*FACT_KEY, "latest.value", "latest.adsh",
                         F.col("n_filings").cast("bigint").alias("n_filings"), *carried)


def restated_values(num: DataFrame, current: DataFrame) -> DataFrame:
    """Company facts whose filings report at least two distinct values."""
    values = per_filing_values(num, current)
    grouped = values.groupBy(*FACT_KEY).agg(
        F.min_by(F.struct("adsh", "value"), "nth").alias("first"),
        F.max_by(F.struct("adsh", "value"), "nth").alias("latest"),
        F.count_distinct("value").alias("n_values"))
    return grouped.where(F.col("n_values") >= 2).select(
        *FACT_KEY, F.col("first.adsh").alias("first_adsh"), F.col("first.value").alias("first_value"),
        F.col("latest.adsh").alias("latest_adsh"), F.col("latest.value").alias("latest_value"),
        F.col("n_values").cast("bigint").alias("n_values"))


def point_in_time_facts(num: DataFrame, current: DataFrame) -> DataFrame:
    """Every company fact with the periods during which each of its values was the known one.

    On a day with filings a fact takes the value of the day's last one.  Days that
    repeat the known value add no row; a value that returns after another does.
    ``known_until`` is the day the next value became known, NULL for the latest.
    A fact has one row per day on which a filing reports it, so the windows stay small.
    """
    days = per_filing_values(num, current, ["filed"]).groupBy(*FACT_KEY, "filed").agg(
        F.max_by(F.struct("value", "adsh"), "nth").alias("last"))
    by_day = Window.partitionBy(*FACT_KEY).orderBy("filed")
    changes = days.withColumn("before", F.lag("last.value").over(by_day)).where("before is null or before <> last.value")
    return changes.select(*FACT_KEY, F.col("filed").alias("known_from"), F.lead("filed").over(by_day).alias("known_until"),
                          "last.value", "last.adsh")


def known_on(history: DataFrame, day: _dt.date) -> DataFrame:
    """The facts as they were known at the end of ``day``: at most one row for each."""
    return history.where((F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day))))


def quarter_over_quarter_change(series: DataFrame) -> DataFrame:
    """Instant values against the previous reported period of the same series."""
    w = Window.partitionBy("cik", "tag", "uom").orderBy("ddate")
    inst = series.where(F.col("qtrs") == 0)
    out = inst.select("cik", "tag", "uom", "ddate", "value",
                      F.lag("ddate").over(w).alias("prev_ddate"),
                      F.lag("value").over(w).alias("prev_value"))
    change = (F.col("value") - F.col("prev_value")).cast(T.DecimalType(29, 4))
    pct = F.when((F.col("prev_value") == 0) | F.col("prev_value").isNull(), F.lit(None).cast("double")) \
        .otherwise(change.cast("double") / F.abs(F.col("prev_value").cast("double")) * F.lit(100.0))
    return out.select("cik", "tag", "uom", "ddate", "value", "prev_ddate", "prev_value",
                      change.alias("change"), pct.alias("pct_change"))


def derive_fourth_quarter(series: DataFrame) -> DataFrame:
    """Fourth quarter = annual value minus the nine-month value ending 3 months earlier."""
    annual = series.where(F.col("qtrs") == 4).select(
        "cik", "tag", "uom", "ddate", F.col("value").alias("annual_value"),
        F.last_day(F.add_months("ddate", -3)).alias("_ytd_date"))
    ytd = series.where(F.col("qtrs") == 3).select(
        "cik", "tag", "uom", F.col("ddate").alias("_ytd_date"), F.col("value").alias("ytd_value"))
    joined = annual.join(ytd, ["cik", "tag", "uom", "_ytd_date"], "inner")
    return joined.select("cik", "tag", "uom", "ddate", "annual_value", "ytd_value",
                         (F.col("annual_value") - F.col("ytd_value")).cast(T.DecimalType(29, 4)).alias("q4_value"))


def _month_index(col):
    return F.year(col) * 12 + F.month(col) - 1


def trailing_twelve_months(series: DataFrame) -> DataFrame:
    """Sum of four single-quarter values ending at D, at month ends 3, 6, 9 months back.

    Each month-end quarter value is sent to the three months it can complete
    (3, 6 and 9 months later) and summed there in one aggregation; a row at D
    keeps its sum when all three earlier quarters arrived.
    """
    quarters = series.where(F.col("qtrs") == 1).select("cik", "tag", "uom", "ddate", "value")
    earlier = (quarters.where(F.col("ddate") == F.last_day("ddate"))
               .select("cik", "tag", "uom", "value",
                       F.explode(F.array(*[_month_index("ddate") + F.lit(k) for k in (3, 6, 9)])).alias("_m")))
    sums = earlier.groupBy("cik", "tag", "uom", "_m").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_sum")).where(F.col("_n") == 3)
    current = quarters.withColumn("_m", _month_index("ddate"))
    joined = current.join(sums, ["cik", "tag", "uom", "_m"], "inner")
    return joined.select("cik", "tag", "uom", "ddate",
                         (F.col("value") + F.col("_sum")).cast(T.DecimalType(30, 4)).alias("ttm_value"))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return company_metric_timeseries(read_table(spark, root, "fs_num"),
                                     current_submissions(read_table(spark, root, "fs_sub")))


def company_metric_timeseries_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root)


def restated_values_job(spark: SparkSession, root: str) -> DataFrame:
    return restated_values(read_table(spark, root, "fs_num"),
                           current_submissions(read_table(spark, root, "fs_sub")))


def point_in_time_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of all company facts, written as a new version of its table."""
    store = session.table_path(spark, root, "point_in_time_facts")
    history = point_in_time_facts(read_table(spark, root, "fs_num"), current_submissions(read_table(spark, root, "fs_sub")))
    published = versions.publish_tables(spark, store, {"history": versions.write(history, store, "history")})
    return versions.read(spark, store, published.tables["history"])


def quarter_over_quarter_change_job(spark: SparkSession, root: str) -> DataFrame:
    return quarter_over_quarter_change(_series(spark, root))


def derive_fourth_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_fourth_quarter(_series(spark, root))


def trailing_twelve_months_job(spark: SparkSession, root: str) -> DataFrame:
    return trailing_twelve_months(_series(spark, root))


_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY adsh ORDER BY src_year DESC, src_quarter DESC,
                               accepted DESC, name ASC, cik, sic, form, period, fy, fp, filed, amends_adsh) AS rn
  FROM fs_sub WHERE adsh IS NOT NULL) WHERE rn = 1
"""

_VALUES_SQL = f"""
SELECT v.*, c.cik, c.filed, c.accepted FROM (
  SELECT adsh, tag, ddate, qtrs, uom, MAX(value) AS value FROM fs_num
  WHERE tag IS NOT NULL AND value IS NOT NULL AND segments IS NULL AND coreg IS NULL
  GROUP BY ALL) v JOIN ({_CURRENT_SQL}) c ON v.adsh = c.adsh
"""

COMPANY_METRIC_TIMESERIES_SQL = f"""
SELECT cik, tag, ddate, qtrs, uom, arg_max(value, (filed, accepted, adsh)) AS value,
       arg_max(adsh, (filed, accepted, adsh)) AS adsh, CAST(COUNT(*) AS BIGINT) AS n_filings
FROM ({_VALUES_SQL}) GROUP BY cik, tag, ddate, qtrs, uom
"""

RESTATED_VALUES_SQL = f"""
SELECT cik, tag, ddate, qtrs, uom,
       arg_min(adsh, (filed, accepted, adsh)) AS first_adsh, arg_min(value, (filed, accepted, adsh)) AS first_value,
       arg_max(adsh, (filed, accepted, adsh)) AS latest_adsh, arg_max(value, (filed, accepted, adsh)) AS latest_value,
       CAST(COUNT(DISTINCT value) AS BIGINT) AS n_values
FROM ({_VALUES_SQL}) GROUP BY cik, tag, ddate, qtrs, uom HAVING COUNT(DISTINCT value) >= 2
"""

POINT_IN_TIME_FACTS_SQL = f"""
WITH d AS (SELECT cik, tag, ddate, qtrs, uom, filed, arg_max(value, (accepted, adsh)) AS value, arg_max(adsh, (accepted, adsh)) AS adsh
           FROM ({_VALUES_SQL}) GROUP BY cik, tag, ddate, qtrs, uom, filed),
     c AS (SELECT *, lag(value) OVER (PARTITION BY cik, tag, ddate, qtrs, uom ORDER BY filed) AS before FROM d)
SELECT cik, tag, ddate, qtrs, uom, filed AS known_from,
       lead(filed) OVER (PARTITION BY cik, tag, ddate, qtrs, uom ORDER BY filed) AS known_until, value, adsh
FROM c WHERE before IS NULL OR before <> value
"""

QUARTER_OVER_QUARTER_CHANGE_SQL = f"""
WITH s AS ({COMPANY_METRIC_TIMESERIES_SQL}),
     l AS (SELECT cik, tag, uom, ddate, value,
                  lag(ddate) OVER (PARTITION BY cik, tag, uom ORDER BY ddate) AS prev_ddate,
                  lag(value) OVER (PARTITION BY cik, tag, uom ORDER BY ddate) AS prev_value
           FROM s WHERE qtrs = 0)
SELECT *, CAST(value - prev_value AS DECIMAL(29,4)) AS change,
       CASE WHEN prev_value = 0 OR prev_value IS NULL THEN NULL
            ELSE CAST(value - prev_value AS DOUBLE) / abs(CAST(prev_value AS DOUBLE)) * 100.0 END AS pct_change
FROM l
"""

DERIVE_FOURTH_QUARTER_SQL = f"""
WITH s AS ({COMPANY_METRIC_TIMESERIES_SQL})
SELECT a.cik, a.tag, a.uom, a.ddate, a.value AS annual_value, y.value AS ytd_value,
       CAST(a.value - y.value AS DECIMAL(29,4)) AS q4_value
FROM s a JOIN s y ON a.cik = y.cik AND a.tag = y.tag AND a.uom = y.uom
 AND y.ddate = last_day(a.ddate - INTERVAL 3 MONTH)
WHERE a.qtrs = 4 AND y.qtrs = 3
"""

TRAILING_TWELVE_MONTHS_SQL = f"""
WITH s AS (SELECT * FROM ({COMPANY_METRIC_TIMESERIES_SQL}) WHERE qtrs = 1)
SELECT d.cik, d.tag, d.uom, d.ddate, CAST(d.value + a.value + b.value + c.value AS DECIMAL(30,4)) AS ttm_value
FROM s d
JOIN s a ON a.cik = d.cik AND a.tag = d.tag AND a.uom = d.uom AND a.ddate = last_day(d.ddate - INTERVAL 3 MONTH)
JOIN s b ON b.cik = d.cik AND b.tag = d.tag AND b.uom = d.uom AND b.ddate = last_day(d.ddate - INTERVAL 6 MONTH)
JOIN s c ON c.cik = d.cik AND c.tag = d.tag AND c.uom = d.uom AND c.ddate = last_day(d.ddate - INTERVAL 9 MONTH)
"""
