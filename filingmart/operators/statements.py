"""Statements as filed, side by side, and what an amendment changed in them.

Numbers and lines are reduced per filing and tag before they meet, so repeated
deliveries cost one row in the joins and a filing spreads over its tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.operators.skew import hot_keys, salted_join
from filingmart.operators.submissions import current_submissions
from filingmart.sources.tables import read_table

STATEMENT_CODES = ("BS", "IS", "CF")
#: What identifies a reported fact within its filing; a missing part equals a missing part.
REPORTED_FACT = ["tag", "ddate", "qtrs", "uom", "segments", "coreg"]


def _whole_entity(num: DataFrame) -> DataFrame:
    """Numbers of the entity as a whole: no segments and no co-registrant."""
    return num.where(F.col("segments").isNull() & F.col("coreg").isNull())


def _greatest_first(column: Column) -> Column:
    return F.struct(column.isNull(), -column)


def statement_pivot(num: DataFrame, pre: DataFrame) -> DataFrame:
    """One row per filing and tag with its value on each of the three statements.

    The value is the filing's current number for the tag: latest period end,
    then longest period, then greatest value, then smallest unit.
    """
    numbers = _whole_entity(num).where(F.col("tag").isNotNull() & F.col("value").isNotNull())
    order = F.struct(_greatest_first(F.unix_date("ddate")), _greatest_first(F.col("qtrs")),
                     _greatest_first(F.col("value")), F.col("uom"))
    current = numbers.groupBy("adsh", "tag").agg(
        F.min_by(F.struct("ddate", "qtrs", "uom", "value"), order).alias("number"))
    shown = pre.where(F.col("stmt").isin(*STATEMENT_CODES)).groupBy("adsh", "tag").agg(
        *(F.bool_or(F.col("stmt") == code).alias(code) for code in STATEMENT_CODES))
    return current.join(shown, ["adsh", "tag"]).select(
        "adsh", "tag", "number.ddate", "number.qtrs", "number.uom",
        *(F.when(F.col(code), F.col("number.value")).alias(f"{code.lower()}_value") for code in STATEMENT_CODES))


def as_filed_statements(num: DataFrame, pre: DataFrame) -> DataFrame:
    """Every statement line with its values, one row per period and unit.

    Sorted by ``adsh``, ``report`` and ``line`` the rows read as the statements
    were filed.  Lines without numbers stay, with an empty period.
    """
    line = ["adsh", "report", "line", "stmt", "tag", "plabel"]
    period = ["ddate", "qtrs", "uom"]
    lines = pre.where(F.col("stmt").isin(*STATEMENT_CODES)).select(*line).distinct()
    values = _whole_entity(num).groupBy("adsh", "tag", *period).agg(F.max("value").alias("value"))
    return lines.join(values, ["adsh", "tag"], "left").select(*line, *period, "value")


def filing_diff(num: DataFrame, current: DataFrame) -> DataFrame:
    """Facts that an amendment adds to, removes from or changes in the filing it replaces.

    ``current`` holds one row per filing.  Both filings' numbers meet in one
    aggregation per pair and fact, so no join on the fact's optional parts is
    needed.  Pairs of which one filing has no numbers are left out.
    """
    numbers = num.where(F.col("tag").isNotNull()).select("adsh", *REPORTED_FACT, "value")
    per_filing = numbers.where(F.col("adsh").isNotNull()).groupBy("adsh").agg(F.count(F.lit(1)).alias("n"))
    pairs = current.where(F.col("amends_adsh").isNotNull()).select(
        F.col("adsh").alias("amendment"), F.col("amends_adsh").alias("amended"))
    for side in ("amendment", "amended"):
        pairs = pairs.join(per_filing.select(F.col("adsh").alias(side)), side, "left_semi")
    sides = pairs.select("amendment", "amended", F.inline(F.array(
        F.struct(F.col("amendment").alias("adsh"), F.lit(True).alias("is_new")),
        F.struct(F.col("amended").alias("adsh"), F.lit(False).alias("is_new")))))
    met = salted_join(numbers, sides, "adsh", hot_keys(per_filing, "adsh", "n"))

    def values(side: Column) -> Column:
        return F.when(F.bool_or(side), F.array_sort(F.collect_set(F.when(side, F.col("value")))))

    facts = met.groupBy("amendment", "amended", *REPORTED_FACT).agg(
        values(~F.col("is_new")).alias("old_values"), values(F.col("is_new")).alias("new_values"))
    change = (F.when(F.col("old_values").isNull(), "added").when(F.col("new_values").isNull(), "removed")
              .when(F.col("old_values") != F.col("new_values"), "changed"))
    return facts.withColumn("change", change).where("change is not null").select(
        F.col("amendment").alias("adsh"), F.col("amended").alias("amends_adsh"), *REPORTED_FACT,
        "change", "old_values", "new_values")


def statement_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_pivot(read_table(spark, root, "fs_num"), read_table(spark, root, "fs_pre"))


def as_filed_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return as_filed_statements(read_table(spark, root, "fs_num"), read_table(spark, root, "fs_pre"))


def filing_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Differences between amendments and the filings they replace, over the amendment tables."""
    return filing_diff(read_table(spark, root, "fs_amend_num"),
                       current_submissions(read_table(spark, root, "fs_amend_sub")))


STATEMENT_PIVOT_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY adsh, tag ORDER BY ddate DESC, qtrs DESC, value DESC, uom) AS rn
           FROM fs_num WHERE tag IS NOT NULL AND value IS NOT NULL AND segments IS NULL AND coreg IS NULL),
     p AS (SELECT adsh, tag, bool_or(stmt = 'BS') AS bs, bool_or(stmt = 'IS') AS inc, bool_or(stmt = 'CF') AS cf
           FROM fs_pre WHERE stmt IN ('BS', 'IS', 'CF') GROUP BY adsh, tag)
SELECT n.adsh, n.tag, n.ddate, n.qtrs, n.uom, CASE WHEN bs THEN value END AS bs_value,
       CASE WHEN inc THEN value END AS is_value, CASE WHEN cf THEN value END AS cf_value
FROM n JOIN p ON n.adsh = p.adsh AND n.tag = p.tag WHERE n.rn = 1
"""

AS_FILED_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT adsh, report, line, stmt, tag, plabel FROM fs_pre WHERE stmt IN ('BS', 'IS', 'CF')),
     n AS (SELECT adsh, tag, ddate, qtrs, uom, MAX(value) AS value FROM fs_num
           WHERE segments IS NULL AND coreg IS NULL GROUP BY ALL)
SELECT p.*, n.ddate, n.qtrs, n.uom, n.value FROM p LEFT JOIN n ON p.adsh = n.adsh AND p.tag = n.tag
"""
