"""Statement facts and the marts built on them.

A fact pairs every staged number with every presentation line of the same
filing and tag on one statement (BS, IS or CF).  Versions, periods and units
are not part of the pairing, so repeated rows on either side multiply.

Scale notes.  The fact join shuffles both sides on ``(adsh, tag)``; a
filing with a very large share of all rows still spreads over its many
tags, and a single (filing, tag) pair with very many numbers is split over
several tasks with its lines copied to each (``operators.skew``).  Filing
totals come from per-(filing, tag) aggregates and are joined back to the
facts instead of a window over the filing, so no filing has to fit in one
task.  The cross-statement mart grows as b x i x c per filing, so it is stored
as short lists of facts and paired when read: its storage and its joins grow
with the facts, and one huge filing is paired by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import schemas, session
from filingmart.operators.skew import crowded_keys, hot_keys, salted_join
from filingmart.operators.staging import stg_num
from filingmart.sources import versions
from filingmart.sources.sinks import write_table
from filingmart.sources.tables import read_table

STATEMENTS = {"BS": "fact_balance_sheet", "IS": "fact_income_statement", "CF": "fact_cashflow"}

# Rows of the cross-statement mart that one combination of three lists gives, about.
MART_ROWS_PER_SLICE = 1_000_000

# The cross-statement mart from its lists of facts: lists of one filing meet first,
# then every task unfolds the combinations it was dealt.
PAIRED_LISTS = """
SELECT adsh, balance_sheet_tag, balance_sheet_value, income_stmt_tag, income_stmt_value, cashflow_tag, cashflow_value
FROM (SELECT /*+ REPARTITION({tasks}) */ b.adsh, b.facts AS balance, i.facts AS income, c.facts AS cash
      FROM {lists} b
      LEFT JOIN {lists} i ON i.adsh = b.adsh AND i.stmt = 'IS'
      LEFT JOIN {lists} c ON c.adsh = b.adsh AND c.stmt = 'CF'
      WHERE b.stmt = 'BS')
LATERAL VIEW inline(balance) AS balance_sheet_tag, balance_sheet_value
LATERAL VIEW OUTER inline(income) AS income_stmt_tag, income_stmt_value
LATERAL VIEW OUTER inline(cash) AS cashflow_tag, cashflow_value
"""


def statement_facts(num: DataFrame, pre: DataFrame, codes=("BS", "IS", "CF"), carried=()) -> DataFrame:
    """Facts of the given statements in one join; ``stmt`` tells them apart.

    ``carried`` names further columns of the lines that their facts keep.
    """
    numbers = stg_num(num).select("adsh", "tag", "value")
    lines = pre.where(F.col("stmt").isin(list(codes))).select("adsh", "tag", "stmt", "plabel", *carried)
    return salted_join(numbers, lines, ["adsh", "tag"], crowded_keys(numbers, ["adsh", "tag"])).select(*schemas.FACT_COLUMNS, *carried)


def fact_table(num: DataFrame, pre: DataFrame, code: str, carried=()) -> DataFrame:
    """Facts of one statement code: ``BS``, ``IS`` or ``CF``."""
    return statement_facts(num, pre, (code,), carried)


def fact_balance_sheet(num: DataFrame, pre: DataFrame) -> DataFrame:
    return fact_table(num, pre, "BS")


def fact_income_statement(num: DataFrame, pre: DataFrame) -> DataFrame:
    return fact_table(num, pre, "IS")


def fact_cashflow(num: DataFrame, pre: DataFrame) -> DataFrame:
    return fact_table(num, pre, "CF")


def filing_totals(num: DataFrame, pre: DataFrame, code: str = "BS") -> DataFrame:
    """Per filing, the sum of its fact values on one statement, without building facts.

    A filing's total is the sum over tags of (sum of the tag's staged values)
    x (number of the tag's lines on the statement), so both sides are reduced
    to per-(filing, tag) aggregates first and only those are joined.
    """
    sums = stg_num(num).groupBy("adsh", "tag").agg(F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_k"))
    lines = pre.where(F.col("stmt") == F.lit(code)).groupBy("adsh", "tag").agg(F.count(F.lit(1)).alias("_c"))
    return sums.join(lines, ["adsh", "tag"], "inner").groupBy("adsh").agg(
        F.sum(F.col("_s") * F.col("_c")).cast(schemas.TOTAL_TYPE).alias("total_value"),
        F.sum(F.col("_k") * F.col("_c")).alias("n_facts"))


def filing_total(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Each fact with ``total_value``, the exact sum of its filing's values.

    ``totals`` (one row per filing, with its fact count ``n_facts``) may
    come from :func:`filing_totals`; otherwise it is aggregated from
    ``facts``.  It is joined back on ``adsh`` rather than computed by a
    window, and filings with very many facts are split over several tasks
    (:func:`salted_join`), so a huge filing is never one task.
    """
    if totals is None:
        totals = facts.groupBy("adsh").agg(F.sum("value").cast(schemas.TOTAL_TYPE).alias("total_value"),
                                           F.count(F.lit(1)).alias("n_facts"))
    hot = hot_keys(totals, "adsh", "n_facts")
    joined = salted_join(facts, totals.select("adsh", "total_value"), "adsh", hot)
    return joined.select(*schemas.FACT_COLUMNS, "total_value")


def share_of_total(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Each fact's percentage of its filing's total; NULL when the total is 0."""
    with_total = filing_total(facts, totals)
    total = F.col("total_value").cast("double")
    pct = F.when(F.col("total_value") == 0, F.lit(None).cast("double")).otherwise(
        F.col("value").cast("double") / total * F.lit(100.0) + F.lit(0.0))
    return with_total.withColumn("percentage_of_total", pct)


def statement_counts(num: DataFrame, pre: DataFrame) -> DataFrame:
    """Per filing, the fact rows each statement gives, without building facts.

    A fact count is the sum over tags of numbers x lines, so both sides are
    first reduced to per-(filing, tag) counts by partial aggregation.
    """
    numbers = num.where(F.col("adsh").isNotNull() & F.col("tag").isNotNull()) \
        .groupBy("adsh", "tag").agg(F.count(F.lit(1)).alias("n_num"))
    lines = pre.where(F.col("stmt").isin("BS", "IS", "CF")) \
        .groupBy("adsh", "tag").agg(
            F.count_if(F.col("stmt") == "BS").alias("n_bs"),
            F.count_if(F.col("stmt") == "IS").alias("n_is"),
            F.count_if(F.col("stmt") == "CF").alias("n_cf"))
    paired = numbers.join(lines, ["adsh", "tag"], "inner")
    return paired.groupBy("adsh").agg(
        F.sum(F.col("n_num") * F.col("n_bs")).cast("bigint").alias("bs_rows"),
        F.sum(F.col("n_num") * F.col("n_is")).cast("bigint").alias("is_rows"),
        F.sum(F.col("n_num") * F.col("n_cf")).cast("bigint").alias("cf_rows"),
    ).where((F.col("bs_rows") + F.col("is_rows") + F.col("cf_rows")) > 0)


def _mart_rows(b, i, c):
    dec = T.DecimalType(38, 0)
    return F.when(b == 0, F.lit(0).cast(dec)).otherwise(
        b.cast(dec) * F.greatest(i, F.lit(1)).cast(dec) * F.greatest(c, F.lit(1)).cast(dec)
    ).cast(dec)


def cross_statement_size(num: DataFrame, pre: DataFrame) -> DataFrame:
    """Per filing: fact counts of the three statements and the mart's size."""
    counts = statement_counts(num, pre)
    return counts.select(
        "adsh", "bs_rows", "is_rows", "cf_rows",
        _mart_rows(F.col("bs_rows"), F.col("is_rows"), F.col("cf_rows")).alias("mart_rows"))


def statement_lists(facts: DataFrame, rows_per_slice: int = MART_ROWS_PER_SLICE) -> DataFrame:
    """The facts of each filing and statement as lists: ``adsh, stmt, facts``.

    Lists are short enough that one of each statement together give about
    ``rows_per_slice`` rows of the cross-statement mart.  Every fact is in one list,
    repeated facts as often as they occur.
    """
    length = max(1, round(rows_per_slice ** (1 / 3)))
    # The row id is fixed by the checkpoint, so a recomputed task puts every
    # fact in the same list again.
    facts = session.checkpoint(facts.select("adsh", "stmt", "tag", "value")).withColumn("_rid", F.monotonically_increasing_id())
    sizes = facts.groupBy("adsh", "stmt").agg(F.count(F.lit(1)).alias("_n"))
    sized = salted_join(facts, sizes, ["adsh", "stmt"], hot_keys(sizes, ["adsh", "stmt"], "_n"))
    number = F.pmod(F.xxhash64("_rid"), F.ceil(F.col("_n") / F.lit(length)))
    return sized.groupBy("adsh", "stmt", number.alias("_list")).agg(
        F.collect_list(F.struct("tag", "value")).alias("facts")).drop("_list")


def _pairing_tasks(spark: SparkSession) -> int:
    """Several tasks for each core or shuffle partition, because combinations give different numbers of rows."""
    return 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def pair_lists(lists: DataFrame) -> DataFrame:
    """The cross-statement mart's rows from its stored lists (:func:`statement_lists`)."""
    spark = lists.sparkSession
    return spark.sql(PAIRED_LISTS, lists=lists, tasks=_pairing_tasks(spark))


def register_cross_statement_view(spark: SparkSession, namespace: str, lists: str) -> None:
    """Publish the mart as a catalog view over the registered table of its lists."""
    paired = PAIRED_LISTS.format(lists=f"{namespace}.{lists}", tasks=_pairing_tasks(spark))
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.cross_statement_metrics AS {paired}")


def cross_statement_metrics(facts: DataFrame, rows_per_slice: int = MART_ROWS_PER_SLICE) -> DataFrame:
    """Each balance-sheet fact beside every income and cash-flow fact of its filing.

    ``facts`` holds the three statements (``stmt`` BS, IS, CF).  A filing gives
    b x max(i,1) x max(c,1) rows.
    """
    return pair_lists(session.checkpoint(statement_lists(facts, rows_per_slice)))


def build_statement_facts(num: DataFrame, pre: DataFrame, out_root: str) -> DataFrame:
    """Build the three fact tables with one join and write each in full.

    The join runs once and its rows are written partitioned by ``stmt``;
    each fact table is then written from its own partition, which the
    reader prunes, so every fact row is joined once and read once.
    Returns the union of the written tables.
    """
    spark = num.sparkSession
    staged = f"{out_root}/_statement_facts"
    statement_facts(num, pre).write.mode("overwrite").partitionBy("stmt").parquet(staged)
    joined = spark.read.schema(_fact_schema_stmt_last()).parquet(staged)
    written = [write_table(joined.where(F.col("stmt") == code).select(*schemas.FACT_COLUMNS),
                           f"{out_root}/{name}")
               for code, name in STATEMENTS.items()]
    result = written[0]
    for other in written[1:]:
        result = result.unionByName(other)
    return result


def _fact_schema_stmt_last() -> T.StructType:
    fields = [f for f in schemas.FACT.fields if f.name != "stmt"]
    return T.StructType(fields + [T.StructField("stmt", T.StringType())])


def _base(spark: SparkSession, root: str):
    return read_table(spark, root, "fs_num"), read_table(spark, root, "fs_pre")


def fact_balance_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_balance_sheet(*_base(spark, root))


def fact_income_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_income_statement(*_base(spark, root))


def fact_cashflow_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_cashflow(*_base(spark, root))


def build_statement_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return build_statement_facts(*_base(spark, root), session.warehouse_root(spark, root))


def filing_total_job(spark: SparkSession, root: str) -> DataFrame:
    num, pre = _base(spark, root)
    return filing_total(fact_balance_sheet(num, pre), filing_totals(num, pre))


def share_of_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Share-of-total mart, written as a table replaced in full."""
    num, pre = _base(spark, root)
    mart = share_of_total(fact_balance_sheet(num, pre), filing_totals(num, pre))
    return write_table(mart, session.table_path(spark, root, "share_of_total"))


def cross_statement_size_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_statement_size(*_base(spark, root))


def cross_statement_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-statement mart: its lists are written as a table replaced in full and paired when read."""
    store = session.table_path(spark, root, "cross_statement_mart")
    lists = versions.write(statement_lists(statement_facts(*_base(spark, root))), store, "lists")
    published = versions.publish_tables(spark, store, {"lists": lists})
    return pair_lists(versions.read(spark, store, published.tables["lists"]))


# Reference SQL (DuckDB, over views named like the stored tables) used by the
# tests to check the operators above.
_FACT_SQL = """
SELECT n.adsh, n.tag, COALESCE(n.value, CAST(-1 AS DECIMAL(28,4))) AS value, p.stmt, p.plabel
FROM fs_num n JOIN fs_pre p ON n.adsh = p.adsh AND n.tag = p.tag
WHERE p.stmt = '{code}'
"""
FACT_BALANCE_SHEET_SQL = _FACT_SQL.format(code="BS")
FACT_INCOME_STATEMENT_SQL = _FACT_SQL.format(code="IS")
FACT_CASHFLOW_SQL = _FACT_SQL.format(code="CF")

BUILD_STATEMENT_FACTS_SQL = """
SELECT n.adsh, n.tag, COALESCE(n.value, CAST(-1 AS DECIMAL(28,4))) AS value, p.stmt, p.plabel
FROM fs_num n JOIN fs_pre p ON n.adsh = p.adsh AND n.tag = p.tag
WHERE p.stmt IN ('BS', 'IS', 'CF')
"""

FILING_TOTAL_SQL = f"""
WITH f AS ({FACT_BALANCE_SHEET_SQL})
SELECT adsh, tag, value, stmt, plabel,
       CAST(SUM(value) OVER (PARTITION BY adsh) AS DECIMAL(38,4)) AS total_value
FROM f
"""

SHARE_OF_TOTAL_SQL = f"""
WITH t AS ({FILING_TOTAL_SQL})
SELECT *, CASE WHEN total_value = 0 THEN NULL
               ELSE CAST(value AS DOUBLE) / CAST(total_value AS DOUBLE) * 100.0 + 0.0 END
          AS percentage_of_total
FROM t
"""

_COUNTS_SQL = f"""
WITH f AS ({BUILD_STATEMENT_FACTS_SQL})
SELECT adsh,
       CAST(COUNT(*) FILTER (WHERE stmt = 'BS') AS BIGINT) AS bs_rows,
       CAST(COUNT(*) FILTER (WHERE stmt = 'IS') AS BIGINT) AS is_rows,
       CAST(COUNT(*) FILTER (WHERE stmt = 'CF') AS BIGINT) AS cf_rows
FROM f GROUP BY adsh
"""

CROSS_STATEMENT_SIZE_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT adsh, bs_rows, is_rows, cf_rows,
       CAST(CASE WHEN bs_rows = 0 THEN 0
                 ELSE CAST(bs_rows AS DECIMAL(38,0)) * GREATEST(is_rows, 1) * GREATEST(cf_rows, 1)
            END AS DECIMAL(38,0)) AS mart_rows
FROM c
"""

CROSS_STATEMENT_METRICS_SQL = f"""
WITH f AS ({BUILD_STATEMENT_FACTS_SQL}),
     b AS (SELECT adsh, tag, value FROM f WHERE stmt = 'BS'),
     i AS (SELECT adsh, tag, value FROM f WHERE stmt = 'IS'),
     c AS (SELECT adsh, tag, value FROM f WHERE stmt = 'CF')
SELECT b.adsh, b.tag AS balance_sheet_tag, b.value AS balance_sheet_value,
       i.tag AS income_stmt_tag, i.value AS income_stmt_value,
       c.tag AS cashflow_tag, c.value AS cashflow_value
FROM b LEFT JOIN i ON b.adsh = i.adsh LEFT JOIN c ON b.adsh = c.adsh
"""
