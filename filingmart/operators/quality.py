"""Data-quality checks run after a build.

A check returns its violating rows and passes when it returns none.  The
quality report runs every declared check and gives one row per check with
its failure count; it is assembled from one aggregation per table, so each
staged or fact table is scanned a small, fixed number of times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import schemas, session
from filingmart.operators.facts import statement_facts
from filingmart.operators.staging import stg_num, stg_pre, stg_sub
from filingmart.sources.tables import read_table

ACCEPTED_QTRS = [0, 1, 2, 3, 4]
# Buckets of rows that two tables are compared by.
VERIFY_BUCKETS = 1 << 16

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

# The declared checks, in the order they are reported: (table, column, check).
DECLARED_CHECKS = [
    ("stg_num", "adsh", "not_null"),
    ("stg_num", "tag", "not_null"),
    ("stg_num", "value", "not_null"),
    ("stg_pre", "adsh", "not_null"),
    ("stg_pre", "tag", "not_null"),
    ("fact_balance_sheet", "adsh", "not_null"),
    ("fact_balance_sheet", "value", "not_null"),
    ("fact_balance_sheet", "tag", "not_null"),
    ("fact_income_statement", "adsh", "not_null"),
    ("fact_income_statement", "value", "not_null"),
    ("fact_cashflow", "adsh", "not_null"),
    ("fact_cashflow", "value", "not_null"),
    ("stg_sub", "adsh", "not_null"),
    ("stg_sub", "cik", "not_null"),
    ("stg_sub", "sic", "not_null"),
    ("stg_num", "adsh", "unique"),
    ("stg_sub", "adsh", "unique"),
    ("fact_balance_sheet", "adsh", "unique"),
    ("stg_num", "qtrs", "accepted_values"),
    ("stg_sub", "sic", "column_exists"),
    ("stg_num", "adsh", "relationship"),
]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns unchanged."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with ``row_count``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Values outside ``values`` with their row counts; NULL passes."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(values))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row (the key) per child row whose key has no parent row.

    Repeated rows stay repeated.  A NULL key matches nothing and is an orphan.
    A key with very many rows is split over tasks by the adaptive skew join,
    since its rows only need to meet one parent row.
    """
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.select(key).join(parents, key, "left_anti")


def check_column_exists(spark: SparkSession, df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row saying whether ``df`` has a column named ``column`` (any case)."""
    present = any(f.name.lower() == column.lower() for f in df.schema.fields)
    schema = "table_name string, column_name string, present boolean"
    return spark.createDataFrame([(table_name, column, present)], schema)


def quality_report(num_staged: DataFrame, pre_staged: DataFrame, sub_staged: DataFrame,
                   facts: DataFrame) -> DataFrame:
    """The 21 declared checks over staged and fact tables, one row per check.

    ``facts`` holds the three fact tables together, told apart by ``stmt``
    (BS, IS, CF).  ``failures`` counts the rows a check returns (keys for
    uniqueness, distinct values for accepted values, 1 for a missing column)
    and ``passed`` is ``failures = 0``.

    Each table is aggregated once: the not-null counts and the accepted
    values of the numbers in one pass, the numbers' per-filing counts once
    for both the uniqueness and the relationship check, and the three fact
    tables' not-null counts in one pass over the facts.
    """
    spark = num_staged.sparkSession
    nulls = lambda c, cond=None: F.count_if(F.col(c).isNull() & (cond if cond is not None else F.lit(True)))
    bad_qtrs = F.when(~F.col("qtrs").isin(ACCEPTED_QTRS), F.col("qtrs"))
    num_pass = num_staged.agg(nulls("adsh").alias("a"), nulls("tag").alias("t"), nulls("value").alias("v"),
                              F.count_distinct(bad_qtrs).alias("q"))
    pre_pass = pre_staged.agg(nulls("adsh").alias("a"), nulls("tag").alias("t"))
    sub_pass = sub_staged.agg(nulls("adsh").alias("a"), nulls("cik").alias("c"), nulls("sic").alias("s"))
    is_ = lambda code: F.col("stmt") == code
    fact_pass = facts.agg(*[nulls(c, is_(code)).alias(f"{code}_{c}")
                            for code, cols in (("BS", ("adsh", "value", "tag")), ("IS", ("adsh", "value")),
                                               ("CF", ("adsh", "value")))
                            for c in cols])
    per_filing = num_staged.groupBy("adsh").agg(F.count(F.lit(1)).alias("_n"))
    num_unique = per_filing.where(F.col("adsh").isNotNull() & (F.col("_n") > 1)).agg(F.count(F.lit(1)).alias("x"))
    parents = sub_staged.select("adsh").where(F.col("adsh").isNotNull()).distinct()
    orphans = per_filing.join(parents, "adsh", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("x"))
    sub_unique = check_unique(sub_staged, "adsh").agg(F.count(F.lit(1)).alias("x"))
    bs_unique = check_unique(facts.where(is_("BS")), "adsh").agg(F.count(F.lit(1)).alias("x"))
    has_sic = any(f.name.lower() == "sic" for f in sub_staged.schema.fields)

    def rows(df: DataFrame, spec: list[tuple[str, str, str, str]]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                     F.col(src).cast("bigint").alias("failures")) for t, c, k, src in spec])).alias("r")).select("r.*")

    parts = [
        rows(num_pass, [("stg_num", "adsh", "not_null", "a"), ("stg_num", "tag", "not_null", "t"),
                        ("stg_num", "value", "not_null", "v"), ("stg_num", "qtrs", "accepted_values", "q")]),
        rows(pre_pass, [("stg_pre", "adsh", "not_null", "a"), ("stg_pre", "tag", "not_null", "t")]),
        rows(sub_pass, [("stg_sub", "adsh", "not_null", "a"), ("stg_sub", "cik", "not_null", "c"),
                        ("stg_sub", "sic", "not_null", "s")]),
        rows(fact_pass, [(name, c, "not_null", f"{code}_{c}")
                         for code, name, cols in (("BS", "fact_balance_sheet", ("adsh", "value", "tag")),
                                                  ("IS", "fact_income_statement", ("adsh", "value")),
                                                  ("CF", "fact_cashflow", ("adsh", "value")))
                         for c in cols]),
        rows(num_unique, [("stg_num", "adsh", "unique", "x")]),
        rows(sub_unique, [("stg_sub", "adsh", "unique", "x")]),
        rows(bs_unique, [("fact_balance_sheet", "adsh", "unique", "x")]),
        rows(orphans, [("stg_num", "adsh", "relationship", "x")]),
        spark.createDataFrame([("stg_sub", "sic", "column_exists", 0 if has_sic else 1)],
                              "table_name string, column_name string, check_name string, failures bigint"),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    num, pre, sub = (read_table(spark, root, n) for n in ("fs_num", "fs_pre", "fs_sub"))
    return quality_report(stg_num(num), stg_pre(pre), stg_sub(sub), statement_facts(num, pre))


def _digests(df: DataFrame) -> list[Column]:
    """Two 64-bit digests of a row; rows are taken for equal when both are."""
    marked = [part for c in df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(seed), *marked) for seed in (1, 2)]


def _row_sums(df: DataFrame, side: int) -> DataFrame:
    """Per bucket of rows, their number and two sums of row digests, which do not depend on order."""
    sums = [F.sum(digest.cast("decimal(20,0)")) for digest in _digests(df)]
    return df.groupBy(_bucket(df).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"), F.struct(*sums).alias("_sums")) \
        .withColumn("_side", F.lit(side))


def _bucket(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(VERIFY_BUCKETS))


def verify_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts of both sides and the rows each lacks, as multisets.

    Rows fall into buckets by their hash, and both sides' buckets are compared by
    number of rows and sums of digests.  Only rows of buckets that differ are then
    counted one by one, by their digests, so no whole row is shuffled.  NULLs equal NULLs.
    """
    target = target.select(*[F.col(f"`{c}`") for c in source.columns])
    kinds = source.union(target).schema  # digests of equal values are equal only within one type
    source, target = (df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in kinds]) for df in (source, target))
    buckets = _row_sums(source, 0).unionByName(_row_sums(target, 1)).groupBy("_bucket").agg(
        F.sum(F.when(F.col("_side") == 0, F.col("_n"))).alias("source_rows"),
        F.sum(F.when(F.col("_side") == 1, F.col("_n"))).alias("target_rows"),
        ((F.count(F.lit(1)) < 2) | (F.min(F.struct("_n", "_sums")) != F.max(F.struct("_n", "_sums")))).alias("_differs"))
    buckets = session.checkpoint(buckets)  # at most VERIFY_BUCKETS rows
    differing = F.broadcast(buckets.where("_differs").select("_bucket"))
    marked = [df.select(_bucket(df).alias("_bucket"), *(d.alias(f"_digest{k}") for k, d in enumerate(_digests(df))), F.lit(n).alias("_n"))
              .join(differing, "_bucket", "left_semi") for df, n in ((source, 1), (target, -1))]
    rows = marked[0].unionByName(marked[1]).groupBy("_digest0", "_digest1").agg(F.sum("_n").alias("_lacking")).select(
        F.lit(0).alias("source_rows"), F.lit(0).alias("target_rows"),
        F.greatest("_lacking", F.lit(0)).alias("missing_in_target"), F.greatest(-F.col("_lacking"), F.lit(0)).alias("missing_in_source"))
    totals = buckets.select("source_rows", "target_rows", F.lit(0).alias("missing_in_target"), F.lit(0).alias("missing_in_source"))
    return totals.unionByName(rows).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in totals.columns])


def check_not_null_job(spark: SparkSession, root: str, table: str = "fs_num", column: str = "value") -> DataFrame:
    return check_not_null(read_table(spark, root, table), column)


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(stg_sub(read_table(spark, root, "fs_sub")), "adsh")


def check_accepted_qtrs_job(spark: SparkSession, root: str) -> DataFrame:
    return check_accepted_values(stg_num(read_table(spark, root, "fs_num")), "qtrs", ACCEPTED_QTRS)


def check_orphan_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return check_relationship(stg_num(read_table(spark, root, "fs_num")),
                              read_table(spark, root, "fs_sub"), "adsh")


def check_column_exists_job(spark: SparkSession, root: str) -> DataFrame:
    return check_column_exists(spark, stg_sub(read_table(spark, root, "fs_sub")), "stg_sub", "sic")


def verify_load_job(spark: SparkSession, root: str) -> DataFrame:
    num = read_table(spark, root, "fs_num")
    return verify_load(num.select(*schemas.NUM_COLUMNS), stg_num(num))


CHECK_NOT_NULL_SQL = "SELECT * FROM fs_num WHERE value IS NULL"

CHECK_UNIQUE_SQL = """
SELECT adsh, COUNT(*) AS row_count FROM fs_sub WHERE adsh IS NOT NULL
GROUP BY adsh HAVING COUNT(*) > 1
"""

CHECK_ACCEPTED_QTRS_SQL = """
SELECT qtrs, COUNT(*) AS row_count FROM fs_num
WHERE qtrs IS NOT NULL AND qtrs NOT IN (0, 1, 2, 3, 4) GROUP BY qtrs
"""

CHECK_ORPHAN_NUMBERS_SQL = """
SELECT n.adsh FROM fs_num n
WHERE n.adsh IS NULL OR NOT EXISTS (SELECT 1 FROM fs_sub s WHERE s.adsh = n.adsh)
"""

CHECK_COLUMN_EXISTS_SQL = """
SELECT 'stg_sub' AS table_name, 'sic' AS column_name,
       EXISTS (SELECT 1 FROM (DESCRIBE fs_sub) WHERE lower(column_name) = 'sic') AS present
"""

VERIFY_LOAD_SQL = """
WITH s AS (SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, COUNT(*) AS n
           FROM fs_num GROUP BY ALL),
     t AS (SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg,
                  COALESCE(value, CAST(-1 AS DECIMAL(28,4))) AS value, COALESCE(footnote, 'nan') AS footnote,
                  COUNT(*) AS n
           FROM fs_num GROUP BY ALL),
     j AS (SELECT COALESCE(s.n, 0) AS sn, COALESCE(t.n, 0) AS tn FROM s FULL OUTER JOIN t
           ON s.adsh IS NOT DISTINCT FROM t.adsh AND s.tag IS NOT DISTINCT FROM t.tag
          AND s.version IS NOT DISTINCT FROM t.version AND s.ddate IS NOT DISTINCT FROM t.ddate
          AND s.qtrs IS NOT DISTINCT FROM t.qtrs AND s.uom IS NOT DISTINCT FROM t.uom
          AND s.segments IS NOT DISTINCT FROM t.segments AND s.coreg IS NOT DISTINCT FROM t.coreg
          AND s.value IS NOT DISTINCT FROM t.value AND s.footnote IS NOT DISTINCT FROM t.footnote)
SELECT CAST(SUM(sn) AS BIGINT) AS source_rows, CAST(SUM(tn) AS BIGINT) AS target_rows,
       CAST(SUM(GREATEST(sn - tn, 0)) AS BIGINT) AS missing_in_target,
       CAST(SUM(GREATEST(tn - sn, 0)) AS BIGINT) AS missing_in_source
FROM j
"""

QUALITY_REPORT_SQL = """
WITH sn AS (SELECT adsh, tag, COALESCE(value, CAST(-1 AS DECIMAL(28,4))) AS value, qtrs FROM fs_num),
     f AS (SELECT n.adsh, n.tag, n.value, p.stmt FROM sn n JOIN fs_pre p ON n.adsh = p.adsh AND n.tag = p.tag
           WHERE p.stmt IN ('BS', 'IS', 'CF')),
     checks AS (
  SELECT 'stg_num' t, 'adsh' c, 'not_null' k, (SELECT COUNT(*) FROM sn WHERE adsh IS NULL) n
  UNION ALL SELECT 'stg_num', 'tag', 'not_null', (SELECT COUNT(*) FROM sn WHERE tag IS NULL)
  UNION ALL SELECT 'stg_num', 'value', 'not_null', (SELECT COUNT(*) FROM sn WHERE value IS NULL)
  UNION ALL SELECT 'stg_pre', 'adsh', 'not_null', (SELECT COUNT(*) FROM fs_pre WHERE adsh IS NULL)
  UNION ALL SELECT 'stg_pre', 'tag', 'not_null', (SELECT COUNT(*) FROM fs_pre WHERE tag IS NULL)
  UNION ALL SELECT 'fact_balance_sheet', 'adsh', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'BS' AND adsh IS NULL)
  UNION ALL SELECT 'fact_balance_sheet', 'value', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'BS' AND value IS NULL)
  UNION ALL SELECT 'fact_balance_sheet', 'tag', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'BS' AND tag IS NULL)
  UNION ALL SELECT 'fact_income_statement', 'adsh', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'IS' AND adsh IS NULL)
  UNION ALL SELECT 'fact_income_statement', 'value', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'IS' AND value IS NULL)
  UNION ALL SELECT 'fact_cashflow', 'adsh', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'CF' AND adsh IS NULL)
  UNION ALL SELECT 'fact_cashflow', 'value', 'not_null', (SELECT COUNT(*) FROM f WHERE stmt = 'CF' AND value IS NULL)
  UNION ALL SELECT 'stg_sub', 'adsh', 'not_null', (SELECT COUNT(*) FROM fs_sub WHERE adsh IS NULL)
  UNION ALL SELECT 'stg_sub', 'cik', 'not_null', (SELECT COUNT(*) FROM fs_sub WHERE cik IS NULL)
  UNION ALL SELECT 'stg_sub', 'sic', 'not_null', (SELECT COUNT(*) FROM fs_sub WHERE sic IS NULL)
  UNION ALL SELECT 'stg_num', 'adsh', 'unique',
      (SELECT COUNT(*) FROM (SELECT adsh FROM sn WHERE adsh IS NOT NULL GROUP BY adsh HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_sub', 'adsh', 'unique',
      (SELECT COUNT(*) FROM (SELECT adsh FROM fs_sub WHERE adsh IS NOT NULL GROUP BY adsh HAVING COUNT(*) > 1))
  UNION ALL SELECT 'fact_balance_sheet', 'adsh', 'unique',
      (SELECT COUNT(*) FROM (SELECT adsh FROM f WHERE stmt = 'BS' AND adsh IS NOT NULL GROUP BY adsh HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_num', 'qtrs', 'accepted_values',
      (SELECT COUNT(DISTINCT qtrs) FROM sn WHERE qtrs NOT IN (0, 1, 2, 3, 4))
  UNION ALL SELECT 'stg_sub', 'sic', 'column_exists', 0
  UNION ALL SELECT 'stg_num', 'adsh', 'relationship',
      (SELECT COUNT(*) FROM sn WHERE adsh IS NULL OR adsh NOT IN (SELECT adsh FROM fs_sub WHERE adsh IS NOT NULL))
)
SELECT t AS table_name, c AS column_name, k AS check_name, CAST(n AS BIGINT) AS failures, n = 0 AS passed
FROM checks
"""
