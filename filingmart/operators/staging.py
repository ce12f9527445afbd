"""Staging models: the typed base tables projected for the fact builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import schemas
from filingmart.sources.tables import read_table

MISSING_VALUE = -1      # a NULL value is staged as -1
MISSING_FOOTNOTE = "nan"  # a NULL footnote is staged as the text 'nan'


def stg_num(num: DataFrame) -> DataFrame:
    """The ten number columns, NULL value as -1 and NULL footnote as 'nan'."""
    return num.select(
        "adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg",
        F.coalesce(F.col("value"), F.lit(MISSING_VALUE).cast(schemas.VALUE_TYPE)).alias("value"),
        F.coalesce(F.col("footnote"), F.lit(MISSING_FOOTNOTE)).alias("footnote"),
    )


def stg_pre(pre: DataFrame) -> DataFrame:
    """The seven presentation columns, unfiltered and not deduplicated."""
    return pre.select(*schemas.PRE_COLUMNS)


def stg_sub(sub: DataFrame) -> DataFrame:
    """Filing dimension: accession number, company key, name, industry code."""
    return sub.select(*schemas.SUB_COLUMNS)


def filter_statement(pre: DataFrame, code: str = "BS") -> DataFrame:
    """Presentation lines whose statement code is exactly ``code``."""
    return stg_pre(pre).where(F.col("stmt") == F.lit(code))


def stg_num_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_num(read_table(spark, root, "fs_num"))


def stg_pre_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_pre(read_table(spark, root, "fs_pre"))


def stg_sub_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_sub(read_table(spark, root, "fs_sub"))


def filter_statement_job(spark: SparkSession, root: str, code: str = "BS") -> DataFrame:
    return filter_statement(read_table(spark, root, "fs_pre"), code)


STG_NUM_SQL = """
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg,
       COALESCE(value, CAST(-1 AS DECIMAL(28,4))) AS value,
       COALESCE(footnote, 'nan') AS footnote
FROM fs_num
"""

STG_PRE_SQL = "SELECT adsh, report, line, stmt, tag, version, plabel FROM fs_pre"

STG_SUB_SQL = "SELECT adsh, cik, name, sic FROM fs_sub"

FILTER_STATEMENT_BS_SQL = """
SELECT adsh, report, line, stmt, tag, version, plabel FROM fs_pre WHERE stmt = 'BS'
"""
