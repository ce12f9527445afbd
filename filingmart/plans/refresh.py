"""End-to-end refresh: stage, build facts and marts, validate, publish.

The three fact tables come from one join, the share mart is computed from the
written balance-sheet facts, and the 21 declared checks run on the built tables
before anything is published.  All tables of a run then become one new version of
the warehouse, so readers switch to a complete build at once, earlier builds stay
readable, and a failed run never shows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import schemas, session
from filingmart.operators.facts import (STATEMENTS, pair_lists, register_cross_statement_view, share_of_total,
                                        statement_facts, statement_lists)
from filingmart.operators.quality import quality_report
from filingmart.operators.staging import stg_num, stg_pre, stg_sub
from filingmart.plans.interactive import FACT_TABLE_STAGING
from filingmart.plans.warehouse import store_facts
from filingmart.sources import versions
from filingmart.sources.archives import NAMESPACES, load_archives, loaded_table
from filingmart.sources.tables import read_table

log = logging.getLogger(__name__)

#: Stored lists of facts from which the cross-statement mart is paired when read.
CROSS_STATEMENT_LISTS = "cross_statement_lists"


def refresh_warehouse(spark: SparkSession, num: DataFrame, pre: DataFrame, sub: DataFrame, out_root: str,
                      with_cross_statement: bool = False, register: bool = False) -> DataFrame:
    """Build, validate and publish; returns the quality report of the run.

    With ``register`` the published tables are also registered in the
    ``FACT_TABLE_STAGING`` catalog namespace.
    """
    tables = store_facts(statement_facts(num, pre), out_root)
    built = lambda name: versions.read(spark, out_root, tables[name]).select(*schemas.FACT_COLUMNS)
    tables["share_of_total"] = versions.write(share_of_total(built("fact_balance_sheet")), out_root, "share_of_total")
    all_facts = reduce(DataFrame.unionByName, map(built, STATEMENTS.values()))
    if with_cross_statement:
        tables[CROSS_STATEMENT_LISTS] = versions.write(statement_lists(all_facts), out_root, CROSS_STATEMENT_LISTS)
    tables["quality_report"] = versions.write(quality_report(stg_num(num), stg_pre(pre), stg_sub(sub), all_facts),
                                              out_root, "quality_report")
    report = versions.read(spark, out_root, tables["quality_report"])
    failed = report.where(~F.col("passed")).collect()
    for row in failed:
        log.warning("check %s on %s.%s failed: %d rows", row.check_name, row.table_name, row.column_name,
                    row.failures)
    versions.publish_tables(spark, out_root, tables, {"all_passed": not failed})
    if register:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {FACT_TABLE_STAGING.lower()}")
        for name in tables:
            versions.register(spark, FACT_TABLE_STAGING.lower(), name, out_root, name)
        if with_cross_statement:
            register_cross_statement_view(spark, FACT_TABLE_STAGING.lower(), CROSS_STATEMENT_LISTS)
    versions.follow(spark, out_root, NAMESPACES)
    return report


def published_table(spark: SparkSession, out_root: str, name: str, number: int | None = None) -> DataFrame:
    """A table of the published warehouse, by default as the latest refresh built it."""
    if name == "cross_statement_metrics":
        return pair_lists(versions.table(spark, out_root, CROSS_STATEMENT_LISTS, number))
    found = versions.table(spark, out_root, name, number)
    return found.select(*schemas.FACT_COLUMNS) if name in STATEMENTS.values() else found


def refresh_from_archives(spark: SparkSession, archives: DataFrame, out_root: str) -> DataFrame:
    """Load all archives, then build, check and publish facts and marts from the loaded tables.

    Rejected lines and unusable archives are kept aside with their reasons by the
    load.  Returns the facts of all three statements.
    """
    store = f"{out_root}/archive_load"
    loaded = load_archives(spark, archives, store)
    num, pre, sub = (loaded_table(spark, store, loaded, member) for member in ("num.txt", "pre.txt", "sub.txt"))
    refresh_warehouse(spark, num, pre, sub, f"{out_root}/warehouse")
    return reduce(DataFrame.unionByName, (published_table(spark, f"{out_root}/warehouse", name)
                                          for name in STATEMENTS.values()))


def refresh_from_archives_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_from_archives(spark, read_table(spark, root, "fsds_archives"),
                                 session.warehouse_root(spark, root) + "/from_archives")


def refresh_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    num, pre, sub = (read_table(spark, root, n) for n in ("fs_num", "fs_pre", "fs_sub"))
    return refresh_warehouse(spark, num, pre, sub, session.warehouse_root(spark, root) + "/warehouse")
