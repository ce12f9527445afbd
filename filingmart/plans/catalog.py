"""Publish loaded tables, staging views and facts by name for analysts.

The catalog database ``raw_staging`` offers the archives' lines as text, and
``fact_table_staging`` the typed tables, the fact tables and two staging views,
so ``run_sql`` and any SQL client find them without knowing a path.  Every later
load of the same store shows in them at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import session
from filingmart.operators.facts import STATEMENTS, statement_facts
from filingmart.operators.staging import STG_NUM_SQL, STG_PRE_SQL
from filingmart.plans.interactive import FACT_TABLE_STAGING, RAW_STAGING
from filingmart.plans.warehouse import TYPED_TABLES, store_facts
from filingmart.sources import versions
from filingmart.sources.archives import load_archives, loaded_table
from filingmart.sources.tables import read_table


def publish_query_catalog(spark: SparkSession, archives: DataFrame, out_root: str) -> DataFrame:
    """Load the archives and publish raw tables, typed tables, facts and staging views.

    Returns one row per published name with its number of rows.  Publishing again
    replaces entries and changes nothing else.  Tables have a further column ``load_id``.
    """
    store = f"{out_root}/archive_load"
    loaded = load_archives(spark, archives, store)
    num, pre = (loaded_table(spark, store, loaded, member) for member in ("num.txt", "pre.txt"))
    versions.publish_tables(spark, store, store_facts(statement_facts(num, pre), store))
    raw, facts = RAW_STAGING.lower(), FACT_TABLE_STAGING.lower()
    for namespace, names in ((raw, [f"raw_{name}" for name in TYPED_TABLES]), (facts, [*TYPED_TABLES, *STATEMENTS.values()])):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        for name in names:
            versions.register(spark, namespace, name, store, name)
    views = {"stg_num": STG_NUM_SQL.replace("fs_num", f"{facts}.num"), "stg_pre": STG_PRE_SQL.replace("fs_pre", f"{facts}.pre")}
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {facts}.{name} AS {query}")

    published = ([(raw, f"raw_{name}", "table") for name in TYPED_TABLES]
                 + [(facts, name, "table") for name in (*TYPED_TABLES, *STATEMENTS.values())]
                 + [(facts, name, "view") for name in views])
    return reduce(DataFrame.unionByName, (
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(namespace).alias("namespace"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows")
        for namespace, name, kind in published))


def publish_query_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_query_catalog(spark, read_table(spark, root, "fsds_archives"),
                                 session.warehouse_root(spark, root) + "/catalog")
