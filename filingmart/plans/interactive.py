"""The analyst's query surface: SQL in a namespace, and named query templates.

Two namespaces hold the tables: ``RAW_STAGING`` the base tables as loaded
and ``FACT_TABLE_STAGING`` the staged and fact models.  A SQL statement runs
in a new session (its own temporary views and current namespace, the
caller's session untouched) with values bound as parameters, never spliced
into the text.  Errors reach the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingmart.operators import explore
from filingmart.operators.facts import STATEMENTS, fact_table
from filingmart.operators.staging import stg_num, stg_pre, stg_sub
from filingmart.sources.tables import read_table
from filingmart.sources.versions import LOAD

RAW_STAGING = "RAW_STAGING"
FACT_TABLE_STAGING = "FACT_TABLE_STAGING"
RAW_TABLES = ("fs_num", "fs_pre", "fs_sub", "fs_tag")


def namespace_tables(spark: SparkSession, root: str | None, namespace: str) -> dict[str, DataFrame]:
    """The tables a namespace offers, as lazy DataFrames; without ``root``, those of its catalog database."""
    if root is None:
        database = namespace.lower()
        return {t.name: spark.table(f"{database}.{t.name}").drop(LOAD) for t in spark.catalog.listTables(database) if not t.isTemporary}
    if namespace.upper() == RAW_STAGING:
        return {name: read_table(spark, root, name) for name in RAW_TABLES}
    if namespace.upper() == FACT_TABLE_STAGING:
        num, pre, sub = (read_table(spark, root, n) for n in ("fs_num", "fs_pre", "fs_sub"))
        tables = {"stg_num": stg_num(num), "stg_pre": stg_pre(pre), "stg_sub": stg_sub(sub)}
        tables.update({name: fact_table(num, pre, code) for code, name in STATEMENTS.items()})
        return tables
    raise ValueError(f"unknown namespace {namespace!r}; use {RAW_STAGING} or {FACT_TABLE_STAGING}")


def register_namespace(spark: SparkSession, namespace: str, tables: dict[str, str]) -> None:
    """Create the namespace if absent and point its tables at stored Parquet folders.

    Tables are external: re-registering a name only replaces the catalog
    entry, never the data.
    """
    database = namespace.lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        if any(column.isPartition for column in spark.catalog.listColumns(f"{database}.{name}")):
            spark.catalog.recoverPartitions(f"{database}.{name}")


def register_raw_namespace(spark: SparkSession, root: str) -> None:
    """Register the stored base tables of ``root`` in ``RAW_STAGING``."""
    register_namespace(spark, RAW_STAGING, {name: f"{root.rstrip('/')}/{name}.parquet" for name in RAW_TABLES})


def run_sql(spark: SparkSession, root: str | None, query: str, namespace: str = RAW_STAGING,
            args: dict | None = None) -> DataFrame:
    """Run one SQL statement against a namespace's tables in a fresh session.

    With ``root`` the namespace's tables are that data root's tables, as
    session views; without it the namespace is the catalog database of that
    name (see :func:`register_namespace`).  Values are bound as parameters.
    """
    isolated = spark.newSession()
    if root is None:
        isolated.catalog.setCurrentDatabase(namespace.lower())
    else:
        for name, df in namespace_tables(isolated, root, namespace).items():
            df.createOrReplaceTempView(name)
    return isolated.sql(query, args=args or None)


TEMPLATES = ("preview", "sample", "basic_view", "company_search")


def run_template(spark: SparkSession, root: str | None, namespace: str, table: str, template: str,
                 **params) -> DataFrame:
    """Run a named template over a table: preview, sample, basic view or search.

    Without ``root`` the table is looked up in the catalog, where the loaded archives
    are published, their lines as text among them.
    """
    tables = namespace_tables(spark, root, namespace)
    if table not in tables:
        raise ValueError(f"{namespace} has no table {table!r}; it has {sorted(tables)}")
    if template == "preview":
        return explore.preview(tables[table], params.get("n", 100))
    if template == "sample":
        return explore.sample_rows(tables[table], params.get("n", 10))
    if template in ("basic_view", "company_search"):
        if table not in STATEMENTS.values():
            raise ValueError(f"template {template!r} needs a fact table, not {table!r}")
        sub = spark.table(f"{FACT_TABLE_STAGING.lower()}.sub") if root is None else read_table(spark, root, "fs_sub")
        if template == "basic_view":
            return explore.company_facts(tables[table], sub, params.get("limit"))
        search = (params.get("text", explore.DEFAULT_SEARCH), params.get("limit"))
        if root is None:
            return explore.company_search(tables[table], sub, *search)
        num, pre = (read_table(spark, root, name) for name in ("fs_num", "fs_pre"))
        code = next(code for code, name in STATEMENTS.items() if name == table)
        return explore.search_statement(num, pre, sub, code, *search)
    raise ValueError(f"unknown template {template!r}; use one of {TEMPLATES}")


def run_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Filings and numbers per form in one quarter, with the quarter bound as parameters."""
    query = """
        SELECT s.form, COUNT(DISTINCT s.adsh) AS filings, COUNT(n.adsh) AS numbers
        FROM fs_sub s LEFT JOIN fs_num n ON n.adsh = s.adsh
        WHERE s.src_year >= :year
        GROUP BY s.form
    """
    return run_sql(spark, root, query, RAW_STAGING, {"year": 2000})


def run_template_job(spark: SparkSession, root: str) -> DataFrame:
    return run_template(spark, root, FACT_TABLE_STAGING, "fact_income_statement", "company_search", text="inc")
