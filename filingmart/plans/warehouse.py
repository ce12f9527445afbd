"""A warehouse of loaded tables and their statement facts that grows by whole versions.

Each load adds the archives' rows to the typed tables and the facts they bring: new
numbers meet all lines, old numbers only new lines.  So a load costs little more
than its own rows, and the facts are those that one load of everything would build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import schemas, session
from filingmart.operators.facts import STATEMENTS, statement_facts
from filingmart.sources import versions
from filingmart.sources.archives import NAMESPACES, stage_archives
from filingmart.sources.tables import read_table

TYPED_TABLES = ("num", "pre", "sub", "tag")


def _facts_of(spark: SparkSession, store: str, before: versions.Version, new: dict[str, versions.StoredTable]) -> DataFrame:
    """Facts that exist once the new rows are there and did not before."""
    rows = lambda table: versions.read(spark, store, table)
    facts = statement_facts(rows(new["num"]), rows(before.tables["pre"].add(new["pre"]) if before.number else new["pre"]))
    if before.number:
        facts = facts.unionByName(statement_facts(rows(before.tables["num"]), rows(new["pre"])))
    return facts


def store_facts(facts: DataFrame, store: str) -> dict[str, versions.StoredTable]:
    """Write facts once, a folder for each statement, and name each folder as a table."""
    written = versions.write(facts, store, "facts", ("stmt",))
    return {name: versions.StoredTable(written.schema, tuple(p for p in written.parts if p.endswith(f"/stmt={code}")))
            for code, name in STATEMENTS.items()}


def add_archives(spark: SparkSession, archives: DataFrame, store: str, notes: dict | None = None) -> versions.Version:
    """Load archives beside what is there and publish all tables with the facts they add.

    When another load is published first, the facts are joined anew with its rows.
    """
    staged = stage_archives(archives, store)

    def change(before: versions.Version) -> versions.Version:
        new = staged | store_facts(_facts_of(spark, store, before, staged), store)
        grown = {name: before.tables[name].add(t) if name in before.tables else t for name, t in new.items()}
        return versions.Version(0, grown, before.notes | (notes or {}))

    published = versions.publish(spark, store, change)
    versions.follow(spark, store, NAMESPACES)
    return published


def filing_holdings(spark: SparkSession, store: str) -> DataFrame:
    """One row per filing with the rows each table holds for it, ``tag_rows`` being its own tag definitions."""
    counts = {"num": "num_rows", "pre": "pre_rows", "sub": "sub_rows", "tag": "tag_rows", "fact_balance_sheet": "bs_rows",
              "fact_income_statement": "is_rows", "fact_cashflow": "cf_rows"}
    version = versions.version(spark, store)
    if not version.number:
        return spark.createDataFrame([], "adsh string, " + ", ".join(f"{name} bigint" for name in counts.values()))
    parts = [versions.read(spark, store, version.tables[table]).groupBy(F.col("version" if table == "tag" else "adsh").alias("adsh"))
             .agg(F.count(F.lit(1)).alias("n")).select("adsh", F.lit(name).alias("name"), "n") for table, name in counts.items()]
    held = reduce(DataFrame.unionByName, parts).where("adsh IS NOT NULL").groupBy("adsh").agg(
        *(F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in counts.values()))
    return held.where("num_rows + pre_rows + sub_rows > 0")


def load_quarter_versions(spark: SparkSession, archives: DataFrame, store: str) -> DataFrame:
    """Load archives quarter by quarter, a version of the warehouse for each, and report all versions.

    Returns one row per version and table with the quarter of its load and the table's
    rows in that version.  Only the distinct quarters reach the driver.
    """
    quarters = archives.select("src_year", "src_quarter").distinct().orderBy("src_year", "src_quarter").collect()
    published = [(q, add_archives(spark, archives.where((F.col("src_year") == q.src_year) & (F.col("src_quarter") == q.src_quarter)), store))
                 for q in quarters]
    if not published:
        return spark.createDataFrame([], "version_no int, src_year int, src_quarter int, table_name string, n_rows bigint")
    return version_sizes(spark, store, [(v.number, q.src_year, q.src_quarter) for q, v in published])


def version_sizes(spark: SparkSession, store: str, loads: list[tuple[int, int, int]]) -> DataFrame:
    """Rows of each table in each version, from one count of every folder that any of them names."""
    names = (*TYPED_TABLES, *STATEMENTS.values())
    found = {number: versions.version(spark, store, number).tables for number, *_ in loads}
    held = [(number, year, quarter, name, load) for number, year, quarter in loads for name in names
            for load in {versions.folder_values(part)[versions.LOAD] for part in found[number][name].parts} | {None}]
    counts = [versions.read(spark, store, found[loads[-1][0]][name], with_load=True).groupBy(versions.LOAD)
              .agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name)) for name in names]
    held = spark.createDataFrame(held, f"version_no int, src_year int, src_quarter int, table_name string, {versions.LOAD} string")
    return (held.join(reduce(DataFrame.unionByName, counts), ["table_name", versions.LOAD], "left")
            .groupBy("version_no", "src_year", "src_quarter", "table_name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")))


def warehouse_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """A new warehouse for every run, so that its versions count from 1."""
    store = f"{session.warehouse_root(spark, root)}/warehouse_versions/{session.new_name()}"
    return load_quarter_versions(spark, read_table(spark, root, "fsds_archives"), store)
