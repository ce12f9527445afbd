"""Jobs write the tables they promise, in the promised layout."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import session
from filingmart.operators import facts, submissions
from filingmart.plans import refresh
from filingmart.sources import archives, versions
from filingmart.sources.tables import read_table
from tests.conftest import data_root


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_archive_load_writes_raw_typed_and_rejects(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "load")
    version = archives.load_archives(spark, read_table(spark, root, "fsds_archives"), out)
    for table in ("raw_num", "raw_pre", "raw_sub", "raw_tag", "num", "pre", "sub", "tag", "rejects"):
        parts = version.tables[table].parts
        assert parts and all(os.path.isdir(f"{out}/{part}") and "/src_year=" in part and "/src_quarter=" in part for part in parts)
    raw = versions.table(spark, out, "raw_num")
    assert all(isinstance(f.dataType, T.StringType) for f in raw.schema.fields
               if f.name not in ("line_no", "src_year", "src_quarter"))
    typed = versions.table(spark, out, "num")
    assert dict(typed.dtypes)["value"] == "decimal(28,4)" and dict(typed.dtypes)["ddate"] == "date"
    audit = versions.table(spark, out, "audit")
    assert audit.count() == read_table(spark, root, "fsds_archives").count()


def test_fact_tables_and_marts_are_written(spark):
    root = data_root("sf0.001")
    out = session.warehouse_root(spark, root)
    facts.build_statement_facts_job(spark, root)
    for name in facts.STATEMENTS.values():
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    mart = facts.share_of_total_job(spark, root)
    assert mart.count() == spark.read.parquet(f"{out}/share_of_total").count()
    history = submissions.company_name_history_job(spark, root)
    assert history.count() == spark.read.parquet(f"{out}/company_dimension").count()


def test_refresh_publishes_a_complete_run(spark, tmp_path):
    root = data_root("sf0.001")
    num, pre, sub = (read_table(spark, root, t) for t in ("fs_num", "fs_pre", "fs_sub"))
    out = str(tmp_path / "wh")
    report = refresh.refresh_warehouse(spark, num, pre, sub, out)
    assert report.count() == 21
    assert set(versions.version(spark, out).tables) == {
        "fact_balance_sheet", "fact_income_statement", "fact_cashflow", "share_of_total", "quality_report"}
    facts_of = refresh.published_table(spark, out, "fact_cashflow")
    refresh.refresh_warehouse(spark, num.limit(0), pre, sub, out)
    assert refresh.published_table(spark, out, "fact_cashflow").count() == 0
    assert refresh.published_table(spark, out, "fact_cashflow", number=1).count() == facts_of.count() > 0
    assert refresh.published_table(spark, out, "quality_report").count() == 21


def test_csv_export_round_trip(spark, tmp_path):
    from collections import Counter

    from filingmart.operators import explore
    from filingmart.sources import sinks

    root = data_root("odd")
    result = explore.company_search_job(spark, root, text="in")
    path = sinks.export_csv(result, str(tmp_path))
    back = sinks.read_csv_export(spark, path, explore.COMPANY_COLUMNS)
    as_text = result.select(*[F.col(c).cast("string").alias(c) for c in explore.COMPANY_COLUMNS])
    assert result.count() > 0
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in as_text.collect())
    assert all(r.value is None or r.value.split(".")[-1].__len__() == 4 for r in back.collect())


def test_csv_parts_are_joined_in_the_order_of_the_rows(spark, tmp_path):
    """Also with line breaks inside fields, parts without rows, and no rows at all."""
    import csv

    from filingmart.sources import sinks

    rows = spark.range(0, 5000, 1, 7).where("id < 1500 or id >= 3000").select(
        "id", F.concat(F.lit('a "b",\n\r\u00e9 '), "id").alias("the text, quoted"))
    with open(sinks.export_csv(rows, str(tmp_path / "some")).removeprefix("file:"), encoding="utf-8", newline="") as file:
        found = list(csv.reader(file))
    assert found == [["id", "the text, quoted"]] + [[str(r[0]), r[1]] for r in rows.collect()]
    with open(sinks.export_csv(rows.limit(0), str(tmp_path / "none")).removeprefix("file:"), encoding="utf-8") as file:
        assert file.read() == 'id,"the text, quoted"\n'
    assert [len(list((tmp_path / name).glob("[!.]*"))) for name in ("some", "none")] == [1, 1]
