"""Streaming jobs stop and resume without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from filingmart.operators.quality import check_relationship
from filingmart.operators.submissions import current_submissions
from filingmart.sources.tables import read_table
from filingmart.streaming import jobs
from tests.conftest import data_root


def test_streams_resume_as_files_arrive(spark, tmp_path):
    root = data_root("odd")
    num, sub = read_table(spark, root, "fs_num"), read_table(spark, root, "fs_sub")
    landing_num, landing_sub = str(tmp_path / "num"), str(tmp_path / "sub")
    quarters = sorted({(r.src_year, r.src_quarter) for r in sub.select("src_year", "src_quarter").distinct().collect()})
    half = quarters[len(quarters) // 2]
    early = (F.col("src_year") * 4 + F.col("src_quarter")) < half[0] * 4 + half[1]
    out = str(tmp_path / "out")
    for step, cond in enumerate((early, ~early)):
        num.where(cond).write.mode("append").parquet(landing_num)
        sub.where(cond).write.mode("append").parquet(landing_sub)
        num_stream = spark.readStream.schema(num.schema).parquet(landing_num)
        sub_stream = spark.readStream.schema(sub.schema).parquet(landing_sub)
        orphans = jobs.stream_orphan_numbers(spark, num_stream, sub, out + "/orphans")
        current = jobs.stream_current_submissions(spark, sub_stream, out + "/current/table", out + "/current/ck")
        totals = jobs.stream_quarter_value_totals(spark, num_stream, out + "/totals")
        sub_stream2 = spark.readStream.schema(sub.schema).parquet(landing_sub)
        counts = jobs.stream_acceptance_counts(spark, sub_stream2, out + "/counts")
    assert sorted(orphans.collect(), key=str) == sorted(check_relationship(num, sub, "adsh").collect(), key=str)
    assert sorted(current.collect()) == sorted(current_submissions(sub).collect())
    want_totals = num.groupBy("src_year", "src_quarter", "uom").agg(
        F.count(F.lit(1)), F.count_if(F.col("value").isNull()), F.sum("value"))
    assert sorted(map(tuple, totals.collect()), key=str) == sorted(map(tuple, want_totals.collect()), key=str)
    assert counts.agg(F.sum("n_rows")).first()[0] == sub.where(F.col("accepted").isNotNull()).count()
    assert len(os.listdir(out + "/current/table/delta")) >= 2


def test_current_submissions_compaction(spark, tmp_path, monkeypatch):
    """Deltas folded into base snapshots give the same table as the plain pick."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    sub = read_table(spark, data_root("odd"), "fs_sub")
    landing = str(tmp_path / "sub")
    quarters = sorted({(r.src_year, r.src_quarter) for r in sub.select("src_year", "src_quarter").distinct().collect()})
    for year, quarter in quarters:
        sub.where((F.col("src_year") == year) & (F.col("src_quarter") == quarter)) \
            .write.mode("append").parquet(landing)
    stream = spark.readStream.schema(sub.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    got = jobs.stream_current_submissions(spark, stream, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert os.listdir(str(tmp_path / "t" / "base"))
    assert sorted(got.collect()) == sorted(current_submissions(sub).collect())


def test_archive_ingest_restart_loads_once(spark, tmp_path):
    root = data_root("sf0.001")
    archives = read_table(spark, root, "fsds_archives")
    landing = str(tmp_path / "archives")
    out = str(tmp_path / "ingest")
    rows = archives.collect()
    for i, row in enumerate(rows):
        spark.createDataFrame([row], archives.schema).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(archives.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        got = jobs.incremental_archive_ingest(spark, stream, out)
    from filingmart.sources import archives as source
    want = source.typed_rows(source.archive_lines(archives), "num.txt")
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
