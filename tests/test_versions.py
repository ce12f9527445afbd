"""Stores of versioned tables: loads at the same time, stopped loads, and warehouses that grow."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from filingmart.operators.facts import STATEMENTS
from filingmart.plans import refresh, warehouse
from filingmart.sources import archives, versions
from filingmart.sources.tables import read_table
from filingmart.streaming import jobs
from tests.conftest import data_root
from tests.test_odd_inputs import GOOD, packed, stored


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_loads_at_the_same_time_lose_nothing(spark, tmp_path):
    store = str(tmp_path)

    def add(i):
        part = versions.write(spark.createDataFrame([(i, i % 3)], "a int, b int"), store, "t", ("b",))
        return versions.publish(spark, store, lambda before: versions.Version(
            0, {"t": before.tables["t"].add(part) if before.number else part})).number

    with ThreadPoolExecutor(6) as pool:
        assert sorted(pool.map(add, range(12))) == list(range(1, 13))
    assert sorted(versions.table(spark, store, "t").collect()) == [(i, i % 3) for i in range(12)]
    assert versions.table(spark, store, "t", 5).count() == 5
    with pytest.raises(ZeroDivisionError):  # a load that stops before its version is there changes nothing
        versions.publish(spark, store, lambda before: 1 / 0)
    assert versions.version(spark, store).number == 12


def test_columns_that_only_some_loads_have(spark, tmp_path):
    store = str(tmp_path)
    first = versions.write(spark.createDataFrame([(1, "x", 1)], "a int, Odd string, q int"), store, "t", ("q",))
    second = versions.write(spark.createDataFrame([(2, "y", "z", 2)], "a int, odd string, `b.c` string, q int"), store, "t", ("q",))
    none = versions.write(spark.createDataFrame([], "a int, q int"), store, "t", ("q",))
    found = versions.read(spark, store, first.add(second).add(none))
    assert found.columns == ["a", "Odd", "b.c", "q"]
    assert sorted(found.collect()) == [(1, "x", None, 1), (2, "y", "z", 2)]
    assert versions.read(spark, store, none).collect() == []
    assert versions.read(spark, store, first.add(second).without(q=1)).count() == 1


def test_whole_load_and_reload_at_the_same_time(spark, tmp_path):
    everything = read_table(spark, data_root("sf0.001"), "fsds_archives")
    store, q = str(tmp_path), everything.select("src_year", "src_quarter").first()
    numbers = lambda version: archives.loaded_table(spark, store, version, "num.txt")
    with ThreadPoolExecutor(2) as pool:
        whole = pool.submit(archives.load_archives, spark, everything, store)
        part = pool.submit(archives.load_archives, spark, everything, store, (q.src_year, q.src_quarter))
    want = archives.typed_rows(archives.archive_lines(everything), "num.txt")
    of_quarter = (F.col("src_year") == q.src_year) & (F.col("src_quarter") == q.src_quarter)
    assert rows(numbers(whole.result())) == rows(want)
    assert rows(numbers(part.result()).where(of_quarter)) == rows(want.where(of_quarter))
    assert rows(numbers(versions.version(spark, store))) == rows(want)


# Made-up archives whose lines and numbers arrive apart.
def made_archives(spark):
    other = GOOD | {"num.txt": GOOD["num.txt"].replace("\t5\t", "\t6\t"), "tag.txt": "tag\tversion\nOwn\t0-1\n"}
    later = GOOD | {"num.txt": GOOD["num.txt"].replace("0-1", "0-2"),
                    "pre.txt": GOOD["pre.txt"] + "0-1\t2\t1\tCF\tAssets\tgaap\tAgain\n0-2\t1\t1\tIS\tAssets\tgaap\tx\n"}
    return [("a.zip", 2023, 2, packed(GOOD)), ("b.zip", 2023, 1, packed(later)), ("c.zip", 2023, 1, packed(other)),
            ("d.zip", 2022, 4, packed({"num.txt": "x"}))]


def test_growing_warehouse_equals_one_whole_load(spark, tmp_path):
    made, store, source = made_archives(spark), f"{tmp_path}/store", f"{tmp_path}/arriving"
    schema = stored(spark, made).schema
    for i, row in enumerate(made):  # a new stream each time, as after a restart
        stored(spark, [row]).write.mode("append").parquet(source)
        held = jobs.continuous_refresh(spark, spark.readStream.schema(schema).parquet(source), store)
        if i == 1:  # the second batch is published, but the stream stops before it knows
            (tmp_path / "store/_checkpoint/commits/1").unlink()
            (tmp_path / "store/_checkpoint/commits/.1.crc").unlink(missing_ok=True)
    whole = refresh.refresh_from_archives(spark, stored(spark, made), f"{tmp_path}/whole")
    names = whole.columns
    grown = [versions.table(spark, store, name).select(names) for name in STATEMENTS.values()]
    assert sum((rows(df) for df in grown), Counter()) == rows(whole)
    # numbers 0-1: two, 0-2: one; lines of 0-1: BS three times, CF once
    assert sorted(map(tuple, held.collect())) == [("0-1", 2, 4, 3, 1, 6, 0, 2), ("0-2", 1, 1, 0, 0, 0, 1, 0)]


def test_versions_by_quarter(spark, tmp_path):
    found = warehouse.load_quarter_versions(spark, stored(spark, made_archives(spark)), str(tmp_path)).collect()
    sizes = {(r.version_no, r.src_year, r.src_quarter, r.table_name): r.n_rows for r in found}
    assert len(found) == len(sizes) == 21
    table = lambda name: [n for (_, _, _, t), n in sorted(sizes.items()) if t == name]
    assert table("num") == [0, 2, 3] and table("pre") == [0, 4, 5] and table("fact_balance_sheet") == [0, 2, 6]
    assert table("fact_cashflow") == [0, 1, 2] and table("fact_income_statement") == [0, 1, 1]
    assert {k[:3] for k in sizes} == {(1, 2022, 4), (2, 2023, 1), (3, 2023, 2)}
    assert versions.table(spark, str(tmp_path), "num", 2).count() == 2
