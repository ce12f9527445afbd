"""Large tables: rows are dealt out once, and long ones never pass through the driver."""

import datetime as dt
import io
import json
import re
from contextlib import redirect_stdout
from decimal import Decimal

import pytest

from filingmart import schemas
from filingmart.operators import skew
from filingmart.operators.explore import company_statement
from filingmart.operators.fundamentals import company_peers, peer_benchmark
from filingmart.operators.profiling import conflicting_numbers, duplicate_number_rows
from filingmart.operators.quality import verify_load
from filingmart.operators.segments import segment_reconciliation
from filingmart.operators.skew import crowded_keys
from filingmart.operators.timeseries import company_metric_timeseries, point_in_time_facts, restated_values
from filingmart.sources.sinks import to_records

DAY = dt.date(2024, 3, 31)


def plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def dealt_by(df):
    """The columns of each shuffle by hash."""
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan(df))]


@pytest.fixture(scope="module")
def num(spark):
    rows = [("a", "Assets", "v", DAY, 0, "USD", None, None, Decimal(5), None, 2024, 1),
            ("a", "Assets", "v", DAY, 0, "USD", None, None, Decimal(7), None, 2024, 1),
            ("b", "Assets", "v", DAY, 0, "USD", None, None, Decimal(8), "n", 2024, 2),
            ("b", "Assets", "v", DAY, 0, "USD", "Region=North;", None, Decimal(3), None, 2024, 2),
            ("b", "Assets", "v", DAY, 0, "USD", "Region=South;", None, Decimal(4), None, 2024, 2)]
    return spark.createDataFrame(rows, schemas.with_quarter(schemas.NUM))


def test_reconciling_tables_joins_no_rows(spark):
    source = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k int, t string")
    target = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (3, "y")], "k bigint, t string")
    found = verify_load(source, target)
    assert "FullOuter" not in plan(found)
    assert tuple(found.first()) == (4, 4, 2, 2)


def test_conflicts_are_found_in_one_shuffle(num):
    found = conflicting_numbers(num)
    assert len(dealt_by(found)) == 1
    assert [(r.adsh, r.n_values, r.min_value, r.max_value) for r in found.collect()] == [("a", 2, 5, 7)]


@pytest.fixture(scope="module")
def current(spark):
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([("a", 1, 10, DAY, at), ("b", 1, 10, DAY + dt.timedelta(90), at)],
                                 "adsh string, cik bigint, sic int, filed date, accepted timestamp")


def facts_dealt_by(df):
    return [keys for keys in dealt_by(df) if "tag" in keys]


def test_restated_values_are_found_in_one_shuffle_of_facts(num, current):
    found = restated_values(num, current)
    assert facts_dealt_by(found) == ["cik, tag, ddate, qtrs, uom"]
    assert [(r.first_value, r.latest_value, r.n_values) for r in found.collect()] == [(7, 8, 2)]


def test_peers_are_compared_after_one_shuffle_of_company_facts(num, current):
    found = peer_benchmark(company_metric_timeseries(num, current), current)
    assert [keys for keys in facts_dealt_by(found) if "sic" not in keys] == ["cik, tag, ddate, qtrs, uom"]
    assert [(r.value, r.n_companies, r.rank_no, r.median_value) for r in found.collect()] == [(8, 1, 1, 8.0)]


def test_history_of_facts_is_made_in_one_shuffle_of_facts(num, current):
    found = point_in_time_facts(num, current)
    assert facts_dealt_by(found) == ["cik, tag, ddate, qtrs, uom"]
    assert [(r.known_from, r.value) for r in found.orderBy("known_from").collect()] == [(DAY, 7), (DAY + dt.timedelta(90), 8)]


def test_company_series_are_made_in_one_shuffle_of_facts(num, current):
    found = company_metric_timeseries(num, current)
    assert facts_dealt_by(found) == ["cik, tag, ddate, qtrs, uom"]
    assert [(r.value, r.adsh, r.n_filings) for r in found.collect()] == [(8, "b", 2)]


def shuffled_columns(df):
    """The columns of the rows that are dealt out by company fact."""
    with_columns = io.StringIO()
    with redirect_stdout(with_columns):
        df.explain("formatted")
    found = re.search(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(cik#\d+L?, tag", with_columns.getvalue())
    return set(re.sub(r"#\d+L?", "", found[1]).split(", "))


def test_facts_travel_with_one_number_for_the_order_of_filings(num, current):
    key = {"cik", "tag", "ddate", "qtrs", "uom"}
    assert shuffled_columns(company_metric_timeseries(num, current)) == key | {"adsh", "value", "nth"}


def test_history_travels_with_one_date(num, current):
    key = {"cik", "tag", "ddate", "qtrs", "uom"}
    assert shuffled_columns(point_in_time_facts(num, current)) == key | {"adsh", "value", "nth", "filed"}


def test_company_facts_are_not_joined_with_industries(num, current):
    found = company_peers(num, current)
    assert "adsh" in last_join(found)
    assert [tuple(r)[5:] for r in found.collect()] == [(10, 8, 1, 1, 8.0)]


def test_segments_are_summed_in_one_shuffle(num):
    found = segment_reconciliation(num)
    assert len(dealt_by(found)) == 1
    assert [(r.axis, r.n_members, r.members_value, r.total_value, r.difference) for r in found.collect()] == [("Region", 2, 7, 8, 1)]


def test_only_keys_of_crowded_buckets_are_counted(spark):
    rows = spark.range(1000).selectExpr("if(id < 250, 'often', cast(id as string)) as adsh", "'t' as tag")
    found = crowded_keys(rows, ["adsh", "tag"], rows_per_split=100)
    assert [tuple(r) for r in found.collect()] == [("often", "t", 3)]
    assert crowded_keys(rows, "adsh", rows_per_split=250).count() == 0


def test_copies_are_counted_after_rows_are_dealt_out(num, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SPLIT", 3)
    often = num.where("value = 8")
    rows = num.unionByName(num.where("value = 5"))
    for _ in range(4):
        rows = rows.unionByName(often)
    found = duplicate_number_rows(rows)
    assert "REPARTITION_BY_COL" in plan(found)
    assert sorted((r.adsh, r.value, r.copies) for r in found.collect()) == [("a", 5, 2), ("b", 8, 5)]


@pytest.fixture(scope="module")
def company_lines(spark, num):
    lines = spark.createDataFrame([("a", "Assets", "BS", "Total"), ("a", "Assets", "IS", "Other"), ("b", "Assets", "BS", None)],
                                  "adsh string, tag string, stmt string, plabel string")
    filings = spark.createDataFrame([("a", "A"), ("a", "A again"), ("c", "C")], "adsh string, name string")
    return company_statement(num, lines, filings, "BS")


def last_join(df):
    return next(line for line in plan(df).splitlines() if "Join" in line)


def test_facts_are_not_joined_again_for_company_names(company_lines):
    assert "tag" in last_join(company_lines)
    assert sorted(tuple(r) for r in company_lines.collect()) == [
        (name, "Assets", value, "BS", "Total") for name in ("A", "A again") for value in (5, 7)]


def test_records_of_facts_are_made_without_another_join(company_lines):
    records = to_records(company_lines)
    assert "tag" in last_join(records)
    assert sorted(json.loads(r.record)["company_name"] for r in records.collect()) == ["A", "A", "A again", "A again"]
