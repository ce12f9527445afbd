"""The history of company facts, and segments against totals, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from filingmart.operators import segments, timeseries

NUM = "adsh string, tag string, ddate date, qtrs int, uom string, segments string, coreg string, value decimal(28,4)"
END = dt.date(2023, 12, 31)


def day(n):
    return dt.date(2024, 1, n)


def test_history_opens_a_row_for_each_change_of_value(spark):
    filings = [("a", 1), ("b", 2), ("c", 3), ("d", 3), ("e", 5)]
    current = spark.createDataFrame([(adsh, 7, day(n), dt.datetime(2024, 1, n, 9)) for adsh, n in filings],
                                    "adsh string, cik bigint, filed date, accepted timestamp")
    values = {"a": 10, "b": 10, "c": 11, "d": 12, "e": 10}
    num = spark.createDataFrame([(adsh, "Cash", END, 0, "USD", None, None, Decimal(v)) for adsh, v in values.items()], NUM)
    history = timeseries.point_in_time_facts(num, current)
    rows = sorted((r.known_from, r.known_until, int(r.value), r.adsh) for r in history.collect())
    assert rows == [(day(1), day(3), 10, "a"), (day(3), day(5), 12, "d"), (day(5), None, 10, "e")]
    assert [int(r.value) for n in (1, 2, 3, 4, 9) for r in timeseries.known_on(history, day(n)).collect()] == [10, 10, 12, 12, 10]
    assert timeseries.known_on(history, dt.date(2023, 1, 1)).isEmpty()


def test_members_are_set_against_the_total(spark):
    def row(held, value, tag="Sales", unit="USD", coreg=None):
        return "f", tag, END, 4, unit, held, coreg, None if value is None else Decimal(value)

    num = spark.createDataFrame([
        row(None, 9), row(None, 10), row("Region=North;", 4), row("Region=North;", 4), row("Region=South", 6),
        row("Product=A;", 7), row("Product=A;Region=North;", 99), row("Product", 99), row(";", 99), row("Product=B;", 99, coreg="x"),
        row("Product=B;", None), row("Region=North;", 3, unit=None), row(None, 5, unit=None), row("Region=", 2, tag="Costs"),
        row("Region=North;", 1, tag=None)], NUM)
    found = {(r.tag, r.uom, r.axis): (r.n_members, r.members_value, r.total_value, r.difference)
             for r in segments.segment_reconciliation(num).collect()}
    assert found == {("Sales", "USD", "Region"): (2, 10, 10, 0), ("Sales", "USD", "Product"): (1, 7, 10, 3),
                     ("Sales", None, "Region"): (1, 3, 5, 2), ("Costs", "USD", "Region"): (1, 2, None, None)}
    assert segments.segment_reconciliation(num.limit(0)).isEmpty()
