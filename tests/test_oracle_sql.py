"""Every job that has reference SQL gives the same rows as DuckDB running it."""

import pytest

from filingmart.operators import explore, fundamentals, profiling, quality, segments, statements, submissions, tag_matching, timeseries
from filingmart.plans import refresh
from filingmart.sources import tables
from filingmart.streaming import jobs as streams
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (tables.scan_quarter_job, tables.SCAN_QUARTER_SQL),
    (quality.check_not_null_job, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique_job, quality.CHECK_UNIQUE_SQL),
    (quality.check_accepted_qtrs_job, quality.CHECK_ACCEPTED_QTRS_SQL),
    (quality.check_orphan_numbers_job, quality.CHECK_ORPHAN_NUMBERS_SQL),
    (quality.check_column_exists_job, quality.CHECK_COLUMN_EXISTS_SQL),
    (quality.quality_report_job, quality.QUALITY_REPORT_SQL),
    (quality.verify_load_job, quality.VERIFY_LOAD_SQL),
    (explore.row_count_job, explore.ROW_COUNT_SQL),
    (explore.describe_numeric_job, explore.DESCRIBE_NUMERIC_SQL),
    (submissions.upsert_submissions_job, submissions.UPSERT_SUBMISSIONS_SQL),
    (submissions.company_name_history_job, submissions.COMPANY_NAME_HISTORY_SQL),
    (submissions.latest_filing_per_company_job, submissions.LATEST_FILING_PER_COMPANY_SQL),
    (submissions.late_delivered_filings_job, submissions.LATE_DELIVERED_FILINGS_SQL),
    (submissions.industry_quarter_summary_job, submissions.INDUSTRY_QUARTER_SUMMARY_SQL),
    (timeseries.company_metric_timeseries_job, timeseries.COMPANY_METRIC_TIMESERIES_SQL),
    (timeseries.restated_values_job, timeseries.RESTATED_VALUES_SQL),
    (timeseries.point_in_time_facts_job, timeseries.POINT_IN_TIME_FACTS_SQL),
    (segments.segment_reconciliation_job, segments.SEGMENT_RECONCILIATION_SQL),
    (timeseries.quarter_over_quarter_change_job, timeseries.QUARTER_OVER_QUARTER_CHANGE_SQL),
    (timeseries.derive_fourth_quarter_job, timeseries.DERIVE_FOURTH_QUARTER_SQL),
    (timeseries.trailing_twelve_months_job, timeseries.TRAILING_TWELVE_MONTHS_SQL),
    (statements.statement_pivot_job, statements.STATEMENT_PIVOT_SQL),
    (statements.as_filed_statements_job, statements.AS_FILED_STATEMENTS_SQL),
    (fundamentals.fundamental_ratios_job, fundamentals.FUNDAMENTAL_RATIOS_SQL),
    (profiling.tag_usage_by_quarter_job, profiling.TAG_USAGE_BY_QUARTER_SQL),
    (profiling.custom_tag_share_job, profiling.CUSTOM_TAG_SHARE_SQL),
    (profiling.filing_completeness_job, profiling.FILING_COMPLETENESS_SQL),
    (profiling.top_values_per_tag_job, profiling.TOP_VALUES_PER_TAG_SQL),
    (profiling.value_outliers_iqr_job, profiling.VALUE_OUTLIERS_IQR_SQL),
    (tag_matching.suggest_standard_tags_job, tag_matching.SUGGEST_STANDARD_TAGS_SQL),
    (profiling.tag_catalog_enrich_job, profiling.TAG_CATALOG_ENRICH_SQL),
    (profiling.explode_segments_job, profiling.EXPLODE_SEGMENTS_SQL),
    (profiling.largest_filings_job, profiling.LARGEST_FILINGS_SQL),
    (profiling.quarter_load_summary_job, profiling.QUARTER_LOAD_SUMMARY_SQL),
    (profiling.duplicate_number_rows_job, profiling.DUPLICATE_NUMBER_ROWS_SQL),
    (profiling.conflicting_numbers_job, profiling.CONFLICTING_NUMBERS_SQL),
    (profiling.version_mismatch_pairs_job, profiling.VERSION_MISMATCH_PAIRS_SQL),
    (profiling.unpresented_numbers_job, profiling.UNPRESENTED_NUMBERS_SQL),
    (profiling.orphan_presentation_lines_job, profiling.ORPHAN_PRESENTATION_LINES_SQL),
    (refresh.refresh_warehouse_job, quality.QUALITY_REPORT_SQL),
    (streams.stream_current_submissions_job, submissions.UPSERT_SUBMISSIONS_SQL),
    (streams.stream_orphan_numbers_job, quality.CHECK_ORPHAN_NUMBERS_SQL),
    (streams.stream_quarter_value_totals_job, streams.QUARTER_VALUE_TOTALS_SQL),
    (streams.stream_acceptance_counts_job, streams.ACCEPTANCE_COUNTS_SQL),
]


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, job, sql):
    path = data_root(root)
    assert_same_rows(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_describe_numeric_approx_is_close(spark, root):
    path = data_root(root)
    exact = {r.column_name: r for r in explore.describe_numeric_job(spark, path).collect()}
    approx = {r.column_name: r for r in explore.describe_numeric_approx_job(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        assert a["std"] == pytest.approx(e["std"], rel=1e-9)


def test_approx_distinct_within_bounds(spark):
    path = data_root("odd")
    got = {(r.src_year, r.src_quarter): r for r in profiling.approx_distinct_tags_per_quarter_job(spark, path).collect()}
    con = duck(path)
    want = con.execute("""SELECT src_year, src_quarter, COUNT(*), COUNT(DISTINCT CASE WHEN tag IS NOT NULL
                          THEN tag || chr(0) || version END), COUNT(DISTINCT adsh) FROM fs_num GROUP BY ALL""").fetchall()
    assert len(got) == len(want)
    for y, q, n, tags, filings in want:
        r = got[(y, q)]
        assert r.n_rows == n
        for est, exact in ((r.approx_tags, tags), (r.approx_filings, filings)):
            assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark):
    path = data_root("sf0.001")
    got = profiling.approx_value_quantiles_by_tag_job(spark, path).collect()
    con = duck(path)
    values = {}
    for tag, uom, v in con.execute("""SELECT tag, uom, value FROM fs_num
                                      WHERE tag IS NOT NULL AND value IS NOT NULL AND segments IS NULL""").fetchall():
        values.setdefault((tag, uom), []).append(v)
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.tag, r.uom)])
        n = len(xs)
        assert r.n_values == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(i - (n - 1) * q) for i in ranks) <= 0.01 * n + 1
