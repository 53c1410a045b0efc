"""Test resilience to executor loss, which kills running tasks and drops data held in memory or on local disk."""

import pytest

from closebook.jobs import loading, reports
from closebook.operators.bars import get_rejected_prices
from closebook.plans.catalog import discover_queries
from closebook.plans.ingest import LOAD_PRICES_SQL
from closebook.plans.reports import COMBINED_RESULTS_SQL
from closebook.sources.csv_files import PRICE_COLUMNS
from closebook.sources.tables import read_table, read_tables
from tests.building import fail_first_attempt
from tests.comparing import assert_matches_sql


def test_task_retries_do_not_affect_report_or_rejected_count(
    spark, awkward_dir, tmp_path
):
    prices, companies = read_tables(spark, awkward_dir, "daily_prices", "companies")
    report = reports.write_report(fail_first_attempt(prices), companies, str(tmp_path))
    assert_matches_sql(report.results, COMBINED_RESULTS_SQL, awkward_dir)
    assert report.rejected_count == get_rejected_prices(prices).count()


def test_task_retries_write_and_count_each_line_exactly_once(
    spark, awkward_dir, tmp_path
):
    loaded = loading.load_price_lines(
        fail_first_attempt(read_table(spark, awkward_dir, "price_lines")), str(tmp_path)
    )
    accepted = loaded.prices.select("line_id", "status", *PRICE_COLUMNS)
    assert_matches_sql(
        accepted, f"FROM ({LOAD_PRICES_SQL}) WHERE status = 'ok'", awkward_dir
    )
    assert loaded.rejected_count == loaded.rejected.count() > 0


@pytest.mark.parametrize(
    "name", ["relative_gain", "resolve_alias_chains", "classify_split_jumps"]
)
def test_intermediate_results_are_not_persisted_on_executors(spark, awkward_dir, name):
    result = discover_queries()[name](spark, awkward_dir)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert not result.isEmpty()
