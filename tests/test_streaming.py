"""Tests for streaming jobs with out-of-order input, restarts between deliveries and replay of a written batch."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from closebook.defaults import BENCHMARK, CHEAPEST_FIRST
from closebook.plans import shared_sql as sql
from closebook.plans.ingest import UPSERT_PRICE_TABLE_SQL
from closebook.sources import stored
from closebook.sources.tables import stream_table
from closebook.streaming import gains
from closebook.streaming.catalog import FEED_JOBS
from closebook.streaming.downloads import ThrottleEpisodes
from closebook.streaming.sealed_weeks import FinalizedWeeklyReport
from closebook.streaming.weekly import WeeklyBars, WeeklyDropAlerts
from tests import brute_force
from tests.building import to_arrow_table, day, instant, price_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql, to_tuples

FEED_BARS_CTE = f"WITH {sql.UPDATES}, bars AS (SELECT * FROM standing WHERE close_price IS NOT NULL)"


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new file in the landing directory and run the job on all available input."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, rows):
        pq.write_table(
            to_arrow_table(job.feed, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job.catch_up(stream_table(spark, str(landing_dir), job.feed))

    return write_and_process


@pytest.fixture
def rough_run(spark, tmp_path, awkward, awkward_dir, deliver, monkeypatch):
    """Run a job over the full edge-case feed, restarting it for each delivery and crashing once before a commit."""
    monkeypatch.setattr(stored, "FOLD_EVERY", 2)

    def run_with_restarts(name):
        def restart_job():
            return FEED_JOBS[name].open(spark, str(tmp_path / "job"), awkward_dir)

        def apply_and_crash(batch_df, batch_id):
            type(failing_job).apply(failing_job, batch_df, batch_id)
            raise RuntimeError("power cut")

        failing_job = restart_job()
        rows = Random(name).sample(
            awkward[failing_job.feed], len(awkward[failing_job.feed])
        )
        deliver(restart_job(), rows[0::3])
        failing_job.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="power cut"):
            deliver(failing_job, rows[1::3])
        for delivery in ([], rows[2::3]):
            deliver(restart_job(), delivery)
        return restart_job()

    return run_with_restarts


def update(update_id, ticker, trade_date, close, published_at=None):
    return (
        update_id,
        ticker,
        day(trade_date),
        close,
        close is None,
        instant(published_at or f"{trade_date}T21:00"),
    )


def test_vendor_ingest_keeps_the_latest_close(rough_run, awkward_dir):
    job = rough_run("vendor_ingest")
    assert_matches_sql(
        job.result(), f"WITH {sql.VENDOR_ITEMS} FROM vendor_closes", awkward_dir
    )
    failed_sql = f"WITH {sql.VENDOR_ITEMS} SELECT response_id, payload FROM answers WHERE NOT readable"
    assert_matches_sql(
        job.failed.read().select("response_id", "payload"), failed_sql, awkward_dir
    )


def test_every_update_is_logged_or_quarantined_once(rough_run, awkward_dir):
    job = rough_run("update_log")
    assert_matches_sql(
        job.result().drop("status"), "SELECT DISTINCT * FROM price_updates", awkward_dir
    )
    valid_sql = (
        f"WITH {sql.UPDATES} SELECT update_id, 'ok' AS status FROM usable_updates"
    )
    assert_matches_sql(
        job.log.read().select("update_id", "status"), valid_sql, awkward_dir
    )
    assert {row.status for row in job.quarantine.read().collect()} == {
        "no_ticker",
        "no_date",
        "bad_close",
    }


def test_lateness_counts_every_update_once(rough_run, awkward):
    closing_times = dict(awkward["trading_days"])
    updates_by_hour = {}
    for _, _, trade_date, _, withdrawn, published_at in {
        row[0]: row for row in awkward["price_updates"]
    }.values():
        flags, delays = updates_by_hour.setdefault(
            published_at.replace(minute=0, second=0, microsecond=0), ([], [])
        )
        flags.append(withdrawn)
        delays += (
            [published_at - closing_times[trade_date]]
            if trade_date in closing_times
            else []
        )
    expected = [
        (
            hour,
            len(flags),
            sum(flags),
            sum(delay > timedelta(hours=6) for delay in delays),
            max(delays) // timedelta(seconds=1) if delays else None,
        )
        for hour, (flags, delays) in updates_by_hour.items()
    ]
    assert_same_rows(to_tuples(rough_run("feed_lateness").result().toArrow()), expected)


def test_running_gains_match_full_recomputation(rough_run, awkward_dir, monkeypatch):
    monkeypatch.setattr(stored, "PUSHDOWN_LIMIT", 0)
    assert_matches_sql(
        rough_run("running_gains").result(),
        f"{FEED_BARS_CTE}, {sql.GAINS} FROM gains",
        awkward_dir,
    )


def test_updates_apply_on_dates_where_julian_and_gregorian_calendars_differ(
    spark, tmp_path, deliver
):
    dates = ["0001-01-01", "1500-03-01", "1582-10-10", "9999-12-31"]
    job = gains.RunningGains(spark, str(tmp_path / "job"))
    deliver(
        job, [update(i, f"T{i}", date, 5, "2026-01-05") for i, date in enumerate(dates)]
    )
    assert sorted(row.end_date for row in job.result().collect()) == list(
        map(day, dates)
    )


def test_refreshed_gains_match_full_recomputation(rough_run, awkward_dir):
    job = rough_run("refreshed_gains")
    expected_sql = f"""
        FROM (WITH bars AS ({UPSERT_PRICE_TABLE_SQL}), {sql.GAINS} FROM gains)
        NATURAL LEFT JOIN (
            WITH {sql.BARS}, {sql.GAINS} SELECT requested_symbol, relative_gain AS previous_gain FROM gains)"""
    assert_matches_sql(job.result(), expected_sql, awkward_dir)
    rewritten = {
        row.requested_symbol
        for batch_id in range(4)
        for row in job.gains.batch(batch_id).collect()
    }
    assert "DUST" in rewritten and "FLAT" not in rewritten
    assert job.result().filter("requested_symbol = 'DUST'").isEmpty()


def test_portfolio_values_match_full_revaluation(rough_run, awkward_dir):
    last_closes_sql = (
        f"{FEED_BARS_CTE}, {sql.GAINS} SELECT requested_symbol, end_close FROM gains"
    )
    closes = dict(to_tuples(run_sql(last_closes_sql, awkward_dir)))
    holdings_sql = f"""WITH RECURSIVE {sql.portfolio_holdings()}
                   SELECT portfolio_id, requested_symbol, shares, end_close FROM holdings"""
    values, repriced_counts = Counter(), Counter()
    for portfolio_id, ticker, shares, end_close in to_tuples(
        run_sql(holdings_sql, awkward_dir)
    ):
        values[portfolio_id] += shares * (
            brute_force.share_price(closes[ticker]) if ticker in closes else end_close
        )
        repriced_counts[portfolio_id] += ticker in closes
    expected = [
        (portfolio_id, value, repriced_counts[portfolio_id])
        for portfolio_id, value in values.items()
    ]
    assert_same_rows(rough_run("portfolio_values").result().collect(), expected)


def test_portfolio_values_require_initialized_holdings(spark, tmp_path, deliver):
    with pytest.raises(RuntimeError, match="fix_holdings"):
        deliver(gains.LivePortfolioValues(spark, str(tmp_path / "job")), [])


def test_weekly_bars_exclude_superseded_closes(rough_run, awkward_dir):
    assert_matches_sql(
        rough_run("weekly_bars").result(),
        f"{FEED_BARS_CTE}, {sql.WEEKS} FROM weeks",
        awkward_dir,
    )


def test_arbitrarily_late_corrections_apply_without_a_state_store(
    spark, tmp_path, deliver
):
    job = WeeklyBars(spark, str(tmp_path / "job"))
    deliver(job, [update(1, "A", "2015-01-06", 10), update(2, "A", "2025-03-03", 20)])
    deliver(
        job,
        [
            update(3, "A", "2015-01-06", 11, "2025-03-04"),
            update(4, "A", "2025-03-03", 21),
        ],
    )
    assert sorted(row.week_close for row in job.result().collect()) == [11, 21]
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


@pytest.mark.parametrize(
    "name, tables",
    [
        ("weekly_drop_alerts", ["weeks", "alerts"]),
        ("portfolio_values", ["gains", "holdings", "values"]),
    ],
)
def test_single_ticker_batch_reads_one_bucket_per_table(
    spark, tmp_path, deliver, monkeypatch, name, tables
):
    tickers = [f"T{i}" for i in range(60)]
    period = (day("2025-01-01"), day("2025-12-31"))
    input_tables = {
        "daily_prices": [
            row for ticker in tickers for row in price_rows(ticker, {"2025-01-02": 10})
        ],
        "portfolios": [(i, Decimal(100), CHEAPEST_FIRST, *period) for i in range(60)],
        "portfolio_members": list(enumerate(tickers)),
    }
    job = FEED_JOBS[name].open(
        spark, str(tmp_path / "job"), write_tables(tmp_path, input_tables)
    )
    closes = product(tickers, [("2025-01-10", 10), ("2025-01-17", 5)])
    deliver(
        job, [update(i, ticker, *close) for i, (ticker, close) in enumerate(closes)]
    )
    rows_before = set(job.result().collect())
    scanned_paths = []
    read_parquet = DataFrameReader.parquet

    def record_paths_and_read(reader, *paths):
        scanned_paths.extend(map(Path, paths))
        return read_parquet(reader, *paths)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", record_paths_and_read)
        deliver(job, [update(999, "T7", "2025-01-17", 4)])
    assert len(set(job.result().collect()) - rows_before) == 1
    for table_dir in (tmp_path / "job" / table for table in tables):
        assert (
            len({bucket.name for bucket in table_dir.glob("*/version-*/bucket=*")}) > 12
        )
        (bucket,) = {
            path.name for path in scanned_paths if path.is_relative_to(table_dir)
        }
        assert bucket.startswith("bucket=")


def test_alerts_match_full_recomputation(rough_run, awkward_dir):
    expected_sql = f"""{FEED_BARS_CTE}, {sql.WEEKS}, {sql.COMPANY_NAMES}
        SELECT requested_symbol, company_name, week_start, previous_week_close, week_close, weekly_return
        FROM week_returns NATURAL LEFT JOIN names WHERE weekly_return <= -0.1"""
    assert_matches_sql(
        rough_run("weekly_drop_alerts").result(), expected_sql, awkward_dir
    )


def test_alert_is_retracted_when_previous_week_is_corrected(
    spark, frame, tmp_path, deliver
):
    job = WeeklyDropAlerts(
        spark, str(tmp_path / "job"), frame("companies", [("A Corp", "A")])
    )
    deliver(job, [update(1, "A", "2025-01-10", 100), update(2, "A", "2025-01-13", 80)])
    assert job.result().collect() == [("A", "A Corp", day("2025-01-13"), 100, 80, -0.2)]
    deliver(job, [update(3, "A", "2025-01-10", 82)])
    assert job.result().collect() == []


def test_closes_join_to_benchmark_regardless_of_arrival_order(rough_run, awkward_dir):
    bars = to_tuples(
        run_sql(
            f"{FEED_BARS_CTE} SELECT requested_symbol, trade_date, close_price FROM bars",
            awkward_dir,
        )
    )
    benchmark = {date: close for ticker, date, close in bars if ticker == BENCHMARK}
    expected = [
        (
            ticker,
            date,
            close,
            benchmark.get(date),
            close / benchmark[date] if date in benchmark else None,
        )
        for ticker, date, close in bars
        if ticker != BENCHMARK
    ]
    assert_same_rows(rough_run("relative_strength").result().collect(), expected)


def test_throttle_episodes_match_batch_sessionization(rough_run, awkward):
    throttle_events = sorted(
        {
            (row[7], row[1], row[5])
            for row in awkward["vendor_responses"]
            if row[6] == 429
        }
    )
    episodes = [[throttle_events[0]]]
    for previous, event in pairwise(throttle_events):
        if event[0] - previous[0] > timedelta(minutes=5):
            episodes.append([])
        episodes[-1].append(event)
    expected = [
        (events[0][0], events[-1][0], len(events), len({event[1] for event in events}))
        for events in episodes
    ]
    assert_same_rows(
        to_tuples(rough_run("throttle_episodes").result().toArrow()), expected
    )


def test_late_throttle_event_merges_two_episodes(spark, tmp_path, deliver):
    def make_throttle_event(row_id, time):
        return (
            row_id,
            row_id,
            "A",
            day("2025-01-01"),
            day("2025-12-31"),
            1,
            429,
            instant(f"2026-01-05T{time}"),
            None,
        )

    job = ThrottleEpisodes(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            make_throttle_event(1, "10:00"),
            make_throttle_event(2, "10:10"),
            make_throttle_event(3, "12:00"),
        ],
    )
    assert job.result().count() == 3
    deliver(job, [make_throttle_event(4, "10:05")])
    assert sorted(row.refusal_count for row in job.result().collect()) == [1, 3]


def make_delivery(row, landed_at=None):
    """Build a delivery row for an update. The arrival time defaults to the update's publication time."""
    return 0, instant(landed_at) if landed_at else row[-1], *row


def test_finalized_week_is_published_once_and_never_revised(
    spark, frame, tmp_path, deliver
):
    job = FinalizedWeeklyReport(
        spark, str(tmp_path / "job"), frame("companies", [("Up Corp", "UP")])
    )
    before_deadline = update(4, "DOWN", "2025-01-17", 5, "2025-01-20T11:59")
    deliver(
        job,
        [
            make_delivery(update(1, "UP", "2025-01-10", 10)),
            make_delivery(update(2, "DOWN", "2025-01-10", 10)),
        ],
    )
    deliver(
        job,
        [
            make_delivery(update(3, "UP", "2025-01-17", 11)),
            make_delivery(before_deadline),
        ],
    )
    assert job.result().collect() == []

    on_time = update(5, "UP", "2025-01-17", 15, "2025-01-18T09:00")
    at_deadline = make_delivery(update(6, "DOWN", "2025-01-17", 1, "2025-01-20T12:00"))
    deliver(
        job,
        [
            make_delivery(on_time),
            at_deadline,
            make_delivery(on_time, "2025-01-20T13:00"),
        ],
    )
    expected = [
        (day("2025-01-13"), "best_gain", "UP", "Up Corp", 10, 15, 0.5, 2),
        (day("2025-01-13"), "worst_drop", "DOWN", None, 10, 5, -0.5, 2),
    ]
    assert sorted(job.result().collect()) == expected

    late_updates = [
        update(7, "UP", "2025-01-17", 99, "2025-01-19T09:00"),
        update(8, None, "2025-01-17", 3),
        on_time,
    ]
    deliver(job, [make_delivery(row, "2025-01-21") for row in late_updates])
    assert sorted(job.result().collect()) == expected
    quarantined = {row.update_id: row.status for row in job.set_aside().collect()}
    assert quarantined == {6: "too_late", 7: "too_late", 8: "no_ticker"}


def test_future_dated_updates_are_quarantined_without_blocking_later_weeks(
    spark, frame, tmp_path, deliver
):
    job = FinalizedWeeklyReport(spark, str(tmp_path / "job"), frame("companies", []))
    future_updates = [
        update(1, None, "2025-01-10", 1, "2035-01-01"),
        update(2, "A", "2025-01-10", 999, "2035-01-01"),
    ]
    deliver(job, [make_delivery(row, "2025-01-10T21:00") for row in future_updates])
    closes = {"2025-01-10": 10, "2025-01-17": 12, "2025-01-24": 6}
    deliver(
        job,
        [
            make_delivery(update(update_id, "A", *close))
            for update_id, close in enumerate(closes.items(), 3)
        ],
    )
    assert {(row.week_start, row.weekly_return) for row in job.result().collect()} == {
        (day("2025-01-13"), 0.2)
    }
    assert {row.update_id: row.status for row in job.set_aside().collect()} == {
        1: "no_ticker",
        2: "future_dated",
    }


def test_replayed_batch_does_not_publish_duplicate_weeks(rough_run):
    row_counts = Counter(
        (row.week_start, row.metric)
        for row in rough_run("sealed_weekly_report").result().collect()
    )
    assert set(row_counts.values()) == {1}
