"""Test the batch jobs and CLI by checking their output files.

The malformed lines and payloads are synthetic test data.
"""

import csv
import json
import os
from pathlib import Path

import pytest

from closebook import cli
from closebook.jobs import consolidation, history, ingest, loading, reports
from closebook.operators.answers import METRICS
from closebook.operators.companies import get_listed_tickers
from closebook.plans import shared_sql as sql
from closebook.plans.ingest import UPSERT_PRICE_TABLE_SQL, WRITE_PRICES_SQL
from closebook.plans.reports import combined_report_sql
from closebook.sources import csv_files
from closebook.sources.tables import (
    read_table,
    read_tables,
    save_table,
    read_saved_table,
)
from closebook.sources.versions import resolve_read_path
from tests.building import day, instant
from tests.comparing import assert_matches_sql, assert_same_rows

COMPANY_LIST_CSV = (
    'company_name,symbol\r\n"Agents, ""Secret""",007\r\nFaces’ Inc.,FB\r\nLost,\r\n'
)

PRICES_CSV = """symbol,requested_symbol,trade_date,close_price
META,FB,2025-01-02,100
META,FB,2025-01-10,"70.0"
META,FB,2025-01-1
007,007,2025-01-02,3
007,007,2025-01-10,N/A

007,007,2025-01-17,4.5e+00
"""


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "companies.csv").write_text(COMPANY_LIST_CSV, encoding="utf-8")
    (tmp_path / "prices.csv").write_text(PRICES_CSV)
    return str(tmp_path / "companies.csv"), str(tmp_path / "prices.csv")


def read_result_rows(output_dir):
    with (output_dir / "results.csv").open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def payload(closes):
    return json.dumps(
        {
            "results": [
                {"t": int(instant(ts).timestamp() * 1000), "c": closes[ts]}
                for ts in closes
            ]
        }
    )


def test_offline_report_writes_single_ordered_file_and_overwrites_on_rerun(
    spark, inputs, tmp_path
):
    for strategy in ("maximize_utilization", "expensive_first"):
        report = reports.report_from_price_files(
            spark, *inputs, str(tmp_path), strategy
        )
    header, gain, portfolio, growth, drop = read_result_rows(tmp_path)
    assert header == [
        "metric",
        "symbol",
        "company_name",
        "value",
        "start_date",
        "end_date",
        "details",
    ]
    assert (gain[0], portfolio[0], growth[0], drop[0]) == METRICS
    assert gain[1:4] == ["007", 'Agents, "Secret"', "0.5"] and drop[1:4] == [
        "FB",
        "Faces’ Inc.",
        "-0.3",
    ]
    assert (
        portfolio[1:6] == ["", "", "21998.5", "", ""]
        and "expensive_first" in portfolio[6]
    )
    assert report.rejected_count == 2 and report.results.count() == 4
    assert (tmp_path / "prices.csv").read_text() == PRICES_CSV


def test_unknown_strategy_raises_before_writing_output(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="leftover strategy"):
        reports.report_from_price_files(
            spark, *inputs, str(tmp_path / "out"), "cheapest"
        )
    assert not (tmp_path / "out").exists()


def test_invalid_lines_are_quarantined_with_file_name_text_and_reason(
    spark, inputs, tmp_path
):
    loaded = loading.load_price_lines(
        csv_files.read_price_lines(spark, inputs[1]), str(tmp_path)
    )
    assert sorted(
        loaded.rejected.select("file_name", "line_text", "status").collect()
    ) == [
        ("prices.csv", "007,007,2025-01-10,N/A", "bad_close"),
        ("prices.csv", "META,FB,2025-01-1", "malformed"),
    ]


def test_company_names_round_trip_through_csv(
    spark, awkward, awkward_dir, tmp_path, caplog
):
    csv_files.write_csv(
        read_table(spark, awkward_dir, "companies"), str(tmp_path / "list")
    )
    with caplog.at_level("INFO", "closebook"):
        companies = loading.load_company_list(spark, str(tmp_path / "list"))
    assert_same_rows(companies.collect(), awkward["companies"])
    assert "2 rows of the company list have no symbol" in caplog.text
    assert get_listed_tickers(companies).filter("requested_symbol = 'A'").collect() == [
        ("A", "Another name", 3)
    ]


def test_company_list_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "list.csv").write_text("symbol,company_name\nA,A Corp\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        loading.load_company_list(spark, str(tmp_path / "list.csv"))


def test_csv_round_trip_distinguishes_empty_string_from_null(spark, frame, tmp_path):
    schema = "one string, other string"
    rows = [("", None), (None, ""), (" ", "\n")]
    csv_files.write_csv(frame(schema, rows), str(tmp_path / "rows"))
    assert_same_rows(
        csv_files.read_written_csv(spark, str(tmp_path / "rows"), schema).collect(),
        rows,
    )


def test_ingest_reports_missing_data_and_is_idempotent(frame, tmp_path):
    def make_response(response_id, symbol, status, body):
        return (
            response_id,
            response_id,
            symbol,
            day("2025-01-01"),
            day("2025-12-31"),
            1,
            status,
            instant("2026-01-05"),
            body,
        )

    valid_body = payload(
        {
            "2024-12-31T23:00": 1,
            "2025-01-02T02:00": 10,
            "2025-01-03": 0,
            "2025-01-09": 12,
        }
    )
    companies = frame(
        "companies", [("Faces", "FB"), ("Cut", "CUT"), ("Unasked", "NONE")]
    )
    rows = [
        make_response(1, "META", 200, valid_body),
        make_response(2, "CUT", 200, valid_body[:-1]),
        make_response(3, "CUT", 429, "{}"),
    ]
    responses = frame("vendor_responses", rows)
    for _ in range(2):
        result = ingest.ingest_prices(companies, responses, str(tmp_path))
    assert sorted(result.prices.collect()) == [
        ("META", "FB", day("2025-01-02"), 10),
        ("META", "FB", day("2025-01-09"), 12),
    ]
    failures = {row.outcome: row.payload for row in result.failed_answers.collect()}
    assert failures == {"unreadable": valid_body[:-1], "throttled": "{}"}
    assert [
        (row.response_id, row.item_no) for row in result.unusable_items.collect()
    ] == [(1, 2)]
    assert {row.requested_symbol for row in result.unpriced_tickers.collect()} == {
        "CUT",
        "NONE",
    }

    reports.report_from_saved_prices(companies, str(tmp_path))
    assert read_result_rows(tmp_path)[1][:4] == [
        "max_relative_gain",
        "FB",
        "Faces",
        "0.2",
    ]

    ingest.explode_responses(responses, str(tmp_path))
    without_bars = read_saved_table(
        companies.sparkSession, str(tmp_path / "symbols_without_bars")
    )
    assert without_bars.collect() == [("CUT", ["throttled", "unreadable"])]


def test_history_is_partitioned_by_year_and_replaced_on_rerun(
    spark, awkward_dir, tmp_path
):
    prices = read_table(spark, awkward_dir, "daily_prices")
    shifted = prices.selectExpr(
        "* EXCEPT (trade_date)", "add_months(trade_date, -120) AS trade_date"
    )
    history.write_price_history(shifted, str(tmp_path))
    result = history.write_price_history(prices, str(tmp_path))
    assert_matches_sql(result.prices, WRITE_PRICES_SQL, awkward_dir)
    partitions = {
        path.name
        for path in Path(resolve_read_path(spark, str(tmp_path / "prices"))).glob("*=*")
    }
    assert partitions == {f"trade_year={year}" for year in range(2023, 2027)}
    is_valid = f"requested_symbol IS NOT NULL AND trade_date IS NOT NULL AND {sql.USABLE_CLOSE}"
    rejected_sql = f"FROM daily_prices WHERE ({is_valid}) IS NOT TRUE"
    assert_matches_sql(result.rejected.drop("reason"), rejected_sql, awkward_dir)
    assert result.rejected_count == result.rejected.count() > 0


def test_merge_handles_interrupted_repeated_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    prices, updates = read_tables(spark, awkward_dir, "daily_prices", "price_updates")
    table = history.PriceTable(spark, str(tmp_path))
    table.load_history(prices)
    table.merge(updates.filter("published_at >= '2026-01-05'"))
    with pytest.raises(Exception, match="interrupted"):
        table.merge(updates.filter("update_id >= 0 OR raise_error('interrupted')"))
    for batch in (updates.filter("published_at < '2026-01-05'"), updates):
        table = history.PriceTable(spark, str(tmp_path))
        table.load_history(prices)
        table.merge(batch)
        assert_matches_sql(table.bars(), UPSERT_PRICE_TABLE_SQL, awkward_dir)
    rejected_rows = table.unusable.read().collect()
    assert {row.status for row in rejected_rows} == {
        "no_ticker",
        "no_date",
        "bad_close",
    }
    assert len({row.update_id for row in rejected_rows}) == len(rejected_rows)


def test_responses_truncated_at_item_limit_are_reported(spark, awkward_dir, tmp_path):
    companies, responses = read_tables(
        spark, awkward_dir, "companies", "vendor_responses"
    )
    capped = ingest.ingest_prices(companies, responses, str(tmp_path)).capped_answers
    assert set(capped.select("first_date", "last_date").collect()) == {
        (day("1969-12-31"), day("1983-09-08"))
    }


def test_cli_reports_from_landing_dir_within_requested_date_range(
    spark, frame, inputs, tmp_path
):
    closes = {
        "META": {"2025-01-02": 10, "2025-01-09": 30, "2025-02-03": 1},
        "007": {"2025-01-02": 5},
    }
    common_fields = day("2025-01-01"), day("2025-01-31"), 1, 200, instant("2026-01-05")
    responses = [
        (i, i, symbol, *common_fields, payload(closes[symbol]))
        for i, symbol in enumerate(closes)
    ]
    frame("vendor_responses", responses).write.parquet(str(tmp_path / "landing"))
    source_args = [
        "--companies",
        inputs[0],
        "--landing-dir",
        str(tmp_path / "landing"),
        "--end-date",
        "2025-01-31",
    ]
    cli.main(
        ["report", *source_args, "--output-dir", str(tmp_path), "--allocation", "100"],
        spark,
    )
    _, gain, portfolio, *_ = read_result_rows(tmp_path)
    assert (gain[1], gain[3], portfolio[3]) == ("FB", "2.0", "400.0")


def test_consolidation_counts_and_saves_rejected_records_from_every_source(
    spark, awkward_dir, tmp_path
):
    result = consolidation.consolidate(
        consolidation.PriceSources.open(spark, awkward_dir), str(tmp_path)
    )
    lines = read_saved_table(spark, str(tmp_path / "loaded_prices"))
    counts = {"quarantined_lines": lines.filter("outcome = 'quarantined'").count()}
    counts |= {
        name: read_saved_table(spark, str(tmp_path / name)).count()
        for name in result.set_aside.keys() - counts.keys()
    }
    assert result.set_aside == counts and len(counts) == 6 and all(counts.values())


def test_consolidation_defaults_to_example_data_and_report_is_reproducible(
    spark, tmp_path
):
    cli.main(["consolidate", "--output-dir", str(tmp_path)], spark)
    prices = read_saved_table(spark, str(tmp_path / "prices")).filter(
        "requested_symbol != 'CLDB'"
    )
    assert [row[2:] for row in sorted(prices.collect())] == [
        (40, "history", 2, False),
        (52.5, "history", 2, True),
        (42, "feed", 2, True),
        (310, "files", 1, False),
        (295.5, "files", 1, False),
        (330, "vendor", 1, False),
    ]
    _, gain, _, _, drop = first_report = read_result_rows(tmp_path)
    assert (gain[1:4], drop[1:4]) == (
        ["CLDB", "Cloudberry Foods", "0.6"],
        ["ACRN", "Acorn Robotics", "-0.2"],
    )

    demo_dir = tmp_path / "demo"
    cli.main(["example", "--output-dir", str(demo_dir)], spark)
    report_args = [
        "report",
        "--companies",
        str(demo_dir / "company_list"),
        "--output-dir",
        str(demo_dir),
    ]
    cli.main([*report_args, "--stored", str(tmp_path)], spark)
    assert read_result_rows(demo_dir) == first_report
    cli.main([*report_args, "--price-files", str(demo_dir / "price_files")], spark)
    assert (
        read_result_rows(demo_dir)[1] == gain
        and read_result_rows(demo_dir)[4][1] == "BRKD"
    )
    with pytest.raises(FileExistsError):
        cli.main(["example", "--output-dir", str(demo_dir)], spark)


def test_cli_reports_from_saved_payloads_and_prefers_latest_file(
    spark, inputs, tmp_path
):
    payloads = {
        "symbol=007/first.json": payload({"2025-01-02": 5, "2025-01-09": 50}),
        "symbol=007/again.json": json.dumps(
            json.loads(payload({"2025-01-09": 10})), indent=2
        ),
        "symbol=META/cut.json": payload({"2025-01-02": 1, "2025-01-09": 99})[:-1],
    }
    for mtime, (name, text) in enumerate(payloads.items(), start=1_700_000_000):
        file = tmp_path / "answers" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (mtime, mtime))
    path_args = [
        "--payload-dir",
        str(tmp_path / "answers"),
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(["report", "--companies", inputs[0], *path_args], spark)
    assert read_result_rows(tmp_path)[1][1:4] == ["007", 'Agents, "Secret"', "1.0"]
    assert [
        row.symbol
        for row in read_saved_table(spark, str(tmp_path / "failed_answers")).collect()
    ] == ["META"]


def test_cli_reports_on_stored_history_and_merged_updates(spark, awkward_dir, tmp_path):
    def assert_report_matches(bars_sql):
        source_args = ["--companies", str(tmp_path / "list"), "--stored", str(tmp_path)]
        cli.main(["report", *source_args, "--output-dir", str(tmp_path)], spark)
        results = csv_files.read_written_csv(
            spark, str(tmp_path / "results.csv"), csv_files.RESULT_SCHEMA
        )
        assert_matches_sql(
            results, combined_report_sql(f"bars AS ({bars_sql})"), awkward_dir
        )

    csv_files.write_csv(
        read_table(spark, awkward_dir, "companies"), str(tmp_path / "list")
    )
    path_args = [
        "--prices",
        f"{awkward_dir}/daily_prices.parquet",
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(["store", *path_args], spark)
    assert_matches_sql(
        read_saved_table(spark, str(tmp_path / "prices")), WRITE_PRICES_SQL, awkward_dir
    )
    assert_report_matches(WRITE_PRICES_SQL)

    cli.main(
        ["merge", *path_args, "--updates", f"{awkward_dir}/price_updates.parquet"],
        spark,
    )
    assert_matches_sql(
        history.PriceTable(spark, str(tmp_path)).bars(),
        UPSERT_PRICE_TABLE_SQL,
        awkward_dir,
    )
    assert_report_matches(f"FROM ({UPSERT_PRICE_TABLE_SQL})")


@pytest.mark.parametrize(
    "command, purpose", [("query", "five worst tickers"), ("stream", "Keeps an alert")]
)
def test_cli_help_describes_queries_and_streams(capsys, command, purpose):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert purpose in capsys.readouterr().out


def test_cli_runs_queries_and_streams(spark, awkward_dir, tmp_path):
    path_args = ["--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
    cli.main(["query", "max_weekly_drop", *path_args], spark)
    assert read_saved_table(spark, str(tmp_path / "max_weekly_drop")).count() == 1

    read_table(spark, awkward_dir, "price_updates").write.parquet(
        str(tmp_path / "landing")
    )
    cli.main(
        [
            "stream",
            "update_log",
            *path_args,
            "--landing-dir",
            str(tmp_path / "landing"),
        ],
        spark,
    )
    assert list((tmp_path / "update_log" / "log").glob("batch-*/version-*/_SUCCESS"))


@pytest.mark.parametrize("name", ["history", "père & fils 100%"])
def test_job_does_not_overwrite_its_input(spark, frame, tmp_path, name):
    output_dir = tmp_path / name
    frame("daily_prices", [("A", "A", day("2025-01-02"), 1.0)]).write.parquet(
        str(output_dir / "prices")
    )
    with pytest.raises(FileExistsError, match="in use for something else"):
        cli.main(
            [
                "store",
                f"--prices={output_dir / 'prices'}",
                f"--output-dir={output_dir}",
            ],
            spark,
        )
    assert spark.read.parquet(str(output_dir / "prices")).count() == 1


@pytest.mark.parametrize("write", [csv_files.save_csv, save_table])
@pytest.mark.parametrize("target", ["", "mine.csv"])
def test_unmanaged_files_are_not_overwritten(spark, tmp_path, write, target):
    (tmp_path / "mine.csv").write_text(PRICES_CSV)
    with pytest.raises(FileExistsError, match="mine.csv"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "mine.csv").read_text() == PRICES_CSV


def test_save_table_recovers_from_interrupted_write(spark, tmp_path):
    (tmp_path / "version-000001" / "_temporary" / "0").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="written to the end"):
        read_saved_table(spark, str(tmp_path))
    assert save_table(spark.range(3), str(tmp_path)).count() == 3


def test_rerun_preserves_old_versions_and_is_visible_only_after_commit(spark, tmp_path):
    first_version = save_table(spark.range(3), str(tmp_path))
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="interrupted"):
        save_table(
            spark.range(8).filter("id < 7 OR raise_error('interrupted')"), str(tmp_path)
        )
    assert read_saved_table(spark, str(tmp_path)).count() == 3
    save_table(first_version.filter("id > 0"), str(tmp_path))
    assert read_saved_table(spark, str(tmp_path)).count() == 2
    assert first_version.count() == 3 and original_files < set(tmp_path.rglob("*"))


def test_large_csv_output_is_split_into_files_for_parallel_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 4)
    csv_files.save_csv(spark.range(10, numPartitions=1), str(tmp_path))
    df = csv_files.read_written_csv(spark, str(tmp_path), "id bigint")
    assert len(df.inputFiles()) == 3 and sorted(row.id for row in df.collect()) == list(
        range(10)
    )
