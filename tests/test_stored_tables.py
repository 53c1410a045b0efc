"""Tests for incrementally written tables: batch replays, failed writes and compaction."""

from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from closebook.sources import stored
from closebook.sources.stored import (
    AppendOnlyTable,
    UpsertTable,
    DeduplicatedTable,
    VersionedTable,
)
from closebook.streaming.gains import RefreshedGains
from tests.building import day, days_between, instant, price_rows
from tests.measuring import measure_input_rows, measure_shuffle_write_bytes

NAME_VALUE_SCHEMA = "name string, value int"
VERSIONED_SCHEMA = "name string, value int, version int"


def test_rewriting_a_batch_overwrites_its_rows(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    assert table.read().collect() == [] and table.next_batch_id() == 0
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        table.write(batch_id, frame(NAME_VALUE_SCHEMA, [("a", value)]))
    assert sorted(table.read().collect()) == [("a", 1), ("a", 3)]
    assert table.read(before=1).collect() == [("a", 1)]


def test_partially_written_batch_is_not_committed(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    df = spark.range(0, 4, 1, 4).selectExpr(
        "IF(id = 3, raise_error('interrupted'), 'a') AS name", "1 AS value"
    )
    with pytest.raises(Exception, match="interrupted"):
        table.write(0, df)
    assert table.read().collect() == [] and table.next_batch_id() == 0


@pytest.mark.parametrize("fold_every", [stored.FOLD_EVERY, 2])
def test_drops_duplicates_regardless_of_lateness(
    spark, frame, tmp_path, monkeypatch, fold_every
):
    monkeypatch.setattr(stored, "FOLD_EVERY", fold_every)
    schema = "name string, sent_on date"
    table = DeduplicatedTable(spark, str(tmp_path), schema, ["name"], "sent_on")
    old = ("old", day("2020-01-01"))
    new = ("new", day("2025-01-01"))
    for batch_id, rows in enumerate([[old, old], [], [new, old], [new]]):
        table.merge(batch_id, frame(schema, rows))
    assert sorted(table.read().collect()) == [new, old]


def test_upserts_and_deletes_apply_across_compactions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"])
    states = [{"a": 0, "b": 0, "c": 0}]
    table.initialise(frame(NAME_VALUE_SCHEMA, list(states[0].items())))
    for batch_id, changes in enumerate(
        [{"a": 1}, {"b": None, "d": 2}, {"a": None}, {"b": 4}, {"a": 5, "d": None}]
    ):
        table.merge(
            batch_id,
            frame(NAME_VALUE_SCHEMA, list(changes.items())),
            removed=isnull("value"),
        )
        states.append(
            {
                name: value
                for name, value in (states[-1] | changes).items()
                if value is not None
            }
        )
    assert len(list(tmp_path.glob("snapshot-*"))) == 3
    assert [
        dict(table.read(before=batch_id).collect()) for batch_id in range(6)
    ] == states


def test_small_batches_are_compacted_and_no_longer_read(
    spark, frame, tmp_path, monkeypatch
):
    for setting, value in {
        "FOLD_EVERY": 1,
        "FOLD_SHARE": 1_000,
        "FOLD_COUNT": 2,
    }.items():
        monkeypatch.setattr(stored, setting, value)
    table = AppendOnlyTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    table.initialise(frame(NAME_VALUE_SCHEMA, [("start", -1)]))
    for batch_id in range(6):
        table.write(batch_id, frame(NAME_VALUE_SCHEMA, [("added", batch_id)]))
    assert sorted(row.value for row in table.read().collect()) == list(range(-1, 6))

    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert superseded == {
        "snapshot-000000002",
        *(f"batch-00000000{i}" for i in range(4)),
    }
    required_dfs = [
        table.read(),
        table.read(before=5),
        table.batch(5),
        table.read(before=0),
    ]
    assert superseded.isdisjoint(
        Path(file).parents[1].name for df in required_dfs for file in df.inputFiles()
    )


def test_replace_writes_only_changed_rows(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"])
    table.merge(0, frame(NAME_VALUE_SCHEMA, [("same", 1), ("changed", 2), ("gone", 3)]))
    table.replace(
        1,
        table.read(),
        frame(NAME_VALUE_SCHEMA, [("same", 1), ("changed", 5), ("new", 6)]),
    )
    assert dict(table.read().collect()) == {"same": 1, "changed": 5, "new": 6}
    assert {row.name for row in table.batch(1).collect()} == {"changed", "gone", "new"}


def test_stale_versions_are_ignored_even_after_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_EVERY", 2)
    table = VersionedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["name"], ["version"]
    )
    table.initialise(
        frame(VERSIONED_SCHEMA, [("a", 0, None), ("b", 0, None), ("c", 0, None)])
    )
    batches = [
        [("a", 9, 9), ("a", 7, 7)],
        [("d", 5, 5)],
        [("a", 8, 8), ("b", 1, 1), ("d", 6, 6)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(batch_id, frame(VERSIONED_SCHEMA, rows))
    assert len(list(tmp_path.glob("snapshot-*"))) == 2
    assert sorted(table.read().collect()) == [
        ("a", 9, 9),
        ("b", 1, 1),
        ("c", 0, None),
        ("d", 6, 6),
    ]
    assert sorted(table.touched_by(2, "name != 'd'").collect()) == [
        ("a", 9, 9),
        ("b", 1, 1),
    ]


def test_withdrawn_endpoints_are_replaced_without_shuffling_unaffected_tickers(
    spark, frame, tmp_path
):
    session = spark.newSession()
    count = stored.PUSHDOWN_LIMIT + 1
    # Disable automatic broadcast joins to simulate a large feed, where every table exceeds the threshold.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    prices = session.range(1_000_000).selectExpr(
        "concat('T', id div 100) AS requested_symbol",
        "date_add(DATE '2025-01-01', int(id % 100)) AS trade_date",
        "sqrt(id + 1) AS close_price",
    )
    job = RefreshedGains(session, str(tmp_path))
    job.load_history(prices)
    published = instant("2025-06-01T12:00")
    withdrawals = frame(
        "price_updates",
        [(n, f"T{n}", day("2025-01-01"), None, True, published) for n in range(count)],
    )

    assert (
        measure_shuffle_write_bytes(session, lambda: job.apply(withdrawals, 0))
        < 2_000_000
    )
    updated_df = (
        job.result()
        .filter("start_date != '2025-01-01'")
        .select("requested_symbol", "start_date")
    )
    assert dict(updated_df.collect()) == {
        f"T{n}": day("2025-01-02") for n in range(count)
    }


def test_history_is_scanned_once_and_only_to_replace_a_withdrawn_endpoint(
    spark, frame, tmp_path
):
    closes = dict.fromkeys(days_between("2025-01-01", "2025-12-31"), 10.0)
    job = RefreshedGains(spark, str(tmp_path))
    published = instant("2026-01-05T12:00")
    job.load_history(frame("daily_prices", price_rows("A", closes)))
    correction = frame(
        "price_updates", [(1, "A", day("2025-12-31"), 15.0, False, published)]
    )
    withdrawal = frame(
        "price_updates", [(2, "A", day("2025-01-01"), None, True, published)]
    )

    assert measure_input_rows(spark, lambda: job.apply(correction, 0)) < len(closes)
    assert measure_input_rows(spark, lambda: job.apply(withdrawal, 1)) < 2 * len(closes)
    assert job.result().collect() == [
        ("A", day("2025-01-02"), 10, day("2025-12-31"), 15, 0.5, 0)
    ]


@pytest.mark.parametrize("fold_every", [stored.FOLD_EVERY, 2])
def test_merge_handles_nulls_duplicates_and_empty_batches(
    spark, frame, tmp_path, monkeypatch, fold_every
):
    monkeypatch.setattr(stored, "FOLD_EVERY", fold_every)
    table = VersionedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["name"], ["version"]
    )
    initial_rows = {("a", 0, None), ("b", 0, None), ("c", 0, None), (None, 0, None)}
    table.initialise(frame(VERSIONED_SCHEMA, list(initial_rows)))
    assert set(table.read().collect()) == initial_rows

    first_batch = {("a", 1, 5), ("b", 1, None)}
    for batch_id, rows in enumerate(
        [2 * list(first_batch), [], [("a", 2, 4), ("a", 1, 5)]]
    ):
        table.merge(batch_id, frame(VERSIONED_SCHEMA, rows))
        current_rows = table.read().collect()
        assert len(current_rows) == 4 and set(current_rows) == {
            *first_batch,
            ("c", 0, None),
            (None, 0, None),
        }
    affected_rows = [
        sorted(table.touched_by(batch_id, "true").collect()) for batch_id in range(3)
    ]
    assert affected_rows == [sorted(first_batch), [], [("a", 1, 5)]]
