"""Test the skew-handling utilities, using low limits so small inputs exercise the large-input code paths."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from closebook.distributed import checkpoints, graphs
from closebook.distributed.actions import run_concurrently
from closebook.distributed.ordering import with_running_totals
from closebook.distributed.skew import BROADCAST_LIMIT, HotKeys, broadcast_if_small
from closebook.operators.revisions import revision_history
from closebook.plans.ingest import PRICE_REVISION_HISTORY_SQL
from closebook.sources.tables import read_table
from tests.building import day, instant
from tests.comparing import assert_matches_sql, assert_same_rows


def test_running_totals_continue_across_blocks(frame):
    rng = Random(3)
    group_sizes = {"big": 900, "medium": 40, "single": 1, "other": 300}
    rows = [
        (name, position, rng.randint(-5, 5))
        for name, size in group_sizes.items()
        for position in range(size)
    ]
    expected = []
    for name in group_sizes:
        group = [row for row in rows if row[0] == name]
        expected += [
            (*row, row[1] + 1, total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    unordered_df = frame(
        "name string, place int, amount int", rng.sample(rows, len(rows))
    )
    totals_df = with_running_totals(
        unordered_df, ["name"], ["place"], number=lit(1), total="amount"
    )
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(frame, how):
    keys = ["hot"] * 300 + ["unmatched"] * 50 + ["rare", None]
    skewed_df = frame(
        "key string, number int", [(key, i) for i, key in enumerate(keys)]
    )
    lookup_df = frame(
        "key string, label string",
        [("hot", "one"), ("hot", "two"), ("rare", "three"), (None, "four")],
    )
    hot_keys = HotKeys.find(skewed_df, ["key"], limit=20)
    assert_same_rows(
        hot_keys.join(skewed_df, lookup_df, "number", how).collect(),
        skewed_df.join(lookup_df, "key", how).collect(),
    )
    assert (
        max(
            Counter(
                (row.key, row.part)
                for row in hot_keys.dealt(skewed_df, ["number"], "part").collect()
            ).values()
        )
        <= 40
    )


def test_broadcasts_only_when_row_count_is_within_limit(frame):
    df = frame("key string", [("a",)])
    assert broadcast_if_small(df, BROADCAST_LIMIT) is not df
    assert broadcast_if_small(df, BROADCAST_LIMIT + 1) is df


def test_connected_components_handles_long_paths_and_star_graphs(frame):
    nodes = [f"N{i:03d}" for i in Random(2).sample(range(300), 300)]
    path = nodes[:150]
    star = nodes[150:298]
    pair = nodes[298:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star if node != max(star)),
        tuple(pair),
    ]
    result_df = graphs.connected_components(
        frame("low string, high string", [tuple(sorted(edge)) for edge in edges])
    )
    assert_same_rows(
        result_df.collect(),
        [(node, min(group)) for group in (path, star, pair) for node in group],
    )


def test_revision_history_with_hot_keys_matches_sql(spark, awkward_dir):
    history_df = revision_history(
        read_table(spark, awkward_dir, "price_updates"), group_limit=4
    )
    assert_matches_sql(history_df, PRICE_REVISION_HISTORY_SQL, awkward_dir)


@pytest.mark.parametrize(
    "closes",
    [
        [5.0] * 80,
        [None] * 70 + [5.0] * 10,
        [4.0, *[5.0] * 78, 4.0],
        [4.0, 5.0, 5.0, None] * 20,
    ],
    ids=["never_changed", "long_withdrawn", "unchanged_through_blocks", "restless"],
)
def test_versions_are_merged_across_block_boundaries(frame, closes):
    rows = [
        (
            i,
            "HOT",
            day("2025-01-02"),
            close,
            close is None,
            instant("2025-01-02") + timedelta(hours=i // 2),
        )
        for i, close in enumerate(closes)
    ]
    updates_df = frame("price_updates", rows + rows[::3])
    assert_same_rows(
        revision_history(updates_df, group_limit=4).collect(),
        revision_history(updates_df).collect(),
    )


def test_checkpoint_paths_are_under_session_checkpoint_dir(spark):
    assert checkpoints.new_checkpoint_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_session_creates_checkpoint_dir_when_unset():
    configured_dirs = []
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = checkpoints.get_checkpoint_dir(
        SimpleNamespace(sparkContext=sc, conf={})
    )
    assert configured_dirs == [checkpoint_dir] and Path(checkpoint_dir).is_dir()


def test_concurrent_actions_preserve_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
