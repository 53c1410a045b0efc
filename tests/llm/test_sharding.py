"""Test shard balance, contiguous row positions and slot map versioning."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from closebook.llm.sharding import SlotMap, SlotMapStore, assign_shards, write_shards
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)


def make_variable_length_documents(count, first_id=0):
    rng = Random(first_id)
    return documents(
        [prose(rng, rng.randint(1, 60)) if n % 3 else "a copy" for n in range(count)],
        first_id,
    )


def get_shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


def assert_contiguous_positions(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_independent_of_row_order(corpus, tmp_path):
    rows = make_variable_length_documents(3_000)
    baseline, reordered = (
        assign_shards(corpus(rows[::step]), 7, str(tmp_path / str(step))).collect()
        for step in (1, -1)
    )
    assert sorted(baseline) == sorted(reordered)
    assert_contiguous_positions(baseline)
    assert sorted(get_shard_sizes(baseline)) == list(range(7)) and max(
        get_shard_sizes(baseline).values()
    ) < 1.01 * min(get_shard_sizes(baseline).values())


def test_rebalancing_versions_slot_map_and_moves_rows_only_to_new_shard(
    spark, corpus, tmp_path
):
    docs_df = corpus(make_variable_length_documents(3_000))
    store = SlotMapStore(spark, str(tmp_path))
    initial, rerun, rebalanced = (
        sorted(assign_shards(docs_df, count, store.folder).collect())
        for count in (7, 7, 8)
    )
    assert initial == rerun and store.versions() == [1, 2]
    initial_map = store.load(1)
    assert [initial_map.shards[row.virtual_slot] for row in rebalanced] == [
        row.shard for row in initial
    ]
    assert {
        after.shard
        for before, after in zip(initial, rebalanced)
        if before.shard != after.shard
    } == {7}
    assert max(get_shard_sizes(rebalanced).values()) < 1.02 * min(
        get_shard_sizes(rebalanced).values()
    )


def test_skips_incomplete_slot_map_version(spark, corpus, tmp_path):
    (tmp_path / "version=1").mkdir()
    assert (
        assign_shards(corpus(documents(["a"])), 2, str(tmp_path)).first().map_version
        == 2
    )
    assert SlotMapStore(spark, str(tmp_path)).versions() == [2]


def test_removing_a_shard_moves_only_its_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1_000)}
    five_shard_map = SlotMap(0, 0, (-1,) * 1_000).edited(sizes, 5, 0.01)
    four_shard_map = five_shard_map.edited(sizes, 4, 0.01)
    assert {
        before
        for before, after in zip(five_shard_map.shards, four_shard_map.shards)
        if before != after
    } == {4}
    with pytest.raises(ValueError, match="number of shards"):
        four_shard_map.edited(sizes, 0, 0.01)


def test_oversized_slot_gets_dedicated_shard():
    balanced_map = SlotMap(0, 0, (-1,) * 90).edited(
        dict.fromkeys(range(90), 10), 3, 0.01
    )
    skewed_map = balanced_map.edited(dict.fromkeys(range(90), 10) | {0: 5_000}, 3, 0.01)
    assert sorted(Counter(skewed_map.shards).values()) == [1, 44, 45]


@pytest.mark.parametrize("sources", [1, 1_500])
def test_distributes_hot_key_across_shards_and_partitions(corpus, tmp_path, sources):
    base_rows = make_variable_length_documents(3_000)
    hot_key_rows = [
        (None, "the same text " * 20, "en", f"src{n % sources}", None)
        for n in range(1_500)
    ]

    def collect_assignments(rows, dir_name):
        docs_df = with_clashing_columns(corpus(rows)).withColumn(
            "tags", create_map(lit("of"), "source")
        )
        sharded_df = assign_shards(docs_df, 7, str(tmp_path / dir_name), slot_count=512)
        return sharded_df.withColumn("task", spark_partition_id()).collect()

    baseline = collect_assignments(base_rows, "alone")
    skewed = collect_assignments(base_rows + hot_key_rows, "together")
    assert Counter(row[:5] for row in skewed) == Counter(base_rows + hot_key_rows)
    assert all(row.tags == {"of": row.source} and row["a.b"] == "a.b" for row in skewed)
    assert_contiguous_positions(skewed)
    assert max(get_shard_sizes(skewed).values()) < 1.02 * min(
        get_shard_sizes(skewed).values()
    )
    assert (
        max(Counter(row.task for row in skewed if row.doc_id is None).values())
        < len(hot_key_rows) / 2
    )
    assert {(row.doc_id, row.virtual_slot) for row in baseline} < {
        (row.doc_id, row.virtual_slot) for row in skewed
    }


def test_assigns_shards_to_all_edge_case_rows(corpus, tmp_path):
    rows = odd_documents()
    result_df = assign_shards(with_clashing_columns(corpus(rows)), 3, str(tmp_path))
    assignments = result_df.collect()
    assert Counter(row[:5] for row in assignments) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in assignments)
    assert_contiguous_positions(assignments)
    assert_clashing_columns_preserved(result_df, but=("size", "shard", "position"))


def test_empty_table_produces_balanced_slot_map(spark, corpus, tmp_path):
    assert assign_shards(corpus([]), 4, str(tmp_path), slot_count=1_000).collect() == []
    assert set(Counter(SlotMapStore(spark, str(tmp_path)).load(1).shards).values()) == {
        250
    }


def test_written_shards_contain_all_rows(spark, corpus, tmp_path):
    sharded_df = assign_shards(
        corpus(make_variable_length_documents(200)), 3, str(tmp_path / "map")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    reloaded_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert sorted(reloaded_df.collect()) == sorted(sharded_df.collect())
