"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` contains
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. All stages but the last return exactly their
input columns, regardless of name. Null text is treated as empty, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.llm import (
    decontamination,
    mixing,
    quality_rules,
    recipe,
    sharding,
    simhash,
)
from closebook.llm.corpus import read_corpus_table, unique_column_name
from closebook.session import build_session
from closebook.sources.folders import folder_bytes, qualify_path, subfolder_names
from closebook.sources.tables import save_table
from closebook.sources.versions import latest_committed_version

INPUT_TABLES = ("documents.parquet", "labels.parquet", "benchmark.parquet")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from the labels, including null and empty texts."""
    rules = quality_rules.learn_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality_rules.drop_low_quality(docs, rules)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, only once even if that row is duplicated."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, one row per sampled document per epoch. Null is a distinct language or source."""
    epoch_col = unique_column_name(docs, "epoch")
    return mixing.sample_mixture(
        docs, recipe.build_training_recipe(), epoch_column=epoch_col
    ).documents.drop(epoch_col)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``position`` to every row, including duplicates, overwriting those columns if present."""
    return sharding.assign_shards(
        docs, recipe.SHARD_COUNT, new_checkpoint_path(spark, "slot-map")
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each output as Parquet and reading it back for the next stage.

    Outputs are written to ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    Passing the directory of an interrupted run resumes after the last completed stage. A directory
    created for input tables with different paths or sizes raises ``ValueError``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    if work_dir:
        _bind_work_dir_to_input(spark, work_dir, sf_dir)
    else:
        work_dir = new_checkpoint_path(spark, "corpus")
    for name, stage in STAGES:
        if committed_path := latest_committed_version(spark, f"{work_dir}/{name}"):
            docs = spark.read.parquet(committed_path)
        else:
            docs = save_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _bind_work_dir_to_input(spark: SparkSession, work_dir: str, sf_dir: str) -> None:
    """Record or verify the input fingerprint of ``work_dir`` so its outputs are not reused for different tables."""
    table_paths = [
        f"{sf_dir}/{name}"
        for name in sorted(subfolder_names(spark, sf_dir))
        if name in INPUT_TABLES
    ]
    manifest = [
        (qualify_path(spark, path), folder_bytes(spark, path)) for path in table_paths
    ]
    digest = sha256(repr(manifest).encode()).hexdigest()
    stored_digests = subfolder_names(spark, f"{work_dir}/input")
    if not stored_digests:
        spark.createDataFrame(manifest, "path string, bytes bigint").write.parquet(
            f"{work_dir}/input/{digest}"
        )
    elif stored_digests != [digest]:
        raise ValueError(
            f"{work_dir} holds the results for other input tables. Give a new work folder."
        )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline and write its shards, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument("--output-dir", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's result, so that an interrupted run can carry on",
    )
    options = parser.parse_args(arguments)
    sharding.write_shards(
        run(spark or build_session(), options.data_dir, options.work_dir),
        options.output_dir,
    )


if __name__ == "__main__":
    main()
