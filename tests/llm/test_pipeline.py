"""Test the pipeline end to end on a corpus with a targeted case for each stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture
def run(spark, frame, tmp_path):
    """Return a function that runs the pipeline on the given tables and returns each stage's output."""

    def run_pipeline(docs_df, labels, items):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        frame("doc_id bigint, quality int, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        frame("item_id bigint, text string", items).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
        return [
            spark.read.parquet(str(tmp_path / "work" / name / "version-000001"))
            for name in STAGE_NAMES
        ]

    return run_pipeline


def test_each_stage_drops_expected_rows_and_preserves_columns(corpus, run):
    rng = Random(3)
    clean_texts = [prose(rng, 80) for _ in range(120)]
    benchmark_text = prose(rng, 30)
    low_quality_texts = [prose(rng, 80).replace(" ", " | ") for _ in range(12)]
    injected_texts = [
        clean_texts[0].replace("k", "K"),
        f"{prose(rng, 60)} {benchmark_text}",
    ]
    rows = documents(clean_texts + low_quality_texts + injected_texts) + odd_documents()
    labels = [(doc_id, int(doc_id < 120), 0) for doc_id in range(60, 129)]
    docs_df = with_clashing_columns(corpus(rows))
    stage_dfs = run(docs_df, labels, [(1, benchmark_text)])

    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    too_short = Counter([None, *range(9_000, 9_006)])
    assert (
        Counter(row[0] for row in rows) - filtered
        == Counter(range(120, 132)) + too_short
    )
    assert filtered - deduplicated == {132: 1, 9_009: 2, 9_010: 1}
    assert deduplicated - decontaminated == {133: 1}
    assert (
        mixed.keys() <= decontaminated.keys()
        and mixed != decontaminated
        and sharded == mixed
    )
    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
    assert_clashing_columns_preserved(stage_dfs[-1], but=("size", "shard", "position"))


def test_handles_empty_tables(corpus, run):
    assert all(df.isEmpty() for df in run(corpus([]), [], []))


def test_cli_resumes_after_last_completed_stage(spark, corpus, tmp_path, monkeypatch):
    def first_stage(spark, docs_df, sf_dir):
        calls.append(sf_dir)
        return docs_df.filter("doc_id > 0")

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id > 1 OR raise_error('interrupted')")

    corpus(documents(["a", "b", "c"])).write.parquet(
        str(tmp_path / "data" / "documents.parquet")
    )
    calls = []
    cli_args = [
        f"--{name}-dir={tmp_path / name}" for name in ("data", "work", "output")
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("last", failing_stage)]
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.main(cli_args, spark)
    corpus_pipeline.STAGES[-1] = ("last", corpus_pipeline.split_into_shards)
    corpus_pipeline.main(cli_args, spark)
    assert len(calls) == 1 and {
        row.text for row in spark.read.parquet(str(tmp_path / "output")).collect()
    } == set("bc")


def test_rejects_resume_with_different_input_tables(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda spark, docs_df, sf_dir: docs_df)]
    )
    data_dir, other_dir, work_dir = (
        str(tmp_path / name) for name in ("first", "other", "work")
    )
    for input_dir in (data_dir, other_dir):
        corpus(documents(["a"])).write.parquet(f"{input_dir}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, data_dir, work_dir).count()
        == corpus_pipeline.run(spark, f"{data_dir}/", work_dir).count()
        == 1
    )
    corpus(documents(["b"], first_id=1)).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    for input_dir in (data_dir, other_dir):
        with pytest.raises(ValueError, match="other input tables"):
            corpus_pipeline.run(spark, input_dir, work_dir)
