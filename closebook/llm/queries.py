"""Corpus-level reports. Each runs one operator with production settings on the tables in a directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size

from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.functions.columns import alias_columns
from closebook.llm import (
    decontamination,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    recipe,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    warc,
)
from closebook.llm.corpus import read_corpus_table
from closebook.llm.expressions import null_to_empty, format_spans

# Grades derived from labels: 0 is toxic regardless of quality, 1 is non-toxic but low quality, and 2 is clean.
CLEAN_GRADE = 2
GRADE_FROM_LABELS = "CASE toxic WHEN 1 THEN 0 WHEN 0 THEN 1 + quality END"


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, balanced by bytes, and its zero-based position in that shard as ``slot``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksummed_df = docs.select(
        "doc_id",
        "text",
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(
        checksummed_df, recipe.SHARD_COUNT, new_checkpoint_path(spark, "slot-map")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secret_report(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Report secrets per document, using patterns and a model fitted on labelled ``sample, is_secret`` rows."""
    findings_df = secret_scan.find_secrets(
        docs, secret_scan.RandomnessModel.fit(samples)
    )
    pattern_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.MODEL_KIND
    )
    return _build_span_report(
        findings_df, col("secrets"), pattern_spans, secret_scan.PATTERN_KINDS
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labels and report each document's expected grade and whether it is more likely clean than not."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality_classifier.fit_grade_model(docs, labels, expr(GRADE_FROM_LABELS))
    graded_df = quality_classifier.grade_documents(docs, model, CLEAN_GRADE)
    return graded_df.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def personal_data_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Report PII per document, using patterns and a tagger trained on labelled ``text, spans`` rows."""
    findings_df = personal_data.find_personal_data(
        docs, personal_data.SpanModel.fit(passages)
    )
    pattern_spans = F.filter("personal_data", lambda span: ~span.by_tagger)
    return _build_span_report(
        findings_df, col("personal_data"), pattern_spans, tuple(personal_data.PATTERNS)
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    token_counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), recipe.TOKENIZER_FILE
    )
    return token_counts_df.select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > recipe.CONTEXT_TOKENS).alias("over_limit"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the fixed and learned quality rules."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = quality_rules.apply_quality_rules(
        docs, quality_rules.learn_quality_rules(docs, labels)
    )
    return evaluated_df.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "failed_rule"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read the records back, computing response sizes and digests from the payload."""
    archive_dir = new_checkpoint_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
        "record_id",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time the training recipe samples a document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    training_recipe = recipe.build_training_recipe()
    report_cols = alias_columns(
        domain=training_recipe.levels[0].column,
        lang="lang",
        source="source",
        n_tokens=mixing.word_count(),
    )
    return mixing.sample_mixture(docs, training_recipe).documents.select(
        "doc_id", "epoch", *report_cols
    )


def _build_span_report(
    findings_df: DataFrame, spans: Column, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the pattern-matched spans, plus all spans formatted as text."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return findings_df.select(
        "doc_id",
        *map(count_spans, kinds),
        *alias_columns(
            base_sha256=sha2(format_spans(pattern_spans), 256),
            spans=format_spans(spans),
        ),
    )
