"""Corpus table access and document helpers shared by the operators.

A document is a row with a ``doc_id`` and a ``text``. Both may be null or duplicated: null text is
treated as empty, a null id is treated like any other id, and rows are the same document if both
match. Other columns pass through unchanged unless an operator returns a column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from closebook.distributed.checkpoints import checkpoint_counted
from closebook.distributed.skew import broadcast_if_small
from closebook.llm.expressions import null_to_empty


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id, so results can be joined back without the text."""
    return xxhash64(null_to_empty("text"))


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    return _filter_by_document_keys(docs, doc_keys, "left_anti")


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with a match in ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    return _filter_by_document_keys(docs, doc_keys, "left_semi")


def _filter_by_document_keys(
    docs: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``docs`` by key. Keys are counted first and broadcast if small enough, to avoid shuffling the text."""
    key_column = unique_column_name(docs, "listed")
    keys, count = checkpoint_counted(
        doc_keys.select(struct("doc_id", "text_hash").alias(key_column))
    )
    join_key = struct("doc_id", text_hash().alias("text_hash"))
    return docs.join(broadcast_if_small(keys, count), join_key == col(key_column), how)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: Column, max_rows: int, seed: int
) -> DataFrame:
    """Return a distributed sample of at most ``max_rows`` labelled documents as ``draw, text, label``.

    Labels are sampled by a seeded hash before the join to the texts, so the sample does not depend
    on row order. Null ids and null labels are dropped. Rows are deduplicated by id, keeping the
    minimum label and the minimum text.
    """
    sample_hash = xxhash64("doc_id", lit(seed)).alias("draw")
    valid_labels = (
        labels.select("doc_id", label.alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(sample_hash, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy(sample_hash, "label").agg(F.min("text").alias("text"))
