"""Detect benchmark contamination in training documents using winnowing.

Each run of ``match_words`` words contains a sliding window of k-grams, and the minimum k-gram hash
is its fingerprint. The selection depends only on the run's words, so a document and a benchmark item
that share a run also share a fingerprint at the same offset. Joining on fingerprints finds every shared
run, and extending each candidate word by word in both directions rules out hash collisions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from closebook.distributed.checkpoints import (
    checkpoint_counted,
    checkpoint_with_metrics,
)
from closebook.distributed.skew import BROADCAST_LIMIT, HotKeys
from closebook.functions.columns import alias_columns, named_struct
from closebook.llm.corpus import text_hash, exclude_documents
from closebook.llm.expressions import (
    lower_ascii,
    index_range,
    extract_matches,
    prevent_inlining,
    null_to_empty,
)

# After ASCII lowercasing, a word is a sequence of digits, lowercase letters and non-ASCII characters.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Maximum number of 64-bit rows in the bitmap that prefilters the join, regardless of benchmark size.
SIEVE_ROWS = 1 << 22


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: the guaranteed match length ``match_words`` and the k-gram size ``gram_words``."""

    match_words: int = 10
    gram_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.gram_words < self.match_words:
            raise ValueError(
                "A k-gram needs at least one word, and fewer than a match."
            )

    @property
    def reach(self) -> int:
        """Maximum number of words in a run that can precede its fingerprint's k-gram."""
        return self.match_words - self.gram_words

    def fingerprints(self, tokenized_df: DataFrame, run_lengths: Column) -> DataFrame:
        """Compute the fingerprints of each row's ``words`` for each of the given run lengths.

        Adds ``run_words``, ``fingerprint``, ``position`` (its word offset), ``context`` (the words a run containing
        it can cover), ``lead`` (its offset in the context) and ``is_first`` (true once per input row and run length,
        even for rows with no words). Runs shorter than ``match_words`` are hashed whole, as a single k-gram.
        """
        words, grams, start, run_words = map(
            col, ("words", "grams", "start", "run_words")
        )
        gram_hashes = transform(
            index_range(size(words) - self.gram_words + 1),
            lambda index: xxhash64(
                *(get(words, index + offset) for offset in range(self.gram_words))
            ),
        )
        runs_df = (
            tokenized_df.withColumn("grams", prevent_inlining(gram_hashes))
            .withColumn("run_words", explode(run_lengths))
            .withColumn(
                "start",
                explode(sequence(lit(0), greatest(size(words) - run_words, lit(0)))),
            )
        )

        # Slice each window instead of looking up every k-gram, so the generated loop stays small enough to compile.
        window, prev_window = (
            F.slice(grams, pos, self.reach + 1)
            for pos in (start + 1, greatest(start, lit(1)))
        )
        min_hash = array_min(window)
        prev_min_hash = array_min(prev_window)
        min_offset = array_position(window, min_hash).cast("int") - 1
        # The fingerprint changes only when the previous minimum leaves the window or a smaller hash enters it.
        is_new = (get(grams, start - 1) == prev_min_hash) | (
            get(grams, start + self.reach) < prev_min_hash
        )
        is_short = run_words < self.match_words
        selected_df = runs_df.filter((start == 0) | is_short | is_new).withColumns(
            {
                "fingerprint": when(
                    is_short, xxhash64(F.slice(words, start + 1, run_words))
                ).otherwise(min_hash),
                "position": when(is_short, start).otherwise(start + min_offset),
                "is_first": start == 0,
            }
        )
        lead = least("position", lit(self.reach))
        context = F.slice(words, col("position") - lead + 1, lead + self.match_words)
        return selected_df.withColumns({"context": context, "lead": lead}).drop(
            "words", "grams", "start"
        )

    def shared_run(self) -> Column:
        """Return the ``start, end`` word span where ``context`` matches ``item_context``, or null if too short."""

        def matches_at(offset: Column) -> Column:
            doc_word = get("context", col("lead") + offset)
            item_word = get("item_context", col("item_lead") + offset)
            return ifnull(doc_word == item_word, lit(False))

        def count_consecutive_matches(offsets: range) -> Column:
            match_flags = array_append(transform(lit(list(offsets)), matches_at), False)
            return array_position(match_flags, False).cast("int") - 1

        start = col("position") - count_consecutive_matches(
            range(-1, -self.reach - 1, -1)
        )
        end = col("position") + count_consecutive_matches(range(self.match_words))
        return when(
            end - start >= col("item_run_words"), named_struct(start=start, end=end)
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Find each document's overlap with a benchmark of ``item_id, text`` rows.

    Returns ``doc_id, text_hash, n_words, n_hit, item_ids, spans``. A word is a hit if it is part of a run
    of ``match_words`` words shared with an item, or of a full match of a shorter item. ``spans`` are
    the maximal ranges of consecutive hits, from ``start`` to ``end`` (exclusive). Matching ignores
    ASCII case, whitespace and ASCII punctuation.

    Null and empty texts have no words and never match on either side. Duplicate rows produce one
    result row. An item with a null id produces hits but is not listed. The corpus is scanned once, and
    only one row per document plus the fingerprints that pass the bitmap prefilter leave the scan tasks.
    """
    words = prevent_inlining(
        extract_matches(lower_ascii(null_to_empty("text")), WORD)
    ).alias("words")
    items_df = benchmark_df.select("item_id", words).filter(size("words") > 0)
    item_fingerprints_df, metrics = checkpoint_with_metrics(
        config.fingerprints(
            items_df, array(least(size("words"), lit(config.match_words)))
        )
        .select(
            "fingerprint",
            "item_id",
            *alias_columns(
                item_run_words="run_words", item_context="context", item_lead="lead"
            ),
        )
        .distinct(),
        fingerprints=F.count("*"),
        run_lengths=collect_set("item_run_words"),
    )

    run_lengths = lit(sorted({config.match_words, *metrics["run_lengths"]}))
    tokenized_df = docs_df.select(
        "doc_id", "text", text_hash().alias("text_hash")
    ).select("doc_id", "text_hash", words)
    doc_fingerprints_df = config.fingerprints(
        tokenized_df.withColumn("n_words", size("words")), run_lengths
    )
    candidates_df = _prefilter_fingerprints(doc_fingerprints_df, item_fingerprints_df)
    if metrics["fingerprints"] <= BROADCAST_LIMIT:
        hits_df = candidates_df.join(
            broadcast(item_fingerprints_df), "fingerprint", "left"
        )
    else:
        candidates_df, count = checkpoint_counted(candidates_df)
        hits_df = HotKeys.find(candidates_df, ["fingerprint"], row_count=count).join(
            candidates_df, item_fingerprints_df, "doc_id", "left"
        )
    return _aggregate_hits_by_document(hits_df.withColumn("run", config.shared_run()))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hit, leaving other rows unchanged, including duplicates."""
    return exclude_documents(
        docs_df, find_contamination(docs_df, benchmark_df, config).filter("n_hit > 0")
    )


def _prefilter_fingerprints(
    doc_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Keep each document's first fingerprint, plus any whose bit is set in a broadcast bitmap of item fingerprints."""
    bitmap_row = pmod(shiftright("fingerprint", 6), lit(SIEVE_ROWS)).alias("sieve_row")
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap_df = item_fingerprints_df.groupBy(bitmap_row).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    joined_df = doc_fingerprints_df.select("*", bitmap_row).join(
        broadcast(bitmap_df), "sieve_row", "left"
    )
    return joined_df.filter(
        col("is_first") | (col("sieve_bits").bitwiseAND(bit_mask) != 0)
    ).drop(*bitmap_df.columns)


def _aggregate_hits_by_document(hits_df: DataFrame) -> DataFrame:
    aggregated_df = hits_df.groupBy("doc_id", "text_hash", "n_words").agg(
        collect_set("run").alias("runs"),
        sort_array(collect_set(when(isnotnull("run"), col("item_id")))).alias(
            "item_ids"
        ),
    )
    covered_positions = flatten(
        transform("runs", lambda run: sequence(run.start, run.end - 1))
    )
    hit_positions = col("hit")

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            hit_positions,
            lambda pos, index: ~get(hit_positions, index + offset).eqNullSafe(
                pos + offset
            ),
        )

    return aggregated_df.withColumn(
        "hit", prevent_inlining(sort_array(array_distinct(covered_positions)))
    ).select(
        "doc_id",
        "text_hash",
        *alias_columns(
            n_words=col("n_words").cast("bigint"),
            n_hit=size(hit_positions).cast("bigint"),
            item_ids="item_ids",
            spans=zip_with(
                find_boundaries(-1),
                find_boundaries(1),
                lambda first, last: named_struct(start=first, end=last + 1),
            ),
        ),
    )
