"""Exact search for portfolio pairs with similar ticker sets, without an all-pairs comparison.

This is a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008). With each set sorted by ascending ticker frequency, two sets
that overlap enough must share one of their first few tickers, so very common tickers do not
generate candidate pairs. Identical sets are deduplicated before the search.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    xxhash64,
)

from closebook.distributed.checkpoints import checkpoint, checkpoint_counted
from closebook.distributed.ordering import with_row_number
from closebook.distributed.skew import GROUP_LIMIT, HotKeys

# In many-to-many joins, one side is split into salt buckets of about this many rows.
PART_SIZE = 1_000


def find_overlapping_portfolios(
    members: DataFrame,
    min_overlap: Fraction = Fraction(4, 5),
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return portfolio pairs with Jaccard similarity of at least ``min_overlap``, which must be positive."""
    distinct_members, row_count = checkpoint_counted(
        members.filter("requested_symbol IS NOT NULL").distinct()
    )
    large_portfolios = HotKeys.find(
        distinct_members, ["portfolio_id"], group_limit, row_count
    )
    hot_tickers = HotKeys.find(
        distinct_members, ["requested_symbol"], group_limit, row_count
    )
    ticker_sets = _lists_with_canonical_ids(distinct_members, group_limit)

    canonical_sets = ticker_sets.filter("portfolio_id = original").select(
        "portfolio_id", "length", "parity"
    )
    entries = large_portfolios.join(
        distinct_members, canonical_sets, "requested_symbol"
    )
    entries = hot_tickers.join(
        entries, distinct_members.groupBy("requested_symbol").count(), "portfolio_id"
    )
    ranked_entries = with_row_number(
        entries, ["portfolio_id"], ["count", "requested_symbol"], "place"
    )

    intersection_counts = (
        large_portfolios.join(
            distinct_members,
            _find_candidate_pairs(ranked_entries, min_overlap),
            "requested_symbol",
        )
        .join(
            distinct_members.selectExpr("portfolio_id AS partner", "requested_symbol"),
            ["partner", "requested_symbol"],
        )
        .groupBy("portfolio_id", "partner", "both_lengths")
        .count()
    )
    similar_pairs = intersection_counts.selectExpr(
        "portfolio_id AS original",
        "partner",
        "count AS shared_tickers",
        "both_lengths - count AS all_tickers",
    ).filter(col("shared_tickers") >= _ceil_fraction(min_overlap, col("all_tickers")))
    identical_pairs = ticker_sets.filter(
        "portfolio_id = original AND copies > 1"
    ).selectExpr(
        "original",
        "original AS partner",
        "length AS shared_tickers",
        "length AS all_tickers",
    )
    return _expand_to_portfolio_pairs(
        similar_pairs.unionByName(identical_pairs), ticker_sets, group_limit
    )


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` using only integer arithmetic."""
    return call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )


def _lists_with_canonical_ids(
    distinct_members: DataFrame, group_limit: int
) -> DataFrame:
    """Return each ticker set's ``length``, canonical ID (``original``) and number of ``copies``.

    Sets with the same 128-bit fingerprint are treated as identical; the smallest portfolio ID is canonical.
    Each ticker flips one of the 64 bits in ``parity``, so the Hamming distance between two parities
    is a lower bound on the number of tickers in which the sets differ.
    """
    ticker_sets, set_count = checkpoint_counted(
        distinct_members.groupBy("portfolio_id").agg(
            F.count("*").alias("length"),
            expr("bit_xor(xxhash64(requested_symbol)) AS first_print"),
            expr("bit_xor(xxhash64(1, requested_symbol)) AS second_print"),
            expr("bit_xor(1L << (hash(requested_symbol) & 63)) AS parity"),
        )
    )
    fingerprint = ["length", "first_print", "second_print"]
    canonical_ids = ticker_sets.groupBy(*fingerprint).agg(
        F.min("portfolio_id").alias("original"), F.count("*").alias("copies")
    )
    return checkpoint(
        HotKeys.find(ticker_sets, fingerprint, group_limit, set_count).join(
            ticker_sets, canonical_ids, "portfolio_id"
        )
    )


def _find_candidate_pairs(
    ranked_entries: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Pair each set with every ``partner`` at least as large that passes the prefix, positional and parity filters."""

    def select_prefixes(shared_fraction: Fraction) -> DataFrame:
        """Return each set's prefix. Any set sharing ``shared_fraction`` of it must contain a prefix entry."""
        in_prefix = expr("length - place + 1") >= _ceil_fraction(
            shared_fraction, col("length")
        )
        entries = ranked_entries.filter("count > 1").filter(in_prefix)
        return entries.withColumn("parts", ceil(col("count") / PART_SIZE))

    combined_size_fraction = min_overlap / (1 + min_overlap)
    smaller_set_prefixes = select_prefixes(2 * combined_size_fraction).selectExpr(
        "*", "pmod(xxhash64(portfolio_id), parts) AS part"
    )
    larger_set_prefixes = select_prefixes(min_overlap).selectExpr(
        "requested_symbol",
        "struct(portfolio_id, length, place, parity) AS other",
        "explode(sequence(0, parts - 1)) AS part",
    )
    min_intersection = _ceil_fraction(
        combined_size_fraction, expr("length + other.length")
    )
    return (
        smaller_set_prefixes.join(larger_set_prefixes, ["requested_symbol", "part"])
        .filter("(length, portfolio_id) < (other.length, other.portfolio_id)")
        .filter(
            expr("least(length - place, other.length - other.place) + 1")
            >= min_intersection
        )
        .filter(
            expr("length + other.length - bit_count(parity ^ other.parity)")
            >= 2 * min_intersection
        )
        .selectExpr(
            "portfolio_id",
            "other.portfolio_id AS partner",
            "length + other.length AS both_lengths",
        )
        .distinct()
    )


def _expand_to_portfolio_pairs(
    matches: DataFrame, ticker_sets: DataFrame, group_limit: int
) -> DataFrame:
    """Expand matches between canonical sets into all portfolio pairs, in buckets to limit skew."""
    bucket = pmod(xxhash64("portfolio_id"), ceil(col("copies") / PART_SIZE))
    portfolio_buckets = ticker_sets.groupBy("original", bucket.alias("part")).agg(
        collect_list("portfolio_id").alias("holders")
    )
    partner_buckets = portfolio_buckets.selectExpr(
        "original AS partner", "part AS partner_part", "holders AS partner_holders"
    )
    matches, match_count = checkpoint_counted(matches)
    bucketed_matches = HotKeys.find(
        matches, ["original"], group_limit, match_count
    ).join(matches, portfolio_buckets, "partner")
    bucketed_matches, bucketed_count = checkpoint_counted(
        bucketed_matches.withColumn("spread", xxhash64("original", "part"))
    )
    return (
        HotKeys.find(bucketed_matches, ["partner"], group_limit, bucketed_count)
        .join(bucketed_matches, partner_buckets, "spread")
        .repartition("original", "part", "partner", "partner_part")
        .selectExpr("*", "explode(holders) AS one")
        .selectExpr("*", "explode(partner_holders) AS other")
        .filter("original != partner OR one < other")
        .selectExpr(
            "least(one, other) AS portfolio_a",
            "greatest(one, other) AS portfolio_b",
            "shared_tickers",
            "all_tickers",
            "shared_tickers / all_tickers AS overlap",
        )
    )
