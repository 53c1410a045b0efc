"""Sample a corpus to match target mixture weights using hierarchical token budgets.

The budget is allocated top-down over a tree, typically domain, language and source. Each node splits
its budget among its children by weight. Budget beyond a child's capacity is redistributed to its siblings,
and a shortfall propagates upward only when all siblings are exhausted. Each leaf then fills its budget
with a prefix of its documents, repeated across epochs with a new seeded order for each epoch.

Planning uses only DataFrame operations on a narrow table of token counts. The texts are rescanned only
to join with one row per leaf, which holds the number of full epochs and the cutoff for the last one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from closebook.distributed.checkpoints import checkpoint, checkpoint_with_metrics
from closebook.distributed.ordering import with_running_totals
from closebook.distributed.skew import (
    BROADCAST_LIMIT,
    GROUP_LIMIT,
    HotKeys,
    broadcast_if_small,
)
from closebook.functions.columns import ColumnOrName, as_column, alias_columns
from closebook.llm.corpus import text_hash, unique_column_name
from closebook.llm.expressions import WORD_PATTERN, null_to_empty

# Hash bits used per pass to bucket a leaf's seeded order into ranges. The range containing the budget cutoff is
# subdivided until it is small enough to sort, which avoids sorting a whole leaf or collecting it in one task.
RANGE_BITS = 8


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that names its nodes and their weights relative to siblings.

    Weights are keyed by node name or by a full path such as ``("news", "de")``, which takes precedence.
    All other nodes, including the null node, use ``default_weight``. A weight of 0 excludes a node.
    """

    column: ColumnOrName
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        by_path = [
            when(path == lit(list(key)), w)
            for key, w in self.weights.items()
            if isinstance(key, tuple)
        ]
        by_name = [
            when(element_at(path, -1) == key, w)
            for key, w in self.weights.items()
            if isinstance(key, str)
        ]
        return coalesce(*by_path, *by_name, lit(self.default_weight)).cast("double")


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture configuration: the tree levels, the token budget and the maximum epochs per document.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative."
            )

    def path(self) -> Column:
        return array(*(as_column(level.column).cast("string") for level in self.levels))


@dataclass(frozen=True)
class Mixture:
    """The sampled ``documents`` and the ``budgets`` (``path, tokens, capacity, budget``) of each active leaf."""

    documents: DataFrame
    budgets: DataFrame


def word_count() -> Column:
    """Count the words in ``text``. Used as a document's default token count."""
    return regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("bigint")


def sample_mixture(
    docs_df: DataFrame,
    recipe: MixtureRecipe,
    tokens: ColumnOrName | None = None,
    epoch_column: str = "epoch",
) -> Mixture:
    """Sample documents according to ``recipe``, emitting one row per sampled document and zero-based epoch.

    ``tokens`` is a document's token count and defaults to its word count. Each leaf contributes the shortest
    prefix that meets its budget, so it overshoots by less than one document. If the budget exceeds the
    tree's total capacity, every document is sampled ``max_epochs`` times.

    A null name forms its own node. Null or negative token counts are treated as 0; such documents are sampled
    with their neighbours, and a leaf containing only such documents is excluded. Duplicate rows count
    individually and are sampled together. The result depends on the seed, not on row order or partitioning.
    """
    token_count = greatest(
        as_column(word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    doc_hash = xxhash64("doc_id", text_hash(), lit(recipe.seed))
    token_counts_df, corpus_metrics = checkpoint_with_metrics(
        docs_df.select(
            *alias_columns(path=recipe.path(), identity=doc_hash, tokens=token_count)
        ),
        tokens=F.sum("tokens"),
    )
    total = (
        recipe.corpus_share * (corpus_metrics["tokens"] or 0)
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    leaves_df, leaf_metrics = checkpoint_with_metrics(
        _get_active_leaves(token_counts_df, recipe),
        leaves=count("*"),
        most_rows=F.max("rows"),
    )
    leaf_count = leaf_metrics["leaves"]
    budgets_df = _allocate_budgets(leaves_df, leaf_count, recipe, total)

    hot_keys = (
        HotKeys.find(token_counts_df, ["path"])
        if leaf_count > BROADCAST_LIMIT
        else HotKeys(["path"], None)
    )

    def join_on_leaf(df: DataFrame, per_leaf_df: DataFrame) -> DataFrame:
        return hot_keys.join(
            df, broadcast_if_small(per_leaf_df, leaf_count), "identity"
        )

    epochs_df = budgets_df.selectExpr(
        "path", "int(budget DIV tokens) AS whole_epochs", "budget % tokens AS wanted"
    )
    sort_key = xxhash64("identity", "whole_epochs")
    candidates_df = join_on_leaf(token_counts_df, epochs_df).withColumn(
        "draw", sort_key
    )
    for leading_bits in range(
        RANGE_BITS, (leaf_metrics["most_rows"] or 0).bit_length(), RANGE_BITS
    ):
        bucketed_df = candidates_df.withColumn(
            "range", shiftright("draw", 64 - leading_bits)
        )
        cutoff_ranges_df = _find_budget_cutoffs(bucketed_df, "range").withColumnRenamed(
            "range", "last_range"
        )
        candidates_df = checkpoint(
            join_on_leaf(bucketed_df.drop("wanted"), cutoff_ranges_df)
            .filter("range = last_range")
            .drop("last_range")
        )
    cutoffs_df = _find_budget_cutoffs(candidates_df, "draw")
    plan_df = checkpoint(
        epochs_df.join(cutoffs_df, "path", "left").selectExpr(
            "path", "whole_epochs", "draw AS last_draw"
        )
    )

    joined_df = join_on_leaf(
        docs_df.select(
            *alias_columns(row=struct("*"), path=recipe.path(), identity=doc_hash)
        ),
        plan_df,
    )
    epoch_count = col("whole_epochs") + when(sort_key <= col("last_draw"), 1).otherwise(
        0
    )
    temp_column = unique_column_name(docs_df, "drawn_in")
    sampled_df = joined_df.filter(epoch_count > 0).select(
        "row.*", explode(sequence(lit(0), epoch_count - 1)).alias(temp_column)
    )
    return Mixture(
        sampled_df.drop(epoch_column).withColumnRenamed(temp_column, epoch_column),
        budgets_df,
    )


def _get_active_leaves(token_counts_df: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return the leaves with a positive token count and no zero weight along their path."""
    leaves_df = (
        token_counts_df.groupBy("path")
        .agg(*alias_columns(tokens=F.sum("tokens"), rows=count("*")))
        .filter("tokens > 0")
    )
    for depth, level in enumerate(recipe.levels, 1):
        leaves_df = leaves_df.filter(level.weight(F.slice("path", 1, depth)) > 0)
    return leaves_df.withColumn("capacity", col("tokens") * recipe.max_epochs)


def _allocate_budgets(
    leaves: DataFrame, leaf_count: int, recipe: MixtureRecipe, total: float
) -> DataFrame:
    """Allocate ``total`` tokens top-down over the tree using water-filling.

    All siblings receive the same rate of tokens per unit of weight, capped at their capacity.
    Sorted by capacity per weight, the saturated siblings come first. Assuming that all siblings before
    a given one are saturated yields a candidate rate for the rest; the true rate is the largest candidate.
    """
    budgets_df = None
    for depth, level in enumerate(recipe.levels, 1):
        nodes_df = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(*alias_columns(tokens=F.sum("tokens"), capacity=F.sum("capacity")))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": level.weight(col("path")),
                }
            )
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("shared", lit(float(total)))
        else:
            parent_budgets_df = budgets_df.selectExpr(
                "path AS parent", "budget AS shared"
            )
            nodes_df = nodes_df.join(
                broadcast_if_small(parent_budgets_df, leaf_count), "parent"
            )
        rates_df = _with_rates(nodes_df, leaf_count)
        budgets_df = rates_df.selectExpr(
            "path", "tokens", "capacity", "least(capacity, rate * weight) AS budget"
        )
    return checkpoint(budgets_df.withColumn("budget", F.round("budget").cast("bigint")))


def _with_rates(nodes_df: DataFrame, max_node_count: int) -> DataFrame:
    """Add each sibling group's ``rate``, using a window if the nodes fit in one task and distributed sums otherwise."""
    sort_order = [(col("capacity") / col("weight")).desc(), "path"]
    sum_columns = {"open_capacity": "capacity", "open_weight": "weight"}
    rate = expr("(shared - (family_capacity - open_capacity)) / open_weight")
    if max_node_count <= GROUP_LIMIT:
        sibling_window = Window.partitionBy("parent")
        running_window = sibling_window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_totals = {
            name: F.sum(column).over(running_window)
            for name, column in sum_columns.items()
        }
        totals_df = nodes_df.withColumns(
            {
                **running_totals,
                "family_capacity": F.sum("capacity").over(sibling_window),
            }
        )
        return totals_df.withColumn("rate", F.max(rate).over(sibling_window))
    totals_df = checkpoint(
        with_running_totals(nodes_df, ["parent"], sort_order, **sum_columns)
    )
    parent_capacity_df = totals_df.groupBy("parent").agg(
        F.sum("capacity").alias("family_capacity")
    )
    rates_df = (
        totals_df.join(parent_capacity_df, "parent")
        .groupBy("parent")
        .agg(F.max(rate).alias("rate"))
    )
    return HotKeys.find(totals_df, ["parent"]).join(totals_df, rates_df, "path")


def _find_budget_cutoffs(rows: DataFrame, order: str) -> DataFrame:
    """Find the ``order`` value at which each leaf reaches its ``wanted`` tokens, and the tokens still needed from it."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = rows.groupBy("path", "wanted", order).agg(
        F.sum("tokens").alias("tokens")
    )
    remaining_df = buckets_df.withColumn(
        "wanted", col("wanted") - zeroifnull(F.sum("tokens").over(preceding_window))
    )
    return (
        remaining_df.filter("wanted > 0")
        .groupBy("path")
        .agg(F.max(order).alias(order), F.min("wanted").alias("wanted"))
    )
