"""Sample a corpus to hierarchical mixture weights, such as by domain, language and source.

A token budget is allocated from the root to the leaves in proportion to the weights. A node's
shortfall is redistributed to its siblings, and moves up to the parent's siblings only once they are
all exhausted. Each leaf then contributes full epochs of its documents, plus the shortest prefix of
one more shuffled epoch that meets its budget.

Planning needs only token counts. The plan has one row per leaf and is applied with a lookup join
and a filter, so document text is never sorted or grouped.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column, count_sum, map_literal_values
from filingdesk.operators.joins import join_lookup, join_on_key
from filingdesk.storage.scratch import materialize

# Constant column that makes the whole corpus the parent of the first level.
_ROOT = "root"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy.

    Attributes:
        column: Column that identifies a document's node at this level.
        weights: Relative weights among siblings, keyed by node name or by path such as ``web/en``.
            Paths take precedence. A weight of 0 excludes the node and its descendants.
        default: Weight of all other nodes, including the node with a null name.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a data mixture.

    Attributes:
        levels: Levels of the hierarchy, from the top down.
        tokens: Token budget. If None, the budget is the fraction ``share`` of the corpus.
        max_epochs: Maximum number of times a leaf's tokens can be used. May be fractional.
        seed: Random seed for the document order in each epoch.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or min(self.tokens or 0, self.share, self.max_epochs) < 0:
            raise ValueError("a recipe needs a level, and no negative budget or epochs")

    @property
    def path(self) -> list[str]:
        """Names of the plan columns that identify a leaf."""
        return [f"level_{depth}" for depth in range(len(self.levels))]


def plan_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    n_tokens_col: str = "n_tokens",
    id_col: str = "doc_id",
) -> DataFrame:
    """Build a materialized sampling plan with one row per leaf.

    Each row has the leaf's path, ``n_documents``, ``n_tokens``, ``budget``, the number of full
    ``epochs``, and ``cut``, the last rank included in the final partial epoch.

    The budget is capped at the available tokens. A null name is treated as a regular node, null or
    negative counts are treated as 0, and a leaf with no tokens contributes nothing. Rows in a leaf
    with the same ID, including null, share a rank and are selected or dropped together. Documents
    are never truncated, so a leaf can exceed its budget by less than the length of its last
    document. Other columns are ignored, and empty input gives an empty plan.
    """
    path_cols = recipe.path
    token_count = F.greatest(as_column(n_tokens_col).cast("bigint"), F.lit(0))
    doc_sizes = docs.select(
        *_leaf_path_columns(recipe),
        as_column(id_col).alias("id"),
        token_count.alias("size"),
    )
    leaves = materialize(
        doc_sizes.groupBy(*path_cols)
        .agg(F.count("*").alias("n_documents"), F.sum("size").alias("n_tokens"))
        .withColumn(_ROOT, F.lit(True))
    )
    full_epochs = F.expr("if(n_tokens > 0, budget div n_tokens, 0)")
    budgets = materialize(
        _allocate_budgets(leaves, recipe).withColumn("epochs", full_epochs)
    )
    return materialize(
        join_on_key(
            budgets, _find_cutoff_ranks(doc_sizes, budgets, recipe), path_cols, "left"
        )
    )


def select_mixture(
    docs: DataFrame, plan: DataFrame, recipe: MixtureRecipe, id_col: str = "doc_id"
) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which ``plan`` selects it.

    Adds a zero-based ``epoch`` and a ``rank`` that orders a leaf's documents within that epoch,
    overwriting columns of the same name. ``docs`` needs the ID and level columns, not token counts.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("epoch", "rank")
    ]
    row = F.struct(*map(as_column, passthrough_cols)).alias("row")
    keyed = docs.select(row, *_leaf_path_columns(recipe), as_column(id_col).alias("id"))
    cutoffs = plan.select(*recipe.path, "epochs", "cut")
    in_partial_epoch = _rank(recipe, F.col("epochs")) <= F.col("cut")
    return (
        join_lookup(keyed, cutoffs, recipe.path, spread_by=["id"])
        .withColumn("uses", F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0))
        .filter(F.col("uses") > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("uses") - 1))
        )
        .select("row.*", "epoch", _rank(recipe, F.col("epoch")).alias("rank"))
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixtureRecipe,
    n_tokens_col: str = "n_tokens",
    id_col: str = "doc_id",
) -> DataFrame:
    """Plan and select a mixture in one call, given a materialized table with token counts."""
    return select_mixture(
        docs, plan_mixture(docs, recipe, n_tokens_col, id_col), recipe, id_col
    )


def _leaf_path_columns(recipe: MixtureRecipe) -> list[Column]:
    level_aliases = zip(recipe.levels, recipe.path, strict=True)
    return [
        as_column(level.column).cast("string").alias(name)
        for level, name in level_aliases
    ]


def _rank(recipe: MixtureRecipe, epoch: Column) -> Column:
    return F.xxhash64(F.lit(recipe.seed), epoch, "id")


def _weight(recipe: MixtureRecipe, depth: int) -> Column:
    level = recipe.levels[depth]
    path_cols = recipe.path[: depth + 1]
    if not level.weights:
        return F.lit(float(level.default))
    weights = {name: float(weight) for name, weight in level.weights.items()}
    full_path = F.array_join(F.array(*path_cols), "/", null_replacement="")
    explicit_weight = F.coalesce(
        map_literal_values(full_path, weights),
        map_literal_values(path_cols[-1], weights),
    )
    return F.coalesce(explicit_weight, F.lit(float(level.default)))


def _allocate_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add each leaf's ``budget``. A node's supply is the sum over its leaves, so a shortfall is
    redistributed to the parent's siblings only after the node's own siblings are exhausted.
    """
    path_cols = recipe.path
    min_weight = F.array_min(
        F.array(*[_weight(recipe, depth) for depth in range(len(path_cols))])
    )
    supply = F.when(
        min_weight > 0, F.floor(F.col("n_tokens") * recipe.max_epochs)
    ).otherwise(0)
    total_budget = (
        recipe.share * F.sum("n_tokens")
        if recipe.tokens is None
        else F.lit(recipe.tokens)
    )

    allocations = leaves.groupBy(_ROOT).agg(total_budget.cast("double").alias("share"))
    for depth, level_col in enumerate(path_cols):
        parent_cols = [_ROOT, *path_cols[:depth]]
        nodes = (
            leaves.filter(supply > 0)
            .groupBy(*parent_cols, level_col)
            .agg(F.sum(supply).alias("supply"))
            .withColumn("weight", _weight(recipe, depth))
        )
        rates = materialize(_sibling_rates(nodes, allocations, parent_cols))
        with_rate = join_lookup(nodes, rates, parent_cols, spread_by=[level_col])
        allocations = with_rate.select(
            *parent_cols, level_col, F.expr("least(supply, weight * rate) AS share")
        )
    budget = F.coalesce(F.round("share").cast("bigint"), F.lit(0))
    with_allocation = join_on_key(leaves, allocations, [_ROOT, *path_cols], "left")
    return with_allocation.withColumn("budget", budget).drop(_ROOT, "share")


def _sibling_rates(
    nodes: DataFrame, allocations: DataFrame, parent_cols: Sequence[str]
) -> DataFrame:
    """Compute the ``rate`` (tokens per unit weight) at which children fill each parent's allocation.

    Uses water-filling: children are exhausted in order of supply per unit weight. Assuming that all
    children before a given one are exhausted gives a candidate rate for the rest. That rate rises
    as long as the assumption holds, so the maximum is the correct rate.

    Children with the same ratio are aggregated first. A supply of n tokens splits into fewer than
    sqrt(2n) distinct sizes, which bounds the per-task sort even if every host is a source.
    """
    breakpoints = nodes.groupBy(
        *parent_cols, F.expr("supply / weight AS runs_out")
    ).agg(F.sum("supply").alias("supply"), F.sum("weight").alias("weight"))
    sibling_window = Window.partitionBy(*parent_cols)
    exhausted_supply = F.sum("supply").over(sibling_window.orderBy("runs_out")) - F.col(
        "supply"
    )
    remaining_weight = F.sum("weight").over(sibling_window.orderBy(F.desc("runs_out")))
    return (
        join_on_key(breakpoints, allocations, parent_cols)
        .withColumn("rate", (F.col("share") - exhausted_supply) / remaining_weight)
        .groupBy(*parent_cols)
        .agg(F.max("rate").alias("rate"))
    )


def _find_cutoff_ranks(
    doc_sizes: DataFrame, budgets: DataFrame, recipe: MixtureRecipe
) -> DataFrame:
    """Find the rank at which each leaf's partial epoch meets its budget.

    The ranks of a leaf with n documents are bucketed into about sqrt(n) ranges. Per-range totals
    locate the range containing the cutoff. Only that range is sorted, so no task holds a whole leaf.
    """
    path_cols = recipe.path
    range_bits = F.greatest(F.ceil(F.log2("n_documents") / 2), F.lit(1)).cast("int")
    remaining_tokens = F.col("budget") - F.col("epochs") * F.col("n_tokens")
    remainders = budgets.select(
        *path_cols,
        "epochs",
        range_bits.alias("bits"),
        remaining_tokens.alias("missing"),
    )
    ranked = (
        join_lookup(
            doc_sizes, remainders.filter("missing > 0"), path_cols, spread_by=["id"]
        )
        .withColumn("cut", _rank(recipe, F.col("epochs")))
        .withColumn("range", F.expr("shiftright(cut, 64 - bits)"))
    )
    cutoff_ranges = materialize(_find_budget_crossing(ranked, path_cols, "range"))
    candidates = join_lookup(
        ranked.drop("missing"), cutoff_ranges, [*path_cols, "range"], spread_by=["id"]
    )
    return _find_budget_crossing(candidates, path_cols, "cut").drop("missing")


def _find_budget_crossing(
    ranked: DataFrame, path_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``missing``.

    In the result, ``missing`` is the number of tokens still needed from the rows with that value.
    """
    totals = ranked.groupBy(*path_cols, "missing", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy(*path_cols).orderBy(order_col)
    ) - F.col("size")
    return (
        totals.withColumn("missing", F.col("missing") - preceding_tokens)
        .filter(F.col("missing").between(1, F.col("size")))
        .select(*path_cols, order_col, "missing")
    )
