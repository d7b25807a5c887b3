"""Mix sources to target weights using hierarchical token budgets.

The total budget is allocated by weight down a tree of domains, languages and sources. Each node's
capacity is capped by the epoch limit. Any shortfall is redistributed to its siblings, and to other
branches only once all siblings are at capacity too. Each source is then sampled in epochs, in a
seeded random order, until its budget is used up.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.draws import SEED, deterministic_uniform
from cartcast.llm.corpus import WORD, drop_null_ids, text_or_empty
from cartcast.llm.steps import stored
from cartcast.operators.ranking import with_running_total

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class Recipe:
    """Target weights and token budget for a data mixture.

    ``domains`` maps sources to domains; unmapped sources belong to the domain ``other``. Weights
    are relative to a node's siblings and default to 1. A weight of 0 excludes the node. The budget
    is ``total_tokens`` if set, and otherwise ``corpus_share`` of the corpus token count. No source
    contributes more than ``max_epochs`` times its token count.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = [w for level in LEVELS for w in self.weights(level).values()]
        if (
            min(*weights, self.total_tokens or 0, self.corpus_share, self.max_epochs)
            < 0
        ):
            raise ValueError("weights, budget and epochs can't be negative")

    def weights(self, level: str) -> Mapping[str, float]:
        """Return the configured weights for one level of the tree."""
        return getattr(self, f"{level}_weights")


def mix_sources(
    docs: DataFrame, config: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return the sampled documents, one row per epoch used, with ``epoch`` and ``tokens_taken``."""
    samples = select_mixture(docs, config, token_count).select(
        "doc_id", "epoch", "tokens_taken"
    )
    # Repartition first so that the deduplication and the join share one shuffle.
    unique_docs = drop_null_ids(docs).repartition("doc_id").dropDuplicates(["doc_id"])
    return unique_docs.drop("epoch", "tokens_taken").join(
        stored(samples, "mixture"), "doc_id"
    )


def select_mixture(
    docs: DataFrame, config: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Sample documents for the mixture, returning one row per document and epoch.

    Each row has ``doc_id``, the leaf fields, ``epoch``, ``n_tokens``, ``tokens_taken`` and
    ``leaf_budget``.

    ``token_count`` defaults to the word count plus one end-of-document token, so null and empty
    texts count as 1. Documents with a null or zero token count are never sampled. A leaf's
    ``tokens_taken`` sum exactly to its ``leaf_budget``; only its last document may be truncated. If
    the corpus is too small for the budget, every leaf contributes its full capacity. Rows with a
    duplicate id count once, and ties in the random order are broken by id.
    """
    if token_count is None:
        token_count = F.regexp_count(text_or_empty(), F.lit(WORD)) + 1
    lang, source = (
        F.col(name).cast("string").alias(name) for name in ("lang", "source")
    )
    leaf = F.struct(
        _lookup(config.domains, source, OTHER_DOMAIN).alias("domain"), lang, source
    )
    size_struct = F.struct(
        leaf.alias("leaf"), token_count.cast("long").alias("n_tokens")
    )
    doc_sizes = stored(
        drop_null_ids(docs)
        .select("doc_id", size_struct.alias("size"))
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"))
        .select("doc_id", "size.*")
        .filter(F.col("n_tokens") > 0),
        "document_sizes",
    )
    leaf_totals = doc_sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
    )
    budgets = stored(
        leaf_budgets(stored(leaf_totals, "leaf_supply"), config), "leaf_budgets"
    )
    return _take_token_budget(doc_sizes.join(budgets, "leaf"), config.seed)


def leaf_budgets(leaf_totals: DataFrame, config: Recipe) -> DataFrame:
    """Add ``leaf_budget`` to a DataFrame of available tokens (``supply``) per ``leaf``."""
    level_weights = {
        level: _lookup(config.weights(level), F.col("leaf")[level], 1.0).cast("double")
        for level in LEVELS
    }
    is_included = F.least(*level_weights.values()) > 0
    capacity = F.when(
        is_included, F.floor(F.col("supply") * config.max_epochs)
    ).otherwise(0)
    total_tokens = config.total_tokens
    root_budget = (
        F.floor(F.sum("supply") * config.corpus_share)
        if total_tokens is None
        else F.lit(total_tokens)
    )

    def node_path(depth: int) -> Column:
        return F.slice(F.array(*(F.col("leaf")[level] for level in LEVELS)), 1, depth)

    budgets = leaf_totals.groupBy(node_path(0).alias("node")).agg(
        root_budget.cast("long").alias("budget")
    )
    for depth, level in enumerate(LEVELS):
        children = (
            leaf_totals.filter(capacity > 0)
            .groupBy(
                node_path(depth).alias("parent"), node_path(depth + 1).alias("node")
            )
            .agg(
                F.sum(capacity).alias("capacity"),
                F.max(level_weights[level]).alias("weight"),
            )
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    return (
        leaf_totals.withColumn("node", node_path(len(LEVELS)))
        .join(budgets, "node", "left")
        .select(
            *leaf_totals.columns, F.coalesce("budget", F.lit(0)).alias("leaf_budget")
        )
    )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at their capacity.

    Uses water-filling: children saturate in order of capacity per unit weight. For each child,
    assuming that all earlier ones are saturated gives a candidate rate per unit weight for the
    rest, and the true rate is the maximum of these. Shares are rounded with the largest remainder
    method.
    """
    parent_window = Window.partitionBy("parent")
    saturation_window = parent_window.orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        parent_window.orderBy(
            (F.col("capacity") / F.col("weight")).desc(), F.desc("node")
        )
    )
    allocations = (
        children.withColumn(
            "rate", (F.col("budget") - preceding_capacity) / remaining_weight
        )
        .withColumn(
            "exact",
            F.least("capacity", F.max("rate").over(parent_window) * F.col("weight")),
        )
        .withColumn("whole", F.floor("exact"))
    )
    has_capacity = F.col("whole") < F.col("capacity")
    remainder_rank = F.row_number().over(
        parent_window.orderBy(~has_capacity, F.col("whole") - F.col("exact"), "node")
    )
    rounds_up = has_capacity & (
        remainder_rank <= F.col("budget") - F.sum("whole").over(parent_window)
    )
    return allocations.select(
        "node", (F.col("whole") + rounds_up.cast("long")).alias("budget")
    )


def _take_token_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Fill each leaf's budget with full epochs followed by one partial epoch.

    Only the partial epoch needs to be ordered. A leaf of n documents is ranked in about sqrt(n)
    range buckets of the random ``draw``, so even a heavily skewed leaf is spread over many tasks.
    """
    randomized_docs = (
        docs.filter(F.col("leaf_budget") > 0)
        .withColumn("last_epoch", F.expr("leaf_budget div supply"))
        .withColumn(
            "draw", deterministic_uniform("mixture", ["last_epoch", "doc_id"], seed)
        )
        .withColumn("turn", F.struct("draw", "doc_id"))
    )
    bucket = F.floor(F.col("draw") * F.ceil(F.sqrt("documents")))
    ranked_docs = with_running_total(
        randomized_docs, "leaf", "turn", bucket, "n_tokens", "up_to"
    )
    remaining_budget = F.col("leaf_budget") % F.col("supply") - (
        F.col("up_to") - F.col("n_tokens")
    )
    tokens_taken = F.least(
        "n_tokens", F.when(F.col("epoch") == F.col("last_epoch"), remaining_budget)
    )
    return (
        ranked_docs.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("last_epoch").cast("int")))
        )
        .select(
            "doc_id",
            "leaf.*",
            "epoch",
            "n_tokens",
            tokens_taken.alias("tokens_taken"),
            "leaf_budget",
        )
        .filter(F.col("tokens_taken") > 0)
    )


def _lookup(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(map_col[key], F.lit(default))
