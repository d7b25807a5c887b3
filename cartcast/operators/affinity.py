"""Exact product co-occurrence counts for baskets of any size.

A regular basket has a bounded number of lines, so counting its product pairs is linear in the
input size. An oversized basket is never collected into a single task, and its pairs are verified
rather than enumerated wherever the prefix filter for set-overlap joins allows (Chaudhuri, Ganti
and Kaushik, 2006): two products that share ``k`` baskets share at least one that is not among
the ``k - 1`` largest of either. Each product's largest baskets are therefore deferred, the other
baskets generate all candidate pairs, and only those candidates are checked in the deferred ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.joins import MAX_KEYS_TO_BROADCAST, join_lookup, union_all
from cartcast.operators.statistics import value_counts
from cartcast.sources.scratch import materialize

MAX_REGULAR_BASKET_LINES = 256
PRODUCT_PAIR_KEYS = ["product_a", "product_b"]


def find_frequent_product_pairs(
    lines: DataFrame,
    min_baskets: int,
    max_regular_lines: int = MAX_REGULAR_BASKET_LINES,
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    ``max_regular_lines`` only controls how a basket is processed; it never changes the result.
    """
    items = drop_null_keys(lines, ["product_id"]).select("order_id", "product_id")
    basket_sizes = value_counts(items, "order_id", "lines")
    is_oversized = F.col("lines") > max_regular_lines
    basket_count, oversized_count = basket_sizes.agg(
        F.count("*"), F.count_if(is_oversized)
    ).first()

    if oversized_count:
        oversized_ids = materialize(
            basket_sizes.filter(is_oversized).select("order_id"), "oversized-baskets"
        )
        if oversized_count <= MAX_KEYS_TO_BROADCAST:
            oversized_ids = F.broadcast(oversized_ids)
        else:
            items = (
                items.distinct()
            )  # deduplicate to limit join skew from very large baskets
        baskets = _collect_baskets(items.join(oversized_ids, "order_id", "left_anti"))
        oversized_items = items.join(oversized_ids, "order_id", "left_semi").distinct()
        oversized_items = materialize(oversized_items, "oversized-items")
        pairs = _count_pairs_with_oversized_baskets(
            baskets, oversized_items, min_baskets, max_regular_lines
        )
        basket_products = union_all(
            [_explode_baskets(baskets), oversized_items.select("product_id")]
        )
    else:
        baskets = _collect_baskets(items)
        pairs = _count(_generate_regular_pairs(baskets))
        basket_products = _explode_baskets(baskets)

    frequent_pairs = pairs.filter(F.col("pair_baskets") >= min_baskets)
    marginal_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("pair_baskets") * float(basket_count) / marginal_product
    return _join_both_products(
        frequent_pairs, value_counts(basket_products, "product_id"), "baskets"
    ).select(
        *PRODUCT_PAIR_KEYS, "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _collect_baskets(items: DataFrame) -> DataFrame:
    products = F.sort_array(F.collect_set("product_id")).alias("products")
    return materialize(
        items.groupBy("order_id").agg(products).select("products"), "baskets"
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.explode("products").alias("product_id"))


def _generate_regular_pairs(baskets: DataFrame) -> DataFrame:
    subsequent_products = F.slice("products", F.col("position") + 2, F.size("products"))
    return baskets.select(
        "*", F.posexplode("products").alias("position", "product_a")
    ).select("product_a", F.explode(subsequent_products).alias("product_b"))


def _count(pairs: DataFrame, name: str = "pair_baskets") -> DataFrame:
    return pairs.groupBy(*PRODUCT_PAIR_KEYS).agg(F.count("*").alias(name))


def _join_both_products(pairs: DataFrame, lookup_df: DataFrame, name: str) -> DataFrame:
    """Join a (product, value) lookup to both products, adding ``<name>_a`` and ``<name>_b``."""
    for side in "ab":
        join_key = f"product_{side}"
        pairs = join_lookup(
            pairs, lookup_df.toDF(join_key, f"{name}_{side}"), [join_key]
        )
    return pairs


def _count_pairs_with_oversized_baskets(
    baskets: DataFrame, oversized_items: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return exact basket counts for all candidate pairs that can reach ``min_baskets``."""
    items_with_size = join_lookup(
        oversized_items, value_counts(oversized_items, "order_id", "size"), ["order_id"]
    )
    size_desc_window = Window.partitionBy("product_id").orderBy(
        F.desc("size"), "order_id"
    )
    deferred_baskets = materialize(
        items_with_size.withColumn("place", F.row_number().over(size_desc_window))
        .filter(F.col("place") < min_baskets)
        .groupBy("product_id")
        .agg(F.collect_list("order_id").alias("aside")),
        "set-aside-baskets",
    )
    prefix_items = join_lookup(
        items_with_size, deferred_baskets, ["product_id"]
    ).filter(F.isnull("aside") | ~F.array_contains("aside", F.col("order_id")))
    partial_counts = _count(
        union_all(
            [
                _generate_regular_pairs(baskets),
                _generate_tiled_pairs(prefix_items, tile_size),
            ]
        )
    )

    empty_array = F.array().cast("array<bigint>")
    unchecked_ids = F.array_union(
        F.coalesce("aside_a", empty_array), F.coalesce("aside_b", empty_array)
    )
    candidates = materialize(
        _join_both_products(partial_counts, deferred_baskets, "aside")
        .select(*PRODUCT_PAIR_KEYS, "pair_baskets", unchecked_ids.alias("unchecked"))
        .filter(F.col("pair_baskets") + F.size("unchecked") >= min_baskets),
        "candidate-pairs",
    )
    shared_baskets = candidates.select(
        *PRODUCT_PAIR_KEYS, F.explode("unchecked").alias("order_id")
    )
    for product_col in PRODUCT_PAIR_KEYS:
        product_baskets = oversized_items.toDF("order_id", product_col)
        shared_baskets = shared_baskets.join(
            product_baskets, ["order_id", product_col], "left_semi"
        )
    return candidates.join(
        _count(shared_baskets, "confirmed"), PRODUCT_PAIR_KEYS, "left"
    ).select(
        *PRODUCT_PAIR_KEYS,
        (F.col("pair_baskets") + F.zeroifnull("confirmed")).alias("pair_baskets"),
    )


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs with a salted self-join that spreads each oversized basket across tasks."""
    tile_count = F.ceil(F.col("size") / tile_size)
    salt = F.pmod(F.xxhash64("product_id"), tile_count)
    all_salts = F.explode(F.sequence(F.lit(0), tile_count - 1))
    salted_df = items.select("order_id", salt, "product_id").toDF(
        "order_id", "tile", "product_a"
    )
    replicated_df = items.select("order_id", all_salts, "product_id").toDF(
        "order_id", "tile", "product_b"
    )
    return (
        salted_df.hint("merge")
        .join(replicated_df, ["order_id", "tile"])
        .filter(F.col("product_a") < F.col("product_b"))
        .select(*PRODUCT_PAIR_KEYS)
    )
