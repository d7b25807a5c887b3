"""Joins between orders and order lines, and additive aggregates over the lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import join_lookup, union_all
from cartcast.schema import PAIR_KEYS
from cartcast.sources.scratch import materialize


def filter_by_eval_set(orders: DataFrame, eval_set: str) -> DataFrame:
    """Return the orders whose ``eval_set`` exactly matches the given value."""
    return orders.filter(F.col("eval_set") == eval_set)


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Inner join order lines to their orders, dropping lines with no matching order.

    If ``order_id`` is known not to be skewed, pass ``num_partitions`` to use a shuffle hash join,
    which avoids sorting the lines. Each partition must fit in a task's memory.
    """
    if num_partitions:
        return _join_copartitioned(orders, lines, num_partitions, "inner")
    return orders.join(lines, "order_id")


def build_order_history(
    orders: DataFrame, lines: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Left join orders to their lines; an order without lines gets one row with null line fields.

    This is written as an inner join plus an anti join because Spark can split a skewed order
    across tasks in an inner join, but not on the nullable side of an outer join. As in
    ``join_lines_to_orders``, passing ``num_partitions`` assumes there is no skew.
    """
    if num_partitions:
        return _join_copartitioned(orders, lines, num_partitions, "left")
    empty_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all([join_lines_to_orders(lines, orders), empty_orders])


def anti_join_orders(
    lines: DataFrame, orders: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return lines with no matching order, partitioned for later joins given ``num_partitions``."""
    if num_partitions:
        lines = _in_parts(lines, num_partitions)
        orders = _in_parts(orders, num_partitions).hint("shuffle_hash")
    return lines.join(orders, "order_id", "left_anti")


def _join_copartitioned(
    orders: DataFrame, lines: DataFrame, num_partitions: int, how: str
) -> DataFrame:
    build_side = _in_parts(orders, num_partitions).hint("shuffle_hash")
    return build_side.join(_in_parts(lines, num_partitions), "order_id", how)


def _in_parts(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ``order_id`` into at least as many partitions as Spark requires for a join."""
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(num_partitions, min_partitions), "order_id")


def with_aisle_and_department(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's aisle and department, both null for a null or unknown product."""
    product_lookup = products.select("product_id", "aisle_id", "department_id")
    return join_lookup(df, product_lookup, ["product_id"]).select(
        *df.columns, "aisle_id", "department_id"
    )


def with_department(
    lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add the department name, dropping rows whose product has no known department."""
    department_names = products.join(departments, "department_id").select(
        "product_id", "department"
    )
    return join_lookup(lines, department_names, ["product_id"], "inner").select(
        *lines.columns, "department"
    )


def get_user_lines(lines: DataFrame, orders: DataFrame, user_id: int) -> DataFrame:
    """Return the order lines of a single user.

    The planner can't estimate the filter's selectivity and would shuffle all lines for the join.
    Materializing the filtered orders gives it their size, so the lines are only scanned.
    """
    user_orders = orders.filter(F.col("user_id") == user_id).select("order_id")
    return lines.join(materialize(user_orders, "user-orders"), "order_id", "left_semi")


def compute_basket_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order. ``basket_size`` counts the lines with a non-null product."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count("product_id").alias("basket_size"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_count"),
    )


def purchase_totals(history: DataFrame) -> DataFrame:
    """Aggregate the sums and counts behind all purchase features, per user and product.

    The order lines table is by far the largest, so it is shuffled only once, for this aggregation.
    User, product and pair features are all derived from the result.
    """
    return history.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("line_count"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_count"),
        F.sum("add_to_cart_order").alias("cart_position_sum"),
        F.count("add_to_cart_order").alias("cart_position_count"),
        F.max("order_number").alias("last_order"),
    )
