"""Prediction lists: a user's scored items for one time slot, cached with a one-hour TTL.

Slots are tumbling windows over message arrival time rather than micro-batches, so the lists are
the same regardless of how the stream is batched, ordered or restarted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.clock import period_start, add_seconds
from cartcast.operators.joins import join_lookup
from cartcast.schema import PREDICTION_LIST_TYPE

# Callers depend on these values: slot length, TTL, cache key prefix and cache miss message.
SLOT_SECONDS = 7
TTL_SECONDS = 3_600
CACHE_KEY_PREFIX = "prediction:"
CACHE_MISS_MESSAGE = "No prediction found"

LIST_KEY = ["user_id", "written_at"]
ENTRY_SORT_KEYS = ["arrived_at", "message_id", "basket_position"]


def expiry_time(written_at: Column) -> Column:
    """Return the first instant at which a list counts as expired."""
    return add_seconds(written_at, TTL_SECONDS)


def with_write_slot(items: DataFrame) -> DataFrame:
    """Add ``written_at``: the end of the slot in which the item's message arrived."""
    slot_start = period_start(F.col("arrived_at"), SLOT_SECONDS)
    return items.withColumn("written_at", add_seconds(slot_start, SLOT_SECONDS))


def filter_latest_slot(df: DataFrame) -> DataFrame:
    """Keep only the items or lists in each user's latest slot.

    Spark applies the rank limit in every task before the shuffle, so each task shuffles only one
    slot even for a very active user.
    """
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("written_at"))
    return (
        df.withColumn("age", F.rank().over(latest_first)).filter("age = 1").drop("age")
    )


def collect_prediction_lists(scored_items: DataFrame) -> DataFrame:
    """Collect sorted ``entries`` per user and slot, keeping their sort keys for later merges."""
    entry = F.struct(*ENTRY_SORT_KEYS, "product_id", "reorder_probability")
    return scored_items.groupBy(*LIST_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )


def merge_lists(parts: DataFrame) -> DataFrame:
    """Merge the partial lists of slots that span more than one batch."""
    entries = F.sort_array(F.flatten(F.collect_list("entries")))
    return parts.groupBy(*LIST_KEY).agg(entries.alias("entries"))


def to_serving_format(lists: DataFrame) -> DataFrame:
    """Format lists for serving: add the expiry and keep only product and probability per entry."""
    predictions = F.transform(
        "entries", lambda entry: entry.dropFields(*ENTRY_SORT_KEYS)
    )
    expires_at = expiry_time(F.col("written_at"))
    return lists.select(
        *LIST_KEY, expires_at.alias("expires_at"), predictions.alias("predictions")
    )


def lookup_predictions(
    users: DataFrame, latest_lists: DataFrame, as_of: Column
) -> DataFrame:
    """Add ``found``, ``predictions`` and ``message`` for all users at a single ``as_of`` time."""
    unexpired_lists = latest_lists.filter(F.col("expires_at") > as_of)
    return _format_responses(
        join_lookup(users, unexpired_lists, ["user_id"]), users.columns
    )


def answer_requests(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Answer each request with its user's latest unexpired list as of ``requested_at``.

    This as-of join consists of two many-to-one joins: one finds the write time and the other
    fetches its list. Neither concentrates a very active user's requests in a single task.
    """
    last_write = F.col("last_write")
    unexpired_write = F.when(_is_live(last_write, F.col("requested_at")), last_write)
    matched = _with_last_write(requests, lists).withColumn(
        "written_at", unexpired_write
    )
    return _format_responses(join_lookup(matched, lists, LIST_KEY), requests.columns)


def _with_last_write(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the user's last write time as of the request, looking back into the previous clock hour.

    A user has at most one write per slot, which bounds the set collected per user and hour.
    """
    written_at = F.col("written_at")
    requested_at = F.col("requested_at")
    write_and_expiry_hours = F.array(
        _hour_start(written_at), _hour_start(expiry_time(written_at))
    )
    is_in_hour = written_at >= F.col("hour")
    hourly_writes = (
        lists.select(*LIST_KEY, F.explode(write_and_expiry_hours).alias("hour"))
        .groupBy("user_id", "hour")
        .agg(
            F.collect_set(F.when(is_in_hour, written_at)).alias("during"),
            F.max(F.when(~is_in_hour, written_at)).alias("before"),
        )
    )
    prior_writes = F.filter("during", lambda write_time: write_time <= requested_at)
    requests_with_hour = requests.withColumn("hour", _hour_start(requested_at))
    return join_lookup(requests_with_hour, hourly_writes, ["user_id", "hour"]).select(
        *requests.columns,
        F.coalesce(F.array_max(prior_writes), "before").alias("last_write"),
    )


def compute_hit_rates(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute the hourly cache hit rate of the requests, using only each user's write times."""
    requested_at = F.col("requested_at")
    hit_count = F.count_if(_is_live(F.col("last_write"), requested_at))
    return (
        _with_last_write(requests, writes)
        .groupBy(_hour_start(requested_at).alias("hour_start"))
        .agg(F.count("*").alias("request_count"), hit_count.alias("hit_count"))
        .withColumn("hit_rate", F.col("hit_count") / F.col("request_count"))
    )


def _hour_start(timestamp: Column) -> Column:
    return period_start(timestamp, TTL_SECONDS)


def _is_live(written_at: Column, as_of: Column) -> Column:
    return (written_at <= as_of) & (as_of < expiry_time(written_at))


def _format_responses(matched: DataFrame, request_columns: list[str]) -> DataFrame:
    found = F.isnotnull("predictions")
    message = F.when(~found, CACHE_MISS_MESSAGE)
    return matched.select(
        *request_columns, found.alias("found"), "predictions", message.alias("message")
    )


def remaining_ttl_seconds(as_of: Column) -> Column:
    """Return the whole seconds from ``as_of`` until a list's ``expires_at``."""
    return F.unix_seconds("expires_at") - F.unix_seconds(as_of)


def encode_payloads(latest_lists: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Serialize each user's list as a key, JSON value and TTL for a key-value cache.

    The TTL is measured from each list's write time, or from ``as_of`` for a cache that is
    populated later. Lists that have expired by then are dropped.
    """
    ttl_seconds = remaining_ttl_seconds(F.col("written_at") if as_of is None else as_of)
    return latest_lists.filter(ttl_seconds > 0).select(
        F.concat(F.lit(CACHE_KEY_PREFIX), F.col("user_id").cast("string")).alias(
            "cache_key"
        ),
        F.to_json("predictions").alias("payload"),
        ttl_seconds.cast("int").alias("ttl_seconds"),
    )


def decode_payloads(cache_entries: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``predictions``, parsed from each entry's cache key and payload."""
    user_id = F.substr("cache_key", F.lit(len(CACHE_KEY_PREFIX) + 1)).try_cast("bigint")
    predictions = F.from_json("payload", PREDICTION_LIST_TYPE)
    return cache_entries.withColumns({"user_id": user_id, "predictions": predictions})
