"""Test offset gap detection and consumer backlog on a broker log. All records are synthetic."""

import random

import pytest

from cartcast.operators.topic_health import compute_consumer_backlog, find_offset_gaps
from cartcast.schema import TOPIC_RECORDS_SCHEMA
from cartcast.session import create_small_df
from tests.shops import at


def make_message_log(spark, records):
    """Build a topic records DataFrame from (partition, offset, arrival second) tuples."""
    rows = [
        (n, partition, offset, at(second), None)
        for n, (partition, offset, second) in enumerate(records)
    ]
    return create_small_df(spark, rows, TOPIC_RECORDS_SCHEMA)


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, keeping timestamps timezone-aware."""
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


@pytest.mark.parametrize("block_size", [1, 4, 1_000])
def test_finds_offset_gaps_within_and_across_blocks(spark, block_size):
    records_with_gaps = [
        (0, 3, 0),
        (0, 4, 1),
        (0, 6, 3),
        (0, 6, 2),
        (0, 7, 4),
        (0, 2**40, 5),
    ]
    records_df = make_message_log(
        spark, [*records_with_gaps, (1, 5, 0), (2, 7, 0), (2, 8, 0)]
    )
    gaps = collect_sorted_rows(find_offset_gaps(records_df, block_size))
    assert gaps == [(0, 5, 1, at(2)), (0, 8, 2**40 - 8, at(5))]


def test_consumer_backlog_matches_queue_simulation(spark):
    rng = random.Random(0)
    arrival_counts = [rng.choice([0, 0, 0, 0, 1, 5, 6, 23]) for _ in range(200)]
    slots = [slot for slot, count in enumerate(arrival_counts) for _ in range(count)]
    arrival_seconds = [7 * slot + rng.choice([0, 6.9]) for slot in slots]
    expected, backlog = [], 0
    for slot, count in enumerate(arrival_counts):
        backlog = max(0, backlog - 5) + count
        if count:
            expected.append(
                (at(7 * slot), count, backlog, 7 * len(range(5, backlog, 5)))
            )
    records_df = make_message_log(
        spark, [(n % 3, n, second) for n, second in enumerate(arrival_seconds)]
    )
    assert (
        collect_sorted_rows(
            compute_consumer_backlog(records_df, batch_limit=5, every=7)
        )
        == expected
    )


def test_empty_log_has_no_gaps_or_backlog(spark):
    assert find_offset_gaps(make_message_log(spark, [])).isEmpty()
    assert compute_consumer_backlog(
        make_message_log(spark, []), batch_limit=5, every=7
    ).isEmpty()
