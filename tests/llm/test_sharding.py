import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from cartcast.llm import queries
from cartcast.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    counts = [shard_sizes[shard] for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    expected = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_manifest_lists_every_document_once(spark, small_dir):
    rows = queries.shard_manifest(spark, small_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    encoded = {doc_id: text.encode() for doc_id, text in load_texts(small_dir).items()}
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, configure):
    docs = documents(spark, [(n, "the same text") for n in range(2_000)])

    def collect_shuffled_ids(df, seed):
        sharded_rows = shuffle_into_shards(df, 3, seed, bucket_bytes=50_000).collect()
        assert_balanced_and_contiguous(sharded_rows, 3)
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline_ids = collect_shuffled_ids(docs, 1)
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.1
    assert 0.46 < np.mean(np.diff(baseline_ids) > 0) < 0.54
    assert np.mean(np.equal(baseline_ids, collect_shuffled_ids(docs, 2))) < 0.01
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_shuffled_ids(docs.repartition(5), 1) == baseline_ids


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, "long " * 400_000, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "x")]), "slot bucket record first"
    )
    written_rows = write_shards(docs, str(tmp_path / "shards"), 4).collect()
    assert_balanced_and_contiguous(written_rows, 4)
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        row[:2] for row in rows
    )
    assert all(row.bucket == row.record == {"a": 1} for row in written_rows)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(file).read()["slot"])) <= {1}


def test_fewer_rows_than_shards(spark, tmp_path):
    docs = documents(spark, [(1, "a"), (2, "b")])
    assert_balanced_and_contiguous(shuffle_into_shards(docs, 5).collect(), 5)
    assert write_shards(documents(spark, []), str(tmp_path / "none"), 5).collect() == []


def test_composite_key_distributes_document_epochs_across_partitions(spark):
    epochs_df = spark.range(300).selectExpr(
        "1L AS doc_id", "'text' AS text", "id AS epoch"
    )
    sharded_df = shuffle_into_shards(epochs_df, 4, keys=["doc_id", "epoch"])
    rows = sharded_df.selectExpr("*", "spark_partition_id() AS bucket").collect()
    assert_balanced_and_contiguous(rows, 4)
    assert max(Counter(row.bucket for row in rows).values()) < 110
