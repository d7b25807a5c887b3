import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from cartcast.llm import neighbours, queries
from cartcast.llm.neighbours import Search, VectorIndex, adaptive_scan
from cartcast.schema import BIGINT, DOUBLE, make_schema
from cartcast.session import create_small_df
from tests.llm.corpora import with_conflicting_columns


def make_vector_df(spark, rows):
    return create_small_df(
        spark, rows, make_schema(vec_id=BIGINT, embedding=ArrayType(DOUBLE))
    ).coalesce(3)


def compute_exact_recall(results, vectors, query_ids):
    """Return recall@5 against brute-force search, also asserting that ranks and scores are correct.

    Each vector's ID must be its row index in `vectors`.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(results) == 5 * len(query_ids)
    hits = 0
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        scores[query_id] = -2
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == [1, 2, 3, 4, 5]
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(abs(row.score - scores[row.vec_id]) < 1e-14 for row in query_results)
        hits += len(
            {row.vec_id for row in query_results}
            & set(np.argsort(-scores, kind="stable")[:5])
        )
    return hits / len(results)


def test_query_meets_recall_target(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, medium_dir).collect()
    assert compute_exact_recall(results, vectors, range(0, len(vectors), 50)) >= 0.9


def test_clustered_vectors_with_duplicate_skew_need_few_probes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 2_000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3_000)]
    vectors += 0.5 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    vectors_df = make_vector_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, Search(sample_size=1_000))
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    assert index.list_sizes.sum() == 3_000 and index.probes < len(index.centroids) / 3
    assert index.blocks.selectExpr("max(size(members))").first()[0] < 100

    results = index.nearest(queries_df).collect()
    recall = compute_exact_recall(results, vectors, range(0, 3_000, 25))
    assert recall >= 0.9 and index.recall(queries_df) == pytest.approx(recall)
    assert [row.vec_id for row in sorted(results) if row.query_id == 75] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_adaptive_scan_prunes_on_first_block_by_significance_test():
    columns = np.zeros((64, 3), np.float32)
    columns[:16, 0], columns[48:, 1], columns[:, 2] = 0.2, 0.2, 0.2
    query = np.zeros(64, np.float32)
    candidates = np.arange(3)
    assert adaptive_scan(columns, query, candidates, 1.0, Search())[0].tolist() == [1]
    exact_config = Search(significance=math.inf)
    assert adaptive_scan(columns, query, candidates, 1.0, exact_config)[0].tolist() == [
        0,
        1,
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = make_vector_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    vectors_df = with_conflicting_columns(vectors_df, "id vector list score")
    assert sorted(VectorIndex.build(vectors_df).nearest(vectors_df).collect()) == [
        (1, 1, 2, pytest.approx(0.6)),
        (1, 2, 3, -1.0),
        (2, 1, 1, pytest.approx(0.6)),
        (2, 2, 3, pytest.approx(-0.6)),
        (3, 1, 2, pytest.approx(-0.6)),
        (3, 2, 1, -1.0),
    ]
    empty_df = make_vector_df(spark, [])
    assert VectorIndex.build(empty_df).nearest(empty_df).collect() == []
