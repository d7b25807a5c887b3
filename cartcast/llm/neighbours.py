"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

Vectors are clustered into inverted lists, randomly rotated and stored in a columnar layout. After a
random rotation, the distance over the leading dimensions gives an unbiased estimate of the full
distance. Each probed list is therefore scanned one block of dimensions at a time, and a hypothesis
test prunes a candidate as soon as it is significantly farther than the query's current neighbours
(ADSampling: Gao and Long, 2023). The remaining candidates are scored exactly on the original vectors.

A query's nearest list is scanned first to get a pruning bound for the other lists. Lists and
queries are joined in blocks of bounded size, so neither has to fit on one machine.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.functions.draws import SEED, deterministic_uniform
from cartcast.llm.arrays import counts_to_bounds, lists
from cartcast.llm.steps import stored

# Target number of vector components per block of indexed vectors or queries.
BLOCK_COMPONENTS = 1 << 17
SAMPLE_ROWS_PER_LIST = 20
KMEANS_ITERATIONS = 10
CALIBRATION_QUERIES = 500
BATCH_ROWS = 1024

# Upper bound on the float32 rounding error in the squared distance between unit vectors.
ROUNDING_TOLERANCE = 1e-4

MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Search:
    """Configuration for nearest neighbour search.

    Centroids are fitted on at most ``sample_size`` vectors, and the probe count is calibrated to
    reach ``target_recall`` on that sample. The pruning test runs after every ``block_dimensions``
    dimensions; a higher ``significance`` prunes later and misses fewer true neighbours.
    """

    neighbours: int = 5
    sample_size: int = 20_000
    target_recall: float = 0.98
    block_dimensions: int = 16
    significance: float = 2.1
    seed: int = SEED


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index over the valid rows of a table with ``vec_id`` and ``embedding``.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null,
    is zero, has a null or non-finite component or differs from the table's most common length.
    Rows are deduplicated by id.
    """

    blocks: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    list_sizes: np.ndarray
    probes: int
    search: Search

    @classmethod
    def build(cls, vectors_df: DataFrame, search: Search = Search()) -> Self:
        """Fit centroids on a sample and assign every vector to its nearest inverted list."""
        length_counts_df = (
            _filter_valid_vectors(vectors_df)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, count = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        deduplicated_df = _deduplicate_vectors(vectors_df, dimensions)

        sample_key = deterministic_uniform("index", ["id"], search.seed)
        oversampled_df = deduplicated_df.filter(
            sample_key * count < 2 * search.sample_size
        )
        sample_table = (
            oversampled_df.orderBy(sample_key, "id").limit(search.sample_size).toArrow()
        )
        sample = _l2_normalize(
            _to_scaled_matrix(sample_table["vector"].combine_chunks(), dimensions)
        )
        rng = np.random.default_rng(search.seed)
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        rotation = rotation.astype(np.float32)
        centroids = _fit_spherical_kmeans(
            sample, min(math.isqrt(count), len(sample) // SAMPLE_ROWS_PER_LIST)
        )

        nearest_list_ids = _nearest_lists(
            centroids, np.ones(len(centroids)), probes=1, least_rows=1
        )
        assigned_df = stored(
            deduplicated_df.withColumn("list", nearest_list_ids[0]), "assigned_vectors"
        )
        list_sizes = _count_rows_per_list(assigned_df, len(centroids))

        @F.arrow_udf("binary")
        def to_rotated_columns(blocks: pa.Array) -> pa.Array:
            rotated = (
                _l2_normalize(_to_scaled_matrix(block.values, dimensions)) @ rotation
                for block in blocks
            )
            return pa.array([block.T.tobytes() for block in rotated], pa.binary())

        block_id = (
            F.pmod(F.xxhash64("id"), _parts(list_sizes, dimensions))
            .cast("int")
            .alias("part")
        )
        blocks_df = (
            assigned_df.groupBy("list", block_id)
            .agg(F.collect_list(F.struct("id", "vector")).alias("members"))
            .withColumn("columns", to_rotated_columns("members.vector"))
        )
        probes = _calibrate_probe_count(sample, centroids, search)
        return cls(
            stored(blocks_df, "vector_blocks"),
            centroids,
            rotation,
            list_sizes,
            probes,
            search,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``. The vectors are read lazily, at search time."""
        model = spark.read.parquet(f"{path}/model").first()
        return cls(
            spark.read.parquet(f"{path}/blocks"),
            np.array(model.centroids, np.float32),
            np.array(model.rotation, np.float32),
            np.array(model.list_sizes),
            model.probes,
            Search(**json.loads(model.search)),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, model last, so a partial write cannot be loaded."""
        self.blocks.write.parquet(f"{path}/blocks")
        model = {
            "centroids": self.centroids.tolist(),
            "rotation": self.rotation.tolist(),
            "list_sizes": self.list_sizes.tolist(),
            "probes": self.probes,
            "search": json.dumps(asdict(self.search)),
        }
        model_df = self.blocks.sparkSession.createDataFrame(
            pa.Table.from_pylist([model])
        )
        model_df.write.parquet(f"{path}/model")

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Self-matches are excluded. The score is the exact cosine similarity, and ties are broken by
        the smaller id. A query gets fewer neighbours than requested only if the index has no more.
        """
        dimensions = len(self.rotation)
        k = self.search.neighbours
        probed_lists = _nearest_lists(
            self.centroids, self.list_sizes, self.probes, k + 1
        )
        queries_df = stored(
            _deduplicate_vectors(queries_df, dimensions).withColumn(
                "lists", probed_lists
            ),
            "queries",
        )

        first_probe_cols = {
            "list": F.col("lists")[0],
            "bound": F.lit(None).cast("double"),
        }
        first_pass_df = stored(
            self._best(self._scan(queries_df.withColumns(first_probe_cols))),
            "first_neighbours",
        )
        bounds_df = first_pass_df.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("bound")
        )
        remaining_lists = F.explode(F.slice("lists", 2, len(self.centroids)))
        second_pass_df = self._scan(
            queries_df.join(bounds_df, "id", "left").withColumn("list", remaining_lists)
        )
        return self._best(first_pass_df.drop("rank").unionByName(second_pass_df))

    def recall(self, queries_df: DataFrame) -> float:
        """Return the fraction of true neighbours found, measured against an exhaustive search."""
        exact_config = replace(self.search, significance=math.inf)
        exact_df = replace(
            self, probes=len(self.centroids), search=exact_config
        ).nearest(queries_df)
        approximate_df = self.nearest(queries_df).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        hits_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "left")
        total_count, hit_count = hits_df.agg(F.count("*"), F.count("hit")).first()
        return hit_count / total_count if total_count else 1.0

    def _scan(self, probes: DataFrame) -> DataFrame:
        num_query_blocks = _parts(
            _count_rows_per_list(probes, len(self.centroids)), len(self.rotation)
        )
        num_index_blocks = _parts(self.list_sizes, len(self.rotation))
        return (
            probes.groupBy(
                "list", F.pmod(F.xxhash64("id"), num_query_blocks).alias("pack")
            )
            .agg(F.collect_list(F.struct("id", "vector", "bound")).alias("queries"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), num_index_blocks - 1)))
            .join(self.blocks, ["list", "part"])
            .select("queries", "members", "columns")
            .mapInArrow(
                partial(_scan_blocks, rotation=self.rotation, search=self.search),
                MATCHES_SCHEMA,
            )
        )

    def _best(self, matches_df: DataFrame) -> DataFrame:
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(score_window).alias("rank")
        ranked_df = matches_df.select("query_id", rank, "vec_id", "score")
        return ranked_df.filter(F.col("rank") <= self.search.neighbours)


def adaptive_scan(
    columns: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    bound: float,
    search: Search,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that pass every pruning test, with their squared distances.

    ``columns`` has one row per rotated dimension, and ``bound`` is the squared distance threshold.
    """
    dimensions = len(columns)
    distances = np.zeros(len(candidates), np.float32)
    for start in range(0, dimensions, search.block_dimensions):
        end = min(start + search.block_dimensions, dimensions)
        diffs = columns[start:end].take(candidates, axis=1) - query[start:end, None]
        distances += np.einsum("ij,ij->j", diffs, diffs)
        threshold_ratio = (
            end / dimensions * (1 + search.significance / math.sqrt(end)) ** 2
        )
        within_bound = distances <= bound * min(threshold_ratio, 1) + ROUNDING_TOLERANCE
        candidates = candidates[within_bound]
        distances = distances[within_bound]
    return candidates, distances


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, search: Search
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k matches for every pair of query block and index block."""
    dimensions, k = len(rotation), search.neighbours
    for batch in batches:
        for query_block, index_block, column_bytes in zip(*batch.columns, strict=True):
            ids, query_ids = (
                block.values.field("id").to_numpy()
                for block in (index_block, query_block)
            )
            vectors = _to_scaled_matrix(index_block.values.field("vector"), dimensions)
            queries = _to_scaled_matrix(query_block.values.field("vector"), dimensions)
            columns = np.frombuffer(column_bytes.as_py(), np.float32).reshape(
                dimensions, -1
            )
            bounds = (
                2
                - 2 * query_block.values.field("bound").fill_null(-math.inf).to_numpy()
            )
            matches = []
            for i, rotated_query in enumerate(_l2_normalize(queries) @ rotation):
                candidates = np.flatnonzero(ids != query_ids[i])
                shortlist, distances = adaptive_scan(
                    columns, rotated_query, candidates, bounds[i], search
                )
                if len(shortlist) > k:
                    shortlist = shortlist[
                        distances <= np.partition(distances, k)[k] + ROUNDING_TOLERANCE
                    ]
                if len(shortlist):
                    scores = _cosine_similarities(vectors[shortlist], queries[i])
                    top_k = np.lexsort((ids[shortlist], -scores))[:k]
                    matches.append(
                        (
                            np.full(len(top_k), query_ids[i]),
                            ids[shortlist[top_k]],
                            scores[top_k],
                        )
                    )
            if matches:
                fields = [np.concatenate(field) for field in zip(*matches, strict=True)]
                yield pa.record_batch(fields, ["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    is_valid = F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    return vectors_df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _deduplicate_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors_df).filter(F.size("vector") == dimensions)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _count_rows_per_list(df: DataFrame, list_count: int) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(list_count)])


def _parts(list_sizes: np.ndarray, dimensions: int) -> Column:
    """Return the number of blocks that a row's ``list`` is split into."""
    block_counts = np.maximum(1, -(-list_sizes * dimensions // BLOCK_COMPONENTS))
    return F.expr(f"array({', '.join(map(str, block_counts))})[list]")


def _nearest_lists(
    centroids: np.ndarray, list_sizes: np.ndarray, probes: int, least_rows: int
) -> Column:
    """Return the ``probes`` lists nearest to ``vector``, adding more until they hold ``least_rows``."""

    def select_lists(vectors: pa.Array) -> pa.Array:
        similarities = (
            _l2_normalize(_to_scaled_matrix(vectors, centroids.shape[1])) @ centroids.T
        )
        if probes == least_rows == 1:
            return lists(
                np.arange(len(vectors) + 1),
                similarities.argmax(axis=1).astype(np.int32),
            )
        order = np.argsort(-similarities, axis=1).astype(np.int32)
        rows_before = np.cumsum(list_sizes[order], axis=1) - list_sizes[order]
        is_probed = (np.arange(len(centroids)) < probes) | (rows_before < least_rows)
        return lists(counts_to_bounds(is_probed.sum(axis=1)), order[is_probed])

    @F.arrow_udf("array<int>")
    def nearest_lists(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), BATCH_ROWS)
        return pa.concat_arrays(
            [select_lists(vectors.slice(start, BATCH_ROWS)) for start in starts]
        )

    return nearest_lists("vector")


def _fit_spherical_kmeans(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit spherical k-means, initialized from the first rows of the already shuffled sample."""
    if count < 2:
        return np.ones((1, sample.shape[1]), np.float32)
    centroids = np.unique(sample[:count], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_to_centroids(sample, centroids), sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalize(sums[is_nonzero])
    return centroids


def _assign_to_centroids(sample: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(sample, range(BATCH_ROWS, len(sample), BATCH_ROWS))
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _calibrate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, search: Search
) -> int:
    """Return the probe count that reaches the target recall, by brute-force search of the sample."""
    if len(centroids) == 1 or len(sample) <= search.neighbours:
        return len(centroids)
    assignments = _assign_to_centroids(sample, centroids)
    ranks = []
    for i in range(len(sample))[-CALIBRATION_QUERIES:]:
        scores, centroid_scores = sample @ sample[i], centroids @ sample[i]
        scores[i] = -math.inf
        top_k = np.argpartition(-scores, search.neighbours)[: search.neighbours]
        ranks += [
            np.count_nonzero(centroid_scores >= centroid_scores[list_id])
            for list_id in assignments[top_k]
        ]
    return int(np.quantile(ranks, search.target_recall, method="higher"))


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute cosine similarities row by row, so equal vectors get equal scores in any block."""
    norm_products = np.sqrt((matrix * matrix).sum(axis=1)) * np.sqrt(
        (query * query).sum()
    )
    return (matrix * query).sum(axis=1) / norm_products
