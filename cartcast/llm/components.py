"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.steps import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with the minimum id of its ``component``.

    The minimum id itself gets no row. Each step is a min aggregation and a join, so adjacency lists
    are never collected, and a path converges in a logarithmic number of iterations.
    """
    id_cols = pairs.columns
    edges = stored(
        pairs.select(
            F.greatest(*id_cols).alias("id"), F.least(*id_cols).alias("component")
        )
        .filter(F.col("id") != F.col("component"))
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = stored(_large_star(stored(_small_star(edges), "edges")), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return stored(
        edges.groupBy("id").agg(F.min("component").alias("least")), "least_neighbours"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_id = F.when(F.col("component") == F.col("least"), F.col("id")).otherwise(
        F.col("component")
    )
    return edges.join(_find_min_neighbours(edges), "id").select(
        src_id.alias("id"), F.col("least").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("id", "component")
    return (
        edges.join(min_neighbours, "component", "left")
        .select("id", F.coalesce("least", "component").alias("component"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    return (
        edges.select(
            F.posexplode(F.array("component", "id")).alias("is_larger", "node")
        )
        .groupBy("node")
        .agg(F.max("is_larger").alias("is_larger"), F.count("*").alias("neighbours"))
        .filter((F.col("is_larger") == 1) & (F.col("neighbours") > 1))
        .isEmpty()
    )
