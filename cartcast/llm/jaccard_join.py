"""Exact n-gram Jaccard self-join with separate strategies for small and large sets.

Implements the size-aware join of Deng, Tao and Li (2018) on each set's prefix of rarest shingles,
where similar sets must overlap. Small sets enumerate the 2-subsets of their prefix and are joined
on those. Large sets would generate too many subsets, so they scan the posting lists of single
shingles instead. The size boundary is chosen to minimize the estimated cost. Every candidate pair
is verified against the full sets.
"""

import logging
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.corpus import select_id_and_text, drop_null_ids
from cartcast.llm.shingles import profile_shingle_sets, find_shared_shingles
from cartcast.llm.steps import stored

log = logging.getLogger(__name__)

# Switch to a full scan of the posting lists once it needs at most this many comparisons per entry.
COMPARISONS_PER_ENTRY = 8

# Fields of a posting list entry. Order matters: the entry with the highest ``typicality`` sorts
# last and becomes the list's pivot.
ENTRY_COLUMNS = ("typicality", "id", "component", "size", "room", "probes")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose word shingle sets have a Jaccard similarity >= ``threshold``.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or
    has no words yields an empty set and matches nothing. Duplicate rows are treated as one document
    and each receives its result. ``boundary`` overrides the cost-based maximum size of a small set;
    it never changes the result.
    """

    docs: DataFrame
    threshold: float = 0.75
    shingle_words: int = 5
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, shingle_words at least 1"
            )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id``, the minimum id with the same set."""
        duplicate_sets = self._sets.filter(F.col("copies") > 1).select("digest", "id")
        return self._profiles.join(duplicate_sets, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("set_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``left`` and ``right`` id and ``similarity``.

        A near-duplicate cluster has quadratically many pairs; ``components`` doesn't need them all.
        """
        return self._verify(_scan(_filter_active_posting_lists(self._entries())))

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the minimum id in the connected component.

        Sets that are already connected don't need to be compared. Entries are therefore first
        compared only with their posting list's pivot, which connects a near-duplicate cluster in
        linear time. Entries still in different components then get a full scan, so no match is
        missed.
        """
        entries = _filter_active_posting_lists(self._entries())
        max_comparisons = COMPARISONS_PER_ENTRY * entries.count()
        prev_comparisons = math.inf
        labels = entries.select("id", "component").limit(0)
        while True:
            pivot = F.col("pivot")
            pivot_pairs = entries.filter(
                _is_candidate_pair(F.struct(*ENTRY_COLUMNS), pivot)
            ).select("id", "pivot.id")
            labels = self._connect(labels, pivot_pairs)
            entries = _filter_active_posting_lists(
                _relabel_components(entries.filter(F.col("id") != pivot.id), labels)
            )
            comparisons = _count_candidate_pairs(entries)
            if comparisons <= max_comparisons or comparisons > prev_comparisons / 2:
                break
            prev_comparisons = comparisons
        if comparisons:
            labels = self._connect(labels, _scan(entries))
        labelled = self.members().join(
            labels.withColumnRenamed("id", "set_id"), "set_id", "left"
        )
        component_id = F.coalesce("component", "set_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component_id, "set_id")

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def _profiles(self) -> DataFrame:
        return stored(
            profile_shingle_sets(select_id_and_text(self.docs), self.shingle_words),
            "set_profiles",
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct non-empty shingle sets."""
        distinct_sets = (
            self._profiles.filter(F.col("n_shingles") > 0)
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        )
        return stored(distinct_sets, "distinct_sets")

    @cached_property
    def _linkable(self) -> DataFrame:
        """The sets with enough shared shingles to match, with those shingles sorted rarest first.

        Prefix filter: a matching set can lack at most ``prefix - 1`` of the shared shingles, so it
        must contain one of the first ``prefix``.
        """
        numerator, denominator = self._ratio
        shared_shingles = find_shared_shingles(
            select_id_and_text(self.docs), self._profiles, self.shingle_words
        )
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        log_freq_sum = F.aggregate(
            "ranked.count", F.lit(0.0), lambda acc, n: acc + F.log(n)
        )
        candidate_sets = (
            shared_shingles.withColumnRenamed("doc_id", "id")
            .join(self._sets.hint("merge"), "id")
            .filter(F.col("is_hot") | (F.col("count") > F.col("copies")))
            .groupBy("id", "size")
            .agg(F.collect_list(F.struct("count", "shingle")).alias("ranked"))
            .withColumn("prefix", (F.size("ranked") - min_overlap + 1).cast("int"))
            .filter(F.col("prefix") > 0)
            .withColumn("ranked", F.sort_array("ranked"))
            .select(
                "id",
                "size",
                "prefix",
                F.col("ranked.shingle").alias("shingles"),
                F.slice("ranked.count", 1, "prefix").alias("list_lengths"),
                (log_freq_sum / F.col("size")).cast("float").alias("typicality"),
            )
        )
        return stored(candidate_sets, "linkable_sets")

    def _cheapest_boundary(self) -> int:
        """Return the size boundary (0 or a power of two) with the lowest estimated cost."""
        subset_cost = F.col("prefix") / 2 * (F.col("prefix") + 1)
        scan_cost = F.aggregate(
            "list_lengths",
            F.lit(0.0),
            lambda acc, length: acc + F.least(length - 1, F.lit(COMPARISONS_PER_ENTRY)),
        )
        size_buckets = self._linkable.groupBy(F.ceil(F.log2("size"))).agg(
            F.sum(scan_cost - subset_cost)
        )
        savings = dict(sorted(size_buckets.collect()))
        boundaries = (2**exponent for exponent in savings)
        return max(
            [(0.0, 0), *zip(accumulate(savings.values()), boundaries, strict=True)]
        )[1]

    def _entries(self) -> DataFrame:
        """Build the posting list entries for single shingles and for the 2-subsets of small sets.

        ``probes`` is true if the entry searches its list for matches, and false if it is only
        indexed. ``room`` is the positional filter's upper bound on the size of a matching set: if
        this is the first list two sets share, none of the preceding shingles are in their overlap.
        """
        numerator, denominator = self._ratio
        boundary = self._cheapest_boundary() if self.boundary is None else self.boundary
        log.info("Sets of up to %d shingles enumerate their subsets", boundary)
        needs_two_shingles = F.col("size") * numerator > denominator
        sets = self._linkable.select(
            "id",
            "size",
            "typicality",
            "prefix",
            ((F.col("size") <= boundary) & needs_two_shingles).alias("is_small"),
            F.size("shingles").cast("long").alias("shared"),
            F.slice("shingles", 1, F.col("prefix") + 1).alias("rarest"),
        )

        def build_entries(
            df: DataFrame, key: Column, overlap: Column, probes: Column
        ) -> DataFrame:
            max_size = F.floor(overlap * (numerator + denominator) / numerator) - F.col(
                "size"
            )
            columns = {
                "list": key,
                "component": F.col("id"),
                "room": max_size,
                "probes": probes,
            }
            return df.withColumns(columns).select("list", *ENTRY_COLUMNS)

        max_overlap = F.col("shared") - F.col("place")
        shingles = sets.select("*", F.posexplode("rarest").alias("place", "shingle"))
        shingle_pairs = shingles.filter("is_small").withColumn(
            "earlier", F.explode(F.slice("rarest", 1, "place"))
        )
        prefix_shingles = shingles.filter(F.col("place") < F.col("prefix"))
        shingle_entries = build_entries(
            prefix_shingles, F.col("shingle"), max_overlap, ~F.col("is_small")
        )
        subset_entries = build_entries(
            shingle_pairs,
            F.xxhash64("earlier", "shingle"),
            max_overlap + 1,
            F.lit(True),
        )
        return shingle_entries.unionByName(subset_entries)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs of set ids whose exact similarity meets the threshold."""
        numerator, denominator = self._ratio
        id_pairs = candidates.toDF("a", "b")
        pairs = id_pairs.select(
            F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")
        )
        pairs = pairs.distinct()
        for side in ("left", "right"):
            shingle_set = F.struct("size", "shingles").alias(f"{side}_set")
            pairs = pairs.join(
                self._linkable.select(F.col("id").alias(side), shingle_set), side
            )
        overlap = F.size(
            F.array_intersect("left_set.shingles", "right_set.shingles")
        ).cast("long")
        size_sum = F.col("left_set.size") + F.col("right_set.size")
        return pairs.filter(
            overlap * (numerator + denominator) >= size_sum * numerator
        ).select("left", "right", (overlap / (size_sum - overlap)).alias("similarity"))

    def _connect(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        return connected_components(
            labels.union(self._verify(candidates).drop("similarity"))
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per component, the one with the minimum id. Texts without words are all kept."""
    components = JaccardJoin(docs, threshold, shingle_words).components()
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    # Repartition first so that the deduplication and the join share one shuffle.
    unique_docs = drop_null_ids(docs).repartition("doc_id").dropDuplicates(["doc_id"])
    return unique_docs.join(
        stored(duplicate_ids, "near_duplicates"), "doc_id", "left_anti"
    )


def _is_candidate_pair(left: Column, right: Column) -> Column:
    """Return whether two entries of a posting list still need to be compared."""
    return (
        (left.component != right.component)
        & (left.probes | right.probes)
        & (left["size"] <= right.room)
        & (right["size"] <= left.room)
    )


def _upper_bound_aggregates() -> list[Column]:
    """Return aggregates for a group's loosest bounds, which admit any candidate of any member."""
    return [
        F.min("size").alias("size"),
        *(F.max(name).alias(name) for name in ("room", "probes")),
    ]


def _filter_active_posting_lists(entries: DataFrame) -> DataFrame:
    """Keep entries that may still match within their posting list, and add the list's ``pivot``."""
    summaries = (
        entries.groupBy("list")
        .agg(
            (F.min("component") < F.max("component")).alias("is_split"),
            F.struct(*_upper_bound_aggregates()).alias("best"),
            F.max(F.struct(*ENTRY_COLUMNS)).alias("pivot"),
        )
        .filter(F.col("is_split") & F.col("best.probes"))
    )
    size_filter = (F.col("size") <= F.col("best.room")) & (
        F.col("best.size") <= F.col("room")
    )
    joined = entries.join(stored(summaries, "list_summaries"), "list")
    return stored(
        joined.filter(size_filter).select("list", *ENTRY_COLUMNS, "pivot"), "open_lists"
    )


def _relabel_components(entries: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = entries.drop("component", "pivot").join(labels, "id", "left")
    return stored(
        labelled.withColumn("component", F.coalesce("component", "id")), "entries"
    )


def _count_candidate_pairs(entries: DataFrame) -> float:
    """Count the pairs of entries in the same posting list but in different components."""
    group_size = F.col("count").cast("double")
    pair_counts = (
        entries.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(((F.sum(group_size) ** 2 - F.sum(group_size**2)) / 2).alias("pairs"))
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _scan(entries: DataFrame) -> DataFrame:
    """Scan the posting lists for candidate pairs.

    Each entry prunes whole components, most importantly its own, before the entry-level join.
    """
    left = F.col("one")
    group = F.col("group")
    right = F.col("other")
    component_bounds = entries.groupBy("list", "component").agg(
        F.struct("component", *_upper_bound_aggregates()).alias("group")
    )
    right_entries = entries.select(
        "list", "component", F.struct(*ENTRY_COLUMNS).alias("other")
    )
    return (
        entries.select("list", F.struct(*ENTRY_COLUMNS).alias("one"))
        .join(stored(component_bounds, "list_components"), "list")
        .filter((left.component < group.component) & _is_candidate_pair(left, group))
        .join(right_entries, ["list", "component"])
        .filter(_is_candidate_pair(left, right))
        .select("one.id", "other.id")
    )
