"""Remove boilerplate lines using log template mining.

As in Drain (He et al., 2017), each line is routed through a fixed-depth parse tree, first by token
count and then by its leading tokens, with variable-looking tokens masked. Drain then merges the
lines in a leaf sequentially. This module uses token frequencies instead: a token that is rare at
its position within the leaf is a variable field. Only sums are needed, so the result is independent
of line order and a leaf of any size is distributed across the cluster. Lines whose template recurs
across documents are dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    chunk_batches,
    find_word_spans,
    to_text_buffer,
    sum_by_group,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    runs,
    hash_spans,
    to_struct_list_array,
)
from cartcast.llm.corpus import (
    select_id_and_text,
    drop_null_ids,
    let,
    text_digest,
    words,
)
from cartcast.llm.jaccard_join import JaccardJoin
from cartcast.llm.steps import never_broadcast, stored

WILDCARD = "<*>"

# A token containing any of these is treated as a variable: a number, date, address, path or setting.
VARIABLE_TOKEN_CHARS = "0123456789@/="

LINE_BANDS_SCHEMA = (
    "doc_id long, digest binary, strands array<struct<line: int, strand: long>>"
)


@dataclass(frozen=True)
class TemplateRules:
    """Settings for detecting recurring templates.

    A template must occur in at least ``min_documents`` distinct texts. A template with wildcards
    needs at least ``min_constants`` constant tokens; a line with fewer is left unmasked and only
    matches verbatim, ignoring whitespace. The parse tree branches on the first ``leading_tokens``
    tokens. In addition to the masked variables, at most ``max_fields`` tokens of a line, and at
    most ``max_field_share`` of them, become wildcards; a line that needs more is its own template.

    With ``keep_first``, the text with the minimum id keeps its lines, so no content is removed from
    the corpus entirely. With ``spare_near_copies``, each near-duplicate cluster found by
    ``JaccardJoin`` counts as one text: a line must recur across clusters, and is then removed from
    all their members. Enable it when running before near-duplicate removal, which would otherwise
    fail to match the fragments left of those documents.
    """

    min_documents: int = 5
    min_constants: int = 2
    leading_tokens: int = 2
    max_fields: int = 3
    max_field_share: float = 0.25
    keep_first: bool = False
    spare_near_copies: bool = False


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove lines matching a recurring template from ``text`` and list them in ``dropped_lines``.

    Each entry has the zero-based ``line`` number and its ``template``. Text is split on line feeds,
    and blank lines are kept. Null and empty texts are unchanged. Identical texts, whether from
    different documents or duplicate rows, count once and get the same result. The same applies to
    a line repeated within one text.
    """
    dropped_lines = (
        find_template_lines(docs, rules)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(F.struct("line", "template"))).alias("lines"))
    )
    dropped_lines = never_broadcast(stored(dropped_lines, "dropped_lines"))
    keyed_docs = drop_null_ids(docs).select(
        F.struct("*").alias("doc"), text_digest().alias("digest")
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "lines.line"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    cleaned_text = F.when(
        F.isnotnull("lines"), let(F.split("doc.text", "\n"), remove_dropped_lines)
    )
    cleaned_doc = (
        F.col("doc")
        .withField("text", cleaned_text.otherwise(F.col("doc.text")))
        .withField("dropped_lines", F.coalesce("lines", F.array()))
    )
    return (
        keyed_docs.join(dropped_lines, "digest", "left")
        .select(cleaned_doc.alias("doc"))
        .select("doc.*")
    )


def find_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the text ``digest``, ``line`` number and ``template`` of each line to drop."""
    lines = _parse_similar_lines(select_id_and_text(docs), rules)
    dedup_key = "digest"
    if rules.spare_near_copies:
        lines = _with_near_duplicate_groups(lines, docs)
        dedup_key = "component_id"
    templates = _extract_templates(lines, dedup_key, rules)
    matched_lines = stored(
        lines.drop("tokens").join(templates.drop("template"), ["leaf", "shape"]),
        "matched_lines",
    )
    occurrences = matched_lines.groupBy("leaf", "pattern", dedup_key).agg(
        F.min("doc_id").alias("doc_id")
    )
    recurring_templates = (
        occurrences.groupBy("leaf", "pattern")
        .agg(F.count("*").alias("texts"), F.min("doc_id").alias("first_id"))
        .filter(F.col("texts") >= rules.min_documents)
        .join(templates.drop("shape").distinct(), ["leaf", "pattern"])
    )
    template_lines = matched_lines.join(
        stored(recurring_templates, "recurring_templates"), ["leaf", "pattern"]
    )
    if rules.keep_first:
        template_lines = template_lines.filter(F.col("doc_id") != F.col("first_id"))
    return template_lines.select("digest", "line", "template")


def _with_near_duplicate_groups(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each line the ``component_id`` of its document's near-duplicate cluster."""
    components = JaccardJoin(docs).components()
    groups = components.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id")
    )
    groups = never_broadcast(stored(groups, "near_copy_groups"))
    return stored(lines.join(groups, "doc_id"), "grouped_lines")


def _parse_similar_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the masked ``tokens``, their hash (``shape``) and the ``leaf`` of candidate lines.

    A line's tokens are assigned round-robin to bands (``strands``), with one more band than the
    number of variable fields allowed. By the pigeonhole principle, at least one band has no
    variable field and is identical in all lines of a template. Prose has no such band, regardless
    of corpus or leaf size, so it is filtered out at the cost of a few hashes per line.

    A line with too few constants to generalize is left unmasked, and gets a single band and its
    own leaf.
    """
    texts = texts.withColumn("digest", text_digest())
    bands = stored(
        texts.mapInArrow(partial(_hash_line_bands, rules=rules), LINE_BANDS_SCHEMA)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("strands").alias("strands"))
        .select("doc_id", F.inline("strands")),
        "strands",
    )
    frequent_bands = (
        bands.groupBy("strand").count().filter(F.col("count") >= rules.min_documents)
    )
    candidates = (
        bands.join(stored(frequent_bands, "common_strands"), "strand", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("wanted"))
    )

    def select_candidate_lines(lines: Column) -> Column:
        return F.transform("wanted", lambda i: F.struct(i, F.get(lines, i)))

    def nullify_variable(token: Column) -> Column:
        return F.when(~token.rlike(f"[{VARIABLE_TOKEN_CHARS}]"), token)

    is_verbatim = F.size(F.array_compact("constants")) < rules.min_constants
    masked_tokens = F.transform(
        "constants", lambda token: F.coalesce(token, F.lit(WILDCARD))
    )
    depth = F.when(is_verbatim, F.size("tokens")).otherwise(rules.leading_tokens)
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth), is_verbatim)
    exploded_lines = F.inline(let(F.split("text", "\n"), select_candidate_lines)).alias(
        "line", "content"
    )
    return stored(
        texts.drop("digest")
        .join(never_broadcast(stored(candidates, "similar_lines")), "doc_id")
        .select("doc_id", "text", "wanted", text_digest().alias("digest"))
        .select("doc_id", "digest", exploded_lines)
        .filter(F.isnotnull("content"))
        .withColumn("tokens", words(F.col("content")))
        .withColumn("constants", F.transform("tokens", nullify_variable))
        .withColumn(
            "tokens", F.when(is_verbatim, F.col("tokens")).otherwise(masked_tokens)
        )
        .withColumns({"leaf": leaf, "shape": F.xxhash64("tokens")})
        .drop("content", "constants"),
        "parsed_lines",
    )


def _extract_templates(
    lines: DataFrame, dedup_key: str, rules: TemplateRules
) -> DataFrame:
    """Return the ``template`` and its hash (``pattern``) for each leaf and shape.

    A token is kept if its document frequency (``votes``) at that position in the leaf is at least
    ``min_documents`` and more than half the median for the line. Texts with the same value in the
    ``dedup_key`` column count once.
    """
    token_key = ["leaf", "place", "token"]
    doc_counts = lines.groupBy("leaf", "shape").agg(
        F.count_distinct(dedup_key).alias("texts")
    )
    unique_lines = lines.select("leaf", "shape", "tokens").dropDuplicates(
        ["leaf", "shape"]
    )
    shapes = stored(unique_lines.join(doc_counts, ["leaf", "shape"]), "line_shapes")
    tokens = shapes.select(
        "leaf", "shape", "texts", F.posexplode("tokens").alias(*token_key[1:])
    )
    token_freqs = (
        tokens.groupBy(*token_key)
        .agg(F.sum("texts").alias("votes"))
        .filter(F.col("votes") >= rules.min_documents)
    )
    token_stats = F.struct(
        "place", "token", F.coalesce("votes", F.lit(0)).alias("votes")
    )

    def count_constants(token_array: Column | str) -> Column:
        return F.size(F.array_remove(token_array, WILDCARD))

    field_limit = F.least(
        F.lit(rules.max_fields), F.floor(F.size("ballot") * rules.max_field_share)
    )
    is_valid = (
        count_constants("ballot.token") - count_constants("general") <= field_limit
    ) & (count_constants("general") >= rules.min_constants)
    template = F.when(is_valid, F.col("general")).otherwise(F.col("ballot.token"))
    median_freq = F.sort_array("ballot.votes")[(F.size("ballot") / 2).cast("int")]
    generalized_tokens = let(
        median_freq,
        lambda median: F.transform(
            "ballot",
            lambda x: F.when(2 * x.votes > median, x.token).otherwise(WILDCARD),
        ),
    )
    return stored(
        tokens.join(stored(token_freqs, "token_votes"), token_key, "left")
        .groupBy("leaf", "shape")
        .agg(F.sort_array(F.collect_list(token_stats)).alias("ballot"))
        .withColumn("general", generalized_tokens)
        .select("leaf", "shape", F.array_join(template, " ").alias("template"))
        .withColumn("pattern", F.xxhash64("template")),
        "templates",
    )


def _hash_line_bands(
    batches: Iterator[pa.RecordBatch], rules: TemplateRules
) -> Iterator[pa.RecordBatch]:
    """Hash each band of each line together with the line's leaf."""
    is_variable_byte = np.isin(np.arange(256), list(VARIABLE_TOKEN_CHARS.encode()))
    for chunk in chunk_batches(batches, "text"):
        texts = to_text_buffer(chunk["text"])
        tokens = find_word_spans(texts)
        is_variable = np.zeros(len(tokens.starts), bool)
        is_variable[
            np.searchsorted(
                tokens.ends, np.flatnonzero(is_variable_byte[texts.data]), "right"
            )
        ] = True

        newlines = np.flatnonzero(texts.data == ord("\n"))
        row_ids = bounds_to_group_ids(tokens.bounds)
        newlines_before = np.searchsorted(newlines, tokens.starts)
        line_starts, line_ends = runs(row_ids, newlines_before)
        token_counts = line_ends - line_starts
        row_ids = row_ids[line_starts]
        line_numbers = (
            newlines_before[line_starts]
            - np.searchsorted(newlines, texts.bounds)[row_ids]
        )
        line_bounds = counts_to_bounds(token_counts)
        positions = concat_ranges(np.zeros_like(token_counts), token_counts)
        token_to_line = bounds_to_group_ids(line_bounds)
        is_verbatim = (
            sum_by_group((~is_variable).astype(np.int64), line_bounds)
            < rules.min_constants
        )
        token_hashes = hash_spans(texts.data, tokens.starts, tokens.ends)
        token_hashes[is_variable & ~is_verbatim[token_to_line]] = 0
        positional_hashes = mix64(
            token_hashes + (positions + 1).view(np.uint64) * GOLDEN_RATIO_64
        )
        leaf_hashes = sum_by_group(
            positional_hashes * (positions < rules.leading_tokens), line_bounds
        )
        leaf_hashes += token_counts.view(np.uint64)

        band_counts = 1 + np.minimum(
            rules.max_fields, token_counts * rules.max_field_share
        ).astype(np.int64)
        band_counts[is_verbatim] = 1
        band_to_line = bounds_to_group_ids(counts_to_bounds(band_counts))
        band_hashes = mix64(leaf_hashes)[band_to_line]
        np.add.at(
            band_hashes,
            counts_to_bounds(band_counts)[token_to_line]
            + positions % band_counts[token_to_line],
            positional_hashes,
        )
        bands = to_struct_list_array(
            row_ids[band_to_line],
            len(chunk),
            line=line_numbers[band_to_line].astype(np.int32),
            strand=band_hashes.view(np.int64),
        )
        yield chunk.select(["doc_id", "digest"]).append_column("strands", bands)
