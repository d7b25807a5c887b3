import random
from fractions import Fraction
from itertools import combinations

import pytest

from cartcast.llm import jaccard_join, shingles
from cartcast.llm.components import connected_components
from cartcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from cartcast.schema import BIGINT, make_schema
from cartcast.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingle_set(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(rows, threshold=Fraction(3, 4), width=5):
    """Return each document's (shingle count, component ID) and the set of similar pairs.

    In the pairs, documents with identical shingle sets are represented by their lowest ID.
    """
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    component_ids, links, duplicate_ids = (
        {doc_id: doc_id for doc_id in shingle_sets},
        set(),
        set(),
    )
    for a, b in combinations(sorted(shingle_sets), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            links.add((a, b))
            duplicate_ids |= {b} if shingle_sets[a] == shingle_sets[b] else set()
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: low if label == high else label
                for key, label in component_ids.items()
            }
    components = {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }
    return components, {link for link in links if duplicate_ids.isdisjoint(link)}


def collect_components(join):
    return {
        row.doc_id: (row.n_shingles, row.component_id)
        for row in join.components().collect()
    }


def test_components_match_brute_force_on_duplicates_chains_and_edge_cases(spark):
    edit_chain = [generate_text(200, 1)]
    eight_words = generate_text(8, 2)
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, step))
    long_text = generate_text(40_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *("TWO\twords", "words two", "É", "é"),
        *(eight_words, eight_words.rsplit(" ", 1)[0], eight_words.rsplit(" ", 2)[0]),
        *(long_text, apply_random_edits(long_text, 900, 4)),
    ]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    rows.append(rows[20])
    assert (
        collect_components(JaccardJoin(documents(spark, rows)))
        == brute_force_jaccard_join(rows)[0]
    )


@pytest.mark.parametrize(("threshold", "boundary"), [(0.75, 0), (0.75, 9), (0.5, 100)])
def test_finds_all_similar_pairs_for_any_boundary(spark, threshold, boundary):
    rng = random.Random(boundary)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", 1 + n % 15))) for n in range(120)
    ]
    join = JaccardJoin(
        documents(spark, rows), threshold, shingle_words=1, boundary=boundary
    )
    expected_components, expected_links = brute_force_jaccard_join(
        rows, Fraction(threshold), 1
    )
    assert len(expected_links) > 20
    assert sorted((link.left, link.right) for link in join.links().collect()) == sorted(
        expected_links
    )
    if boundary == 9:
        assert collect_components(join) == expected_components


def test_selects_lowest_cost_boundary(spark):
    rng = random.Random(0)
    short_rows = [(n, " ".join(rng.sample("abcdefghijkl", 7))) for n in range(60)]
    near_duplicate_rows = [
        (100 + n, apply_random_edits(generate_text(300, n // 2), 2, n))
        for n in range(6)
    ]
    join = JaccardJoin(
        documents(spark, short_rows + near_duplicate_rows), shingle_words=1
    )
    assert join._cheapest_boundary() == 8


def test_large_component_with_hot_shingles_needs_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_IN_CORPUS", 50)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 5_000)
    original_verify = JaccardJoin._verify
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join.JaccardJoin, "_verify", verify_spy)
    article = generate_text(150, 1)
    footer = generate_text(30, 2)
    rows = [
        (n, f"{apply_random_edits(article, n % 4, n)} {footer}") for n in range(400)
    ]
    rows += [(n, f"{generate_text(60, n)} {footer}") for n in range(400, 500)]
    assert (
        collect_components(JaccardJoin(documents(spark, rows)))
        == brute_force_jaccard_join(rows)[0]
    )
    assert sum(candidate_counts) < 3 * 400


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(100, 1)
    rows = [(5, text), (5, text), (7, apply_random_edits(text, 1, 1), None, None)]
    rows += [(8, None), (9, ""), (None, "x")]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id size id digest"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [5, 8, 9]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, n) for n in range(200, 250)), (400, 400)]
    labels = connected_components(
        create_small_df(spark, edges, make_schema(a=BIGINT, b=BIGINT))
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 250), 300)
    ]
    assert sorted(labels.collect()) == expected
