from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.llm import queries
from cartcast.llm.mixing import Recipe, mix_sources, select_mixture
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts,
    with_conflicting_columns,
    split_words,
)

RECIPE = Recipe(
    domains={"blog": "web", "forum": "web", "novel": "books"},
    domain_weights={"other": 0},
    lang_weights={"en": 3},
    total_tokens=4_000,
    max_epochs=2,
)

# Document count per (language, source); each document has ten tokens.
AVAILABLE_TOKENS = {
    ("en", "blog"): 10,
    ("en", "forum"): 500,
    ("de", "forum"): 100,
    ("en", "novel"): 300,
    ("de", "novel"): 5,
    ("en", "spam"): 50,
}


@pytest.fixture(scope="module")
def corpus(spark):
    leaves = [leaf for leaf, count in AVAILABLE_TOKENS.items() for _ in range(count)]
    return documents(spark, [(n, "word " * 9, *leaf) for n, leaf in enumerate(leaves)])


def count_tokens_per_leaf(rows):
    totals = Counter()
    for row in rows:
        totals[row.lang, row.source] += row.tokens_taken
    return totals


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        # Unfilled budget moves from the blog to the English forum, and from German to English novels.
        (4_000, [200, 1_300, 500, 1_900, 100]),
        # The web domain exceeds its 50% share only once the books domain is exhausted.
        (14_100, [200, 5_800, 2_000, 6_000, 100]),
        (10**9, [200, 10_000, 2_000, 6_000, 100]),
    ],
)
def test_unfilled_budget_is_reallocated_to_siblings_before_ancestors(
    corpus, total, expected
):
    selected_rows = select_mixture(
        corpus, replace(RECIPE, total_tokens=total)
    ).collect()
    assert count_tokens_per_leaf(selected_rows) == dict(zip(AVAILABLE_TOKENS, expected))


def test_leaf_selects_token_prefix_of_shuffled_epochs(spark):
    docs = documents(spark, [(n, "word " * (n % 7)) for n in range(300)])
    token_stream = [
        (row.doc_id, epoch)
        for epoch in range(2)
        for row in docs.withColumn("epoch", F.lit(epoch).cast("long"))
        .orderBy(deterministic_uniform("mixture", ["epoch", "doc_id"], 7))
        .collect()
        for _ in range(row.doc_id % 7 + 1)
    ]
    selected_df = select_mixture(
        docs.repartition(5), Recipe(total_tokens=1_777, max_epochs=3, seed=7)
    )
    tokens_taken = {
        (row.doc_id, row.epoch): row.tokens_taken for row in selected_df.collect()
    }
    assert tokens_taken == Counter(token_stream[:1_777])


def test_query_matches_token_budget_exactly(spark, medium_dir):
    selected_rows = queries.source_mixture(spark, medium_dir).collect()
    total_tokens = sum(
        len(split_words(text)) + 1 for text in load_texts(medium_dir).values()
    )
    assert count_tokens_per_leaf(selected_rows) == {
        (row.lang, row.source): row.leaf_budget for row in selected_rows
    }
    tokens_per_domain = defaultdict(int)
    for row in selected_rows:
        tokens_per_domain[row.domain] += row.tokens_taken
    assert sum(tokens_per_domain.values()) == total_tokens
    shares = {"web": 0.5, "books": 0.3, "encyclopedias": 0.2}
    assert tokens_per_domain == pytest.approx(
        {name: s * total_tokens for name, s in shares.items()}, abs=1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "long " * 200_000, None, None),
        (21, "x", "en", None),
    ]
    docs = documents(spark, [*rows, rows[3], (None, "x")])
    two_epoch_config = Recipe(max_epochs=2, corpus_share=2)
    mixed_df = mix_sources(
        with_conflicting_columns(docs, "epoch leaf size"), two_epoch_config
    )
    assert Counter(
        (row.doc_id, row.text, row.epoch) for row in mixed_df.collect()
    ) == Counter((*row[:2], epoch) for row in rows for epoch in range(2))
    assert mix_sources(documents(spark, []), RECIPE).collect() == []
    with pytest.raises(ValueError):
        Recipe(lang_weights={"en": -1})
