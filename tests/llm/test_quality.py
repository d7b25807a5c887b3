import random
from collections import Counter

import numpy as np
import pytest

from cartcast.llm import queries, sketches
from cartcast.llm.quality import filter_quality, evaluate_quality, measure
from cartcast.schema import DOUBLE, INT, make_schema
from cartcast.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_brute_force_on_edge_case_texts(spark):
    eight_words = generate_text(8, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{eight_words} between {eight_words}",
        "same\n\nsame\n \n \nsame \nsame\r\n<b>|#",
        f"{generate_text(60_000, 2)} {eight_words} {eight_words}",
        *(generate_text(60, seed, "ab", range(1, 2)) for seed in range(20)),
    ]
    for row in measure(documents(spark, enumerate(texts))).collect():
        assert [row[name] for name in COUNT_COLUMNS] == compute_expected_counts(
            texts[row.doc_id]
        )


def test_query_matches_brute_force_and_labels(spark, medium_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    texts = load_texts(medium_dir)
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert [row[name] for name in COUNT_COLUMNS] == compute_expected_counts(
            texts[doc_id]
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    kept_by_label = {0: [], 1: []}
    for label in labels:
        if not results[label.doc_id].base_failed:
            kept_by_label[label.quality].append(results[label.doc_id].kept)
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.05


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def make_long_word_text(seed):
        return generate_text(60, seed, lengths=range(9, 14))

    def make_code_text(seed):
        return generate_text(60, seed).replace(" ", "& ")

    rows = [(n, generate_text(60, n), "en", "news") for n in range(240)]
    rows += [(300 + n, make_code_text(n), "en", "code") for n in range(60)]
    rows += [(400 + n, make_long_word_text(n), None, None) for n in range(60)]
    rows += [
        (500, make_long_word_text(99), "en", "news"),
        (501, make_code_text(99), "en", "news"),
        (502, make_long_word_text(98), None, "tiny"),
        (503, generate_text(60, 999), None, "tiny"),
        (504, make_long_word_text(97), "rare", "tiny"),
    ]
    rejected = evaluate_quality(documents(spark, rows)).filter("not kept").collect()
    assert {row.doc_id: row.outliers for row in rejected} == {
        500: ["word_length"],
        501: ["symbols"],
        503: ["word_length"],
        504: ["word_length"],
    }


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(0)
    values = [0.0] * 500 + [rng.lognormvariate(0, 3) for _ in range(2_500)]
    rows = [(0, n % 7, value) for n, value in enumerate(values)]
    df = create_small_df(spark, rows, make_schema(all=INT, part=INT, value=DOUBLE))
    merged = sketches.merge_sketches(
        sketches.build_sketches(df, ["all", "part"], "value"), ["all"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(merged, ["all"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(
            exact, rel=1.01 * sketches.RELATIVE_ERROR
        )


def test_filter_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_text = generate_text(40, 1)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        (2, None),
        (3, ""),
        (4, valid_text, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept words limits group n_words"
    )
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 4]
    assert filter_quality(documents(spark, [])).collect() == []
