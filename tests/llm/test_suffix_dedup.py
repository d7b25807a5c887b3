import hashlib
from collections import Counter

import numpy as np
import pytest

from cartcast.llm import queries
from cartcast.llm.suffix_dedup import find_equal_suffixes, remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    load_texts,
    with_conflicting_columns,
)


def brute_force_dedup(rows, depth):
    """Return a mapping from document ID to its removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        d[start : start + depth]
        for _, d in encoded
        for start in range(len(d) - depth + 1)
    )
    expected = {}
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data) + 2, np.int8)
        for start in range(len(data) - depth + 1):
            if counts[data[start : start + depth]] > 1:
                removed_mask[start + 1 : start + 1 + depth] = 1
        spans = list(
            map(tuple, np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist())
        )
        expected[doc_id] = (
            spans,
            np.frombuffer(data, np.uint8)[removed_mask[1:-1] == 0].tobytes(),
        )
    return expected


def assert_matches_brute_force(spark, rows, depth, bucket_slices):
    docs = with_conflicting_columns(
        documents(spark, rows), "removed kept_bytes id data start"
    )
    result = remove_repeated_bytes(docs, depth, bucket_slices).collect()
    expected = brute_force_dedup(rows, depth)
    assert len(result) == len(rows)
    assert {
        row.doc_id: (row.removed, bytes(row.kept_bytes)) for row in result
    } == expected


@pytest.mark.parametrize("bucket_slices", [2048, 3])
def test_matches_brute_force_on_passages_duplicates_and_edge_cases(
    spark, bucket_slices
):
    source_text = generate_text(200, 1, "abcdefgh")
    article = generate_text(300, 2)
    single_doc_passage = generate_text(60, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 10 + n)}{n}{source_text[:200]}{n}{generate_text(9 - n, 50 + n)}"
            for n in range(10)
        ),
        *(f"{n}{source_text[300:499]}{n}" for n in range(5)),
        *(apply_random_edits(article, n % 4, n) for n in range(12)),
        f"{single_doc_passage} and again {single_doc_passage}",
        "y" * 200,
        "z" * 201,
        source_text[500:570] * 4,
        f"{generate_text(100_000, 6)} {article}",
        generate_text(50, 7),
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(spark, [*rows, rows[-1]], 200, bucket_slices)


@pytest.mark.parametrize(("depth", "bucket_slices"), [(13, 40), (1, 2048)])
def test_handles_ties_with_two_letter_alphabet(spark, depth, bucket_slices):
    rows = [(n, generate_text(1, n, "ab", range(n, n + 1))) for n in range(70)]
    assert_matches_brute_force(spark, [*rows, (99, "c")], depth, bucket_slices)


def test_radix_sort_compares_only_up_to_depth():
    data = np.frombuffer(b"0123456789AB0123456789AC0123456780" + bytes(16), np.uint8)
    starts = np.array([13, 0, 24, 1, 12])
    bucket_ids = np.zeros(5, int)
    assert find_equal_suffixes(data, starts, bucket_ids, 10).tolist() == [0, 12, 13, 1]
    assert find_equal_suffixes(data, starts, bucket_ids, 11).tolist() == [0, 12]
    assert find_equal_suffixes(data, starts, bucket_ids, 12).tolist() == []


def test_drops_partially_removed_multibyte_characters(spark):
    docs = documents(
        spark, [(1, "1abcdé!"), (2, "2abcdè?"), (3, None), (None, "1abcdé!")]
    )
    result = remove_repeated_bytes(docs, depth=5).collect()
    assert {row.doc_id: row.text for row in result} == {1: "1!", 2: "2?", 3: None}
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = load_texts(small_dir)
    expected = {
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
        )
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for doc_id, (spans, kept_bytes) in brute_force_dedup(texts.items(), 200).items()
    }
    assert set(queries.repeated_byte_dedup(spark, small_dir).collect()) == expected
