import pytest

from cartcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def assert_matches_brute_force(spark, rows, window, initial_length):
    first_id_by_ngram, expected = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, expected[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_id_by_ngram.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                expected[doc_id].update(range(start, start + window))
    docs = with_conflicting_columns(documents(spark, rows), "removed offset start runs")
    result = remove_repeated_passages(docs, window, initial_length).collect()
    texts = dict(rows)
    assert len(result) == len(rows) and any(expected.values())
    for row in result:
        removed_positions, text = expected[row.doc_id], texts[row.doc_id]
        assert [i for span in row.removed for i in range(*span)] == sorted(
            removed_positions
        )
        assert split_words(row.text) == [
            w for i, w in enumerate(split_words(text)) if i not in removed_positions
        ]
        assert removed_positions or row.text == text


def test_matches_brute_force_on_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(50, 1)
    article = generate_text(400, 2)
    single_doc_passage = generate_text(70, 3)
    short_passage = passage.rsplit(" ", 1)[0]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 10 + n)} {passage}\n{generate_text(30 - n, 50 + n)}"
            for n in range(0, 31, 5)
        ),
        f"{generate_text(9, 4)} {short_passage} {generate_text(9, 5)}",
        passage.replace(" ", " \t\n"),
        passage.upper(),
        *(apply_random_edits(article, n % 5, n) for n in range(15)),
        f"{single_doc_passage} {single_doc_passage}",
        f"{generate_text(120_000, 6)} {article} la la",
    ]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    assert_matches_brute_force(spark, [*rows, rows[-2], (2**40, article)], 50, 13)


@pytest.mark.parametrize(("window", "first_length"), [(11, 2), (8, 20)])
def test_handles_ties_with_two_word_vocabulary(spark, window, first_length):
    rows = [(n, generate_text(n, n, "ab", range(1, 2))) for n in range(60)]
    assert_matches_brute_force(spark, rows, window, first_length)


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\ty a b\tc\n\nz"), (None, "a b c")])
    result = remove_repeated_passages(docs, window=3).collect()
    assert {row.doc_id: row.text for row in result} == {1: "a b c", 2: "x\ty\n\nz"}


def test_prefix_doubling_terminates_when_no_candidates_remain(spark):
    unique_docs = documents(spark, [(n, generate_text(80, n)) for n in range(5)])
    assert [row.removed for row in remove_repeated_passages(unique_docs).collect()] == [
        []
    ] * 5
    assert remove_repeated_passages(documents(spark, [])).collect() == []
