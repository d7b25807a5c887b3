from collections import Counter

from cartcast.llm import queries
from cartcast.llm.line_dedup import TemplateRules, drop_template_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)


def test_drops_template_lines_with_variable_fields_and_keeps_other_lines(spark):
    def make_page_lines(n):
        colour = ("red", "green", "blue")[n % 3]
        shape = ("box", "ball", "cone", "ring")[n % 4]
        return [
            f"Posted by {generate_text(1, n)} in the forum on 2020-01-{n:02}",
            f"Posted by {generate_text(6, 100 + n)}",
            "",
            "  All   rights reserved.\r",
            f"{n} {n + 1} {n + 2}",
            f"You may also like this {colour} {shape} from our shop",
            "Shared by only four pages" if n < 4 else generate_text(12, 200 + n),
            "Yes.",
            f"Page {n} of 24",
        ]

    result = drop_template_lines(
        documents(spark, [(n, "\n".join(make_page_lines(n))) for n in range(24)])
    )
    rows = result.collect()
    assert len(rows) == 24
    for row in rows:
        assert row.dropped_lines == [
            (0, "Posted by <*> in the forum on <*>"),
            (3, "All rights reserved."),
            (5, "You may also like this <*> <*> from our shop"),
            (7, "Yes."),
            (8, "Page <*> of <*>"),
        ]
        assert row.text == "\n".join(
            make_page_lines(row.doc_id)[i] for i in (1, 2, 4, 6)
        )


def test_drops_lines_with_few_constant_tokens_only_on_exact_match(spark):
    # The notices and URLs are synthetic test data.
    repeated_lines = [
        "Advertisement",
        "Copyright 2024",
        "https://example.com/a",
        "版权所有",
        "1 2 3 4 5",
    ]

    def make_retained_lines(n):
        rare_line = "Sponsored" if n < 4 else "Other"
        return [
            f"Copyright {n}",
            f"https://example.com/{n}",
            f"1 2 3 4 {10 + n}",
            " ",
            rare_line,
        ]

    texts = [(n, "\n".join(repeated_lines + make_retained_lines(n))) for n in range(5)]
    rows = drop_template_lines(documents(spark, texts)).collect()
    assert {row.doc_id: row.text.split("\n") for row in rows} == {
        n: make_retained_lines(n) for n in range(5)
    }
    assert all(row.dropped_lines == list(enumerate(repeated_lines)) for row in rows)


def test_duplicates_count_once_and_keep_first_preserves_first_occurrence(spark):
    footer = "Thanks for reading"
    duplicate_text = generate_text(20, 1)
    long_text = generate_text(60_000, 2)
    long_text = long_text.replace("a ", "a\n")
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, duplicate_text) for n in range(10, 20)),
        (10, duplicate_text),
    ]
    unchanged_rows += [
        (20, "an echo of an echo\n" * 9),
        *((n, f"{footer}\nfirst") for n in (30, 90)),
    ]
    bodies = {40: long_text, 41: "b", 42: "c", 43: "d"}
    rows = [
        *unchanged_rows,
        *((n, f"{body}\n{footer}", None, None) for n, body in bodies.items()),
    ]
    docs = documents(spark, [*rows, (44, footer), (None, footer)])
    docs = with_conflicting_columns(docs, "digest lines dropped_lines doc")
    result = drop_template_lines(docs, TemplateRules(keep_first=True))
    assert result.columns == docs.columns
    expected = Counter([*unchanged_rows, *bodies.items(), (44, "")])
    assert Counter((row.doc_id, row.text) for row in result.collect()) == expected


def test_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_query_drops_all_frequent_lines_and_few_rare_lines(spark, medium_dir):
    texts = load_texts(medium_dir)
    doc_frequency = Counter(
        line for text in set(texts.values()) for line in set(text.split("\n"))
    )
    rows = queries.boilerplate_free_texts(spark, medium_dir).collect()
    n_rare_removed = 0
    assert len(rows) == len(texts)
    for row in rows:
        lines = texts[row.doc_id].split("\n")
        frequent_indices = {
            n for n, line in enumerate(lines) if doc_frequency[line] >= 5
        }
        assert frequent_indices <= set(row.removed_lines)
        assert row.text == "\n".join(
            line for n, line in enumerate(lines) if n not in row.removed_lines
        )
        n_rare_removed += row.n_removed - len(frequent_indices)
    assert n_rare_removed <= 0.02 * sum(row.n_removed for row in rows) > 0
