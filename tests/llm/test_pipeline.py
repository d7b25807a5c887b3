import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartcast.llm.steps import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def run_stages(spark, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "kept dropped_lines component_id epoch ids"
        )
        result = stored(stage(spark, input_df, ""), name)
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, results[name] = result, result.collect()
    return results


def test_each_stage_produces_expected_output(spark):
    clean_texts = {n: generate_text(120, n) for n in range(40)}
    clean_texts[7] = "\n".join(generate_text(40, seed) for seed in range(100, 104))
    rows = [(n, f"{text}\nPage {n} of 40") for n, text in clean_texts.items()]
    rows += [(n, f"{generate_text(1, n)} {clean_texts[7]}") for n in range(52, 60)]
    rows += [
        rows[3],
        (50, rows[5][1]),
        (51, apply_random_edits(clean_texts[6], 2, 1), None, None),
    ]
    rows += [
        (60, generate_text(80, 60).replace(" ", "### ")),
        (None, clean_texts[0]),
        *enumerate(EDGE_CASE_TEXTS, 70),
    ]
    results = run_stages(spark, rows)
    ids = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert (
        ids["quality_rules"]
        == ids["line_dedup"]
        == sorted([*clean_texts, 3, *range(50, 60)])
    )
    assert not any("Page" in row.text for row in results["line_dedup"])
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert sorted(row[:2] for row in results["jaccard_join"]) == list(
        clean_texts.items()
    )
    assert len(set(ids["source_mixing"])) == pytest.approx(32, abs=1)
    assert set(ids["packing"]) == set(ids["source_mixing"])


def run_drop_boilerplate(spark, texts):
    docs = documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return dict(
        row[:2] for row in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()
    )


def test_removes_footer_despite_large_near_duplicate_group(spark):
    def make_footer(author_seed):
        return f"Thanks for reading\nPosted by {generate_text(1, author_seed)} in the general forum"

    near_duplicates = {
        n: f"{generate_text(200, 0)}\n{generate_text(3, 100 + n)}" for n in range(60)
    }
    unrelated = {n: generate_text(80, n) for n in range(60, 72)}
    texts = {n: f"{body}\n{make_footer(0)}" for n, body in near_duplicates.items()}
    texts |= {n: f"{body}\n{make_footer(n)}" for n, body in unrelated.items()}
    assert run_drop_boilerplate(spark, texts) == near_duplicates | unrelated


def test_removes_shared_lines_from_texts_below_near_duplicate_threshold(spark):
    unique_lines = {n: generate_text(40, n) for n in range(8)}
    texts = {
        n: f"{generate_text(160, 100)}\n{line}" for n, line in unique_lines.items()
    }
    assert run_drop_boilerplate(spark, texts) == unique_lines


def test_empty_input(spark):
    assert not any(run_stages(spark, []).values())


def test_run_fills_all_but_last_sequence(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    sequence_lengths = sorted(pieces.groupBy("sequence_id").sum("length").collect())
    assert len(sequence_lengths) > 20 and sequence_lengths[:-1] == [
        (n, 2048) for n in range(len(sequence_lengths) - 1)
    ]
