import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cartcast.llm.cli import main
from cartcast.llm.corpus import read_embeddings
from cartcast.llm.neighbours import Search, VectorIndex
from tests.llm.corpora import documents, generate_text

SHARED = generate_text(30, 0, "abcdefgh")
FOOTER = "Thanks for reading"

# The password is a dummy value for testing.
TEXTS = {1: SHARED, 2: f"{SHARED}\n{FOOTER}", 3: f"password=not-real\n{FOOTER}"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on ``TEXTS`` or an earlier command's output, and return the output rows."""
    documents(spark, TEXTS.items()).write.parquet(str(tmp_path / "texts"))

    def run_command(command, *options, source="texts"):
        main(
            [
                command,
                str(tmp_path / source),
                str(tmp_path / command),
                *map(str, options),
            ]
        )
        return pq.read_table(tmp_path / command).to_pylist()

    return run_command


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("quality --min-words 31", {2: TEXTS[2]}),
        ("boilerplate --min-documents 2", {1: "", 2: "", 3: "password=not-real"}),
        ("near-duplicates --threshold 0.8", {1: SHARED, 3: TEXTS[3]}),
        ("passages --window 10", {**TEXTS, 2: f"\n{FOOTER}"}),
        ("repeats --depth 40", {**TEXTS, 1: "", 2: f"\n{FOOTER}"}),
    ],
)
def test_cleaning_commands_write_cleaned_texts(run, command, expected):
    assert {row["doc_id"]: row["text"] for row in run(*command.split())} == expected


def test_secrets_command_lists_findings_and_refuses_to_overwrite_output(run):
    expected_finding = {
        "doc_id": 3,
        "kind": "assign",
        "start": 0,
        "end": 17,
        "format": None,
    }
    assert run("secrets") == [expected_finding]
    with pytest.raises(SystemExit):
        run("secrets")


def test_shards_two_epoch_mixture_evenly(run, tmp_path):
    recipe_path = tmp_path / "recipe.json"
    recipe_path.write_text(json.dumps({"corpus_share": 2, "max_epochs": 2}))
    run("mix", "--recipe", recipe_path)
    rows = run("shard", "--shards", 3, source="mix")
    assert Counter(row["doc_id"] for row in rows) == dict.fromkeys(TEXTS, 2)
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(range(3), 2)


def test_only_the_last_packed_sequence_is_padded(run):
    rows = sorted(
        run("pack", "--sequence-length", 16), key=lambda row: row["sequence_id"]
    )
    assert {len(row["ids"]) for row in rows} == {4 * 16}
    assert {row["n_tokens"] for row in rows[:-1]} == {16}


def test_saved_index_returns_same_results_as_freshly_built_index(
    spark, small_dir, tmp_path
):
    embeddings_path = f"{small_dir}/embeddings.parquet"
    index_path = str(tmp_path / "index")
    output_path = str(tmp_path / "found")
    main(["index", embeddings_path, index_path, "--neighbours", "3"])
    main(["search", embeddings_path, output_path, "--index", index_path])
    vectors = read_embeddings(spark, small_dir)
    expected = (
        VectorIndex.build(vectors, Search(neighbours=3)).nearest(vectors).collect()
    )
    assert sorted(spark.read.parquet(output_path).collect()) == sorted(expected) != []
