import duckdb
import pytest

from cartcast.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.passage_dedup, queries_sql.REMOVED_PASSAGES_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["passage_dedup", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result = query(spark, medium_dir)
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())
