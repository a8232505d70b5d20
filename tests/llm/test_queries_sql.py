import duckdb
import pytest

from tabsheaf.llm import queries, queries_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["near_duplicate_components", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result_df = query(spark, sample_dir)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
