"""Check that corpus queries return the same rows as their DuckDB SQL. Edge-case texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from passagework.llm import queries, queries_sql
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.line_frequency_rules: queries_sql.LINE_RULE_VERDICTS,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    texts = [
        None,
        None,
        "",
        " \n\t",
        "Two words",
        "two\vWORDS",
        "É",
        "é",
        "a\xa0b <#> 😀",
    ]
    texts += ["again " * 40, "line\nline\r\nline\n\n\n", generate_text("long", 30_000)]
    texts += [
        apply_random_edits(generate_text("original", 150), num_edits, num_edits)
        for num_edits in range(8)
    ]
    texts += [
        f"Page {n} of 9\n{generate_text(n, 16 + n)}\n{generate_text('foot', 22)}"
        for n in range(8)
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    rows = [(n, text, None, None if n % 4 else "site") for n, text in enumerate(texts)]
    pq.write_table(documents(rows).toArrow(), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert set(expected["kept"].to_pylist()) == {True, False}
    assert_same_rows(result_df, expected)
