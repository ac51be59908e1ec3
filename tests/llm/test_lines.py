import pytest
from pyspark.sql.functions import expr, lit

from panewright.llm import queries, queries_sql
from panewright.llm.execution import Workspace
from panewright.llm.lines import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
)

_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_edge_case_rows_and_inclusive_threshold(spark, scattered):
    long_doc_lines = [f"line {number}" for number in range(40_000)]
    cases = [
        ((1, "a", "notice\nown\n\ntwo sites"), (3, 1, "own\n\ntwo sites")),
        ((2, "b", "two sites\n\n \tnotice\r\nNotice"), (3, 1, "two sites\n\nNotice")),
        ((3, "", "notice\n\nnotice"), (2, 2, "")),
        ((4, None, "two sites\nnotice"), (2, 1, "two sites")),
        ((5, "a", None), (0, 0, None)),
        ((6, "a", ""), (0, 0, "")),
        *[((7, "a", "one site\nnotice"), (2, 1, "one site"))] * 40,
        ((7, "a", "notice\nsame id"), (2, 1, "same id")),
        ((None, "a", "no id\nnotice\n"), (2, 1, "no id\n")),
        (
            (8, "b", "\nnotice\n".join(long_doc_lines)),
            (79_999, 39_999, "\n".join(long_doc_lines)),
        ),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, _DOCUMENT_SCHEMA, [input_row for input_row, _ in cases])
    )
    rows = remove_boilerplate(docs_df, min_sites=3).collect()
    assert_same_rows(
        [(row[:3], (row.n_lines, row.n_removed, row.kept_text)) for row in rows], cases
    )
    assert_conflicting_columns_preserved(rows)


def test_article_chars_preserves_syndicated_articles(spark):
    article = f"{'a' * 44}\n{'b' * 44}"
    cases = [
        ((1, "a", article), (0, article)),
        ((2, "b", article), (0, article)),
        ((3, "c", f"{article}\n{'c' * 10}"), (0, f"{article}\n{'c' * 10}")),
        ((4, "d", f"{article}\n{'d' * 11}"), (2, "d" * 11)),
        ((5, "e", "a" * 44), (1, "")),
        ((6, "f", None), (0, None)),
    ]
    rows = remove_boilerplate(
        create_df(spark, _DOCUMENT_SCHEMA, [input_row for input_row, _ in cases]),
        3,
        article_chars=89,
    ).collect()
    assert_same_rows([(row[:3], (row.n_removed, row.kept_text)) for row in rows], cases)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_duplicate_ids_are_cleaned_independently(spark, doc_id):
    """Use enough texts to cause collisions in any 32-bit hash."""
    source_df = spark.range(200_000).selectExpr(
        "id", "md5(string(id)) AS own", "string(id % 20) AS source"
    )
    text_col = expr(r"if(id % 2 = 0, concat('notice\n', own), concat(own, '\nnotice'))")
    cleaned_df = remove_boilerplate(
        source_df.withColumns({"doc_id": lit(doc_id).cast("long"), "text": text_col})
    )
    assert cleaned_df.filter("kept_text = own").count() == 200_000


def test_low_precision_sketches_need_exact_counts_only_near_threshold(spark):
    lines_df = spark.range(1, 600).selectExpr(
        "id AS line", "explode(sequence(1000 * id, 1001 * id - 1)) AS site"
    )
    with Workspace() as workspace:
        boilerplate = {
            row.line: row
            for row in find_boilerplate_lines(lines_df, 200, 8, workspace).collect()
        }
    assert sorted(boilerplate) == list(range(200, 600))
    assert all(
        boilerplate[line].is_exact and boilerplate[line].n_sites == line
        for line in range(200, 220)
    )
    assert not any(boilerplate[line].is_exact for line in range(400, 600))


def test_downstream_filter_does_not_recompute_text(spark):
    cleaned_df = remove_boilerplate(
        create_df(spark, _DOCUMENT_SCHEMA, [(1, "a", "text")]), article_chars=500
    )
    assert (
        get_physical_plan(cleaned_df.filter("n_removed < n_lines")).count("array_join(")
        == 1
    )


def test_empty_table(spark):
    assert remove_boilerplate(create_df(spark, _DOCUMENT_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), sample_dir, queries_sql.LINE_DEDUP_SQL
    )
