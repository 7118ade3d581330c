from hashlib import sha256

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import get_query_plan
from tests.llm import brute_force, corpora
from wordprior.llm import queries, queries_sql
from wordprior.llm.line_dedup import dedup_lines


def collect_results(df) -> dict:
    return {row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in df.collect()}


def test_keeps_duplicate_line_only_in_last_document(spark):
    common_line = "é" * 19 + "x"
    short_line = "é" * 19
    rare_line = "only two documents have this line"
    rows = [
        (1, f"{common_line}\n{short_line}\n{rare_line}\n{rare_line}"),
        (2, f"{short_line}\n\t{common_line[:-1]}X \n{rare_line}"),
        (3, f"{common_line}\n{short_line}\n{common_line}"),
        (4, common_line.upper()),
    ]
    assert collect_results(dedup_lines(corpora.table(spark, rows))) == {
        1: (4, 1, f"{short_line}\n{rare_line}\n{rare_line}"),
        2: (3, 1, f"{short_line}\n{rare_line}"),
        3: (3, 0, rows[2][1]),
        4: (1, 0, rows[3][1]),
    }


def test_edge_cases_with_hot_key_skew(spark, as_if_large):
    hot_line = "a line that is all over the corpus"
    rows = corpora.edge_case_rows() + [
        (100 + n, f"{hot_line}\nown {n}") for n in range(30)
    ]
    rows.append((99, f"{hot_line}\nkept\n" * 50_000))
    expected = brute_force.dedup_lines(corpora.expected_texts_by_id(rows))
    assert collect_results(dedup_lines(corpora.table(spark, rows))) == expected


def test_empty_table(spark):
    assert collect_results(dedup_lines(corpora.table(spark, []))) == {}


def test_report_matches_brute_force_without_python_udfs(
    spark, warehouse, warehouse_texts
):
    report_df = queries.line_dedup(spark, warehouse)
    assert sorted(map(tuple, report_df.collect())) == [
        (doc_id, n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, (n_lines, n_dropped, text) in brute_force.dedup_lines(
            warehouse_texts
        ).items()
    ]
    assert_same_rows(report_df, run_sql(queries_sql.LINE_DEDUP, warehouse))
    assert not any(
        keyword in get_query_plan(report_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
