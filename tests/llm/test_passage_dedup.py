from hashlib import sha256

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force, corpora
from wordprior.llm import queries, queries_sql
from wordprior.llm.passage_dedup import dedup_passages


def collect_results(df) -> dict:
    return {
        row.doc_id: (row.n_words, row.n_removed, " ".join(brute_force.words(row.text)))
        for row in df.collect()
    }


def test_removes_passage_from_later_documents_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d a b c"),
        (2, "x\ty a\nb  c\nz\n"),
        (3, "a b C d"),
        (4, "c z x y a b c d"),
    ]
    result = (
        dedup_passages(corpora.table(spark, rows), window=3).orderBy("doc_id").collect()
    )
    assert [(row.text, row.n_removed, [*map(tuple, row.spans)]) for row in result] == [
        ("a b c d a b c", 0, []),
        ("x\ty z\n", 3, [(2, 5)]),
        ("a b C d", 0, []),
        ("c z ", 6, [(2, 8)]),
    ]


@pytest.mark.parametrize("window, n_distinct", [(2, 60), (12, 2)])
def test_handles_graph_with_many_branches_and_cycles(spark, window, n_distinct):
    texts = {n: corpora.generate_text(n, n, n_distinct) for n in range(90)}
    result_df = dedup_passages(corpora.table(spark, [*texts.items()]), window)
    assert collect_results(result_df) == brute_force.dedup_passages(texts, window)


def test_edge_cases_with_hot_key_skew(spark, as_if_large):
    hot_passage = corpora.generate_text("hot", 70)
    rows = corpora.edge_case_rows() + [
        (100 + n, f"start{n % 7} {hot_passage} end{n}") for n in range(60)
    ]
    expected = brute_force.dedup_passages(corpora.expected_texts_by_id(rows))
    assert collect_results(dedup_passages(corpora.table(spark, rows))) == expected


def test_empty_table(spark):
    assert collect_results(dedup_passages(corpora.table(spark, []))) == {}


def test_report_matches_brute_force(spark, warehouse, warehouse_texts):
    report_df = queries.passage_dedup(spark, warehouse)
    assert_same_rows(report_df, run_sql(queries_sql.PASSAGE_DEDUP, warehouse))
    assert sorted(map(tuple, report_df.collect())) == [
        (doc_id, *counts, sha256(text.encode()).hexdigest())
        for doc_id, (*counts, text) in brute_force.dedup_passages(
            warehouse_texts
        ).items()
    ]
