import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from wordprior.llm import queries
from wordprior.llm.fitting import SparseRows
from wordprior.llm.quality import QualityModel, fit_cumulative_logit, grade_quality
from wordprior.llm.ragged import RaggedArray


def ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_cumulative_logit_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0]
    thresholds = [-1.5, 0.2, 0.8, 3]
    features = rng.standard_normal((20_000, 3))
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    matrix = SparseRows(
        RaggedArray(np.arange(60_000) % 3, np.arange(20_001) * 3), features.ravel()
    )
    fitted_params = np.concatenate(
        fit_cumulative_logit(matrix, 3, levels, penalty=0.01)
    )
    assert fitted_params == pytest.approx(thresholds + weights, abs=0.08)


def test_edge_cases_with_non_consecutive_grades(spark):
    text_by_grade = {
        1: "BUY!! NOW!! NOW!! NOW!!",
        3: "a plain text BUY!! NOW!!",
        7: "a plain calm text",
    }
    labels = [(100 + n, grade) for n, grade in enumerate([*text_by_grade] * 30)]
    rows = corpora.edge_case_rows() + [
        (doc_id, text_by_grade[grade]) for doc_id, grade in labels
    ]
    docs_df = corpora.table(spark, rows)
    ratings_df = ratings(
        spark, labels[3:] + [(None, 9), (103, None), (105, 1), (999, 9)]
    )
    model = QualityModel.fit(docs_df, ratings_df, max_examples=80, max_cells=500)
    assert (
        model.grades.tolist() == [1, 3, 7] and model.thresholds[0] < model.thresholds[1]
    )

    result = {
        row.doc_id: row for row in grade_quality(docs_df, model, min_grade=2).collect()
    }
    assert result.keys() == corpora.expected_texts_by_id(rows).keys()
    assert all(1 <= row.expected_grade <= 7 for row in result.values())
    assert [result[n].expected_grade for n in (100, 101, 102)] == pytest.approx(
        [1, 3, 7], abs=0.3
    )
    assert [result[n].selected for n in (100, 101, 102)] == [False, True, True]
    assert result[1][1:] == result[2][1:]


def test_empty_tables_and_single_grade(spark):
    docs_df = corpora.table(spark, [(1, "a text")])
    empty_df = corpora.table(spark, [])
    untrained_model = QualityModel.fit(empty_df, ratings(spark, []))
    assert grade_quality(empty_df, untrained_model, 1).collect() == []
    assert tuple(grade_quality(docs_df, untrained_model, 1).first()) == (1, 0, 0, False)
    single_grade_model = QualityModel.fit(docs_df, ratings(spark, [(1, 4)]))
    assert tuple(grade_quality(docs_df, single_grade_model, 1).first()) == (
        1,
        4,
        1,
        True,
    )


def test_report_is_accurate_on_held_out_documents(spark, warehouse):
    label_data = pq.read_table(f"{warehouse}/labels.parquet").to_pydict()
    labels = dict(zip(label_data["doc_id"], label_data["quality"]))
    rows = queries.quality_grades(spark, warehouse).filter("held_out").collect()
    assert (
        np.mean(
            [row.selected == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.97
    )
