"""Tests for CountModel against hand-computed values."""

from math import log

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.helpers import SPORT_AND_TECH, corpus, create_df, collect_sorted_rows
from wordprior import CountModel, accuracy, as_documents
from wordprior.operators.evaluation import join_true_labels
from wordprior.operators.holdout import classify_held_out
from wordprior.operators.vocabulary import rank_words_by_chi_square
from wordprior.plans.evaluation import evaluate_label_columns
from wordprior.plans.prediction import classify_document_table

# Maps each test line to its likelihood * prior for the (sport, tech) classes.
HAND_COMPUTED_SCORES = {
    "10:sport,ball goal": (6 / 25, 1 / 18),
    "11:tech,chip code": (3 / 100, 1 / 9),
    "12:tech,goal chip chip": (3 / 250, 1 / 27),
    "13:sport,zzz zzz zzz": (3 / 500, 1 / 108),
    "14:sport,": (3 / 20, 1 / 12),
    "15:sport, ": (3 / 4, 1 / 4),
    "16:sport,ball  goal": (6 / 125, 1 / 54),
    "17:sport,ball\tgoal": (3 / 20, 1 / 12),
}


@pytest.fixture(scope="module")
def model(spark):
    return CountModel.fit(corpus(spark, SPORT_AND_TECH))


@pytest.fixture(scope="module")
def scorer(model):
    return model.scorer()


def test_training_counts_a_word_once_per_document(model):
    assert set(
        collect_sorted_rows(
            model.probabilities(), "label", "prior", "word", "doc_freq", "prob"
        )
    ) == {
        ("sport", 3 / 4, None, 0, 1 / 5),
        ("sport", 3 / 4, "ball", 3, 4 / 5),
        ("sport", 3 / 4, "goal", 1, 2 / 5),
        ("sport", 3 / 4, "team", 1, 2 / 5),
        ("sport", 3 / 4, "win", 1, 2 / 5),
        ("tech", 1 / 4, None, 0, 1 / 3),
        ("tech", 1 / 4, "ball", 1, 2 / 3),
        ("tech", 1 / 4, "chip", 1, 2 / 3),
        ("tech", 1 / 4, "code", 1, 2 / 3),
    }


def test_scoring_counts_every_token(spark, scorer):
    scored_rows = collect_sorted_rows(
        scorer.score_rows(corpus(spark, HAND_COMPUTED_SCORES)), "line_id", "scores"
    )
    expected = [
        pytest.approx([log(sport), log(tech)], 1e-12)
        for sport, tech in HAND_COMPUTED_SCORES.values()
    ]
    assert [scores for _, scores in scored_rows] == expected


def test_only_out_of_vocabulary_document_is_misclassified(spark, scorer):
    predictions = scorer.predict(corpus(spark, HAND_COMPUTED_SCORES))
    assert collect_sorted_rows(
        predictions.filter("label != predicted"), "doc_id", "predicted"
    ) == [("13", "tech")]
    assert collect_sorted_rows(accuracy(predictions)) == [(7, 8, 7 / 8)]


@pytest.mark.parametrize(
    ("training", "test", "predicted", "likelihood"),
    [
        (["1:b,x", "2:a,x"], ["3:b,x"], "a", 1 / 3),
        (SPORT_AND_TECH, ["20:sport,ball goal", "20:sport,chip code"], "sport", 6 / 25),
        (SPORT_AND_TECH, ["20:sport,ball goal"] * 3, "sport", 6 / 25),
        (["1:a,x", "1:a,x"], ["2:a,x"], "a", 3 / 4),
        (["1:a,", "2:b,x"], ["3:b,x"], "b", 1 / 3),
        (["1:a,x"], ["2:a, "], "a", 1),
        (["1:a:b,x", "2:a,y", "3:a,y"], ["4:a,x x"], "a:b", 4 / 27),
    ],
    ids=[
        "tie",
        "shared id",
        "test copies",
        "training copies",
        "wordless",
        "one class",
        "colon",
    ],
)
def test_edge_cases(spark, training, test, predicted, likelihood):
    result = CountModel.fit(corpus(spark, training)).predict(corpus(spark, test))
    assert collect_sorted_rows(result, "predicted", "score") == [
        (predicted, pytest.approx(log(likelihood)))
    ]


@pytest.mark.parametrize(
    ("training", "test"), [([], HAND_COMPUTED_SCORES), (SPORT_AND_TECH, [])]
)
def test_accuracy_is_null_for_empty_input(spark, training, test):
    predictions = CountModel.fit(corpus(spark, training)).predict(corpus(spark, test))
    assert collect_sorted_rows(accuracy(predictions)) == [(0, 0, None)]


def test_null_text_scores_as_empty_and_label_is_optional(spark, scorer):
    docs = as_documents(
        create_df(spark, [(5, None)], "id int, body string"), "id", "body"
    )
    assert collect_sorted_rows(scorer.predict(docs)) == [
        (5, "sport", pytest.approx(log(3 / 20)))
    ]


def test_strict_evaluation_raises_on_missing_label(spark):
    predictions = create_df(spark, [(1, "a"), (2, "a")], "doc_id int, predicted string")
    true_labels = create_df(spark, [(1, "a"), (3, "b")], "doc_id int, label string")
    with pytest.raises(
        Exception, match="document 2 has a prediction but no true label"
    ):
        join_true_labels(predictions, true_labels).count()
    assert collect_sorted_rows(
        accuracy(join_true_labels(predictions, true_labels, strict=False))
    ) == [(1, 1, 1.0)]


def test_chi_square_avoids_64_bit_overflow(spark):
    n = 10**12
    counts = [
        ("a", None, n),
        ("b", None, n),
        ("a", "x", n // 2 + 1),
        ("b", "x", n // 2),
    ]
    model = CountModel(
        create_df(spark, counts, "label string, word string, freq bigint")
    )
    expected = 2 * n * n**2 / (n * n * (n + 1) * (n - 1))
    result = collect_sorted_rows(rank_words_by_chi_square(model), "label", "chi_square")
    assert result == [("a", pytest.approx(expected, rel=1e-9, abs=0))]


def test_holdout_splits_string_ids_by_hash(spark):
    df = spark.range(200).select(
        concat(lit("page-"), "id").alias("url"),
        (col("id") % 2).alias("kind"),
        concat(lit("word"), col("id") % 2).alias("body"),
    )
    n_correct, n_total, _ = accuracy(
        classify_held_out(df, "url", "kind", "body")
    ).first()
    assert 20 < n_correct == n_total < 60


def test_document_table_results_match_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert collect_sorted_rows(accuracy(classify_document_table(spark, data_dir))) == [
        (188, 200, 0.94)
    ]
    metrics_df = evaluate_label_columns(spark, data_dir).drop("accuracy")
    assert collect_sorted_rows(metrics_df) == [
        ("quality", 323, 76, 56),
        ("toxic", 323, 76, 11),
    ]
