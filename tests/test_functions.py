import math
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct, when

from tests.helpers import create_df
from wordprior.functions import lines, scores, text, times

# Synthetic strings built from the characters that exercise the splitting rules.
EDGE_CASE_TEXTS = st.lists(
    st.text(" \t\f\x0b\xa0\u2028:,aA\U0001f600", max_size=9), min_size=40
)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("body", "training", "scoring"),
    [
        ("a b a", ["a", "b"], ["a", "b", "a"]),
        ("a  b", ["a", "b"], ["a", "", "b"]),
        (" a", ["a"], ["", "a"]),
        ("a  ", ["a"], ["a"]),
        ("", [], [""]),
        (" ", [], []),
        ("a\tb", ["a", "b"], ["a\tb"]),
        ("A a, a:b", ["A", "a,", "a:b"], ["A", "a,", "a:b"]),
        ("a\xa0b\x0bc\xa0", ["a\xa0b\x0bc\xa0"], ["a\xa0b\x0bc\xa0"]),
    ],
)
def test_training_and_scoring_tokenize_differently(spark, body, training, scoring):
    assert apply_column_function(spark, text.distinct_words, [body]) == [training]
    assert apply_column_function(spark, text.scoring_tokens, [body]) == [scoring]


@settings(max_examples=8, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_tokenization_drops_only_separators(spark, bodies):
    for body, tokens in zip(
        bodies, apply_column_function(spark, text.scoring_tokens, bodies)
    ):
        assert " ".join(tokens) == body.rstrip(" ")
    for body, words in zip(bodies, apply_column_function(spark, text.words, bodies)):
        assert words == [token for token in re.split("[ \t\f]", body) if token]


@settings(max_examples=8, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_parse_and_format_round_trip(spark, values):
    def round_trip(line):
        return when(
            lines.is_well_formed(line), lines.format_line(**lines.parse_fields(line))
        )

    expected = [value if re.match("[^,]*:[^,]*,", value) else None for value in values]
    assert apply_column_function(spark, round_trip, values) == expected


def test_fields_are_split_on_first_colon_and_first_comma(spark):
    expected = {
        "1:a,x,y z:w": ("1", "a", "x,y z:w"),
        ":,": ("", "", ""),
        " 007:a:b , x": (" 007", "a:b ", " x"),
    }
    parsed = apply_column_function(
        spark, lambda line: struct(*lines.parse_fields(line).values()), expected
    )
    assert parsed == list(expected.values())


def test_malformed_lines_report_defect_type(spark):
    expected = {
        "": "blank",
        "  ": "blank",
        "1:a x": "no_comma",
        "1,2:a,x": "no_colon",
        ":,": None,
    }
    assert apply_column_function(spark, lines.defect, expected) == list(
        expected.values()
    )


def test_words_and_pairs_returns_unigrams_and_bigrams(spark):
    expected = [[], ["a"], ["a", "b", "a", "a b", "b a"]]
    assert (
        apply_column_function(spark, text.words_and_pairs, ["", "a", "a\tb  a"])
        == expected
    )


def test_one_line_replaces_line_breaks_and_nulls(spark):
    assert apply_column_function(spark, text.one_line, [None, "a\r\nb "]) == [
        "",
        "a  b ",
    ]


def test_only_ascii_letters_are_lowercased(spark):
    assert apply_column_function(spark, text.lower_ascii, ["AZ\u00c9\u0130"]) == [
        "az\u00c9\u0130"
    ]


def test_days_and_weeks_use_utc_before_and_after_epoch(spark):
    monday = datetime(2025, 1, 6, tzinfo=timezone.utc)
    timestamps = [
        monday,
        monday - timedelta(microseconds=1),
        monday.replace(1969, 12, 31, 23),
    ]
    days = [date(2025, 1, 6), date(2025, 1, 5), date(1969, 12, 31)]
    weeks = [date(2025, 1, 6), date(2024, 12, 30), date(1969, 12, 29)]
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == days
    assert (
        apply_column_function(spark, times.utc_week, timestamps, "timestamp") == weeks
    )


@pytest.mark.parametrize(
    ("values", "ranking"),
    [
        ([-3.0, -1.0, -2.0], [1, 2, 0]),
        ([-1.0000004, -0.9999996, -1.0], [0, 1, 2]),
        ([-1.0000006, -1.0000004, -5.0], [1, 0, 2]),
        ([-7.0], [0]),
    ],
)
def test_ties_at_six_decimals_resolve_to_lowest_class_index(spark, values, ranking):
    def rank_classes(scores_col):
        ranks = [
            scores.class_rank(scores_col, lit(class_index)) for class_index in ranking
        ]
        return struct(
            scores.best_slot(scores_col),
            scores.top_class_indices(scores_col, 2),
            array(*ranks),
        )

    expected = (ranking[0], ranking[:2], list(range(1, len(ranking) + 1)))
    assert apply_column_function(spark, rank_classes, [values], "array<double>") == [
        expected
    ]


def test_argmax_ignores_null_scores(spark):
    assert apply_column_function(
        spark, scores.best_slot, [[None, -4.0], [None]], "array<double>"
    ) == [1, None]


def test_probabilities_are_numerically_stable_for_large_negative_scores(spark):
    values = [[-1e7, -1e7 - math.log(3), -2e7]]
    [probabilities] = apply_column_function(
        spark, scores.probabilities, values, "array<double>"
    )
    assert probabilities == pytest.approx([0.75, 0.25, 0.0])
