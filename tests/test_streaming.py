"""Tests that streaming jobs match batch results across micro-batches, failures and restarts."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests import warehouses
from tests.comparison import assert_same_rows, compute_expected_rows
from tests.helpers import create_df, collect_sorted_rows
from tests.warehouses import MALFORMED_LINES, TICK, at, write_table
from wordprior import Version, load_model, parse_lines
from wordprior.jobs.weekly_models import publish_weekly_models
from wordprior.sources import schemas
from wordprior.sources.file_streams import read_parquet_stream, read_text_stream
from wordprior.streaming import accuracy, classification, training, unknown_words

N_FILES = 3


@pytest.fixture(scope="module")
def model_folder(awkward):
    return awkward.stored_model()


@pytest.fixture
def stream_of(spark, tmp_path):
    def build_stream(name: str, schema: str):
        rows = warehouses.awkward()[name]
        for file_index in range(N_FILES):
            write_table(
                tmp_path / name / f"{file_index}.parquet",
                name,
                rows[file_index::N_FILES],
            )
        return read_parquet_stream(
            spark, str(tmp_path / name), schema, files_per_batch=1
        )

    return build_stream


@pytest.fixture
def run_with_stops(spark, tmp_path, stop_at_commit):
    """Run a streaming job to completion, restarting it after two injected failures.

    The first leaves a batch written but uncommitted; the second, committed but unacknowledged.
    """

    def run(job, *inputs) -> Version:
        output_dir = str(tmp_path / "out")
        with stop_at_commit(2):
            job(*inputs, output_dir).awaitTermination()
        with stop_at_commit(1, after=True):
            job(*inputs, output_dir).awaitTermination()
        job(*inputs, output_dir).awaitTermination()
        version = Version.open(spark, output_dir)
        assert version.number == N_FILES
        return version

    return run


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every subsequent `Version.read` call."""
    paths, original_read = [], Version.read

    def read_spy(*args):
        df = original_read(*args)
        paths.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Version, "read", read_spy)
    return paths


def test_training_matches_batch(spark, tmp_path, awkward, run_with_stops):
    lines = [row[-1] for row in warehouses.awkward()["train_lines"]]
    (tmp_path / "in").mkdir()
    for file_index in range(N_FILES):
        content = "".join(f"{line}\n" for line in lines[file_index::N_FILES])
        (tmp_path / "in" / f"{file_index}.txt").write_bytes(content.encode())
    version = run_with_stops(
        training.train_stream, read_text_stream(spark, f"{tmp_path}/in", 1)
    )

    probabilities = load_model(spark, version.folder).probabilities().drop("prior")
    assert_same_rows(
        probabilities, compute_expected_rows("stream_train_counts", awkward.folder)
    )
    assert (
        0
        < load_model(spark, version.folder, version=1).counts.count()
        < probabilities.count()
    )
    quarantined_rows = version.read(training.QUARANTINE).collect()
    assert sorted(row.value for row in quarantined_rows) == sorted(MALFORMED_LINES)


def test_classification_matches_batch(awkward, model_folder, stream_of, run_with_stops):
    deliveries = stream_of("incoming_docs", schemas.DELIVERIES)
    version = run_with_stops(classification.classify_stream, deliveries, model_folder)
    stored_df = version.read(classification.PREDICTIONS).drop("fingerprint", "day")
    assert_same_rows(
        stored_df, compute_expected_rows("stream_classify", awkward.folder)
    )


def test_class_volumes_match_batch(awkward, model_folder, stream_of, run_with_stops):
    deliveries = stream_of("incoming_docs", schemas.DELIVERIES)
    version = run_with_stops(
        classification.count_class_volumes, deliveries, model_folder
    )
    stored_df = version.read(classification.CLASS_VOLUMES)
    assert_same_rows(
        stored_df, compute_expected_rows("stream_class_volumes", awkward.folder)
    )


def test_unknown_words_match_batch(
    awkward, model_folder, stream_of, run_with_stops, files_read
):
    deliveries = stream_of("incoming_docs", schemas.DELIVERIES)
    version = run_with_stops(unknown_words.flag_unknown_words, deliveries, model_folder)
    assert not any(version.folder in path for path in files_read)
    expected = compute_expected_rows("stream_unknown_words", awkward.folder)
    assert expected.num_rows > 0
    assert_same_rows(unknown_words.get_flagged_words(version), expected)


def test_accuracy_matches_batch(awkward, model_folder, stream_of, run_with_stops):
    deliveries = stream_of("incoming_docs", schemas.DELIVERIES)
    annotations = stream_of("true_labels", schemas.ANNOTATIONS)
    version = run_with_stops(
        accuracy.track_accuracy, deliveries, annotations, model_folder
    )
    expected = compute_expected_rows("stream_label_accuracy", awkward.folder)
    assert expected.num_rows > 0
    assert_same_rows(accuracy.compute_daily_accuracy(version), expected)


def test_count_new_pairs_is_exact_for_hot_doc_id(spark):
    rng = random.Random(0)
    max_delay = timedelta(hours=2)

    def generate_events():
        timestamps = (
            at(hours=rng.randrange(6)) + rng.randrange(3) * TICK for _ in range(150)
        )
        return [
            (1, rng.choice(["a", ""]), timestamp, rng.random() < 0.5)
            for timestamp in timestamps
        ]

    predictions = generate_events()
    labels = generate_events()
    correct_flags = [
        predicted == label
        for _, predicted, received_at, is_new_prediction in predictions
        for _, label, labeled_at, is_new_label in labels
        if (is_new_prediction or is_new_label)
        and received_at <= labeled_at <= received_at + max_delay
    ]
    schema_template = "doc_id int, {} string, {} timestamp, is_new boolean"
    pair_counts = accuracy.count_new_pairs(
        create_df(
            spark, predictions, schema_template.format("predicted", "received_at")
        ).withColumn("day", lit(at().date())),
        create_df(spark, labels, schema_template.format("label", "labeled_at")),
        max_delay,
    )
    assert collect_sorted_rows(pair_counts) == [
        (at().date(), len(correct_flags), sum(correct_flags))
    ]


def test_weekly_model_predictions_match_batch(
    tmp_path, awkward, stream_of, run_with_stops
):
    models_dir = publish_weekly_models(
        awkward.train_docs, f"{tmp_path}/models", date.max
    ).folder
    lines = stream_of("test_lines", schemas.LINES)
    version = run_with_stops(
        classification.classify_with_weekly_models, lines, models_dir
    )
    stored_df = version.read(classification.LINE_PREDICTIONS)
    assert_same_rows(
        stored_df,
        compute_expected_rows("stream_classify_refreshed_model", awkward.folder),
    )


def test_running_stream_loads_new_weekly_model(spark, tmp_path):
    input_dir = tmp_path / "in"
    models_dir = f"{tmp_path}/models"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    lines = read_parquet_stream(spark, str(input_dir), schemas.LINES)
    query = classification.classify_with_weekly_models(
        lines, models_dir, output_dir, every="0 seconds"
    )
    try:
        for week, training_line in enumerate(["1:old,x", "2:new,y"]):
            train_df = create_df(
                spark, [(week, None, at(7 * week), training_line)], schemas.LINES
            )
            publish_weekly_models(
                parse_lines(train_df), models_dir, at(7 * week + 7).date()
            )
            write_table(
                tmp_path / "next",
                "test_lines",
                [(week, None, at(7 * week + 7), "3:,y")],
            )
            (tmp_path / "next").rename(input_dir / f"{week}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = Version.open(spark, output_dir).read(classification.LINE_PREDICTIONS)
    assert collect_sorted_rows(stored_df, "line_id", "predicted") == [
        (0, "old"),
        (1, "new"),
    ]


def test_lines_stay_pending_across_restarts_until_model_is_published(spark, tmp_path):
    models_dir = f"{tmp_path}/models"
    output_dir = f"{tmp_path}/out"
    train_rows = [(1, None, at(0), "1:old,x"), (2, None, at(8), "2:new,y")]
    docs = parse_lines(create_df(spark, train_rows, schemas.LINES))
    test_rows = [(days, None, at(days), "3:,y") for days in (7, 14, 21, 28)]
    write_table(tmp_path / "in" / "lines.parquet", "test_lines", test_rows)

    def run_stream() -> list[tuple]:
        lines = read_parquet_stream(spark, f"{tmp_path}/in", schemas.LINES)
        classification.classify_with_weekly_models(
            lines, models_dir, output_dir
        ).awaitTermination()
        stored_df = Version.open(spark, output_dir).read(
            classification.LINE_PREDICTIONS
        )
        return sorted(collect_sorted_rows(stored_df, "line_id", "predicted"))

    assert run_stream() == []
    publish_weekly_models(docs, models_dir, at(7).date())
    assert run_stream() == [(7, "old")]
    publish_weekly_models(docs, models_dir, at(21).date())
    assert run_stream() == [(7, "old"), (14, "new"), (21, "new")]


def test_late_row_does_not_scan_intermediate_partitions(
    spark, tmp_path, model_folder, files_read
):
    output_dir = f"{tmp_path}/out"
    for name, days in (("first", [0, 10, 20, 30]), ("second", [0, 30, 31])):
        rows = [(day, None, None, at(day), "ball") for day in days]
        write_table(tmp_path / "in" / f"{name}.parquet", "incoming_docs", rows)
        deliveries = read_parquet_stream(spark, f"{tmp_path}/in", schemas.DELIVERIES)
        classification.classify_stream(
            deliveries, model_folder, output_dir
        ).awaitTermination()
    scanned_days = sorted(
        path.split("=")[-1][:10] for path in files_read if output_dir in path
    )
    assert scanned_days == [str(at(0).date()), str(at(30).date())]
    assert Version.open(spark, output_dir).read(classification.PREDICTIONS).count() == 5
