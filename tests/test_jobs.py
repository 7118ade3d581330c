"""Tests for batch job side outputs, failure recovery, idempotency and out-of-order input."""

from math import log

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, compute_expected_rows
from tests.helpers import SPORT_AND_TECH, corpus, create_df, collect_sorted_rows
from tests.warehouses import MALFORMED_LINES, at
from wordprior import (
    CountModel,
    Version,
    load_model,
    parse_lines,
    read_corpus,
    save_model,
)
from wordprior.jobs import (
    corpus_files,
    corrections,
    exploration,
    history,
    serving,
    updates,
)
from wordprior.jobs.feedback import retrain
from wordprior.jobs.weekly_models import (
    list_effective_dates,
    publish_weekly_models,
    get_weekly_model,
)
from wordprior.operators.validation import find_suspected_mislabels
from wordprior.sources import schemas
from wordprior.sources.models import ModelRegistry, load_count_model, load_temperature

MONDAY_AND_THURSDAY_LINES = [(1, None, at(0), "1:a,x"), (2, None, at(3), "2:b,x y")]
EXPECTED_COUNTS = [
    ("a", "x", 1),
    ("a", None, 1),
    ("b", "x", 1),
    ("b", "y", 1),
    ("b", None, 1),
]


def collect_counts(model: CountModel) -> list[tuple]:
    return collect_sorted_rows(model.counts, "label", "word", "freq")


def test_ingest_loads_or_quarantines_each_line_exactly_once(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("\n".join([*MALFORMED_LINES, *SPORT_AND_TECH]))
    corpora = {"train": f"{tmp_path}/corpus.txt"}
    output_dir = f"{tmp_path}/out"
    corpus_files.ingest(spark, corpora, output_dir)
    corpus_files.ingest(spark, corpora, output_dir)
    with pytest.raises(Exception, match="malformed corpus line"):
        corpus_files.ingest(spark, corpora, output_dir, strict=True)

    version = Version.open(spark, output_dir)
    assert version.read(corpus_files.DOCUMENTS).count() == len(SPORT_AND_TECH)
    quarantined_rows = version.read(corpus_files.QUARANTINE).collect()
    assert sorted(row.value for row in quarantined_rows) == sorted(MALFORMED_LINES)
    assert all(row.corpus == "train" and row.reason for row in quarantined_rows)


def test_export_rejects_labels_containing_delimiters(spark, tmp_path):
    texts = [(doc_id, None, None, at(), "x,\ny") for doc_id in range(4)]
    labels = [(0, "a:b", at()), (1, "a,b", at()), (2, "a\rb", at())]
    tables = create_df(spark, texts, schemas.DELIVERIES), create_df(
        spark, labels, schemas.ANNOTATIONS
    )
    files = corpus_files.export(*tables, str(tmp_path))
    assert collect_sorted_rows(read_corpus(spark, files)) == [("0", "a:b", "x, y")]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected")) == [
        (1, "a,b"),
        (2, "a\rb"),
    ]


def test_weekly_merge_is_idempotent_despite_reordering_and_failure(
    spark, tmp_path, awkward, stop_at_commit
):
    docs = awkward.train_docs
    model_dir = str(tmp_path)
    updates.merge_weekly_batches(docs.filter(col("loaded_at") >= at(28)), model_dir)
    initial_batches = updates.get_committed_batches(Version.open(spark, model_dir))
    with stop_at_commit(2):
        updates.merge_weekly_batches(docs, model_dir)
    assert (
        len(updates.get_committed_batches(Version.open(spark, model_dir)))
        == len(initial_batches) + 1
    )

    final_version = updates.merge_weekly_batches(docs, model_dir)
    assert updates.merge_weekly_batches(docs, model_dir).number == final_version.number
    expected = compute_expected_rows("incremental_model_update", awkward.folder)
    assert_same_rows(
        load_count_model(final_version).probabilities().select(expected.column_names),
        expected,
    )


def test_upsert_does_not_overwrite_newer_predictions(
    spark, tmp_path, awkward, stop_at_commit
):
    deliveries = awkward.deliveries
    model_dir = awkward.stored_model()
    output_dir = str(tmp_path)
    updates.upsert_predictions(
        deliveries.filter(col("received_at") >= at(2)), model_dir, output_dir
    )
    with stop_at_commit(2):
        updates.upsert_predictions(deliveries, model_dir, output_dir)
    resumed = updates.upsert_predictions(deliveries, model_dir, output_dir)
    assert resumed.number == len(updates.get_committed_batches(resumed))

    early_deliveries = deliveries.filter(col("received_at") < at(1))
    replayed = updates.upsert_predictions(
        early_deliveries, model_dir, output_dir, replay=True
    )
    assert replayed.number > resumed.number
    expected = compute_expected_rows("upsert_latest_predictions", awkward.folder)
    assert_same_rows(updates.latest_predictions(replayed), expected)


def test_corrections_are_idempotent_and_order_independent(
    spark, awkward, stop_at_commit
):
    changes = awkward.table("line_corrections")
    docs = awkward.train_docs
    model_dir = awkward.stored_model()
    corrections.apply_corrections(changes.filter("change_id % 2 = 0"), docs, model_dir)
    with stop_at_commit(1):
        corrections.apply_corrections(changes, docs, model_dir)
    for batch_df in (changes.filter("change_id % 2 = 1"), changes):
        corrections.apply_corrections(batch_df, docs, model_dir)
        probabilities = load_model(spark, model_dir).probabilities().drop("prior")
        assert_same_rows(
            probabilities,
            compute_expected_rows("apply_line_corrections", awkward.folder),
        )


def test_invalid_changes_are_recorded_once_with_reason(spark, tmp_path):
    docs = corpus(spark, SPORT_AND_TECH)
    save_model(CountModel.fit(docs), str(tmp_path))
    rows = [(1, 0, "merge", "x"), (2, 0, "relabel", None), (3, 99, "withdraw", None)]
    changes = create_df(spark, [(*row, at()) for row in rows * 2], schemas.CORRECTIONS)
    for _ in range(2):
        version = corrections.apply_corrections(changes, docs, str(tmp_path))
    invalid_rows = collect_sorted_rows(
        version.read(corrections.INVALID_CHANGES), "change_id", "reason"
    )
    assert invalid_rows == [
        (1, "unknown_kind"),
        (2, "no_new_label"),
        (3, "no_such_line"),
    ]


@pytest.mark.parametrize(("label", "winner"), [("b", "candidate"), ("a", "current")])
def test_retrain_promotes_candidate_only_if_strictly_better(
    spark, tmp_path, stop_at_commit, label, winner
):
    current_model = CountModel.fit(corpus(spark, ["1:a,x", "2:b,y"]))
    feedback = corpus(spark, [f"3:{label},new", "4:typo,new"])
    inputs = current_model, feedback, corpus(spark, ["5:b,new"])
    registry = ModelRegistry(spark, str(tmp_path))
    with stop_at_commit(3):
        retrain(*inputs, registry)
    assert registry.active() is None

    assert collect_sorted_rows(
        retrain(*inputs, registry).filter("active"), "model"
    ) == [(winner,)]
    assert registry.active()[0] == winner
    assert collect_sorted_rows(registry.load_active().classes, "label") == [
        ("a",),
        ("b",),
    ]


def test_weekly_models_are_cumulative(tmp_path, awkward):
    docs = awkward.train_docs
    loaded_at = col("loaded_at")
    publish_weekly_models(docs.filter(loaded_at < at(14)), str(tmp_path))
    version = publish_weekly_models(docs.filter(loaded_at >= at(7)), str(tmp_path))
    for days in (14, 35):
        assert at(days).date() in list_effective_dates(version)
        expected = CountModel.fit(docs.filter(loaded_at < at(days)))
        assert_same_rows(
            get_weekly_model(version, at(days).date()).counts, expected.counts
        )


def test_weekly_merge_handles_partial_weeks(spark, tmp_path):
    lines = create_df(spark, MONDAY_AND_THURSDAY_LINES, schemas.LINES)
    for batch_df in (lines.filter("line_id = 1"), lines, lines.filter("line_id = 2")):
        version = updates.merge_weekly_batches(batch_df, str(tmp_path))
    assert collect_counts(load_count_model(version)) == EXPECTED_COUNTS


def test_upsert_handles_partial_days(spark, tmp_path):
    model_dir = f"{tmp_path}/model"
    save_model(CountModel.fit(corpus(spark, ["1:a,x", "2:b,y"])), model_dir)
    rows = [(1, at(), "x"), (1, at(hours=5), "y"), (2, at(hours=8), "x")]
    deliveries = create_df(
        spark, rows, "doc_id bigint, received_at timestamp, text string"
    )
    for cutoff in (at(hours=1), at(hours=9)):
        received_df = deliveries.filter(col("received_at") < cutoff)
        version = updates.upsert_predictions(received_df, model_dir, f"{tmp_path}/out")
    latest_df = updates.latest_predictions(version)
    assert collect_sorted_rows(latest_df, "doc_id", "predicted") == [(1, "b"), (2, "a")]


def test_open_week_is_not_published_and_closed_week_is_immutable(spark, tmp_path):
    def publish(rows):
        return publish_weekly_models(
            parse_lines(create_df(spark, rows, schemas.LINES)), str(tmp_path)
        )

    assert list_effective_dates(publish(MONDAY_AND_THURSDAY_LINES[:1])) == []
    version = publish([*MONDAY_AND_THURSDAY_LINES, (3, None, at(7), "3:c,z")])
    assert list_effective_dates(version) == [at(7).date()]
    assert collect_counts(get_weekly_model(version, at(7).date())) == EXPECTED_COUNTS
    with pytest.raises(ValueError, match="other lines"):
        publish([*MONDAY_AND_THURSDAY_LINES, (4, None, at(5), "4:late,z")])


def test_weekly_merge_rejects_model_without_tracked_lines(spark, tmp_path):
    docs = parse_lines(create_df(spark, MONDAY_AND_THURSDAY_LINES, schemas.LINES))
    save_model(CountModel.fit(docs), str(tmp_path))
    with pytest.raises(ValueError, match="which lines it holds"):
        updates.merge_weekly_batches(docs, str(tmp_path))


def test_correction_is_deferred_until_its_line_is_merged(spark, tmp_path):
    rows = [
        MONDAY_AND_THURSDAY_LINES[0],
        (2, None, at(8), "2:typo,x y"),
        (3, None, at(9), "3:a,x"),
    ]
    docs = parse_lines(create_df(spark, rows, schemas.LINES))
    model_dir = str(tmp_path)
    changes = [(1, 2, "relabel", "b", at()), (2, 3, "withdraw", None, at())]
    changes = create_df(spark, changes, schemas.CORRECTIONS)
    updates.merge_weekly_batches(docs.filter("line_id = 1"), model_dir)
    early_version = corrections.apply_corrections(changes, docs, model_dir)
    assert collect_counts(load_count_model(early_version)) == EXPECTED_COUNTS[:2]
    updates.merge_weekly_batches(docs, model_dir)
    assert (
        collect_counts(
            load_count_model(corrections.apply_corrections(changes, docs, model_dir))
        )
        == EXPECTED_COUNTS
    )


def test_history_is_independent_of_arrival_order(tmp_path, awkward):
    docs = awkward.train_docs
    changes = awkward.table("line_corrections")
    first_batch = docs.filter("line_id % 2 = 0"), changes.filter("change_id > 9")
    history.extend_history(*first_batch, str(tmp_path))
    version = history.extend_history(
        docs, changes.filter("change_id < 15"), str(tmp_path)
    )
    expected = compute_expected_rows("maintain_model_history", awkward.folder)
    assert_same_rows(history.get_count_history(version), expected)
    first_day_model = CountModel.fit(docs.filter(col("loaded_at") < at(1)))
    assert collect_counts(
        history.get_model_as_of(version, at().date())
    ) == collect_counts(first_day_model)


def test_compare_versions_reports_only_changed_probabilities_and_predictions(
    spark, tmp_path
):
    old_version, new_version = (
        save_model(CountModel.fit(corpus(spark, lines)), str(tmp_path))
        for lines in (["1:a,x"], ["1:a,x", "2:a,x", "3:a,x", "4:a,y", "5:b,z"])
    )
    diff_df = serving.compare_versions(
        old_version, new_version, corpus(spark, ["7:,x", "8:,z z"])
    )
    assert collect_sorted_rows(
        diff_df.filter("doc_id IS NULL").drop("doc_id", "old_class", "new_class")
    ) == [
        ("prior", "a", None, 1, 4 / 5),
        ("prior", "b", None, None, 1 / 5),
        ("word", "a", None, 1 / 3, 1 / 6),
        ("word", "b", "z", None, 2 / 3),
        ("word", "b", None, None, 1 / 3),
    ]
    [changed_row] = diff_df.filter("kind = 'prediction'").collect()
    assert changed_row[3:] == (
        "8",
        "a",
        "b",
        pytest.approx(log(1 / 9)),
        pytest.approx(log(4 / 45)),
    )


def test_flags_mislabelled_line_and_singleton_class(spark):
    docs = corpus(
        spark, [*["1:a,x"] * 3, *["2:b,y"] * 3, "3:b," + "x " * 8, "4:typo,y"]
    )
    margin = 8 * log((4 / 5) / (1 / 5))
    assert collect_sorted_rows(find_suspected_mislabels(docs)) == [
        (6, "3", "b", "a", round(margin, 6)),
        (7, "4", "typo", "b", None),
    ]


def test_serving_uses_active_model_and_its_temperature(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    docs = corpus(spark, ["9:,x"])
    for name, lines in (("first", ["1:a,x", "2:b,y"]), ("second", ["1:c,x", "2:b,y"])):
        registry.register(name, CountModel.fit(corpus(spark, lines)))
    registry.activate("first", 1)
    # Predicted odds are 2:1 but observed odds are 4:1, so calibration should double the log scores.
    calibration_docs = corpus(
        spark, [f"{n}:{label},x" for n, label in enumerate("aaaab")]
    )
    serving.calibrate_active_model(registry.folder, calibration_docs)
    predictions = serving.classify_with_active(registry.folder, docs, f"{tmp_path}/one")
    assert collect_sorted_rows(predictions) == [
        ("9", "first", 2, pytest.approx(0.5), "a", pytest.approx(0.8))
    ]

    registry.activate("second", 1)
    serving.classify_with_active(registry.folder, docs, f"{tmp_path}/two")
    stored_df = spark.read.parquet(f"{tmp_path}/two")
    assert collect_sorted_rows(stored_df) == [
        ("9", "second", 1, 1.0, "c", pytest.approx(2 / 3))
    ]


def test_calibrate_saves_temperature_with_model(spark, tmp_path):
    save_model(CountModel.fit(corpus(spark, ["1:a,x", "2:b,y"])), str(tmp_path))
    serving.calibrate(str(tmp_path), corpus(spark, ["3:a,x"]))
    assert load_temperature(Version.open(spark, str(tmp_path))) == 0.1


def test_select_words_writes_information_gain(spark, tmp_path):
    docs = corpus(spark, ["1:a,all sure some", "2:a,all sure", "3:b,all", "4:b,all"])
    exploration.select_words(
        CountModel.fit(docs), docs, f"{tmp_path}/words", sizes=(1, 3)
    )
    expected_gain = log(2) / 4 + log(2 / 3) / 4 + log(4 / 3) / 2
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/words")) == [
        (1, "sure", pytest.approx(log(2))),
        (2, "some", pytest.approx(expected_gain)),
        (3, "all", pytest.approx(0)),
    ]


def test_discover_classes_writes_top_words_per_cluster(spark, tmp_path):
    docs = corpus(spark, [f"{n}:,only{n}" for n in range(50)]).select("doc_id", "text")
    clusters = collect_sorted_rows(
        exploration.discover_classes(docs, f"{tmp_path}/words")
    )
    words = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/words"), "word", "cluster"
    )
    assert words == [(f"only{doc_id}", cluster) for doc_id, cluster in clusters]
    assert len({cluster for _, cluster in clusters}) > 10
