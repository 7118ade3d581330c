import logging

import pytest

from tests.comparison import PLANS, assert_same_rows, compute_expected_rows
from tests.helpers import SPORT_AND_TECH, collect_sorted_rows
from wordprior import Version, load_model, read_lines
from wordprior.cli import main
from wordprior.jobs.corpus_files import DOCUMENTS
from wordprior.jobs.updates import latest_predictions
from wordprior.streaming.classification import PREDICTIONS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def corpora(tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "all.txt").write_text("\n".join(SPORT_AND_TECH))
    (tmp_path / "a.txt").write_text("10:sport,ball goal\n")
    # The second line is malformed on purpose.
    (tmp_path / "b.txt").write_text("11:sport,chip code\nid label text\n")
    return [f"{tmp_path}/train", f"{tmp_path}/a.txt,{tmp_path}/b.txt"]


@pytest.mark.parametrize(
    "arguments", [[], ["predict", "train.txt"], ["evaluate", "train.txt"]]
)
def test_missing_path_argument_prints_usage(capsys, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: wordprior" in capsys.readouterr().err


def test_predict_writes_priors_and_predictions(spark, tmp_path, corpora, caplog):
    with caplog.at_level(logging.INFO, "wordprior"):
        main(["predict", *corpora, f"{tmp_path}/out", "--skip-malformed"])
    assert "prior of 'sport': 0.750000" in caplog.text
    priors = spark.read.parquet(f"{tmp_path}/out/priors")
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert collect_sorted_rows(priors) == [("sport", 3, 0.75), ("tech", 1, 0.25)]
    assert collect_sorted_rows(predictions, "doc_id", "predicted") == [
        ("10", "sport"),
        ("11", "tech"),
    ]

    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["predict", *corpora, f"{tmp_path}/out", "--skip-malformed"])


def test_evaluate_logs_accuracy(corpora, caplog):
    with caplog.at_level(logging.INFO, "wordprior"):
        main(["evaluate", *corpora, "--skip-malformed"])
    assert "1 of 2 documents correct, accuracy 0.5" in caplog.text


def test_malformed_line_fails_job_by_default(tmp_path, corpora):
    for arguments in (
        ["evaluate", *corpora],
        ["train", corpora[1], f"{tmp_path}/model"],
    ):
        with pytest.raises(
            Exception, match=r"malformed corpus line \(no_comma\): id label text"
        ):
            main(arguments)


def test_train_classify_and_check(spark, tmp_path, awkward, capsys):
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    data_dir = awkward.folder
    main(
        ["train", awkward.corpus_files("train")["train"], model_dir, "--skip-malformed"]
    )
    main(["classify", model_dir, f"{data_dir}/incoming_docs.parquet", output_dir])
    expected = compute_expected_rows("classify_with_stored_model", data_dir)
    assert_same_rows(spark.read.parquet(output_dir), expected)

    main(["check", output_dir, f"{data_dir}/true_labels.parquet", "--allow-unlabeled"])
    assert "n_unlabeled" in capsys.readouterr().out
    with pytest.raises(Exception, match="no true label"):
        main(["check", output_dir, f"{data_dir}/true_labels.parquet"])


def test_update_upsert_and_correct(spark, tmp_path, awkward):
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    data_dir = awkward.folder
    main(["update", f"{data_dir}/train_lines.parquet", model_dir, "--skip-malformed"])
    main(["upsert", model_dir, f"{data_dir}/incoming_docs.parquet", output_dir])
    latest_df = latest_predictions(Version.open(spark, output_dir))
    assert_same_rows(
        latest_df, compute_expected_rows("upsert_latest_predictions", data_dir)
    )

    main(
        [
            "correct",
            f"{data_dir}/line_corrections.parquet",
            f"{data_dir}/train_lines.parquet",
            model_dir,
        ]
    )
    corrected_df = (
        load_model(spark, model_dir).probabilities().drop("prior", "last_week")
    )
    assert_same_rows(
        corrected_df, compute_expected_rows("apply_line_corrections", data_dir)
    )


def test_stream_train_and_stream_classify(spark, tmp_path, corpora, awkward):
    model_dir, input_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("model", "inbox", "out")
    )
    awkward.deliveries.write.parquet(input_dir)
    main(["stream-train", corpora[0], model_dir])
    main(
        ["stream-classify", model_dir, input_dir, output_dir, "--files-per-batch", "1"]
    )
    predictions = Version.open(spark, output_dir).read(PREDICTIONS)
    assert predictions.count() == awkward.deliveries.distinct().count()


def test_ingest_and_export(spark, tmp_path, corpora, awkward):
    main(["ingest", *corpora, f"{tmp_path}/documents", "--skip-malformed"])
    assert Version.open(spark, f"{tmp_path}/documents").read(DOCUMENTS).count() == 6

    table_paths = [
        f"{awkward.folder}/{name}.parquet" for name in ("incoming_docs", "true_labels")
    ]
    main(["export", *table_paths, f"{tmp_path}/out"])
    expected = compute_expected_rows("export_labeled_lines", awkward.folder).select(
        ["value"]
    )
    assert_same_rows(read_lines(spark, f"{tmp_path}/out/lines"), expected)


def test_holdout_accepts_custom_label_column(spark, tmp_path, awkward):
    documents_path = f"{awkward.folder}/documents.parquet"
    main(["holdout", documents_path, f"{tmp_path}/out", "--label-column", "lang"])
    expected = compute_expected_rows("classify_document_table", awkward.folder)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_plans_are_listed_and_run(spark, tmp_path, awkward, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    main(["run", "class_priors", awkward.folder, "--output", f"{tmp_path}/out"])
    expected = compute_expected_rows("class_priors", awkward.folder)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


@pytest.mark.parametrize(
    "commands",
    [
        ["publish {lines} {out} --skip-malformed --complete-until 2025-01-20"],
        [
            "record {lines} {changes} {out}s --skip-malformed",
            "restore {out}s 2025-01-07 {out}",
        ],
        [
            "retrain {model} {deliveries} {labels} {test} {out}",
            "serve {out} {deliveries} {out}/p",
        ],
        ["calibrate {model} {test}", "compare {model} 1 2 {test} {out}"],
        ["train-hashed {lines} {out} --skip-malformed"],
        ["train-linear {lines} {out} --skip-malformed"],
        ["self-train {model} {deliveries} {test} {out}"],
        ["soft-train {model} {deliveries} {out}"],
        ["discover {deliveries} {out}"],
        ["select-words {model} {test} {out}"],
        ["stream-volumes {model} {deliveries}* {out}"],
        ["stream-weekly {model} {lines}* {out}"],
        ["stream-unknown {model} {deliveries}* {out}"],
        ["stream-accuracy {model} {deliveries}* {labels}* {out}"],
    ],
    ids=lambda commands: commands[0].split()[0],
)
def test_commands_write_to_output_directory(tmp_path, corpora, awkward, commands):
    tables = {
        "lines": "train_lines",
        "changes": "line_corrections",
        "deliveries": "incoming_docs",
        "labels": "true_labels",
    }
    paths = {
        name: f"{awkward.folder}/{table}.parquet" for name, table in tables.items()
    }
    paths |= {
        "model": f"{tmp_path}/model",
        "test": f"{tmp_path}/a.txt",
        "out": f"{tmp_path}/out",
    }
    main(["train", corpora[0], paths["model"]])
    for command in commands:
        main(command.format(**paths).split())
    assert any((tmp_path / "out").rglob("*.parquet"))
