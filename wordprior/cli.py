"""Train, apply and update a Bayesian bag-of-words classifier on Spark.

A corpus is UTF-8 text with one document per line, formatted as id:label,body. Specify it as a file,
a folder, a glob pattern or a comma-separated list of these. Tables are Parquet.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordprior.functions.times import midnight
from wordprior.jobs import (
    challengers,
    classification,
    corpus_files,
    corrections,
    exploration,
    feedback,
    history,
    serving,
    updates,
    weekly_models,
)
from wordprior.operators.corpus import (
    get_annotated_documents,
    as_documents,
    latest_texts,
    parse_lines,
)
from wordprior.operators.holdout import classify_held_out
from wordprior.plans import get_all_plans
from wordprior.session import get_session
from wordprior.sources import schemas
from wordprior.sources.file_streams import read_parquet_stream, read_text_stream
from wordprior.sources.models import ModelRegistry, load_model, save_model
from wordprior.sources.text_files import read_corpus
from wordprior.sources.versions import Version
from wordprior.streaming.accuracy import track_accuracy
from wordprior.streaming.classification import (
    classify_stream,
    classify_with_weekly_models,
    count_class_volumes,
)
from wordprior.streaming.training import train_stream
from wordprior.streaming.unknown_words import flag_unknown_words
from wordprior.workspace import ensure_min_partitions, store

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 50


def _paths(text: str) -> list[str]:
    return [text] if "{" in text else text.split(",")


_ARGUMENTS = {
    "training": {"type": _paths, "help": "the training corpus"},
    "test": {"type": _paths, "help": "the test corpus"},
    "model": {"help": "the model folder"},
    "output": {"help": "the folder to write to"},
    "documents": {"help": "a table of documents"},
    "predictions": {"help": "a table of stored predictions"},
    "lines": {"help": f"a table of training lines ({schemas.LINES})"},
    "deliveries": {"help": f"a table of deliveries ({schemas.DELIVERIES})"},
    "annotations": {"help": f"a table of labels ({schemas.ANNOTATIONS})"},
    "changes": {
        "help": f"a table of changes to training lines ({schemas.CORRECTIONS})"
    },
    "inbox": {"help": "the folder in which new files land"},
    "label_inbox": {"help": "the folder in which new files of labels land"},
    "registry": {"help": "the folder of named models, of which one is in service"},
    "history": {"help": "the folder of a model's history"},
    "old": {"type": int, "help": "a version of the model"},
    "new": {"type": int, "help": "another version of the model"},
    "day": {"type": date.fromisoformat, "help": "a UTC date, as 2025-01-31"},
    "plan": {
        "choices": get_all_plans(),
        "metavar": "plan",
        "help": "a name that 'plans' lists",
    },
    "data_dir": {"help": "the folder of the warehouse tables"},
    "--output": {"help": "a new folder to write the whole result to"},
    "--skip-malformed": {
        "dest": "strict",
        "action": "store_false",
        "help": "skip malformed lines instead of stopping at the first",
    },
    "--allow-unlabeled": {
        "dest": "strict",
        "action": "store_false",
        "help": "count predictions without a label instead of stopping at the first",
    },
    "--id-column": {"default": "doc_id", "help": "default: %(default)s"},
    "--label-column": {"default": "label", "help": "default: %(default)s"},
    "--text-column": {"default": "text", "help": "default: %(default)s"},
    "--since": {
        "type": date.fromisoformat,
        "help": "look only at rows from this UTC date on",
    },
    "--complete-until": {
        "type": date.fromisoformat,
        "help": "no line from before this UTC date is missing; default: the newest line's date",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: run once"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``_ARGUMENTS`` keys."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


@_register_command("training", "test", "output", "--skip-malformed")
def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on one corpus, classify another, and write the priors and the predictions."""
    corpora = args.training, args.test
    return classification.train_and_predict(spark, *corpora, args.output, args.strict)


@_register_command("training", "test", "--skip-malformed")
def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on one corpus and report the accuracy on another."""
    return classification.train_and_evaluate(
        spark, args.training, args.test, args.strict
    )


@_register_command("training", "model", "--skip-malformed")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on a corpus and save the model."""
    return classification.train(spark, args.training, args.model, args.strict).classes


@_register_command("model", "documents", "output", "--id-column", "--text-column")
def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify a table of documents with a saved model."""
    docs = as_documents(
        _read_parquet(spark, args.documents), args.id_column, args.text_column
    )
    return classification.classify(args.model, docs, args.output)


@_register_command("predictions", "annotations", "--allow-unlabeled")
def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the accuracy of saved predictions against a separate table of labels."""
    annotations = spark.read.parquet(args.annotations)
    return classification.evaluate_predictions(
        args.predictions, annotations, args.strict
    )


@_register_command(
    "documents", "output", "--id-column", "--label-column", "--text-column"
)
def holdout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a labelled table 80/20, train on the larger split and classify the holdout set."""
    columns = args.id_column, args.label_column, args.text_column
    predictions = classify_held_out(_read_parquet(spark, args.documents), *columns)
    return store(predictions, args.output)


@_register_command("training", "test", "output", "--skip-malformed")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load both corpora into a document table and quarantine any skipped lines."""
    corpora = {"train": args.training, "test": args.test}
    version = corpus_files.ingest(spark, corpora, args.output, args.strict)
    return version.read(corpus_files.QUARANTINE).groupBy("corpus", "reason").count()


@_register_command("deliveries", "annotations", "output")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export labelled deliveries as corpus files."""
    annotations = spark.read.parquet(args.annotations)
    corpus_files.export(_read_parquet(spark, args.deliveries), annotations, args.output)


@_register_command("lines", "model", "--skip-malformed", "--since")
def update(spark: SparkSession, args: Namespace) -> None:
    """Merge new training lines into a saved model in weekly batches."""
    lines = _filter_since(_read_parquet(spark, args.lines), "loaded_at", args.since)
    updates.merge_weekly_batches(lines, args.model, args.strict)


@_register_command("changes", "lines", "model")
def correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply relabellings and withdrawals of training lines to a saved model."""
    docs = parse_lines(spark.read.parquet(args.lines), strict=False)
    version = corrections.apply_corrections(
        spark.read.parquet(args.changes), docs, args.model
    )
    return version.read(corrections.INVALID_CHANGES).groupBy("reason").count()


@_register_command("model", "deliveries", "output", "--since")
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Classify new deliveries and upsert them into the latest predictions in daily batches."""
    deliveries = _filter_since(
        _read_parquet(spark, args.deliveries), "received_at", args.since
    )
    updates.upsert_predictions(deliveries, args.model, args.output)


@_register_command("lines", "model", "--skip-malformed", "--complete-until")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a model version for the Monday after each complete week of training lines."""
    weekly_models.publish_weekly_models(
        _lines(spark, args), args.model, args.complete_until
    )


@_register_command("lines", "changes", "history", "--skip-malformed")
def record(spark: SparkSession, args: Namespace) -> None:
    """Add new training lines and corrections to a model's daily history."""
    history.extend_history(
        _lines(spark, args), spark.read.parquet(args.changes), args.history
    )


@_register_command("history", "day", "model")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a model from its history as of the end of a given day and save it."""
    save_model(
        history.get_model_as_of(Version.open(spark, args.history), args.day), args.model
    )


@_register_command("model", "old", "new", "test", "output", "--skip-malformed")
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the priors, word probabilities and predictions that differ between two versions."""
    versions = (
        Version.open(spark, args.model, number) for number in (args.old, args.new)
    )
    return store(
        serving.compare_versions(*versions, _read_test_docs(spark, args)), args.output
    )


@_register_command(
    "model", "deliveries", "annotations", "test", "registry", "--skip-malformed"
)
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain with labelled deliveries added, then activate and calibrate the better model."""
    labelled_docs = get_annotated_documents(
        _read_parquet(spark, args.deliveries), _read_parquet(spark, args.annotations)
    )
    test_docs = _read_test_docs(spark, args)
    registry = ModelRegistry(spark, args.registry)
    comparison = feedback.retrain(
        load_model(spark, args.model), labelled_docs, test_docs, registry
    )
    serving.calibrate_active_model(args.registry, test_docs)
    return comparison


@_register_command("model", "test", "--skip-malformed")
def calibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a saved model's calibration temperature and store it with the model."""
    return serving.calibrate(args.model, _read_test_docs(spark, args)).as_table(spark)


@_register_command("registry", "documents", "output", "--id-column", "--text-column")
def serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify a table with the registry's active model, including calibrated confidences."""
    docs = as_documents(
        _read_parquet(spark, args.documents), args.id_column, args.text_column
    )
    return serving.classify_with_active(args.registry, docs, args.output)


@_register_command("lines", "output", "--skip-malformed")
def train_linear(spark: SparkSession, args: Namespace) -> None:
    """Train and save a logistic regression model on the words of the training lines."""
    challengers.train_linear(_lines(spark, args), args.output)


@_register_command("lines", "output", "--skip-malformed")
def train_hashed(spark: SparkSession, args: Namespace) -> None:
    """Train and save a count model that uses feature hashing instead of a vocabulary."""
    challengers.train_hashed(_lines(spark, args), args.output)


@_register_command("model", "deliveries", "test", "output", "--skip-malformed")
def self_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Self-train a model on its high-confidence predictions for the deliveries and save it."""
    inputs = (
        load_model(spark, args.model),
        _read_unlabelled_docs(spark, args),
        _read_test_docs(spark, args),
    )
    return challengers.train_on_sure_predictions(*inputs, args.output)


@_register_command("model", "deliveries", "output")
def soft_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model using the deliveries' class probabilities as soft labels."""
    inputs = load_model(spark, args.model), _read_unlabelled_docs(spark, args)
    return challengers.train_on_soft_labels(*inputs, args.output).classes


@_register_command("deliveries", "output")
def discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the deliveries and write the assignments and each cluster's representative words."""
    assignments = exploration.discover_classes(
        _read_unlabelled_docs(spark, args), f"{args.output}/words"
    )
    return store(assignments, f"{args.output}/clusters")


@_register_command("model", "test", "output", "--skip-malformed")
def select_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a model's most informative words and report the accuracy using only those words."""
    inputs = load_model(spark, args.model), _read_test_docs(spark, args)
    return exploration.select_words(*inputs, args.output)


@_register_command("inbox", "model", "--every", "--files-per-batch")
def stream_train(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train a saved model on a stream of corpus files."""
    lines = read_text_stream(spark, args.inbox, args.files_per_batch)
    train_stream(lines, args.model, args.every).awaitTermination()


@_register_command("model", "inbox", "output", "--every", "--files-per-batch")
def stream_classify(spark: SparkSession, args: Namespace) -> None:
    """Classify a stream of delivery files."""
    classify_stream(
        _read_delivery_stream(spark, args), args.model, args.output, args.every
    ).awaitTermination()


@_register_command("model", "inbox", "output", "--every", "--files-per-batch")
def stream_volumes(spark: SparkSession, args: Namespace) -> None:
    """Count streaming deliveries by predicted class and six-hour window of creation time."""
    query = count_class_volumes(
        _read_delivery_stream(spark, args), args.model, args.output, args.every
    )
    query.awaitTermination()


@_register_command("model", "inbox", "output", "--every", "--files-per-batch")
def stream_unknown(spark: SparkSession, args: Namespace) -> None:
    """Flag out-of-vocabulary words that recur in streaming deliveries."""
    query = flag_unknown_words(
        _read_delivery_stream(spark, args), args.model, args.output, args.every
    )
    query.awaitTermination()


@_register_command(
    "model", "inbox", "label_inbox", "output", "--every", "--files-per-batch"
)
def stream_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Track daily accuracy from streams of deliveries and their labels."""
    labels = read_parquet_stream(
        spark, args.label_inbox, schemas.ANNOTATIONS, args.files_per_batch
    )
    query = track_accuracy(
        _read_delivery_stream(spark, args), labels, args.model, args.output, args.every
    )
    query.awaitTermination()


@_register_command("model", "inbox", "output", "--every", "--files-per-batch")
def stream_weekly(spark: SparkSession, args: Namespace) -> None:
    """Classify each streaming line with the model published for its week."""
    lines = read_parquet_stream(spark, args.inbox, schemas.LINES, args.files_per_batch)
    classify_with_weekly_models(
        lines, args.model, args.output, args.every
    ).awaitTermination()


@_register_command("plan", "data_dir", "--output")
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined analysis on a folder of warehouse tables."""
    result = get_all_plans()[args.plan](spark, args.data_dir)
    return store(result, args.output) if args.output else result


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_partitions(spark.read.parquet(path))


def _filter_since(
    df: DataFrame, timestamp_col: str, start_date: date | None
) -> DataFrame:
    return df.filter(col(timestamp_col) >= midnight(start_date)) if start_date else df


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_lines(_read_parquet(spark, args.lines), args.strict)


def _read_test_docs(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_corpus(spark, args.test, args.strict)


def _read_unlabelled_docs(spark: SparkSession, args: Namespace) -> DataFrame:
    return latest_texts(_read_parquet(spark, args.deliveries))


def _read_delivery_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(
        spark, args.inbox, schemas.DELIVERIES, args.files_per_batch
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wordprior", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        summary = _get_docstring_summary(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("plans", help="List the ready-made analyses.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in get_all_plans().items():
            print(f"{name:32} {_get_docstring_summary(plan)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wordprior").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or get_session(), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
