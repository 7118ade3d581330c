"""Prepare a corpus for language models, one step at a time.

Tables are Parquet, and documents have an integer doc_id and a text. Each command writes to a new
folder and refuses one that holds an earlier result.
"""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordprior.llm.decontamination import find_contamination
from wordprior.llm.line_dedup import dedup_lines
from wordprior.llm.neighbours import nearest_neighbours
from wordprior.llm.packing import assemble_sequences, pack_by_retrieval
from wordprior.llm.passage_dedup import dedup_passages
from wordprior.llm.quality import QualityModel, grade_quality
from wordprior.llm.simhash import near_duplicate_groups
from wordprior.llm.suffix_dedup import dedup_bytes
from wordprior.llm.token_files import write_token_files
from wordprior.llm.tokenizer import Vocabulary
from wordprior.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from wordprior.session import get_session

_TABLES = {
    "docs": "documents: doc_id, text",
    "items": "benchmark items: item_id, text",
    "labels": "examples to learn from: doc_id, toxic (0 or 1)",
    "ratings": "examples to learn from: doc_id, grade",
    "embeddings": "vectors to search: vec_id, embedding",
    "queries": "vectors to search for: vec_id, embedding",
}


def _run_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on labelled documents, and score all documents."""
    return score_toxicity(docs, ToxicityModel.fit(docs, labels), threshold)


def _run_quality(
    docs: DataFrame,
    ratings: DataFrame,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Train a quality model on ratings, and flag documents likely to reach the minimum grade."""
    return grade_quality(
        docs, QualityModel.fit(docs, ratings), min_grade, min_probability
    )


def _lines(docs: DataFrame, min_docs: int = 3, min_length: int = 20) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping them only in the last document."""
    return dedup_lines(docs, min_docs, min_length).drop("original")


def _run_packing(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Pack related documents into padded sequences of token ids."""
    return assemble_sequences(
        pack_by_retrieval(docs, vocabulary, window), window, pad_id
    )


_COMMANDS = {
    "toxicity": _run_toxicity,
    "quality": _run_quality,
    "dedup-lines": _lines,
    "dedup-passages": dedup_passages,
    "dedup-bytes": dedup_bytes,
    "near-duplicates": near_duplicate_groups,
    "contamination": find_contamination,
    "neighbours": nearest_neighbours,
    "pack": _run_packing,
    "tokenize": write_token_files,
}


def _build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per operator.

    Input tables become positional arguments, and parameters with defaults become options.
    """
    parser = ArgumentParser(
        "wordprior.llm",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, operator in _COMMANDS.items():
        description = inspect.getdoc(operator)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(operator=operator)
        for key, parameter in inspect.signature(operator).parameters.items():
            if key in _TABLES:
                subparser.add_argument(key, help=_TABLES[key])
            elif key == "vocabulary":
                subparser.add_argument(
                    "--tokenizer", required=True, help="a tokenizers JSON file"
                )
                subparser.add_argument(
                    "--end-id", required=True, type=int, help="ends a document"
                )
            elif (default := parameter.default) is not parameter.empty:
                flag = "--" + key.replace("_", "-")
                subparser.add_argument(
                    flag, type=type(default), default=default, help=f"[{default}]"
                )
        subparser.add_argument("output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator and write its result."""
    arguments = vars(_build_parser().parse_args(argv))
    operator = arguments.pop("operator")
    output = arguments.pop("output")
    spark = SparkSession.getActiveSession() or get_session()
    for key in arguments.keys() & _TABLES:
        arguments[key] = spark.read.parquet(arguments[key])
    if "tokenizer" in arguments:
        path = arguments.pop("tokenizer")
        end_id = arguments.pop("end_id")
        arguments["vocabulary"] = Vocabulary.load(spark, path, end_id)
    if operator is write_token_files:
        write_token_files(folder=output, **arguments)
    else:
        operator(**arguments).write.parquet(output)
