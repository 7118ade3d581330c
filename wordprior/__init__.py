"""Bayesian bag-of-words text classification on Spark DataFrames."""

from wordprior.operators.corpus import as_documents, parse_lines
from wordprior.operators.evaluation import accuracy
from wordprior.operators.model import CountModel
from wordprior.operators.scorer import Scorer
from wordprior.sources.models import load_model, save_model
from wordprior.sources.text_files import read_corpus, read_lines, write_lines
from wordprior.sources.versions import Version

__all__ = [
    "CountModel",
    "Scorer",
    "Version",
    "accuracy",
    "as_documents",
    "load_model",
    "parse_lines",
    "read_corpus",
    "read_lines",
    "save_model",
    "write_lines",
]
