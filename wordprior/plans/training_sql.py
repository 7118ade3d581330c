"""DuckDB reference queries for :mod:`wordprior.plans.training`."""

from wordprior.plans.common_sql import TRAIN_DOCS, model_table

_WITH_MODEL = f"WITH {TRAIN_DOCS}, {model_table()}"

TRAIN_MODEL = f"{_WITH_MODEL} SELECT * FROM model_table"

MATERIALIZE_MODEL = f"""
{_WITH_MODEL} SELECT label, word, if(word IS NULL, n_docs, doc_freq) AS freq FROM model_table"""

CLASS_DOC_COUNTS = (
    f"WITH {TRAIN_DOCS} SELECT label, count(*) AS n_docs FROM train_docs GROUP BY 1"
)

TOTAL_DOC_COUNT = f"WITH {TRAIN_DOCS} SELECT count(*) AS total_docs FROM train_docs"

CLASS_PRIORS = f"""
SELECT label, n_docs, (sum(n_docs) OVER ())::BIGINT AS total_docs, n_docs / total_docs AS prior
FROM ({CLASS_DOC_COUNTS})"""

CLASS_WORD_DOC_COUNTS = f"""
{_WITH_MODEL} SELECT label, word, doc_freq FROM model_table WHERE word IS NOT NULL"""

WORD_CONDITIONALS = f"""
{_WITH_MODEL} SELECT label, word, prob FROM model_table WHERE word IS NOT NULL"""

UNSEEN_WORD_PROBS = (
    f"{_WITH_MODEL} SELECT label, prob FROM model_table WHERE word IS NULL"
)

CONDITIONAL_TABLE = f"{_WITH_MODEL} SELECT label, word, prob FROM model_table"
