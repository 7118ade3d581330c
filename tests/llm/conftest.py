import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from wordprior.llm import queries, tables


@pytest.fixture(scope="session")
def warehouse(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def warehouse_texts(warehouse) -> dict[int, str]:
    docs = pq.read_table(f"{warehouse}/documents.parquet").to_pydict()
    return corpora.expected_texts_by_id(list(zip(docs["doc_id"], docs["text"])))


@pytest.fixture(scope="session")
def vocabulary(spark):
    return queries.load_production_vocabulary(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that tokenizes a whole document and appends the EOS token."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        queries.EOS_TOKEN_ID,
    ]


@pytest.fixture
def as_if_large(broadcast_limit, monkeypatch):
    """Force large-corpus code paths on small inputs: no broadcasts and low hot-key thresholds."""
    broadcast_limit(0)
    monkeypatch.setattr(tables, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(tables, "MAX_HOT_KEYS", 5)
