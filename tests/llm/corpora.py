"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row original hash count salt n_rows shard start score lines spans node toxic".split()


def generate_text(seed: object, n_words: int, n_distinct: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering the input edge cases.

    Includes nulls, blanks, duplicate rows, ids and texts, extreme ids, and very long texts
    and words.
    """
    passage = generate_text("passage", 120)
    line = "A line that several documents have in common"
    return [
        (None, passage),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, f"{line}\n{passage}"),
        (5, f"{line}\n{passage}"),
        (6, "an earlier text"),
        (6, None),
        (6, f"the greatest text\n  {line.upper()}\r"),
        (7, f"{generate_text(7, 40)}\n{line}\n{passage.replace(' ', '  ')}\n{line}"),
        (
            8,
            "É\u0301 İstanbul ΟΔΟΣ 中文\u00a0😀\u2028a\x00b \x1c\x85 it's <|endoftext|> 'S 12",
        ),
        (9, generate_text("long", 60_000) + " " + passage),
        (10, "x" * 30_000),
        (11, "la " * 700),
        (12, apply_random_edits(passage, 1, 1)),
        (-(2**63), passage),
        (2**63 - 1, "la " * 60),
    ]


def expected_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return each document's text after the preprocessing shared by all operators.

    Null ids are dropped, null texts become empty, and duplicate ids keep the bytewise maximum text.
    """
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "", key=str.encode)
    return dict(sorted(texts.items()))


def table(spark, rows: list[tuple]):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )
