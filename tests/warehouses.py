"""Small test warehouses of edge-case rows. All data is synthetic, including the malformed lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONDAY = datetime(2025, 1, 6, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)

_ID = pa.int64()
_TEXT = pa.string()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_LINES = {"line_id": _ID, "source": _TEXT, "loaded_at": _TIME, "value": _TEXT}
SCHEMAS = {
    "train_lines": _LINES,
    "test_lines": _LINES,
    "incoming_docs": {
        "doc_id": _ID,
        "source": _TEXT,
        "created_at": _TIME,
        "received_at": _TIME,
        "text": _TEXT,
    },
    "true_labels": {"doc_id": _ID, "label": _TEXT, "labeled_at": _TIME},
    "line_corrections": {
        "change_id": _ID,
        "line_id": _ID,
        "kind": _TEXT,
        "new_label": _TEXT,
        "changed_at": _TIME,
    },
    "class_catalog": {"label": _TEXT, "topic_group": _TEXT, "miss_cost": _INT},
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
    "labels": {"doc_id": _ID, "quality": _INT, "toxic": _INT},
}

# The last two labels sort in opposite orders in UTF-8 and UTF-16.
LABELS = ["sport", "tech:apps", "", "Sport", "sport ", "\uff5e", "\U0001f600"]
MALFORMED_LINES = ["", "   ", "no comma: here", "no colon, here", "1,2:a,x", "\t"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "   ",
    "\t",
    " ball",
    "ball  goal  ",
    "ball\tgoal\fchip",
    "ball\x0bgoal ball\xa0goal a\u2028b c\x85d\u3000",
    "Ball BALL ball, ball: \xc9 \xe9 e\u0301",
    "document length null \\N",
    "a,b:c \"quoted\" 'x' \ufeff \x00",
    "ball goal chip " * 400,
]


def at(days: float = 0, hours: float = 0) -> datetime:
    return MONDAY + timedelta(days=days, hours=hours)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_warehouse(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def awkward(
    seed: int = 0, labels: list[str] = LABELS, n: int = 60
) -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, reused and negative ids, ties and boundary times."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_body(label: str | None) -> str:
        if rng.random() < 0.3:
            return choice(EDGE_CASE_TEXTS)
        topic = labels.index(label) if label in labels else "new"
        rare_word = f"r{rng.random():.2f}"
        vocabulary = [
            "ball",
            "goal",
            "chip",
            *(f"w{topic}_{i}" for i in range(4)),
            rare_word,
        ]
        return " ".join(rng.choices(vocabulary, k=rng.randint(1, 14)))

    def random_timestamp(days: list[int]) -> datetime:
        return at(choice(days), choice([0, 0, 6, 12])) + choice([-1, 0, 0, 1]) * TICK

    def make_lines(
        count: int, classes: list[str], sources: list[str | None]
    ) -> list[tuple]:
        ids = ["", "7", "007", *(f"d{i}" for i in range(count))]
        values = [
            f"{choice(ids)}:{c},{random_body(c)}"
            for c in classes + rng.choices(classes, k=count)
        ]
        values += rng.choices(values, k=5) + MALFORMED_LINES
        days = [0, 3, 7, 14, 28, 35, 70]
        return [
            (3 * i - 20, choice(sources), random_timestamp(days), v)
            for i, v in enumerate(values)
        ]

    def random_text() -> str | None:
        body = random_body(choice([*labels, None]))
        with_unseen_words = f"{body} fresh{rng.randrange(5)}\nfresh{rng.randrange(9)}"
        return choice(
            [
                None,
                "ball\r\ngoal\n",
                body,
                body,
                body,
                with_unseen_words,
                with_unseen_words,
            ]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=8)
        return rng.sample(rows, len(rows))

    train = make_lines(n, labels, ["wire", "Wire", "", None])
    train += [(i, "twins", at(1), f"t:twin{i},same words") for i in (9001, 9002)]
    test = make_lines(n // 2, [*labels, "untrained"], ["wire", "", "new", None])
    test += [(9001, "twins", at(8), "t:twin9002,same words")]
    annotation_labels = [*labels, None, "untrained", "a,b", "a\nb"]
    return {
        "train_lines": train,
        "test_lines": test,
        "incoming_docs": add_duplicates(
            [
                (
                    rng.randint(-3, n // 2),
                    choice(["wire", "", None]),
                    choice([None, random_timestamp([-1, 0, 1, 3])]),
                    random_timestamp([0, 1, 2]),
                    random_text(),
                )
                for _ in range(n)
            ]
            + [(1, "wire", None, at(1), text) for text in (None, "", "a b", "a\nb")]
        ),
        "true_labels": add_duplicates(
            [
                (
                    rng.randint(-5, n // 3),
                    choice(annotation_labels),
                    random_timestamp([0, 1, 7, 8]),
                )
                for _ in range(n)
            ]
        ),
        "line_corrections": add_duplicates(
            [
                (
                    change_id,
                    choice([*(row[0] for row in train[-14:]), 12345]),
                    choice(["relabel", "relabel", "withdraw", "merge"]),
                    choice([*labels, None, "brand new"]),
                    at(choice([1, 2])),
                )
                for change_id in range(30)
            ]
        ),
        "class_catalog": [
            ("sport", "leisure", 50),
            ("Sport", "leisure", 0),
            ("sport ", "sport", -3),
            ("tech:apps", None, None),
            ("", "other", 2),
            ("never trained", "empty group", 1000),
        ],
        "documents": [
            (i, random_text(), choice(["en", "de", None])) for i in range(-10, n)
        ],
        "labels": [
            (i, choice([0, 1, None]), choice([0, 0, 1, None])) for i in range(-5, n + 5)
        ],
    }


def untrained() -> dict[str, list[tuple]]:
    """Build the edge-case tables with no usable training lines or training documents."""
    tables = awkward()
    tables["train_lines"] = [
        (i, None, at(), value) for i, value in enumerate(MALFORMED_LINES)
    ]
    tables["documents"] = [row for row in tables["documents"] if row[0] % 5 == 0]
    return tables


def nothing_to_classify() -> dict[str, list[tuple]]:
    """Build only the training lines, leaving all other tables empty."""
    return {"train_lines": awkward()["train_lines"]}


def one_wordless_line() -> dict[str, list[tuple]]:
    """Build the edge-case tables with one class, one training line and an empty vocabulary."""
    return {**awkward(), "train_lines": [(4, "wire", at(), "1:sport, ")]}
