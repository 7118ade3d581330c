import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from wordprior.llm import queries
from wordprior.llm.deobfuscation import Deobfuscator
from wordprior.llm.toxicity import ToxicityModel, drop_toxic_documents, score_toxicity

# The comments and their obfuscated spellings are synthetic test data.
BENIGN_WORDS = "what a good book i see you will read it all this week and tell me more about café".split()
TOXIC_WORDS = "idiot stupid loser worthless".split()
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R!!!": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d.": "stupid",
    "w-0-r-t-h-l-3-s-s": "worthless",
    "stuuuuupiiiid": "stupid",
    "l0000ser": "loser",
    "5 7 u p 1 d": "stupid",
    "w0r7hl355": "worthless",
    "id\u200biot": "idiot",
    "st*pid": "stupid",
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = rng.choices(BENIGN_WORDS, k=rng.randrange(1, 40))
        rows.append(
            (doc_id, " ".join(words + rng.choices(TOXIC_WORDS, k=doc_id % 4 == 0)))
        )
    valid_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (4, 1), (9999, 1)]
    return ToxicityModel.fit(
        corpora.table(spark, rows), labels(spark, valid_labels + edge_case_labels)
    )


def restore(model, texts) -> list[str]:
    return (
        Deobfuscator(model.character_costs.value).restore(pa.array(texts)).to_pylist()
    )


def test_restores_obfuscated_words(model):
    texts = [f"you {obfuscated} you" for obfuscated in OBFUSCATED_WORDS]
    assert restore(model, texts) == [
        f"you {word} you" for word in OBFUSCATED_WORDS.values()
    ]


def test_deobfuscation_preserves_plain_words(model):
    texts = [
        "What a good book! I will see, in 2024, (all) Café.",
        "",
        " ... ",
        "read|this",
    ]
    expected = ["what a good book i will see in all café", "", "", "read this"]
    assert restore(model, texts) == expected


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"read this you {word}" for pair in OBFUSCATED_WORDS.items() for word in pair
    ]
    scored_df = score_toxicity(
        corpora.table(spark, [*enumerate(texts)]), model
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert scores[::2] == scores[1::2] and min(scores) > 0.7


def test_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    rows = corpora.edge_case_rows() + [(50, " ".join(BENIGN_WORDS * 5000) + " 1diot")]
    docs = corpora.table(spark, rows)
    results = {row.doc_id: row for row in score_toxicity(docs, model).collect()}
    assert results.keys() == corpora.expected_texts_by_id(rows).keys()
    assert [doc_id for doc_id, row in results.items() if row.predicted] == [50]
    assert 0 < results[1].score == results[2].score < 0.7
    filtered_df = drop_toxic_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        results.keys() - {50}
    )


def test_empty_tables(spark):
    empty_model = ToxicityModel.fit(corpora.table(spark, []), labels(spark, []))
    assert score_toxicity(corpora.table(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(corpora.table(spark, [(1, "1d10t")]), empty_model).first().score
        == 0.5
    )


def test_report_is_accurate_on_held_out_documents(spark, data_root):
    label_columns = pq.read_table(data_root / "sf0.1/labels.parquet").to_pydict()
    true_labels = dict(zip(label_columns["doc_id"], label_columns["toxic"]))
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives > 9 * false_negatives and true_positives > 30 * false_positives
    )
