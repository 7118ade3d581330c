from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force, corpora
from wordprior.llm import queries, queries_sql
from wordprior.llm.decontamination import find_contamination


def search(spark, rows, items, **kwargs) -> Counter:
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    matches_df = find_contamination(corpora.table(spark, rows), benchmark_df, **kwargs)
    return Counter(tuple(row)[:4] for row in matches_df.collect())


def test_threshold_is_inclusive_and_matching_ignores_formatting(spark):
    words = corpora.generate_text("item", 19).split()
    rows = [
        (1, " ".join(words[:16])),
        (2, " ".join(words[:15])),
        (3, "“" + "!,\n".join(words).upper() + "”"),
        (
            4,
            f"{' '.join(words[:12])} {corpora.generate_text(4, 50_000)} {' '.join(words[8:])}",
        ),
    ]
    assert search(spark, rows, [(7, " ".join(words))]) == Counter(
        [(1, 7, 15, 12), (3, 7, 15, 15), (4, 7, 15, 15)]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_finds_all_matches_across_size_partitions(spark, threshold):
    template = "which of the following is true of"
    items = [
        (n, f"{template} {corpora.generate_text(n, n * n // 3)}") for n in range(30)
    ]
    rows = [
        (
            10 * n + n_edits,
            f"{corpora.generate_text(-n, 300)} {corpora.apply_random_edits(text, n, n_edits)} end",
        )
        for n, text in items
        for n_edits in (0, 1, 3, 9)
    ]
    expected = brute_force.contamination(
        corpora.expected_texts_by_id(rows), items, threshold=threshold
    )
    assert search(spark, rows, items, threshold=threshold) == expected


def test_edge_cases_with_benchmark_too_large_to_broadcast(spark, as_if_large):
    rows = corpora.edge_case_rows()
    words = corpora.generate_text("passage", 120).split()
    first = " ".join(words[:30])
    second = " ".join(words[50:70])
    items = [
        (1, first),
        (1, first),
        (1, second),
        (None, second),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    items.append((5, "la " * 9))
    expected = brute_force.contamination(corpora.expected_texts_by_id(rows), items)
    assert {item_id for _, item_id, _, _ in expected} == {1, 4, 5, None}
    assert search(spark, rows, items) == expected


def test_matches_short_items_and_cjk_text(spark, tmp_path):
    # The benchmark items and documents are synthetic.
    items = [
        (1, "Zebra"),
        (2, "red fox"),
        (3, "who ate my hat"),
        (4, "小猫在哪里睡觉"),
        (5, "?!"),
    ]
    rows = [
        (1, "A zebra, a RED\nfox."),
        (2, "Who ate my hat?"),
        (3, "请问小猫在哪里睡觉呢"),
    ]
    rows += [(4, "zebras fox red who ate my"), (5, "hat ?!")]
    assert search(spark, rows, items) == Counter(
        [(1, 1, 1, 1), (1, 2, 1, 1), (2, 3, 1, 1), (3, 4, 3, 3)]
    )

    for name, id_col, records in (
        ("documents", "doc_id", rows),
        ("benchmark", "item_id", items),
    ):
        pq.write_table(
            pa.table([*zip(*records)], [id_col, "text"]), tmp_path / f"{name}.parquet"
        )
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, str(tmp_path))
    assert_same_rows(queries.benchmark_contamination(spark, str(tmp_path)), expected)


def test_empty_tables(spark):
    text = corpora.generate_text(0, 20)
    assert not search(spark, [], [(1, text)])
    assert not search(spark, [(1, text)], [])


def test_report_matches_sql(spark, warehouse):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, warehouse)
    assert expected.num_rows > 0
    assert_same_rows(queries.benchmark_contamination(spark, warehouse), expected)
