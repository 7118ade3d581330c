"""Tests for text file I/O, versioned tables, model persistence and the checkpoint directory."""

import gzip
from datetime import date
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tests.helpers import SPORT_AND_TECH, corpus, create_df, collect_sorted_rows
from wordprior import (
    CountModel,
    Version,
    load_model,
    read_lines,
    save_model,
    write_lines,
)
from wordprior.operators.groups import sum_columns
from wordprior.sources import versions
from wordprior.sources.models import (
    COUNTS,
    ModelRegistry,
    load_temperature,
    save_temperature,
)
from wordprior.sources.versions import Table
from wordprior.workspace import get_checkpoint_root

TOTALS = Table(
    "totals", "key int, n bigint", lambda df: df.groupBy("key").agg(*sum_columns("n"))
)


@pytest.fixture(scope="module")
def model(spark):
    return CountModel.fit(corpus(spark, SPORT_AND_TECH))


def test_read_lines_accepts_file_directory_glob_or_list(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\r\n two \n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("x\f\x85\u2028y".encode()))
    plain_rows = [("",), (" two ",), ("one",)]
    gzip_rows = [("x\f\x85\u2028y",)]
    assert (
        sorted(collect_sorted_rows(read_lines(spark, f"{tmp_path}/a.txt")))
        == plain_rows
    )
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/*.gz")) == gzip_rows
    for paths in (str(tmp_path), [f"{tmp_path}/a.txt", f"{tmp_path}/b.txt.gz"]):
        assert (
            sorted(collect_sorted_rows(read_lines(spark, paths)))
            == plain_rows + gzip_rows
        )


@pytest.mark.parametrize(
    ("line_end", "compression"), [("\n", "none"), ("\r\n", "gzip")]
)
def test_lines_with_leading_byte_order_mark_round_trip(
    spark, tmp_path, line_end, compression
):
    lines = create_df(
        spark, [("\ufeff1:a,x",)] * 5 + [("",), ('"q"\\',)], "value string"
    )
    write_lines(lines, f"{tmp_path}/out", line_end, compression)
    assert collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/out")
    ) == collect_sorted_rows(lines)


def test_appended_parts_are_merged_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PARTS_PER_COMPACTION", 2)
    version = Version.open(spark, str(tmp_path))
    assert version.read(TOTALS).dtypes == [("key", "int"), ("n", "bigint")]
    for number in range(1, 6):
        version = version.commit(
            append={TOTALS: create_df(spark, [(0, number)], TOTALS.columns)}
        )
        assert Version.open(spark, str(tmp_path)).number == number
    assert len(version.tables["totals"]["parts"]) == 2
    assert collect_sorted_rows(version.read(TOTALS)) == [(0, 15)]
    assert collect_sorted_rows(Version.open(spark, str(tmp_path), 3).read(TOTALS)) == [
        (0, 6)
    ]


def test_compaction_preserves_daily_partitioning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PARTS_PER_COMPACTION", 2)
    table = Table("log", "day date", by_day="day")
    version = Version.open(spark, str(tmp_path))
    for days in ([1, 2], [], [2, 3]):
        df = create_df(spark, [(date(2025, 1, day),) for day in days], table.columns)
        version = version.commit(append={table: df})
    partition_df = version.read(table, {date(2025, 1, 2)})
    assert (
        partition_df.count(),
        len(partition_df.inputFiles()),
        version.read(table).count(),
    ) == (2, 2, 4)


def test_commit_on_stale_version_fails(spark, tmp_path):
    stale_version = Version.open(spark, str(tmp_path))
    stale_version.commit(by="first")
    with pytest.raises(FileExistsError):
        stale_version.commit(by="second")
    assert Version.open(spark, str(tmp_path)).notes == {"by": "first"}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    version = Version.open(spark, str(tmp_path))
    version = version.commit(
        append={TOTALS: create_df(spark, [(0, 1)], TOTALS.columns)}
    )
    with pytest.raises(TypeError):
        version.commit(
            append={TOTALS: create_df(spark, [(0, 0.5)], "key int, n double")}
        )


def test_save_and_load_preserves_predictions(spark, tmp_path, model):
    save_model(model, str(tmp_path))
    docs = corpus(spark, SPORT_AND_TECH)
    assert_same_rows(
        load_model(spark, str(tmp_path)).predict(docs), model.predict(docs)
    )


def test_uncommitted_model_is_never_loaded(spark, tmp_path, model, stop_at_commit):
    other_model = CountModel.fit(corpus(spark, ["1:other,x"]))
    with stop_at_commit(1):
        save_model(other_model, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))

    save_model(model, str(tmp_path))
    with stop_at_commit(1):
        save_model(other_model, str(tmp_path))
    assert_same_rows(load_model(spark, str(tmp_path)).counts, model.counts)


def test_temperature_resets_when_model_is_updated(spark, tmp_path, model):
    save_temperature(save_model(model, str(tmp_path)), 4.5)
    version = Version.open(spark, str(tmp_path))
    assert load_temperature(version) == 4.5
    assert_same_rows(load_model(spark, str(tmp_path)).counts, model.counts)
    assert load_temperature(version.commit(append={COUNTS: model.counts})) == 1.0
    assert load_temperature(save_model(model, str(tmp_path))) == 1.0


def test_only_committed_model_can_be_activated(spark, tmp_path, model, stop_at_commit):
    registry = ModelRegistry(spark, str(tmp_path))
    with stop_at_commit(1):
        registry.register("new", model)
    with pytest.raises(FileNotFoundError):
        registry.activate("new", 1)
    assert registry.active() is None
    registry.activate("new", registry.register("new", model).number)
    assert_same_rows(registry.load_active().counts, model.counts)


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_explicit_checkpoint_dir():
    shared_dir = "hdfs:///checkpoints"
    assert (
        get_checkpoint_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": shared_dir})
        )
        == shared_dir
    )
    assert get_checkpoint_root(make_stub_session("local[4]", {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn", {}))
