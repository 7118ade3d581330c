import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wordprior.llm import queries
from wordprior.llm.cli import main
from wordprior.llm.token_files import read_token_files

TEXTS = ["red green blue", "red green blue", "black white"]


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with one small table as every input, and return the output path."""
    columns = {
        **dict.fromkeys(["doc_id", "item_id", "vec_id"], [1, 2, 3]),
        **dict.fromkeys(["toxic", "grade"], [1, 1, 0]),
        "text": TEXTS,
        "embedding": [[1.0, 0.0], [1.0, 0.5], [0.0, 1.0]],
    }
    pq.write_table(pa.table(columns), tmp_path / "table.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    placeholders = {
        "table": tmp_path / "table.parquet",
        "ids": f"--tokenizer {tokenizer} --end-id 2",
    }

    def run_command(command: str) -> str:
        main([*command.format(**placeholders).split(), str(tmp_path / "out")])
        return str(tmp_path / "out")

    return run_command


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("toxicity {table} {table} --threshold 0", "predicted", [1, 1, 1]),
        ("quality {table} {table}", "selected", [True, True, False]),
        ("dedup-lines --min-docs 2 --min-length 5 {table}", "text", ["", *TEXTS[1:]]),
        ("dedup-passages --window 2 {table}", "n_removed", [0, 3, 0]),
        ("dedup-bytes --length 8 {table}", "kept", [b"", b"", b"black white"]),
        ("near-duplicates {table}", "component_id", [1, 1, 3]),
        ("contamination --shingle-words 3 {table} {table}", "doc_id", [1, 1, 2, 2, 3]),
        ("neighbours --k 1 {table} {table}", "vec_id", [2, 1, 2]),
        ("pack {ids} --window 4 {table}", "n_tokens", [4, 4, 3]),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_commands_apply_options_and_write_output(run, command, column, expected):
    result = pq.read_table(run(command))
    assert result.sort_by(result.column_names[0])[column].to_pylist() == expected


def test_tokenize_writes_token_files_and_refuses_to_overwrite(spark, run):
    tokens_df = read_token_files(spark, run("tokenize {ids} {table}")).orderBy("doc_id")
    assert [row.start for row in tokens_df.collect()] == [0, 4, 8]
    with pytest.raises(Exception, match="(?i)exists|already"):
        run("tokenize {ids} {table}")


def test_missing_path_argument_prints_usage(capsys):
    with pytest.raises(SystemExit):
        main(["contamination", "docs", "out"])
    assert "usage: wordprior.llm contamination" in capsys.readouterr().err
