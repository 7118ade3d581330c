import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from wordprior.llm import queries
from wordprior.llm.seekable import CorruptTokenFileError, FrameReader, FrameWriter
from wordprior.llm.token_files import read_token_files, write_token_files
from wordprior.llm.tokenizer import Vocabulary

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x7f\x85\u00a0\u0301'sSaéΣİ1.,中😀",
    "<|endoftext|>",
    "the",
    "'ll",
]


def stream(texts: dict, encode) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = encode(text)
        rows.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return rows


def read(spark, directory, doc_ids_df=None) -> list[tuple]:
    return sorted(
        map(tuple, read_token_files(spark, str(directory), doc_ids_df).collect())
    )


def make_small_token_file(id_bytes: int = 2) -> bytes:
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, id_bytes)
    for doc_id in (-5, 7, 9):
        writer.add(doc_id, np.arange(20) + 256**id_bytes - 30 + doc_id)
    writer.finish()
    return buffer.getvalue()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_by_word_equals_encoding_whole_texts(vocabulary, encode, texts):
    token_ids = vocabulary.encode(pa.array(texts))
    assert [token_ids[row].tolist() for row in range(len(texts))] == list(
        map(encode, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a b  c\n d"
    token_ids = Vocabulary.load(spark, path, 50256).encode(pa.array([text]))
    assert token_ids[0].tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_file_is_valid_zstandard(id_bytes):
    content = make_small_token_file(id_bytes)
    reader = FrameReader(io.BytesIO(content))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert reader.doc_ids.tolist() == [-5, 7, 9]
    assert reader.read(1)[0] == 256**id_bytes - 23
    assert decompressed == b"".join(reader.read(frame).tobytes() for frame in range(3))
    assert content[-9:] == bytes.fromhex("04000000 80 b1ea928f")


def test_corruption_is_detected_and_other_frames_stay_readable():
    # The file is corrupted on purpose.
    content = bytearray(make_small_token_file())
    content[20] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert len(reader.read(2)) == 20
    with pytest.raises(CorruptTokenFileError, match="document -5"):
        reader.read(0)
    content[-75] ^= 1
    for corrupt_content in (content, make_small_token_file()[:-1], b""):
        with pytest.raises(CorruptTokenFileError):
            FrameReader(io.BytesIO(corrupt_content))


def test_edge_case_rows_round_trip_and_lookups_skip_unrelated_files(
    spark, tmp_path, vocabulary, encode
):
    output_dir = tmp_path / "token files"
    rows = corpora.edge_case_rows()
    docs = corpora.table(spark, rows)
    manifest = write_token_files(
        docs, str(output_dir), vocabulary, file_tokens=500
    ).collect()
    expected = stream(corpora.expected_texts_by_id(rows), encode)
    (output_dir / "tokens-00000-left-by-a-lost-executor.zst").write_bytes(
        b"half a frame"
    )
    assert len(manifest) > 4
    assert read(spark, output_dir) == expected

    for entry in manifest:
        if not {1, 11} & set(entry.doc_ids):
            (output_dir / entry.file).write_bytes(b"")
    doc_ids_df = spark.createDataFrame(
        [(1,), (11,), (11,), (None,), (404,)], "doc_id long"
    )
    assert read(spark, output_dir, doc_ids_df) == [
        row for row in expected if row[0] in (1, 11)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), vocabulary)


def test_empty_table(spark, tmp_path, vocabulary):
    write_token_files(corpora.table(spark, []), str(tmp_path), vocabulary)
    assert read(spark, tmp_path) == []


def test_report_matches_the_tokenizer(spark, warehouse, warehouse_texts, encode):
    assert sorted(map(tuple, queries.token_files(spark, warehouse).collect())) == [
        (*row[:3], zlib.crc32(row[3])) for row in stream(warehouse_texts, encode)
    ]
