"""Write a corpus as seekable token id files, and read back all documents or a subset.

The output folder contains the token files (see :mod:`wordprior.llm.seekable`) and a Parquet
``manifest``, which is written last. Each task attempt uses unique file names and the manifest lists
only files from successful attempts, so retries never expose duplicate or partial output. Executors
access the folder through PyArrow, so it must be a shared mount or use a scheme PyArrow supports.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, spark_partition_id

from wordprior.llm.documents import attach, prepare_texts
from wordprior.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_budget
from wordprior.llm.seekable import FrameReader, FrameWriter
from wordprior.llm.tables import scratch_table
from wordprior.llm.tasks import Columns, map_partitions, iter_text_chunks
from wordprior.llm.tokenizer import ID_TYPE, Vocabulary
from wordprior.llm.word_table import BATCH_BYTES
from wordprior.sources.files import MetadataFolder

MANIFEST = "manifest"

_MAX_FILE_DOCS = 1 << 18
_TOKENS_PER_BATCH = 1 << 20
_MANIFEST_SCHEMA = (
    "file string, part int, first_doc_id long, n_tokens long, doc_ids array<long>"
)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, file_tokens: int = 1 << 27
) -> DataFrame:
    """Tokenize documents in ``doc_id`` order into files of up to roughly ``file_tokens`` tokens.

    A null or empty text is stored as just the end-of-document token; other malformed rows are
    handled as described in :mod:`wordprior.llm`. Raises ``FileExistsError`` if the folder already
    has a manifest. Returns the manifest: one row per ``file`` with its ``doc_ids``, ``n_tokens``
    and ``start`` offset in the global token stream.
    """
    spark = docs.sparkSession
    target = MetadataFolder(spark, folder)
    if target.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    sorted_docs = (
        prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", spark_partition_id())
    )
    write_partition = partial(
        _write_files, uri=target.uri, vocabulary=vocabulary, file_tokens=file_tokens
    )
    files = scratch_table(
        map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA), "token-files"
    )
    _with_token_offsets(files).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only the frames whose ``doc_id`` is in ``requested_ids``.

    Returns ``doc_id``, ``start`` (the document's offset in the global token stream), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers. A corrupt frame fails the job. Null or
    unknown requested ids are ignored, and duplicates produce a single row.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    if requested_ids is None:
        requests = manifest.select("file", "start")
    else:
        stored_docs = manifest.select(
            "file", "start", explode("doc_ids").alias("doc_id")
        )
        requests = (
            attach(stored_docs, requested_ids.select("doc_id"), "left_semi")
            .groupBy("file", "start")
            .agg(collect_list("doc_id").alias("doc_ids"))
        )
    return map_partitions(
        requests.repartition(max(manifest.count(), 1)),
        partial(_read_files, uri=MetadataFolder(spark, folder).uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _with_token_offsets(files: DataFrame) -> DataFrame:
    """Add each file's ``start``: its partition's token offset plus its offset in the partition."""
    partition_sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("first_doc_id")
    )
    start = col("before") + running_total - col("n_tokens")
    return files.join(
        partition_sizes.select("part", partition_offset.alias("before")), "part"
    ).select("file", "doc_ids", "n_tokens", start.alias("start"))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    vocabulary: Vocabulary,
    file_tokens: int,
) -> Iterator[Columns]:
    def iter_encoded_docs() -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in iter_text_chunks(batches, BATCH_BYTES):
            token_ids = vocabulary.encode(chunk["text"])
            partition_id = chunk["part"][0].as_py()
            for row_index, doc_id in enumerate(chunk["doc_id"].to_pylist()):
                yield partition_id, doc_id, token_ids[row_index]

    fs, path = _resolve_file_system(uri)
    fs.create_dir(path)
    encoded_docs = iter_encoded_docs()
    for first_doc in encoded_docs:
        partition_id = first_doc[0]
        file_name = f"tokens-{partition_id:05d}-{uuid.uuid4().hex}.zst"
        doc_ids = []
        n_tokens = 0
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as file:
            writer = FrameWriter(
                file, id_bytes=2 if vocabulary.largest_id < 1 << 16 else 4
            )
            for _, doc_id, token_ids in chain([first_doc], encoded_docs):
                writer.add(doc_id, token_ids)
                doc_ids.append(doc_id)
                n_tokens += len(token_ids)
                if n_tokens >= file_tokens or len(doc_ids) == _MAX_FILE_DOCS:
                    break
            writer.finish()
        yield [file_name], [partition_id], doc_ids[:1], [n_tokens], [doc_ids]


def _read_files(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[Columns]:
    fs, path = _resolve_file_system(uri)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{request['file']}") as file:
            reader = FrameReader(file)
            starts = request["start"] + lengths_to_offsets(reader.n_tokens)
            requested_frames = np.flatnonzero(
                np.isin(reader.doc_ids, request.get("doc_ids", reader.doc_ids))
            )
            for batch_slice in slice_by_budget(
                reader.n_tokens[requested_frames], _TOKENS_PER_BATCH
            ):
                frames = requested_frames[batch_slice]
                lengths = reader.n_tokens[frames]
                token_ids = np.concatenate(
                    [reader.read(frame) for frame in frames], dtype=ID_TYPE
                )
                packed = RaggedArray(token_ids, lengths_to_offsets(lengths)).to_binary()
                yield reader.doc_ids[frames], starts[frames], lengths, packed
