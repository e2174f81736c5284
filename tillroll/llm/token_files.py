"""Read and write a tokenised corpus as compact binary files, ordered by document id.

`<folder>/blocks` holds the data files. Each is self-contained and stores whole documents:

    header      "TOKPFOR1", range partition u32, file number in it u32, n_documents u64, n_tokens u64
    documents   per document: doc_id i64, null id flag u8, n_tokens u32
    ids         patched frame-of-reference blocks; see `token_blocks`
    end         a line feed

`<folder>/manifest` is a Parquet table that maps each `file` to its global token offset, `start`. It
is written last. Each data file is written as a single row by Spark's text writer, which passes bytes
through unchanged. Spark's commit protocol therefore applies on any file system, and a task that
runs twice does not produce duplicate files.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)
from tillroll.llm.documents import steps, sanitised_text
from tillroll.llm.tasks import PerWorker
from tillroll.llm.token_blocks import PackedIds, pack_ids
from tillroll.llm.tokenizer import WordEncoder, read_tokenizer

_MAGIC = b"TOKPFOR1"
_HEADER = np.dtype(
    [
        ("magic", "S8"),
        ("range", "<u4"),
        ("number", "<u4"),
        ("n_docs", "<u8"),
        ("n_tokens", "<u8"),
    ]
)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_UNPACK_BATCH_TOKENS = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 2**22,
) -> None:
    """Tokenise each full text, append `end_id`, and write the ids to a folder with no prior output.

    Documents are sorted by id, nulls last. Rows with duplicate ids are all written, ordered by text
    hash. A null or empty text is encoded as just `end_id`. Other columns are ignored, and empty
    input produces a folder that reads back as no rows.
    """
    spark = docs.sparkSession
    encoder = PerWorker(spark, WordEncoder, read_tokenizer(tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_encoded_chunks(batches, encoder, end_id, tokens_per_file)
        for file_number, file_chunks in groupby(chunks, itemgetter(0)):
            yield pa.record_batch(
                {
                    "content": [
                        _serialize_token_file(file_number, file_chunks, percentile)
                    ]
                }
            )

    # The last sort key spreads duplicate rows across range partitions without changing the order.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    files = (
        docs.select(F.col("doc_id").cast("bigint"), sanitised_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, "content binary")
    )
    writer = files.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{folder}/blocks", compression="none", lineSep="\n")
    _write_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    The ids are an array or, with `as_bytes`, concatenated little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                yield from _iter_document_batches(
                    TokenFile(content.as_buffer()), start, as_bytes
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    files = (
        _read_binary_files(spark, folder)
        .join(manifest, "file")
        .select("content", "start")
    )
    ids_type = "binary" if as_bytes else "array<bigint>"
    return files.mapInArrow(
        unpack, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


class TokenFile:
    """A parsed token file with its `documents`, their start `offsets` and the packed `ids`."""

    def __init__(self, content: bytes | memoryview):
        n_docs = int(_parse_headers(content, 1)["n_docs"][0])
        self.documents = np.frombuffer(content, _DOCUMENT, n_docs, _HEADER.itemsize)
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])
        self.ids = PackedIds(
            memoryview(content)[_HEADER.itemsize + self.documents.nbytes :]
        )


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: PerWorker,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (file number, document records, token ids) for each chunk of consecutive documents."""
    token_offset = 0
    for rows in (
        batch[span] for batch in batches for span in slice_by_text_bytes(batch["text"])
    ):
        ids, offsets = flatten_lists(encoder.get().encode(rows["text"]))
        ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        columns = (
            rows["doc_id"].fill_null(0),
            rows["doc_id"].is_null(),
            np.diff(offsets),
        )
        documents = np.rec.fromarrays(columns, _DOCUMENT)
        file_numbers, first_rows = np.unique(
            (token_offset + offsets[:-1]) // tokens_per_file, return_index=True
        )
        yield from zip(
            file_numbers,
            np.split(documents, first_rows[1:]),
            np.split(ids, offsets[first_rows[1:]]),
        )
        token_offset += len(ids)


def _serialize_token_file(
    file_number: int, chunks: Iterator[tuple], percentile: float
) -> bytes:
    documents, ids = map(np.concatenate, zip(*[chunk[1:] for chunk in chunks]))
    header = (
        _MAGIC,
        TaskContext.get().partitionId(),
        file_number,
        len(documents),
        len(ids),
    )
    return (
        np.array(header, _HEADER).tobytes()
        + documents.tobytes()
        + pack_ids(ids, percentile)
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{folder}/blocks").filter("length > 0")
    )
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _write_manifest(spark: SparkSession, folder: str) -> None:
    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = _parse_headers(b"".join(batch["content"].to_pylist()), len(batch))
            fields = {
                name: headers[name].astype(np.int64) for name in _HEADER.names[1:]
            }
            yield pa.record_batch({"file": batch["file"], **fields})

    raw_headers = _read_binary_files(spark, folder).withColumn(
        "content", F.substring("content", 1, _HEADER.itemsize)
    )
    schema = ", ".join(
        ["file string", *[f"{name} bigint" for name in _HEADER.names[1:]]]
    )
    with steps() as step:
        files = step(raw_headers.mapInArrow(extract_metadata, schema))
        # The unpartitioned window is safe because it only sees one row per write task.
        token_sum = F.sum("n_tokens")
        range_start = F.sum(token_sum).over(Window.orderBy("range")) - token_sum
        ranges = files.groupBy("range").agg(range_start.alias("range_start"))
        end = token_sum.over(Window.partitionBy("range").orderBy("number")) + F.col(
            "range_start"
        )
        manifest = files.join(F.broadcast(ranges), "range").select(
            "file", (end - F.col("n_tokens")).alias("start"), "n_docs", "n_tokens"
        )
        manifest.write.parquet(f"{folder}/manifest")


def _parse_headers(content: bytes | memoryview, count: int) -> np.ndarray:
    headers = np.frombuffer(content, _HEADER, count)
    if (headers["magic"] != _MAGIC).any():
        raise ValueError("not a token file")
    return headers


def _iter_document_batches(
    file: TokenFile, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for span in slice_by_size(file.documents["n_tokens"], _UNPACK_BATCH_TOKENS):
        documents = file.documents[span]
        offsets = file.offsets[span.start : span.stop + 1]
        values, batch_offsets = (
            file.ids.read(int(offsets[0]), int(offsets[-1])),
            offsets - offsets[0],
        )
        if as_bytes:
            ids = pa.array(
                [tokens.tobytes() for tokens in np.split(values, batch_offsets[1:-1])],
                pa.binary(),
            )
        else:
            ids = unflatten_lists(values.astype(np.int64), batch_offsets)
        doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["no_id"].copy())
        columns = doc_ids, start + offsets[:-1], np.diff(offsets), ids
        yield pa.record_batch(
            list(columns), names=["doc_id", "start", "n_tokens", "ids"]
        )
