"""Byte-level BPE that reuses the encoding of passages shared between documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks wherever it occurs. Spark counts all chunks, encodes each shared chunk once, and joins
its token ids to the documents that contain it. A document's token ids are the concatenated ids of
its chunks. Because a chunk boundary may fall inside a word, a growing window around each boundary
is re-encoded until the ids converge. Documents with no shared chunks are encoded without a shuffle.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    unflatten_lists,
    unflatten_strings,
    flatten_strings,
    flatten_lists,
    hash_strings,
    lengths_to_offsets,
    mix64,
)
from tillroll.llm.documents import (
    ROW_KEY_TYPE,
    join_results,
    select_one_per_key,
    row_key,
    split_by_bloom_filter,
    steps,
    materialise,
    make_temp_column_name,
    sanitised_text,
)
from tillroll.llm.tasks import PerWorker, add_columns, map_slices
from tillroll.llm.tokenizer import (
    REMAPPED_CODE_POINT_TO_BYTE,
    WordEncoder,
    find_split_points,
    is_byte_level,
    read_tokenizer,
)
from tillroll.operators.skew import balanced_join

# The rolling hash has a 32-byte window. About one position in 2**9 is a chunk boundary, provided
# it is at least 64 bytes after the previous one.
_WINDOW_BYTES = 32
_CUT_BITS = 9
_MIN_CHUNK_BYTES = 64


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Add token `ids` that match the tokenizer library's output without added special tokens.

    `reused_bytes` is the number of text bytes in shared chunks. If `decode` is set, the ids are
    also decoded into a `decoded` column in the same pass.

    Every row is returned, including duplicates, and texts are never truncated. A null or empty text
    has no token ids. Document ids may be null or duplicated. Empty input returns no rows.
    """
    encoder = PerWorker(
        docs.sparkSession, _ChunkEncoder, _load_byte_level_tokenizer(tokenizer_file)
    )
    encoded_chunks, chunk_refs = encode_shared_chunks(docs, tokenizer_file)
    temp_col = make_temp_column_name(docs)
    chunk_list = F.collect_list(F.struct("fingerprint", "ids")).alias(temp_col)
    chunks_by_doc = (
        balanced_join(chunk_refs, encoded_chunks, "fingerprint")
        .groupBy("key")
        .agg(chunk_list)
    )
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        docs, row_key(), chunk_refs.select("key")
    )
    docs_with_chunks = join_results(candidate_docs, chunks_by_doc, row_key(), "left")
    docs_with_chunks = docs_with_chunks.unionByName(
        unmatched_docs, allowMissingColumns=True
    )

    def encode(texts: pa.Array, chunks: pa.Array) -> tuple:
        ids, reused_bytes = encoder.get().encode(texts, *chunks.flatten().flatten())
        return (
            (ids, reused_bytes, _decode_tokens(ids, encoder.get().spellings))
            if decode
            else (ids, reused_bytes)
        )

    schema = "ids array<int>, reused_bytes bigint" + (
        ", decoded string" if decode else ""
    )
    return add_columns(docs_with_chunks, encode, schema, F.col(temp_col)).drop(temp_col)


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the `ids` column into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    decode_table = PerWorker(
        df.sparkSession, _build_decode_table, _load_byte_level_tokenizer(tokenizer_file)
    )

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_tokens(ids, decode_table.get())

    ids = F.coalesce(F.col("ids").cast("array<bigint>"), F.array())
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids))


def encode_shared_chunks(
    docs: DataFrame, tokenizer_file: str
) -> tuple[DataFrame, DataFrame]:
    """Encode the chunks that occur more than once.

    Return two DataFrames keyed by `fingerprint`: the token `ids` of each shared chunk, and the
    `key` of each row that contains it.
    """
    encoder = PerWorker(
        docs.sparkSession, WordEncoder, _load_byte_level_tokenizer(tokenizer_file)
    )
    schema = f"chunk string, fingerprint binary, key {ROW_KEY_TYPE}"
    chunks = map_slices(
        docs.select(sanitised_text(), row_key()), _split_into_chunks, schema
    )
    with steps() as step:
        chunk_refs = step(chunks.drop("chunk"))
        shared_fingerprints = step(
            chunk_refs.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        candidates, _ = split_by_bloom_filter(
            chunks.drop("key"), F.col("fingerprint"), shared_fingerprints
        )
        encoded_chunks = map_slices(
            select_one_per_key(candidates, shared_fingerprints, F.col("fingerprint")),
            lambda chunk, fingerprint: (fingerprint, encoder.get().encode(chunk)),
            "fingerprint binary, ids array<int>",
        )
        return (
            materialise(encoded_chunks),
            materialise(
                balanced_join(chunk_refs, shared_fingerprints, "fingerprint")
            ).distinct(),
        )


def find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk byte offsets: text boundaries and positions where the gear hash is small."""
    gear_table = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
    hashes, span = gear_table.take(data), 1
    while span < _WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    cut_points = np.flatnonzero(hashes < 2 ** (32 - _CUT_BITS))
    text_starts = offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    is_char_boundary = data[cut_points] & 0xC0 != 0x80
    cut_points = cut_points[
        is_char_boundary & (cut_points - text_starts >= _MIN_CHUNK_BYTES)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _MIN_CHUNK_BYTES], offsets
    )


class _ChunkEncoder:
    def __init__(self, definition: str):
        self.spellings = _build_decode_table(definition)
        self._token_bytes = pc.binary_length(self.spellings).to_numpy()
        self._words = WordEncoder(definition)

    def encode(
        self, texts: pa.Array, shared_fingerprints: pa.Array, shared_ids: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and the number of its bytes that are in shared chunks."""
        data, offsets = flatten_strings(texts)
        chunk_offsets = find_chunk_offsets(data, offsets)
        chunks = unflatten_strings(data, chunk_offsets)
        shared_idx = pc.index_in(
            _fingerprint_chunks(chunks), value_set=shared_fingerprints
        )
        is_shared = shared_idx.is_valid().to_numpy(zero_copy_only=False)
        ids = self._encode_in(shared_ids.take(shared_idx), chunks, ~is_shared)
        ids = self._repair(
            ids, data, offsets, joins=np.setdiff1d(chunk_offsets, offsets)
        )
        cumulative_reused = lengths_to_offsets(np.diff(chunk_offsets) * is_shared)[
            np.searchsorted(chunk_offsets, offsets)
        ]
        return self._cut_ids(ids, offsets), np.diff(cumulative_reused)

    def _repair(
        self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, joins: np.ndarray
    ) -> np.ndarray:
        """Re-encode a growing window around each chunk boundary in `joins` until the ids converge.

        Windows end at split points, which are token boundaries in any context, so the spliced ids
        are exact.
        """
        split_points = find_split_points(data, offsets)
        left = np.searchsorted(split_points, joins, "right") - 1
        right = np.searchsorted(split_points, joins)
        while True:
            starts = split_points.take(left, mode="clip")
            ends = split_points.take(right, mode="clip")
            boundaries = np.unique(np.concatenate([starts, ends, offsets]))
            n_started = np.searchsorted(starts, boundaries[:-1], "right")
            in_window = n_started > np.searchsorted(ends, boundaries[:-1], "right")
            new_ids = self._encode_in(
                self._cut_ids(ids, boundaries),
                unflatten_strings(data, boundaries),
                in_window,
            )
            if np.array_equal(new_ids, ids):
                return ids
            ids, left, right = new_ids, left - 1, right + 1

    def _encode_in(
        self, ids: pa.ListArray, segments: pa.Array, needs_encoding: np.ndarray
    ) -> np.ndarray:
        """Encode the selected segments and return the concatenated token ids of all segments."""
        selected = segments.filter(needs_encoding).dictionary_encode()
        source_idx = np.arange(len(segments))
        source_idx[needs_encoding] = len(segments) + selected.indices.to_numpy()
        encoded = self._words.encode(selected.dictionary)
        return flatten_lists(
            pa.concat_arrays([ids.cast(encoded.type), encoded]).take(source_idx)
        )[0]

    def _cut_ids(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.ListArray:
        token_offsets = lengths_to_offsets(self._token_bytes.take(ids))
        return unflatten_lists(ids, np.searchsorted(token_offsets, byte_offsets))


def _load_byte_level_tokenizer(path: str) -> str:
    definition = read_tokenizer(path)
    if not is_byte_level(definition):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _fingerprint_chunks(chunks: pa.Array) -> pa.BinaryArray:
    return pa.array(
        [hash_pair.tobytes() for hash_pair in hash_strings(chunks).T], pa.binary()
    )


def _split_into_chunks(texts: pa.Array, keys: pa.Array) -> tuple:
    data, offsets = flatten_strings(texts)
    chunk_offsets = find_chunk_offsets(data, offsets)
    chunks = unflatten_strings(data, chunk_offsets)
    return (
        chunks,
        _fingerprint_chunks(chunks),
        keys.take(np.searchsorted(offsets[1:], chunk_offsets[1:])),
    )


def _build_decode_table(definition: str) -> pa.BinaryArray:
    """Return the bytes of each token indexed by id, followed by an empty entry for unknown ids."""
    config = json.loads(definition)
    bytes_by_id = {
        token_id: token.translate(REMAPPED_CODE_POINT_TO_BYTE).encode(
            "latin-1", "replace"
        )
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
    )


def _decode_tokens(ids: pa.ListArray, decode_table: pa.BinaryArray) -> pa.StringArray:
    unknown_id = len(decode_table) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = decode_table.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    texts = pc.binary_join(
        unflatten_lists(tokens, lengths_to_offsets(ids.value_lengths().to_numpy())), b""
    )
    return pa.array(
        [text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string()
    )
