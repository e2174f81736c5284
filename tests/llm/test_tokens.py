"""Tests for the cached encoder, BPE chunk reuse and token files against `tokenizers`."""

import hashlib
import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
)
from tillroll.llm import bpe
from tillroll.llm.arrays import unflatten_strings, flatten_strings
from tillroll.llm.bpe import (
    find_chunk_offsets,
    decode_ids,
    encode_documents,
    encode_shared_chunks,
)
from tillroll.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_digests,
    read_table,
    token_file_digests,
    tokenizer_path,
)
from tillroll.llm.token_blocks import BLOCK_IDS, PackedIds, pack_ids
from tillroll.llm.token_files import TokenFile, read_token_files, write_token_files
from tillroll.llm.tokenizer import WordEncoder, read_tokenizer
from tillroll.operators.frames import create_small_dataframe

# Synthetic fragments that exercise tokenizer split boundaries.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000.,!'=<\u0338\u0301aZé1漢Σİ🎉",
    *["  ", "'s", "'ll", "the", "ing", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def word_encoder(name):
    return WordEncoder(read_tokenizer(tokenizer_path(name)))


@cache
def chunk_encoder():
    return bpe._ChunkEncoder(read_tokenizer(tokenizer_path(BYTE_TOKENIZER)))


def get_reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = word_encoder(name).encode(pa.array(texts)).to_pylist()
    assert encoded == [get_reference_token_ids(name, text) for text in texts]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("tillroll.llm.tokenizer._CACHE_BYTES", 500)
    for text in (generate_text(seed, 200) for seed in range(5)):
        encoded = word_encoder(WORD_TOKENIZER).encode(pa.array([text]))
        assert encoded.to_pylist() == [get_reference_token_ids(WORD_TOKENIZER, text)]


def test_falls_back_to_full_text_encoding_without_known_split_points():
    config = json.loads(read_tokenizer(tokenizer_path(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "First, then.\nLast!"
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert WordEncoder(tokenizer_json).encode(pa.array([text])).to_pylist() == [
        expected
    ]


@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_encoding_is_independent_of_chunk_boundaries(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "_CUT_BITS", 2)
        patch.setattr(bpe, "_MIN_CHUNK_BYTES", 1)
        empty_shared_chunks = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        encoded, _ = chunk_encoder().encode(pa.array(texts), *empty_shared_chunks)
    assert encoded.to_pylist() == [
        get_reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]


def test_chunking_is_independent_of_passage_offset():
    def split_into_chunks(text):
        data, offsets = flatten_strings(pa.array([text]))
        return unflatten_strings(data, find_chunk_offsets(data, offsets)).to_pylist()

    passage = generate_text(1, 3_000, "cc")
    chunks = split_into_chunks(passage)
    assert len(chunks) > 20 and set(chunks[2:-1]) <= set(
        split_into_chunks(f"{generate_text(2, 77)} {passage} end")
    )


def test_bpe_digests_match_reference_tokenizer(spark, corpus):
    expected = []
    for row in read_table(spark, corpus, "documents").collect():
        ids = get_reference_token_ids(BYTE_TOKENIZER, row.text)
        decoded = library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert to_sorted_tuples(
        bpe_digests(spark, corpus).drop("reused_bytes")
    ) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_shared_passage_encoding_is_reused_across_documents(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("tillroll.llm.documents._FILTER_WORDS", filter_words)
    passage = generate_text(999, 2_000)
    texts = [
        f"{generate_text(n, 50 + n)} {passage * (n % 2)} {generate_text(200 + n, 9)}"
        for n in range(80)
    ]
    docs = documents(spark, enumerate(texts))
    rows = (
        encode_documents(docs, tokenizer_path(BYTE_TOKENIZER)).sort("doc_id").collect()
    )
    assert [row.ids for row in rows] == [
        get_reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]
    assert {row.reused_bytes for row in rows[::2]} == {0}
    assert min(row.reused_bytes for row in rows[1::2]) > 0.8 * len(passage)


def test_each_shared_chunk_is_encoded_once(spark):
    docs = documents(
        spark, [*enumerate([generate_text(1, 900)] * 5), (9, generate_text(2, 900))]
    )
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded_df, occurrences_df = encode_shared_chunks(docs, path)
    chunks = [row.decoded for row in decode_ids(encoded_df, path).collect()]
    assert sum(map(len, chunks)) == len(generate_text(1, 900))
    assert occurrences_df.count() == 5 * encoded_df.count()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    # Use random IDs, which often decode to invalid UTF-8, plus one out-of-vocabulary ID.
    id_lists = np.random.default_rng(0).integers(300, size=(50, 20)).tolist()
    id_lists += [[50256, 99_999, 13], [], None, [13, None]]
    ids_df = create_small_dataframe(spark, zip(id_lists), "ids array<int>")
    for row in decode_ids(ids_df, tokenizer_path(BYTE_TOKENIZER)).collect():
        ids = [token_id for token_id in row.ids or [] if token_id is not None]
        assert row.decoded == library(BYTE_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )


def test_chunk_reuse_rejects_lossy_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(no_docs, tokenizer_path(WORD_TOKENIZER))


@settings(deadline=None, database=None)
@given(
    values=st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), max_size=20),
    length=st.integers(0, 3 * BLOCK_IDS),
    percentile=st.sampled_from([0, 50, 90, 100]),
    data=st.data(),
)
def test_packed_ids_round_trip_for_any_range(values, length, percentile, data):
    ids = np.resize(np.array(values, np.uint32), length)
    packed = PackedIds(pack_ids(ids, percentile))
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, length)] * 2)))
    assert packed.read(0, len(packed)).tolist() == ids.tolist()
    assert packed.read(start, stop).tolist() == ids[start:stop].tolist()


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    ids = 40_000 + np.arange(300 * BLOCK_IDS) % 8
    ids[3::64] = 2**31
    packed = pack_ids(ids)
    index = PackedIds(packed).index
    assert set(index["width"][:-1]) == {3} and set(index["minimum"][:-1]) == {40_000}
    assert set(np.diff(index["exception"])) == {4}
    assert len(packed) < len(pack_ids(ids, percentile=100)) / 6
    assert np.array_equal(PackedIds(packed).read(0, len(ids)), ids)


def test_token_file_digests_match_reference_tokenizer(spark, corpus):
    docs = read_table(spark, corpus, "documents").fillna({"text": ""})
    rows = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).collect()
    id_arrays = [
        np.array([*get_reference_token_ids(WORD_TOKENIZER, row.text), 1], "<u4")
        for row in rows
    ]
    offsets = accumulate(map(len, id_arrays), initial=0)
    expected = [
        (r.doc_id, offset, len(ids), zlib.crc32(ids))
        for r, offset, ids in zip(rows, offsets, id_arrays)
    ]
    assert to_sorted_tuples(token_file_digests(spark, corpus)) == to_sorted_tuples(
        expected
    )


def test_small_token_files_form_contiguous_sequence_readable_without_spark(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *[generate_text(seed, 5 * seed) for seed in range(40)]]
    output_dir = tmp_path / "tokens"
    docs = documents(spark, reversed(list(enumerate(texts))))
    write_token_files(
        docs, output_dir, tokenizer_path(BYTE_TOKENIZER), 2**32 - 1, tokens_per_file=500
    )
    expected = [
        [*get_reference_token_ids(BYTE_TOKENIZER, text), 2**32 - 1] for text in texts
    ]
    assert [
        row.ids for row in read_token_files(spark, output_dir).sort("start").collect()
    ] == expected

    sequence = []
    manifest = spark.read.parquet(f"{output_dir}/manifest").sort("start").collect()
    for entry in manifest:
        assert entry.start == len(sequence)
        ids = TokenFile((output_dir / "blocks" / entry.file).read_bytes()).ids
        sequence += ids.read(0, len(ids)).tolist()
    assert len(manifest) > 12 and sequence == sum(expected, [])


def test_token_file_rejects_invalid_bytes():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(bytes(100))


def test_empty_input_returns_no_tokens(spark, no_docs, tmp_path):
    assert encode_documents(no_docs, tokenizer_path(BYTE_TOKENIZER)).collect() == []
    write_token_files(no_docs, tmp_path, tokenizer_path(WORD_TOKENIZER), end_id=1)
    assert read_token_files(spark, tmp_path).collect() == []
