"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded only once.

The supported tokenizers pre-tokenize text with a regex before applying BPE merges. A *split point*
is a position where that regex always splits, regardless of the surrounding context. Encoding the
segments between split points independently therefore yields the same token IDs as the full text.
"""

import json
import os
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    unflatten_lists,
    unflatten_strings,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    slice_by_text_bytes,
)

_CACHE_BYTES = 2**26
_ENCODE_BATCH_BYTES = 2**20

# Normalisers and pre-tokenizer used by lowercase BPE vocabularies with an end-of-word suffix.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Matches words that every supported tokenizer passes to its model unsplit, at most lowercased.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# Byte-level vocabularies map these bytes to themselves and the rest to code points from 256 up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
REMAPPED_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE), start=256)
)


def read_tokenizer(path: str) -> str:
    """Load a tokenizer, disable truncation and padding, and serialise it to JSON for tasks."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def is_byte_level(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE that respects split points."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        _is_plain_bpe(config)
        and config["normalizer"] is None
        and _is_byte_level_pre_tokenizer(pre_tokenizer)
        and pre_tokenizer["use_regex"]
        and not config["model"]["end_of_word_suffix"]
        and not config["model"]["continuing_subword_prefix"]
    )


def find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all split points in flattened texts, including text boundaries."""
    # Lookup tables indexed by byte pair: whether to split before the pair or between its bytes.
    split_before, split_between = np.zeros((2, 256, 256), bool)
    split_before[ord(" "), np.setdiff1d(np.arange(256), _WHITESPACE_LEAD_BYTES)] = True
    split_between[ord("!") : ord("~") + 1, list(b" \n")] = True
    split_between[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True

    byte_pairs = ((data[:-1].astype(np.uint16) << 8) | data[1:]).astype(np.intp)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = split_before.take(byte_pairs)
    is_split_point[1:-1] |= split_between.take(byte_pairs)
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


class WordEncoder:
    """Encoder with a bounded word cache; matches `tokenizers` with `add_special_tokens=False`.

    Falls back to encoding whole texts if the tokenizer is not known to respect split points.
    """

    def __init__(self, tokenizer_json: str):
        # Each Spark task gets one core, so stop the library from starting a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._is_word_level = _is_word_level(tokenizer_json)
        self._has_anchors = self._is_word_level or is_byte_level(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        if not self._has_anchors:
            return self._ask_library(texts)
        data, offsets = flatten_strings(texts)
        split_points = find_split_points(data, offsets)
        words = unflatten_strings(data, split_points).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._recall(words.dictionary).take(words.indices)
        )
        return unflatten_lists(
            ids, word_offsets[np.searchsorted(split_points, offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token IDs for distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to be cached first.
        """
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        hits = pc.index_in(self._words, value_set=words)
        slots = np.full(len(words), -1)
        slots[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        if len(new := np.flatnonzero(slots < 0)):
            is_plain = np.asarray(
                pc.match_substring_regex(words.take(new), _PLAIN_WORD)
            )
            plain_words = words.take(new[is_plain])
            other_words = words.take(new[~is_plain])
            slots[np.append(new[is_plain], new[~is_plain])] = len(
                self._ids
            ) + np.arange(len(new))
            new_ids = self._ask_model(plain_words), self._ask_library(other_words)
            self._words = pa.concat_arrays([self._words, plain_words, other_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
            # Otherwise Arrow's pool retains the memory of every previous copy of the cache.
            pa.default_memory_pool().release_unused()
        return self._ids.take(slots)

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the BPE model.

        Skips normalisation and pre-tokenization, which would dominate the runtime.
        """
        if self._is_word_level:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        data, offsets = flatten_strings(words)
        alphabet = np.arange(256, dtype="<u2")
        alphabet[list(REMAPPED_CODE_POINT_TO_BYTE.values())] = list(
            REMAPPED_CODE_POINT_TO_BYTE
        )
        byte_level_text = alphabet.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return unflatten_lists(np.array(ids, np.int32), np.array(id_offsets))

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for batch_slice in slice_by_text_bytes(texts, _ENCODE_BATCH_BYTES):
            batch = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values = np.fromiter(chain.from_iterable(ids), np.int32)
            chunks.append(
                unflatten_lists(values, lengths_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(chunks)


def _is_word_level(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        _is_plain_bpe(config)
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and pre_tokenizers[:-1] == [_WORD_SPLIT]
        and _is_byte_level_pre_tokenizer(pre_tokenizers[-1])
    )


def _is_byte_level_pre_tokenizer(pre_tokenizer: dict) -> bool:
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the model is BPE without dropout and no added token spans a split point."""
    for token in config["added_tokens"]:
        uses_context = any(
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        )
        content = token["content"]
        if (
            uses_context
            or len(find_split_points(*flatten_strings(pa.array([content])))) > 2
        ):
            return False
    return config["model"]["type"] == "BPE" and not config["model"]["dropout"]
