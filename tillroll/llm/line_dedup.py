"""Cross-document line deduplication using a sharded minimal perfect hash index.

Lines are hashed to 128 bits and counted across the corpus. The distinct hashes of repeated lines
are partitioned into shards. In each shard, a perfect hash function indexes three flat arrays:
fingerprints, document counts and minimum document ids. Each line is looked up in those arrays, and
a fingerprint mismatch means it is not a duplicate. No join on lines is needed.

An index within the size limit is broadcast, so no text is shuffled. For a larger index, the probes
are shuffled by shard, and each shard is replicated across as many tasks as its probes require.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    hash_strings,
    lengths_to_offsets,
)
from tillroll.llm.documents import (
    ROW_KEY_TYPE,
    join_results,
    row_key,
    materialise,
    sanitised_text,
)
from tillroll.llm.perfect_hash import PerfectHash
from tillroll.llm.tasks import PerWorker, add_columns, map_slices
from tillroll.operators.skew import balanced_join

MAX_BROADCAST_BYTES = 2**26

# NumPy dtypes of a shard's arrays, which are stored as binary columns.
_SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "level_words": "<u4",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
_BYTES_PER_LINE = 21
_PROBES_PER_TASK = 2**19
_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineIndex:
    """Sharded document frequency index for lines with at least `min_chars` characters."""

    # One row per non-empty shard, containing its `shard` id and serialised arrays.
    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    shard_lines: int = 2**18,
) -> LineIndex:
    """Build an index of the lines that appear in at least `min_documents` documents.

    With `min_documents=1`, every distinct line is indexed. This gives the same results on the same
    corpus, and allows all of its lines to be removed from another corpus.
    """
    hashes_df = map_slices(
        docs.select(sanitised_text(), _non_null_doc_id()),
        partial(_hash_lines, min_chars=min_chars),
        "hash bigint, fingerprint bigint, line int, document bigint",
    )
    repeated_df = materialise(
        hashes_df.drop("line")
        .distinct()
        .groupBy("hash", "fingerprint")
        .agg(F.count("*").alias("documents"), F.min("document").alias("owner"))
        .filter(F.col("documents") >= min_documents)
    )
    n_lines = repeated_df.count()
    n_shards = max(1, ceil(n_lines / shard_lines))
    schema = ", ".join(
        ["shard int", *[f"{name} binary" for name in _SHARD_ARRAY_DTYPES]]
    )
    by_shard = repeated_df.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
    shards_df = materialise(by_shard.applyInArrow(_build_shard, schema))
    return LineIndex(shards_df, n_shards, n_lines, min_chars)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line whose document
    frequency in `index` is at least `min_documents` is kept only in the document with the smallest
    id. The index is built from `docs` if none is provided.

    All rows are preserved. A null or empty text counts as one empty line, and a text with all its
    lines removed becomes empty. Rows with the same id count as one document. Rows with a null id
    also count as one document, which sorts last. Empty input produces empty output.
    """
    index = index or build_line_index(docs)
    if index.n_lines * _BYTES_PER_LINE <= max_broadcast_bytes:
        return _probe_with_broadcast(docs, index, min_documents)
    return _probe_with_shuffle(docs, index, min_documents)


def _non_null_doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias(
        "document"
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod("hash", n_shards).cast("int")


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = PerWorker(docs.sparkSession, _load_shards, index.shards.toArrow())
    n_shards = index.n_shards
    min_chars = index.min_chars

    def deduplicate_batch(texts: pa.Array, documents: pa.Array) -> tuple:
        batch = _LineBatch(texts)
        line_indices, keys = batch.keys(min_chars)
        documents = documents.to_numpy()[batch.rows[line_indices]]
        shard_ids = keys[0].view(np.int64) % n_shards
        drop_mask = np.zeros(len(line_indices), bool)
        for shard_id, shard in shards.get().items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                keys[:, in_shard], documents[in_shard], min_documents
            )
        return batch.without(line_indices[drop_mask])

    return add_columns(docs, deduplicate_batch, _RESULT_SCHEMA, _non_null_doc_id())


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    probes_df = materialise(
        map_slices(
            docs.select(sanitised_text(), _non_null_doc_id(), row_key()),
            partial(_hash_lines, min_chars=index.min_chars),
            f"hash bigint, fingerprint bigint, line int, document bigint, key {ROW_KEY_TYPE}",
        )
    ).withColumn("shard", _shard_id(index.n_shards))
    n_salts = F.ceil(F.count("*") / _PROBES_PER_TASK).cast("int").alias("lanes")
    salt_counts_df = materialise(probes_df.groupBy("shard").agg(n_salts))
    salted_probes_df = (
        probes_df.withColumn("draw", F.hash("key", "line", F.spark_partition_id()))
        .transform(balanced_join, salt_counts_df, "shard")
        .withColumn("lane", F.pmod("draw", "lanes"))
        .drop("draw", "lanes")
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicas_df = (
        index.shards.join(salt_counts_df, "shard")
        .withColumn("lane", salts)
        .drop("lanes")
    )

    def find_duplicates(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for shard in _load_shards(shard_table).values():
            drop_mask = shard.drops(
                _extract_line_keys(probes), probes["document"].to_numpy(), min_documents
            )
        return probes.select(["key", "line"]).filter(drop_mask)

    duplicates_df = (
        salted_probes_df.groupBy("shard", "lane")
        .cogroup(replicas_df.groupBy("shard", "lane"))
        .applyInArrow(find_duplicates, probes_df.select("key", "line").schema)
        .groupBy("key")
        .agg(F.collect_set("line").alias("n_dropped"))
    )
    joined_df = join_results(docs, materialise(duplicates_df), row_key(), "left")
    return add_columns(
        joined_df, _remove_lines, _RESULT_SCHEMA, F.coalesce("n_dropped", F.array())
    )


class _LineBatch:
    """The flattened lines of a batch of texts, with the parent row index of each line."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.offsets = line_lists.offsets.to_numpy()
        self.rows = pc.list_parent_indices(line_lists).to_numpy()

    def keys(self, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and hashes of normalised lines with at least `min_chars` characters."""
        normalised = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        line_indices = np.flatnonzero(
            pc.utf8_length(normalised).to_numpy() >= min_chars
        )
        return line_indices, hash_strings(normalised.take(line_indices))

    def without(self, dropped: np.ndarray) -> tuple:
        """Remove the lines at the given indices and return `text`, `n_lines` and `n_dropped`."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[dropped] = False
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        texts = pc.binary_join(
            unflatten_lists(self.lines.filter(keep_mask), offsets), "\n"
        )
        return texts, np.diff(self.offsets), np.diff(self.offsets - offsets)


class _IndexShard:
    def __init__(self, row: dict[str, bytes]):
        self._arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        }
        self._function = PerfectHash(self._arrays["words"], self._arrays["level_words"])

    def drops(
        self, keys: np.ndarray, documents: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line key, document) pairs to drop as duplicates."""
        slots = self._function.slots(keys)
        return (
            (self._arrays["fingerprints"][slots] == keys[1])
            & (self._arrays["counts"][slots] >= min_documents)
            & (self._arrays["owners"][slots] != documents)
        )


def _load_shards(shards: pa.Table) -> dict[int, _IndexShard]:
    return {row["shard"]: _IndexShard(row) for row in shards.to_pylist()}


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_line_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "words": perfect_hash.words,
        "level_words": perfect_hash.level_words,
        "fingerprints": keys[1][slot_order],
        "counts": np.minimum(lines["documents"].to_numpy(), 2**32 - 1)[slot_order],
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **packed})


def _extract_line_keys(lines: pa.Table) -> np.ndarray:
    return np.stack([lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()]).view(
        np.uint64
    )


def _hash_lines(texts: pa.Array, *carried: pa.Array, min_chars: int) -> tuple:
    batch = _LineBatch(texts)
    line_indices, keys = batch.keys(min_chars)
    row_indices = batch.rows[line_indices]
    line_numbers = line_indices - batch.offsets[row_indices]
    return (
        *keys.view(np.int64),
        line_numbers,
        *[column.take(row_indices) for column in carried],
    )


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> tuple:
    batch = _LineBatch(texts)
    line_numbers, offsets = flatten_lists(dropped)
    return batch.without(line_numbers + np.repeat(batch.offsets[:-1], np.diff(offsets)))
