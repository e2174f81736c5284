"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each gets a content id
(`name`): the row id of its first occurrence. Adjacent ids are then paired and assigned new ids in
the same way, until each text has a single id. Ids come from comparing contents, so two texts share
one only if they are equal. No sort key is longer than a block, and each level halves the row count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    Step,
    id_sort_key,
    select_one_per_key,
    steps,
    materialise,
    sanitised_text,
)
from tillroll.operators.frames import union_all
from tillroll.operators.skew import balanced_join

BLOCK_BYTES = 2048

# Matches every run of ASCII whitespace except a single space, which is already normalised.
_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_BLOCK_SCHEMA = (
    "doc_id: bigint, digest: binary, position: int, width: int, place: bigint"
)
_RUN_SCHEMA = f"name bigint, edge binary, blocks array<struct<{_BLOCK_SCHEMA}>>"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space;
    null is treated as empty. Exactly one row per group is kept: one with the smallest id, nulls
    last. Duplicate rows are counted and returned individually. Empty input returns no rows, and
    other columns are ignored.
    """
    identities = _assign_text_identities(docs, block_bytes).withColumn(
        "rank", id_sort_key(F.col("doc_id"), "place")
    )
    groups = identities.groupBy("identity").agg(
        F.min("rank").alias("first"), F.count("*").alias("group_size")
    )
    return balanced_join(identities, materialise(groups), "identity").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("first.place") == F.col("place")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, unchanged and with all their columns."""
    canonical_docs = find_exact_duplicates(docs, block_bytes).filter("kept")
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    join_key = F.struct(doc_id, F.sha2(_normalised_text(), 256).alias("text_sha256"))
    return select_one_per_key(
        docs, canonical_docs.select(F.struct("doc_id", "text_sha256")), join_key
    )


def _normalised_text() -> Column:
    return F.regexp_replace(sanitised_text(), _WHITE_SPACE, " ").cast("binary")


def _assign_text_identities(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each row a unique row id (`place`) and a text `identity`: a level and a content id."""
    with steps() as step:
        levels = [_assign_content_ids(_split_into_blocks(docs, block_bytes), step)]
        max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(
                _assign_content_ids(
                    _pair_adjacent_blocks(levels[-1].filter("width > 1")), step
                )
            )

        root_blocks = union_all(
            blocks.filter("width = 1").withColumn(
                "identity", F.concat_ws("/", F.lit(level), "name")
            )
            for level, blocks in enumerate(levels)
        )
        # The digest only distinguishes texts that share a `doc_id`. It never makes two documents equal.
        join_key = F.struct("doc_id", "digest").alias("key")
        identities = step(root_blocks.select(join_key, "identity").distinct())
        row_ids = levels[0].filter("position = 0").select(join_key, "place")
        return materialise(
            row_ids.join(identities, "key").select("key.*", "place", "identity")
        )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into blocks with `content`, `position` and the text's block count, `width`."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), _normalised_text().alias("bytes")
    )
    n_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda position: F.substring("bytes", position * block_bytes + 1, block_bytes),
    )
    return texts.withColumns(
        {"digest": F.unhex(F.sha2("bytes", 256)), "width": n_blocks}
    ).select(
        "doc_id", "digest", "width", F.posexplode(blocks).alias("position", "content")
    )


def _pair_adjacent_blocks(names: DataFrame) -> DataFrame:
    """Pair adjacent content ids into the next level's blocks. An unpaired last id is its own block."""
    pair_ids = [
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    ]
    return names.groupBy(
        "doc_id",
        "digest",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.concat_ws(",", *pair_ids).cast("binary").alias("content"))


def _sort_prefix() -> Column:
    """Return the leading sort key, a hash that is cheaper to sample and compare than the content."""
    return F.xxhash64("content")


def _assign_content_ids(blocks: DataFrame, step: Step) -> DataFrame:
    """Replace `content` with an id, `name`, that blocks share if and only if their content is equal.

    To avoid skew, copies of a very common block can span multiple range partitions. Ids are assigned
    independently within each sorted batch, then the few contents at batch boundaries are resolved to
    their minimum id. Only those runs are joined, each as one row regardless of its length.
    """
    runs = step(
        blocks.withColumns({"prefix": _sort_prefix(), "origin": F.spark_partition_id()})
        .repartitionByRange("prefix", "origin", "position")
        .sortWithinPartitions("prefix", "content")
        .withColumn("place", F.monotonically_increasing_id())
        .mapInArrow(_assign_run_ids, _RUN_SCHEMA)
    )
    is_boundary = F.col("edge").isNotNull()
    boundary_ids = runs.filter(is_boundary).select("edge", "name")
    min_ids = boundary_ids.groupBy("edge").agg(F.min("name").alias("least"))
    id_mapping = step(balanced_join(boundary_ids, min_ids, "edge").drop("edge"))
    # Every run still has a unique id at this point, so this join is one-to-one.
    boundary_runs = (
        runs.filter(is_boundary)
        .join(id_mapping, "name")
        .select("blocks", F.col("least").alias("name"))
    )
    interior_runs = runs.filter(~is_boundary).select("blocks", "name")
    return interior_runs.unionByName(boundary_runs).select(F.inline("blocks"), "name")


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of equal blocks in each batch, so the batch size bounds the row size.

    `edge` is the content of a run that may continue in another batch, and null otherwise.
    """
    for batch in filter(len, batches):
        contents = batch["content"]
        run_starts = np.flatnonzero(
            np.append(True, pc.not_equal(contents[1:], contents[:-1]))
        )
        prefixes = batch["prefix"].to_numpy()[run_starts]
        is_boundary = (prefixes == prefixes[0]) | (prefixes == prefixes[-1])
        blocks = batch.select(
            ["doc_id", "digest", "position", "width", "place"]
        ).to_struct_array()
        yield pa.record_batch(
            {
                "name": batch["place"].take(run_starts),
                "edge": contents.take(pa.array(run_starts, mask=~is_boundary)),
                "blocks": pa.ListArray.from_arrays(
                    np.append(run_starts, len(batch)), blocks
                ),
            }
        )
