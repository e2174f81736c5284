"""Patched frame-of-reference (PFOR) encoding of token ids (based on Zukowski et al., 2006).

A block stores 256 ids as offsets from their minimum, bit-packed at a width that fits most of them.
The high bits of the rest are stored in an exception list. All numbers are little-endian:

    header      n_ids u64, bytes per exception value u8
    index       one entry per block, plus an end sentinel:
                minimum u32, width u8, payload offset u64, first exception u32
    payload     the low bits of each block's ids, least significant first
    exceptions  all positions within their blocks u8, then all high bits

The index lets a reader unpack any range of ids without reading the other blocks.
"""

from collections.abc import Iterator

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

BLOCK_IDS = 256

_HEADER = np.dtype([("n_ids", "<u8"), ("high_bytes", "u1")])
_INDEX = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("start", "<u8"), ("exception", "<u4")]
)
# Maximum number of blocks expanded into individual bits at a time.
_BLOCKS_PER_BATCH = 256


def pack_ids(ids: np.ndarray, percentile: float = 90) -> bytes:
    """Pack unsigned 32-bit ids into blocks, each wide enough for `percentile`% of its ids."""
    padding = np.repeat(ids[-1:], -len(ids) % BLOCK_IDS)
    blocks = np.concatenate([ids, padding], dtype="<u4", casting="unsafe").reshape(
        -1, BLOCK_IDS
    )
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    percentile_idx = max(0, int(np.ceil(BLOCK_IDS * percentile / 100)) - 1)
    widths = np.frexp(np.sort(blocks, axis=1)[:, percentile_idx])[1].astype(np.uint32)
    high_bits = blocks >> widths[:, None]
    exception_blocks, positions = np.nonzero(high_bits)
    exceptions = high_bits[exception_blocks, positions]
    exceptions = exceptions.astype(
        np.min_scalar_type(exceptions.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, _INDEX)
    index["minimum"][:-1], index["width"][:-1] = minimums, widths
    index["start"] = lengths_to_offsets(widths * (BLOCK_IDS // 8))
    index["exception"] = np.searchsorted(exception_blocks, np.arange(len(index)))
    payload = np.zeros(index["start"][-1], np.uint8)
    for width, block_idx, byte_offsets in _group_blocks_by_width(index[:-1]):
        bits = np.unpackbits(
            blocks[block_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        payload[byte_offsets] = np.packbits(bits[:, :width], bitorder="little")

    header = np.array((len(ids), exceptions.itemsize), _HEADER)
    sections = header, index, payload, positions.astype(np.uint8), exceptions
    return b"".join(section.tobytes() for section in sections)


class PackedIds:
    """A random-access reader for `pack_ids` output in any buffer, such as a memory-mapped file."""

    def __init__(self, packed: bytes | memoryview):
        packed = np.frombuffer(packed, np.uint8)
        self._n_ids, high_bytes = packed[: _HEADER.itemsize].view(_HEADER).item()
        n_entries = -(-self._n_ids // BLOCK_IDS) + 1
        index, body = np.split(
            packed[_HEADER.itemsize :], [n_entries * _INDEX.itemsize]
        )
        self.index = index.view(_INDEX)
        _, _, payload_bytes, n_exceptions = self.index[-1].item()
        section_ends = np.cumsum(
            [payload_bytes, n_exceptions, n_exceptions * high_bytes]
        )
        self._payload, self._positions, exceptions, _ = np.split(body, section_ends)
        self._highs = exceptions.view(f"<u{high_bytes}")

    def __len__(self) -> int:
        return self._n_ids

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids from `start` (inclusive) to `stop` (exclusive)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"ids {start} to {stop} are not among the {len(self)} packed"
            )
        first_block = start // BLOCK_IDS
        index = self.index[first_block : -(-stop // BLOCK_IDS) + 1]
        blocks = np.zeros((len(index) - 1, BLOCK_IDS), "<u4")
        for width, block_idx, byte_offsets in _group_blocks_by_width(index[:-1]):
            bits = np.zeros((len(block_idx) * BLOCK_IDS, 32), np.uint8)
            payload_bits = np.unpackbits(self._payload[byte_offsets], bitorder="little")
            bits[:, :width] = payload_bits.reshape(-1, width)
            low_bits = np.packbits(bits, bitorder="little").view("<u4")
            blocks[block_idx] = low_bits.reshape(-1, BLOCK_IDS)

        patches = slice(index["exception"][0], index["exception"][-1])
        exception_blocks = np.repeat(
            np.arange(len(blocks)), np.diff(index["exception"])
        )
        high_bits = (
            self._highs[patches].astype(np.uint32) << index["width"][exception_blocks]
        )
        blocks[exception_blocks, self._positions[patches]] |= high_bits
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[
            start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS
        ]


def _group_blocks_by_width(
    index: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Batch blocks by nonzero bit width, yielding (width, block indices, payload byte offsets)."""
    for width in np.setdiff1d(index["width"], [0]).tolist():
        group = np.flatnonzero(index["width"] == width)
        for block_idx in np.split(
            group, range(_BLOCKS_PER_BATCH, len(group), _BLOCKS_PER_BATCH)
        ):
            starts = index["start"][block_idx].astype(np.int64)
            yield width, block_idx, (
                starts[:, None] + np.arange(width * BLOCK_IDS // 8)
            ).ravel()
