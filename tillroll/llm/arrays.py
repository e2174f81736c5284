"""Arrow and NumPy conversion helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process this many bytes of text at a time, which bounds the size of temporary arrays.
SLICE_BYTES = 2**21
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most `max_size`; a larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Apply `slice_by_size` to the byte length of each text plus the per-row overhead."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from concatenated UTF-8 bytes and their offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated numeric values of all lists and their offsets."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from concatenated values and their offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each string as a uint64 array of shape (2, n_strings)."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
