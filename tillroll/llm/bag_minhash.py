"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Bag weights are counts, so they form discrete levels 1, 2, 3 and so on. Each level of each element
has a Poisson process of rate 1, whose points are assigned to random signature components. Each
component keeps the earliest point across all levels up to the element weights. Two bags match on a
component if the earliest point of their union belongs to both, which happens with probability
equal to their weighted Jaccard similarity.

To avoid visiting every level, a range of levels is treated as one process with the sum of their
rates, and is split in half only while its next point could still update the signature. The initial
ranges are (0, 1], (1, 2], (2, 4] and so on, so the many elements of weight 1 need no splitting.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    expand_run_lengths,
    mix64,
)

# A sort key stores the element hash in this many low bits and the text index in the high bits.
_ELEMENT_BITS = 48
# The SplitMix64 increment, which advances a process to its next random number.
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
# When few processes remain, each draws several points per pass, totalling about this many.
_MIN_POINTS_PER_PASS = 2**14


@dataclass(frozen=True)
class Bags:
    """Multisets stored as flat arrays: `elements` sorted per bag, `weights` and bag `offsets`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build a bag of lowercase word shingles per text. A text with too few words is one shingle."""
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(texts))
        )
        words = word_lists.flatten().dictionary_encode()
        n_words = word_lists.value_lengths().to_numpy()
        hashes = hash_strings(words.dictionary)[0].take(words.indices.to_numpy())
        padded = np.insert(hashes, np.repeat(np.cumsum(n_words), shingle_size), 0)
        shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for position in range(shingle_size):
            shingles = (
                shingles * _SPLITMIX_GAMMA + padded[position : position + len(shingles)]
            )

        text_idx, position = expand_run_lengths(
            np.maximum(n_words - shingle_size + 1, 1)
        )
        elements = mix64(
            shingles[lengths_to_offsets(n_words + shingle_size)[text_idx] + position]
        )
        keys = np.sort(
            text_idx.astype(np.uint64) << _ELEMENT_BITS
            | elements >> (64 - _ELEMENT_BITS)
        )
        run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        distinct_keys = keys[run_starts]
        sizes = np.bincount((distinct_keys >> _ELEMENT_BITS).view(np.int64))
        weights = np.diff(run_starts, append=len(keys))
        return cls(
            distinct_keys & (2**_ELEMENT_BITS - 1), weights, lengths_to_offsets(sizes)
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each bag."""
        hashes = mix64(mix64(self.elements) + self.weights.view(np.uint64))
        hash_pairs = np.stack([hashes, mix64(hashes + _SPLITMIX_GAMMA)])
        return [
            sums.tobytes()
            for sums in np.add.reduceat(hash_pairs, self.offsets[:-1], axis=1).T
        ]

    def similarities(self, query_bag: int, candidate_bags: np.ndarray) -> np.ndarray:
        """Return the exact weighted Jaccard similarity between the query bag and each candidate."""
        query_slice = slice(self.offsets[query_bag], self.offsets[query_bag + 1])
        candidate_idx, position = expand_run_lengths(
            self.offsets[candidate_bags + 1] - self.offsets[candidate_bags]
        )
        element_idx = self.offsets[candidate_bags][candidate_idx] + position
        elements = self.elements[element_idx]
        weights = self.weights[element_idx]
        match_idx = np.searchsorted(self.elements[query_slice][:-1], elements)
        query_weights = self.weights[query_slice][match_idx] * (
            self.elements[query_slice][match_idx] == elements
        )
        intersection = np.bincount(candidate_idx, np.minimum(weights, query_weights))
        return intersection / (
            self.weights[query_slice].sum()
            + np.bincount(candidate_idx, weights)
            - intersection
        )

    def signatures(self, n_components: int) -> np.ndarray:
        """Return a 16-bit hash of each component's earliest point, shaped (n_bags, n_components)."""
        min_times = np.full((len(self.offsets) - 1, n_components), np.inf)
        ranges, levels = _Ranges.of(self).parted()
        while len(ranges.time) or len(levels.time):
            levels = levels.record(min_times)
            cutoffs = min_times.max(axis=1)
            ranges, new_levels = (
                _select_processes(ranges, ranges.time < cutoffs[ranges.bag])
                .halved()
                .parted()
            )
            levels = _select_processes(levels, levels.time < cutoffs[levels.bag])
            if len(new_levels.time):
                levels = _Levels(*map(np.concatenate, zip(levels, new_levels)))
        return mix64(min_times.view(np.uint64)).astype("<u2")


class _Levels(NamedTuple):
    """Poisson processes for single weight levels of a `bag`, with the `time` of their next point."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def record(self, min_times: np.ndarray) -> "_Levels":
        """Update `min_times` in place with the next points and return the advanced processes."""
        n_points = 1 + _MIN_POINTS_PER_PASS // (len(self.time) + min_times.shape[1])
        seeds = (
            self.seed
            + np.arange(1, n_points + 1, dtype=np.uint64)[:, None] * _SPLITMIX_GAMMA
        )
        draws = mix64(seeds)
        times = np.cumsum(np.vstack([self.time, _to_exponential(draws)]), axis=0)
        components = ((draws & 0xFFFF) * min_times.shape[1] >> 16).view(np.int64)
        flat_idx = self.bag * min_times.shape[1] + components
        np.minimum.at(min_times.reshape(-1), flat_idx.ravel(), times[:-1].ravel())
        return _Levels(self.bag, seeds[-1], times[-1])


class _Ranges(NamedTuple):
    """Poisson processes that each span `width` weight levels.

    The element's weight covers the lowest `reached` levels; `reached` may exceed `width`.
    """

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    width: np.ndarray
    reached: np.ndarray

    @classmethod
    def of(cls, bags: Bags) -> "_Ranges":
        """Build the initial ranges (0, 1], (1, 2], (2, 4] and so on, up to each element's weight."""
        element_idx, range_idx = expand_run_lengths(1 + np.frexp(bags.weights - 1)[1])
        lower_bound = (1 << range_idx) >> 1
        width = np.maximum(lower_bound, 1)
        seed = mix64(
            bags.elements[element_idx] | range_idx.view(np.uint64) << _ELEMENT_BITS
        )
        bag_idx = np.repeat(np.arange(len(bags.offsets) - 1), np.diff(bags.offsets))[
            element_idx
        ]
        return cls(
            bag_idx,
            seed,
            _to_exponential(seed) / width,
            width,
            bags.weights[element_idx] - lower_bound,
        )

    def halved(self) -> "_Ranges":
        """Split each range in half, dropping halves that lie above the element's weight.

        One half keeps the current point and the other draws a later one.
        """
        width = self.width // 2
        lower_seed, upper_seed, draw = (
            mix64(self.seed + branch) for branch in (1, 2, 3)
        )
        in_lower = draw & 1 == 0
        next_time = self.time + _to_exponential(draw) / width
        lower_time, upper_time = np.where(
            in_lower, [self.time, next_time], [next_time, self.time]
        )
        lower = self.bag, lower_seed, lower_time, width, self.reached
        upper = self.bag, upper_seed, upper_time, width, self.reached - width
        halves = _Ranges(*map(np.concatenate, zip(lower, upper)))
        return _select_processes(halves, halves.reached > 0)

    def parted(self) -> tuple["_Ranges", _Levels]:
        """Separate the ranges that can still be split from the single levels."""
        return _select_processes(self, self.width > 1), _select_processes(
            _Levels(*self[:3]), self.width == 1
        )


def _select_processes(processes: tuple, mask: np.ndarray) -> tuple:
    indices = np.flatnonzero(mask)
    return type(processes)(*[column.take(indices) for column in processes])


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the high 48 bits of random numbers to exponential waiting times of rate 1."""
    return -np.log(((draws >> 16).view(np.int64) + 0.5) * 2.0**-48)
