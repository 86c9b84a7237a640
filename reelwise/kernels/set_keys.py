"""Bucket keys and sketches for sets of ids. Similar sets share a key; dissimilar sets rarely do.

Sets are passed as a flat array of ids plus each set's size. Keys are returned as (set index, key).
"""

import math
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelwise.kernels.arrays import list_parent_indices, list_offsets

BucketKeys = tuple[np.ndarray, np.ndarray]
# The concatenated words of all sketches, and the word count of each set.
WideSketches = tuple[np.ndarray, np.ndarray]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 finaliser with its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def parity_sketches(
    ids: np.ndarray,
    sizes: np.ndarray,
    words: int,
    words_per_set: np.ndarray | None = None,
) -> np.ndarray:
    """Compute a parity sketch of `words` 64-bit words for each set, in which each id flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
    difference. If `words_per_set` is given, each set uses only that many words (a power of two),
    and the wider of two sketches must be XOR-folded to the narrower width before comparing them.
    """
    hashes = splitmix64(ids, seed=-2)
    widths = (
        words
        if words_per_set is None
        else np.repeat(words_per_set.astype(np.uint64), sizes)
    )
    bits = np.uint64(1) << (hashes & 63)
    word_indices = (hashes >> 6) % widths
    parities = (
        np.bitwise_xor.reduceat(bits * (word_indices == w), list_offsets(sizes))
        for w in range(words)
    )
    return np.stack(list(parities)).view(np.int64)


def wide_sketches(
    ids: np.ndarray, sizes: np.ndarray, words: np.ndarray
) -> WideSketches:
    """Compute variable-width parity sketches. `words` is each set's width: a power of two, or zero."""
    has_sketch = np.repeat(words > 0, sizes)
    set_indices = list_parent_indices(sizes)[has_sketch]
    hashes = splitmix64(ids[has_sketch], seed=-4)
    word_indices = (
        list_offsets(words)[set_indices]
        + (hashes >> 6).astype(np.int64) % words[set_indices]
    )
    sketches = np.zeros(words.sum(), np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches, words


def difference_lower_bounds(left: WideSketches, right: WideSketches) -> np.ndarray:
    """Return a lower bound on the symmetric difference size of each aligned pair of sets.

    The wider sketch is XOR-folded, which yields exactly that set's sketch at the narrower width.
    """

    def fold_sketches(
        sketches: WideSketches, rows: np.ndarray, width: int
    ) -> np.ndarray:
        values, words = sketches
        unfolded = sliding_window_view(values, words[rows[0]])[
            list_offsets(words)[rows]
        ]
        return np.bitwise_xor.reduce(unfolded.reshape(len(rows), -1, width), axis=1)

    widths = np.minimum(left[1], right[1])
    width_pairs = left[1] << 32 | right[1]
    lower_bounds = np.zeros(len(widths), np.int64)
    for width_pair in np.unique(width_pairs[widths > 0]):
        rows = np.flatnonzero(width_pairs == width_pair)
        left_folded, right_folded = (
            fold_sketches(side, rows, widths[rows[0]]) for side in (left, right)
        )
        lower_bounds[rows] = np.bitwise_count(left_folded ^ right_folded).sum(axis=1)
    return lower_bounds


def minwise_sketches(ids: np.ndarray, sizes: np.ndarray, words: int) -> np.ndarray:
    """Compute a one-permutation MinHash sketch of `words` 64-bit words per set, with one bit per bin.

    Each bit comes from its bin's minimum hash. For a bin that is non-empty in either of two sets,
    the bits differ with probability (1 - Jaccard) / 2, regardless of set size (Li et al., 2012).
    """
    hashes = splitmix64(ids, seed=-3)
    bins = 64 * words
    min_hashes = np.full(len(sizes) * bins, np.iinfo(np.uint64).max)
    np.minimum.at(
        min_hashes,
        list_parent_indices(sizes) * bins + ((hashes >> 1) % bins).astype(np.int64),
        hashes,
    )
    return np.packbits(min_hashes & 1 == 1).view(np.int64).reshape(-1, words).T


def minhash_band_keys(
    ids: np.ndarray, sizes: np.ndarray, bands: int, width: int
) -> BucketKeys:
    """Compute one MinHash LSH key per band.

    Sets with Jaccard similarity J collide in a given band with probability J^width.
    """
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    offsets = list_offsets(sizes)
    keys = np.zeros((bands, len(sizes)), np.uint64)
    for seed in range(bands * width):
        min_hashes = np.minimum.reduceat(
            splitmix64(unique_ids, seed).astype(np.uint32).take(inverse), offsets
        )
        keys[seed // width] += splitmix64(min_hashes, seed)
    return np.tile(np.arange(len(sizes)), bands), keys.ravel().view(np.int64)


def partition_keys(
    ids: np.ndarray, sizes: np.ndarray, rarity: np.ndarray, threshold: Fraction
) -> BucketKeys:
    """Compute keys such that any two sets with Jaccard similarity >= `threshold` share at least one.

    Such sets differ in at most d = smaller size * (1 - threshold) / threshold ids. If ids are hashed
    into more than d partitions, the sets match on all but at most d of them (Deng et al., 2015).
    The rarest matching partition is among the d + 1 rarest of each set, so only those need keys.
    `rarity` is an integer weight per id; it affects bucket sizes but never which pairs are found.

    The partition count depends on the smaller set's size class, so each set emits keys for every
    size class that could contain a smaller matching set.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    set_indices = list_parent_indices(sizes)
    hashes = splitmix64(ids)
    min_match_sizes = -(-sizes * numerator // denominator)
    results = []
    min_size = 1
    while min_size <= sizes.max():
        max_size = math.ceil(min_size * 1.5)
        is_eligible = (sizes >= min_size) & (min_match_sizes <= max_size)
        eligible_sets = np.flatnonzero(is_eligible)
        id_mask = is_eligible[set_indices]
        num_partitions = 1 + math.ceil(
            1.5 * (max_size * (denominator - numerator) // numerator)
        )
        rows = (np.cumsum(is_eligible) - 1)[set_indices[id_mask]]
        flat_indices = rows * num_partitions + (
            (hashes[id_mask] >> 32) % num_partitions
        ).astype(np.int64)
        keys = np.tile(
            splitmix64(np.arange(num_partitions), seed=min_size), len(eligible_sets)
        )
        np.add.at(keys, flat_indices, hashes[id_mask])
        weights = np.bincount(flat_indices, rarity[id_mask], len(keys)).reshape(
            -1, num_partitions
        )
        rarest_first = np.argsort(-weights, axis=1, kind="stable")
        max_differences = (
            np.minimum(sizes[eligible_sets], max_size)
            * (denominator - numerator)
            // numerator
        )
        row, rank = np.nonzero(np.arange(num_partitions) <= max_differences[:, None])
        results.append(
            (
                eligible_sets[row],
                keys[row * num_partitions + rarest_first[row, rank]].view(np.int64),
            )
        )
        min_size = max_size + 1
    return tuple(map(np.concatenate, zip(*results)))
