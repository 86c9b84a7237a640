"""MinHash sketches and exact Jaccard similarity for word shingle sets, computed within a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelwise.kernels.arrays import list_parent_indices, spans, list_offsets
from reelwise.llm.words import TokenizedTexts, ngram_hashes, iter_text_chunks

SKETCH_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")
# Shingles shared by over this fraction of a tile's pairs are counted by matmul, others per pair.
COMMON_SHINGLE_FRACTION = 1 / 4_096
COMMON_BATCH_SIZE = 2_048
RARE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingles of `width` lowercase words. A shorter or empty text yields one shingle."""
        sets = []
        for chunk in iter_text_chunks(texts):
            words = TokenizedTexts.of(pc.utf8_lower(texts[chunk]))
            *_, shingles = ngram_hashes(words.hashes(), words.counts, width)
            for start, count in zip(
                list_offsets(words.counts).tolist(), words.counts.tolist()
            ):
                hashes = np.sort(
                    shingles[start + min(count, width) - 1 : start + count]
                )
                hashes = hashes if count else np.zeros(1, np.uint64)
                sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        return cls(np.concatenate([np.empty(0, np.uint64), *sets]), sizes)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        extents = zip(list_offsets(self.sizes), self.sizes)
        return [
            xxhash.xxh3_128_digest(self.hashes[start : start + size])
            for start, size in extents
        ]

    def sketches(self, seed: int) -> np.ndarray:
        """Return one row of MinHash tokens per set. Tokens match at the rate of Jaccard similarity.

        Each token identifies the set's minimum shingle under one random permutation.
        """
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(2**32, size=SKETCH_TOKENS, dtype=np.uint32) | 1
        shingles = (self.hashes >> 32).astype(np.uint32)
        starts = list_offsets(self.sizes)
        min_hashes = np.column_stack(
            [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
        )
        # Minima are small numbers, so multiply again to spread them over all of a token's bits.
        return ((min_hashes * multipliers[::-1]) >> 16).astype(TOKEN_TYPE)

    def jaccard_to_majority(self, reference: Self) -> np.ndarray:
        """Return each set's Jaccard similarity to the shingles found in most `reference` sets."""
        shingles, doc_freqs = np.unique(reference.hashes, return_counts=True)
        majority = shingles[2 * doc_freqs > len(reference.sizes)]
        intersections = np.bincount(
            list_parent_indices(self.sizes), np.isin(self.hashes, majority)
        )
        return intersections / (self.sizes + len(majority) - intersections)

    def jaccard(self, rows: slice, columns: slice) -> np.ndarray:
        """Return the exact Jaccard similarity of every set in `rows` to every set in `columns`."""
        intersections = self._intersections(rows, columns)
        return intersections / (
            self.sizes[rows, None] + self.sizes[columns] - intersections
        )

    def _intersections(self, rows: slice, columns: slice) -> np.ndarray:
        order = np.argsort(self.hashes)
        set_ids = list_parent_indices(self.sizes).astype(np.int32)[order]
        sorted_hashes = self.hashes[order]
        shingle_ids = np.cumsum(
            np.append(False, sorted_hashes[1:] != sorted_hashes[:-1]), dtype=np.int32
        )
        left, right = (
            _Postings.of(shingle_ids, set_ids, side) for side in (rows, columns)
        )
        intersections = np.zeros((left.sets, right.sets))
        pair_counts = left.holders * right.holders
        is_common = pair_counts > COMMON_SHINGLE_FRACTION * intersections.size

        common_ids = np.flatnonzero(is_common)
        for start in range(0, len(common_ids), COMMON_BATCH_SIZE):
            batch = common_ids[start : start + COMMON_BATCH_SIZE]
            intersections += left.matrix(batch).T @ right.matrix(batch)
        rare_ids = np.flatnonzero(~is_common & (pair_counts > 0))
        for start in range(0, len(rare_ids), RARE_BATCH_SIZE):
            batch = rare_ids[start : start + RARE_BATCH_SIZE]
            left_shingle_ids = np.repeat(batch, left.holders[batch])
            left_set_ids = np.repeat(
                left.sets_with(batch), right.holders[left_shingle_ids]
            )
            np.add.at(
                intersections.ravel(),
                left_set_ids * right.sets + right.sets_with(left_shingle_ids),
                1.0,
            )
        return intersections


@dataclass(frozen=True)
class _Postings:
    """An inverted index from shingle id to the sets containing it, for one side of a tile."""

    sets: int
    owners: np.ndarray
    starts: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, shingle_ids: np.ndarray, set_ids: np.ndarray, side: slice) -> Self:
        in_side = (set_ids >= side.start) & (set_ids < side.stop)
        doc_freqs = np.bincount(shingle_ids[in_side], minlength=shingle_ids[-1] + 1)
        return cls(
            side.stop - side.start,
            set_ids[in_side] - side.start,
            list_offsets(doc_freqs),
            doc_freqs,
        )

    def sets_with(self, shingle_ids: np.ndarray) -> np.ndarray:
        return self.owners[spans(self.starts[shingle_ids], self.holders[shingle_ids])]

    def matrix(self, shingle_ids: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(shingle_ids), self.sets), np.float32)
        matrix[
            list_parent_indices(self.holders[shingle_ids]), self.sets_with(shingle_ids)
        ] = 1
        return matrix


@dataclass(frozen=True)
class JaccardMetric:
    """Links texts whose `width`-word shingles have a Jaccard similarity of at least `threshold`."""

    threshold: float
    width: int

    def linked(self, contents: pa.Array, rows: slice, columns: slice) -> np.ndarray:
        return (
            ShingleSets.of(contents, self.width).jaccard(rows, columns)
            >= self.threshold
        )

    def near_centre(self, contents: pa.Array, reference: pa.Array) -> np.ndarray:
        content_sets, reference_sets = (
            ShingleSets.of(texts, self.width) for texts in (contents, reference)
        )
        return (
            content_sets.jaccard_to_majority(reference_sets) > (1 + self.threshold) / 2
        )
