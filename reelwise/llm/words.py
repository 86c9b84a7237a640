"""Word tokenization and n-gram hashing for Arrow text columns, computed within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.kernels.arrays import list_offsets

# Texts are processed in chunks of about this size, which bounds a task's temporary arrays.
CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_BYTES = 128

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of about `chunk_bytes` each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    boundaries = np.flatnonzero(np.diff(list_offsets(sizes) // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy have separate allocators, and in a long-lived worker each would otherwise
    retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of `return_type` that applies `func` to one chunk of texts at a time."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    return text_udf


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace into dictionary-encoded words. A null text has no words.

    `codes` lists all words in order, as indices into the `spellings` dictionary, and `counts`
    holds the number of words in each text.
    """

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = pc.list_flatten(word_lists)
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        encoded = words.filter(is_nonempty).dictionary_encode()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word, in order."""
        return hash_strings(self.spellings)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one symbol to each sequence."""
    mixed = (hashes + symbols + np.uint64(1)) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    return mixed


def lag_symbols(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each symbol's predecessor within its text, or zero at the start of a text."""
    lagged = np.roll(symbols, 1)
    lagged[list_offsets(counts)[counts > 0]] = 0
    return lagged


def ngram_hashes(
    symbols: np.ndarray, counts: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `max_n`, yield the hashes of the n-grams ending at each symbol.

    N-grams never span two texts, so those near the start of a text are shorter than n.
    """
    prefix_hashes = np.zeros_like(symbols)
    for _ in range(max_n):
        hashes = extend_hashes(prefix_hashes, symbols)
        yield hashes
        prefix_hashes = lag_symbols(hashes, counts)
