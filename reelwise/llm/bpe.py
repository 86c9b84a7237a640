"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Both operations are row-wise, so they need no shuffle and are unaffected by key skew.
"""

import heapq
import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import from_ragged
from reelwise.llm.pieces import PreTokenizer, byte_level_pre_tokenizer

# Bytes that a vocabulary file stores as-is; the rest map, in order, to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Per-task token id cache limits: number of pieces, and characters per piece.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 40
DECODE_BATCH_ROWS = 256
ID_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: `tokens` maps ids to bytes, `merges` maps id pairs to (rank, merged id)."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]
    splitter: PreTokenizer

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a byte-level BPE `tokenizer.json`. The file is only needed on the driver."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec, path)
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

        ids = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [b""] * (max((ids | special_ids).values()) + 1)
        for token, token_id in (ids | special_ids).items():
            is_special = token in special_ids
            tokens[token_id] = (
                token.encode() if is_special else bytes(map(char_to_byte.get, token))
            )
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[ids[left], ids[right]] = rank, ids[left + right]
        byte_ids = [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        return cls(tokens, byte_ids, merges, special_ids, byte_level_pre_tokenizer())

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of a piece, applying merges lowest rank first, then left to right.

        Symbols are stored in a doubly linked list and candidate merges in a priority queue. Stale
        entries, whose symbols have changed since they were queued, are skipped. This keeps the
        cost at O(n log n) even for very long pieces.
        """
        get_rule = self.merges.get
        # None marks a symbol removed by a merge and is the sentinel for both ends of the list.
        symbols = [*map(self.byte_ids.__getitem__, piece), None]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        queue = [
            (rule, pos)
            for pos, rule in enumerate(map(get_rule, pairwise(symbols)))
            if rule
        ]
        heapq.heapify(queue)
        while queue:
            rule, left = heapq.heappop(queue)
            right = next_pos[left]
            if get_rule((symbols[left], symbols[right])) is not rule:
                continue
            merged = symbols[left] = rule[1]
            symbols[right] = None
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            if rule := get_rule((symbols[prev_pos[left]], merged)):
                heapq.heappush(queue, (rule, prev_pos[left]))
            if rule := get_rule((merged, symbols[successor])):
                heapq.heappush(queue, (rule, left))
        return [symbol for symbol in symbols if symbol is not None]


def _validate_byte_level_spec(spec: dict, path: str | Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


class Encoder(dict):
    """Encodes texts as token ids. The dict itself caches the packed ids of each piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = vocabulary.splitter.pieces
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        special_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        self.split_at_specials = re.compile(f"({special_pattern})").split

    def __missing__(self, piece: str) -> bytes:
        ids = self.vocabulary.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed, offsets = bytearray(), [0]
        for text in texts:
            for i, segment in enumerate(self.split_at_specials(text.as_py() or "")):
                if i % 2:
                    packed += struct.pack("<i", self.vocabulary.special_ids[segment])
                else:
                    packed += b"".join(map(self.__getitem__, self.pieces(segment)))
            offsets.append(len(packed) // ID_BYTES)
        return from_ragged(np.frombuffer(packed, "<i4"), np.diff(offsets))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text. Null and empty texts get an empty list.

    Special tokens that appear in the text are encoded as their ids; none are inserted.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(vocabulary).encode, batches)

    return documents.withColumn(output_col, encode_udf(text_col))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    unknown_id = len(vocabulary.tokens)
    token_bytes = pa.array([*vocabulary.tokens, b""], pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(from_ragged(tokens, lengths), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [decode_batch(id_lists.slice(start, DECODE_BATCH_ROWS)) for start in starts]
        )

    return df.withColumn(output_col, decode_udf(ids_col))
