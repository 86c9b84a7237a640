"""Sharded n-gram counting over a corpus.

A text is tokenized into words, with A-Z lower-cased, followed by one boundary token, which also
pads the context before its start. N-grams are sharded by their last two tokens, so everything a
backoff model needs to score one token is in a single shard. To limit skew, the n-grams that follow
a frequent word are salted across a number of shards proportional to that word's count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches, lookup_sorted
from reelwise.llm.records import (
    BLOCK_SCHEMA,
    Exchange,
    iter_record_chunks,
    hash_records,
    pack_records,
    sum_by_key,
    unpack_blocks,
)
from reelwise.llm.words import (
    TokenizedTexts,
    hash_strings,
    lag_symbols,
    release_memory,
    iter_text_chunks,
)
from reelwise.session import get_shuffle_partitions

BOUNDARY_TOKEN = 0
# Number of most frequent words that get a short code and are broadcast to every task.
COMMON_WORDS = 2**20
# Rarer words are not eligible for a short code, which bounds the sort that assigns the codes.
MIN_COMMON_WORD_FREQUENCY = 2**-26
CHUNK_BYTES = 2**22
SLICES_PER_SHARD = 8


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct `word`, as a negative 64-bit hash, with its `count`."""

    def count_partition(batches: Batches) -> Batches:
        for texts in (batch["text"] for batch in batches):
            for words in (
                _tokenize(texts[chunk])
                for chunk in iter_text_chunks(texts, CHUNK_BYTES)
            ):
                counts = np.bincount(words.codes, minlength=len(words.spellings))
                yield pa.record_batch(
                    {"word": _hash_word_codes(words), "count": counts}
                )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    release_memory()
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    release_memory()
    return words


def _hash_word_codes(words: TokenizedTexts) -> np.ndarray:
    return (hash_strings(words.spellings) | np.uint64(2**63)).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Maps tokens to codes and n-grams to shards.

    Common words are encoded by frequency rank and all others by their negative hash, so no word is
    out of vocabulary. `common` is broadcast once. It holds the sorted hashes of the boundary token
    and the common words, the rank of each hash, and the count for each rank.
    """

    common: Broadcast[tuple[np.ndarray, np.ndarray, np.ndarray]]
    shard_tokens: int
    exchange: Exchange

    @classmethod
    def of(
        cls, word_counts: DataFrame, num_texts: int, num_tokens: int, shard_tokens: int
    ) -> Self:
        frequent_df = word_counts.filter(
            F.col("count") >= num_tokens * MIN_COMMON_WORD_FREQUENCY
        )
        common_words = (
            frequent_df.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
        )
        hashes = np.append(BOUNDARY_TOKEN, common_words["word"].to_numpy())
        ranks = np.argsort(hashes).astype(np.int32)
        counts = np.append(num_texts, common_words["count"].to_numpy())
        spark = word_counts.sparkSession
        num_shards = max(
            math.ceil(num_tokens / shard_tokens), get_shuffle_partitions(spark)
        )
        common_broadcast = spark.sparkContext.broadcast((hashes[ranks], ranks, counts))
        return cls(
            common_broadcast, math.ceil(num_tokens / num_shards), Exchange(num_shards)
        )

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, as `order` rows of codes, and token counts per text."""
        (hashes, ranks, _), words = self.common.value, _tokenize(texts)
        codes = _hash_word_codes(words)
        sort_order = np.argsort(codes)
        is_common, positions = lookup_sorted(hashes, codes[sort_order])
        codes[sort_order[is_common]] = ranks[positions]
        rows = [np.insert(codes[words.codes], np.cumsum(words.counts), BOUNDARY_TOKEN)]
        while len(rows) < order:
            rows.insert(0, lag_symbols(rows[0], words.counts + 1))
        return np.stack(rows), words.counts + 1

    def common_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each common token, and zero for all other tokens."""
        *_, counts = self.common.value
        return counts[np.maximum(codes, 0)] * (codes >= 0)

    def tables(self, blocks: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        """Unpack `count_ngrams` blocks into records, filling in the counts of common tokens."""
        for table in unpack_blocks(blocks):
            table[-1] += self.common_counts(table[len(table) // 2 - 1])
            yield table

    def slices(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first shard and the number of consecutive shards it is salted across."""
        num_shards = self.exchange.shards
        num_slices = 1 + self.common_counts(codes) * SLICES_PER_SHARD // max(
            self.shard_tokens, 1
        )
        return _hash_to_bucket(codes, num_shards), np.minimum(num_slices, num_shards)

    def shards(self, codes: np.ndarray, salt_codes: np.ndarray) -> np.ndarray:
        """Return the shard for each token's n-grams, salted by the paired token in `salt_codes`."""
        first_shard, num_slices = self.slices(codes)
        return (
            first_shard + _hash_to_bucket(salt_codes, num_slices)
        ) % self.exchange.shards


def _hash_to_bucket(codes: np.ndarray, choices: np.ndarray | int) -> np.ndarray:
    """Hash each code deterministically to a bucket in the range [0, `choices`)."""
    return (hash_records(codes[None]) >> 32 & 0xFFFFFFFF) * choices >> 32


def count_ngrams(documents: DataFrame, lexicon: Lexicon, order: int) -> DataFrame:
    """Return one block per shard and length `n` from 2 to `order`, with a record per distinct n-gram.

    A record holds the n tokens, then the counts of the n-gram and of each of its suffixes down to
    the last token, whose count is zero if the lexicon already stores it. N-grams are first
    aggregated in the shard of their last token, which yields that token's count at no extra cost,
    and are then shuffled to the shard of the preceding token.
    """
    exchange = lexicon.exchange

    def count_chunk(texts: pa.Array) -> pa.RecordBatch:
        ngrams, _ = lexicon.ngrams(texts, order)
        ngrams = np.vstack(sum_by_key(ngrams, np.ones(ngrams.shape[1], np.int64))[:2])
        return exchange.send(lexicon.shards(ngrams[-2], ngrams[-3]), ngrams)

    def count_partition(batches: Batches) -> Batches:
        for texts in (batch["text"] for batch in batches):
            yield from (
                count_chunk(texts[chunk])
                for chunk in iter_text_chunks(texts, CHUNK_BYTES)
            )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        merged = np.empty((order + 1, 0), np.int64)
        for chunk in iter_record_chunks([blocks]):
            merged = np.hstack([merged, chunk])
            merged = np.vstack(sum_by_key(merged[:-1], merged[-1])[:2])
        prev_tokens, last_tokens, counts = merged[-3:]
        # Words without a short code are not salted, so all n-grams ending in one are in this shard.
        _, totals, group_indices = sum_by_key(last_tokens[None], counts)
        last_counts = totals[group_indices] * (last_tokens < 0)
        output_batch = exchange.send(
            lexicon.shards(prev_tokens, last_tokens), np.vstack([merged, last_counts])
        )
        return pa.Table.from_batches([output_batch])

    def pack_shard(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        tables = _aggregate_ngram_orders(np.hstack(list(iter_record_chunks([blocks]))))
        rows = [
            (shard, table.shape[1], pack_records(table), len(table) // 2)
            for table in tables
        ]
        return pa.table(list(map(list, zip(*rows))), ["shard", "records", "block", "n"])

    partial_counts = exchange.deliver(
        documents.select("text").mapInArrow(count_partition, BLOCK_SCHEMA)
    )
    total_counts = exchange.deliver(
        group_by_shard(partial_counts).applyInArrow(merge_counts, BLOCK_SCHEMA)
    )
    return group_by_shard(total_counts).applyInArrow(
        pack_shard, f"{BLOCK_SCHEMA}, n long"
    )


def group_by_shard(rows: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by shard with a fixed partition count, so AQE cannot coalesce small but costly blocks."""
    keys = ["shard", *extra_keys]
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _aggregate_ngram_orders(max_order_records: np.ndarray) -> Iterator[np.ndarray]:
    ngrams = max_order_records[:-2]
    counts = max_order_records[-2]
    suffix_counts = max_order_records[-1:]
    for n in range(2, len(ngrams) + 1):
        distinct_ngrams, totals, group_indices = sum_by_key(ngrams[-n:], counts)
        suffix_counts = np.vstack([totals[group_indices], suffix_counts])
        table = np.vstack([distinct_ngrams, np.empty_like(distinct_ngrams)])
        table[n:, group_indices] = suffix_counts
        # Sorted n-grams share their leading tokens, which makes them compress very well.
        yield table.take(np.lexsort(distinct_ngrams[::-1]), axis=1)
