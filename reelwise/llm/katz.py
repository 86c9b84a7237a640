"""A Katz backoff language model (Katz, 1987) with fully distributed count tables.

    P(w | h) = discounted(count(h w)) / total(h)    if h w was seen
             = backoff(h) * P(w | h shortened)      otherwise

Small counts get Good-Turing discounts, and backoff(h) redistributes exactly the discounted mass to
the words never seen after h. The discounted unigram mass is split across the unknown words, assumed
to number the vocabulary size plus one; a single unknown class would rank gibberish above good prose.
Nothing is pruned and no model table is broadcast: tokens are shuffled to their n-gram's shard.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches
from reelwise.llm.frames import SizedTable, materialize_and_release_shuffle
from reelwise.llm.ngram_counts import (
    CHUNK_BYTES,
    Lexicon,
    group_by_shard,
    count_ngrams,
    count_words,
)
from reelwise.llm.records import (
    BLOCK_SCHEMA,
    REPLICA_BLOCK_SCHEMA,
    iter_record_chunks,
    hash_records,
    sum_by_key,
    to_listed_replicas,
    to_replicas,
    unpack_blocks,
)
from reelwise.llm.words import iter_text_chunks
from reelwise.operators.joins import SaltedRows

# Counts above this are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant of the baseline unigram model.
BASE_SMOOTHING = 0.1
# Fraction of documents sampled to estimate the load per shard. Does not affect scores.
LOAD_SAMPLE = 0.02
# Log probabilities are shuffled as integer multiples of this, so their sums are order-independent.
LOG_UNIT = 2.0**-32
SCORE_SUM_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def good_turing_discounts(frequencies: dict[int, int]) -> np.ndarray:
    """Return the amount to subtract from each count from 0 to `MAX_DISCOUNTED_COUNT` + 1.

    `frequencies` maps each count to how often it occurs. The discount is zero where the estimate is
    undefined or would not lower the count to a positive value, as in tiny or very repetitive corpora.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
    mass = counts * np.array([frequencies.get(count, 0) for count in counts], float)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[0]
        ratios = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.pad(
        np.where((ratios > 0) & (ratios < 1), counts[:-1] * (1 - ratios), 0), 1
    )


def _lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters shared by all shards; `deductions` maps n-gram length to discounts."""

    tokens: int
    distinct: int
    freed: float
    deductions: dict[int, np.ndarray]

    @property
    def total(self) -> int:
        """The token count, plus one pseudo-count for unseen words if nothing was discounted."""
        return self.tokens + (self.freed == 0)

    def log_unigram(self, counts: np.ndarray) -> np.ndarray:
        unknown_count = (self.freed or 1) / (self.distinct + 1)
        discounted = np.where(
            counts > 0,
            counts - _lookup_discounts(counts, self.deductions[1]),
            unknown_count,
        )
        return np.log10(discounted / self.total)

    def log_base(self, counts: np.ndarray) -> np.ndarray:
        total = self.tokens + BASE_SMOOTHING * (self.distinct + 1)
        return np.log10((counts + BASE_SMOOTHING) / total)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: sharded counts in `ngrams`, totals and backoff weights in `contexts`."""

    ngrams: DataFrame
    contexts: DataFrame
    lexicon: Lexicon
    smoothing: Smoothing

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 2, shard_tokens: int = 2_000_000
    ) -> Self:
        """Fit the model on all n-grams up to length `order` in the `text` column.

        Tokens are the words, with A-Z lower-cased, plus an end token; null and empty texts have
        only the end token. Duplicate rows are counted each time. With an empty corpus, every token
        is unknown and has probability 1. `shard_tokens` sets the task size and does not affect scores.
        """
        if order < 2:
            raise ValueError("a backoff model needs an order of 2 or more")
        num_texts = documents.count()
        word_counts = materialize_and_release_shuffle(count_words(documents))
        capped_count = F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2))
        histogram = (
            word_counts.groupBy(capped_count)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        frequencies = {count: num_words for count, num_words, _ in histogram}
        frequencies[num_texts] = frequencies.get(num_texts, 0) + (num_texts > 0)
        num_tokens = num_texts + sum(occurrences for *_, occurrences in histogram)

        lexicon = Lexicon.of(word_counts, num_texts, num_tokens, shard_tokens)
        ngrams = materialize_and_release_shuffle(
            count_ngrams(documents, lexicon, order)
        )
        frequencies_by_length = {1: frequencies, **_count_frequencies(ngrams, order)}
        discounts = {
            n: good_turing_discounts(freqs)
            for n, freqs in frequencies_by_length.items()
        }
        total_discount = sum(
            frequencies.get(count, 0) * discount
            for count, discount in enumerate(discounts[1])
        )
        smoothing = Smoothing(
            num_tokens, sum(frequencies.values()), float(total_discount), discounts
        )
        return cls(
            ngrams,
            materialize_and_release_shuffle(
                _build_contexts(ngrams, lexicon, smoothing)
            ),
            lexicon,
            smoothing,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per doc_id: n_tokens, n_known (tokens seen in training), and the text's
        log10 probability under an add-0.1 unigram model (base_score) and this model (score).

        Rows that share a doc_id are parts of one document, and their results are summed. Rows
        with a null doc_id are dropped.
        """
        scorer = _Scorer(self.lexicon, self.smoothing)
        exchange = self.lexicon.exchange
        texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )

        def build_requests(df: DataFrame) -> DataFrame:
            return exchange.deliver(df.mapInArrow(scorer.ask, BLOCK_SCHEMA))

        # Replicate hot shards, such as one holding a very common bigram, to mitigate skew.
        load_factor = (
            F.sum("records") / LOAD_SAMPLE / max(2 * self.lexicon.shard_tokens, 100_000)
        )
        loads = build_requests(texts.sample(LOAD_SAMPLE, seed=0)).groupBy("shard")
        hot_shards = SizedTable.of(
            loads.agg(F.ceil(load_factor).alias("replicas")).where("replicas > 1")
        )
        num_replicas = F.coalesce("replicas", F.lit(1))
        if hot_shards.is_small:
            assign_replicas = partial(to_listed_replicas, hot_shards.rows.toArrow())
            requests = exchange.deliver_between(
                texts, scorer.ask, assign_replicas, REPLICA_BLOCK_SCHEMA
            )
        else:
            requests = hot_shards.onto(build_requests(texts), "shard", "left")
            requests = requests.mapInArrow(to_replicas, REPLICA_BLOCK_SCHEMA)

        slice_index = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        contexts = self.contexts.withColumn("slice", slice_index)
        contexts = contexts.withColumn(
            "shard", (F.col("shard") + F.col("slice")) % exchange.shards
        )
        replica_index = F.explode(F.sequence(F.lit(0), num_replicas - 1))
        ngrams, contexts = (
            hot_shards.onto(table, "shard", "left")
            .withColumn("replica", replica_index)
            .drop("replicas")
            for table in (self.ngrams, contexts.drop("shards", "slice"))
        )
        blocks = ngrams.unionByName(requests, allowMissingColumns=True)
        cogrouped = group_by_shard(blocks, "replica").cogroup(
            group_by_shard(contexts, "replica")
        )
        responses = exchange.deliver(
            cogrouped.applyInArrow(lambda b, c: scorer.answer(b, c), BLOCK_SCHEMA)
        )

        sorted_responses = responses.repartition("shard").sortWithinPartitions("shard")
        partial_scores = sorted_responses.mapInArrow(
            _sum_partial_scores, ", ".join(f"{name} long" for name in SCORE_SUM_COLUMNS)
        )
        return partial_scores.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
            *(
                F.sum(F.col(name) * LOG_UNIT).alias(name)
                for name in ("base_score", "score")
            ),
        )


def _count_frequencies(ngrams: DataFrame, order: int) -> dict[int, dict[int, int]]:
    """Count the distinct n-grams seen once, twice and so on, for each n-gram length."""

    def compute_histograms(batches: Batches) -> Batches:
        counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
        for table in (table for batch in batches for table in unpack_blocks(batch)):
            n = len(table) // 2
            histogram = [np.count_nonzero(table[n] == count) for count in counts]
            yield pa.record_batch(
                {"n": [n] * len(counts), "count": counts, "ngrams": histogram}
            )

    histograms = ngrams.mapInArrow(
        compute_histograms, "n long, count long, ngrams long"
    )
    frequencies = {n: {} for n in range(2, order + 1)}
    for n, count, num_ngrams in (
        histograms.groupBy("n", "count").sum("ngrams").collect()
    ):
        frequencies[n][count] = num_ngrams
    return frequencies


def _build_contexts(
    ngrams: DataFrame, lexicon: Lexicon, smoothing: Smoothing
) -> DataFrame:
    """Return one row per n-gram context, with its `count`, `total`, `log_backoff` and shards."""
    key_cols = ["n", "context", "shorter", "shard", "shards"]
    sum_cols = ["count", "freed", "lower_count", "lower_freed"]

    def compute_partial_sums(batches: Batches) -> Batches:
        for table in (table for batch in batches for table in lexicon.tables(batch)):
            n = len(table) // 2
            counts, lower_counts = table[n], table[n + 1]
            discounts = _lookup_discounts(counts, smoothing.deductions[n])
            lower_discounts = _lookup_discounts(
                lower_counts, smoothing.deductions[n - 1]
            )
            contexts, sums, _ = sum_by_key(
                table[: n - 1],
                np.stack([counts, discounts, lower_counts, lower_discounts]),
            )
            context_keys = [
                np.full(contexts.shape[1], n),
                hash_records(contexts),
                hash_records(contexts[1:]),
            ]
            yield pa.record_batch(
                [*context_keys, *lexicon.slices(contexts[-1]), *sums],
                key_cols + sum_cols,
            )

    schema = ", ".join(
        [*(f"{k} long" for k in key_cols), *(f"{a} double" for a in sum_cols)]
    )
    sums = ngrams.mapInArrow(compute_partial_sums, schema).groupBy(*key_cols)
    sums = sums.agg(*(F.sum(name).alias(name) for name in sum_cols))
    sums = sums.withColumn("total", F.col("count") + (F.col("freed") == 0).cast("int"))
    if len(smoothing.deductions) > 2:
        sums = materialize_and_release_shuffle(sums)
        lower_totals = sums.selectExpr(
            "n + 1 AS n", "context AS shorter", "total AS lower_total"
        )
        sums = SaltedRows.of(sums, ["n", "shorter"]).join(lower_totals, "left")
        sums = sums.fillna({"lower_total": smoothing.total})
    else:
        sums = sums.withColumn("lower_total", F.lit(smoothing.total))

    unseen_mass = F.expr("(total - count + freed) / total")
    lower_unseen_mass = F.expr(
        "(lower_total - lower_count + lower_freed) / lower_total"
    )
    log_backoff = F.log10(unseen_mass / lower_unseen_mass).alias("log_backoff")
    count_cols = (F.col(name).cast("long") for name in ("count", "total"))
    return sums.select("n", "context", "shard", "shards", *count_cols, log_backoff)


@dataclass(frozen=True)
class _Scorer:
    lexicon: Lexicon
    smoothing: Smoothing

    def ask(self, batches: Batches) -> Batches:
        """Route each token's n-gram, with its doc_id, to the shard that can score it."""
        for batch in batches:
            yield from (
                self._ask_for(batch[chunk])
                for chunk in iter_text_chunks(batch["text"], CHUNK_BYTES)
            )

    def _ask_for(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        records, lengths = self.lexicon.ngrams(
            texts["text"], len(self.smoothing.deductions)
        )
        shards = self.lexicon.shards(records[-2], records[-1])
        records = np.vstack([records, np.repeat(texts["doc_id"].to_numpy(), lengths)])
        return self.lexicon.exchange.send(shards, records)

    def answer(self, blocks: pa.Table, contexts: pa.Table) -> pa.Table:
        """Score one shard's tokens and emit partial `SCORE_SUM_COLUMNS` for each document.

        Every token is the context of exactly one token, with the end token preceding the text's first.
        A token's unigram terms are therefore added where it is the context and its count is available.
        """
        tables = self.lexicon.tables(blocks.filter(pc.is_valid(blocks["n"])))
        shard = _Shard(tables, contexts, self.smoothing)
        exchange = self.lexicon.exchange
        responses = []
        for chunk in iter_record_chunks([blocks.filter(pc.is_null(blocks["n"]))]):
            ngrams, doc_ids = chunk[:-1], chunk[-1]
            counts = shard.of_contexts("count", ngrams[-2:-1])
            log_probs = shard.log_lift(ngrams) + self.smoothing.log_unigram(counts)
            quantized_scores = np.rint(
                np.stack([self.smoothing.log_base(counts), log_probs]) / LOG_UNIT
            )
            token_stats = np.vstack(
                [np.ones_like(counts), counts > 0, quantized_scores.astype(np.int64)]
            )
            starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1]))
            sums = np.vstack(
                [doc_ids[starts], np.add.reduceat(token_stats, starts, axis=1)]
            )
            responses.append(
                exchange.send(hash_records(sums[:1]) % exchange.shards, sums)
            )
        return pa.Table.from_batches(responses) if responses else pa.table({})


class _Shard:
    """An in-memory lookup index over one shard's n-grams and contexts."""

    def __init__(
        self, tables: Iterable[np.ndarray], contexts: pa.Table, smoothing: Smoothing
    ):
        self.contexts = contexts
        self.context_index = pd.Index(contexts["context"].to_numpy())
        keys, lifts = [np.empty(0, np.int64)], []
        for table in tables:
            n = len(table) // 2
            discounted = table[n] - _lookup_discounts(table[n], smoothing.deductions[n])
            log_probs = np.log10(discounted / self.of_contexts("total", table[: n - 1]))
            keys.append(hash_records(table[:n]))
            lifts.append(log_probs - smoothing.log_unigram(table[-1]))
        self.index = pd.Index(np.concatenate(keys))
        self.lifts = np.concatenate([*lifts, [0.0]])

    def of_contexts(self, column: str, contexts: np.ndarray) -> np.ndarray:
        """Look up `column` for each context, returning zero for unseen contexts."""
        indices = self.context_index.get_indexer(hash_records(contexts))
        return np.append(self.contexts[column].to_numpy(), 0)[indices]

    def log_lift(self, ngrams: np.ndarray) -> np.ndarray:
        """Return log10(P(w | context) / P(w)) for each n-gram's last token w, using Katz backoff."""
        if len(ngrams) == 1:
            return np.zeros(ngrams.shape[1])
        indices = self.index.get_indexer(hash_records(ngrams))
        lifts = self.lifts[indices]
        unseen = ngrams.compress(indices < 0, axis=1)
        lifts[indices < 0] = self.of_contexts(
            "log_backoff", unseen[:-1]
        ) + self.log_lift(unseen[1:])
        return lifts


def _sum_partial_scores(batches: Batches) -> Batches:
    for chunk in iter_record_chunks(batches):
        doc_ids, sums, _ = sum_by_key(chunk[:1], chunk[1:])
        yield pa.record_batch([*doc_ids, *sums], SCORE_SUM_COLUMNS)
