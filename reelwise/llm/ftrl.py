"""Logistic regression on hashed features, trained with follow-the-regularised-leader updates.

The update is FTRL-Proximal (McMahan et al., 2013). Examples are hash-partitioned into a fixed number
of shards. In each epoch the shards train in parallel from the same state, and their states are then
averaged (McDonald et al., 2010). The model therefore does not depend on the cluster or file layout.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import (
    from_ragged,
    list_parent_indices,
    list_offsets,
    to_matrix,
    to_ragged,
)
from reelwise.llm.words import make_text_udf
from reelwise.session import get_shuffle_partitions
from reelwise.sources.scratch import written_copy

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
SPARSE_VECTOR_SCHEMA = "struct<indices: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """One sparse vector per text, concatenated in a CSR-like layout."""

    indices: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_hashes(cls, hash_arrays: Iterable[np.ndarray], counts: np.ndarray) -> Self:
        """Build vectors from arrays of 64-bit feature hashes, each with `counts` hashes per text.

        A feature's value is the square root of its relative frequency, so long and short texts get
        vectors with similar norms.
        """
        key_type = np.min_scalar_type((len(counts) + 1) << FEATURE_BITS)
        offsets = np.arange(len(counts) + 1, dtype=key_type) << FEATURE_BITS
        row_prefixes = np.repeat(offsets[:-1], counts)
        keys = [
            row_prefixes | (hashes >> (64 - FEATURE_BITS)).astype(key_type)
            for hashes in hash_arrays
        ]
        keys, frequencies = np.unique(np.concatenate(keys), return_counts=True)
        lengths = np.diff(np.searchsorted(keys, offsets))
        values = np.sqrt(frequencies / np.repeat(counts, lengths), dtype=np.float32)
        return cls((keys % NUM_FEATURES).astype(np.int32), values, lengths)

    @classmethod
    def from_arrow(cls, vectors: pa.Array | pa.ChunkedArray) -> Self:
        indices, lengths = to_ragged(pc.struct_field(vectors, "indices"))
        return cls(indices, to_ragged(pc.struct_field(vectors, "values"))[0], lengths)

    def to_arrow(self) -> pa.StructArray:
        list_arrays = [
            from_ragged(array, self.lengths) for array in (self.indices, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the logits, with one row per text and one column per model in `weights`."""
        row_indices = list_parent_indices(self.lengths)
        num_rows = len(self.lengths)
        sums = [
            np.bincount(row_indices, model[self.indices] * self.values, num_rows)
            for model in weights
        ]
        return np.column_stack(sums) + weights[:, NUM_FEATURES]


@dataclass(frozen=True)
class Ftrl:
    """FTRL trainer. A feature's learning rate is alpha / (beta + the L2 norm of its gradients)."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 4
    shards: int = 4

    def fit(self, examples: DataFrame, models: int) -> np.ndarray:
        """Fit `models` binary classifiers to rows of doc_id, `vector` and per-model 0/1 `targets`.

        Returns one row of weights per model, with the intercept last; zeros if `examples` is empty.
        """
        spark = examples.sparkSession
        example_hash = F.xxhash64("doc_id", "targets", "vector")
        sharded = examples.select("vector", "targets", example_hash.alias("turn"))
        sharded = sharded.withColumn("shard", F.pmod("turn", F.lit(self.shards)))
        by_shard = sharded.repartition(get_shuffle_partitions(spark), "shard").groupBy(
            "shard"
        )
        state = np.zeros((2, NUM_FEATURES + 1, models), np.float32)
        for _ in range(self.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            updates = by_shard.applyInArrow(
                lambda shard: self._learn(shard, broadcast_state.value),
                "shard long, features array<long>, change array<float>",
            ).toArrow()
            broadcast_state.destroy()
            for shard in updates.sort_by("shard").to_batches(1):
                delta = to_ragged(shard["change"])[0].reshape(2, -1, models)
                state[:, to_ragged(shard["features"])[0]] += delta / updates.num_rows
        return np.ascontiguousarray(self._weights(*state).T)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised sum of the linearised losses so far.

        As in the paper, `z` accumulates the adjusted gradients and `n` the squared gradients.
        """
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _learn(self, shard: pa.Table, initial_state: np.ndarray) -> pa.Table:
        """Apply one update per example in the shard and return the state delta."""
        rows = SparseRows.from_arrow(shard["vector"])
        targets = to_matrix(shard["targets"])
        offsets = list_offsets(rows.lengths)
        z, n = state = initial_state.copy()
        for i in np.argsort(shard["turn"].to_numpy()):
            row_slice = slice(offsets[i], offsets[i] + rows.lengths[i])
            features = np.append(rows.indices[row_slice], NUM_FEATURES)
            values = np.append(rows.values[row_slice], np.float32(1))
            z_prev, n_prev = z[features], n[features]
            weights = self._weights(z_prev, n_prev)
            errors = (sigmoid(values @ weights) - targets[i]).astype(np.float32)
            gradient = np.outer(values, errors)
            n[features] = n_new = n_prev + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_prev)) / self.alpha
            z[features] = z_prev + gradient - sigma * weights
        state -= initial_state
        updated = np.flatnonzero(state.any(axis=(0, 2)))
        list_arrays = [
            from_ragged(array, [len(array)])
            for array in (updated, state[:, updated].ravel())
        ]
        return pa.table(
            [shard["shard"][:1], *list_arrays], ["shard", "features", "change"]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def vectorise_sample(
    documents: DataFrame,
    sample: DataFrame,
    extract_features: Callable[[pa.Array], SparseRows],
) -> DataFrame:
    """Add each text's feature `vector` to a bounded (doc_id, label) `sample` and materialise it."""
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Deduplicate to one text per id, so the sample stays bounded even if an id repeats many times.
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    vector = make_text_udf(
        lambda batch: extract_features(batch).to_arrow(), SPARSE_VECTOR_SCHEMA
    )("text")
    return written_copy(texts.select("doc_id", "label", vector.alias("vector")))
