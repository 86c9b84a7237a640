"""Jaccard similarity search over watch histories that avoids an all-pairs comparison.

Histories are indexed by bucket key and compared only within shared buckets. The bucket join emits
only the pairs that pass cheap filters on sizes and short sketches. Long histories also carry a wide
sketch that scales with their length, so their false positives are dropped within the join task. The
few remaining pairs are verified exactly. Postings in regular buckets are shuffled once, into
partitions of bounded size. Hot buckets are handled separately and tiled across tasks, never
truncated.

A histories DataFrame has a unique `history_id` column and a `movies` array column.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import (
    Batches,
    words_to_binary,
    lookup_sorted,
    to_ragged,
    binary_to_words,
)
from reelwise.kernels.set_keys import (
    BucketKeys,
    difference_lower_bounds,
    minhash_band_keys,
    minwise_sketches,
    parity_sketches,
    partition_keys,
    wide_sketches,
)
from reelwise.operators.joins import SaltedRows, find_hot_keys
from reelwise.session import PAIR_SLICE_ROWS, estimate_num_partitions
from reelwise.sources.scratch import materialize, written_copy

# Minimum Jaccard similarity for two users to count as similar, and as near-duplicates.
SIMILARITY_THRESHOLD = Fraction(1, 2)
NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)

PAIR_ID_COLUMNS = ("history_id", "other_history_id")
MOVIE_LIST_COLUMNS = ("movies", "other_movies")
# The columns of the two 256-bit sketches.
PARITY_COLUMNS = tuple(f"parity_{word}" for word in range(4))
MINWISE_COLUMNS = tuple(f"minwise_{word}" for word in range(4))
# Up to this length the parity sketch filters well enough, so postings zero out the minwise sketch.
SHORT_HISTORY_SIZE = 64
# Unrelated parity sketches differ in about 128 bits at most. A history that may differ from a
# similar one in more than PARITY_DIFFERENCES movies also gets a wide sketch of at most
# WIDE_SKETCH_WORDS 64-bit words.
PARITY_DIFFERENCES = 100
WIDE_SKETCH_WORDS = 512
# Maps a reduced parity sketch width, in words, to the maximum number of differing movies at which
# it can still distinguish near-duplicates from unrelated histories.
NARROW_PARITY_LIMITS = {1: 10, 2: 30}
# Maximum number of postings per Arrow batch returned to Spark.
POSTINGS_PER_BATCH = 10_000
# The exact search tracks the popularity of this many movies and treats all others as rare.
MAX_POPULAR_MOVIES = 50_000

KeyFunction = Callable[[np.ndarray, np.ndarray], BucketKeys]


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters that determine the candidate pairs of an approximate search.

    Two histories must match on one of `bands` bands of `width` MinHashes (Broder, 1997). The
    defaults give 80% recall at Jaccard similarity 0.5 and 99.9% at 0.7 and above. The Hamming
    distance between their minwise sketches must also be at most `sketch_slack` standard deviations
    above that expected of a pair at the threshold. This avoids most exact comparisons for long
    histories and, by default, loses 0.2% of the pairs exactly at the threshold; None disables it.

    The rule depends only on the two histories, so other users and runtime settings never affect
    whether a pair is found.
    """

    bands: int = 26
    width: int = 4
    sketch_slack: float | None = 3.0

    @classmethod
    def of_width(
        cls, width: int, threshold: Fraction = SIMILARITY_THRESHOLD, recall: float = 0.8
    ) -> "Banding":
        """Create a banding with enough bands of `width` hashes to reach `recall` at `threshold`.

        Each additional hash per band doubles the postings and cuts false positives to about a sixth.
        This pays off from about a million users, and again with every fifteenfold increase.
        """
        return cls(math.ceil(-math.log(1 - recall) / threshold**width), width)

    def keys(self, movies: np.ndarray, sizes: np.ndarray) -> BucketKeys:
        return minhash_band_keys(movies, sizes, self.bands, self.width)

    def least_sizes(self, threshold: Fraction) -> np.ndarray:
        """Return the minimum combined size a pair needs to pass, indexed by Hamming distance."""
        num_bins = 64 * len(MINWISE_COLUMNS)
        flip_probability = float(1 - threshold) / 2
        if self.sketch_slack is None:
            return np.zeros(num_bins + 1, np.int64)
        sizes = np.arange(40 * num_bins)
        mean_distances = (
            flip_probability
            * num_bins
            * -np.expm1(-sizes / float(1 + threshold) / num_bins)
        )
        max_distances = mean_distances + self.sketch_slack * np.sqrt(
            mean_distances * (1 - flip_probability)
        )
        min_sizes = np.searchsorted(max_distances, np.arange(num_bins + 1))
        return np.where(min_sizes < len(sizes), min_sizes, np.iinfo(np.int32).max)


def make_exact_key_function(histories: DataFrame, threshold: Fraction) -> KeyFunction:
    """Build a key function with full recall at `threshold`, using each history's rarest movies."""
    watch_counts = (
        histories.select(F.explode("movies").alias("movie_id"))
        .groupBy("movie_id")
        .count()
    )
    popular_movies = (
        watch_counts.orderBy(F.desc("count"), "movie_id")
        .limit(MAX_POPULAR_MOVIES)
        .toArrow()
    )
    popular_ids, counts = (
        column.to_numpy() for column in popular_movies.sort_by("movie_id").columns
    )

    def compute_keys(movies: np.ndarray, sizes: np.ndarray) -> BucketKeys:
        is_popular, positions = lookup_sorted(popular_ids, movies)
        frequencies = np.ones(len(movies), np.int64)
        frequencies[is_popular] = counts[positions]
        # Use the binary exponent: unlike a floating-point logarithm, it is the same on every machine.
        rarity = np.frexp(2 * counts.max() // frequencies)[1]
        return partition_keys(movies, sizes, rarity, threshold)

    return compute_keys


def _narrow_sketch_size_limits(threshold: Fraction) -> dict[int, int]:
    """Map each reduced parity sketch width to its maximum history size, narrowest first.

    Below `NEAR_DUPLICATE_THRESHOLD`, unrelated histories come too close to the threshold to use
    narrower sketches.
    """
    if not NEAR_DUPLICATE_THRESHOLD <= threshold < 1:
        return {}
    return {
        num_words: max_differences * threshold // (1 - threshold)
        for num_words, max_differences in NARROW_PARITY_LIMITS.items()
    }


def _parity_sketch_widths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each history's parity sketch width in words. Unused words are cheap to shuffle."""
    widths = np.full(len(sizes), len(PARITY_COLUMNS))
    for num_words, max_size in reversed(_narrow_sketch_size_limits(threshold).items()):
        widths[sizes <= max_size] = num_words
    return widths


def _wide_sketch_widths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each history's wide sketch width in words.

    The lower the threshold, the closer unrelated histories come to it, and the more bits it takes
    to distinguish them: at least 4 bits per movie at a threshold of 0.5, and about 2/3 at 0.8.
    """
    max_distance = float(1 - threshold)
    widths = np.minimum(
        2 ** np.frexp(sizes * max_distance**2 / 4)[1].clip(0), WIDE_SKETCH_WORDS
    )
    return widths.astype(np.int64) * (
        sizes * max_distance > PARITY_DIFFERENCES * float(threshold)
    )


def build_postings(
    histories: DataFrame, key_fn: KeyFunction, threshold: Fraction, *extra_columns: str
) -> DataFrame:
    """Return one row per history and bucket: bucket, history_id, `extra_columns`, size, sketches."""
    passthrough_columns = ["history_id", *extra_columns]
    column_names = [
        "bucket",
        *passthrough_columns,
        "size",
        *PARITY_COLUMNS,
        *MINWISE_COLUMNS,
    ]

    def generate_postings(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            movies, sizes = to_ragged(batch["movies"])
            rows, buckets = key_fn(movies, sizes)
            parity = parity_sketches(
                movies,
                sizes,
                len(PARITY_COLUMNS),
                _parity_sketch_widths(sizes, threshold),
            )
            minwise = minwise_sketches(movies, sizes, len(MINWISE_COLUMNS)) * (
                sizes > SHORT_HISTORY_SIZE
            )
            arrays = (
                *(batch[name].to_numpy() for name in passthrough_columns),
                sizes,
                *parity,
                *minwise,
            )
            wide = words_to_binary(
                *wide_sketches(movies, sizes, _wide_sketch_widths(sizes, threshold))
            )
            sketch_batch = pa.record_batch([*arrays, wide], [*column_names[1:], "wide"])
            for start in range(0, len(rows), POSTINGS_PER_BATCH):
                chunk = slice(start, start + POSTINGS_PER_BATCH)
                yield sketch_batch.take(rows[chunk]).add_column(
                    0, "bucket", pa.array(buckets[chunk])
                )

    schema = ", ".join([*(f"{name} long" for name in column_names), "wide binary"])
    return histories.select(*passthrough_columns, "movies").mapInArrow(
        generate_postings, schema
    )


@dataclass(frozen=True)
class Buckets:
    """Bucketing plan: the key function, hot keys, and partition count for the regular buckets."""

    keys: KeyFunction
    threshold: Fraction
    hot_keys: DataFrame | None
    tasks: int

    @classmethod
    def of(
        cls, histories: DataFrame, threshold: Fraction, banding: Banding | None
    ) -> "Buckets":
        """Plan LSH buckets for `banding`, or exact buckets with full recall if it is None."""
        key_fn = (
            banding.keys if banding else make_exact_key_function(histories, threshold)
        )
        hot_keys = find_hot_keys(
            histories,
            lambda sample: build_postings(sample, key_fn, threshold)[["bucket"]],
            PAIR_SLICE_ROWS,
        )
        num_histories, total_movies = histories.agg(
            F.count("*"), F.zeroifnull(F.sum(F.size("movies")))
        ).first()
        # Exact search emits (max differing movies + 1) keys in each of about two size classes.
        estimated_postings = (
            num_histories * banding.bands
            if banding
            else 2 * (num_histories + total_movies * (1 / threshold - 1))
        )
        return cls(
            key_fn,
            threshold,
            hot_keys,
            estimate_num_partitions(histories.sparkSession, estimated_postings),
        )

    def ordinary(self, histories: DataFrame, *extra_columns: str) -> SaltedRows:
        """Return the postings outside hot buckets, shuffled once for both sides of a self-join."""
        postings = build_postings(histories, self.keys, self.threshold, *extra_columns)
        if self.hot_keys is not None:
            postings = postings.join(self.hot_keys, "bucket", "left_anti")
        return SaltedRows(postings.repartition(self.tasks, "bucket"), ["bucket"], None)

    def crowded(self, histories: DataFrame) -> SaltedRows:
        """Return the postings in hot buckets. `hot_keys` must not be None."""
        postings = build_postings(histories, self.keys, self.threshold)
        postings = postings.join(self.hot_keys, "bucket", "left_semi")
        return SaltedRows(written_copy(postings), ["bucket"], self.hot_keys)

    def file(self, histories: DataFrame) -> list[SaltedRows]:
        """Return all postings, split into groups with disjoint buckets."""
        hot_postings = [] if self.hot_keys is None else [self.crowded(histories)]
        return [self.ordinary(histories), *hot_postings]


def with_other_prefix(rows: DataFrame, *shared: str) -> DataFrame:
    """Prefix all columns except `shared` with `other_`, for the right side of a self-join."""
    return rows.toDF(
        *(name if name in shared else f"other_{name}" for name in rows.columns)
    )


def may_reach_threshold(threshold: Fraction, banding: Banding | None) -> Column:
    """Build a predicate for the posting pairs whose histories may reach `threshold`.

    The size and parity filters have no false negatives, but are weak for long histories. With a
    `banding`, its minwise filter prunes those as well. For pairs with a short history, that filter
    is applied later, in `verified`.
    """

    def hamming_distance_sql(
        sketch_columns: tuple[str, ...], num_words: int | None = None
    ) -> str:
        """Build SQL for the Hamming distance between two sketches XOR-folded to `num_words`."""
        xor_exprs, num_words = [
            f"{column} ^ other_{column}" for column in sketch_columns
        ], num_words or len(sketch_columns)
        return " + ".join(
            f"bit_count({' ^ '.join(xor_exprs[i::num_words])})"
            for i in range(num_words)
        )

    parity_distance = hamming_distance_sql(PARITY_COLUMNS)
    for num_words, max_size in reversed(_narrow_sketch_size_limits(threshold).items()):
        parity_distance = f"if(least(size, other_size) <= {max_size}, {hamming_distance_sql(PARITY_COLUMNS, num_words)}, {parity_distance})"
    numerator = threshold.numerator
    denominator = threshold.denominator
    conditions = [
        f"least(size, other_size) * {denominator} >= greatest(size, other_size) * {numerator}",
        f"({parity_distance}) * {denominator + numerator} <= (size + other_size) * {denominator - numerator}",
    ]
    if banding:
        min_sizes_sql = ", ".join(map(str, banding.least_sizes(threshold)))
        minwise_condition = f"size + other_size >= array({min_sizes_sql})[{hamming_distance_sql(MINWISE_COLUMNS)}]"
        conditions.append(
            f"(least(size, other_size) <= {SHORT_HISTORY_SIZE} OR {minwise_condition})"
        )
    return F.expr(" AND ".join(conditions))


def join_postings(
    postings: SaltedRows, condition: Column, probes: DataFrame | None = None
) -> DataFrame:
    """Return the pairs of postings that share a bucket and satisfy `condition`.

    Joins `postings` with `probes` if given, and otherwise with itself.
    """
    left_id = F.col("history_id")
    right_id = F.col("other_history_id")
    right = replace(
        postings,
        rows=with_other_prefix(postings.rows if probes is None else probes, "bucket"),
    )
    if probes is not None and postings.hot_keys is not None:
        right = SaltedRows.of(right.rows, postings.on, PAIR_SLICE_ROWS)
    joined = postings.meet(right)
    return joined.filter(
        (left_id < right_id if probes is None else left_id != right_id) & condition
    )


def deduplicate_pairs(*pair_dfs: DataFrame) -> DataFrame:
    """Union `pair_dfs` and return the distinct pairs, with history_id < other_history_id."""
    normalized_dfs = (
        pairs.select(F.least(*PAIR_ID_COLUMNS), F.greatest(*PAIR_ID_COLUMNS)).toDF(
            *PAIR_ID_COLUMNS
        )
        for pairs in pair_dfs
    )
    return reduce(DataFrame.union, normalized_dfs).distinct()


def candidates(threshold: Fraction, *posting_pairs: DataFrame) -> DataFrame:
    """Filter `join_postings` results by their wide sketches and deduplicate the remaining pairs.

    False positives grow quadratically with the number of users, so they are dropped before any
    shuffle. The filter never drops a pair that reaches `threshold`.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sketch_columns = ("wide", "other_wide")

    def filter_by_wide_sketch(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            min_differences = difference_lower_bounds(
                *(binary_to_words(batch[name]) for name in sketch_columns)
            )
            yield batch.select(PAIR_ID_COLUMNS).filter(
                min_differences <= batch["allowed"].to_numpy()
            )

    max_differences_expr = f"(size + other_size) * {denominator - numerator} div {denominator + numerator} AS allowed"
    pairs = reduce(
        DataFrame.union,
        (
            df.selectExpr(*PAIR_ID_COLUMNS, *sketch_columns, max_differences_expr)
            for df in posting_pairs
        ),
    )
    return deduplicate_pairs(
        pairs.mapInArrow(filter_by_wide_sketch, pairs.select(*PAIR_ID_COLUMNS).schema)
    )


def verified(
    pairs: DataFrame,
    histories: DataFrame,
    threshold: Fraction,
    salted: bool = False,
    banding: Banding | None = None,
) -> DataFrame:
    """Return the pairs that reach `threshold`, with exact `shared_movies` and `jaccard` columns.

    Extra columns of both histories are preserved, with the second's prefixed by `other_`. Set
    `salted` to handle skew when one history may appear in a large fraction of the pairs. With a
    `banding`, pairs must also pass its minwise filter.
    """
    hot_keys_by_side = [None, None]
    if salted:
        pairs = materialize(pairs)
        hot_keys_by_side = [
            SaltedRows.of(pairs, [join_key]).hot_keys for join_key in PAIR_ID_COLUMNS
        ]
    if all(hot_keys is None for hot_keys in hot_keys_by_side):
        # Repartition up front so both joins reuse a single shuffle of the histories.
        histories = histories.repartition("history_id")
    for join_key, side, hot_keys in zip(
        PAIR_ID_COLUMNS, (histories, with_other_prefix(histories)), hot_keys_by_side
    ):
        pairs = SaltedRows(pairs, [join_key], hot_keys).join(side)
    intersection_size = F.col("shared_movies")
    union_size = F.col("both_sizes") - F.col("shared_movies")
    shared_movies = F.size(F.array_intersect("movies", "other_movies")).cast("long")
    similar_pairs = (
        pairs.withColumn("shared_movies", shared_movies)
        .withColumn("both_sizes", F.size("movies") + F.size("other_movies"))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .withColumn("jaccard", intersection_size / union_size)
        .drop("both_sizes")
    )
    if banding:
        return _filter_by_minwise_sketch(similar_pairs, banding.least_sizes(threshold))
    return similar_pairs.drop(*MOVIE_LIST_COLUMNS)


def _filter_by_minwise_sketch(pairs: DataFrame, min_sizes: np.ndarray) -> DataFrame:
    """Keep the pairs that pass the minwise filter and drop their movie list columns."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            sides = [to_ragged(batch[name]) for name in MOVIE_LIST_COLUMNS]
            left_sketches, right_sketches = (
                minwise_sketches(*side, len(MINWISE_COLUMNS)) for side in sides
            )
            hamming_distances = np.bitwise_count(
                (left_sketches ^ right_sketches).view(np.uint64)
            ).sum(axis=0)
            combined_sizes = sum(sizes for _, sizes in sides)
            yield batch.drop_columns(MOVIE_LIST_COLUMNS).filter(
                combined_sizes >= min_sizes[hamming_distances]
            )

    return pairs.mapInArrow(filter_batches, pairs.drop(*MOVIE_LIST_COLUMNS).schema)


def find_similar_histories(
    histories: DataFrame,
    threshold: Fraction,
    banding: Banding | None,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct `verified` pairs among `histories`, which must be materialized.

    `involving` restricts the search to pairs that include one of its history_ids.
    """
    buckets = Buckets.of(histories, threshold, banding)
    prefilter = may_reach_threshold(threshold, banding)
    if involving is None:
        posting_pairs = [
            join_postings(postings, prefilter) for postings in buckets.file(histories)
        ]
    else:
        query_flags = involving.select(
            "history_id", F.lit(True).alias("sought")
        ).distinct()
        flagged_histories = materialize(
            histories[["history_id", "movies"]].join(query_flags, "history_id", "left")
        )
        query_postings, other_postings = (
            buckets.file(flagged_histories.filter(condition))
            for condition in ("sought", "sought IS NULL")
        )
        posting_pairs = [
            join_postings(postings, prefilter) for postings in query_postings
        ]
        posting_pairs += [
            join_postings(postings, prefilter, probes.rows)
            for postings, probes in zip(other_postings, query_postings)
        ]
    return verified(
        candidates(threshold, *posting_pairs), histories, threshold, banding=banding
    )
