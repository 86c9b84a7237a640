"""Portable MinHash signatures of watch histories, which any system with MD5 can reproduce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import has_ids
from reelwise.operators.joins import join_lookup

# Hash h of a movie is the first eight hex digits of the MD5 of 'SEED:h:movie_id'.
SIGNATURE_SEED = 42
SIGNATURE_LENGTH = 64


def _hash_movie_id(h: Column) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(SIGNATURE_SEED), h, "movie_id"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def compute_minhash_signatures(ratings: DataFrame) -> DataFrame:
    """Compute each user's `signature`: the minimum of each hash over their watched movies.

    Each distinct movie is hashed once, regardless of how many rows reference it.
    """
    watched = ratings.filter(has_ids()).select("user_id", "movie_id")
    hashes = F.transform(
        F.sequence(F.lit(0), F.lit(SIGNATURE_LENGTH - 1)), _hash_movie_id
    )
    movie_hashes = watched.select("movie_id").distinct().withColumn("hashes", hashes)
    min_exprs = ", ".join(f"min(hashes[{h}])" for h in range(SIGNATURE_LENGTH))
    return (
        join_lookup(watched, movie_hashes, ["movie_id"])
        .groupBy("user_id")
        .agg(F.expr(f"array({min_exprs})").alias("signature"))
    )


def compute_band_costs(
    signatures: DataFrame, band_widths: Sequence[int] = (2, 4, 8)
) -> DataFrame:
    """Return the LSH bucket count, largest bucket size and pair count per band width and band."""
    band_structs = ", ".join(
        f"struct({width:d} AS band_width, {band} AS band)"
        for width in band_widths
        for band in range(SIGNATURE_LENGTH // width)
    )
    bucket_key = F.expr("slice(signature, band * band_width + 1, band_width)")
    return (
        signatures.selectExpr("signature", f"inline(array({band_structs}))")
        .groupBy("band_width", "band", bucket_key)
        .agg(F.count("*").alias("users"))
        .groupBy("band_width", "band")
        .agg(
            F.count("*").alias("buckets"),
            F.max("users").alias("largest_bucket"),
            F.sum(F.expr("users * (users - 1) div 2")).alias("user_pairs"),
        )
    )
