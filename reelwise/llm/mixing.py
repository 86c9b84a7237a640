"""Resample the sources of a corpus to match target mixture weights.

Each source gets a word budget. It is filled first with complete epochs, in which every document
appears once, and then with a weighted sample without replacement (Efraimidis and Spirakis, 2006):
each document gets an exponentially distributed key divided by its quality, and documents are
selected in key order until their cumulative size reaches the budget.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.frames import SizedTable, uniform
from reelwise.sources.scratch import written_copy

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Keys are sorted within bins, this many per factor of e. For any quality weights, a bin is expected
# to hold at most 1/2,700 of its source, so a large source is never sorted in a single task.
BINS_PER_LOG_UNIT = 1_024


def extract_words(text: Column | str) -> Column:
    """Split a text on ASCII whitespace, returning an empty array for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def lexical_diversity(text: Column | str) -> Column:
    """Return a cheap quality weight, at most 1, that is low for repetitive texts of any length.

    This is Herdan's C: the log of the distinct word count over the log of the total word count.
    """
    words = extract_words(text)
    return F.log(F.size(F.array_distinct(words)) + 2) / F.log(F.size(words) + 2)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with the number of `copies` of each document to include in the mix.

    A budget of `total_share` times the corpus word count is split by `weights` (source, weight),
    with each source capped at `max_epochs` times its own word count. Returns one row per input row:
    doc_id, source, text_hash, size, source_size, target (the source's budget), copies and `taken`
    (words selected). Documents are not split, so a source misses its target by at most half a document.

    A null source is treated as a regular source; sources without a positive weight get no budget.
    Null and empty texts have size 0. Documents whose `quality` is null, NaN or not positive are
    sampled last. Rows with the same doc_id and text tie and are sampled together.
    """
    raw_weight = F.nanvl(
        (F.lit(1) if quality is None else quality).cast("double"), F.lit(0.0)
    )
    weight = F.least(F.greatest(raw_weight, F.lit(1e-100)), F.lit(1e100))
    text_hash = F.xxhash64("text")
    sampling_key = -F.log(uniform("doc_id", text_hash, seed=seed)) / weight
    doc_stats = written_copy(
        documents.select(
            "doc_id",
            _null_safe_source_key(),
            text_hash.alias("text_hash"),
            F.size(extract_words("text")).cast("long").alias("size"),
            sampling_key.alias("key"),
        )
    ).withColumn("key_range", F.floor(F.log("key") * BINS_PER_LOG_UNIT))

    bins = doc_stats.groupBy("origin", "key_range").agg(F.sum("size").alias("words"))
    cumulative_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("key_range")
    )
    bins = written_copy(bins.withColumn("offset", cumulative_words - F.col("words")))
    sources = bins.groupBy("origin").agg(F.sum("words").alias("source_size"))
    targets = SizedTable.of(
        _allocate_word_budgets(sources, weights, total_share, max_epochs)
    )
    bins = targets.onto(bins, "origin", skewed=False)

    bin_window = Window.partitionBy("origin", "key_range").orderBy("key")
    tied_words = F.sum("size").over(
        bin_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = F.col("offset") + F.sum("size").over(bin_window) - tied_words / 2
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = midpoint < F.col("target") - full_epochs * F.col("source_size")
    plan = doc_stats.join(bins, ["origin", "key_range"]).select(
        "doc_id",
        "origin.source",
        "text_hash",
        "size",
        "source_size",
        "target",
        (full_epochs + is_sampled.cast("long")).alias("copies"),
    )
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document, with all its columns, `copies` times as given by a `mix_sources` plan."""
    document_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    rows = documents.select(
        document_key.alias("identity"), F.struct("*").alias("document")
    )
    plan_key = F.struct("doc_id", "source", "text_hash").alias("identity")
    copy_counts = (
        plan.filter("copies > 0").groupBy(plan_key).agg(F.max("copies").alias("copies"))
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        rows.join(copy_counts, "identity")
        .select("document", copy_index)
        .select("document.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return F.struct("source").alias("origin")


def _allocate_word_budgets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate words by weight, redistributing the excess until no source exceeds its cap."""
    valid_weights = weights.select(
        _null_safe_source_key(), F.col("weight").cast("double")
    )
    valid_weights = valid_weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < math.inf)
    )
    valid_weights = valid_weights.groupBy("origin").agg(F.max("weight").alias("weight"))
    sources = written_copy(
        sources.join(valid_weights, "origin", "left").fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(F.col("weight") * words_per_weight, cap)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = (total_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
