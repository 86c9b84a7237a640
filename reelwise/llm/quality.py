"""A quality classifier: logistic regression on hashed word n-grams."""

from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import bounded_sample
from reelwise.llm.ftrl import Ftrl, SparseRows, sigmoid, vectorise_sample
from reelwise.llm.words import (
    TokenizedTexts,
    hash_strings,
    ngram_hashes,
    lag_symbols,
    make_text_udf,
)

# A word's shape keeps its punctuation and collapses each run of these classes to one character.
SHAPE_CLASSES = {
    r"[\p{Ll}\p{Lo}\p{M}]+": "a",
    r"\p{Lu}\p{Lu}+": "AA",
    r"\p{Lu}": "A",
    r"\pN+": "0",
}
# Sentinel shape for a word that repeats the previous word.
REPEATED_WORD_SYMBOL = np.uint64(1)


def word_features(texts: pa.Array) -> SparseRows:
    """Extract hashed unigram and bigram features from each text's words and word shapes.

    Shapes let the model recognise all-caps text, symbol noise and repetition even in unseen words.
    """
    words = TokenizedTexts.of(texts)
    shapes = words.spellings
    for pattern, replacement in SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = words.hashes()
    is_repeat = word_hashes == lag_symbols(word_hashes, words.counts)
    shape_hashes = np.where(
        is_repeat, REPEATED_WORD_SYMBOL, ~hash_strings(shapes)[words.codes]
    )
    feature_groups = (
        ngram_hashes(hashes, words.counts, 2) for hashes in (word_hashes, shape_hashes)
    )
    return SparseRows.of_hashes(chain.from_iterable(feature_groups), words.counts)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model with one weight per hashed feature, totalling 1 MB regardless of corpus size."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        learner: Ftrl = Ftrl(),
        seed: int = 0,
    ) -> Self:
        """Train on a hash sample of at most `max_examples` labelled documents.

        `labels` holds doc_id and `quality`, 1 for good and 0 for bad. Other values, nulls and
        labels without a matching document are ignored, and duplicate rows count once. With no
        training examples, the model scores every text 0.5.
        """
        valid_labels = labels.select(
            "doc_id", F.col("quality").cast("double").alias("label")
        )
        valid_labels = valid_labels.filter(F.col("label").isin(0, 1)).distinct()
        valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
        sample = bounded_sample(
            valid_labels, "doc_id", valid_labels.count(), max_examples, seed
        )
        examples = vectorise_sample(documents, sample, word_features)
        return cls(
            learner.fit(examples.withColumn("targets", F.array("label")), models=1)
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the whole text is good, and the `predicted` label.

        `predicted` is 1 if the score is at least `threshold`. Scoring needs no shuffle. Null and
        empty texts are scored by the intercept alone.
        """
        scored_df = documents.withColumn("score", self._chance())
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def accepted(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        return documents.filter(self._chance() >= threshold)

    def _chance(self) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(word_features(texts).margins(self.weights)[:, 0]), pa.float64()
            )

        return make_text_udf(predict_proba, "double")("text")
