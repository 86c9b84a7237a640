"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier on character n-grams predicts each bit
(Dietterich and Bakiri, 1995). A text is assigned the language whose codeword is nearest under
loss-weighted decoding (Escalera et al., 2010), which tolerates a few misclassified bits.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import from_matrix
from reelwise.llm.frames import uniform
from reelwise.llm.ftrl import Ftrl, SparseRows, vectorise_sample
from reelwise.llm.words import ngram_hashes, make_text_udf, iter_text_chunks

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000
# Up to this many languages, use an exhaustive code with one bit per binary partition.
MAX_EXHAUSTIVE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 200
MAX_NGRAM_LENGTH = 3
# Characters far outnumber words, so character n-grams are computed in smaller chunks.
CHARACTER_CHUNK_BYTES = 2**17
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, ambiguous: boolean>"


def character_features(texts: pa.Array) -> SparseRows:
    """Return the hashed character n-grams, of length one to three, of each lower-cased text."""
    parts = []
    for chunk in iter_text_chunks(texts, CHARACTER_CHUNK_BYTES):
        padded = [f" {text or ''} ".lower() for text in texts[chunk].to_pylist()]
        lengths = np.array([len(text) for text in padded], np.int64)
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        rows = SparseRows.of_hashes(
            ngram_hashes(code_points, lengths, MAX_NGRAM_LENGTH), lengths
        )
        parts.append((rows.indices, rows.values, rows.lengths))
    return SparseRows(*map(np.concatenate, zip(*parts)))


def build_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Build a 1/-1 codeword per language: the exhaustive code, or the best of several random codes."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    num_bits = math.ceil(6 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1, -1], (num_languages, 1)), num_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)),
        key=separation,
    )


def separation(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    num_bits = code.shape[1]
    distances = (num_bits - code.astype(float) @ code.T) / 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=num_bits))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier; `code` and `trust` have a row per language and a column per bit.

    `weights` holds the bit classifiers, and `trust` their accuracy, normalised to sum to 1 per row.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = 12_000,
        learner: Ftrl = Ftrl(),
        seed: int = 0,
    ) -> Self:
        """Train on `text` and `lang` from a hash-based sample of at most `max_examples` documents.

        The sample is stratified with an equal quota per language to limit class imbalance. Rows
        with a null lang or doc_id are ignored, and duplicate rows count once.
        """
        labelled = documents.select("doc_id", "lang").dropna()
        class_sizes = dict(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(class_sizes) > MAX_LANGUAGES:
            raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
        languages = sorted(class_sizes)
        code = build_codewords(len(languages), seed)
        if not languages:
            return cls(languages, code, np.empty(0), np.empty(0))

        label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        class_size = F.lit([class_sizes[language] for language in languages])[
            F.col("label")
        ]
        approx_rank = uniform("doc_id", seed=seed) * class_size
        sample = labelled.select("doc_id", label.alias("label"))
        sample = sample.filter(approx_rank < max_examples / len(languages)).distinct()
        sample = sample.orderBy(approx_rank, "label").limit(max_examples)
        examples = vectorise_sample(documents, sample, character_features)
        target_bits = F.from_json(
            F.lit(str((code > 0).astype(int).tolist())), "array<array<int>>"
        )
        examples = examples.withColumn("targets", target_bits[F.col("label")])
        weights = learner.fit(examples, models=code.shape[1])
        return cls(
            languages,
            code,
            weights,
            _compute_bit_reliability(examples, weights, len(languages)),
        )

    def predict(self, documents: DataFrame, min_lead: float = 0.5) -> DataFrame:
        """Add the columns `lang_pred`, `score` (0 to 1) and `ambiguous`, without a shuffle.

        A text is ambiguous if its top two scores differ by less than `min_lead`; ties go to the
        language that sorts first. Null texts and texts without letters are labelled `und` and
        ambiguous, with score 0, as are all texts if the model has no languages.
        """
        decode_udf = make_text_udf(
            lambda texts: self._decode(texts, min_lead), PREDICTION_SCHEMA
        )
        decoded = documents.withColumn("lang_pred", decode_udf("text"))
        fields = ("lang_pred", "score", "ambiguous")
        return decoded.withColumns({name: F.col("lang_pred")[name] for name in fields})

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to language probabilities using loss-weighted decoding."""
        distances = sum(
            np.logaddexp(0, -bit * margins) @ (self.trust * (self.code == bit)).T
            for bit in (1, -1)
        )
        # The bits in which two codewords differ reflect the same evidence; rescale to count it once.
        distances *= self.code.shape[1] / max(separation(self.code), 1)
        odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return odds / odds.sum(axis=1, keepdims=True)

    def _decode(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        # Column 0 represents `und`, which is selected only when all probabilities are zero.
        probs = np.zeros((len(texts), max(len(self.languages), 1) + 1))
        if self.languages:
            probs[:, 1:] = self.chances(character_features(texts).margins(self.weights))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        probs[~has_letter.to_numpy(zero_copy_only=False)] = 0
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            probs.argmax(axis=1)
        )
        columns = [
            predictions,
            pa.array(best),
            pa.array((best == 0) | (best - second_best < min_lead)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def _compute_bit_reliability(
    examples: DataFrame, weights: np.ndarray, num_languages: int
) -> np.ndarray:
    """Return each bit classifier's smoothed accuracy, normalised to sum to 1 per language."""

    @F.arrow_udf("array<double>")
    def compute_margins(vectors: pa.Array) -> pa.Array:
        return from_matrix(SparseRows.from_arrow(vectors).margins(weights))

    bit_margins = examples.select(
        "label", "targets", compute_margins("vector").alias("margins")
    )
    bit_margins = bit_margins.select(
        "label", "targets", F.posexplode("margins").alias("bit", "margin")
    )
    is_correct = (F.col("margin") > 0) == (F.col("targets")[F.col("bit")] == 1)
    accuracy_df = bit_margins.groupBy("label", "bit").agg(
        (F.count_if(is_correct) + 1) / (F.count("*") + 2)
    )
    accuracy = np.full((num_languages, len(weights)), 0.5)
    for label, bit, bit_accuracy in accuracy_df.collect():
        accuracy[label, bit] = bit_accuracy
    return accuracy / accuracy.sum(axis=1, keepdims=True)
