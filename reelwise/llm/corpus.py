"""The corpus tables, each stored as NAME.parquet in one directory, and the production settings."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.bpe import Vocabulary
from reelwise.llm.mixing import mix_sources, lexical_diversity
from reelwise.operators.ranking import with_running_totals

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
VOCABULARY_FILE = "byte_bpe_50k.json"
# The URL rules as (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Weights are assigned round-robin to the sources, sorted by name with nulls last.
SOURCE_WEIGHTS = [3, 1, 2]
# Size of the mix as a multiple of the corpus word count, and the maximum epochs over any source.
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns doc_id, text, lang, source and n_chars."""
        return self.read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary labels for a subset of the documents, with columns doc_id, quality and toxic."""
        return self.read("labels")

    @property
    def pages(self) -> DataFrame:
        """Web pages, with columns page_id, url and html."""
        return self.read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embeddings, with columns vec_id, embedding and label."""
        return self.read("embeddings")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap at once, which matters when a job's shuffles
    have already filled the heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's doc_id hashes to `fold`, out of `num_folds` deterministic folds."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def build_production_url_rules(spark: SparkSession) -> DataFrame:
    columns = ("verdict", "host", "path")
    rules = (
        F.struct(*(F.lit(v).alias(n) for n, v in zip(columns, rule)))
        for rule in URL_RULES
    )
    return spark.tvf.inline(F.array(*rules))


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan the training data mix, preferring documents with high lexical diversity."""
    sources = documents.select("source").distinct()
    numbered = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    weight_index = ((F.col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = numbered.select(
        "source", F.lit(SOURCE_WEIGHTS)[weight_index].alias("weight")
    )
    return mix_sources(
        documents, weights, MIX_SIZE_RATIO, MAX_EPOCHS, lexical_diversity("text")
    )
