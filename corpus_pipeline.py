"""Pipeline that converts raw documents into token ids for training.

Each stage consumes the full output of the previous one. That output is checkpointed as Parquet in
shared storage and read back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import bpe
from reelwise.llm.corpus import (
    Corpus,
    limit_arrow_batch_size,
    plan_production_mix,
    load_production_vocabulary,
)
from reelwise.llm.jaccard_join import ChosenPathJoin
from reelwise.llm.mixing import apply_mix
from reelwise.llm.personal_data import redact
from reelwise.llm.quality import QualityClassifier
from reelwise.session import build_session
from reelwise.sources.scratch import written_copy


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Null and empty texts are classified like any other. If there are no labels, all documents are kept.
    """
    limit_arrow_batch_size(spark)
    return QualityClassifier.fit(docs, Corpus(spark, sf_dir).labels).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest doc_id in each group of exact or near duplicates.

    Duplicate rows collapse to one, and null and empty texts form a single group.
    """
    limit_arrow_batch_size(spark)
    return ChosenPathJoin().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute n_chars.

    No rows are dropped. Texts without PII, including null and empty ones, are unchanged.
    """
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated documents keep their doc_id.

    Null is treated as a separate source. Null and empty texts do not count towards a source's quota.
    """
    return apply_mix(docs, plan_production_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as token ids. Null and empty texts produce an empty list."""
    limit_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, load_production_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return one row per document in the final mix."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = written_copy(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
