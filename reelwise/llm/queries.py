"""Queries that run each corpus operator on its full table with the production settings."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import bpe
from reelwise.llm.corpus import (
    Corpus,
    in_fold,
    limit_arrow_batch_size,
    plan_production_mix,
    build_production_url_rules,
    load_production_vocabulary,
)
from reelwise.llm.embedding_dedup import EmbeddingDedup
from reelwise.llm.jaccard_join import ChosenPathJoin
from reelwise.llm.katz import KatzModel
from reelwise.llm.language import LanguageIdentifier
from reelwise.llm.neighbours import NeighbourIndex
from reelwise.llm.personal_data import BASE_PII_TYPES, find_personal_data
from reelwise.llm.quality import QualityClassifier
from reelwise.llm.url_filter import filter_urls

NUM_NEIGHBOURS = 20
# Vectors whose id is a multiple of this are used as queries.
QUERY_STRIDE = 20


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with a third of the labels held out."""
    corpus = Corpus(spark, data_dir)
    is_held_out = in_fold(1, 3)
    classifier = QualityClassifier.fit(
        corpus.documents, corpus.labels.filter(~is_held_out)
    )
    scored_df = classifier.score(corpus.documents)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode(Corpus(spark, data_dir).documents, vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _sha256_of_ids(column_name: str) -> Column:
    @F.arrow_udf("string")
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        packed_ids = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed_ids], pa.string()
        )

    return compute_digests(column_name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and allow or block verdict."""
    return filter_urls(Corpus(spark, data_dir).pages, build_production_url_rules(spark))


URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    plan = plan_production_mix(Corpus(spark, data_dir).documents)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of the data held out."""
    documents = Corpus(spark, data_dir).documents
    is_held_out = in_fold(2, 4)
    predictions_df = LanguageIdentifier.fit(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII types."""
    annotated_df = find_personal_data(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return annotated_df.select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th vector."""
    embeddings = Corpus(spark, data_dir).embeddings
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return NeighbourIndex.build(embeddings, NUM_NEIGHBOURS).search(queries)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained with a tenth held out."""
    limit_arrow_batch_size(spark)
    documents = Corpus(spark, data_dir).documents
    is_held_out = in_fold(0, 10)
    model = KatzModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (five-word shingle Jaccard >= 0.8)."""
    return ChosenPathJoin().classes(Corpus(spark, data_dir).documents)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate group and links within its label (cosine similarity >= 0.93)."""
    return EmbeddingDedup().groups(Corpus(spark, data_dir).embeddings, within="label")
