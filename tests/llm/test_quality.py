import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.ftrl import NUM_FEATURES, Ftrl
from reelwise.llm.quality import QualityClassifier, word_features
from reelwise.llm.words import TokenizedTexts
from tests.llm.support import generate_text, with_conflicting_columns, split_words


def generate_corrupted_text(seed: int, num_words: int = 40) -> str:
    """Generate low-quality text: uppercase words with "!!" for odd seeds, repeated words for even seeds."""
    clean_words = generate_text(seed, num_words).split()
    return " ".join(
        f"{word.upper()}!!" if seed % 2 else f"{word} {word} {word}"
        for word in clean_words
    )


@pytest.fixture(scope="module")
def labelled(frame):
    documents = [
        (n, generate_corrupted_text(n) if n % 3 == 0 else generate_text(n, 40))
        for n in range(120)
    ]
    labels = [(n, int(n % 3 != 0)) for n in range(120)]
    edge_case_labels = [(1, 1), (2, None), (4, 7), (None, 0), (404, 0)]
    documents = with_conflicting_columns(
        frame([*documents, documents[1]]), "label", "vector", "turn"
    )
    return documents, frame(labels + edge_case_labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(labelled):
    return QualityClassifier.fit(*labelled, max_examples=100)


def test_words_are_split_on_ascii_whitespace_only():
    texts = [None, "", " \t", " a\x0bb\r\n", "c\u00a0d\x1fe  é", "a"]
    words = TokenizedTexts.of(pa.array(texts))
    assert words.spellings.take(words.codes).to_pylist() == [
        w for t in texts for w in split_words(t)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_features_are_independent_of_other_texts_in_batch():
    batch_features = (
        word_features(pa.array(["b a", None, "a a b", ""])).to_arrow().to_pylist()
    )
    assert (
        batch_features[2]
        == word_features(pa.array(["a a b"])).to_arrow().to_pylist()[0]
    )
    assert batch_features[1] == batch_features[3] == {"indices": [], "values": []}


def test_ftrl_weights_match_published_update_rule(frame):
    learner = Ftrl(alpha=0.3, beta=1.0, l1=0.05, l2=0.5, epochs=2, shards=1)
    value = 0.5
    schema = "doc_id long, vector struct<indices: array<int>, values: array<float>>"
    example = frame([(1, {"indices": [7, 8], "values": [value, 0.001]})], schema)
    weights = learner.fit(example.withColumn("targets", F.array(F.lit(1.0))), models=1)[
        0
    ]

    def compute_weight(z, n):
        return (
            -(z - math.copysign(0.05, z))
            / ((1 + math.sqrt(n)) / 0.3 + 0.5)
            * (abs(z) > 0.05)
        )

    state = {value: (0.0, 0.0), 1.0: (0.0, 0.0)}
    for _ in range(2):
        error = (
            1 / (1 + math.exp(-sum(x * compute_weight(*zn) for x, zn in state.items())))
            - 1
        )
        for x, (z, n) in state.items():
            new_n = n + (error * x) ** 2
            state[x] = (
                z + error * x - (new_n**0.5 - n**0.5) / 0.3 * compute_weight(z, n),
                new_n,
            )
    assert weights[[7, NUM_FEATURES]] == pytest.approx(
        [compute_weight(*zn) for zn in state.values()], 1e-5
    )
    assert np.count_nonzero(weights) == 2


def test_classifies_held_out_documents_accurately(spark, corpus):
    scored = queries.quality_scores(spark, corpus.folder)
    rows = scored.join(corpus.labels, "doc_id", "left").collect()
    assert len(rows) == corpus.documents.count()
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    for label in (0, 1):
        held_out = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_scores_edge_case_rows_without_truncating_text(frame, classifier):
    text_with_corrupted_tail = (
        f"{generate_text('start', 2_000)} {generate_corrupted_text(1, 200_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text("new", 30)),
        (3, generate_text("new", 30)),
        (None, text_with_corrupted_tail),
    ]
    documents = with_conflicting_columns(frame(rows), "score", "predicted", "note")
    scored = classifier.score(documents).collect()
    assert [(row.doc_id, row.note) for row in scored] == [
        (row[0], "extra") for row in rows
    ]
    assert scored[0].score == scored[1].score and 0 < scored[0].score < 1
    assert [row.predicted for row in scored[2:]] == [1, 1, 0]
    accepted_rows = (
        classifier.accepted(documents).filter("doc_id IS NULL OR doc_id = 3").collect()
    )
    assert [(row.doc_id, row.score) for row in accepted_rows] == [(3, "extra")] * 2


def test_model_is_independent_of_partitioning(labelled, classifier):
    documents, labels = labelled
    retrained = QualityClassifier.fit(
        documents.repartition(5), labels.repartition(2), max_examples=100
    )
    assert np.array_equal(retrained.weights, classifier.weights)


def test_empty_training_set_scores_every_text_one_half(frame):
    empty_inputs = frame([]), frame([], "doc_id long, quality int")
    untrained = QualityClassifier.fit(*empty_inputs, learner=Ftrl(epochs=1))
    assert untrained.score(frame([])).collect() == []
    assert untrained.score(frame([(1, "a")])).collect() == [(1, "a", 0.5, 1)]
