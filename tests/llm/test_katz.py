import math
import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import katz, ngram_counts, queries
from reelwise.llm.corpus import Corpus
from reelwise.llm.katz import KatzModel
from reelwise.llm.records import Exchange, pack_records, to_replicas, unpack_blocks
from reelwise.session import BROADCAST_ROWS
from tests.llm.support import generate_text, with_conflicting_columns, split_words
from tests.support import assert_same_rows, get_executed_plan

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END_TOKEN = None


def reference_tokenise(text):
    return [word.translate(LOWERCASE_TABLE) for word in split_words(text)] + [END_TOKEN]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for history, word in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.following[history[start:]][word] += 1
        self.frequencies = Counter(
            (len(history), n)
            for history, counts in self.following.items()
            for n in counts.values()
        )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def events(self, text):
        padded = [END_TOKEN] * (self.order - 1) + reference_tokenise(text)
        ngrams = zip(*(padded[start:] for start in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def discounted(self, history_length, count):
        n = [self.frequencies[history_length, r] for r in range(7)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return count
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * ratio if 0 < ratio < 1 else count

    def seen(self, history):
        counts = self.following[history]
        discounted_counts = {
            word: self.discounted(len(history), count) for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def backoff(self, history):
        seen_probs = self.seen(history)
        lower_order_mass = (
            sum(self.chance(history[1:], word) for word in seen_probs) if history else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def chance(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        lower_order_prob = (
            self.chance(history[1:], word)
            if history
            else 1 / (len(self.following[()]) + 1)
        )
        return self.backoff(history) * lower_order_prob

    def figures(self, text):
        unigrams = self.following[()]
        tokens = reference_tokenise(text)
        total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        return (
            len(tokens),
            sum(token in unigrams for token in tokens),
            sum(math.log10((unigrams[token] + 0.1) / total) for token in tokens),
            sum(math.log10(self.chance(*event)) for event in self.events(text)),
        )


def test_pack_unpack_round_trip():
    records = np.array([[0, -1, 2**63 - 1], [-(2**63), 5, 300]])
    (unpacked,) = unpack_blocks(
        pa.table({"records": [3], "block": [pack_records(records)]})
    )
    assert np.array_equal(unpacked, records)


def test_replica_assignment_is_independent_of_packing():
    def get_assignments(*chunks):
        blocks = [(7, chunk.shape[1], pack_records(chunk), 4) for chunk in chunks]
        blocks.append((8, 1, pack_records(np.array([[-1], [0]])), None))
        batch = pa.record_batch(
            list(zip(*blocks)), ["shard", "records", "block", "replicas"]
        )
        routed = pa.Table.from_batches(to_replicas([batch]))
        rows = zip(routed.to_pylist(), unpack_blocks(routed))
        return sorted(
            (word, row["shard"], row["replica"])
            for row, block in rows
            for word in block[0]
        )

    records = np.stack([np.arange(300), np.arange(300) // 5])
    assignments = get_assignments(records)
    assert assignments == get_assignments(*np.hsplit(records[:, ::-1], [7, 100]))
    assert [word for word, *_ in assignments] == list(range(-1, 300))
    assert {assignment[1:] for assignment in assignments} == {
        (7, 0),
        (7, 1),
        (7, 2),
        (7, 3),
        (8, 0),
    }


def test_sample_corpus_matches_reference_model(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = dict(Corpus(spark, folder).documents.select("doc_id", "text").collect())
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=2
    )
    expected = []
    train_tokens = reference.following[()].total()
    for doc_id, text in texts.items():
        metrics = reference.figures(text)
        expected.append(
            (doc_id, held_out[doc_id], *metrics[:2], train_tokens, *metrics[2:])
        )
    assert_same_rows(queries.language_model_scores(spark, folder), expected)


def test_gibberish_scores_below_unseen_prose(frame):
    model = KatzModel.fit(frame((n, generate_text(n, 50)) for n in range(60)))
    scores = model.score(
        frame(
            [
                (1, generate_text("new", 200)),
                (2, generate_text("new", 200, list("qxzjwv"))),
            ]
        )
    )
    prose_score, gibberish_score = (row.score for row in sorted(scores.collect()))
    assert prose_score > gibberish_score


def test_trigram_model_with_hot_keys_rare_words_and_multi_hop_shuffle(
    frame, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "COMMON_WORDS", 20)
    monkeypatch.setattr(ngram_counts, "Exchange", partial(Exchange, fan_out=3))
    monkeypatch.setattr(katz, "LOAD_SAMPLE", 1.0)
    rng = random.Random(3)
    train_texts = [
        f"{generate_text(n, rng.randint(1, 60))} {'Of the ' * 8}" for n in range(150)
    ]
    train_texts += [None, "", "É é", train_texts[0]]
    eval_texts = [
        *train_texts[:20],
        None,
        "É unseen",
        generate_text("new", 300),
        "of the " * 60_000,
    ]
    documents = with_conflicting_columns(
        frame(enumerate(eval_texts)), "shard", "count", "score", "n"
    )
    model = KatzModel.fit(frame((None, text) for text in train_texts), order=3)
    reference = ReferenceKatzModel(train_texts, order=3)
    assert_same_rows(
        model.score(documents),
        [(n, *reference.figures(t)) for n, t in enumerate(eval_texts)],
    )
    for history in [
        (END_TOKEN, END_TOKEN),
        ("of", "the"),
        ("unseen", "ka"),
        ("ka", "unseen"),
    ]:
        outcomes = [
            *reference.following[()],
            *["unknown"] * (len(reference.following[()]) + 1),
        ]
        assert sum(
            reference.chance(history, word) for word in outcomes
        ) == pytest.approx(1, abs=1e-12)


def test_empty_model_handles_duplicate_and_null_ids(frame):
    model = KatzModel.fit(frame([]))
    assert model.score(frame([])).collect() == []
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (-2, None)]
    assert_same_rows(
        model.score(frame(rows)), [(1, 6, 0, 0.0, 0.0), (-2, 1, 0, 0.0, 0.0)]
    )


def test_skewed_shard_uses_one_python_worker_per_task(frame, configure, monkeypatch):
    monkeypatch.setattr(katz, "LOAD_SAMPLE", 1.0)
    train_texts = [generate_text(n, 30) for n in range(20)]
    eval_texts = ["of the " * 120_000, generate_text(1, 30)]
    model = KatzModel.fit(frame(enumerate(train_texts)))
    reference = ReferenceKatzModel(train_texts, order=2)
    expected = [(n, *reference.figures(text)) for n, text in enumerate(eval_texts)]
    scores = model.score(frame(enumerate(eval_texts)))
    assert (
        max(
            stage.count("InArrow")
            for stage in get_executed_plan(scores).split("Exchange")
        )
        == 1
    )
    assert_same_rows(scores, expected)
    configure(BROADCAST_ROWS.setting, 0)
    assert_same_rows(model.score(frame(enumerate(eval_texts))), expected)


def test_pack_unpack_avoids_extra_memory_copies():
    records = np.arange(-500_000, 500_000).reshape(4, -1)
    tracemalloc.start()
    try:
        (unpacked,) = unpack_blocks(
            pa.table({"records": [250_000], "block": [pack_records(records)]})
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(unpacked, records)
    assert peak < 2.5 * records.nbytes
