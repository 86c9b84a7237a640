from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.corpus import plan_production_mix
from reelwise.llm.mixing import apply_mix, mix_sources
from reelwise.sources.scratch import written_copy
from tests.llm.support import generate_text, with_conflicting_columns, split_words
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def compute_production_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: [3, 1, 2][index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_production_mix(plan, documents):
    sources = {doc_id: source for doc_id, _, source in documents}
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text, _ in documents]
    assert_same_rows([(row.doc_id, row.size) for row in plan], word_counts)
    by_source = defaultdict(list)
    for row in plan:
        by_source[sources[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_production_targets(sizes).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        copies = [row.copies for row in rows]
        assert max(copies) <= min(2, min(copies) + 1)
        assert all(row.taken == row.copies * row.size for row in rows)


def test_sample_corpus_meets_source_targets(spark, corpus):
    documents = corpus.documents.select("doc_id", "text", "source").collect()
    assert_production_mix(queries.source_mix(spark, corpus.folder).collect(), documents)


def test_plan_and_apply_mix_handle_edge_case_rows(frame, tight_limits):
    sources = [None, "", "Z", "a", "a", "a", "é"]
    rows = [(n, generate_text(n, 5 + n % 40), sources[n % 7]) for n in range(200)]
    rows += [
        (200, None, "blank"),
        (201, " ", "a"),
        (202, generate_text(1, 30_000), "Z"),
        (None, "x", "Z"),
    ]
    rows += [(203, "twice", None)] * 2
    documents = with_conflicting_columns(
        frame(rows, DOCUMENT_SCHEMA), "size", "key", "copies", "document"
    )
    plan = written_copy(plan_production_mix(documents))
    assert_production_mix(plan.collect(), rows)
    mixed = apply_mix(documents, plan)
    assert mixed.columns == documents.columns
    expected_copies = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies


def test_quality_weighted_sampling_matches_exponential_key_distribution(spark, frame):
    documents = spark.range(12_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = F.array(*map(F.lit, [1.0, 3.0, float("nan")]))[
        (F.col("doc_id") % 3).cast("int")
    ]
    weights = frame([("a", 1.0), ("absent", 5.0)], WEIGHT_SCHEMA)
    plans = [
        sorted(mix_sources(df, weights, 0.3, 1, quality).collect())
        for df in (documents, documents.repartition(3))
    ]
    assert plans[0] == plans[1]
    assert sum(row.taken for row in plans[0]) == 3_600
    drop_rates = [
        np.mean([row.copies == 0 for row in plans[0][group::3]]) for group in range(3)
    ]
    assert drop_rates[1] == pytest.approx(drop_rates[0] ** 3, abs=0.04)
    assert drop_rates[2] == 1


def test_sources_without_weight_are_excluded_even_when_budget_is_unmet(frame):
    documents = frame([(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], DOCUMENT_SCHEMA)
    plan = mix_sources(
        documents, frame([("x", 1.0), ("y", None)], WEIGHT_SCHEMA), 10, 3
    )
    assert_same_rows(plan.select("doc_id", "copies"), [(1, 3), (2, 0), (3, 0)])


def test_empty_corpus_returns_no_rows(frame):
    assert plan_production_mix(frame([], DOCUMENT_SCHEMA)).collect() == []
