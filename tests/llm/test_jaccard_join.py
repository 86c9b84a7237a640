import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import components, linking, queries
from reelwise.llm.jaccard_join import ChosenPathJoin
from reelwise.llm.shingles import ShingleSets
from reelwise.session import BROADCAST_ROWS, JOIN_SLICE_ROWS, PAIR_SLICE_ROWS
from tests.llm.support import (
    compute_degrees_and_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def get_shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(texts):
    sets = {doc_id: get_shingles(text) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    pairs = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 9 * n >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    node_stats = compute_degrees_and_components(texts, pairs).items()
    return [
        (doc_id, root, degree, doc_id == root) for doc_id, (degree, root) in node_stats
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_tiled_jaccard_is_exact_and_sketches_approximate_it():
    texts = [
        apply_random_edits(generate_text(n % 40, 120), n, n % 4) for n in range(150)
    ] + [None, "a b", "A  b", "a"]
    sets = ShingleSets.of(pa.array(texts), 5)
    reference_sets = [get_shingles(text) for text in texts]
    exact = np.array(
        [[len(a & b) / len(a | b) for b in reference_sets] for a in reference_sets]
    )
    all_rows = slice(0, len(texts))
    assert np.array_equal(sets.jaccard(all_rows, all_rows), exact)
    assert np.array_equal(
        sets.jaccard(slice(0, 9), slice(9, len(texts))), exact[:9, 9:]
    )
    sketches = sets.sketches(seed=0)
    errors = ((sketches[:, None] == sketches).mean(axis=2) - exact)[
        (exact > 0.5) & (exact < 1)
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_higher_recall_requires_more_runs():
    assert ChosenPathJoin(recall=0.5).runs() < ChosenPathJoin().runs() < 30
    with pytest.raises(ValueError, match="out of reach"):
        ChosenPathJoin(recall=1.0).runs()


def test_sample_corpus_matches_brute_force(spark, corpus):
    expected = brute_force(dict(corpus.documents.select("doc_id", "text").collect()))
    assert sum(row[2] for row in expected) > 100
    assert_same_rows(queries.near_duplicate_classes(spark, corpus.folder), expected)


def test_clusters_chains_and_shared_passage_match_brute_force_across_splits_and_tiles(
    frame, configure
):
    configure(PAIR_SLICE_ROWS.setting, 40)
    configure(BROADCAST_ROWS.setting, 20)
    configure(JOIN_SLICE_ROWS.setting, 30)
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(generate_text("crowd", 150), n, 1 + n % 3)
        for n in range(100)
    ]
    texts += [
        f"{generate_text('passage', 110)} {generate_text(n, 45)}" for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [texts[0]] * 100
    random.Random(4).shuffle(texts)
    result = ChosenPathJoin(small_bucket=20).classes(frame(enumerate(texts)))
    assert_same_rows(result, brute_force(dict(enumerate(texts))))


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(
    spark, configure, monkeypatch
):
    configure(PAIR_SLICE_ROWS.setting, 100)
    tile_counts = []
    original_compare = linking._compare_tiles

    def count_and_compare(tiles, metric):
        tile_counts.append(tiles.count())
        return original_compare(tiles, metric)

    monkeypatch.setattr(linking, "_compare_tiles", count_and_compare)
    cluster_df = spark.range(3_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 60)} ', id) AS text"
    )
    result = ChosenPathJoin().classes(cluster_df).groupBy("class_id", "n_links").count()
    assert result.collect() == [(0, 2_999, 3_000)]
    assert len(tile_counts) == 1 and tile_counts[0] < 30


def test_deduplicate_keeps_one_row_per_class_for_edge_case_rows(frame):
    long_text = generate_text("long", 100_000)
    words = [f"w{n}" for n in range(15)]
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "two words"), (5, "Two\twords"), (6, "words two"), (6, "words two")],
        *[(7, long_text), (8, apply_random_edits(long_text, 1, 50))],
        (9, f"{long_text[: len(long_text) // 2]} {generate_text('other end', 50_000)}"),
        *[
            (10, " ".join(words[:12])),
            (11, " ".join(words[:14])),
            (12, " ".join(words[3:])),
        ],
        (None, "two words"),
    ]
    documents = with_conflicting_columns(
        frame(rows), "id", "kept", "place", "row", "class_id"
    )
    deduplicated = ChosenPathJoin().deduplicate(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(deduplicated.select("doc_id"), zip([1, 4, 6, 7, 9, 10, 12, None]))


def test_empty_corpus_returns_no_rows(frame):
    assert ChosenPathJoin().classes(frame([])).collect() == []


def test_connected_components_merge_long_chains_across_tasks(frame, monkeypatch):
    monkeypatch.setattr(components, "RUN_LINKS", 1)
    chains = np.split(np.random.default_rng(5).permutation(200) - 100, [150, 198])
    pairs = [
        pair
        for chain in map(np.ndarray.tolist, chains)
        for pair in zip(chain, chain[1:])
    ]
    edges = frame(
        [(max(pair), min(pair)) for pair in pairs + pairs[:9]], "node long, root long"
    )
    roots = {node: int(chain.min()) for chain in chains for node in chain.tolist()}
    assert_same_rows(
        components.find_component_roots(edges),
        [p for p in roots.items() if p[0] != p[1]],
    )
