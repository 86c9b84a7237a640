from dataclasses import replace

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.neighbours import NeighbourIndex
from reelwise.llm.stable_hashing import HashTables, perturbation_order
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [1.0] * 3,
]


def brute_force(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [n for n in np.lexsort([ids, -scores]) if ids[n] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[n]), float(scores[n]))
            for rank, n in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(results, vectors, query_ids, k):
    ground_truth = brute_force(vectors, query_ids, k)
    assert sorted(row[:2] for row in results) == sorted(row[:2] for row in ground_truth)
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in results:
        exact_score = np.float32(vectors[row.query_id]).astype(float) @ np.float32(
            vectors[row.vec_id]
        )
        assert row.score == pytest.approx(exact_score, rel=1e-12, abs=1e-12)
    pairs = {(row.query_id, row.vec_id) for row in results}
    assert len(pairs) == len(results)
    return np.mean([(row[0], row[2]) in pairs for row in ground_truth])


def test_multi_probe_visits_distinct_adjacent_buckets_in_likelihood_order():
    order = perturbation_order(3, 100)
    assert order.shape == (6, 27) and len({tuple(probe) for probe in order.T}) == 27
    assert [np.flatnonzero(probe).tolist() for probe in order.T[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]

    rng = np.random.default_rng(1)
    points = rng.normal(size=(4_000, 8))
    tables = HashTables.draw(8, tables=1, functions=3, width=2.0, seed=0)
    neighbour_keys = tables.keys(points + 0.15 * rng.normal(size=points.shape), 0)
    hit_rates = (tables.probe_keys(points, 0) == neighbour_keys[:, None]).mean(axis=0)
    assert hit_rates[0] > hit_rates[1] > hit_rates[2] > hit_rates[9:].max()
    assert hit_rates.sum() > 0.99


def test_recall_on_sample_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    df = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = dict(df.select("vec_id", "embedding").collect())
    results = queries.nearest_embeddings(spark, folder).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_many_duplicates_and_small_tiles(frame):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(900, 8)) * rng.lognormal(size=(900, 1))
    matrix[300:450] = 30 * rng.normal(size=8)
    matrix[450:600] = matrix[300] * 0.9 + rng.normal(size=(150, 8)) / 100
    vectors = dict(enumerate(matrix.tolist()))
    df = frame(vectors.items(), VECTOR_SCHEMA)
    index = NeighbourIndex.build(df, k=5, tables=4, tile_values=8 * 120)
    results = index.search(df.filter("vec_id % 5 = 0")).collect()
    assert compute_recall(results, vectors, range(0, 900, 5), 5) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 400] == [
        *range(300, 305)
    ]


def test_search_handles_edge_case_rows_ties_and_empty_buckets(frame):
    vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        -4: [-2.0, 1.0],
        2**40: [0.0, 1.0],
    }
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (None, [9.0, 9.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    df = with_conflicting_columns(
        frame(rows, VECTOR_SCHEMA), "rank", "score", "shard", "query_id"
    )
    index = NeighbourIndex.build(df, k=20)
    narrow_bucket_tables = HashTables.draw(
        3, tables=1, functions=6, width=0.001, seed=0
    )
    results = replace(index, hashing=narrow_bucket_tables).search(df)
    assert_same_rows(results, brute_force(vectors, vectors, 20))


def test_empty_table_has_full_recall(frame):
    empty_df = frame([], VECTOR_SCHEMA)
    assert NeighbourIndex.build(empty_df, k=3).recall(empty_df) == 1
