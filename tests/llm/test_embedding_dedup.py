import numpy as np

from reelwise.kernels.arrays import normalize_rows
from reelwise.llm import queries
from reelwise.llm.cells import CellTree
from reelwise.llm.embedding_dedup import EmbeddingDedup
from reelwise.llm.embeddings import Embeddings
from reelwise.session import PAIR_SLICE_ROWS
from tests.llm.support import compute_degrees_and_components, with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
UNLABELLED_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_dense_clusters_and_chains_match_brute_force_across_cells_and_tiles(
    frame, configure
):
    configure(PAIR_SLICE_ROWS.setting, 60)
    rng = np.random.default_rng(6)
    base_vectors = normalize_rows(rng.normal(size=(300, 24)))
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cosines = np.where(np.arange(300) < 100, 0.965, 0.99)[:, None]
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 300, axis=0), cosines, rng)
    matrix = np.vstack(
        [base_vectors, *chain, cluster, cluster[:1].repeat(100, axis=0)]
    ).astype(np.float32)
    matrix, labels = rng.permutation(matrix), (rng.random(len(matrix)) < 0.1).astype(
        int
    )

    unit_vectors = normalize_rows(matrix.astype(float))
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None]), 1
    )
    node_stats = compute_degrees_and_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    df = frame(zip(range(len(matrix)), matrix.tolist(), labels.tolist()), VECTOR_SCHEMA)
    result = EmbeddingDedup(recall=1.0, cell_rows=40).groups(df, within="label")
    assert_same_rows(
        result,
        [(vec_id, *stats, vec_id == stats[1]) for vec_id, stats in node_stats.items()],
    )


def test_pairs_at_similarity_threshold_meet_recall_target(frame):
    rng = np.random.default_rng(7)
    originals = normalize_rows(rng.normal(size=(1_000, 48)))
    matrix = np.vstack([originals, 3 * rotate_to_cosine(originals, 0.9301, rng)])
    df = frame(enumerate(matrix.tolist()), UNLABELLED_VECTOR_SCHEMA)
    duplicates = EmbeddingDedup(cell_rows=40).groups(df).filter("NOT kept").collect()
    assert {(row.vec_id - row.component_id, row.n_links) for row in duplicates} == {
        (1_000, 1)
    }
    assert len(duplicates) >= 980


def test_recall_holds_for_held_out_high_dimensional_vectors():
    rng = np.random.default_rng(8)
    sample, held_out = (normalize_rows(rng.normal(size=(3_200, 384))) for _ in range(2))
    tree = CellTree(
        cosine=0.93, recall=0.995, cell_rows=500, max_sample=len(sample), seed=0
    )
    cells = tree.fit(sample, vectors=10**6)
    original_cells = cells.nearest(held_out)
    rotated_cells = cells.nearest(rotate_to_cosine(held_out, 0.93, rng))
    assert (original_cells[:, :, None] == rotated_cells[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.99
    assert cells.compared_share(held_out) < 0.2


def test_cells_are_subdivided_when_sample_is_too_small_for_one_level(
    frame, either_plan
):
    rng = np.random.default_rng(9)
    originals = normalize_rows(rng.normal(size=(2_000, 12)))
    matrix = np.vstack([originals, rotate_to_cosine(originals, 0.99, rng)])
    vectors = Embeddings.of(frame(enumerate(matrix.tolist()), UNLABELLED_VECTOR_SCHEMA))
    tree = CellTree(cosine=0.99, recall=0.98, cell_rows=10, max_sample=400, seed=0)
    assert [tree.levels(count) for count in (0, 250, 260, 6_250, 6_260)] == [
        1,
        1,
        2,
        2,
        3,
    ]

    assigned = tree.assign(vectors.rows.withColumnRenamed("vec_id", "id"), vectors)
    cells_by_id = {
        vec_id: set(cells) for vec_id, cells in assigned.select("id", "cells").collect()
    }
    assert len(cells_by_id) == len(matrix)
    assert (
        np.mean([bool(cells_by_id[n] & cells_by_id[n + 2_000]) for n in range(2_000)])
        >= 0.97
    )
    cell_sizes = np.unique(
        [cell for cells in cells_by_id.values() for cell in cells], return_counts=True
    )[1]
    assert len(cell_sizes) > 500 and cell_sizes.max() < 150


def test_two_level_cell_tree_finds_all_pairs_in_dense_cluster(frame):
    rng = np.random.default_rng(10)
    base_vectors = normalize_rows(rng.normal(size=(600, 24)))
    matrix = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(np.repeat(base_vectors[:1], 300, axis=0), 0.999, rng),
        ]
    )
    df = frame(enumerate(matrix.tolist()), UNLABELLED_VECTOR_SCHEMA)
    result = EmbeddingDedup(recall=1.0, cell_rows=10, max_sample=160).groups(df)
    expected_cluster = [
        (vec_id, 300, 0, vec_id == 0) for vec_id in [0, *range(600, 900)]
    ]
    assert_same_rows(
        result,
        expected_cluster + [(vec_id, 0, vec_id, True) for vec_id in range(1, 600)],
    )


def test_handles_edge_case_rows(spark, frame, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (-2, [5.0, 0.1], 1),
        (3, [1.0, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows.append((None, [1.0, 0.0], 1))
    df = with_conflicting_columns(
        frame(rows, VECTOR_SCHEMA), "id", "part", "kept", "n_links"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, *range(10, 24)]]
    duplicates = [(-2, 2, -2, True), (1, 2, -2, False), (3, 2, -2, False)]
    assert_same_rows(
        queries.embedding_duplicates(spark, str(tmp_path)), singletons + duplicates
    )


def test_empty_table_returns_no_rows(frame):
    assert (
        EmbeddingDedup().groups(frame([], VECTOR_SCHEMA), within="label").collect()
        == []
    )
