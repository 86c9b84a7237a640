from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators import components, crowds, history_search
from reelwise.operators.history_search import (
    NEAR_DUPLICATE_THRESHOLD,
    SIMILARITY_THRESHOLD,
    Banding,
)
from reelwise.operators.joins import SaltedRows
from reelwise.operators.similar_users import Viewers
from reelwise.plans import similar_users
from reelwise.session import PAIR_SLICE_ROWS, create_small_dataframe
from reelwise.sources.scratch import materialize
from reelwise.sources.stored_tables import KeyedTable
from reelwise.streaming.ingest import INGEST_RATING_FILES_SQL
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    build_user_histories,
    jaccard,
    collect_stage_metrics,
    exact_similar_pairs,
    fetch_valid_ratings,
)


@pytest.fixture(scope="module")
def sample_truth(sample):
    histories = build_user_histories(sample.ratings)
    return histories, exact_similar_pairs(histories, 0.5)


@pytest.fixture
def crowd(spark, configure):
    """Return 300 near-duplicate histories, each with one distinct movie, and 100 unrelated ones."""
    configure(PAIR_SLICE_ROWS.setting, 30)
    rng = np.random.default_rng(3)
    watched_mask = rng.random((300, 40)) > 0.02
    histories = {
        n: {*np.flatnonzero(watched_mask[n]).tolist(), 100 + n} for n in range(300)
    }
    histories |= {n: set(rng.choice(400, 25).tolist()) for n in range(300, 400)}
    rows = [(history_id, sorted(movies)) for history_id, movies in histories.items()]
    return histories, materialize(
        create_small_dataframe(spark, rows, "history_id long, movies array<long>")
    )


def watched(spark, histories):
    rows = [(user, movie) for user, movies in histories.items() for movie in movies]
    return create_small_dataframe(spark, rows, "user_id long, movie_id long")


def assert_pair_recall(rows, ground_truth):
    actual = {(row.user_id, row.other_id): row.jaccard for row in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= ground_truth.items()
    assert all(
        pair in actual for pair, similarity in ground_truth.items() if similarity == 1
    )
    assert (
        np.mean(
            [
                pair in actual
                for pair, similarity in ground_truth.items()
                if similarity >= 0.7
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                pair in actual
                for pair, similarity in ground_truth.items()
                if similarity < 0.7
            ]
        )
        >= 0.7
    )


def top_similarities_by_user(pair_similarities):
    by_user = defaultdict(list)
    for pair, similarity in pair_similarities.items():
        for user in pair:
            by_user[user].append(similarity)
    return {
        user: sorted(similarities, reverse=True)[:5]
        for user, similarities in by_user.items()
    }


def assert_neighbour_recall(rows, histories, ground_truth):
    neighbours_by_user = defaultdict(list)
    for row in sorted(rows):
        assert row.other_id != row.user_id
        assert (
            row.jaccard
            == jaccard(histories[row.user_id], histories[row.other_id])
            >= 0.5
        )
        assert row.rank == len(neighbours_by_user[row.user_id]) + 1 <= 5
        neighbours_by_user[row.user_id].append((-row.jaccard, row.other_id))
    assert all(
        entries == sorted(set(entries)) for entries in neighbours_by_user.values()
    )
    actual = {(row.user_id, row.rank): row.jaccard for row in rows}
    top_by_user = top_similarities_by_user(ground_truth)
    expected = {
        (user, rank): j
        for user in top_by_user
        for rank, j in enumerate(top_by_user[user], 1)
    }
    assert np.mean([key in actual for key in expected]) >= 0.8
    assert (
        np.mean([actual.get(key) == j for key, j in expected.items() if j >= 0.7])
        >= 0.98
    )


def test_banding_maintains_recall_as_band_width_increases():
    bandings = [Banding.of_width(width) for width in (4, 5, 7)]
    assert bandings[0] == Banding()
    assert all(
        1 - (1 - 0.5**banding.width) ** banding.bands >= 0.8 for banding in bandings
    )


def test_pair_recall_on_sample_data(spark, sample, sample_truth):
    histories, ground_truth = sample_truth
    rows = similar_users.similar_user_pairs(spark, sample.folder).collect()
    assert_pair_recall(rows, ground_truth)
    assert all(shared == len(histories[a] & histories[b]) for a, b, shared, _ in rows)


@pytest.mark.parametrize("exact", [False, True])
def test_pairs_at_threshold_are_found_across_history_lengths(spark, exact):
    histories = {}
    for n, offset in enumerate([1, 3, 10, 40, 150, 600] * 20):
        histories[2 * n] = range(2000 * n, 2000 * n + 3 * offset)
        histories[2 * n + 1] = range(2000 * n + offset, 2000 * n + 4 * offset)
    rows = (
        Viewers.of(watched(spark, histories))
        .pairs(SIMILARITY_THRESHOLD, exact)
        .collect()
    )
    assert {(row.other_id - row.user_id, row.jaccard) for row in rows} == {(1, 0.5)}
    counts_by_overlap = Counter(row.shared_movies for row in rows)
    assert len(counts_by_overlap) == 6
    assert min(counts_by_overlap.values()) >= (20 if exact else 12)


def test_pair_recall_on_edge_case_data(spark, odd, either_plan):
    rows = similar_users.similar_user_pairs(spark, odd.folder).collect()
    assert_pair_recall(
        rows, exact_similar_pairs(build_user_histories(odd.ratings), 0.5)
    )


def test_neighbour_recall_on_sample_data(spark, sample, sample_truth):
    rows = similar_users.similar_users_top5(spark, sample.folder).collect()
    assert_neighbour_recall(rows, *sample_truth)


def test_neighbour_recall_on_edge_case_data(spark, odd, either_plan):
    histories = build_user_histories(odd.ratings)
    rows = similar_users.similar_users_top5(spark, odd.folder).collect()
    assert_neighbour_recall(rows, histories, exact_similar_pairs(histories, 0.5))


def test_recommendations_rank_unseen_movies_by_neighbour_likes(spark, odd):
    histories = build_user_histories(odd.ratings)
    likes = {
        (user, movie) for user, movie, _ in fetch_valid_ratings(odd, "rating >= 4")
    }
    rows = similar_users.neighbour_recommendations(spark, odd.folder).collect()
    top_by_user = top_similarities_by_user(exact_similar_pairs(histories, 0.7))
    assert top_by_user.keys() <= {row.user_id for row in rows}
    assert {bool(row.movie_ids) for row in rows} == {True, False}
    for user, neighbours, movie_ids in rows:
        votes = Counter(
            m for other, m in likes if other in neighbours and m not in histories[user]
        )
        assert movie_ids == sorted(votes, key=lambda movie: (-votes[movie], movie))[:5]
        assert (
            jaccard(histories[user], histories[neighbours[0]])
            >= top_by_user.get(user, [0.5])[0]
        )


def test_spanning_edges_connect_dense_cluster_without_enumerating_pairs(crowd):
    histories, histories_df = crowd
    ground_truth = exact_similar_pairs(histories, 0.8)
    edges_df = crowds.find_spanning_edges(histories_df, NEAR_DUPLICATE_THRESHOLD)
    assert edges_df.count() < len(ground_truth) / 20
    connected_users = {user for pair in ground_truth for user in pair}
    expected = [(user, min(connected_users)) for user in sorted(connected_users)[1:]]
    assert_same_rows(components.connected_components(edges_df), expected)


def test_nearest_edges_find_top_k_in_dense_cluster_without_enumerating_pairs(
    crowd, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_HISTORIES", 70)
    histories, histories_df = crowd
    ground_truth = exact_similar_pairs(histories, 0.5)
    edges = crowds.find_nearest_edges(histories_df, SIMILARITY_THRESHOLD, 5).collect()
    assert len(edges) < len(ground_truth) / 20
    actual = {(row.history_id, row.other_history_id): row.jaccard for row in edges}
    assert top_similarities_by_user(actual) == top_similarities_by_user(ground_truth)


def test_top_k_in_low_similarity_cluster_is_independent_of_slice_limit(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_HISTORIES", 150)
    watched_mask = np.random.default_rng(8).random((400, 60)) < 0.65
    ratings_df = watched(
        spark,
        {user: np.flatnonzero(watched_mask[user]).tolist() for user in range(400)},
    )
    recorded_limits = []
    original_search = crowds._closest_within_crowds

    def spy_search(*args):
        recorded_limits.append(PAIR_SLICE_ROWS.get(spark))
        return original_search(*args)

    monkeypatch.setattr(crowds, "_closest_within_crowds", spy_search)
    results = []
    for limit in (1_000, 50):
        configure(PAIR_SLICE_ROWS.setting, limit)
        results.append(
            sorted(
                Viewers.of(ratings_df, Banding(sketch_slack=0.0)).nearest().collect()
            )
        )
    assert recorded_limits == [50]
    assert len(results[0]) > 1_900 and results[0] == results[1]


def test_pairs_from_files_are_independent_of_other_users(spark, sample):
    records = (
        connect_duckdb(sample)
        .sql(INGEST_RATING_FILES_SQL)
        .select("user_id, movie_id")
        .fetchall()
    )
    ratings_df = create_small_dataframe(spark, records, "user_id long, movie_id long")
    rows = similar_users.similar_users_from_files(spark, sample.folder).collect()
    assert_pair_recall(rows, exact_similar_pairs(build_user_histories(ratings_df), 0.5))
    odd_id_pairs_df = Viewers.of(ratings_df.filter("user_id % 2 != 0")).pairs()
    assert_same_rows(
        odd_id_pairs_df, [row for row in rows if row.user_id % 2 and row.other_id % 2]
    )


def test_nearest_and_groups_scale_to_many_exact_duplicates(spark):
    viewers = Viewers.of(
        spark.range(60_000).selectExpr("id div 2 AS user_id", "id % 2 AS movie_id")
    )
    nearest_df = viewers.nearest()
    assert nearest_df.agg(F.count("*"), F.max("other_id")).first() == (5 * 30_000, 5)
    assert viewers.groups().drop("user_id").distinct().collect() == [(0, 30_000)]


def test_connected_components_merges_long_chains_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "RUN_LINKS", 1)
    chains = np.split(np.random.default_rng(5).permutation(400) - 200, [300, 398])
    edges = [
        pair for chain in chains for pair in zip(chain.tolist(), chain[1:].tolist())
    ]
    actual_df = components.connected_components(
        create_small_dataframe(spark, edges + edges[:9], "a long, b long")
    )
    roots = {node: int(chain.min()) for chain in chains for node in chain.tolist()}
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_incremental_update_meets_full_build_recall(spark, sample, sample_truth):
    histories, ground_truth = sample_truth
    previous_histories = build_user_histories(
        sample.ratings.filter("loaded_on < '2023-12-01'")
    )
    changed_users = {
        user for user in histories if histories[user] != previous_histories.get(user)
    }
    rows = similar_users.update_similar_user_pairs(spark, sample.folder).collect()
    assert_pair_recall(rows, ground_truth)
    assert all(
        row.touched == bool({row.user_id, row.other_id} & changed_users) for row in rows
    )


def test_update_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table = similar_users.SimilarUserTable(spark, str(tmp_path))
    histories = {1: [1], 2: [1], 3: [2], 4: [2], 5: [7, 8, 9], 6: [7, 8, 9]}
    table.build(watched(spark, histories), Banding.of_width(5))
    updates_df = watched(spark, {1: [1], 3: [3, 4], 6: [10], 7: [1]})
    original_upsert = KeyedTable.upsert

    def fail_on_histories_upsert(target, *args, **kwargs):
        if target == table.histories:
            raise InterruptedError
        original_upsert(target, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_histories_upsert)
        table.update(updates_df)
    table.update(updates_df)
    mtimes_before = get_file_mtimes(tmp_path)
    table.update(updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert table.banding == Banding.of_width(5)
    touched_pairs = [(1, 7, 1, 1.0, True), (2, 7, 1, 1.0, True), (5, 6, 3, 0.75, True)]
    assert_same_rows(table.read(), [(1, 2, 1, 1.0, False), *touched_pairs])


def test_unknown_user_has_no_similar_users(spark, odd):
    assert (
        similar_users.users_like_one_user(spark, odd.folder, user_id=404).collect()
        == []
    )


@pytest.fixture
def small_crowd(spark, configure):
    """Return ratings for 2,000 users with 100 movies each; 20 near-duplicates cause bucket skew."""
    configure(PAIR_SLICE_ROWS.setting, 10)
    histories = {n: [*range(99), 100 + n] for n in range(20)}
    return watched(
        spark, histories | {n: range(100 * n, 100 * n + 100) for n in range(20, 2_000)}
    )


def find_large_shuffle_stages(spark, run_search):
    """Return the stages that shuffle many `small_crowd` postings (wider rows than counts)."""
    stages = collect_stage_metrics(spark, lambda: run_search().collect())
    large_stages = [stage for stage in stages if stage.shuffleWriteRecords() > 20_000]
    return [
        stage
        for stage in large_stages
        if stage.shuffleWriteBytes() > 30 * stage.shuffleWriteRecords()
    ]


def test_nearest_shuffles_postings_once_despite_skew(spark, small_crowd):
    assert len(find_large_shuffle_stages(spark, Viewers.of(small_crowd).nearest)) == 1


def test_recommend_shuffles_postings_once(spark, small_crowd):
    viewers = Viewers.of(small_crowd)
    likes_df = small_crowd.filter("user_id < 20").withColumn("rating", F.lit(5.0))
    assert (
        len(find_large_shuffle_stages(spark, lambda: viewers.recommend(likes_df))) == 1
    )


def test_search_for_user_subset_shuffles_each_posting_once(spark, small_crowd):
    viewers = Viewers.of(small_crowd)
    users_df = spark.range(0, 2_000, 2).toDF("user_id")
    stages = find_large_shuffle_stages(spark, lambda: viewers.pairs_involving(users_df))
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        <= 2_000 * Banding().bands
    )


def assert_exact_postings_shuffled_once(spark, run_search):
    """Assert three large shuffles: one each for movie counts, bucket counts and postings.

    Exact postings compress as well as counts do, so they cannot be identified by row size.
    """
    stages = collect_stage_metrics(spark, lambda: run_search().collect())
    assert sum(stage.shuffleWriteRecords() > 20_000 for stage in stages) == 3


def test_groups_shuffles_postings_once(spark, small_crowd):
    assert_exact_postings_shuffled_once(spark, Viewers.of(small_crowd).groups)


def test_pairs_shuffles_postings_once(spark, small_crowd):
    assert len(find_large_shuffle_stages(spark, Viewers.of(small_crowd).pairs)) == 1


def test_near_duplicate_search_shuffles_postings_once(spark, small_crowd):
    viewers = Viewers.of(small_crowd)
    assert_exact_postings_shuffled_once(
        spark, lambda: viewers.pairs(NEAR_DUPLICATE_THRESHOLD, exact=True)
    )


@pytest.fixture
def film_buffs(spark):
    """Return ratings for 80 users with 900 to 1,150 of 2,200 movies; only 0 and 1 are similar."""
    user_movie_df = spark.range(80 * 2_200).selectExpr(
        "id % 80 AS user_id", "id div 80 AS movie_id"
    )
    is_watched = (
        "pmod(xxhash64(greatest(user_id, 1), movie_id), 100) < 43 + user_id % 2 * 7"
    )
    return user_movie_df.filter(is_watched).withColumn("rating", F.lit(5.0))


@pytest.fixture
def compared_in_full(monkeypatch):
    """Record the number of candidate pairs in each verification against full histories."""
    pair_counts = []
    original_verified = history_search.verified

    def spy_verified(pairs_df, *args, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args, **kwargs)

    for module in (crowds, history_search):
        monkeypatch.setattr(module, "verified", spy_verified)
    return pair_counts


def test_recommend_prunes_dissimilar_long_histories(film_buffs, compared_in_full):
    rows = Viewers.of(film_buffs).recommend(film_buffs).collect()
    assert {row.user_id: row.neighbours for row in rows} == {0: [1], 1: [0]}
    assert compared_in_full == [1]


def count_history_shuffles(spark, run_search):
    """Count the stages that shuffle all `small_crowd` histories with their movie arrays."""
    stages = collect_stage_metrics(spark, lambda: run_search().collect())
    full_shuffles = [stage for stage in stages if stage.shuffleWriteRecords() == 2_000]
    return sum(stage.shuffleWriteBytes() > 2_000 * 200 for stage in full_shuffles)


def test_nearest_shuffles_histories_once_despite_skew(spark, small_crowd):
    assert count_history_shuffles(spark, Viewers.of(small_crowd).nearest) == 1


def test_groups_prunes_dissimilar_long_histories(film_buffs, compared_in_full):
    singletons = [(user, user, 1) for user in range(2, 80)]
    assert_same_rows(
        Viewers.of(film_buffs).groups(), [(0, 0, 2), (1, 0, 2), *singletons]
    )
    assert compared_in_full == [1]


def test_pairs_prunes_dissimilar_long_histories(film_buffs, compared_in_full):
    assert_same_rows(
        Viewers.of(film_buffs).pairs().select("user_id", "other_id"), [(0, 1)]
    )
    assert compared_in_full == [1]


def test_pairs_reuses_one_history_shuffle_for_both_sides(spark, small_crowd):
    assert count_history_shuffles(spark, Viewers.of(small_crowd).pairs) == 1


def test_near_duplicate_search_prunes_dissimilar_long_histories(
    film_buffs, compared_in_full
):
    rows = Viewers.of(film_buffs).pairs(NEAR_DUPLICATE_THRESHOLD, exact=True).collect()
    actual = {(row.user_id, row.other_id): row.jaccard for row in rows}
    assert actual == exact_similar_pairs(build_user_histories(film_buffs), 0.8)
    assert compared_in_full == [1]


def test_long_near_duplicates_at_threshold_are_found_across_sketch_widths(spark):
    histories, scales = {}, [90, 110, 170, 350, 700]
    for n, scale in enumerate(scales):
        histories[2 * n] = range(4000 * n, 4000 * n + 4 * scale)
        histories[2 * n + 1] = range(4000 * n, 4000 * n + 5 * scale)
    pairs_df = Viewers.of(watched(spark, histories)).pairs(
        NEAR_DUPLICATE_THRESHOLD, exact=True
    )
    assert_same_rows(
        pairs_df, [(2 * n, 2 * n + 1, 4 * scale, 0.8) for n, scale in enumerate(scales)]
    )


@pytest.mark.parametrize("probing", [False, True])
def test_skewed_bucket_shuffle_scales_linearly_with_bucket_size(
    spark, configure, probing
):
    configure(PAIR_SLICE_ROWS.setting, 10)
    make_pairs = permutations if probing else combinations

    def count_shuffled_rows(size):
        postings_df = spark.range(size + 3).selectExpr(
            f"id div {size} AS bucket", "id AS history_id"
        )
        salted = SaltedRows.of(postings_df, ["bucket"], PAIR_SLICE_ROWS)
        actual = []
        joined_df = history_search.join_postings(
            salted, F.lit(True), postings_df if probing else None
        )
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(joined_df.drop("bucket").collect())
        )
        assert sorted(actual) == [
            *make_pairs(range(size), 2),
            *make_pairs(range(size, size + 3), 2),
        ]
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffled_rows(300) <= 3 * count_shuffled_rows(100)


def test_groups_materializes_only_histories_in_skewed_buckets(small_crowd, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(crowds, "materialize", spy_materialize)
    assert Viewers.of(small_crowd).groups().filter("group_size = 20").count() == 20
    assert [df.count() for df in materialized_dfs if "movies" in df.columns] == [20]


def test_pair_and_user_shuffles_contain_only_ids_and_movies(spark):
    histories = {n: range(n // 2 * 2, n + 1) for n in range(10_000)}
    pairs_df = Viewers.of(watched(spark, histories)).pairs(
        SIMILARITY_THRESHOLD, exact=True
    )
    actual = []
    stages = collect_stage_metrics(spark, lambda: actual.extend(pairs_df.collect()))
    assert sorted(actual) == [(n, n + 1, 1, 0.5) for n in range(0, 10_000, 2)]
    shuffles = [
        stage for stage in stages if stage.shuffleWriteRecords() in (5_000, 10_000)
    ]
    assert (
        max(
            stage.shuffleWriteBytes() / stage.shuffleWriteRecords()
            for stage in shuffles
        )
        < 32
    )


def test_near_duplicate_postings_use_narrow_sketches_for_short_histories(spark):
    rows = [(size, list(range(size))) for size in (40, 41, 120, 121)]
    histories_df = create_small_dataframe(
        spark, rows, "history_id long, movies array<long>"
    )
    postings_df = history_search.build_postings(
        histories_df,
        history_search.make_exact_key_function(histories_df, NEAR_DUPLICATE_THRESHOLD),
        NEAR_DUPLICATE_THRESHOLD,
    )
    nonzero_word_count = sum(
        (F.col(column) != 0).cast("int") for column in history_search.PARITY_COLUMNS
    )
    expected = [(40, 1), (41, 2), (120, 2), (121, 4)]
    assert_same_rows(
        postings_df.select("size", nonzero_word_count).distinct(), expected
    )


def test_short_near_duplicates_at_threshold_are_found_across_sketch_widths(spark):
    histories, scales = {}, range(1, 36)
    for n in scales:
        histories[2 * n] = range(200 * n, 204 * n)
        histories[2 * n + 1] = range(200 * n, 205 * n)
    pairs_df = Viewers.of(watched(spark, histories)).pairs(
        NEAR_DUPLICATE_THRESHOLD, exact=True
    )
    assert_same_rows(pairs_df, [(2 * n, 2 * n + 1, 4 * n, 0.8) for n in scales])
