from reelwise.plans import upserts
from reelwise.plans.intake import read_catalogue
from reelwise.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    transpose_ratings,
    get_file_mtimes,
    solve_ridge,
    reference_top_movies,
    fetch_valid_ratings,
    collect_vectors,
)


def expected_recommendations(tables):
    movies = collect_vectors(tables.model.movies)
    old_recs = {
        user: reference_top_movies(v, movies)
        for user, v in collect_vectors(tables.model.users).items()
    }
    changed_users = solve_ridge(
        fetch_valid_ratings(tables, "loaded_on >= '2023-12-01'"), movies
    ).keys()
    refitted_users = solve_ridge(fetch_valid_ratings(tables), movies)
    new_recs = old_recs | {
        user: reference_top_movies(refitted_users[user], movies)
        for user in changed_users
    }
    old_ranks = {
        (user, movie): rank for user in old_recs for rank, movie, _ in old_recs[user]
    }
    assert old_recs.keys() - changed_users and changed_users - old_recs.keys()
    return [
        (user, rank, movie, score, user in changed_users, old_ranks.get((user, movie)))
        for user in new_recs
        for rank, movie, score in new_recs[user]
    ]


def test_refresh_updates_only_users_with_new_ratings(spark, odd):
    assert_same_rows(
        upserts.refresh_changed_users(spark, odd.folder), expected_recommendations(odd)
    )


def test_refresh_is_idempotent(spark, odd, tmp_path):
    table = upserts.open_recommendations_table(spark, str(tmp_path))
    upserts.publish_recommendations(table, odd.model)
    for _ in range(2):
        upserts.refresh_recommendations(table, odd.ratings, odd.model, "2023-12-01")
    assert_same_rows(table.read(), expected_recommendations(odd))


def test_older_rating_never_overwrites_newer_rating(spark, tmp_path):
    table = upserts.open_current_ratings_table(spark, str(tmp_path))
    first_batch = [
        (1, 1, 2.0, 100),
        (1, 2, 2.0, None),
        (1, 3, 2.0, 100),
        (1, 4, 2.0, -5),
    ]
    second_batch = [
        (1, 1, 5.0, 99),
        (1, 2, 1.0, 0),
        (1, 3, 2.5, 100),
        (1, 4, 5.0, None),
    ]
    second_batch.append((2, 1, 3.0, None))
    for rows in (first_batch, second_batch, first_batch):
        upserts.merge_ratings(table, create_small_dataframe(spark, rows, table.schema))
    assert_same_rows(
        table.read(),
        [
            first_batch[0],
            second_batch[1],
            second_batch[2],
            first_batch[3],
            second_batch[4],
        ],
    )


def test_catalogue_merge_is_idempotent(spark, odd, tmp_path):
    table = upserts.open_catalogue_table(spark, str(tmp_path / "movies"))
    release_df = read_catalogue(spark, odd.movie_lines, str(tmp_path / "quarantine"))
    first_merge, second_merge = (
        upserts.merge_catalogue(table, release_df).collect() for _ in range(2)
    )
    assert {row.change_kind for row in first_merge} == {"inserted"}
    assert_same_rows(second_merge, [(*row[:3], "unchanged") for row in first_merge])


def expected_recommendations_after_release(tables, released_ids):
    users = collect_vectors(tables.model.users)
    movies = collect_vectors(tables.model.movies)
    all_movies = (
        solve_ridge(transpose_ratings(fetch_valid_ratings(tables)), users) | movies
    )
    candidates = {
        movie: all_movies[movie] for movie in released_ids if movie in all_movies
    }
    old_ranks = {
        (user, m): rank
        for user in users
        for rank, m, _ in reference_top_movies(users[user], movies)
    }
    return [
        (user, rank, movie, score, old_ranks.get((user, movie)))
        for user in users
        for rank, movie, score in reference_top_movies(users[user], candidates)
    ]


def test_recommendations_reflect_catalogue_release(spark, odd, tmp_path):
    release_df = read_catalogue(spark, odd.movie_lines, str(tmp_path))
    released_ids = {row.movie_id for row in release_df.collect()}
    assert_same_rows(
        upserts.apply_release_to_lists(spark, odd.folder),
        expected_recommendations_after_release(odd, released_ids),
    )


def test_catalogue_release_rewrites_only_affected_users_and_is_idempotent(
    spark, odd, tmp_path
):
    table = upserts.open_recommendations_table(spark, str(tmp_path))
    upserts.publish_recommendations(table, odd.model)
    removed_id = table.read().filter("user_id = 5 AND rank = 1").first().movie_id
    all_movie_ids = {
        *collect_vectors(odd.model.movies),
        *(movie for _, movie, _ in fetch_valid_ratings(odd)),
    }
    release_df = create_small_dataframe(
        spark, list(zip(all_movie_ids - {removed_id})), "movie_id long"
    )
    upserts.apply_catalogue_release(table, release_df, odd.ratings, odd.model)
    mtimes_before = get_file_mtimes(tmp_path)
    upserts.apply_catalogue_release(table, release_df, odd.ratings, odd.model)
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = expected_recommendations_after_release(odd, all_movie_ids - {removed_id})
    assert_same_rows(table.read().drop("refreshed"), expected)
    changed_users = {row[0] for row in expected if row[1] != row[4]}
    assert changed_users < {row[0] for row in expected}
    assert {
        row.user_id for row in table.read().filter("refreshed").collect()
    } == changed_users
