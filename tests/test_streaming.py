"""Streaming jobs produce correct tables even when interrupted mid-batch and restarted."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelwise.model import Settings
from reelwise.operators.factorization import NoRatingsError
from reelwise.operators.scoring import recommend
from reelwise.plans.pages import user_dashboard
from reelwise.session import create_small_dataframe
from reelwise.sources.stored_tables import BucketedTable, KeyedTable
from reelwise.sources.tables import SCHEMAS
from reelwise.streaming import (
    answers,
    ingest,
    model_error,
    retraining,
    trending,
    uptake,
    user_lists,
)
from reelwise.streaming.backfill import split_by_arrival_period
from tests.odd_tables import RATING_HEADER
from tests.support import (
    assert_beats_movie_means,
    assert_same_rows,
    assert_same_vectors,
    get_scanned_buckets,
    transpose_ratings,
    connect_duckdb,
    get_file_mtimes,
    solve_ridge,
    collect_user_and_movie_vectors,
    reference_top_movies,
    fetch_valid_ratings,
    collect_vectors,
)


@pytest.fixture(scope="module")
def shuffled(spark, odd, tmp_path_factory):
    """Return ratings and lookups as streams of two micro-batches with out-of-order events."""

    def create_stream(table_name):
        path = str(tmp_path_factory.mktemp(table_name))
        df = odd.read(table_name)
        df.repartition(2).write.parquet(path, mode="append")
        return (
            spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(path)
        )

    return {
        table_name: create_stream(table_name) for table_name in ("ratings", "lookups")
    }


def run_with_restart(job_factory, stream_df):
    """Fail after batch 1 is written but before Spark commits it, then run a new job to completion."""
    job = job_factory()
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.run(stream_df)
    restarted_job = job_factory()
    restarted_job.run(stream_df)
    return restarted_job


def assert_matches_sql(actual, tables, query):
    assert_same_rows(actual, connect_duckdb(tables).sql(query).fetchall())


def live_lists(tables):
    movies = collect_vectors(tables.model.movies)
    ratings = fetch_valid_ratings(tables)
    rating_counts = Counter(user for user, movie, _ in ratings if movie in movies)
    top_movies = {
        user: reference_top_movies(vector, movies)
        for user, vector in solve_ridge(ratings, movies).items()
    }
    return [
        (user, *row, rating_counts[user])
        for user in top_movies
        for row in top_movies[user]
    ]


def test_live_recommendations_match_batch_fit(spark, odd, either_plan):
    assert_same_rows(
        user_lists.stream_live_recommendations(spark, odd.folder), live_lists(odd)
    )


def test_live_recommendations_resume_after_restart(spark, odd, shuffled, tmp_path):
    job = run_with_restart(
        lambda: user_lists.LiveRecommendationsJob(spark, str(tmp_path), odd.model),
        shuffled["ratings"],
    )
    assert_same_rows(job.lists.read(), live_lists(odd))


def test_favourites_resume_after_restart(spark, odd, shuffled, tmp_path):
    job = run_with_restart(
        lambda: user_lists.CurrentFavouritesJob(spark, str(tmp_path), odd.movies),
        shuffled["ratings"],
    )
    assert_matches_sql(job.lists.read(), odd, user_lists.STREAM_CURRENT_FAVOURITES_SQL)


def test_history_signatures_resume_after_restart(spark, odd, shuffled, tmp_path):
    job = run_with_restart(
        lambda: user_lists.HistorySignaturesJob(spark, str(tmp_path)),
        shuffled["ratings"],
    )
    assert_matches_sql(job.index.read(), odd, user_lists.STREAM_HISTORY_SIGNATURES_SQL)


def test_model_error_resumes_after_restart(spark, odd, shuffled, tmp_path):
    job = run_with_restart(
        lambda: model_error.ModelErrorJob(spark, str(tmp_path), odd.model),
        shuffled["ratings"],
    )
    assert_matches_sql(job.read(), odd, model_error.STREAM_MODEL_ERROR_SQL)


def test_trending_resumes_after_restart_and_quarantines_late_rows(
    spark, odd, shuffled, tmp_path
):
    job = run_with_restart(
        lambda: trending.TrendingMoviesJob(spark, str(tmp_path)), shuffled["ratings"]
    )
    assert_matches_sql(job.charts.read(), odd, trending.STREAM_TRENDING_MOVIES_SQL)
    late_ratings = fetch_valid_ratings(
        odd, "(loaded_on - DATE '1970-01-01') - floor(rated_at / 86400) > 14"
    )
    assert late_ratings
    assert_same_rows(
        job.too_late.read().select("user_id", "movie_id", "rating"), late_ratings
    )


def test_lookup_responses_resume_after_restart(spark, odd, shuffled, tmp_path):
    answers.LookupResponseJob(spark, str(tmp_path)).publish(
        user_dashboard(spark, odd.folder)
    )
    job = run_with_restart(
        lambda: answers.LookupResponseJob(spark, str(tmp_path)), shuffled["lookups"]
    )
    assert_matches_sql(job.answers.read(), odd, answers.STREAM_LOOKUP_ANSWERS_SQL)


def test_uptake_resumes_after_restart(spark, odd, shuffled, tmp_path):
    uptake.RecommendationUptakeJob(spark, str(tmp_path)).publish(recommend(odd.model))
    events_df = uptake.union_search_and_rating_events(
        shuffled["lookups"], shuffled["ratings"]
    )
    job = run_with_restart(
        lambda: uptake.RecommendationUptakeJob(spark, str(tmp_path)), events_df
    )
    assert_matches_sql(job.matches.read(), odd, uptake.STREAM_RECOMMENDATION_UPTAKE_SQL)


@pytest.fixture
def traffic(monkeypatch):
    """Provide a function that applies a batch and returns bucket counts per lookup and rows per upsert."""

    def apply_and_record(job, batch_df, batch_id):
        bucket_counts, upserted_rows = [], []
        original_rows_for = BucketedTable.rows_for
        original_upsert = KeyedTable.upsert

        def spy_rows_for(table, keys):
            df = original_rows_for(table, keys)
            bucket_counts.append(len(get_scanned_buckets(df)))
            return df

        def spy_upsert(table, rows):
            upserted_rows.append(rows.collect())
            original_upsert(table, rows)

        with monkeypatch.context() as patch:
            patch.setattr(BucketedTable, "rows_for", spy_rows_for)
            patch.setattr(KeyedTable, "upsert", spy_upsert)
            job.apply(batch_df, batch_id)
        return bucket_counts, upserted_rows

    return apply_and_record


def test_recent_and_old_ratings_recompute_only_affected_matches(
    spark, tmp_path, traffic
):
    job = uptake.RecommendationUptakeJob(spark, str(tmp_path))
    seconds_per_day = 86_400
    job.publish(
        create_small_dataframe(
            spark, [(1, 7, 1), (2, 7, 3)], "user_id long, movie_id long, rank int"
        )
    )
    schema = "user_id long, second long, request_id long, movie_id long"
    searches = [
        (user, 70 * n * seconds_per_day + 50, 10 * n + user, None)
        for n in range(6)
        for user in (1, 2)
    ]
    ratings = [(user, searched_at + 900, None, 7) for user, searched_at, *_ in searches]
    job.apply(create_small_dataframe(spark, searches + ratings, schema), 0)
    batch_df = create_small_dataframe(
        spark, [(1, 60, None, 7), (2, 350 * seconds_per_day + 70, None, 7)], schema
    )
    bucket_counts, (upserted_matches,) = traffic(job, batch_df, 1)
    assert max(bucket_counts) == 2
    assert_same_rows(
        upserted_matches, [(1, 7, 1, 1, 60), (52, 7, 2, 3, 350 * seconds_per_day + 70)]
    )
    assert job.matches.read().count() == len(searches)


def test_recent_and_old_ratings_recompute_only_affected_charts(
    spark, tmp_path, traffic
):
    def create_ratings(user, epoch_days):
        rows = [
            (user, 7, 4.0, 86_400 * day, date.fromordinal(719_163 + day))
            for day in epoch_days
        ]
        return create_small_dataframe(spark, rows, SCHEMAS["ratings"])

    job = trending.TrendingMoviesJob(spark, str(tmp_path))
    job.apply(create_ratings(1, range(0, 600, 100)), 0)
    bucket_counts, (upserted_charts,) = traffic(job, create_ratings(2, [0, 500]), 1)
    assert bucket_counts == [2]
    assert [row.raters for row in upserted_charts] == [2] * 14
    assert job.charts.read().count() == 6 * 7


def test_single_user_batch_scans_one_bucket(spark, odd, tmp_path, traffic):
    retraining_job = retraining.Retraining(
        spark, f"{tmp_path}/t", odd.ratings, Settings(iterations=1)
    )
    retraining_job.publish_if_stale()
    response_job = answers.LookupResponseJob(spark, f"{tmp_path}/pages")
    response_job.publish(user_dashboard(spark, odd.folder))
    request_df = create_small_dataframe(
        spark, [(1, 5)], "request_id long, user_id long"
    )
    for job in (
        response_job,
        retraining.ReleaseLookupJob(spark, f"{tmp_path}/e", retraining_job, odd.movies),
    ):
        assert traffic(job, request_df, 0)[0] == [1]
        assert job.answers.read().first().recommended

    favourites_job = user_lists.CurrentFavouritesJob(spark, f"{tmp_path}/f", odd.movies)
    for job in (
        favourites_job,
        user_lists.HistorySignaturesJob(spark, f"{tmp_path}/s"),
    ):
        job.apply(odd.ratings, 0)
        assert traffic(job, odd.ratings.filter("user_id = 5"), 1)[0] == [1]


def test_arrival_periods_are_ordered_and_cover_all_rows(odd):
    period_stats = [
        period_df.agg(F.min("loaded_on"), F.max("loaded_on"), F.count("*")).first()
        for period_df in split_by_arrival_period(odd.ratings, "loaded_on", 3)
    ]
    assert (
        period_stats[0][1] < period_stats[1][0]
        and period_stats[1][1] < period_stats[2][0]
    )
    assert sum(stats[2] for stats in period_stats) == odd.ratings.count()


@pytest.fixture
def inbox(tmp_path):
    """Create an inbox directory with one CSV file that includes a synthetic malformed line."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.csv").write_text(
        f"{RATING_HEADER}\n1,10,4.0,7\nbroken\n"
    )
    return tmp_path / "inbox"


def test_each_file_is_ingested_exactly_once(spark, inbox, tmp_path):
    store_dir = tmp_path / "store"
    stream_df = ingest.read_inbox_stream(spark, str(inbox))
    ingest.RatingIngest(spark, str(store_dir)).run(stream_df)
    (inbox / "sent again.csv").write_text(f"{RATING_HEADER}\n1,10,4.0,7\n2,20,3.5\n")
    job = run_with_restart(
        lambda: ingest.RatingIngest(spark, str(store_dir)), stream_df
    )
    mtimes_before = get_file_mtimes(store_dir)
    job.run(stream_df)
    assert get_file_mtimes(store_dir) == mtimes_before
    assert_same_rows(job.quarantine.read(), [("first.csv", 3, "broken", "short")])
    assert_same_rows(
        job.ratings.read(),
        [
            ("first.csv", 1, 10, 4.0, 7),
            ("sent again.csv", 1, 10, 4.0, 7),
            ("sent again.csv", 2, 20, 3.5, None),
        ],
    )


def test_next_run_publishes_after_failure_following_ingest(
    spark, inbox, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    job = retraining.Retraining(
        spark, str(tmp_path / "job"), settings=Settings(iterations=1)
    )
    job.catch_up(str(inbox))
    (inbox / "second.csv").write_text(f"{RATING_HEADER}\n2,20,3.5\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraining, "train", raise_interrupted)
        job.catch_up(str(inbox))
    assert_same_rows(
        job.edition().result.read().select("user_id", "movie_id"), [(1, 10)]
    )
    job.catch_up(str(inbox))
    mtimes_before = get_file_mtimes(tmp_path)
    job.catch_up(str(inbox))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (job.edition().number, job.edition().result.read().count()) == (2, 4)
    assert_same_rows(
        job.edition().model.users.select("user_id", "rating_rows"), [(1, 1), (2, 1)]
    )


def test_backlog_is_ingested_in_multiple_batches_with_one_retrain(
    spark, inbox, tmp_path, configure
):
    configure(ingest.MAX_BATCH_BYTES.setting, 10)
    for user in (2, 3):
        (inbox / f"{user}.csv").write_text(f"{RATING_HEADER}\n{user},20,3.5\n")
    job = retraining.Retraining(
        spark, str(tmp_path / "job"), settings=Settings(iterations=1)
    )
    job.catch_up(str(inbox))
    assert (job.ratings.batch_count(), job.edition().number) == (3, 1)
    assert job.edition().model.users.count() == 3


def test_first_file_without_valid_lines_does_not_block_later_files(
    spark, inbox, tmp_path
):
    job = retraining.Retraining(
        spark, str(tmp_path / "job"), settings=Settings(iterations=1)
    )
    (inbox / "first.csv").write_text(f"{RATING_HEADER}\nbroken\n")
    with pytest.raises(NoRatingsError):
        job.catch_up(str(inbox))
    (inbox / "second.csv").write_text(f"{RATING_HEADER}\n2,20,3.5\n")
    job.catch_up(str(inbox))
    assert_same_rows(
        job.edition().result.read().select("user_id", "movie_id"), [(2, 20)]
    )


def test_scheduled_retrain_uses_stored_and_ingested_ratings(spark, odd):
    ingested_ratings = [
        row[1:4]
        for row in connect_duckdb(odd).sql(ingest.INGEST_RATING_FILES_SQL).fetchall()
    ]
    all_ratings = fetch_valid_ratings(odd) + ingested_ratings
    rows = retraining.scheduled_retrain(spark, odd.folder).collect()
    users, movies = collect_user_and_movie_vectors(rows)
    assert_same_vectors(movies, solve_ridge(transpose_ratings(all_ratings), users))
    assert sum(row.rating_rows for row in rows) == 2 * len(all_ratings)
    top_movies = {
        user: [movie for _, movie, _ in reference_top_movies(users[user], movies)]
        for user in users
    }
    assert all(
        row.recommended == (top_movies[row.id] if row.side == "user" else None)
        for row in rows
    )


def test_scheduled_retrain_beats_movie_means_on_sample_tables(spark, sample):
    """The edge-case tables rate the same pairs too inconsistently for any model to beat the baseline."""
    ingested_ratings = [
        row[1:4]
        for row in connect_duckdb(sample).sql(ingest.INGEST_RATING_FILES_SQL).fetchall()
    ]
    rows = retraining.scheduled_retrain(spark, sample.folder).collect()
    assert_beats_movie_means(
        fetch_valid_ratings(sample) + ingested_ratings,
        *collect_user_and_movie_vectors(rows),
    )


def test_lookups_switch_to_new_release_and_are_served_exactly_once(spark, odd):
    rows = retraining.stream_continuous_retrain(spark, odd.folder).collect()
    request_times = dict(
        odd.lookups.filter("kind = 'user'")
        .select("request_id", "requested_at")
        .collect()
    )
    assert sorted(row.request_id for row in rows) == sorted(request_times)
    release_numbers = [
        row.edition
        for row in sorted(rows, key=lambda row: request_times[row.request_id])
    ]
    assert (release_numbers[0], release_numbers[-1]) == (1, 2)
    users_with_ratings = {user for user, _, _ in fetch_valid_ratings(odd)}
    assert all(
        bool(row.recommended) == (row.user_id in users_with_ratings) for row in rows
    )
    distinct_responses = {
        (row.edition, tuple(row.recommended)) for row in rows if row.user_id == 1
    }
    assert len(distinct_responses) == 2
