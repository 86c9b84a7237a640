"""Rows per task stay bounded on large tables, however few shuffle partitions are configured."""

import pytest

from reelwise.model import FactorModel, Settings
from reelwise.operators import user_blocks
from reelwise.operators.baseline import fit_biases
from reelwise.operators.factorization import RatingMatrix, factorize_implicit
from reelwise.operators.pages import best_rated, build_dashboards
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.ratings import aggregate_matrix_cells, get_watched_pairs
from reelwise.operators.reasons import with_explanations
from reelwise.session import BROADCAST_ROWS, JOIN_SLICE_ROWS, TASK_ROWS
from reelwise.sources.scratch import written_copy
from reelwise.streaming.answers import LookupResponseJob
from tests.support import assert_same_rows, get_executed_plan, collect_stage_metrics

MAX_ROWS_PER_TASK = 2_000


@pytest.fixture
def ratings(spark, configure):
    """Set one shuffle partition and return 24,000 ratings with duplicates, a third from user 0."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS.setting, MAX_ROWS_PER_TASK)
    df = spark.range(24_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS user_id",
        "pmod(xxhash64(id), 400) AS movie_id",
        "double(3 + pmod(hash(id), 3)) AS rating",
    )
    return written_copy(df)


def assert_bounded_tasks(spark, action):
    """Assert that no stage of `action` averages over `MAX_ROWS_PER_TASK` shuffle records per task."""
    stages = [
        stage
        for stage in collect_stage_metrics(spark, action)
        if stage.shuffleReadRecords()
    ]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= MAX_ROWS_PER_TASK
    )


def filter_to_few_movies(ratings):
    """Remap ratings to 100 movie IDs so that the per-movie aggregates fit in one task."""
    return ratings.withColumn("movie_id", ratings.movie_id % 100)


def test_implicit_training_has_bounded_tasks(spark, ratings):
    interactions_df = filter_to_few_movies(ratings)
    assert_bounded_tasks(
        spark, lambda: factorize_implicit(interactions_df, Settings(iterations=1))
    )


def test_preaggregating_skewed_user_preserves_pairs_and_cells(ratings):
    expected = ratings.groupBy("user_id", "movie_id").agg(
        {"*": "count", "rating": "sum"}
    )
    expected = expected.select(
        "user_id", "movie_id", "count(1)", "sum(rating)"
    ).collect()
    assert sorted(aggregate_matrix_cells(ratings).collect()) == sorted(expected)
    assert_same_rows(get_watched_pairs(ratings), [cell[:2] for cell in expected])


def test_training_blocks_are_built_without_post_shuffle_aggregation(
    ratings, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        user_blocks,
        "materialize",
        lambda blocks_df: plans.append(get_executed_plan(blocks_df)),
    )
    RatingMatrix(ratings)
    assert "Aggregate" not in plans[0].partition("Exchange")[0]


def test_block_size_does_not_change_fit(ratings, monkeypatch):
    default_fit = RatingMatrix(ratings).fit(Settings(iterations=1))
    monkeypatch.setattr(user_blocks, "BLOCK_USERS", 3)
    small_block_fit = RatingMatrix(ratings).fit(Settings(iterations=1))
    assert_same_rows(small_block_fit.model().as_table(), default_fit.model().as_table())


def vectors(spark, id_col, num_rows):
    features_expr = (
        "transform(sequence(1, 10), i -> float(hash(id, i) / 1e9)) AS features"
    )
    return spark.range(num_rows).selectExpr(f"id AS {id_col}", features_expr)


def test_explanations_have_bounded_tasks(spark, ratings):
    model = FactorModel(vectors(spark, "user_id", 100), vectors(spark, "movie_id", 400))
    recommendations_df = spark.range(100).selectExpr(
        "id AS user_id", "1 AS rank", "id AS movie_id"
    )
    assert_bounded_tasks(
        spark, lambda: with_explanations(recommendations_df, ratings, model).collect()
    )


def test_biases_have_bounded_tasks_and_are_independent_of_task_size(
    spark, ratings, configure
):
    rows = []
    assert_bounded_tasks(
        spark,
        lambda: rows.extend(fit_biases(filter_to_few_movies(ratings), 2).collect()),
    )
    configure(TASK_ROWS.setting, TASK_ROWS.default)
    assert_same_rows(fit_biases(filter_to_few_movies(ratings), 2), rows)


@pytest.fixture
def movies(spark):
    """Return a catalogue with only even movie IDs, some of which have two titles."""
    return spark.range(203).selectExpr(
        "id % 200 * 2 AS movie_id", "string(id) AS title"
    )


def test_best_rated_has_bounded_tasks_and_matches_exact_top_k(spark, ratings, movies):
    rows = []
    assert_bounded_tasks(
        spark, lambda: rows.extend(best_rated(ratings, movies, 30).collect())
    )
    joined_df = ratings.join(movies, "movie_id").select(
        "user_id", "movie_id", "title", "rating"
    )
    order_by = [joined_df.rating.desc(), "movie_id", "title"]
    assert_same_rows(rows, top_k_per_group(joined_df, ["user_id"], order_by, 30))


def build_many_dashboards(spark, ratings, movies):
    many_user_ratings_df = ratings.withColumn(
        "user_id", ratings.user_id * 7 + ratings.movie_id % 7
    )
    recommendations_df = spark.range(3_500, numPartitions=5).selectExpr(
        "id % 700 AS user_id", "int(id div 700) + 1 AS rank", "id % 199 * 2 AS movie_id"
    )
    return build_dashboards(recommendations_df, many_user_ratings_df, movies)


def test_dashboards_have_bounded_tasks(spark, ratings, movies):
    assert_bounded_tasks(
        spark, lambda: build_many_dashboards(spark, ratings, movies).collect()
    )


def test_publishing_dashboards_has_bounded_tasks(spark, ratings, movies, tmp_path):
    job = LookupResponseJob(spark, str(tmp_path))
    assert_bounded_tasks(
        spark, lambda: job.publish(build_many_dashboards(spark, ratings, movies))
    )


@pytest.mark.parametrize("slice_rows", [100, JOIN_SLICE_ROWS.default])
def test_joining_lookups_to_dashboards_has_bounded_tasks(
    spark, configure, tmp_path, slice_rows
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS.setting, MAX_ROWS_PER_TASK)
    configure(BROADCAST_ROWS.setting, 100)
    configure(JOIN_SLICE_ROWS.setting, slice_rows)
    job = LookupResponseJob(spark, str(tmp_path))
    titles_expr = "array(struct(string(id) AS title))"
    dashboards_df = spark.range(3_000).selectExpr("id", titles_expr, titles_expr)
    job.publish(dashboards_df.toDF("user_id", "recommended", "history"))
    requests_df = spark.range(6_000).selectExpr(
        "id AS request_id", "least(id div 4, 1200) AS user_id"
    )
    assert_bounded_tasks(spark, lambda: job.apply(requests_df, 0))
    expected_titles = ([str(min(n // 4, 1_200))] for n in range(6_000))
    assert sorted(job.answers.read().collect()) == [
        (n, titles, titles) for n, titles in enumerate(expected_titles)
    ]
