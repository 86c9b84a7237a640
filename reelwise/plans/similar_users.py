"""User similarity based on watch history or latent factors."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.history_search import (
    NEAR_DUPLICATE_THRESHOLD,
    SIMILARITY_THRESHOLD,
    Banding,
    verified,
)
from reelwise.operators.ratings import build_watch_histories
from reelwise.operators.signatures import compute_band_costs, compute_minhash_signatures
from reelwise.operators.similar_users import Viewers, find_users_similar_to
from reelwise.operators.taste import nearest_users
from reelwise.plans import sql
from reelwise.plans.intake import read_ratings
from reelwise.sources.lines import LineSource
from reelwise.sources.scratch import materialize, create_scratch_dir
from reelwise.sources.stored_tables import KeyedTable
from reelwise.sources.tables import LATEST_LOADS_START_DATE, Tables


class SimilarUserTable:
    """A persisted table of similar user pairs, plus the watch histories for incremental updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.histories = KeyedTable(
            spark, f"{path}/histories", "user_id long, movies array<long>", ("user_id",)
        )
        self.pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            "user_id long, other_id long, shared_movies long, jaccard double, revision int",
            ("user_id", "other_id"),
        )

    def build(self, ratings: DataFrame, banding: Banding = Banding()) -> None:
        """Compute pairs for all users and overwrite the table. Later updates reuse `banding`."""
        self.histories.replace(build_watch_histories(ratings), revision=0)
        pairs = Viewers(self.histories.read(), banding).pairs()
        self.pairs.replace(
            _with_revision(pairs, 0), revision=0, banding=asdict(banding)
        )

    @property
    def banding(self) -> Banding:
        return Banding(**self.pairs.versions.current().facts["banding"])

    def update(self, new_ratings: DataFrame) -> None:
        """Recompute pairs only for users whose watch history gains movies from `new_ratings`.

        Pairs are committed before histories, so a run interrupted between the two is safe to retry.
        """
        revision = self.histories.versions.current().facts["revision"] + 1
        stored_histories = self.histories.read().withColumnRenamed("movies", "earlier")
        new_movies, previous_movies = (
            F.coalesce(name, F.array()) for name in ("movies", "earlier")
        )
        merged = materialize(
            build_watch_histories(new_ratings)
            .join(stored_histories, "user_id", "full")
            .withColumn(
                "movies", F.sort_array(F.array_union(new_movies, previous_movies))
            )
            .select(
                "user_id",
                "movies",
                (F.size("movies") > F.size(previous_movies)).alias("has_grown"),
            )
        )
        all_histories = merged.drop("has_grown")
        changed_histories = merged.filter("has_grown").drop("has_grown")
        if changed_histories.isEmpty():
            return
        changed_users = changed_histories.select("user_id")
        affected_keys = self._pairs_of(changed_users)
        revalidated_pairs = verified(
            affected_keys.toDF("history_id", "other_history_id"),
            all_histories.withColumnRenamed("user_id", "history_id"),
            SIMILARITY_THRESHOLD,
        ).withColumnsRenamed({"history_id": "user_id", "other_history_id": "other_id"})
        matched_pairs = Viewers(all_histories, self.banding).pairs_involving(
            changed_users
        )
        updated_pairs = matched_pairs.unionByName(revalidated_pairs).distinct()
        self.pairs.upsert(
            _with_revision(updated_pairs, revision),
            deleted_keys=affected_keys,
            revision=revision,
        )
        self.histories.upsert(changed_histories, revision=revision)

    def read(self) -> DataFrame:
        """Return each pair with shared_movies, jaccard and a `touched` flag for rows the last update wrote."""
        latest_revision = self.pairs.versions.current().facts["revision"]
        touched = (F.col("revision") == latest_revision) & (latest_revision > 0)
        return self.pairs.read().withColumn("touched", touched).drop("revision")

    def _pairs_of(self, users: DataFrame) -> DataFrame:
        keys = self.pairs.read().select("user_id", "other_id")
        other_id_matches = keys.join(users.toDF("other_id"), "other_id", "left_semi")
        return (
            keys.join(users, "user_id", "left_semi")
            .unionByName(other_id_matches)
            .distinct()
        )


def _with_revision(pairs: DataFrame, revision: int) -> DataFrame:
    return pairs.withColumn("revision", F.lit(revision))


def store_similar_users(
    spark: SparkSession,
    files: LineSource,
    output_dir: str,
    banding: Banding = Banding(),
    strict: bool = False,
) -> DataFrame:
    """Rebuild the `SimilarUserTable` at `output_dir` from rating files and return its pairs."""
    table = SimilarUserTable(spark, output_dir)
    table.build(read_ratings(spark, files, f"{output_dir}/quarantine", strict), banding)
    return table.read().drop("touched")


def similar_users_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return user pairs from the raw files whose histories have Jaccard similarity >= 0.5."""
    files = Tables(spark, data_dir).rating_lines
    return store_similar_users(spark, files, create_scratch_dir(spark, "similar-users"))


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose histories have Jaccard similarity >= 0.5, using MinHash LSH."""
    return Viewers.of(Tables(spark, data_dir).ratings).pairs()


def similar_users_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five nearest neighbours by history, among matches with Jaccard similarity >= 0.5."""
    return Viewers.of(Tables(spark, data_dir).ratings).nearest()


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user with neighbours, recommend the five unseen movies liked by the most neighbours."""
    ratings = Tables(spark, data_dir).ratings
    return Viewers.of(ratings).recommend(ratings)


def near_copy_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with near-duplicate histories (Jaccard similarity >= 0.8) by exact search."""
    return Viewers.of(Tables(spark, data_dir).ratings).pairs(
        NEAR_DUPLICATE_THRESHOLD, exact=True
    )


NEAR_COPY_HISTORIES_SQL = f"""
WITH {sql.USER_OVERLAPS_CTE} SELECT * FROM user_overlaps WHERE user_id < other_id AND jaccard >= 0.8
"""


def similar_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components, linking those with near-duplicate histories."""
    return Viewers.of(Tables(spark, data_dir).ratings).groups()


SIMILAR_USER_GROUPS_SQL = f"""
WITH RECURSIVE {sql.USER_OVERLAPS_CTE}, links AS MATERIALIZED (
    SELECT user_id, other_id FROM user_overlaps WHERE jaccard >= 0.8
), reached(user_id, other_id) AS (
    SELECT user_id, user_id FROM watched
    UNION SELECT r.user_id, l.other_id FROM reached r JOIN links l ON l.user_id = r.other_id
)
SELECT user_id, min(other_id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY user_id
"""


def users_like_one_user(
    spark: SparkSession, data_dir: str, user_id: int = 5
) -> DataFrame:
    """Return one user's five nearest neighbours by exact Jaccard similarity, with no threshold."""
    return find_users_similar_to(Tables(spark, data_dir).ratings, user_id)


USERS_LIKE_ONE_USER_SQL = f"""
WITH {sql.USER_OVERLAPS_CTE}
SELECT (row_number() OVER (ORDER BY jaccard DESC, other_id))::INT AS rank,
       other_id, shared_movies, jaccard
FROM user_overlaps WHERE user_id = 5 QUALIFY rank <= 5
"""


def update_similar_user_pairs(
    spark: SparkSession, data_dir: str, since: str = LATEST_LOADS_START_DATE
) -> DataFrame:
    """Build the similar-user table from ratings loaded before `since`, then apply the rest incrementally."""
    ratings = Tables(spark, data_dir).ratings
    table = SimilarUserTable(spark, create_scratch_dir(spark, "similar-users"))
    table.build(ratings.filter(F.col("loaded_on") < since))
    table.update(ratings.filter(F.col("loaded_on") >= since))
    return table.read().drop("shared_movies")


def signature_band_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bucket sizes and candidate pair counts for each LSH banding of the MinHash signatures."""
    return compute_band_costs(
        compute_minhash_signatures(Tables(spark, data_dir).ratings)
    )


SIGNATURE_BAND_COSTS_SQL = f"""
WITH {sql.SIGNATURES_CTE}, bands AS (
    SELECT band_width, unnest(range(64 // band_width))::INT AS band
    FROM (VALUES (2), (4), (8)) AS widths(band_width)
), sizes AS (
    SELECT band_width, band, signature[band * band_width + 1:(band + 1) * band_width], count(*) AS n
    FROM signatures, bands GROUP BY ALL
)
SELECT band_width, band, count(*) AS buckets, max(n) AS largest_bucket,
       sum(n * (n - 1) // 2)::BIGINT AS user_pairs
FROM sizes GROUP BY ALL
"""


def similar_users_by_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each user in the model by cosine similarity."""
    return nearest_users(Tables(spark, data_dir).model)
