"""Common table expressions shared by the DuckDB versions of the queries."""

VALID_RATINGS_CTE = """usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

WATCHED_CTE = """watched AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""

SCORES_CTE = """scores AS NOT MATERIALIZED (
    SELECT user_id, movie_id, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS score
    FROM user_factors u, movie_factors m
)"""

TOP_FIVE_CTE = f"""{SCORES_CTE}, top_five AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS rank
    FROM scores QUALIFY rank <= 5
)"""

SCORED_ROWS_CTE = f"""{VALID_RATINGS_CTE}, scored_rows AS (
    SELECT usable.*, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) - rating AS miss
    FROM usable LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""

BEST_RATED_CTE = f"""{VALID_RATINGS_CTE}, best_rated AS (
    SELECT user_id, movie_id, title, rating, (row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC, movie_id, title NULLS LAST))::INT AS rank
    FROM usable JOIN movies USING (movie_id) QUALIFY rank <= 10
)"""

RATING_RECORDS_CTE = r"""rating_fields AS (
    SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_name) AS first_line,
           [trim(field, ' ') FOR field IN string_split(line, ',')] AS f
    FROM rating_lines
), rating_kinds AS (
    SELECT *, CASE
        WHEN line = first_line THEN 'header'
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) < 3 THEN 'short'
        WHEN regexp_full_match(f[1], '-?[0-9]{1,18}') AND regexp_full_match(f[2], '-?[0-9]{1,18}')
         AND regexp_full_match(f[3], '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'good'
        ELSE 'bad_number' END AS kind
    FROM rating_fields
), rating_records AS (
    SELECT file_name, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating,
           if(regexp_full_match(f[4], '-?[0-9]{1,18}'), try_cast(f[4] AS BIGINT), NULL) AS rated_at
    FROM rating_kinds WHERE kind = 'good'
)"""

MOVIE_RECORDS_CTE = """movie_fields AS (
    SELECT line_no, [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS f
    FROM movie_lines
    WHERE line <> (SELECT arg_min(line, line_no) FROM movie_lines)
      AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){2,}')
), movie_records AS (
    SELECT line_no, try_cast(trim(f[1], ' ') AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genres
    FROM movie_fields WHERE regexp_full_match(f[1], ' *-?[0-9]{1,18} *')
)"""

USER_OVERLAPS_CTE = f"""{WATCHED_CTE}, sized_histories AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM watched
), user_overlaps AS (
    SELECT a.user_id, b.user_id AS other_id, count(*) AS shared_movies,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized_histories a JOIN sized_histories b USING (movie_id)
    WHERE a.user_id <> b.user_id GROUP BY a.user_id, b.user_id, a.size, b.size
)"""

# Deduplicate to the latest rating per (user_id, movie_id).
QUALIFY_LATEST_RATING = """QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

SIGNATURES_CTE = f"""{WATCHED_CTE}, hashes AS (
    SELECT movie_id, h, ('0x' || md5('42:' || h || ':' || movie_id)[:8])::BIGINT AS hash
    FROM (SELECT DISTINCT movie_id FROM watched), range(64) AS positions(h)
), minima AS (
    SELECT user_id, h, min(hash) AS hash FROM watched JOIN hashes USING (movie_id) GROUP BY ALL
), signatures AS (
    SELECT user_id, list(hash ORDER BY h) AS signature FROM minima GROUP BY user_id
)"""
