"""Small synthetic input tables that cover edge cases for the tests."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources.tables import SCHEMAS

HUGE_ID = 2**62 + 1
USER_IDS = [-7, 0, *range(1, 50), HUGE_ID]
MOVIE_IDS = [-3, 0, *range(1, 58), HUGE_ID]
NAN, INF = float("nan"), float("inf")
EPOCH = datetime(1970, 1, 1)
SEPTEMBER_START_SECONDS = 1_693_526_400
SECONDS_PER_DAY = 86_400

RATING_HEADER = "userId,movieId,rating,timestamp"
GOOD_RATING_LINES = [
    " 007 , -03 , 4.50 , 0012 ",
    "1,2,4",
    "1,2,4",
    "1,3,10.0,",
    "1,4,-1,soon,extra",
    "1,5,3.75,1234567890123456789",
    '999999999999999999,6,0,-5,"a, b"',
    "2,7,2.5,1700000000," + "x" * 10_000,
]
BAD_RATING_LINES = {
    "": "blank",
    "   ": "blank",
    "1,2": "short",
    "1;2;3.0": "short",
    "\t": "short",
    "1,2,": "bad_number",
    '"1","2","3.0"': "bad_number",
    "1,2,NaN,5": "bad_number",
    "1,2,3.0f,5": "bad_number",
    "1,2,3.,5": "bad_number",
    "1,2,1e1,5": "bad_number",
    "+1,2,3": "bad_number",
    "1,\t2,3": "bad_number",
    "1,2,3 ": "bad_number",
    "١,2,3": "bad_number",
    "1234567890123456789,2,3": "bad_number",
}
MOVIE_LINES = [
    "movieId,title,genres",
    '1,"Harbor, The (1995)",Drama',
    '2,"Say ""Hi"" (2001)",Comedy',
    '"3",Quoted id,"Drama|War"',
    " 004 , Padded ,",
    "5,,Drama",
    '6,"",""',
    "7,No genres",
    '8,Back\\slash\\,Mid"quote',
    '9,"Ends in slash\\",Drama,extra,"more, still"',
    "10,Movie 10,Drama",
    "10,Movie 10 again,Drama",
    "movieId,title,genres",
    "900,Café 🎬,Comedy",
    '901,"' + 'long, ""title"" ' * 2000 + '",Drama',
    '11,"Unclosed, Th',
    '12,"Closed"early,Drama',
    '13,Fine,Drama,"unclosed extra',
    "m14,Bad id,Drama",
    ",No id,Drama",
    "15",
    "",
]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write the rows as two Parquet files so that more than one task reads them."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    (folder / f"{name}.parquet").mkdir()
    for part in range(2):
        records = [dict(zip(schema.names, row)) for row in rows[part::2]]
        path = folder / f"{name}.parquet" / f"part-{part}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(folder: Path) -> None:
    rng = np.random.default_rng(7)
    ratings = _generate_ratings(rng)
    write_table(folder, "ratings", ratings)
    write_table(folder, "rating_lines", _generate_rating_lines(ratings))
    write_table(folder, "movies", _movies())
    write_table(
        folder, "movie_lines", [(3 * n + 2, line) for n, line in enumerate(MOVIE_LINES)]
    )
    write_table(
        folder,
        "user_factors",
        _generate_vectors(rng, [*USER_IDS[:40], 101, 777, HUGE_ID]),
    )
    write_table(
        folder, "movie_factors", _generate_vectors(rng, [*MOVIE_IDS[:50], 888, HUGE_ID])
    )
    write_table(folder, "lookups", _generate_lookups(ratings))
    write_table(folder, "movie_tags", _generate_tags(rng))


def _generate_ratings(rng: np.random.Generator) -> list[tuple]:
    def make_row(user, movie, rating=None):
        rated_at = SEPTEMBER_START_SECONDS + int(rng.integers(110 * SECONDS_PER_DAY))
        delay_days = int(rng.choice([0, 0, 0, 1, 2, 14, 15]))
        loaded_on = (EPOCH + timedelta(days=delay_days, seconds=rated_at)).date()
        return user, movie, rating or int(rng.integers(1, 11)) / 2, rated_at, loaded_on

    def sample_movies(count):
        return rng.choice(MOVIE_IDS, count, replace=False).tolist()

    rows = [
        make_row(user, movie)
        for user in USER_IDS
        for movie in sample_movies(rng.integers(1, 25))
    ]
    # User 1 is a hot key (about a third of the rows) and rates every movie; user 2 rates all but two.
    rows += [make_row(1, movie) for movie in MOVIE_IDS * 9] + [
        make_row(2, movie) for movie in MOVIE_IDS[2:]
    ]
    # Identical histories, a chain of near-duplicates, and pairs with Jaccard exactly 0.8 and 0.5.
    rows += [make_row(user, movie) for user in range(100, 109) for movie in range(1, 6)]
    rows += [make_row(109, movie) for movie in range(1, 5)]
    rows += [
        make_row(130 - step, movie)
        for step in range(12)
        for movie in range(20 + step, 30 + step)
    ]
    rows += [make_row(140, 9), make_row(141, 9), make_row(142, 9), make_row(142, 10)]
    rows += [
        make_row(5, 11, value) for value in (NAN, NAN, INF, -INF, 10.0, 9.5, -1.0, 3.75)
    ]
    rows += [
        make_row(None, 1),
        make_row(5, None),
        make_row(None, None),
        make_row(150, 12, NAN),
        make_row(151, None),
    ]
    load_date = date(2023, 12, 5)
    rows += [
        (5, 12, None, SEPTEMBER_START_SECONDS, load_date),
        (5, 13, 5.0, None, load_date),
        (5, 13, 1.0, 0, load_date),
    ]
    rows += [
        (6, 14, 2.0, SEPTEMBER_START_SECONDS, load_date),
        (6, 14, 4.5, SEPTEMBER_START_SECONDS, load_date),
        (6, 15, 4.0, -1, load_date),
    ]
    rows += [
        (7, 16, 4.0, SEPTEMBER_START_SECONDS + 900 * SECONDS_PER_DAY, date(2023, 9, 2))
    ]
    return rows + rows[::40] + [(*row[:4], date(2024, 1, 20)) for row in rows[-20:]]


def _generate_rating_lines(ratings: list[tuple]) -> list[tuple]:
    def to_csv_line(row, offset_seconds):
        return f"{row[0]},{row[1]},{5.5 - row[2]},{row[3] + offset_seconds}"

    records = [to_csv_line(row, n % 3 - 1) for n, row in enumerate(ratings[:600])]
    files = {
        "week 1+2 100%.csv": [
            RATING_HEADER,
            *records[:300],
            RATING_HEADER,
            *GOOD_RATING_LINES,
        ],
        "faulty.csv": [RATING_HEADER, *BAD_RATING_LINES, *records[300:500]],
        "headless.csv": [records[500], *records[500:], RATING_HEADER],
        "resent/é=.csv": [RATING_HEADER, *records[:20]],
        "_bare.csv": [RATING_HEADER],
    }
    return [
        (name, 2 * n + 5, line) for name in files for n, line in enumerate(files[name])
    ][::-1]


def _movies() -> list[tuple]:
    genres = [
        "Drama",
        "Drama|Comedy",
        "War||War|",
        "(no genres listed)",
        None,
        "drama|Comedy",
    ]
    titles = [None, "", "  ", " Padded ", "Café", "Café", 'A, "B" \\', "🎬", "￮", "#1"]
    rows = [
        (movie, f"Movie {movie}", genres[movie % 5]) for movie in MOVIE_IDS if movie % 7
    ]
    rows += [(20 + n // 2, title, genres[n % 6]) for n, title in enumerate(titles)]
    rows += [
        (31, "Two\nlines\r\n", None),
        (32, "\tTabbed\t", "Solo"),
        (33, "Movie 1", "Drama"),
    ]
    return rows + rows[:4] + [(555, "Never rated", "Unmodelled")]


def _generate_vectors(rng: np.random.Generator, ids: list[int]) -> list[tuple]:
    vectors = rng.normal(0.55, 0.6, (len(ids), 10))
    vectors[10:18] = vectors[9]
    vectors[[20, 21]] = 0
    vectors[22] = -vectors[23]
    vectors[24] = 2 * vectors[25]
    # The dot product of this vector with itself gives a score of exactly 4.
    vectors[26] = [2] + [0] * 9
    return list(zip(ids, vectors.tolist()))


def _generate_lookups(ratings: list[tuple]) -> list[tuple]:
    users = [
        "5",
        "2",
        "-7",
        "0",
        str(HUGE_ID),
        "777",
        "45",
        "151",
        "404",
        "05",
        " 5",
        "+5",
        "-0",
    ]
    invalid_entries = ["5 OR 1=1", "9" * 30, "", None]
    titles = [
        "Movie 1",
        "movie 1",
        "Movie 53",
        "Never rated",
        "Café",
        " Padded ",
        "Padded",
        "5",
    ]
    lookups = [("user", entry) for entry in users + invalid_entries] + [
        ("movie", t) for t in titles + invalid_entries
    ]
    start = datetime(2023, 11, 4, 23, 59, 59, 999_999)
    rows = [
        (start + timedelta(hours=n), *lookup)
        for n, lookup in enumerate([*lookups, ("genre", "5")])
    ]
    # Lookups at the boundaries of the 24-hour window before a rating by user 1.
    offsets = [
        timedelta(seconds=s, microseconds=m)
        for s in (0, -SECONDS_PER_DAY)
        for m in (-1, 0, 1)
    ]
    rating_times = [
        EPOCH + timedelta(seconds=row[3]) for row in ratings if row[0] == 1
    ][:120]
    rows += [
        (rated_at + offset, "user", "1")
        for rated_at in rating_times
        for offset in offsets
    ]
    rows_with_ids = [(lookup_id, *row) for lookup_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7]


def _generate_tags(rng: np.random.Generator) -> list[tuple]:
    tags = ["fun", "Fun ", " FUN", "é", "É", "é", "two  words", "🎬", "￮", "x" * 5000]
    tags += ["", "  ", None, *(f"tag {n}" for n in range(12))]
    samples = zip(
        *(rng.choice(values, 600) for values in (USER_IDS[:9], MOVIE_IDS, tags))
    )
    rows = [(int(user), int(movie), tag, None) for user, movie, tag in samples]
    return rows + rows[:30] + [(None, 1, "nobody's", 5), (1, None, "of nothing", 5)]
