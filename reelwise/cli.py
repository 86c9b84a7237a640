"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelwise.model import DEFAULT_TOP_K, PRODUCTION_SETTINGS, Settings
from reelwise.operators.factorization import NoRatingsError
from reelwise.operators.history_search import Banding
from reelwise.operators.ranking import preview
from reelwise.plans import audiences, exports, intake, pages, refresh, training
from reelwise.plans.similar_users import store_similar_users
from reelwise.queries import discover_queries
from reelwise.session import build_session
from reelwise.sources.database import JDBC_CONFIG_PREFIX, Database
from reelwise.sources.exports import SERVING_TABLES
from reelwise.sources.models import save_model
from reelwise.sources.quarantine import BadLinesError
from reelwise.sources.score_matrix import ScoreMatrix
from reelwise.sources.tables import Tables
from reelwise.sources.versions import Versions
from reelwise.streaming.ingest import RatingIngest, read_inbox_stream
from reelwise.streaming.retraining import Retraining

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]

RESULT_PREVIEW_ROWS = 15
TABLE_PREVIEW_ROWS = 20

ARGUMENTS: dict[str, dict[str, Any]] = {
    "ratings": {"help": "file, folder or glob of rating CSV files"},
    "movies": {"help": "file, folder or glob of catalogue CSV files"},
    "model": {
        "help": "folder of the model, or for reading also that of a full refresh"
    },
    "output": {"help": "folder that the job's output is kept in"},
    "inbox": {"help": "folder that rating files are delivered to"},
    "tables": {"help": "folder of the input tables"},
    "name": {
        "help": "name of the query",
        "choices": sorted(discover_queries()),
        "metavar": "name",
    },
    "user": {"help": "id of the user", "type": int},
    "statement": {"help": "SQL over the views result, mapping and history"},
    "--rank": {
        "help": "numbers per vector",
        "type": int,
        "default": PRODUCTION_SETTINGS.rank,
    },
    "--iterations": {
        "help": "training iterations",
        "type": int,
        "default": PRODUCTION_SETTINGS.iterations,
    },
    "--reg": {
        "help": "regularisation strength",
        "type": float,
        "default": PRODUCTION_SETTINGS.reg,
    },
    "--top": {"help": "movies per user", "type": int, "default": DEFAULT_TOP_K},
    "--title": {"help": "exact title of the movie; without it, every movie"},
    "--band-width": {
        "help": "hashes per band",
        "type": int,
        "default": Banding().width,
    },
    "--strict": {
        "help": "fail on a bad line instead of setting it aside",
        "action": "store_true",
    },
    "--single-file": {"help": "write one CSV file", "action": "store_true"},
    "--preview": {"help": "print the first rows", "action": "store_true"},
    "--only": {
        "help": "load just this table",
        "choices": [table.name for table in SERVING_TABLES],
    },
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
}
TRAINING_ARGS = ("--rank", "--iterations", "--reg")

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand that accepts the named `ARGUMENTS`."""

    def register(func: Command) -> Command:
        COMMANDS[func] = arg_names
        return func

    return register


def _settings(args: Args) -> Settings:
    return Settings(args.rank, args.iterations, args.reg)


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(
            f"name the database in the Spark setting {JDBC_CONFIG_PREFIX}url"
        )
    return database


def _save_or_show(df: DataFrame, args: Args) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(TABLE_PREVIEW_ROWS, truncate=False)


@command("ratings", "output", "--save")
def validate(spark: SparkSession, args: Args) -> None:
    """Count each kind of line per rating file and quarantine the bad ones."""
    _save_or_show(
        intake.check_rating_files(spark, args.ratings, f"{args.output}/quarantine"),
        args,
    )


@command("movies", "output", "--strict", "--save")
def parse_catalogue(spark: SparkSession, args: Args) -> None:
    """Read catalogue files as real CSV."""
    quarantine_path = f"{args.output}/quarantine"
    _save_or_show(
        intake.read_catalogue(spark, args.movies, quarantine_path, args.strict), args
    )


@command("ratings", "model", "--strict", *TRAINING_ARGS)
def train(spark: SparkSession, args: Args) -> None:
    """Factorise rating files and save the model."""
    training.train_from_files(
        spark, args.ratings, args.model, _settings(args), args.strict
    )


@command("tables", "model")
def import_model(spark: SparkSession, args: Args) -> None:
    """Save the tables user_factors and movie_factors as a model."""
    save_model(Tables(spark, args.tables).model, args.model)


@command("model", "output", "--top", "--single-file", "--preview")
def export_result(spark: SparkSession, args: Args) -> None:
    """Export every user's best movies as CSV."""
    model = refresh.resolve_model(spark, args.model)
    result_df = exports.write_result(model, args.output, args.single_file, args.top)
    if args.preview:
        preview(result_df, RESULT_PREVIEW_ROWS).show(truncate=False)


@command("movies", "output", "--strict", "--single-file")
def export_mapping(spark: SparkSession, args: Args) -> None:
    """Export movie ids and short titles as CSV."""
    exports.write_mapping(
        spark, args.movies, args.output, args.single_file, args.strict
    )


@command("ratings", "output", "--strict", "--single-file")
def export_history(spark: SparkSession, args: Args) -> None:
    """Export the watch history as CSV."""
    exports.write_history(
        spark, args.ratings, args.output, args.single_file, args.strict
    )


@command("output", "--only", "--preview")
def load_database(spark: SparkSession, args: Args) -> None:
    """Replace the database's tables with the CSV exports of single steps or the last refresh."""
    exports_path = refresh.resolve_exports_path(spark, args.output)
    tables = [table for table in SERVING_TABLES if args.only in (None, table.name)]
    for table in tables if args.preview else ():
        df = table.read(spark, f"{exports_path}/{table.name}")
        preview(df, TABLE_PREVIEW_ROWS).show(truncate=False)
    exports.load_exports(spark, exports_path, _get_database(spark), tables)


@command("ratings", "movies", "output", "--strict", *TRAINING_ARGS)
def full_refresh(spark: SparkSession, args: Args) -> None:
    """Train, export all three tables, and load the database if one is set."""
    database = Database.from_settings(spark)
    settings = _settings(args)
    refresh.refresh(
        spark, args.ratings, args.movies, args.output, database, settings, args.strict
    )


@command("output", "statement", "--save")
def sql(spark: SparkSession, args: Args) -> None:
    """Run SQL on the tables of the last full refresh."""
    refresh.Release.current(spark, args.output).register_views()
    _save_or_show(spark.sql(args.statement), args)


@command("inbox", "output", "--every")
def ingest(spark: SparkSession, args: Args) -> None:
    """Append newly delivered rating files to a typed table."""
    job = RatingIngest(spark, args.output)
    job.start(read_inbox_stream(spark, args.inbox), args.every).awaitTermination()


@command("tables", "inbox", "output", "--every", *TRAINING_ARGS)
def retrain(spark: SparkSession, args: Args) -> None:
    """Add newly delivered files to the rating store, retrain and republish."""
    job = Retraining(
        spark, args.output, Tables(spark, args.tables).ratings, _settings(args)
    )
    job.catch_up(args.inbox)
    if args.every:
        job.start(read_inbox_stream(spark, args.inbox), args.every).awaitTermination()


@command("model", "output")
def store_matrix(spark: SparkSession, args: Args) -> None:
    """Store the predicted rating of every user for every movie."""
    ScoreMatrix(spark, args.output).write(refresh.resolve_model(spark, args.model))


@command("output", "user", "--save")
def user_scores(spark: SparkSession, args: Args) -> None:
    """Look one user up in the stored matrix."""
    _save_or_show(ScoreMatrix(spark, args.output).scores(args.user), args)


@command("tables", "user", "--save")
def user_page(spark: SparkSession, args: Args) -> None:
    """Work out one user's page from the input tables."""
    _save_or_show(pages.user_page(spark, args.tables, args.user), args)


@command("user", "--save")
def served_page(spark: SparkSession, args: Args) -> None:
    """Read one user's page from the database."""
    _save_or_show(
        pages.read_page_from_database(spark, _get_database(spark), args.user), args
    )


@command("model", "movies", "--title", "--strict", "--save")
def audience(spark: SparkSession, args: Args) -> None:
    """List the users most likely to want a movie."""
    model = refresh.resolve_model(spark, args.model)
    quarantine_path = f"{args.model}/quarantine-catalogue"
    audience_df = audiences.build_catalogue_audiences(
        model, args.movies, quarantine_path, args.title, args.strict
    )
    _save_or_show(audience_df, args)


@command("ratings", "output", "--band-width", "--strict", "--save")
def similar_users(spark: SparkSession, args: Args) -> None:
    """Store the pairs of users with similar watch histories in rating files."""
    banding = Banding.of_width(args.band_width)
    _save_or_show(
        store_similar_users(spark, args.ratings, args.output, banding, args.strict),
        args,
    )


@command("name", "tables", "--save")
def query(spark: SparkSession, args: Args) -> None:
    """Run any query on the input tables."""
    _save_or_show(discover_queries()[args.name](spark, args.tables), args)


@command("output")
def unused_folders(spark: SparkSession, args: Args) -> None:
    """List what a versioned output no longer needs."""
    for folder in Versions(spark, args.output).unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Movie recommendation jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, arg_names in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=func)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (BadLinesError, NoRatingsError, FileNotFoundError) as error:
        raise SystemExit(f"reelwise: {error}") from error
