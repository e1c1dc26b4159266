"""Command-line interface: ``python -m formline <command> --help``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formline.catalog import discover_queries
from formline.models.forest import DEFAULT_FOREST, ForestSettings
from formline.operators.pages import MARKUP_PRESETS, SiteMarkup
from formline.plans.entries import run_validation
from formline.plans.feature_updates import run_season_append
from formline.plans.features import (
    run_feature_build,
    run_files_to_features,
    run_pages_to_features,
    typed_results,
)
from formline.plans.ingest import run_ingest
from formline.plans.ingest_updates import run_backfill, run_crawl_merge
from formline.plans.training import (
    HIT_RATES,
    run_file_analysis,
    run_page_analysis,
    run_prediction,
    run_training,
)
from formline.rules import FIRST_TEST_SEASON, KINDS, SEASONS
from formline.session import build_session
from formline.sources.store import Store
from formline.sources.tables import Tables
from formline.sources.team_names import grand_prix_aliases
from formline.streaming.crawl import fetch_health_job, race_pages_job
from formline.streaming.files import file_loads_job
from formline.streaming.results import driver_form_job, entries_job, team_dnfs_job
from formline.streaming.runner import run_available_now, read_table_stream

# Streaming jobs whose only inputs are streams, with their source tables.
STREAMS = {
    "race-pages": (race_pages_job, ["page_fetches"]),
    "fetch-health": (fetch_health_job, ["page_fetches"]),
    "file-loads": (file_loads_job, ["result_files"]),
    "entries": (entries_job, ["quali_results", "race_results"]),
    "driver-form": (driver_form_job, ["race_results"]),
    "team-dnfs": (team_dnfs_job, ["race_results"]),
}

OPTIONS = {
    "--tables": {"required": True, "help": "folder of input tables"},
    "--output": {"required": True, "help": "folder of the job's output tables"},
    "--ingested": {
        "help": "take the results from this output folder of an ingest instead of --tables"
    },
    "--landing": {
        "required": True,
        "help": "folder with a subfolder of arriving Parquet files per table",
    },
    "--every": {
        "help": "keep running with a batch at this interval; by default stop when caught up"
    },
    "--files": {"required": True, "help": "folder of quali*.csv and race*.csv files"},
    "--quali": {"required": True, "help": "the CSV file of all qualifying rows"},
    "--race": {"required": True, "help": "the CSV file of all race rows"},
    "--aliases": {
        "help": "Parquet table of team aliases; by default the built-in grand-prix names"
    },
    "--seasons": {
        "nargs": 2,
        "type": int,
        "metavar": ("FIRST", "LAST"),
        "default": (SEASONS[0], SEASONS[-1]),
    },
    "--markup": {
        "choices": list(MARKUP_PRESETS),
        "default": "default",
        "help": "whose table and link classes to look for",
    },
    "--table-class": {
        "help": "class attribute of the results table, instead of that of --markup"
    },
    "--link-class": {
        "help": "class attribute of the event links, instead of that of --markup"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on input that would otherwise be set aside",
    },
    "--first-test-season": {"type": int, "default": FIRST_TEST_SEASON},
    "--trees": {"type": int, "default": DEFAULT_FOREST.trees},
    "--min-split-rows": {"type": int, "default": DEFAULT_FOREST.min_split_rows},
    "--save": {
        "help": "new folder to write the rows to as Parquet, instead of showing the first ones"
    },
    "name": {},
    "job": {"choices": list(STREAMS)},
}
_TABLE_JOB_OPTIONS = ["--tables", "--output"]
_RESULT_JOB_OPTIONS = [*_TABLE_JOB_OPTIONS, "--ingested"]
_PAGE_JOB_OPTIONS = [
    *_TABLE_JOB_OPTIONS,
    "--seasons",
    "--markup",
    "--table-class",
    "--link-class",
]
_MODEL_OPTIONS = ["--first-test-season", "--trees", "--min-split-rows"]


def _get_page_settings(args: Namespace) -> tuple[range, SiteMarkup]:
    preset = MARKUP_PRESETS[args.markup]
    markup = SiteMarkup(
        args.table_class or preset.table_class, args.link_class or preset.link_class
    )
    return range(args.seasons[0], args.seasons[1] + 1), markup


def _get_model_settings(args: Namespace) -> tuple[int, ForestSettings]:
    return args.first_test_season, ForestSettings(
        trees=args.trees, min_split_rows=args.min_split_rows
    )


def _load_aliases(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.aliases) if args.aliases else grand_prix_aliases(spark)
    )


def _results(tables: Tables, args: Namespace) -> list[DataFrame]:
    if not args.ingested:
        return [tables.quali, tables.race]
    snapshot = Store(tables.spark, args.ingested).snapshot()
    return [typed_results(snapshot, kind) for kind in KINDS]


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse stored pages into the qualifying and race tables."""
    tables = Tables(spark, args.tables)
    run_ingest(
        tables.sites,
        tables.fetches,
        Store(spark, args.output),
        *_get_page_settings(args),
        args.strict,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest seasons missing from the output; safe to interrupt and resume."""
    tables = Tables(spark, args.tables)
    run_backfill(
        tables.sites,
        tables.fetches,
        Store(spark, args.output),
        *_get_page_settings(args),
    )


def merge_crawl(spark: SparkSession, args: Namespace) -> None:
    """Merge a crawl into the existing result tables."""
    tables = Tables(spark, args.tables)
    changes = run_crawl_merge(
        tables.sites,
        tables.fetches,
        Store(spark, args.output),
        *_get_page_settings(args),
    )
    changes.groupBy("change").count().show()


def validate(spark: SparkSession, args: Namespace) -> None:
    """Report result rows that do not form a valid entry."""
    tables = Tables(spark, args.tables)
    rejected_rows = run_validation(
        *_results(tables, args), Store(spark, args.output), args.strict
    )
    rejected_rows.groupBy("kind", "reason").count().show()


def features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from the result tables."""
    tables = Tables(spark, args.tables)
    run_feature_build(
        *_results(tables, args), tables.aliases, Store(spark, args.output)
    )


def append_seasons(spark: SparkSession, args: Namespace) -> None:
    """Append features for new seasons to this command's previous output."""
    tables = Tables(spark, args.tables)
    run_season_append(
        *_results(tables, args), tables.aliases, Store(spark, args.output)
    )


def pages_to_features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from stored pages."""
    tables = Tables(spark, args.tables)
    store = Store(spark, args.output)
    run_pages_to_features(
        tables.sites, tables.fetches, tables.aliases, store, *_get_page_settings(args)
    )


def files_to_features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from one CSV file per table."""
    run_files_to_features(
        args.quali, args.race, _load_aliases(spark, args), Store(spark, args.output)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Compare the three models on the result tables."""
    tables = Tables(spark, args.tables)
    store = Store(spark, args.output)
    run_training(
        *_results(tables, args), tables.aliases, store, *_get_model_settings(args)
    ).read(HIT_RATES).show()


def analyse_files(spark: SparkSession, args: Namespace) -> None:
    """Compare the three models on a folder of result files."""
    analysis = run_file_analysis(
        args.files,
        _load_aliases(spark, args),
        Store(spark, args.output),
        *_get_model_settings(args),
    )
    analysis.read(HIT_RATES).show()


def analyse_pages(spark: SparkSession, args: Namespace) -> None:
    """Compute the three models' predicted winners and hit rates from stored pages."""
    tables = Tables(spark, args.tables)
    settings = (*_get_model_settings(args), *_get_page_settings(args))
    analysis = run_page_analysis(
        tables.sites,
        tables.fetches,
        tables.aliases,
        Store(spark, args.output),
        *settings,
    )
    analysis.read(HIT_RATES).show()


def predict(spark: SparkSession, args: Namespace) -> None:
    """Predict the winners of upcoming races."""
    tables = Tables(spark, args.tables)
    output = run_prediction(
        *_results(tables, args), tables.aliases, Store(spark, args.output)
    )
    output.read("predictions").filter("is_pick").show(truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update tables from streaming input, resuming from the last checkpoint."""
    job, table_names = STREAMS[args.job]
    writer = job(
        *(
            read_table_stream(spark, name, f"{args.landing}/{name}")
            for name in table_names
        ),
        Store(spark, args.output),
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"There is no query {args.name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    _save_or_show(queries[args.name](spark, args.tables), args)


def table(spark: SparkSession, args: Namespace) -> None:
    """Read one of a job's output tables."""
    _save_or_show(Store(spark, args.output).read(args.name), args)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    ingest: [*_PAGE_JOB_OPTIONS, "--strict"],
    backfill: _PAGE_JOB_OPTIONS,
    merge_crawl: _PAGE_JOB_OPTIONS,
    validate: [*_RESULT_JOB_OPTIONS, "--strict"],
    features: _RESULT_JOB_OPTIONS,
    append_seasons: _RESULT_JOB_OPTIONS,
    pages_to_features: _PAGE_JOB_OPTIONS,
    files_to_features: ["--quali", "--race", "--aliases", "--output"],
    train: _RESULT_JOB_OPTIONS + _MODEL_OPTIONS,
    analyse_files: ["--files", "--aliases", "--output", *_MODEL_OPTIONS],
    analyse_pages: _PAGE_JOB_OPTIONS + _MODEL_OPTIONS,
    predict: _RESULT_JOB_OPTIONS,
    stream: ["job", "--landing", "--output", "--every"],
    query: ["name", "--tables", "--save"],
    table: ["name", "--output", "--save"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="formline")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
