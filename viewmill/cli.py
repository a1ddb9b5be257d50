"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from viewmill.ml.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from viewmill.ml.passengers import (
    PASSENGER_FEATURE_SPEC,
    TRAINING_FILE,
    score_with_saved_model,
    train_classifier,
    train_from_folder,
)
from viewmill.ml.propensity import train_lapse_model
from viewmill.ml.recommendations import recommend_shows
from viewmill.ml.runs import read_run_records
from viewmill.ml.tuning import DEPTHS, tune_depth
from viewmill.operators.statistics import describe_numeric, check_key_uniqueness
from viewmill.plans.audiences.delivery import export_audiences
from viewmill.plans.audiences.selection import (
    DEFAULT_HEAVY_VIEWER_RULE,
    HeavyViewing,
    build_consented_audience,
)
from viewmill.plans.consent.messages import DESTINATIONS, load_messages, read_messages
from viewmill.plans.consent.state import ConsentState
from viewmill.plans.privacy import erasure
from viewmill.plans.profiles import publishing
from viewmill.plans.profiles.table import ProfileInputs, ProfileRules, build_profiles
from viewmill.plans.viewing import loading
from viewmill.plans.viewing.backfill import backfill_engagement
from viewmill.plans.viewing.daily import DailyViewing
from viewmill.plans.viewing.engagement import EngagementRules
from viewmill.plans.viewing.reach import ReachSketches
from viewmill.registry import get_named_queries
from viewmill.session import build_session
from viewmill.sources import filesystem, markets, tables
from viewmill.sources.batches import KEY_RANGES
from viewmill.sources.csv_text import read_lines
from viewmill.sources.inputs import get_input_address, read_input, read_inputs
from viewmill.sources.schemas import INPUT_SCHEMAS, SchemaError
from viewmill.sources.sql_files import (
    SqlFile,
    StatementError,
    register_temp_view,
    run_sql_files,
)
from viewmill.streaming.consent import AudienceMembers, LatestConsent, SignUpConsent
from viewmill.streaming.screens import LandingSessions, ScreenViewIngest
from viewmill.streaming.tracker import DeviceVisits, SharedDevices, SlidingTraffic
from viewmill.streaming.viewing import GenreWatchTime

Option = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    "latest-consent": LatestConsent,
    "audience-members": AudienceMembers,
    "sign-up-consent": SignUpConsent,
    "screen-views": ScreenViewIngest,
    "landing-sessions": LandingSessions,
    "sliding-traffic": SlidingTraffic,
    "shared-devices": SharedDevices,
    "device-visits": DeviceVisits,
    "genre-watch-time": GenreWatchTime,
}

_INPUT_ERRORS = (AnalysisException, FileNotFoundError, SchemaError, StatementError)
_COMMANDS: dict[Command, tuple[Option, ...]] = {}


def option(name: str, help_text: str, **kwargs: object) -> Option:
    """Define a CLI argument. Named options are required unless they have a default."""
    if name.startswith("--"):
        kwargs.setdefault("required", "default" not in kwargs)
    return name, {"help": help_text, **kwargs}


def flag_option(name: str, help_text: str) -> Option:
    """Define a boolean flag that defaults to False."""
    return option(name, help_text, action="store_true", default=False)


def command(*options: Option) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return name, value


def sql_file(text: str) -> SqlFile:
    """Parse ``PATH``, ``PATH=VIEW`` or ``PATH=VIEW:COLUMN,COLUMN``."""
    path, _, view_spec = text.partition("=")
    view, _, columns = view_spec.partition(":")
    return SqlFile(path, view or None, columns.split(",") if columns else ())


def day(text: str) -> date:
    """Parse ``YYYY-MM-DD`` or ``today`` (the current UTC date)."""
    return (
        datetime.now(timezone.utc).date()
        if text == "today"
        else date.fromisoformat(text)
    )


INPUTS_OPTION = option("--inputs", "folder or database that holds the input tables")
TABLE_OPTION = option(
    "--table", "the table: a catalog name, or a folder if it holds a slash"
)
FOLDER_OPTION = option("--folder", "folder in which the job keeps what it writes")
QUARANTINE_OPTION = option("--quarantine", "table for the rejected rows")
REGISTRY_OPTION = option("--registry", "folder that holds the training runs")
BATCH_OPTION = option(
    "--batch", "the batch's number; one that has been applied is skipped", type=int
)
AS_OF_OPTION = option(
    "--as-of", "the reporting day (default: today)", type=day, default="today"
)
KEY_RANGES_OPTION = option(
    "--key-ranges", "ranges in which a new table is kept", type=int, default=KEY_RANGES
)
CORRECTION_OPTIONS = (
    flag_option(
        "--dedupe-highlights", "count a view once, however many highlight entries match"
    ),
    flag_option("--uniform-metrics", "measure the 14-day window like the others"),
)
OUTPUT_OPTIONS = (
    option(
        "--output",
        "table to replace by the result, instead of printing it",
        default=None,
    ),
    option("--show", "number of rows to print", type=int, default=100),
)


@command(
    option(
        "name",
        "the query; see the list command",
        choices=get_named_queries(),
        metavar="NAME",
    ),
    INPUTS_OPTION,
    option(
        "--as-of", "another reporting day, if the query has one", type=day, default=None
    ),
    *OUTPUT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query_fn = get_named_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{args.name} has no reporting day")
    _write_or_show(
        query_fn(spark, args.inputs, **({"as_of": args.as_of} if args.as_of else {})),
        args,
    )


@command(
    INPUTS_OPTION,
    TABLE_OPTION,
    AS_OF_OPTION,
    flag_option("--cap-at-as-of", "ignore everything dated after the reporting day"),
    *CORRECTION_OPTIONS,
)
def refresh_profiles(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the profile table."""
    rules = _build_profile_rules(args, args.cap_at_as_of)
    _print_metrics(
        asdict(
            publishing.refresh_profiles(
                spark, args.inputs, args.table, args.as_of, rules
            )
        )
    )


@command(
    INPUTS_OPTION,
    TABLE_OPTION,
    option("--changes", "folder for the lists of changes"),
    AS_OF_OPTION,
    *CORRECTION_OPTIONS,
)
def merge_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge an end-of-day snapshot into the profile table and write a change log."""
    inputs = ProfileInputs.read(spark, args.inputs)
    snapshot = build_profiles(
        inputs, args.as_of, _build_profile_rules(args, cap_at_as_of=True)
    )
    changes = publishing.merge_profiles(snapshot, args.table, args.changes)
    _print_metrics(dict(changes.groupBy("change_type").count().collect()))


@command(
    TABLE_OPTION, option("--key", "the column that should be unique", default="user_id")
)
def check_keys(spark: SparkSession, args: Namespace) -> None:
    """Report a table's row and distinct key counts. A mismatch does not fail the command."""
    _print_metrics(
        check_key_uniqueness(tables.read_table(spark, args.table), args.key)
        .first()
        .asDict()
    )


@command(
    TABLE_OPTION,
    option("--rows", "the row limit", type=int, default=tables.PREVIEW_ROWS),
    *OUTPUT_OPTIONS,
)
def preview(spark: SparkSession, args: Namespace) -> None:
    """Preview a limited number of rows from a table."""
    _write_or_show(tables.preview_table(spark, args.table, args.rows), args)


@command(TABLE_OPTION, *OUTPUT_OPTIONS)
def describe(spark: SparkSession, args: Namespace) -> None:
    """Compute summary statistics for each numeric column of a table."""
    _write_or_show(describe_numeric(tables.read_table(spark, args.table)), args)


@command(
    INPUTS_OPTION,
    option("--profiles", "the published profile table"),
    option("--flag", "the consent that the profile must show", choices=DESTINATIONS),
    AS_OF_OPTION,
    option(
        "--platform",
        "where users must have watched",
        default=DEFAULT_HEAVY_VIEWER_RULE.platform,
    ),
    option(
        "--days",
        "how many days count",
        type=int,
        default=DEFAULT_HEAVY_VIEWER_RULE.days,
    ),
    option(
        "--min-seconds",
        "the least watch time",
        type=int,
        default=DEFAULT_HEAVY_VIEWER_RULE.min_seconds,
    ),
    *OUTPUT_OPTIONS,
)
def audience(spark: SparkSession, args: Namespace) -> None:
    """Select heavy viewers whose profile has consent for a destination."""
    views, events = read_inputs(spark, args.inputs, "video_views", "consent_events")
    profiles = tables.read_table(spark, args.profiles)
    rule = HeavyViewing(args.platform, args.days, args.min_seconds)
    messages = read_messages(events)
    _write_or_show(
        build_consented_audience(
            views, messages, profiles, args.as_of, args.flag, rule
        ),
        args,
    )


@command(option("--profiles", "the published profile table"), FOLDER_OPTION)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the email hashes of consenting users to one folder per destination."""
    exported = export_audiences(tables.read_table(spark, args.profiles), args.folder)
    _print_metrics(dict(exported.groupBy("destination").count().collect()))


@command(INPUTS_OPTION, TABLE_OPTION, QUARANTINE_OPTION)
def load_consent(spark: SparkSession, args: Namespace) -> None:
    """Load consent messages into a typed table."""
    load_messages(
        read_input(spark, args.inputs, "consent_events"), args.table, args.quarantine
    )


@command(INPUTS_OPTION, FOLDER_OPTION, KEY_RANGES_OPTION, *OUTPUT_OPTIONS)
def upsert_consent(spark: SparkSession, args: Namespace) -> None:
    """Upsert new consent messages into the current-state table."""
    state = ConsentState(spark, args.folder, args.key_ranges)
    state.apply(read_input(spark, args.inputs, "consent_events"))
    _write_or_show(state.read(), args)


@command(INPUTS_OPTION, TABLE_OPTION, QUARANTINE_OPTION)
def load_views(spark: SparkSession, args: Namespace) -> None:
    """Validate viewing records and load them into a new date-partitioned table."""
    loading.load_views(
        read_input(spark, args.inputs, "video_views"), args.table, args.quarantine
    )


@command(INPUTS_OPTION, FOLDER_OPTION, BATCH_OPTION)
def merge_views(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of viewing records into the daily per-user totals."""
    views = read_input(spark, args.inputs, "video_views")
    DailyViewing(spark, args.folder).merge(args.batch, views)


@command(INPUTS_OPTION, FOLDER_OPTION)
def summarise_reach(spark: SparkSession, args: Namespace) -> None:
    """Write reach sketches for each date in the viewing records."""
    ReachSketches(spark, args.folder).summarise(
        read_input(spark, args.inputs, "video_views")
    )


@command(FOLDER_OPTION, AS_OF_OPTION, *OUTPUT_OPTIONS)
def reach(spark: SparkSession, args: Namespace) -> None:
    """Estimate viewer and playback counts per window from the stored sketches."""
    _write_or_show(ReachSketches(spark, args.folder).reach(args.as_of), args)


@command(
    option("sources", "each as MARKET=TABLE", nargs="+", type=assignment), TABLE_OPTION
)
def load_markets(spark: SparkSession, args: Namespace) -> None:
    """Load the raw per-market tracker tables into a single table."""
    markets.load_markets(spark, dict(args.sources), args.table)


@command(
    option("dates", "the reporting days", nargs="+", type=day),
    INPUTS_OPTION,
    FOLDER_OPTION,
    flag_option("--only-missing", "skip the days that have been written"),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill engagement metrics for the given reporting dates."""
    inputs = read_inputs(spark, args.inputs, "video_views", "assets", "asset_genres")
    _print_metrics(
        {
            "written": backfill_engagement(
                *inputs, args.dates, args.folder, args.only_missing
            )
        }
    )


@command(
    option(
        "files",
        "each as PATH, PATH=VIEW or PATH=VIEW:COLUMN,COLUMN",
        nargs="+",
        type=sql_file,
    ),
    option(
        "--set",
        "a parameter as NAME=VALUE",
        action="append",
        type=assignment,
        default=[],
    ),
    option("--inputs", "location of the tables named by --use", default="./"),
    option(
        "--use", "an input to read", action="append", choices=INPUT_SCHEMAS, default=[]
    ),
    *OUTPUT_OPTIONS,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL files in order. Each result can be registered as a temp view for later files."""
    for name in args.use:
        register_temp_view(read_input(spark, args.inputs, name), name)
    _write_or_show(run_sql_files(spark, args.files, dict(args.set)), args)


@command(
    option(
        "data",
        "a folder with train.csv, a CSV file of lines, or where passenger_lines is",
    ),
    REGISTRY_OPTION,
    option(
        "--trees",
        "the number of trees",
        type=int,
        default=DEFAULT_FOREST_SETTINGS.trees,
    ),
    option(
        "--max-depth",
        "their depth limit",
        type=int,
        default=DEFAULT_FOREST_SETTINGS.max_depth,
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier and save the model and run metadata."""
    settings = ForestSettings(args.trees, args.max_depth)
    has_training_file = filesystem.exists(spark, f"{args.data}/{TRAINING_FILE}")
    if args.data.endswith(".csv"):
        result = train_classifier(read_lines(spark, args.data), args.registry, settings)
    elif not has_training_file and tables.table_exists(
        spark, get_input_address(args.data, "passenger_lines")
    ):
        lines = read_input(spark, args.data, "passenger_lines")
        result = train_classifier(lines, args.registry, settings)
    else:
        result = train_from_folder(spark, args.data, args.registry, settings)
    _print_metrics(
        {
            "trees": args.trees,
            "accuracy": result.accuracy,
            "model": result.model_location,
        }
    )


@command(
    TABLE_OPTION,
    REGISTRY_OPTION,
    option(
        "--depths", "the depth limits to compare", nargs="+", type=int, default=DEPTHS
    ),
    *OUTPUT_OPTIONS,
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the classifier's max depth by cross-validation on a table and save the best model."""
    training_df = tables.read_table(spark, args.table)
    _write_or_show(
        tune_depth(training_df, PASSENGER_FEATURE_SPEC, args.registry, args.depths),
        args,
    )


@command(
    INPUTS_OPTION,
    REGISTRY_OPTION,
    option("--cut-off", "the last day that features see", type=day),
    *OUTPUT_OPTIONS,
)
def train_lapse(spark: SparkSession, args: Namespace) -> None:
    """Train and save a lapse (churn) model, then score recent viewers."""
    views = read_input(spark, args.inputs, "video_views")
    _write_or_show(train_lapse_model(views, args.cut_off, args.registry).scores, args)


@command(
    option("--model", "a saved model"),
    TABLE_OPTION,
    option("--output", "table for the scores"),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table with a saved classifier."""
    score_with_saved_model(
        args.model, tables.read_table(spark, args.table), args.output
    )


@command(
    INPUTS_OPTION,
    TABLE_OPTION,
    option(
        "--cut-off", "the last day of the viewing history", type=day, default="today"
    ),
    option("--shows", "how many shows each viewer gets", type=int, default=10),
)
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Recommend unwatched shows for each viewer and overwrite the target table."""
    views, assets = read_inputs(spark, args.inputs, "video_views", "assets")
    tables.replace_table(
        recommend_shows(views, assets, args.cut_off, args.shows), args.table
    )


@command(INPUTS_OPTION, FOLDER_OPTION)
def store_inputs(spark: SparkSession, args: Namespace) -> None:
    """Publish copies of the input tables containing PII to support account erasure."""
    _print_metrics(erasure.copy_pii_tables(spark, args.inputs, args.folder))


@command(
    option("--requests", "table of the ids to erase, as account_id"),
    INPUTS_OPTION,
    FOLDER_OPTION,
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase accounts from the stored inputs and write an erasure receipt."""
    table_addresses = {
        name: get_input_address(args.inputs, name) for name in erasure.PII_TABLES
    }
    requests = tables.read_table(spark, args.requests)
    _print_metrics(
        asdict(erasure.erase_accounts(requests, table_addresses, args.folder))
    )


@command(REGISTRY_OPTION, *OUTPUT_OPTIONS)
def runs(spark: SparkSession, args: Namespace) -> None:
    """List the recorded training runs."""
    _write_or_show(read_run_records(spark, args.registry).orderBy("started_at"), args)


@command(
    option("job", "the streaming job", choices=STREAM_JOBS),
    option("--landing", "folder with a subfolder of arriving Parquet files per input"),
    FOLDER_OPTION,
    option(
        "--interval", 'such as "1 minute"; without it, catch up and end', default=None
    ),
    option(
        "--files-per-batch",
        "the most files per input and batch",
        type=int,
        default=1000,
    ),
    option("--inputs", "location of asset_genres, for genre-watch-time", default="./"),
    AS_OF_OPTION,
    KEY_RANGES_OPTION,
    *OUTPUT_OPTIONS,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from its checkpoint. Without --interval, catch up and output results."""
    job_cls, job_kwargs = STREAM_JOBS[args.job], {}
    if job_cls is AudienceMembers:
        job_kwargs["as_of"] = args.as_of
    if job_cls is GenreWatchTime:
        job_kwargs["asset_genres"] = read_input(spark, args.inputs, "asset_genres")
    if "key_ranges" in inspect.signature(job_cls).parameters:
        job_kwargs["key_ranges"] = args.key_ranges
    job = job_cls(spark, args.folder, **job_kwargs)
    job.follow(args.landing, args.files_per_batch, args.interval)
    _write_or_show(job.read(), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    try:
        args.run(build_session(f"viewmill {args.command}"), args)
    except (*_INPUT_ERRORS, tables.TableExistsError) as error:
        print(f"viewmill {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewmill", description="Audience analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option_name, kwargs in options:
            subparser.add_argument(option_name, **kwargs)
    return parser


def _build_profile_rules(args: Namespace, cap_at_as_of: bool) -> ProfileRules:
    engagement_rules = EngagementRules(
        cap_at_as_of=cap_at_as_of,
        dedupe_highlights=args.dedupe_highlights,
        uniform_metrics=args.uniform_metrics,
    )
    return ProfileRules(engagement_rules)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        tables.replace_table(df, args.output)
    else:
        df.show(args.show, truncate=False)


def _print_metrics(metrics: dict) -> None:
    print(json.dumps(metrics, default=str))
