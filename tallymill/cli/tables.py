"""CLI commands for loading, updating and maintaining stored tables."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.cli.options import (
    KEY_FILE_TYPE,
    OUTPUT_OPTION,
    SINGLE_LINE_OPTION,
    CommandRegistry,
    option,
    read_parquet,
    flag_option,
)
from tallymill.jobs import ingest, merges, table_loads
from tallymill.runtime.session import build_session
from tallymill.sources.csv_checks import ExpectedSchema
from tallymill.sources.editions import Edition
from tallymill.sources.stored_table import LoadId, StoredTable
from tallymill.streaming import access_log, exports, sales, traffic, weather
from tallymill.streaming.arrivals import LandingZone

COMMANDS = CommandRegistry()
_INSERTS_OPTION = option("--inserts", "Parquet table of inserts")
_DATABASE_OPTION = option("--database", "folder of the constrained tables")
_LOAD_OPTION = option(
    "--load", "name of this load; a name that was used before is skipped", type=LoadId
)
_TABLE_OPTION = option("--table", "folder of a stored table")
_LANDING_OPTIONS = (
    option("--landing", "folder into which finished files are moved"),
    option(
        "--format",
        "format of those files",
        choices=["parquet", "csv"],
        default="parquet",
    ),
    option("--files-per-batch", "most files in one batch", type=int, default=None),
    option(
        "--poll-every", "such as '1 minute'; without it, stop when done", default=None
    ),
    SINGLE_LINE_OPTION,
)
_STREAMING_JOBS = {
    "traffic-daily": traffic.follow_daily_figures,
    "traffic-dedup": traffic.follow_distinct_requests,
    "traffic-sessions": traffic.follow_sessions,
    "error-recovery": traffic.follow_error_recovery,
    "log-windows": access_log.follow_log_windows,
    "sales": sales.follow_sales,
    "temperature-records": weather.follow_temperature_records,
}


@COMMANDS.add(option("--csv", "CSV files with a header"), OUTPUT_OPTION)
def load_csv(args: Namespace) -> Edition:
    """Load CSV files into a table with an inferred schema and each row's source file and line."""
    return table_loads.load_csv(build_session(), args.csv, args.output)


@COMMANDS.add(
    option("--csv", "CSV files, each with a header of its own"),
    option("--schema", "such as 'id bigint, price decimal(18,2)'"),
    option("--required", "columns that every record must fill", nargs="+", default=[]),
    option("--aliases", "other header names, as NAME=COLUMN", nargs="+", default=[]),
    option(
        "--max-rejected",
        "share of records",
        type=float,
        default=ingest.MAX_REJECTED_SHARE,
    ),
    option("--max-unread-files", "files that may be left out", type=int, default=0),
    OUTPUT_OPTION,
)
def ingest_csv(args: Namespace) -> Edition:
    """Load CSV files with differing headers into one typed table and quarantine invalid records."""
    spark = build_session()
    aliases = dict(spec.rsplit("=", 1) for spec in args.aliases)
    schema = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(args.schema)
    }
    expected_schema = ExpectedSchema(schema, args.required, aliases)
    error_thresholds = args.max_rejected, args.max_unread_files
    return ingest.ingest_csv(
        spark, args.csv, expected_schema, args.output, *error_thresholds
    )


@COMMANDS.add(_INSERTS_OPTION, OUTPUT_OPTION)
def check_inserts(args: Namespace) -> DataFrame:
    """Count the pending inserts that violate each constraint."""
    return table_loads.check_inserts(read_parquet(args.inserts), args.output)[
        "violations"
    ]


@COMMANDS.add(_INSERTS_OPTION, _DATABASE_OPTION, _LOAD_OPTION, OUTPUT_OPTION)
def load_if_clean(args: Namespace) -> Edition:
    """Load all tables only if no insert violates a constraint."""
    inserts_df = read_parquet(args.inserts)
    return table_loads.load_if_valid(inserts_df, args.database, args.load, args.output)


@COMMANDS.add(
    _INSERTS_OPTION,
    _DATABASE_OPTION,
    _LOAD_OPTION,
    flag_option("--strict", "refuse a load with any violation"),
)
def load_scores(args: Namespace) -> DataFrame:
    """Append to the scores table, enforcing its constraints."""
    inserts_df = read_parquet(args.inserts)
    outcomes_df = table_loads.load_scores(
        inserts_df, args.database, args.load, args.strict
    )
    return outcomes_df.groupBy("outcome").count()


@COMMANDS.add(_INSERTS_OPTION, _DATABASE_OPTION, _LOAD_OPTION, OUTPUT_OPTION)
def load_names(args: Namespace) -> Edition:
    """Load the three name tables and write the list of full names."""
    return table_loads.load_names(
        read_parquet(args.inserts), args.database, args.load, args.output
    )


@COMMANDS.add(_INSERTS_OPTION, _LOAD_OPTION, OUTPUT_OPTION)
def merge_scores(args: Namespace) -> DataFrame:
    """Upsert scores, treating resubmitted scores as updates."""
    return merges.merge_scores(read_parquet(args.inserts), args.output, args.load)


@COMMANDS.add(option("--traffic", "Parquet table of delivered requests"), OUTPUT_OPTION)
def merge_clients(args: Namespace) -> DataFrame:
    """Merge new batches of requests into the totals per IP address."""
    return merges.merge_clients(read_parquet(args.traffic), args.output)


@COMMANDS.add(
    option("--readings", "Parquet table of delivered readings"),
    _LOAD_OPTION,
    OUTPUT_OPTION,
)
def merge_weather(args: Namespace) -> DataFrame:
    """Upsert weather readings, keeping one current row per station and day."""
    return merges.merge_weather(read_parquet(args.readings), args.output, args.load)


@COMMANDS.add(
    ("name", {"choices": list(_STREAMING_JOBS)}), *_LANDING_OPTIONS, OUTPUT_OPTION
)
def stream(args: Namespace) -> str:
    """Run a streaming job that updates a stored table as files arrive."""
    _STREAMING_JOBS[args.name](
        _build_landing_zone(args), args.output
    ).awaitTermination()
    return f"{args.output} is up to date"


@COMMANDS.add(
    *_LANDING_OPTIONS,
    option("--key-file", "file that holds the key", type=KEY_FILE_TYPE, dest="key"),
    OUTPUT_OPTION,
)
def stream_protection(args: Namespace) -> str:
    """Encrypt plaintext export records as they arrive."""
    exports.follow_plain_exports(
        _build_landing_zone(args), args.output, args.key
    ).awaitTermination()
    return f"{args.output} is up to date"


@COMMANDS.add(_TABLE_OPTION)
def show_table(args: Namespace) -> DataFrame:
    """Show the first rows of a stored table."""
    return StoredTable.open(build_session(), args.table).read()


@COMMANDS.add(_TABLE_OPTION)
def compact_table(args: Namespace) -> str:
    """Compact a stored table's incremental loads to speed up reads."""
    StoredTable.open(build_session(), args.table).compact()
    return f"{args.table} is compact"


@COMMANDS.add(_TABLE_OPTION)
def unused_folders(args: Namespace) -> str:
    """List a stored table's unused folders, which are safe to delete while no job uses the table."""
    return "\n".join(StoredTable.open(build_session(), args.table).unused_folders())


def _build_landing_zone(args: Namespace) -> LandingZone:
    trigger_args = args.files_per_batch, args.poll_every
    return LandingZone(
        build_session(), args.landing, args.format, *trigger_args, args.single_line
    )
