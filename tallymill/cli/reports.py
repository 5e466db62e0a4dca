"""CLI commands for reports, logs and predefined queries."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tallymill.cli.options import (
    AS_OF_OPTION,
    CODEBOOK_FILE_TYPE,
    OUTPUT_OPTION,
    ROWS_OPTION,
    SEED_OPTION,
    SINGLE_LINE_OPTION,
    CommandRegistry,
    option,
    read_parquet,
)
from tallymill.jobs import estimates, logs, reports
from tallymill.plans.catalogue import all_queries
from tallymill.runtime.session import build_session
from tallymill.schemas import TRAFFIC
from tallymill.sources.csv_files import csv_scan
from tallymill.sources.editions import Edition
from tallymill.sources.text_files import read_numbered_lines

COMMANDS = CommandRegistry()
_LOGS_OPTION = option("--logs", "raw access-log files")
_TRAFFIC_OPTION = option("--traffic", "Parquet table of requests")


@COMMANDS.add(
    option("--sales", "CSV files of sales"), SINGLE_LINE_OPTION, OUTPUT_OPTION
)
def sales_report(args: Namespace) -> Edition:
    """Report revenue per product and per day, including the top product and top day."""
    return _run_report(reports.sales_report, args, args.sales, args.output)


@COMMANDS.add(
    option("--books", "CSV files of books"),
    option("--authors", "CSV files of authors"),
    option(
        "--after-year",
        "list the books published after this year",
        type=int,
        default=2000,
    ),
    SINGLE_LINE_OPTION,
    OUTPUT_OPTION,
)
def books_report(args: Namespace) -> Edition:
    """Report top authors, genres, average prices and recent books."""
    input_paths = args.books, args.authors
    return _run_report(
        reports.books_report, args, *input_paths, args.output, args.after_year
    )


@COMMANDS.add(
    option("--movies", "CSV files of movies"),
    option("--actors", "CSV files of actors"),
    option("--roles", "CSV files that link movies to actors"),
    SINGLE_LINE_OPTION,
    OUTPUT_OPTION,
)
def movies_report(args: Namespace) -> Edition:
    """Report genres, the most prolific actor, budgets and cast members from the same country."""
    return _run_report(
        reports.movies_report, args, args.movies, args.actors, args.roles, args.output
    )


@COMMANDS.add(
    option("--readings", "CSV files of readings"),
    option(
        "--start",
        "first day that counts for the wettest station",
        type=date.fromisoformat,
    ),
    option(
        "--end", "last day that counts for the wettest station", type=date.fromisoformat
    ),
    SINGLE_LINE_OPTION,
    OUTPUT_OPTION,
)
def weather_report(args: Namespace) -> Edition:
    """Report the highest temperatures, the wettest station and monthly averages."""
    return _run_report(
        reports.weather_report, args, args.readings, args.output, args.start, args.end
    )


@COMMANDS.add(
    option("--traffic", "CSV files of requests"), SINGLE_LINE_OPTION, OUTPUT_OPTION
)
def traffic_report(args: Namespace) -> Edition:
    """Report the most active IP addresses, HTTP methods, 404 responses and bytes per day."""
    return _run_report(reports.traffic_report, args, args.traffic, args.output)


@COMMANDS.add(_LOGS_OPTION, option("--report", "text file that receives the report"))
def log_report(args: Namespace) -> DataFrame:
    """Write a summary of raw access logs to a text file."""
    return logs.log_report(build_session(), args.logs, args.report)


@COMMANDS.add(_LOGS_OPTION, OUTPUT_OPTION)
def log_to_traffic(args: Namespace) -> Edition:
    """Parse raw access logs into a typed table of requests."""
    return logs.convert_logs_to_traffic(
        read_numbered_lines(build_session(), args.logs), args.output
    )


@COMMANDS.add(
    _LOGS_OPTION,
    option("--codebook", "JSON file of codes", type=CODEBOOK_FILE_TYPE),
    OUTPUT_OPTION,
)
def mask_logs(args: Namespace) -> Edition:
    """Copy access logs with IP addresses and usernames masked."""
    lines_df = read_numbered_lines(build_session(), args.logs)
    return logs.mask_logs(lines_df, args.codebook, args.output)


@COMMANDS.add(ROWS_OPTION, AS_OF_OPTION, SEED_OPTION, OUTPUT_OPTION)
def generate_traffic(args: Namespace) -> Edition:
    """Write synthetic web requests as CSV files."""
    return logs.generate_traffic(
        build_session(), args.rows, args.date, args.output, args.seed
    )


@COMMANDS.add(_TRAFFIC_OPTION, OUTPUT_OPTION)
def profile_traffic(args: Namespace) -> Edition:
    """Write a statistical profile of real requests, excluding IP addresses and URLs."""
    return logs.profile_traffic(read_parquet(args.traffic), args.output)


@COMMANDS.add(
    option("--profile", "output folder of profile-traffic"),
    ROWS_OPTION,
    SEED_OPTION,
    OUTPUT_OPTION,
)
def imitate_traffic(args: Namespace) -> Edition:
    """Generate synthetic requests from a traffic profile and write them as CSV files."""
    return logs.synthesize_traffic(
        build_session(), args.profile, args.rows, args.output, args.seed
    )


@COMMANDS.add(
    _TRAFFIC_OPTION, option("--twin", "CSV files of look-alike requests"), OUTPUT_OPTION
)
def compare_traffic(args: Namespace) -> Edition:
    """Report how closely synthetic requests match the real ones."""
    synthetic_df = csv_scan(build_session(), args.twin, TRAFFIC)
    return _preview_tables(
        logs.compare_traffic(read_parquet(args.traffic), synthetic_df, args.output)
    )


@COMMANDS.add(
    option("--traffic", "CSV files of requests"), SINGLE_LINE_OPTION, OUTPUT_OPTION
)
def load_traffic(args: Namespace) -> Edition:
    """Load CSV files of requests into a typed table."""
    return logs.load_traffic(
        build_session(), args.traffic, args.output, args.single_line
    )


@COMMANDS.add(_TRAFFIC_OPTION, OUTPUT_OPTION)
def traffic_by_day(args: Namespace) -> Edition:
    """Write requests partitioned by day."""
    return logs.partition_traffic_by_day(read_parquet(args.traffic), args.output)


@COMMANDS.add(_TRAFFIC_OPTION, OUTPUT_OPTION)
def count_visitors(args: Namespace) -> Edition:
    """Estimate the number of distinct IP addresses per day, per week and overall."""
    return estimates.count_visitors(read_parquet(args.traffic), args.output)


@COMMANDS.add(option("--sales", "Parquet table of sales"), OUTPUT_OPTION)
def forecast_sales(args: Namespace) -> Edition:
    """Forecast four weeks of revenue per product and report error metrics."""
    return _preview_tables(
        estimates.forecast_sales(read_parquet(args.sales), args.output)
    )


@COMMANDS.add(option("--books", "Parquet table of books"), OUTPUT_OPTION)
def price_books(args: Namespace) -> Edition:
    """Estimate book prices and report error metrics."""
    return _preview_tables(
        estimates.estimate_book_prices(read_parquet(args.books), args.output)
    )


@COMMANDS.add(
    (
        "name",
        {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "see list-queries",
        },
    ),
    option("--data-dir", "folder with one <table>.parquet per table"),
    option("--output", "folder that receives the whole result", default=None),
)
def query(args: Namespace) -> Edition | DataFrame:
    """Run a predefined query and either preview the result or write it in full."""
    spark = build_session()
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        return result_df
    with Edition(spark, args.output) as edition:
        edition.write(args.name, result_df)
    return edition


@COMMANDS.add()
def list_queries(_: Namespace) -> str:
    """List the predefined queries with their descriptions."""
    return "\n".join(
        f"{name}: {query_func.__doc__}"
        for name, query_func in sorted(all_queries().items())
    )


def _run_report(
    job: Callable[..., Edition], args: Namespace, *job_args: object
) -> Edition:
    return _preview_tables(
        job(build_session(), *job_args, single_line=args.single_line)
    )


def _preview_tables(edition: Edition) -> Edition:
    for name in sorted(edition.tables):
        print(name)
        edition[name].show(truncate=60)
    return edition
