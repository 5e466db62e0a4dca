"""CLI commands for the user export archive."""

import json
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.cli.options import (
    AS_OF_OPTION,
    CODEBOOK_FILE_TYPE,
    KEY_FILE_TYPE,
    OUTPUT_OPTION,
    ROWS_OPTION,
    SEED_OPTION,
    CommandRegistry,
    file_option_type,
    option,
    read_parquet,
    flag_option,
)
from tallymill.functions.export_names import protected_name
from tallymill.functions.fernet import FernetKey
from tallymill.functions.masking import Codebook
from tallymill.functions.romanisation import RUSSIAN_TO_LATIN
from tallymill.jobs import erasure, merges, recovery, rewrite, user_export
from tallymill.jobs.sweep import (
    IncompleteSweep,
    Layout,
    SweptRun,
    encrypt_exports,
    preview_sweep,
)
from tallymill.jobs.user_export import ProtectionMode
from tallymill.operators.dictionary import Dictionary
from tallymill.operators.exports import SWEEP_DAYS, protection_audit
from tallymill.operators.synthetic import UserVocabulary
from tallymill.runtime.session import build_session
from tallymill.schemas import create_empty_df
from tallymill.sources.archive import Archive
from tallymill.sources.dictionaries import dictionary_scan
from tallymill.sources.editions import Edition
from tallymill.sources.runs import HeaderMode

COMMANDS = CommandRegistry()
_ARCHIVE_OPTION = option("--archive", "folder of dated exports")
_KEY_OPTION = option(
    "--key-file", "file that holds the key", type=KEY_FILE_TYPE, dest="key"
)
_HEADERS_OPTION = option(
    "--headers",
    f"which records are headers ({', '.join(HeaderMode)}): RULE for all exports, NAME=RULE for one",
    nargs="+",
    default=[],
)
_CODEBOOK_OPTION = option("--codebook", "JSON file of codes", type=CODEBOOK_FILE_TYPE)
_NEW_KEY_OPTION = option(
    "--new-key-file", "file that holds the new key", type=KEY_FILE_TYPE, dest="new_key"
)
_ERASURE_OPTIONS = (
    option("--addresses", "Parquet table with a column email", default=None),
    option("--domains", "domains whose users all go", nargs="+", default=[]),
)
_EMAIL_DOMAINS = ["@example.com", "@example.net", "@example.org"]


@COMMANDS.add()
def new_key(_: Namespace) -> str:
    """Print a new encryption key."""
    return FernetKey.generate().to_text()


@COMMANDS.add()
def new_codebook(_: Namespace) -> str:
    """Print a new masking codebook as JSON."""
    return json.dumps(Codebook.generate().codes)


@COMMANDS.add(
    _ARCHIVE_OPTION,
    ROWS_OPTION,
    option("--names", "text file with one name per line"),
    option("--cities", "text file with one city per line"),
    option(
        "--domains",
        "e-mail domains, each with its @",
        nargs="+",
        default=_EMAIL_DOMAINS,
    ),
    option(
        "--romanisation",
        "JSON file of letters",
        type=file_option_type(json.loads),
        default=RUSSIAN_TO_LATIN,
    ),
    flag_option("--nulls", "blank a cell in at most 5%% of the rows"),
    option(
        "--protection",
        "default: encrypt",
        choices=list(ProtectionMode),
        default="encrypt",
    ),
    option(
        "--key-file",
        "file that holds the key",
        type=KEY_FILE_TYPE,
        dest="key",
        default=None,
    ),
    option(
        "--codebook",
        "JSON file of codes for masking",
        type=CODEBOOK_FILE_TYPE,
        default=None,
    ),
    flag_option("--sweep", "first give older plain exports an encrypted copy"),
    AS_OF_OPTION,
    SEED_OPTION,
)
def export_users(args: Namespace) -> str:
    """Append synthetic users to the daily export."""
    spark = build_session()
    names = dictionary_scan(spark, args.names)
    cities = dictionary_scan(spark, args.cities)
    domains = Dictionary.from_values(spark, args.domains)
    run = user_export.export_users(
        Archive(spark, args.archive),
        UserVocabulary(names, cities, domains, args.romanisation),
        args.rows,
        args.date,
        args.seed,
        nulls=args.nulls,
        protection=args.protection,
        key=args.key,
        codebook=args.codebook,
        sweep=args.sweep,
    )
    return f"Wrote {run.path}"


@COMMANDS.add(
    _ARCHIVE_OPTION,
    _KEY_OPTION,
    AS_OF_OPTION,
    option("--days", "how far back to look", type=int, default=SWEEP_DAYS),
    flag_option("--every-day", "take exports of even days too"),
    _HEADERS_OPTION,
    flag_option(
        "--complete",
        "nothing is still being written, so a last record needs no line end",
    ),
    flag_option("--lenient", "take text after a closing quote for part of the cell"),
    flag_option(
        "--dry-run", "write nothing; print as JSON what would become of each plain run"
    ),
)
def sweep(args: Namespace) -> str:
    """Encrypt recent plaintext exports and print the source paths that are now safe to delete."""
    archive, header_modes = _open_archive(args)
    date_filter_args = args.date, args.days, not args.every_day
    layout = Layout(header_modes, args.complete, strict=not args.lenient)
    if args.dry_run:
        planned_runs = preview_sweep(
            archive, args.key, *date_filter_args, layout=layout
        )
        run_summaries = (
            run._asdict() | {"source": run.source.path} for run in planned_runs
        )
        return "\n".join(
            json.dumps(summary, ensure_ascii=False) for summary in run_summaries
        )
    try:
        return _format_source_paths(
            encrypt_exports(archive, args.key, *date_filter_args, layout=layout)
        )
    except IncompleteSweep as error:
        print(_format_source_paths(error.swept))
        raise


@COMMANDS.add(_ARCHIVE_OPTION, _HEADERS_OPTION, _CODEBOOK_OPTION)
def audit_exports(args: Namespace) -> DataFrame:
    """Count plaintext, masked and encrypted rows per export, listing exposed exports first."""
    archive, header_modes = _open_archive(args)
    audit_df = protection_audit(archive.read(headers=header_modes), args.codebook)
    return audit_df.drop("header_rows").orderBy(
        ["exposed", "file_name"], ascending=False
    )


@COMMANDS.add(_ARCHIVE_OPTION, _HEADERS_OPTION, _KEY_OPTION, OUTPUT_OPTION)
def decrypt_exports(args: Namespace) -> Edition:
    """Decrypt the records that pass signature verification with the given key."""
    return recovery.decrypt_exports(_read_archive_records(args), args.key, args.output)


@COMMANDS.add(
    _ARCHIVE_OPTION,
    _HEADERS_OPTION,
    _KEY_OPTION,
    option(
        "--exports",
        "names of protected exports (default: all)",
        nargs="+",
        default=None,
    ),
    OUTPUT_OPTION,
)
def decrypt_archive(args: Namespace) -> Edition:
    """Decrypt protected exports of any schema to plaintext CSV files."""
    archive, header_modes = _open_archive(args)
    return rewrite.decrypt_archive(
        archive, args.key, args.output, header_modes, args.exports
    )


@COMMANDS.add(
    _ARCHIVE_OPTION, _HEADERS_OPTION, _KEY_OPTION, _NEW_KEY_OPTION, OUTPUT_OPTION
)
def rotate_archive(args: Namespace) -> Edition:
    """Copy protected exports of any schema, re-encrypting their tokens with a new key."""
    archive, header_modes = _open_archive(args)
    return rewrite.rotate_archive(
        archive, args.key, args.new_key, args.output, header_modes
    )


@COMMANDS.add(
    _ARCHIVE_OPTION, _HEADERS_OPTION, _KEY_OPTION, _NEW_KEY_OPTION, OUTPUT_OPTION
)
def rotate_key(args: Namespace) -> Edition:
    """Copy the protected exports, re-encrypting their tokens with a new key."""
    return recovery.rotate_key(
        _read_archive_records(args), args.key, args.new_key, args.output
    )


@COMMANDS.add(
    _ARCHIVE_OPTION,
    _HEADERS_OPTION,
    _KEY_OPTION,
    _CODEBOOK_OPTION,
    *_ERASURE_OPTIONS,
    OUTPUT_OPTION,
)
def erase_from_archive(args: Namespace) -> Edition:
    """Rewrite exports of any schema, dropping records that reference the given users in any cell."""
    archive, header_modes = _open_archive(args)
    protection_args = args.key, args.codebook
    return erasure.erase_from_archive(
        archive,
        *_load_erasure_requests(args),
        *protection_args,
        args.output,
        header_modes,
    )


@COMMANDS.add(
    _ARCHIVE_OPTION,
    _HEADERS_OPTION,
    _KEY_OPTION,
    _CODEBOOK_OPTION,
    *_ERASURE_OPTIONS,
    OUTPUT_OPTION,
)
def erase_users(args: Namespace) -> Edition:
    """Rewrite the archive without the given users' records, whether plaintext, masked or encrypted."""
    erasure_requests = _load_erasure_requests(args)
    return erasure.erase_users(
        _read_archive_records(args),
        *erasure_requests,
        args.key,
        args.codebook,
        args.output,
    )


@COMMANDS.add(_ARCHIVE_OPTION, _HEADERS_OPTION, OUTPUT_OPTION)
def ingest_exports(args: Namespace) -> Edition:
    """Load the plaintext exports into a typed table."""
    return recovery.ingest_exports(_read_archive_records(args), args.output)


@COMMANDS.add(_ARCHIVE_OPTION, _HEADERS_OPTION, OUTPUT_OPTION)
def merge_users(args: Namespace) -> str:
    """Upsert each user's latest record from the plaintext exports."""
    return f"The table holds {merges.merge_users(_read_archive_records(args), args.output).count()} users"


def _load_erasure_requests(args: Namespace) -> tuple[DataFrame, list[str]]:
    empty_df = create_empty_df(build_session(), {"email": "string"})
    return read_parquet(args.addresses) if args.addresses else empty_df, args.domains


def _format_source_paths(swept_runs: Sequence[SweptRun]) -> str:
    return "\n".join(run.source.path for run in swept_runs)


def _open_archive(args: Namespace) -> tuple[Archive, dict[str, HeaderMode]]:
    """Return the archive and the configured header modes, keyed by export name."""
    archive = Archive(build_session(), args.archive)
    header_specs = (spec.rpartition("=") for spec in args.headers)
    header_modes = {name: HeaderMode(mode) for name, _, mode in header_specs}
    if default_mode := header_modes.pop("", None):
        remaining_names = set(archive.export_names()).difference(
            map(protected_name, header_modes)
        )
        header_modes = dict.fromkeys(remaining_names, default_mode) | header_modes
    return archive, header_modes


def _read_archive_records(args: Namespace) -> DataFrame:
    archive, header_modes = _open_archive(args)
    return archive.records(header_modes)
