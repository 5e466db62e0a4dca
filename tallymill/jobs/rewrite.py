"""Rewrite an archive record by record, regardless of its exports' headers and column counts.

Used to rotate the key of an encrypted archive or to decrypt it. Exports keep their runs, headers,
row order and row widths. Each input split is written by the task that reads it, so there is no
shuffle beyond what the reader requires. The output is then read back and verified against a
checksum computed during the write, and the edition is published only if they match.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.functions.binding import bind
from tallymill.functions.csv_text import join_cells
from tallymill.functions.export_names import PROTECTED_MARKER, plain_name
from tallymill.functions.fernet import TOKEN_PREFIX, FernetKey, looks_like_token, unwrap
from tallymill.jobs.sweep import removal_mark
from tallymill.jobs.verification import UnverifiedCopy
from tallymill.runtime import filesystem
from tallymill.schemas import create_local_df
from tallymill.sources.archive import Archive
from tallymill.sources.editions import Edition
from tallymill.sources.runs import HeaderRules, HeaderMode, Run, RunFiles, ensure_header

_REPORT_SCHEMA = "file_name string, erased bigint, remaining bigint, unreadable bigint"


class RewriteSpec(NamedTuple):
    """How to rewrite a data record, as expressions over the columns of ``RunFiles.records``.

    ``line`` is the output text, unless the record is ``dropped``. For verification, ``meant`` is
    the expected value, computed from the source record, and ``found`` is the actual value, computed
    from the output record. ``unreadable`` flags output records with a token that no key decrypts.
    ``found`` and ``unreadable`` may use the ``reopened`` column, evaluated once per output record.
    """

    line: Column
    meant: Column
    found: Column
    unreadable: Column
    dropped: Column | bool = False
    reopened: Column | None = None


def rotate_archive(
    archive: Archive,
    old_key: FernetKey,
    new_key: FernetKey,
    output: str,
    headers: HeaderRules = None,
) -> Edition:
    """Copy the protected exports, re-encrypting the old key's tokens with the new key.

    All other cells keep their values, so rotation is idempotent. Data is decrypted only in memory.
    Sweeps with the new key resume on the copies where the previous sweeps left off.
    """
    if old_key == new_key:
        raise ValueError("the new key must differ from the old one")
    files = get_validated_files(archive, _list_protected_runs(archive), headers)
    # Re-encrypt before the records are sorted, so that plaintext cannot spill to disk.
    records = _with_column_evaluated_once(
        files.records(), "opened", old_key.decrypt_cells_bytes(_unwrap_cells())
    )
    records = records.withColumn(
        "rotated", _coalesce_with_cells(new_key.encrypt_cells(F.col("opened")))
    )
    plaintexts = F.zip_with(
        "opened",
        "cells",
        lambda plain, cell: F.coalesce(plain, new_key.decrypt_bytes(unwrap(cell))),
    )
    undecryptable = F.zip_with(
        "reopened", "cells", lambda plain, cell: plain.isNull() & looks_like_token(cell)
    )
    spec = RewriteSpec(
        line=join_cells(F.col("rotated")),
        meant=_decrypted_or_original_cells(plaintexts),
        found=_decrypted_or_original_cells(F.col("reopened")),
        unreadable=F.array_contains(undecryptable, True),
        reopened=new_key.decrypt_cells_bytes(_unwrap_cells()),
    )
    with Edition(archive.spark, output) as edition:
        rewrite_archive(files, records, spec, edition)
    return edition


def decrypt_archive(
    archive: Archive,
    key: FernetKey,
    output: str,
    headers: HeaderRules = None,
    exports: Iterable[str] | None = None,
) -> Edition:
    """Write decrypted copies of some or all protected exports, under their unprotected names.

    A cell that the key cannot decrypt is left unchanged; if it looks like a token, its record is
    reported as unreadable. Cells are quoted only when necessary.
    """
    runs = _list_protected_runs(archive) if exports is None else archive.runs(exports)
    files = get_validated_files(archive, runs, headers)
    records = _with_column_evaluated_once(
        files.records(),
        "opened",
        _coalesce_with_cells(key.decrypt_cells(_unwrap_cells())),
    )
    plaintexts = F.col("opened")
    spec = RewriteSpec(
        join_cells(plaintexts), plaintexts, F.col("cells"), has_undecryptable_token(key)
    )
    with Edition(archive.spark, output) as edition:
        rewrite_archive(files, records, spec, edition, plain_name)
    return edition


def get_validated_files(
    archive: Archive, runs: list[Run], headers: HeaderRules
) -> RunFiles:
    """Return the files of these runs, raising if one is unreadable or has ambiguous headers."""
    files = RunFiles(archive.spark, runs, headers).readable()
    for run in runs:
        for header in (
            files.header(run, file) for file in files.files[run] if file.records
        ):
            if header is None and run not in files.rules:
                raise ValueError(f"declare which records of {run.export} are headers")
            if TOKEN_PREFIX in (header or ""):
                raise ValueError(
                    f"{run.export} starts with tokens, which cannot be its header"
                )
    return files


def has_undecryptable_token(key: FernetKey) -> Column:
    """Check whether any of ``cells`` looks like a token but is corrupt or uses another key."""
    return F.exists(
        "cells", lambda c: looks_like_token(c) & key.decrypt_bytes(unwrap(c)).isNull()
    )


def rewrite_archive(
    files: RunFiles,
    records: DataFrame,
    spec: RewriteSpec,
    edition: Edition,
    rename: Callable[[str], str] = str,
) -> RunFiles:
    """Write and verify an edition's ``archive``, write its ``report`` and return the new files.

    ``records`` must contain every record of ``files``, with each split in a single task. The report
    counts the ``erased``, ``remaining`` and ``unreadable`` records of each output export.
    """
    spark = edition.spark
    observation = Observation()
    is_data = ~F.col("is_header")
    is_retained = is_data & ~F.lit(spec.dropped)
    records = records.filter("position IS NOT NULL").observe(
        observation, _checksum(is_retained, spec.meant)
    )
    # Quote a record with a single empty cell, or it would be written as a blank line.
    data_line = bind(spec.line, lambda line: F.when(line == "", '""').otherwise(line))
    line = F.when(is_data, data_line).otherwise(F.col("record"))
    records = records.withColumn("is_written", is_retained | ~is_data)
    run_mapping = _write_runs(
        files, records, line, Archive(spark, edition.path("archive")), rename
    )

    rules = {
        new_run.export: files.rules.get(old_run, HeaderMode.ID_ROWS)
        for old_run, new_run in run_mapping.items()
    }
    new_files = RunFiles(spark, list(run_mapping.values()), rules).readable()
    count_exprs = F.count("*").alias("remaining"), F.count_if(spec.unreadable).alias(
        "unreadable"
    )
    new_records = _with_column_evaluated_once(
        new_files.records().filter(is_data), "reopened", F.lit(spec.reopened)
    )
    by_export = new_records.groupBy("file_name")
    export_stats = by_export.agg(*count_exprs, _checksum(is_data, spec.found)).collect()
    expected_checksum = (
        observation.get["checksum"] if any(map(files.length, files.runs)) else None
    )
    if int(expected_checksum or 0) != sum(int(row.checksum) for row in export_stats):
        raise UnverifiedCopy(
            f"{edition.folder} does not hold the contents of its source"
        )

    erased = Counter()
    export_counts = {
        row.file_name: (row.remaining, row.unreadable) for row in export_stats
    }
    for old_run, new_run in run_mapping.items():
        erased[new_run.export] += files.length(old_run) - new_files.length(new_run)
    report = [
        (export, count, *export_counts.get(export, (0, 0)))
        for export, count in erased.items()
    ]
    edition.write("report", create_local_df(spark, report, _REPORT_SCHEMA))
    return new_files


def _write_runs(
    files: RunFiles,
    records: DataFrame,
    line: Column,
    target: Archive,
    rename: Callable[[str], str],
) -> dict[Run, Run]:
    """Write each split, with its file's header, to a ``piece`` partition named to keep the order."""
    spark, run_mapping = target.spark, {}
    header = F.when(F.expr("record_no = split_start"), F.col("header"))
    lines = (
        records.filter(header.isNotNull() | F.col("is_written"))
        .withColumn("piece", F.format_string("%010d", "split"))
        .sortWithinPartitions("run_no", "piece", "position")
        .select(
            "run_no",
            "piece",
            F.concat_ws("\n", header, F.when(F.col("is_written"), line)),
        )
    )
    filesystem.make_folder(spark, target.root)
    with target.staging() as staging:
        writer = lines.write.option("maxRecordsPerFile", 0).partitionBy(
            "run_no", "piece"
        )
        writer.text(staging.path("runs"))
        for run_no, run in enumerate(files.runs):
            first_header = next(
                (files.header(run, file) for file in files.files[run]), None
            )
            folder = ensure_header(
                spark, staging.path("runs", f"run_no={run_no}"), first_header
            )
            run_mapping[run] = target.add_run(folder, rename(run.export), run.name)
            if filesystem.exists(spark, removal_mark(run)):
                filesystem.write_small_file(spark, removal_mark(run_mapping[run]), "")
    return run_mapping


def _list_protected_runs(archive: Archive) -> list[Run]:
    return [run for run in archive.runs() if PROTECTED_MARKER in run.export]


def _with_column_evaluated_once(
    records: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add a column via a generator, so the optimiser cannot inline a costly expression per use."""
    return records.withColumn(name, F.explode(F.array(value)))


def _unwrap_cells() -> Column:
    return F.transform("cells", unwrap)


def _coalesce_with_cells(values: Column) -> Column:
    """Replace each null in ``values`` with the corresponding element of ``cells``."""
    return F.zip_with(values, "cells", lambda value, cell: F.coalesce(value, cell))


def _decrypted_or_original_cells(plaintexts: Column) -> Column:
    """Return each cell's plaintext prefixed with "+", or, if null, the original cell with "-"."""

    def tag_cell(plaintext: Column, cell: Column) -> Column:
        tagged_original = F.concat(F.lit("-"), cell).cast("binary")
        return F.coalesce(F.concat(F.lit(b"+"), plaintext), tagged_original)

    return F.zip_with(plaintexts, "cells", tag_cell)


def _checksum(condition: Column, cells: Column) -> Column:
    """Sum the hashes of matching records' run, header and cells. JSON preserves cell boundaries."""
    row_hash = F.xxhash64("run_no", "header", F.to_json(cells)).cast("decimal(20,0)")
    return F.sum(F.when(condition, row_hash)).alias("checksum")
