"""Record-level validation of heterogeneous CSV files against a single schema.

Columns are resolved from each file's header, so files may reorder, rename, add or omit them. Column
positions are joined to each file's splits as data, so one query plan handles any number of layouts.
Invalid records never fail the job or get dropped: each record has either typed values or an error.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.csv_text import parse_record, is_well_formed, split_cells
from tallymill.functions.parsing import parser_for
from tallymill.operators.joins import join_with_auto_broadcast
from tallymill.runtime import filesystem
from tallymill.schemas import Schema
from tallymill.sources.csv_outline import CsvFile
from tallymill.sources.csv_records import CsvFiles

STORED, REJECTED = "stored", "rejected"
AUDIT_COLUMNS = ("path", "record_no", "line_no", "outcome", "problem", "record")

_SPLIT_SCHEMA = "split int, path string, width int, places array<int>"


@dataclass(frozen=True)
class ExpectedSchema:
    """The schema that input files are validated against.

    Header matching ignores case and surrounding whitespace, and ``aliases`` maps alternative names
    to columns. A ``required`` column must be present in every header and non-empty in every record.
    Optional columns are null when missing or empty.
    """

    schema: Schema
    required: Collection[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.schema:
            raise ValueError("the schema has no columns")
        if (
            unknown_columns := {*self.required, *self.aliases.values()}
            - self.schema.keys()
        ):
            raise ValueError(f"{sorted(unknown_columns)} are not columns of the schema")
        for names in ([*AUDIT_COLUMNS, *self.schema], [*self.schema, *self.aliases]):
            if len(set(map(_normalize_header_name, names))) < len(names):
                raise ValueError(f"these names must all differ: {names}")
        for data_type in self.schema.values():
            parser_for(data_type)

    def columns_of(self, header: list[str]) -> list[str | None]:
        """Map each header name to its schema column, or to None if there is no match."""
        column_by_name = {**{name: name for name in self.schema}, **self.aliases}
        normalized_lookup = {
            _normalize_header_name(name): column
            for name, column in column_by_name.items()
        }
        return [normalized_lookup.get(_normalize_header_name(name)) for name in header]


class FileValidationResult(NamedTuple):
    """A file's data record count and its missing and ignored columns.

    ``fault`` holds the file-level error, if any. Such files are not read further.
    """

    path: str
    records: int | None
    missing: list[str] | None
    ignored: list[str] | None
    fault: str | None


class ValidatedCsv:
    """Validates the CSV files at or under a path or glob pattern. Empty files are skipped."""

    def __init__(self, spark: SparkSession, path: str, expected_schema: ExpectedSchema):
        filesystem.require_input(spark, path)
        uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
        self._expected = expected_schema
        self._csv = CsvFiles(
            spark, list(map(unquote, uris)), width=len(expected_schema.schema)
        )
        self.files = list(map(self._check_header, self._csv.files))

    def records(self) -> DataFrame:
        """Return all data records of the valid files: ``AUDIT_COLUMNS``, then the schema columns.

        ``record_no`` is the 1-based index among a file's data records, and ``line_no`` is the line
        where the record starts. Rows whose ``outcome`` is ``REJECTED`` have their first validation
        error in ``problem``, the raw text in ``record`` and null values. Fields are parsed strictly
        with ``parser_for``.
        """
        valid_files = [
            f
            for f, result in zip(self._csv.files, self.files, strict=True)
            if not result.fault
        ]
        split_rows = [row for file in valid_files for row in self._splits(file)]
        records_df = self._csv.records(valid_files).filter("record_no > 1")
        schema = self._expected.schema
        error = F.col("problem")
        raw_values = F.expr("transform(places, place -> nullif(get(cells, place), ''))")
        parsers = enumerate(map(parser_for, schema.values()))
        parsed_values = F.struct(
            *(parse(F.col("texts")[i]).alias(f"value_{i}") for i, parse in parsers)
        )
        return (
            join_with_auto_broadcast(records_df, split_rows, _SPLIT_SCHEMA, "split")
            # Generators stop the optimiser from inlining each expression everywhere it is used.
            .withColumn("cells", F.explode(F.array(split_cells(F.col("record")))))
            .withColumn("texts", F.explode(F.array(raw_values)))
            .select("*", F.inline(F.array(parsed_values)))
            .withColumn("problem", F.explode(F.array(self._first_problem())))
            .select(
                "path",
                F.col("record_no") - 1,
                "line_no",
                F.when(error.isNull(), STORED).otherwise(REJECTED),
                error,
                F.when(error.isNotNull(), F.col("record")),
                *(
                    F.when(error.isNull(), F.col(f"value_{i}"))
                    for i in range(len(schema))
                ),
            )
            .toDF(*AUDIT_COLUMNS, *schema)
        )

    def _check_header(self, file: CsvFile) -> FileValidationResult:
        path = unquote(file.path)
        header = parse_record(file.first)
        expected = self._expected
        if file.fault or not file.records:
            return FileValidationResult(
                path, None if file.fault else 0, None, None, file.fault
            )
        columns, error = expected.columns_of(header), None
        missing = [name for name in expected.schema if name not in columns]
        ignored = [
            name for name, column in zip(header, columns, strict=True) if column is None
        ]
        if len(ignored) == len(header):
            error = "its header names none of the columns"
        elif missing_required := [
            name for name in missing if name in expected.required
        ]:
            error = f"its header lacks {', '.join(missing_required)}"
        elif duplicates := [
            name for name in expected.schema if columns.count(name) > 1
        ]:
            error = f"its header repeats {', '.join(duplicates)}"
        return FileValidationResult(path, file.records - 1, missing, ignored, error)

    def _splits(self, file: CsvFile) -> list[tuple]:
        columns = self._expected.columns_of(parse_record(file.first))
        position_by_column = {
            column: position for position, column in enumerate(columns)
        }
        layout = (
            unquote(file.path),
            len(columns),
            list(map(position_by_column.get, self._expected.schema)),
        )
        return [(split.number, *layout) for split in file.splits]

    def _first_problem(self) -> Column:
        error = (
            F.when(~is_well_formed(F.col("record")), "text after a closing quote")
            .when(F.size("cells") < F.col("width"), "too few cells")
            .when(F.size("cells") > F.col("width"), "too many cells")
        )
        for i, (name, data_type) in enumerate(self._expected.schema.items()):
            is_empty = F.col("texts")[i].isNull()
            if name in self._expected.required:
                error = error.when(is_empty, f"{name} is empty")
            error = error.when(
                ~is_empty & F.isnull(f"value_{i}"), f"{name} is no {data_type}"
            )
        return error


def _normalize_header_name(name: str) -> str:
    return name.strip().casefold()
