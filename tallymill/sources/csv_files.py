"""Read and write RFC 4180 CSV files with a header: quotes are doubled and whitespace is preserved.

Fields may contain line breaks, in which case Spark's native reader uses one task per file. That is
cheapest as long as no file is much larger than the per-core share of the input. Otherwise the files
are indexed first so that each can be split across tasks. Passing ``single_line`` skips the indexing
pass, but the job then fails if a field does contain a line break.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill.functions.csv_text import parse_record, ends_inside_quotes, split_cells
from tallymill.functions.text import percent_decode
from tallymill.operators.inference import apply_inferred_types
from tallymill.runtime import filesystem
from tallymill.runtime.session import estimate_size_bytes, get_split_size_bounds
from tallymill.schemas import HEADER_ALIASES, Schema, to_ddl, create_empty_df, quoted
from tallymill.sources.csv_records import CsvFiles

# Keeps each output file small enough to be read by a single task.
RECORDS_PER_FILE = 1_000_000
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_TIMESTAMP_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
LINEAGE_COLUMNS = ("file_name", "record_no", "line_no")

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": ISO_TIMESTAMP_FORMAT,
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # An unquoted empty field is always null. Using Unicode noncharacters as the null marker
    # preserves a quoted empty field as an empty string.
    "nullValue": "\ufdd0\ufdd1",
}
# Splitting a file across tasks costs several times as much as reading it in one, so it is only done
# when a file exceeds this multiple of the per-core share of the input, or half of the input.
_LOAD_BALANCE_FACTOR = 8
_HEADER_CHECK_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}
# With noncharacters as separator, quote and escape, Spark handles headers but leaves lines intact.
_RAW_LINE_OPTIONS = {
    "sep": "\ufdd2",
    "quote": "\ufdd3",
    "escape": "\ufdd3",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, folder: str, timestamp_format: str = ISO_TIMESTAMP_FORMAT
) -> str:
    """Write ``df`` as CSV to a new folder and return the folder path."""
    df.write.options(**WRITE_OPTIONS).option(
        "timestampNTZFormat", timestamp_format
    ).csv(folder)
    return folder


def write_partitioned_csv(df: DataFrame, partition_by: str, base_path: str) -> None:
    """Write ``df`` as CSV, partitioned into ``<base_path>/<partition_by>=<value>`` folders."""
    df.write.options(**WRITE_OPTIONS).partitionBy(partition_by).csv(base_path)


def read_raw_csv(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read all columns as strings, named by the header. All files must have the same header."""
    return _read_csv(
        spark, path, dict.fromkeys(_read_header(spark, path), "string"), single_line
    )


def read_raw_csv_with_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_raw_csv``, but prepend ``LINEAGE_COLUMNS``. Large files are split across tasks.

    ``record_no`` is the 1-based index among a file's data records, and ``line_no`` is the line
    where the record starts. A file that is not UTF-8 or ends inside a quoted field raises eagerly.
    A record whose field count differs from the header's fails the job with its line number.
    """
    filesystem.require_input(spark, path)
    lines_df = spark.read.text(path)
    csv_files = _index_csv_files(
        lines_df, sum(len(parse_record(row[0])) for row in lines_df.take(1))
    )
    names = [name or f"_c{i}" for i, name in enumerate(csv_files.common_header())]
    if len({name.lower() for name in (*LINEAGE_COLUMNS, *names)}) < len(
        LINEAGE_COLUMNS
    ) + len(names):
        raise ValueError(
            f"the header {names} repeats a name, or uses one of {LINEAGE_COLUMNS}"
        )
    error_message = F.format_string(
        f"line %d of %s does not have {len(names)} cells", "line_no", "path"
    )
    cells = F.when(F.size("cells") == len(names), F.col("cells")).otherwise(
        F.raise_error(error_message)
    )
    columns = (cells[i] for i in range(len(names)))
    file_name = percent_decode(F.substring_index("path", "/", -1))
    return (
        csv_files.with_paths(csv_files.records().filter("record_no > 1"))
        .withColumn("cells", F.explode(F.array(split_cells(F.col("record")))))
        .select(file_name, F.col("record_no") - 1, "line_no", *columns)
        .toDF(*LINEAGE_COLUMNS, *names)
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files into a typed DataFrame.

    With a schema, columns are matched by header name and extra columns are ignored. A missing
    column raises eagerly, and a value of the wrong type fails the job instead of becoming null.
    Without a schema, column types are inferred from all values in one extra pass.
    """
    if schema is None:
        return apply_inferred_types(read_raw_csv(spark, path, single_line))
    file_schema = dict.fromkeys(_read_header(spark, path), "string")
    header_map = _match_headers(schema, list(file_schema), path)
    file_schema.update(
        {
            header_map[name]: data_type
            for name, data_type in schema.items()
            if data_type != "double"
        }
    )
    columns = (F.col(quoted(header_map[name])).alias(name) for name in schema)
    df = _read_csv(spark, path, file_schema, single_line).select(*columns)
    double_columns = [
        name for name, data_type in schema.items() if data_type == "double"
    ]
    return df.withColumns({name: _to_double(name) for name in double_columns})


def csv_stream(
    reader: DataStreamReader, path: str, schema: Schema, single_line: bool
) -> DataFrame:
    """Stream CSV files whose header exactly matches the schema's columns."""
    if single_line:
        reader = reader.options(**_HEADER_CHECK_OPTIONS, **_RAW_LINE_OPTIONS)
        return _parse_lines(
            reader.csv(path, to_ddl({",".join(schema): "string"})), schema
        )
    return reader.options(**READ_OPTIONS | _HEADER_CHECK_OPTIONS).csv(
        path, to_ddl(schema)
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    filesystem.require_input(spark, path)
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def _read_csv(
    spark: SparkSession, path: str, schema: Schema, single_line: bool
) -> DataFrame:
    if not schema:
        return create_empty_df(spark, schema)
    if single_line:
        return _parse_lines(
            spark.read.options(**_HEADER_CHECK_OPTIONS, **_RAW_LINE_OPTIONS).csv(path),
            schema,
        )
    lines_df = spark.read.text(path, lineSep="\n")
    if _can_use_native_reader(lines_df, path):
        return spark.read.options(**READ_OPTIONS | _HEADER_CHECK_OPTIONS).csv(
            path, to_ddl(schema)
        )
    csv_files = _index_csv_files(lines_df, len(schema))
    csv_files.common_header()
    if all(file.simple for file in csv_files.files) and len(schema) > 1:
        # Line-based reading skips whitespace-only lines, which are records in a one-column file.
        return spark.read.options(**READ_OPTIONS | {"multiLine": "false"}).csv(
            path, to_ddl(schema)
        )
    return _parse_records(
        csv_files.records().filter("record_no > 1"), F.col("record"), schema
    )


def _index_csv_files(lines_df: DataFrame, width: int) -> CsvFiles:
    paths = list(map(unquote, lines_df.inputFiles()))
    return CsvFiles(lines_df.sparkSession, paths, width=width).readable()


def _can_use_native_reader(lines_df: DataFrame, path: str) -> bool:
    """Return whether Spark's native reader can read the input without skew or altered values.

    In files with CRLF line endings it converts CRLF inside fields to LF, and it rejects unnamed
    columns. However, it is the only reader that discovers partition columns such as ``day=1``.
    """
    spark, (header, *partition_values) = lines_df.sparkSession, lines_df.first()
    if partition_values:
        return True
    if "\r" in header or "" in parse_record(header):
        return False
    total_bytes = estimate_size_bytes(lines_df)
    num_cores = spark.sparkContext.defaultParallelism
    max_file_bytes = max(
        total_bytes // max(num_cores // _LOAD_BALANCE_FACTOR, 2),
        get_split_size_bounds(spark)[0],
    )
    if total_bytes <= max_file_bytes:
        return True
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > max_file_bytes)
        .isEmpty()
    )


def _parse_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    line = F.col("line")
    error = F.raise_error(
        "a cell holds a line break, so the records are not single_line"
    )
    validated_line = F.when(ends_inside_quotes(line), error).otherwise(line)
    return _parse_records(lines_df.toDF("line"), validated_line, schema)


def _parse_records(df: DataFrame, record: Column, schema: Schema) -> DataFrame:
    # The generator blocks predicate pushdown, so each record is parsed only once.
    return df.select(
        F.inline(F.array(F.from_csv(record, to_ddl(schema), READ_OPTIONS)))
    )


def _to_double(column_name: str) -> Column:
    """Cast to double. Unlike Spark's CSV parser, a cast accepts other tools' 'nan' and 'inf'."""
    value = F.col(quoted(column_name))
    error = F.raise_error(F.concat(F.lit(f"{column_name} is not a number: "), value))
    return F.when(value != "", F.coalesce(value.try_cast("double"), error))


def _match_headers(schema: Schema, header: Sequence[str], path: str) -> dict[str, str]:
    header_map = {
        name: name if name in header else HEADER_ALIASES.get(name, name)
        for name in schema
    }
    missing = [
        name for name, header_name in header_map.items() if header_name not in header
    ]
    if missing:
        raise ValueError(
            f"{path} lacks the columns {missing}; its header is {list(header)}"
        )
    return header_map
