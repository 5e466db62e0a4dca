"""Queries that generate synthetic data, sized to the row count of the matching input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.jobs import logs
from tallymill.jobs.user_export import ProtectionMode, export_users
from tallymill.operators import synthetic
from tallymill.operators.exports import CELL_COLUMNS, filter_plaintext_records
from tallymill.operators.inspection import union_tables
from tallymill.operators.protection import decrypt_columns
from tallymill.plans import lookups
from tallymill.plans.settings import AS_OF_DATE, SAMPLE_KEY, SEED
from tallymill.plans.staging import stage_lines
from tallymill.runtime.workspace import Workspace
from tallymill.sources import dictionaries
from tallymill.sources.archive import Archive
from tallymill.sources.tables import read_table

_OUTER_SPACE = r"^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$"


def dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name, city and domain dictionaries as indexed entries with occurrence counts."""
    dicts_by_name = {
        "names": lookups.dictionary_from_files(spark, data_dir, "names"),
        "cities": lookups.dictionary_from_files(spark, data_dir, "cities"),
        "domains": lookups.dictionary(spark, data_dir, "domains"),
    }
    return union_tables(
        {name: lookup.with_copies() for name, lookup in dicts_by_name.items()},
        "list_name",
    )


DICTIONARY_LOAD_SQL = rf"""
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY entry_key) - 1 AS idx,
       trimmed AS entry, count(*) OVER (PARTITION BY list_name, trimmed) AS copies
FROM (
    SELECT *, regexp_replace(entry, '{_OUTER_SPACE}', '', 'g') AS trimmed
    FROM lookup_entries WHERE list_name IN ('names', 'cities', 'domains')
)
"""


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage inserted names without line breaks as text files and load them as a dictionary."""
    names_df = read_table(spark, data_dir, "table_inserts").withColumnRenamed(
        "name", "line"
    )
    lines_df = names_df.filter(~F.col("line").rlike(r"[\r\n]")).orderBy("insert_no")
    with Workspace(spark, "name-dictionary") as workspace:
        return dictionaries.dictionary_scan(
            spark, stage_lines(workspace, "names", lines_df)
        ).entries


DICTIONARY_SCAN_SQL = rf"""
SELECT row_number() OVER (ORDER BY insert_no) - 1 AS idx,
       regexp_replace(name, '{_OUTER_SPACE}', '', 'g') AS entry
FROM table_inserts WHERE NOT regexp_matches(name, '[\r\n]')
"""


def dictionary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random city for each insert, using a fixed seed for reproducibility."""
    cities = lookups.dictionary(spark, data_dir, "cities")
    inserts_df = read_table(spark, data_dir, "table_inserts").select("insert_no")
    return synthetic.dictionary_sample(inserts_df, "insert_no", cities, SEED, "city")


def derive_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an email address from each inserted first name."""
    first_names_df = read_table(spark, data_dir, "table_inserts").filter(
        "destination = 'first_name'"
    )
    romanisation = lookups.romanisation(spark, data_dir)
    domains = lookups.dictionary(spark, data_dir, "domains")
    emails_df = synthetic.derive_emails(
        first_names_df, "name", "insert_no", romanisation, domains, SEED
    )
    return emails_df.select("insert_no", "local_part", "email")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set random values to null in at most 5% of the rows of ``books``."""
    books_df = read_table(spark, data_dir, "books")
    return synthetic.inject_nulls(
        books_df, "book_id", books_df.drop("book_id").columns, SEED
    )


def add_control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the records of all plaintext exports into one run and prepend the control row."""
    records_df = filter_plaintext_records(read_table(spark, data_dir, "user_exports"))
    return synthetic.add_control_rows(records_df.select(*CELL_COLUMNS))


ADD_CONTROL_ROWS_SQL = """
SELECT * EXCLUDE (record_id, file_name) FROM user_exports
WHERE file_name NOT LIKE '%safe%' AND id IS DISTINCT FROM 'id'
UNION ALL VALUES ('9999', 'Probe', 'test@test.example', 'Testburg', '99', '99', '2024-08-01')
"""


def generate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic users with typed columns and no nulls."""
    row_count = read_table(spark, data_dir, "user_exports").count()
    return synthetic.generate_users(
        spark, row_count, lookups.vocabulary(spark, data_dir), AS_OF_DATE, SEED
    )


def generate_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic web requests."""
    row_count = read_table(spark, data_dir, "web_traffic").count()
    return synthetic.generate_web_logs(spark, row_count, AS_OF_DATE, SEED)


def web_log_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic web requests as CSV files and read them back."""
    row_count = read_table(spark, data_dir, "web_traffic").count()
    output_dir = Workspace(spark, "fake-traffic").root
    return logs.generate_traffic(spark, row_count, AS_OF_DATE, output_dir, SEED)[
        "traffic"
    ]


def user_export_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily synthetic user export in plaintext and read it back with typed columns."""
    raw_df = _round_trip_export(
        spark, data_dir, from_files=True, nulls=True, protection=ProtectionMode.NONE
    )
    users_df = schemas.conform_to_schema(raw_df, schemas.USERS)
    return users_df.select(synthetic.is_control_row().alias("is_control"), "*")


def user_export_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily synthetic user export with masking and read it back."""
    codebook = lookups.codebook(spark, data_dir)
    return _round_trip_export(
        spark, data_dir, nulls=True, protection=ProtectionMode.MASK, codebook=codebook
    )


def user_export_encrypted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily synthetic user export encrypted, read it back and verify every token."""
    tokens_df = _round_trip_export(spark, data_dir, key=SAMPLE_KEY).withColumn(
        "stored", F.struct(*CELL_COLUMNS)
    )
    is_verified = F.forall(
        F.array(*CELL_COLUMNS), lambda plaintext: plaintext.isNotNull()
    )
    plain_id = F.when(is_verified, F.col("id")).otherwise(
        F.raise_error("a token does not verify")
    )
    return decrypt_columns(tokens_df, CELL_COLUMNS, SAMPLE_KEY).select(
        synthetic.is_control_row().alias("is_control"),
        plain_id.cast("bigint").alias("plain_id"),
        "stored.*",
    )


def _round_trip_export(
    spark: SparkSession, data_dir: str, from_files: bool = False, **options: object
) -> DataFrame:
    archive = Archive(spark, Workspace(spark, "user-export").root, suffix="")
    row_count = read_table(spark, data_dir, "user_exports").count()
    vocabulary = lookups.vocabulary(spark, data_dir, from_files)
    export_run = export_users(
        archive, vocabulary, row_count, AS_OF_DATE, SEED, **options
    )
    # Encrypted tokens never contain line breaks, even if the plaintext does.
    is_encrypted = (
        options.get("protection", ProtectionMode.ENCRYPT) is ProtectionMode.ENCRYPT
    )
    return archive.read([export_run], single_line=is_encrypted).select(*CELL_COLUMNS)
