"""Queries that mask, encrypt, recover and audit the records in ``user_exports``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import erasure, merges, recovery
from tallymill.operators import exports, protection
from tallymill.operators.exports import CELL_COLUMNS
from tallymill.operators.synthetic import CONTROL_ROW
from tallymill.plans import lookups
from tallymill.plans.settings import NEXT_SAMPLE_KEY, SAMPLE_KEY
from tallymill.plans.staging import split_into_ranges
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_repartitioned, read_table

_PLAIN = (
    "FROM user_exports WHERE file_name NOT LIKE '%safe%' AND id IS DISTINCT FROM 'id'"
)


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_exports")


def _read_exports_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "user_exports")


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plaintext records with every data column masked."""
    plaintext_df = exports.filter_plaintext_records(
        _read_exports_repartitioned(spark, data_dir)
    ).drop("file_name")
    return protection.mask_columns(
        plaintext_df, CELL_COLUMNS, lookups.codebook(spark, data_dir)
    )


_MASKED_CELLS = ", ".join(
    lookups.substitute_sql(f"lower(coalesce({column}, 'None'))") + f" AS {column}"
    for column in CELL_COLUMNS
)
MASK_COLUMNS_SQL = f"""
SELECT record_id, {_MASKED_CELLS} FROM ({_PLAIN}), {lookups.mapping_sql("codebook")}
"""


def encrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt and store the actors' PII columns; return the tokens and their decrypted values."""
    pii_columns = ["name", "birth_date", "country"]
    actors_df = read_repartitioned(spark, data_dir, "actors")
    encrypted_df = protection.encrypt_columns(actors_df, pii_columns, SAMPLE_KEY)
    stored_df = Workspace(spark, "encrypted-actors").store("actors", encrypted_df)
    tokens_df = stored_df.select(
        "actor_id",
        *(F.col(name).alias(f"{name}_token") for name in pii_columns),
        *(F.col(name).alias(f"{name}_text") for name in pii_columns),
        F.length("name").alias("name_token_length"),
    )
    return protection.decrypt_columns(
        tokens_df, [f"{name}_text" for name in pii_columns], SAMPLE_KEY
    )


def exports_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the encrypted records where possible with the sample key."""
    output_dir = Workspace(spark, "decrypted").root
    outputs = recovery.decrypt_exports(
        _read_exports_repartitioned(spark, data_dir), SAMPLE_KEY, output_dir
    )
    return outputs["users"].drop("file_name")


def exports_unmask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the masked records using the codebook."""
    codebook = lookups.codebook(spark, data_dir)
    return exports.unmask_records(
        _read_exports_repartitioned(spark, data_dir), codebook
    ).drop("file_name")


def exports_key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the encryption key and return the protected records as stored."""
    records_df = _read_exports_repartitioned(spark, data_dir)
    output_dir = Workspace(spark, "rotated").root
    outputs = recovery.rotate_key(records_df, SAMPLE_KEY, NEXT_SAMPLE_KEY, output_dir)
    return outputs["records"].select("record_id", "rotated_cells", *CELL_COLUMNS)


def exports_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users of one export file and one email domain; return the remaining records."""
    records_df = _read_exports_repartitioned(spark, data_dir)
    output_dir = Workspace(spark, "erased").root
    users_df = _read_exports(spark, data_dir).filter(
        "file_name = 'users-copy.csv' AND email LIKE '%@%'"
    )
    erasure_requests = users_df.filter(F.col("email") != CONTROL_ROW["email"]), [
        "dunbox.example"
    ]
    secrets = SAMPLE_KEY, lookups.codebook(spark, data_dir)
    remaining_df = erasure.erase_users(
        records_df, *erasure_requests, *secrets, output_dir
    )["records"]
    return remaining_df.select("record_id", "file_name", "unreadable", *CELL_COLUMNS)


def exports_protection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext, masked and encrypted rows per export and flag exposed plaintext."""
    return exports.protection_audit(
        _read_exports(spark, data_dir), lookups.codebook(spark, data_dir)
    )


EXPORTS_PROTECTION_AUDIT_SQL = """
SELECT file_name, count(*) FILTER (kind = 'header') AS header_rows,
       count(*) FILTER (kind = 'plain') AS plain_rows,
       count(*) FILTER (kind = 'token') AS token_rows,
       count(*) FILTER (kind = 'masked') AS masked_rows,
       count(*) FILTER (kind IS NULL) AS other_rows,
       file_name LIKE '%safe%' AND plain_rows > 0 AS exposed
FROM (
    SELECT file_name,
           CASE WHEN id = 'id' THEN 'header' WHEN regexp_full_match(id, '[0-9]+') THEN 'plain'
                WHEN regexp_matches(id, '^(b'')?gAAAAA') THEN 'token'
                WHEN regexp_full_match(id, (
                    SELECT '(' || string_agg(regexp_escape(entry), '|') || ')+' FROM lookup_entries
                    WHERE list_name = 'codebook' AND entry_key BETWEEN '0' AND '9')) THEN 'masked'
           END AS kind
    FROM user_exports
) GROUP BY file_name
"""


def exports_control_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each run's protection method from its control row."""
    codebook = lookups.codebook(spark, data_dir)
    return exports.check_control_rows(
        _read_exports(spark, data_dir), codebook, SAMPLE_KEY
    )


def exports_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each plaintext run for excess nulls, out-of-range values and duplicate IDs."""
    return exports.check_run_quality(_read_exports(spark, data_dir))


EXPORTS_RUN_QUALITY_SQL = """
SELECT file_name, run_no, count(*) AS users,
       count(*) - count(name || email || city || age || salary || registration_date) AS null_rows,
       null_rows <= (users + 1) // 20 AS within_cap,
       count(age) - count(*) FILTER (
           regexp_full_match(age, '[0-9]+') AND try_cast(age AS BIGINT) BETWEEN 18 AND 95
       ) AS bad_ages,
       count(salary) - count(*) FILTER (
           regexp_full_match(salary, '[0-9]+')
           AND try_cast(salary AS BIGINT) BETWEEN 10000 AND 150000
       ) AS bad_salaries,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM (
    SELECT *, count(*) FILTER (id = 'id') OVER (PARTITION BY file_name ORDER BY record_id) AS run_no
    FROM user_exports WHERE file_name NOT LIKE '%safe%'
) WHERE id IS DISTINCT FROM 'id' AND email IS DISTINCT FROM 'test@test.example'
GROUP BY file_name, run_no
"""


def exports_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plaintext records into a typed table; return both stored and quarantined rows."""
    output_dir = Workspace(spark, "typed-users").root
    outputs = recovery.ingest_exports(
        _read_exports_repartitioned(spark, data_dir), output_dir
    )
    parsed_quarantine_df = exports.parse_user_records(outputs["quarantine"])
    rejected_df = parsed_quarantine_df.select("record_id", "user.*", "bad_column")
    return outputs["users"].unionByName(rejected_df, allowMissingColumns=True)


EXPORTS_TYPED_INGEST_SQL = rf"""
SELECT record_id, typed_id AS id, name, email, city, typed_age AS age, typed_salary AS salary,
       typed_date AS registration_date, bad_column
FROM (
    SELECT *, try_cast(regexp_extract(id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS typed_id,
           try_cast(regexp_extract(age, '^ *([+-]?\d+) *$', 1) AS INT) AS typed_age,
           try_cast(regexp_extract(salary, '^ *([+-]?\d+) *$', 1) AS INT) AS typed_salary,
           try_cast(regexp_extract(registration_date, '^ *(\d{{4}}-\d\d-\d\d) *$', 1) AS DATE)
               AS typed_date,
           CASE WHEN typed_id IS NULL THEN 'id'
                WHEN typed_age IS NULL AND trim(age, ' ') <> '' THEN 'age'
                WHEN typed_salary IS NULL AND trim(salary, ' ') <> '' THEN 'salary'
                WHEN typed_date IS NULL AND trim(registration_date, ' ') <> ''
                    THEN 'registration_date'
           END AS bad_column
    FROM ({_PLAIN})
)
"""


def exports_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches out of order, replay the older one, and return the current users."""
    table_dir = Workspace(spark, "users-merge").root
    older_df, newer_df = split_into_ranges(
        _read_exports(spark, data_dir), "record_id", 2
    )
    merges.merge_users(newer_df, table_dir)
    merges.merge_users(older_df, table_dir)
    return merges.merge_users(older_df, table_dir)


EXPORTS_USERS_UPSERT_SQL = rf"""
SELECT user_id AS id, name, email, city, age, salary, registration_date,
       min(exported) OVER (PARTITION BY user_id) AS first_export, exported AS last_export
FROM (
    SELECT *, try_cast(regexp_extract(id, '^\d{{1,18}}$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(file_name, '^\d{{4}}-\d\d-\d\d') AS DATE) AS exported
    FROM ({_PLAIN})
) WHERE user_id IS NOT NULL AND exported IS NOT NULL AND email IS DISTINCT FROM 'test@test.example'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported DESC, record_id DESC) = 1
"""
