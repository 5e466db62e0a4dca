"""Jobs that decrypt, parse or re-encrypt a table of archived export records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.export_names import has_protected_name
from tallymill.functions.fernet import FernetKey, unwrap
from tallymill.jobs.verification import UnverifiedCopy
from tallymill.operators.exports import (
    CELL_COLUMNS,
    decrypt_records,
    parse_user_records,
)
from tallymill.operators.protection import rotate_column_encryption
from tallymill.runtime.workspace import Workspace
from tallymill.sources.archive import Archive
from tallymill.sources.editions import Edition


def decrypt_exports(records: DataFrame, key: FernetKey, output: str) -> Edition:
    """Write decrypted ``users``, and a ``quarantine`` table listing the records with bad cells."""
    with Edition(records.sparkSession, output) as edition:
        users = edition.write("users", decrypt_records(records, key))
        corrupt_records = users.filter(F.col("bad_cells") > 0)
        edition.write(
            "quarantine", corrupt_records.select("record_id", "file_name", "bad_cells")
        )
    return edition


def ingest_exports(records: DataFrame, output: str) -> Edition:
    """Parse plaintext records into typed ``users``; write invalid ones raw to ``quarantine``."""
    spark = records.sparkSession
    with Workspace(spark, "typed-records") as workspace, Edition(
        spark, output
    ) as edition:
        parsed = workspace.store_new(parse_user_records(records))
        edition.write(
            "users", parsed.filter(F.isnull("bad_column")).select("record_id", "user.*")
        )
        edition.write("quarantine", parsed.filter(F.isnotnull("bad_column")))
    return edition


def rotate_key(
    records: DataFrame, old_key: FernetKey, new_key: FernetKey, output: str
) -> Edition:
    """Rewrite the protected ``records``, re-encrypting the old key's tokens with the new key.

    The records are written as a table and, under ``archive``, as CSV exports that preserve their
    original runs. Cells are decrypted only in memory. The edition is published only if a read-back
    of the table has the same contents as the input and no tokens encrypted with the old key.
    """
    if old_key == new_key:
        raise ValueError("the new key must differ from the old one")
    protected = records.filter(has_protected_name())
    validate_user_layout(protected)
    with Edition(records.sparkSession, output) as edition:
        rotated = edition.write(
            "records",
            rotate_column_encryption(protected, CELL_COLUMNS, old_key, new_key),
        )
        if _compute_count_and_checksum(
            protected, old_key, new_key
        ) != _compute_count_and_checksum(rotated, new_key):
            raise UnverifiedCopy(
                f"{edition.folder} does not hold the contents of its source"
            )
        Archive(records.sparkSession, edition.path("archive")).restore(rotated)
    return edition


def validate_user_layout(records: DataFrame) -> None:
    """Reject records with cells beyond the seven user columns, which a rewrite would lose."""
    if "other_cells" in records.columns and (
        wide_record := records.filter("other_cells > 0").first()
    ):
        raise ValueError(
            f"{wide_record.file_name} has cells beyond a user's, which the copy would lose"
        )


def _compute_count_and_checksum(records: DataFrame, *keys: FernetKey) -> tuple:
    """Return the record count and a checksum of the cells, decrypted where ``keys`` allow."""

    def hash_cell(cell: Column) -> Column:
        plaintext = F.coalesce(*(key.decrypt_bytes(unwrap(cell)) for key in keys))
        tagged_plaintext = F.concat(F.lit(b"+"), plaintext)
        tagged_raw = F.concat(F.lit("-"), cell)
        return F.xxhash64(F.coalesce(tagged_plaintext, tagged_raw.cast("binary")))

    row_hash = F.xxhash64(
        "record_id", "file_name", F.transform(F.array(*CELL_COLUMNS), hash_cell)
    )
    return tuple(
        records.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first()
    )
