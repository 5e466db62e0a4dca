"""Daily export of synthetic users."""

from collections.abc import Callable
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from tallymill.functions.fernet import FernetKey
from tallymill.functions.masking import Codebook
from tallymill.jobs.sweep import encrypt_exports
from tallymill.operators.protection import encrypt_columns, mask_columns
from tallymill.operators.synthetic import (
    UserVocabulary,
    add_control_rows,
    generate_users,
    max_null_cells,
    require_row_count,
)
from tallymill.sources.archive import Archive
from tallymill.sources.runs import Run


class ProtectionMode(StrEnum):
    """How each cell is protected before it is written."""

    ENCRYPT = "encrypt"
    MASK = "mask"
    NONE = "none"


def export_users(
    archive: Archive,
    vocabulary: UserVocabulary,
    rows: int,
    as_of: date,
    seed: int = 42,
    nulls: bool = False,
    protection: ProtectionMode = ProtectionMode.ENCRYPT,
    key: FernetKey | None = None,
    codebook: Codebook | None = None,
    sweep: bool = False,
    remove: Callable[[str], None] | None = None,
) -> Run:
    """Generate synthetic users and a control row, protect them and append to the daily export.

    ``nulls`` sets a cell to null in at most 5% of the rows. ``sweep`` first encrypts older
    plaintext exports, forwarding ``remove``. All arguments are validated before any write.
    """
    protection = ProtectionMode(protection)
    require_row_count(rows)
    if sweep and key is None:
        raise ValueError("a sweep needs a key")
    null_draws = max_null_cells(rows + 1) if nulls else 0
    users = generate_users(archive.spark, rows, vocabulary, as_of, seed, null_draws)
    export_df = _apply_protection(add_control_rows(users), protection, key, codebook)
    if sweep:
        encrypt_exports(archive, key, as_of, remove=remove)
    return archive.append(
        export_df, as_of, protected=protection is not ProtectionMode.NONE
    )


def _apply_protection(
    users: DataFrame,
    protection: ProtectionMode,
    key: FernetKey | None,
    codebook: Codebook | None,
) -> DataFrame:
    if protection is ProtectionMode.NONE:
        return users
    if protection is ProtectionMode.MASK:
        if codebook is None:
            raise ValueError("masking needs a codebook")
        return mask_columns(users, users.columns, codebook)
    if key is None:
        raise ValueError("encryption needs a key")
    return encrypt_columns(users, users.columns, key)
