"""Column-level masking and encryption for any table. All operations are projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fernet import FernetKey, unwrap
from tallymill.functions.masking import Codebook

# Nulls are masked or encrypted as this string, so the output does not reveal missing values.
NULL_TEXT = "None"


def mask_columns(
    rows: DataFrame,
    columns: Sequence[str],
    codebook: Codebook,
    null_as: str = NULL_TEXT,
) -> DataFrame:
    """Mask the given columns. Values are cast to string and lowercased first."""
    return rows.withColumns(
        {name: codebook.mask(_cast_to_string(name, null_as)) for name in columns}
    )


def unmask_columns(
    rows: DataFrame,
    columns: Sequence[str],
    codebook: Codebook,
    null_as: str = NULL_TEXT,
) -> DataFrame:
    """Reverse ``mask_columns``. The original letter case is not restored."""
    unmasked_df = rows.withColumns(
        {name: codebook.unmask(F.col(name)) for name in columns}
    )
    return restore_nulls(unmasked_df, columns, null_as.lower())


def encrypt_columns(
    rows: DataFrame, columns: Sequence[str], key: FernetKey, null_as: str = NULL_TEXT
) -> DataFrame:
    """Cast the given columns to string and encrypt them as Fernet tokens.

    Encryption is non-deterministic, so materialize the result before shuffling or reusing it.
    """
    if not isinstance(key, FernetKey):
        raise TypeError("encryption needs a FernetKey")
    # One expression for all columns keeps a wide table's plan small and sets up AES once per row.
    plaintexts = F.array(*(_cast_to_string(name, null_as) for name in columns))
    encrypted_df = rows.withColumn("_tokens", key.encrypt_cells(plaintexts))
    token_cols = {name: F.col("_tokens")[index] for index, name in enumerate(columns)}
    return encrypted_df.withColumns(token_cols).drop("_tokens")


def decrypt_columns(
    rows: DataFrame, columns: Sequence[str], key: FernetKey
) -> DataFrame:
    """Decrypt columns of bare or wrapped tokens. Tokens that fail verification become null.

    A row's columns are decrypted together. To filter on one column, decrypt it separately first.
    """
    tokens = F.array(*(unwrap(F.col(name)) for name in columns))
    plaintext_cols = {
        name: F.col("_texts")[index] for index, name in enumerate(columns)
    }
    return (
        rows.withColumn("_texts", key.decrypt_cells(tokens))
        .withColumns(plaintext_cols)
        .drop("_texts")
    )


def rotate_column_encryption(
    rows: DataFrame, columns: Sequence[str], old_key: FernetKey, new_key: FernetKey
) -> DataFrame:
    """Re-encrypt the values that verify under ``old_key`` and count them in ``rotated_cells``."""
    new_tokens = F.array(
        *(
            new_key.encrypt(old_key.decrypt_bytes(unwrap(F.col(name))))
            for name in columns
        )
    )
    rotated_cols = {
        name: F.coalesce(F.col("_fresh")[index], name)
        for index, name in enumerate(columns)
    }
    return (
        rows.withColumn("_fresh", new_tokens)
        .withColumns(
            {**rotated_cols, "rotated_cells": F.size(F.array_compact("_fresh"))}
        )
        .drop("_fresh")
    )


def restore_nulls(
    rows: DataFrame, columns: Sequence[str], *placeholders: str
) -> DataFrame:
    """Replace the given placeholder strings with null."""
    return rows.withColumns(
        {
            name: F.when(~F.col(name).isin(*placeholders), F.col(name))
            for name in columns
        }
    )


def _cast_to_string(name: str, null_as: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(null_as))
