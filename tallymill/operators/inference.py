"""Type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import (
    ISO_TIMESTAMP_PATTERN,
    NUMBER_PATTERN,
    matches_fully,
    parse_date,
)
from tallymill.schemas import quoted

# In order of precedence. A column gets the first kind that matches all of its non-empty values.
KIND_TYPES = {
    "integer": "bigint",
    "fraction": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "text": "string",
}
_KIND_BITS = {kind: 1 << index for index, kind in enumerate(KIND_TYPES)}
_SAFE_DIGITS = 18
_INTEGER_PATTERN = "[+-]?[0-9]++"


def infer_kinds(df: DataFrame) -> DataFrame:
    """Infer the ``kind`` of each string column in a single pass, returning one row per column.

    Unlike Spark's schema inference, this does not treat '1d' as a number or '2024-06' as a
    timestamp.
    """
    columns = [F.col(quoted(name)) for name in df.columns]
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            _preferred_kind(F.bit_and(_matching_kinds_mask(column))).alias("kind"),
            F.count("*").alias("row_count"),
            F.count_if(column != "").alias("filled_cells"),
        )
        for ordinal, (name, column) in enumerate(
            zip(df.columns, columns, strict=True), start=1
        )
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def apply_inferred_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast each column not in ``keep`` to its inferred type. Empty strings become null."""
    string_df = df.drop(*keep)
    if not string_df.columns:
        return df
    inferred_kinds = infer_kinds(string_df).select("column_name", "kind").collect()
    typed_cols = {
        name: F.nullif(F.col(quoted(name)), F.lit(""))
        .cast(KIND_TYPES[kind])
        .alias(name)
        for name, kind in inferred_kinds
    }
    return df.select(*(typed_cols.get(name, quoted(name)) for name in df.columns))


def _matching_kinds_mask(value: Column) -> Column:
    """Return a bitmask of the kinds that the value matches, or null if it is empty.

    Cheap format checks run first, so most values are tested against only one regex.
    """
    byte_length = F.octet_length(value)
    is_timestamp = (
        matches_fully(value, ISO_TIMESTAMP_PATTERN)
        & value.try_cast("timestamp_ntz").isNotNull()
    )
    temporal_mask = F.when(
        (byte_length == len("yyyy-mm-dd")) & parse_date(value).isNotNull(),
        _KIND_BITS["date"] | _KIND_BITS["timestamp"],
    ).when(is_timestamp, _KIND_BITS["timestamp"])
    fits_64_bits = (byte_length <= _SAFE_DIGITS) | value.try_cast("bigint").isNotNull()
    is_integer = (
        ~value.contains(".") & matches_fully(value, _INTEGER_PATTERN) & fits_64_bits
    )
    kinds_mask = F.coalesce(
        F.when(F.substring(value, len("yyyy-mm-"), 1) == "-", temporal_mask),
        F.when(is_integer, _KIND_BITS["integer"] | _KIND_BITS["fraction"]),
        F.when(matches_fully(value, NUMBER_PATTERN), _KIND_BITS["fraction"]),
        F.lit(_KIND_BITS["text"]),
    )
    return F.when(byte_length > 0, kinds_mask)


def _preferred_kind(kinds_mask: Column) -> Column:
    candidates = [
        F.when(kinds_mask.bitwiseAND(bit) > 0, kind) for kind, bit in _KIND_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("text"))
