"""File naming and header conventions for user exports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse_date

CSV_SUFFIX = ".csv"
PROTECTED_MARKER = "safe"


def build_export_name(
    export_date: date, protected: bool, suffix: str = CSV_SUFFIX
) -> str:
    """Return the name of the plaintext or protected export for a date."""
    plain = f"{export_date.isoformat()}-dev{suffix}"
    return protected_name(plain) if protected else plain


def protected_name(plain: str) -> str:
    """Return the name of a plaintext export's protected copy."""
    stem = plain.removesuffix(CSV_SUFFIX)
    return f"{stem}_{PROTECTED_MARKER}{plain.removeprefix(stem)}"


def plain_name(protected: str) -> str:
    """Invert ``protected_name``. The result never contains the protected marker."""
    return protected.replace(f"_{PROTECTED_MARKER}", "").replace(
        PROTECTED_MARKER, "plain"
    )


def has_protected_name() -> Column:
    """Return whether ``file_name`` contains the protected marker."""
    return F.col("file_name").contains(PROTECTED_MARKER)


def parse_export_date() -> Column:
    """Parse the date prefix of ``file_name``, or return null if there is none."""
    return parse_date(F.substring("file_name", 1, 10))


def is_header() -> Column:
    """Return whether the record is a header row. Every run appended to an export starts with one."""
    return F.col("id").eqNullSafe("id")
