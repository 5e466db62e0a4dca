"""Audits and recovery of archived user exports.

Each input record has a ``record_id`` that increases within a file, a ``file_name`` and seven
string cells. A file contains runs, each consisting of a header, a control row and user rows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.export_names import (
    parse_export_date,
    has_protected_name,
    is_header,
)
from tallymill.functions.fernet import FernetKey, looks_like_token, unwrap
from tallymill.functions.masking import Codebook
from tallymill.functions.parsing import (
    is_digits,
    matches_fully,
    parse_date,
    parse_integer,
)
from tallymill.operators.protection import (
    NULL_TEXT,
    restore_nulls,
    decrypt_columns,
    unmask_columns,
)
from tallymill.operators.ranking import running_sums
from tallymill.operators.synthetic import AGES, CONTROL_ROW, NULL_RATE, SALARIES
from tallymill.operators.totals import Reducer
from tallymill.schemas import RAW_USERS

CELL_COLUMNS = list(RAW_USERS)
SWEEP_DAYS = 60
# Deduplicate by id, keeping the last record of the latest export and the earliest export date.
LATEST_USERS = Reducer(
    ["id"],
    earliest=["first_export"],
    version=["last_export", "record_id", *CELL_COLUMNS[1:]],
)


def filter_plaintext_records(records: DataFrame) -> DataFrame:
    """Return the non-header records of exports whose file name does not mark them as protected."""
    return records.filter(~has_protected_name() & ~is_header())


def find_unprotected_exports(
    manifest: DataFrame, as_of: date, days: int = SWEEP_DAYS, odd_days_only: bool = True
) -> DataFrame:
    """Return the plaintext exports dated after ``as_of - days``, based only on ``file_name``.

    Future dates are included. File names that do not start with a valid date are skipped.
    """
    unprotected = manifest.filter(~has_protected_name()).select("file_name").distinct()
    is_eligible = F.col("export_date") > as_of - timedelta(days=days)
    if odd_days_only:
        is_eligible &= F.dayofmonth("export_date") % 2 == 1
    return unprotected.withColumn("export_date", parse_export_date()).filter(
        is_eligible
    )


def decrypt_records(records: DataFrame, key: FernetKey) -> DataFrame:
    """Decrypt protected records with Fernet tokens; ``bad_cells`` counts verification failures."""
    encrypted = records.filter(
        has_protected_name() & F.exists(F.array(*CELL_COLUMNS), looks_like_token)
    )
    decrypted = decrypt_columns(encrypted, CELL_COLUMNS, key)
    checked = decrypted.withColumn(
        "bad_cells", sum(F.isnull(name).cast("int") for name in CELL_COLUMNS)
    )
    return restore_nulls(checked, CELL_COLUMNS, "", NULL_TEXT)


def unmask_records(records: DataFrame, codebook: Codebook) -> DataFrame:
    """Unmask the protected records whose id is a masked number."""
    masked = records.filter(
        has_protected_name() & codebook.is_masked_number(F.col("id"))
    )
    return unmask_columns(masked, CELL_COLUMNS, codebook)


def protection_audit(records: DataFrame, codebook: Codebook) -> DataFrame:
    """Count each export's records by id format, and flag plaintext in protected exports."""
    raw_id = F.col("id")
    kind = (
        F.when(is_header(), "header")
        .when(is_digits(raw_id), "plain")
        .when(looks_like_token(raw_id), "token")
        .when(codebook.is_masked_number(raw_id), "masked")
        .otherwise("other")
    )
    counts = [
        F.count_if(F.col("kind") == name).alias(f"{name}_rows")
        for name in ("header", "plain", "token", "masked", "other")
    ]
    return (
        records.select("file_name", kind.alias("kind"))
        .groupBy("file_name")
        .agg(*counts)
        .withColumn("exposed", has_protected_name() & (F.col("plain_rows") > 0))
    )


def number_records(records: DataFrame) -> DataFrame:
    """Number each file's records from 1 and add ``run_no``, the inclusive running header count."""
    counters = {"record_no": F.lit(1), "run_no": is_header().cast("int")}
    numbered = running_sums(records, ["record_id"], counters, keys=["file_name"])
    return numbered.select(
        "file_name", *counters, is_header().alias("is_header"), *CELL_COLUMNS
    )


def check_control_rows(
    records: DataFrame, codebook: Codebook, key: FernetKey
) -> DataFrame:
    """Classify how the control row expected after each header was protected."""
    header_flag = F.col("is_header")
    runs = (
        _with_run_numbers(records)
        .filter(F.col("run_no") > 0)
        .groupBy("file_name", "run_no")
        .agg(
            F.min(F.when(header_flag, F.col("record_id"))).alias("header_id"),
            F.min(F.when(~header_flag, F.col("record_id"))).alias("first_id"),
        )
        # Match an empty run to its own header so that an inner join is sufficient.
        .select("header_id", F.coalesce("first_id", "header_id").alias("record_id"))
    )
    cells = F.array(*CELL_COLUMNS)
    expected = F.lit([str(CONTROL_ROW[name]) for name in CELL_COLUMNS])
    verdict = (
        F.when(is_header(), "empty")
        .when(cells == expected, "plain")
        .when(
            cells == F.transform(expected, lambda cell: codebook.mask(cell)), "masked"
        )
        .when(
            F.transform(cells, lambda cell: key.decrypt(unwrap(cell))) == expected,
            "encrypted",
        )
        .otherwise("unverified")
    )
    return records.join(runs, "record_id").select(
        F.col("header_id").alias("record_id"), "file_name", verdict.alias("verdict")
    )


def check_run_quality(records: DataFrame) -> DataFrame:
    """Check each run of the plaintext exports for null rate, value ranges and duplicate ids."""
    flags = {
        "is_user": ~is_header() & ~_has_control_email(),
        "has_null": F.exists(F.array(*CELL_COLUMNS[1:]), lambda cell: cell.isNull()),
        "bad_age": _is_out_of_range(F.col("age"), *AGES),
        "bad_salary": _is_out_of_range(F.col("salary"), *SALARIES),
    }
    plaintext = records.filter(~has_protected_name()).withColumns(flags)
    user_count = F.count("*")
    null_row_count = F.count_if("has_null")
    null_limit = (user_count + 1) * F.lit(str(NULL_RATE)).cast("decimal(9,8)")
    return (
        _with_run_numbers(plaintext, "id", *flags)
        .filter("is_user")
        .groupBy("file_name", "run_no")
        .agg(
            user_count.alias("users"),
            null_row_count.alias("null_rows"),
            (null_row_count <= null_limit).alias("within_cap"),
            F.count_if("bad_age").alias("bad_ages"),
            F.count_if("bad_salary").alias("bad_salaries"),
            (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
        )
    )


def parse_user_records(records: DataFrame) -> DataFrame:
    """Parse plaintext records into a ``user`` struct and report the first ``bad_column`` if any."""
    parsed = {
        "id": parse_integer(F.col("id")),
        "age": parse_integer(F.col("age"), "int"),
        "salary": parse_integer(F.col("salary"), "int"),
        "registration_date": parse_date(F.trim("registration_date")),
    }
    user = F.struct(
        *(parsed.get(name, F.col(name)).alias(name) for name in CELL_COLUMNS)
    )
    parse_errors = [
        F.when(
            F.col("user")[name].isNull() & (F.lit(name == "id") | (F.trim(name) != "")),
            name,
        )
        for name in parsed
    ]
    with_users = filter_plaintext_records(records).withColumn("user", user)
    return with_users.withColumn("bad_column", F.coalesce(*parse_errors))


def user_versions(records: DataFrame) -> DataFrame:
    """Return users from dated plaintext exports in the ``LATEST_USERS`` input and output schema."""
    return (
        records.filter(~has_protected_name() & ~_has_control_email())
        .filter(matches_fully(F.col("id"), "[0-9]{1,18}"))
        .select(
            F.col("id").try_cast("bigint").alias("id"),
            *CELL_COLUMNS[1:],
            parse_export_date().alias("first_export"),
            parse_export_date().alias("last_export"),
            "record_id",
        )
        .filter(F.col("last_export").isNotNull())
    )


def _with_run_numbers(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``run_no``, the running count of headers in each file.

    To reduce shuffle size, only ``columns`` and the columns needed for the count are selected.
    """
    projected = records.select(
        "file_name", "record_id", is_header().alias("is_header"), *columns
    )
    counters = {"run_no": F.col("is_header").cast("int")}
    return running_sums(projected, ["record_id"], counters, keys=["file_name"])


def _has_control_email() -> Column:
    return F.col("email").eqNullSafe(CONTROL_ROW["email"])


def _is_out_of_range(cell: Column, low: int, high: int) -> Column:
    in_range = is_digits(cell) & cell.try_cast("bigint").between(low, high)
    return cell.isNotNull() & ~in_range.eqNullSafe(True)
