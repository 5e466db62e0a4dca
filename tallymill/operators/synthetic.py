"""Synthetic tables of any size. The same seed gives the same rows, regardless of partitioning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.draws import RowRandom
from tallymill.functions.text import replace_chars
from tallymill.operators.dictionary import Dictionary
from tallymill.operators.ranking import number_rows
from tallymill.schemas import USERS, create_single_row_df

# Inclusive ranges and allowed values for generated users and requests.
AGES = (18, 95)
SALARIES = (10_000, 150_000)
DAYS_SINCE_REGISTRATION = (1, 365)
METHODS = ("GET", "POST", "PUT", "DELETE")
RESPONSE_CODES = (200, 301, 404, 500)
RESPONSE_SIZES = (100, 10_000)
NULL_RATE = 0.05

PATH_WORDS = (
    "about account archive articles basket catalog contact docs events gallery "
    "guides help home news offers orders products profile reviews settings"
).split()
MAX_PATH_DEPTH = 3
_GENERATED_ROWS_PER_TASK = 1_000_000

# A known dummy user added to every run, so that masked or encrypted output can be verified.
CONTROL_ROW = {
    "id": 9999,
    "name": "Probe",
    "email": "test@test.example",
    "city": "Testburg",
    "age": 99,
    "salary": 99,
    "registration_date": date(2024, 8, 1),
}


@dataclass(frozen=True)
class UserVocabulary:
    """The dictionaries and romanisation mapping used to generate synthetic users."""

    names: Dictionary
    cities: Dictionary
    domains: Dictionary
    romanisation: Mapping[str, str]


def dictionary_sample(
    rows: DataFrame, key: str, dictionary: Dictionary, seed: int, output_col: str
) -> DataFrame:
    """Sample a dictionary value per row, determined only by the seed, ``output_col`` and row key."""
    if not dictionary.size:
        raise ValueError(f"cannot draw {output_col} from an empty dictionary")
    indexed_df = rows.withColumn(
        "_line", RowRandom(seed, F.col(key)).below(output_col, dictionary.size)
    )
    entries_df = dictionary.for_join().select(
        F.col("idx").alias("_line"), F.col("entry").alias(output_col)
    )
    return indexed_df.join(entries_df, "_line").drop("_line")


def derive_emails(
    rows: DataFrame,
    name: str,
    key: str,
    romanisation: Mapping[str, str],
    domains: Dictionary,
    seed: int,
) -> DataFrame:
    """Add ``local_part`` (the romanised name plus the key) and ``email`` with a sampled domain."""
    local_part = F.concat(
        replace_chars(F.col(name), romanisation), F.col(key).cast("string")
    )
    with_domain_df = dictionary_sample(rows, key, domains, seed, "_domain")
    email = F.concat("local_part", "_domain")
    return (
        with_domain_df.withColumn("local_part", local_part)
        .withColumn("email", email)
        .drop("_domain")
    )


def generate_users(
    spark: SparkSession,
    count: int,
    vocabulary: UserVocabulary,
    as_of: date,
    seed: int,
    null_draws: int = 0,
) -> DataFrame:
    """Generate users with ids from 0 to ``count - 1``.

    ``null_draws`` non-id cells are sampled with replacement and set to null as the last step, so
    a user whose name is nulled keeps the email derived from it.
    """
    users_df = _partitioned_range(spark, count)
    nullable_cols = list(USERS)[1:]
    if count and null_draws:
        # Join while the rows contain only ids, so the generated strings are never shuffled.
        null_masks_df = _sample_cells(
            spark, null_draws, count, nullable_cols, seed
        ).toDF("id", "_drawn")
        users_df = users_df.repartition(_task_count(spark, count), "id").join(
            null_masks_df, "id", "left"
        )
    else:
        users_df = users_df.withColumn("_drawn", F.lit(0))
    users_df = dictionary_sample(users_df, "id", vocabulary.names, seed, "name")
    users_df = dictionary_sample(users_df, "id", vocabulary.cities, seed, "city")
    users_df = derive_emails(
        users_df, "name", "id", vocabulary.romanisation, vocabulary.domains, seed
    )
    rng = RowRandom(seed, F.col("id"))
    days_ago = rng.between("registered", *DAYS_SINCE_REGISTRATION)
    random_cols = {
        "age": rng.between("age", *AGES),
        "salary": rng.between("salary", *SALARIES),
        "registration_date": F.date_sub(F.lit(as_of), days_ago),
    }
    return _nullify_cells(users_df.withColumns(random_cols), nullable_cols).select(
        *USERS
    )


def add_control_rows(
    rows: DataFrame, control_rows: Sequence[Mapping[str, object]] = (CONTROL_ROW,)
) -> DataFrame:
    """Prepend known control records to a table, casting them to its schema."""
    records = [
        F.struct(
            *(
                F.lit(control_row[name]).cast(dtype).alias(name)
                for name, dtype in rows.dtypes
            )
        )
        for control_row in control_rows
    ]
    control_df = create_single_row_df(rows.sparkSession).select(
        F.inline(F.array(*records))
    )
    return control_df.unionByName(rows)


def is_control_row() -> Column:
    """Return whether the row matches ``CONTROL_ROW``. Works on both typed and string columns."""
    row_values = F.array(*(F.col(name).cast("string") for name in CONTROL_ROW))
    return row_values == F.lit([str(value) for value in CONTROL_ROW.values()])


def max_null_cells(row_count: int, rate: float = NULL_RATE) -> int:
    """Return the maximum number of cells to set to null in a table of ``row_count`` rows."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the null rate must be from 0 to 1, not {rate}")
    return math.floor(Fraction(str(rate)) * row_count)


def inject_nulls(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    seed: int,
    rate: float = NULL_RATE,
) -> DataFrame:
    """Set random cells to null in at most ``rate`` of the rows, counted per row in ``blanked``.

    The limit is strict because a fixed number of cells is sampled; per-row Bernoulli sampling
    could exceed it. ``key`` must be unique and non-null. Only the keys are sorted to number the rows.
    """
    numbered_df = number_rows(rows.select(key), [key], "_row_no", start=0)
    row_count = numbered_df.count()
    null_masks_df = _sample_cells(
        rows.sparkSession,
        max_null_cells(row_count, rate),
        max(row_count, 1),
        columns,
        seed,
    )
    flagged_df = rows.join(numbered_df.join(null_masks_df, "_row_no"), key, "left")
    return _nullify_cells(flagged_df, columns).select(*rows.columns, "blanked")


def generate_web_logs(
    spark: SparkSession, count: int, as_of: date, seed: int
) -> DataFrame:
    """Generate requests timestamped from the start of ``as_of``'s year to the start of that day."""
    rng = RowRandom(seed, F.col("id"))
    # First octets of 224 and above are multicast or reserved, so they are not client addresses.
    octets = [rng.between("network", 1, 223)]
    octets += [rng.between(f"octet{index}", 0, 255) for index in range(3)]
    year_start = date(as_of.year, 1, 1)
    offset_seconds = rng.between("second", 0, int((as_of - year_start).total_seconds()))
    depth = rng.between("depth", 1, MAX_PATH_DEPTH)
    path_segments = [
        F.when(depth > level, rng.choice(f"step{level}", PATH_WORDS))
        for level in range(MAX_PATH_DEPTH)
    ]
    return _partitioned_range(spark, count).select(
        F.concat_ws(".", *octets).alias("ip"),
        (
            F.lit(year_start).cast("timestamp_ntz")
            + offset_seconds.cast("interval second")
        ).alias("ts"),
        rng.choice("method", METHODS).alias("method"),
        F.concat_ws("/", *path_segments).alias("url"),
        rng.choice("code", RESPONSE_CODES).alias("response_code"),
        rng.between("size", *RESPONSE_SIZES).cast("bigint").alias("response_size"),
    )


def require_row_count(count: int) -> None:
    """Raise ``ValueError`` unless ``count`` is a non-negative integer."""
    if isinstance(count, bool) or not isinstance(count, int) or count < 0:
        raise ValueError(
            f"the row count must be a whole number from 0 up, not {count!r}"
        )


def _partitioned_range(spark: SparkSession, count: int) -> DataFrame:
    """Return ``spark.range`` with enough partitions to keep task retries cheap."""
    require_row_count(count)
    return spark.range(count, numPartitions=_task_count(spark, count))


def _task_count(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, rows // _GENERATED_ROWS_PER_TASK)


def _sample_cells(
    spark: SparkSession,
    draw_count: int,
    row_count: int,
    columns: Sequence[str],
    seed: int,
) -> DataFrame:
    """Sample cells with replacement, returning a ``_drawn`` column bitmask per sampled ``_row_no``."""
    rng = RowRandom(seed, F.col("id"))
    column_bits = [1 << index for index in range(len(columns))]
    return (
        _partitioned_range(spark, draw_count)
        .groupBy(rng.below("null row", row_count).alias("_row_no"))
        .agg(F.bit_or(rng.choice("null column", column_bits)).alias("_drawn"))
    )


def _nullify_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the cells flagged in the ``_drawn`` bitmask to null and count them in ``blanked``."""
    null_mask = F.coalesce("_drawn", F.lit(0))
    nullified_cols = {
        name: F.when(null_mask.bitwiseAND(1 << index) == 0, F.col(name))
        for index, name in enumerate(columns)
    }
    return rows.withColumns({**nullified_cols, "blanked": F.bit_count(null_mask)})
