"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which is not the case when rows are joined to their own aggregate. Salting always works:
a hot key's fact rows are spread across several tasks, and its few lookup rows are replicated to
each of them.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import column_named
from tallymill.runtime.session import can_broadcast, task_count
from tallymill.runtime.workspace import cached, stored
from tallymill.schemas import create_local_df

ROWS_PER_TASK = 100_000
FAN_OUT_ROWS_PER_TASK = 1_000
BROADCAST_LIST_BYTES = 256 << 20

JoinColumns = str | Sequence[str]

_SALT = "_hot_key_salt"
# Salts are hash-partitioned, so a key needs several salts per task to be distributed evenly.
_SALTS_PER_TASK = 4
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """The join keys that have too many rows for a single task.

    ``salts`` is a DataFrame of all hot keys and their salt counts, or None if there are no hot
    keys. Spark broadcasts it if its measured size allows.
    """

    columns: tuple[str, ...]
    salts: DataFrame | None = None

    @classmethod
    def find(
        cls, facts: DataFrame, on: JoinColumns, rows_per_task: int | None = None
    ) -> "HotKeys":
        """Count the rows per key and return the keys with more than ``rows_per_task`` rows."""
        counts_df = facts.groupBy(*_normalise_join_keys(on)).agg(
            F.count("*").alias(_SALT)
        )
        return cls.from_counts(counts_df, on, _SALT, rows_per_task)

    @classmethod
    def for_join(
        cls, facts: DataFrame, lookup: DataFrame, on: JoinColumns
    ) -> "HotKeys":
        """Like ``find``, but skip the scan and return no hot keys if ``lookup`` will be broadcast."""
        return (
            cls(_normalise_join_keys(on))
            if can_broadcast(lookup)
            else cls.find(facts, on)
        )

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        on: JoinColumns,
        count_col: str,
        rows_per_task: int | None = None,
    ) -> "HotKeys":
        """Like ``find``, but use precomputed row counts, given as one row per key."""
        columns = _normalise_join_keys(on)
        threshold = rows_per_task or ROWS_PER_TASK
        hot_keys_df = counts_df.filter(F.col(count_col) > threshold)
        if hot_keys_df.isEmpty():
            return cls(columns)
        max_salts = _SALTS_PER_TASK * task_count(counts_df.sparkSession)
        salt_count = F.least(
            F.ceil(F.col(count_col) / threshold), F.lit(max_salts)
        ).cast("int")
        key_cols = (
            F.col(name).alias(f"_hot_key_{index}") for index, name in enumerate(columns)
        )
        return cls(
            columns,
            stored(hot_keys_df.select(*key_cols, salt_count.alias(_SALT)), "hot-keys"),
        )

    def named(self, on: JoinColumns) -> "HotKeys":
        """Return the same hot keys with different join column names."""
        return replace(self, columns=_normalise_join_keys(on))

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return the result of ``facts.join(lookup, columns, how)``, salting any hot keys."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would return the copies of lookup rows")
        if self.salts is None:
            return facts.join(lookup, list(self.columns), how)
        return (
            self.deal(facts)
            .join(self.copy(lookup), self.salted_columns, how)
            .drop(_SALT)
        )

    def deal(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row one of its key's salts."""
        # The partition id spreads out duplicate rows and stays the same when a task is retried.
        hashable_cols = (
            name for name, dtype in facts.dtypes if not re.search("map<|variant", dtype)
        )
        row_hash = F.hash(*map(column_named, hashable_cols), F.spark_partition_id())
        hashed_df = self._with_salt_counts(facts.withColumn("_hot_key_hash", row_hash))
        return hashed_df.withColumn(_SALT, F.pmod("_hot_key_hash", _SALT)).drop(
            "_hot_key_hash"
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for each of its key's salts."""
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col(_SALT) - 1))
        return self._with_salt_counts(lookup).withColumn(_SALT, exploded_salts)

    @property
    def salted_columns(self) -> list[str]:
        """The columns for joining salted fact rows to replicated lookup rows."""
        return [*self.columns, _SALT]

    def _with_salt_counts(self, rows: DataFrame) -> DataFrame:
        if self.salts is None:
            return rows.withColumn(_SALT, F.lit(1))
        key_cols = self.salts.columns[:-1]
        join_condition = [
            F.col(a).eqNullSafe(F.col(b))
            for a, b in zip(self.columns, key_cols, strict=True)
        ]
        joined_df = rows.join(self.salts, join_condition, "left").drop(*key_cols)
        return joined_df.withColumn(_SALT, F.coalesce(_SALT, F.lit(1)))


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, on: JoinColumns, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size, salting hot keys to avoid skew."""
    return HotKeys.for_join(facts, lookup, on).join(facts, lookup, how)


def fan_out_join(left: DataFrame, right: DataFrame, on: JoinColumns) -> DataFrame:
    """Inner join with a lower salting threshold, for joins where each row may match many rows."""
    hot_keys = HotKeys.find(left, on, FAN_OUT_ROWS_PER_TASK)
    # A fixed partition count stops AQE from coalescing partitions based on the join's small input.
    salted_df = hot_keys.deal(left).repartition(
        task_count(left.sparkSession), *hot_keys.salted_columns
    )
    return salted_df.join(hot_keys.copy(right), hot_keys.salted_columns).drop(_SALT)


@contextmanager
def repeated_joins(
    facts: DataFrame, hot: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``facts`` to a lookup, for use in iterative joins.

    A lookup has at most one narrow row per key in ``facts``, so it is broadcast whenever ``facts``
    itself is small enough to broadcast. Otherwise ``facts`` is salted, partitioned and sorted
    once, so that each join shuffles only the lookup.
    """
    if can_broadcast(facts):
        yield lambda lookup: facts.join(F.broadcast(lookup), list(hot.columns))
        return
    join_keys = hot.salted_columns
    salted_df = hot.deal(facts).repartition(task_count(facts.sparkSession), *join_keys)
    with cached(salted_df.sortWithinPartitions(*join_keys)) as sorted_df:
        yield lambda lookup: sorted_df.join(hot.copy(lookup), join_keys).drop(_SALT)


def likely_matches(rows: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Filter ``rows`` with a Bloom filter built from ``keys``, without shuffling ``rows``.

    The key columns must have the same types in both DataFrames. The filter holds at most
    ``_FILTER_WORDS`` longs, so the false positive rate rises beyond a few million keys, but there
    are never false negatives. ``how="anti"`` returns the exact complement.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter_df), might_contain, how)


def join_with_auto_broadcast(
    rows: DataFrame, records: Sequence[Sequence], columns: str, on: JoinColumns
) -> DataFrame:
    """Inner join to a local list, such as a file listing, broadcasting it if it is small enough."""
    should_broadcast = (
        sum(len(str(record)) for record in records) <= BROADCAST_LIST_BYTES
    )
    lookup = create_local_df(rows.sparkSession, records, columns)
    return rows.join(
        lookup.hint("broadcast" if should_broadcast else "shuffle_hash"),
        list(_normalise_join_keys(on)),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join that treats null keys as equal, as ``groupBy`` does."""
    join_key = F.struct(*on)
    keyed_right = right.withColumn("_key", join_key).drop(*on)
    return left.withColumn("_key", join_key).join(keyed_right, "_key", how).drop("_key")


def _normalise_join_keys(on: JoinColumns) -> tuple[str, ...]:
    return (on,) if isinstance(on, str) else tuple(on)
