"""Merge partial aggregates, such as those of a stored table and an incoming batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reducer:
    """Aggregates to one row per key. Associative and commutative, so results can be re-merged.

    The ``version`` columns are compared as a struct and all taken from the row with the maximum.
    """

    keys: Sequence[str]
    sums: Sequence[str] = ()
    earliest: Sequence[str] = ()
    latest: Sequence[str] = ()
    version: Sequence[str] = ()

    def __call__(self, rows: DataFrame) -> DataFrame:
        cols_by_agg = {F.sum: self.sums, F.min: self.earliest, F.max: self.latest}
        agg_exprs = [
            agg(name).alias(name)
            for agg, names in cols_by_agg.items()
            for name in names
        ]
        agg_exprs += [
            F.max(F.struct(*self.version))[name].alias(name) for name in self.version
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)


def merge_totals(
    totals: DataFrame,
    keys: Sequence[str],
    earliest: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by key: min of ``earliest``, max of ``latest`` and sum of all other columns."""
    sum_cols = [
        name for name in totals.columns if name not in (*keys, *earliest, *latest)
    ]
    return Reducer(keys, sum_cols, earliest, latest)(totals)
