"""Referential integrity checks for keys that cause a join to drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero


def find_key_violations(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Check ``key`` as the primary key of ``parent_df`` and a foreign key of ``child_df``.

    An id is 'unknown' if it has no parent row, 'conflicting' if its parent rows differ, 'repeated'
    if they are exact duplicates, and 'unused' if no child row references it. Valid ids are omitted.
    The two sides are unioned and aggregated rather than joined, so a hot key cannot cause join skew.
    """
    versions_df = parent_df.groupBy(*parent_df.columns).agg(
        F.count("*").alias("listed")
    )
    references_df = child_df.select(key, F.lit(1).alias("referring"))
    counts_df = (
        versions_df.select(key, "listed")
        .unionByName(references_df, allowMissingColumns=True)
        .groupBy(F.col(key).alias("id"))
        .agg(
            F.count("listed").alias("versions"),
            sum_or_zero("listed").alias("listed"),
            F.count("referring").alias("referring"),
        )
    )
    violation_type = (
        F.when(F.col("listed") == 0, "unknown")
        .when(F.col("versions") > 1, "conflicting")
        .when(F.col("listed") > 1, "repeated")
        .when(F.col("referring") == 0, "unused")
    )
    classified_df = counts_df.select(
        "id", violation_type.alias("problem"), "listed", "referring"
    )
    return classified_df.filter(F.col("problem").isNotNull())
