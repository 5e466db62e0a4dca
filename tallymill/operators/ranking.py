"""Top-k, row numbers, running sums and medians that avoid moving a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.runtime.workspace import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id above.
_PARTITION_SHIFT = 33


def top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows. Each task keeps only its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_with_rank(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows with their 1-based rank in ``slot``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return top(df, order_by, k).select(rank.alias("slot"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their rank in ``slot``.

    Spark also applies the limit before the shuffle, so a large group shuffles ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("slot", rank).filter(F.col("slot") <= k)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Sort the rows and assign consecutive row numbers.

    The sorted data is materialized once. A row's number is its index within its partition plus
    the sizes of all preceding partitions. Only the partition sizes are collected to the driver,
    and that step is skipped for a single partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _PARTITION_SHIFT).cast("int")
    is_single_partition = sorted_df.rdd.getNumPartitions() <= 1
    partition_sizes = (
        {}
        if is_single_partition
        else dict(sorted_df.groupBy(partition_id).count().collect())
    )
    offsets = []
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(start - (index << _PARTITION_SHIFT))
        start += partition_sizes.get(index, 0)
    offset = nested_literal(offsets, "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, F.col("_place") + offset).drop("_place")


def running_sums(
    df: DataFrame,
    order_by: Order,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running sum ``<name>`` and total ``<name>_total`` for each non-null measure.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly, so a large group spans many partitions. Windows run only within a partition and over
    a group's subtotals, of which there is at most one per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotal_keys = [*keys, "_range"]
    subtotals_df = partitioned_df.groupBy(*subtotal_keys).agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        F.struct(*subtotal_keys).alias("_piece"),
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_piece", F.struct(*subtotal_keys))
        .join(offsets_df, "_piece")
        .withColumns(
            {
                name: F.col(name) + F.sum(v).over(running_window)
                for name, v in measures.items()
            }
        )
        .drop("_piece", "_range")
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values as a double.

    For an even count, this is the mean of the two middle values. Spark's ``median`` holds all
    distinct values of a group in one task's memory, so this uses a distributed histogram instead.
    """
    histogram_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_df = running_sums(
        histogram_df, [value_col], {"seen": F.col("count")}, keys
    )
    running_count = F.col("seen")
    total_count = F.col("seen_total")
    is_median_bucket = (2 * running_count >= total_count) & (
        2 * (running_count - F.col("count")) <= total_count
    )
    median = (F.min(value_col) + F.max(value_col)).cast("double") / 2
    return (
        cumulative_df.filter(is_median_bucket)
        .groupBy(*keys)
        .agg(median.alias(output_col))
    )
