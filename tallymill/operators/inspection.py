"""Basic table profiling: schema, row count, null counts and row previews."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ranking import top_with_rank
from tallymill.schemas import create_single_row_df, quoted


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position and type. No data is read."""
    columns = [
        F.struct(*description) for description in _column_descriptions(df).values()
    ]
    return create_single_row_df(df.sparkSession).select(F.inline(F.array(*columns)))


def table_profile(df: DataFrame) -> DataFrame:
    """Extend ``describe_schema`` with the row count and per-column null counts in a single pass."""
    columns = [
        F.struct(
            *description,
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(quoted(name))).alias("null_count"),
        )
        for name, description in _column_descriptions(df).items()
    ]
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def view_preview(
    df: DataFrame, view_name: str, n: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Register ``df`` as a temporary view and return the first ``n`` rows of that view.

    Rows are sorted by ``order_by``, or by all columns by default, so the preview is deterministic.
    """
    df.createOrReplaceTempView(view_name)
    view_df = df.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:name)", args={"name": view_name}
    )
    sort_cols = [F.asc_nulls_last(quoted(column)) for column in order_by or df.columns]
    return top_with_rank(view_df, sort_cols, n)


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, with each table's name in ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def _column_descriptions(df: DataFrame) -> dict[str, list[Column]]:
    return {
        name: [
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
        ]
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    }
