"""Tests for staging single output files that are written by multiple tasks in parallel."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallymill.plans.staging import stage_single_files
from tallymill.runtime.workspace import Workspace

pytestmark = pytest.mark.usefixtures("as_if_large")

LINES_SCHEMA = "file_name string, position bigint, line string"


@pytest.fixture
def lines_per_task(monkeypatch):
    """Record the number of lines each task receives during text writes."""
    counts, original_write = [], DataFrameWriter.text

    def count_and_write(writer, *args, **kwargs):
        task_counts_df = (
            writer._df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        counts.extend(count for _, count in task_counts_df.collect())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", count_and_write)
    return counts


def read_staged_lines(path):
    """Return a staged file's lines, asserting it is alone in its directory and ends with CRLF."""
    file = Path(path.removeprefix("file:"))
    assert list(file.parent.glob("[!.]*")) == [file]
    *lines, trailing_text = file.read_bytes().decode().split("\r\n")
    assert trailing_text == ""
    return lines


def test_rows_with_same_position_are_distributed_across_tasks(
    spark, table, lines_per_task
):
    skewed_line_expr = "if(id < 1500, 'ёж', string(id))"
    lines_df = spark.range(0, 3_000, 1, 12).selectExpr(
        "'a.csv'", "1L", skewed_line_expr
    )
    with Workspace(spark, "with space%20") as workspace:
        paths = stage_single_files(
            workspace, table([("a.csv", 0, "name")], LINES_SCHEMA).union(lines_df)
        )
        header, *lines = read_staged_lines(paths["a.csv"])
    assert header == "name"
    assert sorted(lines) == [*map(str, range(1_500, 3_000)), *["ёж"] * 1_500]
    assert sum(lines_per_task) == 3_001 and max(lines_per_task) < 1_500


def test_large_file_among_small_files_is_sorted_across_tasks(
    spark, table, lines_per_task
):
    file_name_expr = "if(id % 10 = 0, 'a b.csv', 'large.csv')"
    lines_df = spark.range(0, 3_000, 1, 4).selectExpr(
        file_name_expr, "-id", "concat(id, '\n')"
    )
    headers_df = table(
        [(name, None, "id") for name in ("a b.csv", "large.csv", "none.csv")],
        LINES_SCHEMA,
    )
    with Workspace(spark, "files") as workspace:
        paths = stage_single_files(workspace, headers_df.union(lines_df))
        assert {name: read_staged_lines(path) for name, path in paths.items()} == {
            "a b.csv": ["id", *(f"{n}\n" for n in reversed(range(0, 3_000, 10)))],
            "large.csv": ["id", *(f"{n}\n" for n in reversed(range(3_000)) if n % 10)],
            "none.csv": ["id"],
        }
    assert sum(lines_per_task) == 3_003 and max(lines_per_task) < 1_500
