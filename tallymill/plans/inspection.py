"""Queries that profile and audit the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.csv_text import join_cells
from tallymill.jobs.table_loads import load_csv
from tallymill.operators import inspection
from tallymill.operators.inference import infer_kinds
from tallymill.operators.integrity import find_key_violations
from tallymill.plans.staging import stage_csv, stage_single_files
from tallymill.runtime import filesystem
from tallymill.runtime.concurrency import map_concurrently
from tallymill.runtime.workspace import Workspace
from tallymill.sources import csv_files
from tallymill.sources.tables import read_table, read_tables

_PROFILED = {
    "weather_readings": schemas.with_file_date(schemas.WEATHER),
    "books": schemas.BOOKS,
    "authors": schemas.AUTHORS,
    "web_traffic": schemas.with_file_date(schemas.TRAFFIC),
}
_INFERRED = ("web_traffic", "product_sales", "weather_readings", "books", "movies")
# Maps each entity to (parent table, child table, join key).
_ENTITIES = {
    "author": ("authors", "books", "author_id"),
    "movie": ("movies", "movie_actors", "movie_id"),
    "actor": ("actors", "movie_actors", "actor_id"),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and null counts of four input tables."""
    tables = {name: read_table(spark, data_dir, name) for name in _PROFILED}
    profiles = {name: inspection.table_profile(df) for name, df in tables.items()}
    return inspection.union_tables(profiles, "source")


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, '{column}' AS column_name, {ordinal} AS ordinal,
           '{data_type}' AS data_type, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}
    """
    for table, schema in _PROFILED.items()
    for ordinal, (column, data_type) in enumerate(schema.items(), start=1)
)


def view_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``movies`` as a SQL view and return the view's first five rows."""
    return inspection.view_preview(read_table(spark, data_dir, "movies"), "movies")


VIEW_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY movie_id, title, genre, release_date, budget)::INT AS slot, *
FROM movies ORDER BY slot LIMIT 5
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ``books`` as CSV files and read them back with schema inference."""
    return csv_files.csv_scan(
        spark, stage_csv(Workspace(spark, "csv-scan"), data_dir, "books")
    )


CSV_SCAN_SQL = """
SELECT book_id, nullif(title, '') AS title, author_id, nullif(genre, '') AS genre,
       price::DOUBLE AS price, publish_date
FROM books
"""


def csv_multiline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books as one CSV file with line breaks in cells, and load it with many tasks."""
    books_df = read_table(spark, data_dir, "books")
    workspace = Workspace(spark, "multiline")
    fields = F.array(*(F.col(name).cast("string") for name in schemas.BOOKS))
    header_df = schemas.create_single_row_df(spark).select(
        F.lit(None), F.lit(",".join(schemas.BOOKS))
    )
    lines_df = header_df.union(
        books_df.select("book_id", join_cells(fields, stray_quotes=True))
    )
    file_lines_df = lines_df.toDF("position", "line").withColumn(
        "file_name", F.lit("books.csv")
    )
    (path,) = stage_single_files(workspace, file_lines_df, end="\n").values()
    loaded_df = load_csv(spark, filesystem.escape_glob(path), workspace.path("table"))[
        "rows"
    ]
    # An all-null column is inferred as string, so set the output schema explicitly.
    position_schema = {"record_no": "bigint", "line_no": "bigint"}
    return schemas.conform_to_schema(
        loaded_df, {**position_schema, **schemas.BOOKS, "price": "double"}
    )


CSV_MULTILINE_LOAD_SQL = f"""
SELECT row_number() OVER in_file AS record_no,
       (2 + sum(lines) OVER in_file - lines)::BIGINT AS line_no, * EXCLUDE (lines)
FROM (SELECT *, len(string_split(concat(title, genre), chr(10))) AS lines FROM ({CSV_SCAN_SQL}))
WINDOW in_file AS (ORDER BY book_id)
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of five tables using only their CSV files."""
    workspace = Workspace(spark, "csv-inference")

    def infer_column_types(table: str) -> tuple[str, DataFrame]:
        csv_dir = stage_csv(workspace, data_dir, table)
        return table, infer_kinds(csv_files.read_raw_csv(spark, csv_dir))

    return inspection.union_tables(
        dict(map_concurrently(spark, infer_column_types, _INFERRED)), "source"
    )


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the author, movie and actor IDs that cause joins to drop or duplicate rows."""
    violations = {
        entity: find_key_violations(
            *read_tables(spark, data_dir, parent_table, child_table), key
        )
        for entity, (parent_table, child_table, key) in _ENTITIES.items()
    }
    return inspection.union_tables(violations, "entity")


CATALOG_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, {key} AS id,
           CASE WHEN copies IS NULL THEN 'unknown' WHEN versions > 1 THEN 'conflicting'
                WHEN copies > 1 THEN 'repeated' WHEN uses IS NULL THEN 'unused' END AS problem,
           coalesce(copies, 0) AS listed, coalesce(uses, 0) AS referring
    FROM (SELECT {key}, count(*) AS copies, count(DISTINCT entry) AS versions
          FROM {parent_table} entry GROUP BY {key})
    FULL JOIN (SELECT {key}, count(*) AS uses FROM {child_table} GROUP BY {key}) USING ({key})
    WHERE problem IS NOT NULL
    """ for entity, (parent_table, child_table, key) in _ENTITIES.items())
