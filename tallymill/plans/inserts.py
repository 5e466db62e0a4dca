"""Queries that load the constrained tables from ``table_inserts``."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import merges, table_loads
from tallymill.operators import text
from tallymill.operators.constraints import NAME_TABLES, SCORES, TABLES, accepted_rows
from tallymill.plans.staging import split_into_ranges
from tallymill.runtime.workspace import Workspace
from tallymill.sources.editions import read_latest_table
from tallymill.sources.stored_table import LoadId
from tallymill.sources.tables import read_table

_TYPED = """
SELECT *, if(regexp_full_match(id, ' *[+-]?[0-9]+ *'), try_cast(id AS BIGINT), NULL) AS id_number,
       if(regexp_full_match(score, ' *[+-]?[0-9]+ *'), try_cast(score AS INT), NULL) AS score_number
FROM table_inserts
"""
_CHECKED_SCORES = f"""
SELECT insert_no, id_number AS id, name, score_number AS score,
       CASE WHEN id_number IS NULL THEN 'bad_id' WHEN name IS NULL THEN 'null_name'
            WHEN length(name) > 40 THEN 'long_name' WHEN score_number IS NULL THEN 'bad_score'
       END AS fault
FROM ({_TYPED}) WHERE destination = 'scores'
"""
_KEY_RULES = {
    "id_null": "count(*) - count(id)",
    "id_type": "count(id) - count(id_number)",
    "id_unique": "count(id_number) - count(DISTINCT id_number)",
}
_SCORE_RULES = {
    **_KEY_RULES,
    "name_null": "count(*) - count(name)",
    "name_length": "count(*) FILTER (length(name) > 40)",
    "score_null": "count(*) - count(score)",
    "score_type": "count(score) - count(score_number)",
}


def _read_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_inserts")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load of all inserts and return the violation count per constraint."""
    workspace = Workspace(spark, "constraint-check")
    database_dir = workspace.path("tables")
    output_dir = workspace.path("report")
    # A rejected load is a valid outcome here: the report lists the violations that caused it.
    with suppress(table_loads.ConstraintViolationError):
        table_loads.load_if_valid(
            _read_inserts(spark, data_dir), database_dir, LoadId("all"), output_dir
        )
    return read_latest_table(spark, output_dir, "violations")


CONSTRAINT_CHECK_SQL = f"WITH typed AS ({_TYPED}) " + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS destination, '{rule}' AS rule_name, {violations} AS violations
    FROM typed WHERE typed.destination = '{table.name}'
    """
    for table in TABLES
    for rule, violations in (_SCORE_RULES if table is SCORES else _KEY_RULES).items()
)


def table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all inserts in a single batch and return the typed scores table."""
    table = table_loads.ConstrainedTable(
        spark, Workspace(spark, "table-insert").root, SCORES
    )
    table.insert(_read_inserts(spark, data_dir), LoadId("all"))
    return table.rows.read().drop("insert_no")


TABLE_INSERT_SQL = f"""
SELECT id, name, score FROM ({_CHECKED_SCORES}) WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_no) = 1
"""


def scores_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scores in two batches, replay the first, and return each insert's outcome."""
    database_dir = Workspace(spark, "scores-load").root
    earlier_df, later_df = split_into_ranges(
        _read_inserts(spark, data_dir), "insert_no", 2
    )
    table_loads.load_scores(earlier_df, database_dir, LoadId("earlier"))
    table_loads.load_scores(later_df, database_dir, LoadId("later"))
    return table_loads.load_scores(earlier_df, database_dir, LoadId("earlier"))


SCORES_TABLE_LOAD_SQL = f"""
SELECT insert_no,
       coalesce(fault, if(row_number() OVER (PARTITION BY id, fault ORDER BY insert_no) = 1,
                          'stored', 'duplicate_id')) AS outcome,
       id, name, score
FROM ({_CHECKED_SCORES})
"""


def scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scores in two batches, replay the first, and return the table."""
    table_dir = Workspace(spark, "scores-merge").root
    earlier_df, later_df = split_into_ranges(
        _read_inserts(spark, data_dir), "insert_no", 2
    )
    merges.merge_scores(earlier_df, table_dir, LoadId("earlier"))
    merges.merge_scores(later_df, table_dir, LoadId("later"))
    return merges.merge_scores(earlier_df, table_dir, LoadId("earlier"))


SCORES_UPSERT_SQL = f"""
SELECT id, arg_max(name, insert_no) AS name, arg_max(score, insert_no) AS score,
       max(insert_no) AS last_insert_no, count(*) AS versions
FROM ({_CHECKED_SCORES}) WHERE fault IS NULL GROUP BY id
"""


def full_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three name tables and return the published full names."""
    workspace = Workspace(spark, "names-load")
    database_dir = workspace.path("tables")
    output_dir = workspace.path("list")
    outputs = table_loads.load_names(
        _read_inserts(spark, data_dir), database_dir, LoadId("all"), output_dir
    )
    return outputs["full_names"]


FULL_NAMES_LOAD_SQL = f"""
WITH stored AS (
    SELECT destination, id_number AS id, name FROM ({_TYPED}) WHERE id_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY destination, id_number ORDER BY insert_no) = 1
)
SELECT id, l.name || ' ' || f.name || ' ' || p.name AS full_name
FROM stored l JOIN stored f USING (id) JOIN stored p USING (id)
WHERE (l.destination, f.destination, p.destination) = ('last_name', 'first_name', 'patronymic')
"""


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's full name directly from the inserts, sorted in descending order."""
    inserts_df = _read_inserts(spark, data_dir)
    return text.full_names(*(accepted_rows(inserts_df, table) for table in NAME_TABLES))


FULL_NAMES_SQL = f"{FULL_NAMES_LOAD_SQL} ORDER BY full_name DESC NULLS FIRST, id"
