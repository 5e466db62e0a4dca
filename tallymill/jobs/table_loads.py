"""Load string-valued inserts into typed tables, enforcing constraints.

Each insert has a unique ``insert_no``, which defines the arrival order, and a ``destination``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.constraints import (
    NAME_TABLES,
    SCORES,
    STORED,
    TABLES,
    TableRules,
    classify_inserts,
    constraint_check,
)
from tallymill.operators.inference import apply_inferred_types
from tallymill.operators.text import full_names
from tallymill.runtime import filesystem
from tallymill.runtime.concurrency import map_concurrently
from tallymill.runtime.workspace import Workspace, materialize
from tallymill.sources.csv_files import LINEAGE_COLUMNS, read_raw_csv_with_lineage
from tallymill.sources.editions import Edition
from tallymill.sources.stored_table import LoadId, StoredTable


class ConstraintViolationError(ValueError):
    """Raised when a strict load violates a constraint."""


class ConstrainedTable:
    """A typed table in ``<database>/<name>/rows`` with a ``quarantine`` of rejected inserts."""

    def __init__(self, spark: SparkSession, database: str, rules: TableRules):
        folder = filesystem.join(database, rules.name)
        self.rules = rules
        self.rows = StoredTable(
            spark,
            filesystem.join(folder, "rows"),
            {**rules.schema, "insert_no": "bigint"},
        )
        self.quarantine = StoredTable(
            spark, filesystem.join(folder, "quarantine"), rules.quarantine_schema
        )

    def insert(self, inserts: DataFrame, load_id: LoadId, strict: bool = False) -> None:
        """Append the valid inserts for this table and quarantine the invalid ones.

        With ``strict``, any rejected insert fails the whole load. Loads are idempotent: rerunning
        a complete or partial load never duplicates rows.
        """
        if self.rows.holds(load_id):
            return
        table_inserts = self.rules.inserts_from(inserts)
        classified = materialize(
            classify_inserts(table_inserts, self.rules, self.rows.read())
        )
        rejected = classified.filter(F.col("outcome") != STORED)
        if strict and (
            rejection_counts := dict(rejected.groupBy("outcome").count().collect())
        ):
            raise ConstraintViolationError(
                f"the load into {self.rules.name} was refused: {rejection_counts}"
            )
        # Write the accepted rows last; otherwise a rerun would classify them as duplicates.
        self.quarantine.set_aside(rejected, load_id)
        accepted = classified.filter(F.col("outcome") == STORED)
        self.rows.append(accepted.select("insert_no", *self.rules.values()), load_id)

    def outcomes(self) -> DataFrame:
        """Return every insert loaded so far, with its ``outcome`` and its valid values."""
        rejected = self.quarantine.read().select(
            "insert_no", "outcome", *self.rules.values()
        )
        return rejected.unionByName(
            self.rows.read().withColumn("outcome", F.lit(STORED))
        )


def load_csv(spark: SparkSession, csv_path: str, output: str) -> Edition:
    """Load schemaless CSV files into the typed table ``rows``, with lineage columns.

    Large files are split across tasks even if cells contain line breaks. Each row starts with its
    ``file_name``, its ``record_no`` and the ``line_no`` on which it begins. Types are inferred from
    all cells, and empty cells become null.
    """
    with Workspace(spark, "csv-load") as workspace:
        raw_df = workspace.store_new(read_raw_csv_with_lineage(spark, csv_path))
        with Edition(spark, output) as edition:
            edition.write("rows", apply_inferred_types(raw_df, keep=LINEAGE_COLUMNS))
    return edition


def check_inserts(inserts: DataFrame, output: str) -> Edition:
    """Report how many pending inserts violate each constraint, without loading any of them."""
    with Edition(inserts.sparkSession, output) as edition:
        edition.write("violations", constraint_check(inserts, TABLES))
    return edition


def load_if_valid(
    inserts: DataFrame, database: str, load_id: LoadId, output: str
) -> Edition:
    """Publish the ``check_inserts`` report, then load all four tables if it has no violations."""
    report = check_inserts(inserts, output)
    if not report["violations"].filter("violations > 0").isEmpty():
        raise ConstraintViolationError(
            f"the load was refused; see {report.path('violations')}"
        )
    for rules in TABLES:
        ConstrainedTable(inserts.sparkSession, database, rules).insert(
            inserts, load_id, strict=True
        )
    return report


def load_scores(
    inserts: DataFrame, database: str, load_id: LoadId, strict: bool = False
) -> DataFrame:
    """Append to the constrained scores table and return the outcome of every insert."""
    table = ConstrainedTable(inserts.sparkSession, database, SCORES)
    table.insert(inserts, load_id, strict)
    return table.outcomes()


def load_names(
    inserts: DataFrame, database: str, load_id: LoadId, output: str
) -> Edition:
    """Load the three keyed name tables and publish the ordered list of full names.

    Rerunning the same load adds no rows and publishes the same list.
    """
    spark = inserts.sparkSession
    tables = [ConstrainedTable(spark, database, rules) for rules in NAME_TABLES]
    map_concurrently(spark, lambda table: table.insert(inserts, load_id), tables)
    with Edition(spark, output) as edition:
        edition.write(
            "full_names", full_names(*(table.rows.read() for table in tables))
        )
    return edition
