"""Loaders for the dictionaries and character mappings in the ``lookup_entries`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.masking import Codebook
from tallymill.operators.dictionary import Dictionary
from tallymill.operators.synthetic import UserVocabulary
from tallymill.plans.staging import stage_lines
from tallymill.runtime.concurrency import map_concurrently
from tallymill.runtime.workspace import Workspace
from tallymill.sources.dictionaries import dictionary_scan, read_mapping
from tallymill.sources.tables import read_table

LOOKUP_TABLE = "lookup_entries"


def codebook(spark: SparkSession, data_dir: str) -> Codebook:
    """Load the masking codebook."""
    return Codebook(read_mapping(read_table(spark, data_dir, LOOKUP_TABLE), "codebook"))


def romanisation(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Load the Cyrillic-to-Latin transliteration mapping."""
    return read_mapping(read_table(spark, data_dir, LOOKUP_TABLE), "romanisation")


def read_lookup_lines(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read a lookup list's raw entries as ``position`` and ``line`` columns."""
    entries_df = read_table(spark, data_dir, LOOKUP_TABLE).filter(
        F.col("list_name") == list_name
    )
    return entries_df.select(
        F.col("entry_key").alias("position"), F.col("entry").alias("line")
    )


def dictionary(spark: SparkSession, data_dir: str, list_name: str) -> Dictionary:
    """Load a lookup list as a ``Dictionary`` for sampling."""
    return Dictionary.from_lines(read_lookup_lines(spark, data_dir, list_name))


def dictionary_from_files(
    spark: SparkSession, data_dir: str, list_name: str
) -> Dictionary:
    """Stage a lookup list as text files, one value per line, and load it as a ``Dictionary``."""
    with Workspace(spark, "dictionary") as workspace:
        lines_df = read_lookup_lines(spark, data_dir, list_name).orderBy("position")
        return dictionary_scan(spark, stage_lines(workspace, list_name, lines_df))


def vocabulary(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> UserVocabulary:
    """Load the dictionaries and transliteration mapping used to generate synthetic users."""
    loader = dictionary_from_files if from_files else dictionary
    dictionaries = map_concurrently(
        spark, partial(loader, spark, data_dir), ["names", "cities", "domains"]
    )
    return UserVocabulary(*dictionaries, romanisation(spark, data_dir))


def mapping_sql(list_name: str) -> str:
    """Build a single-row DuckDB subquery that exposes a lookup list as a ``mapping`` map column."""
    return (
        "(SELECT map(list(entry_key), list(entry)) AS mapping"
        f" FROM lookup_entries WHERE list_name = '{list_name}')"
    )


def substitute_sql(expr: str) -> str:
    """Build a DuckDB expression that replaces each character of ``expr`` using ``mapping``."""
    characters = f"regexp_extract_all({expr}, '(?s).')"
    replaced = f"list_transform({characters}, lambda c: coalesce(mapping[c], c))"
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string({replaced}, ''), '') END"
