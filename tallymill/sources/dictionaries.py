"""Load value dictionaries and small character mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.dictionary import Dictionary
from tallymill.sources.text_files import read_lines_in_order

MAX_MAPPING_ENTRIES = 10_000


def dictionary_scan(spark: SparkSession, path: str) -> Dictionary:
    """Read a dictionary from text files with one value per line."""
    return Dictionary.from_lines(read_lines_in_order(spark, path))


def read_mapping(lookup_df: DataFrame, list_name: str) -> dict[str, str]:
    """Collect one list from a (list_name, entry_key, entry) lookup table as a dict sorted by key.

    Mappings are embedded in the query plan as literals, so oversized lists are rejected.
    """
    entries_df = lookup_df.filter(F.col("list_name") == list_name).select(
        "entry_key", "entry"
    )
    rows = entries_df.take(MAX_MAPPING_ENTRIES + 1)
    if not 0 < len(rows) <= MAX_MAPPING_ENTRIES:
        raise ValueError(
            f"list {list_name!r} must have 1 to {MAX_MAPPING_ENTRIES} entries"
        )
    return dict(sorted(rows))
