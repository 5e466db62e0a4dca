"""Text transformations for names and word arrays."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import lower_case, replace_chars, upper_case


def full_names(last: DataFrame, first: DataFrame, patronymic: DataFrame) -> DataFrame:
    """Join three ``(id, name)`` tables into "last first patronymic" names, sorted descending.

    The full name is null if any part is null. Nulls sort first.
    """
    name_parts = (
        last.select("id", F.col("name").alias("last"))
        .join(first.select("id", F.col("name").alias("first")), "id")
        .join(patronymic.select("id", F.col("name").alias("patronymic")), "id")
    )
    full_name = F.concat("last", F.lit(" "), "first", F.lit(" "), "patronymic")
    names = name_parts.select("id", full_name.alias("full_name"))
    return names.orderBy(F.desc_nulls_first("full_name"), "id")


def long_words_upper(df: DataFrame, words_col: str, longer_than: int = 3) -> DataFrame:
    """Explode the array ``words_col`` into one row per long word, uppercased, with its ``pos``."""
    # Plain posexplode makes Spark add an empty-array filter, which evaluates each array twice.
    exploded = df.select("*", F.posexplode_outer(words_col).alias("pos", "word")).drop(
        words_col
    )
    long_words = exploded.filter(F.length("word") > longer_than)
    return long_words.withColumn("word", upper_case(F.col("word")))


def transliterate(
    df: DataFrame,
    input_col: str,
    char_map: Mapping[str, str],
    output_col: str = "latin",
) -> DataFrame:
    """Add a column transliterated with ``char_map``. Unmapped characters are left unchanged."""
    return df.withColumn(output_col, replace_chars(F.col(input_col), char_map))


def romanised_collisions(
    names: DataFrame, char_map: Mapping[str, str], group_col: str
) -> DataFrame:
    """Find transliterations shared by multiple spellings of ``name`` within each ``group_col``.

    Spellings are trimmed, lowercased and grouped first, so each is transliterated only once.
    """
    spelling_counts = (
        names.dropna(subset=["name"])
        .groupBy(group_col, lower_case(F.trim("name")).alias("spelling"))
        .count()
    )
    return (
        transliterate(spelling_counts, "spelling", char_map)
        .groupBy(group_col, "latin")
        .agg(
            F.count_if(F.col("latin") != "").alias("spellings"),
            F.sum("count").alias("inserts"),
            F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("commonest"),
        )
        .filter(F.col("spellings") > 1)
    )
