"""Queries on names and word lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import words
from tallymill.operators import text
from tallymill.plans import lookups
from tallymill.sources.tables import read_repartitioned, read_table


def long_words_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's words longer than three characters, in upper case."""
    documents_df = read_repartitioned(spark, data_dir, "documents")
    tokenized_df = documents_df.select("doc_id", words(F.col("text")).alias("words"))
    return text.long_words_upper(tokenized_df, "words")


# DuckDB's case mapping is one-to-one, so first replace sharp s, the only letter in use that expands.
LONG_WORDS_UPPER_SQL = r"""
SELECT doc_id, pos::INT AS pos, upper(replace(word, 'ß', 'ss')) AS word
FROM (
    SELECT doc_id, unnest(range(len(words))) AS pos, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS words FROM documents)
) WHERE length(word) > 3
"""


def transliterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct product name with its romanised form."""
    products_df = (
        read_table(spark, data_dir, "product_sales").select("product_name").distinct()
    )
    return text.transliterate(
        products_df, "product_name", lookups.romanisation(spark, data_dir)
    )


TRANSLITERATE_SQL = f"""
SELECT product_name, {lookups.substitute_sql("product_name")} AS latin
FROM (SELECT DISTINCT product_name FROM product_sales), {lookups.mapping_sql("romanisation")}
"""


def transliterate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inserted name with its romanised form."""
    names_df = read_repartitioned(spark, data_dir, "table_inserts").select(
        "insert_no", "name"
    )
    return text.transliterate(names_df, "name", lookups.romanisation(spark, data_dir))


TRANSLITERATE_NAMES_SQL = f"""
SELECT insert_no, name, {lookups.substitute_sql("name")} AS latin
FROM table_inserts, {lookups.mapping_sql("romanisation")}
"""


def romanised_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find romanised names that multiple distinct spellings map to."""
    names_df = read_table(spark, data_dir, "table_inserts")
    return text.romanised_collisions(
        names_df, lookups.romanisation(spark, data_dir), "destination"
    )


ROMANISED_NAME_COLLISIONS_SQL = f"""
SELECT destination, latin, count(*) AS spellings, sum(uses)::BIGINT AS inserts,
       first(spelling ORDER BY uses DESC, spelling) AS commonest
FROM (
    SELECT destination, spelling, uses, {lookups.substitute_sql("spelling")} AS latin
    FROM (
        SELECT destination, lower(trim(name, ' ')) AS spelling, count(*) AS uses
        FROM table_inserts GROUP BY ALL
    ), {lookups.mapping_sql("romanisation")}
) WHERE latin <> '' GROUP BY destination, latin HAVING spellings > 1
"""
