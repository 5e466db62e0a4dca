"""Queries on ``books`` and ``authors``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import estimates, reports
from tallymill.operators import books
from tallymill.operators.inspection import union_tables
from tallymill.plans.staging import stage_csvs
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_table, read_tables


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "books", "authors")


def books_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join books to their authors."""
    return books.books_with_authors(*_tables(spark, data_dir))


BOOKS_WITH_AUTHORS_SQL = """
SELECT author_id, book_id, title, genre, price, publish_date, name
FROM books JOIN authors USING (author_id)
"""


def books_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by total book price."""
    return books.books_top_authors(*_tables(spark, data_dir))


BOOKS_TOP_AUTHORS_SQL = f"""
SELECT DISTINCT author_id, name, revenue
FROM authors JOIN (
    SELECT author_id, sum(price) AS revenue FROM ({BOOKS_WITH_AUTHORS_SQL})
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, author_id LIMIT 5
) USING (author_id)
ORDER BY revenue DESC NULLS LAST, author_id, name NULLS FIRST
"""


def books_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined book-author rows per genre."""
    return books.books_per_genre(*_tables(spark, data_dir))


BOOKS_PER_GENRE_SQL = f"""
SELECT genre, count(*) AS num_books FROM ({BOOKS_WITH_AUTHORS_SQL}) GROUP BY ALL
"""


def books_author_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average book price per author, sorted descending."""
    return books.books_author_avg_price(*_tables(spark, data_dir))


BOOKS_AUTHOR_AVG_PRICE_SQL = f"""
SELECT DISTINCT author_id, name, avg_price
FROM authors JOIN (
    SELECT author_id, sum(price)::DOUBLE / count(price) AS avg_price
    FROM ({BOOKS_WITH_AUTHORS_SQL}) GROUP BY ALL
) USING (author_id)
ORDER BY avg_price DESC NULLS LAST, author_id, name NULLS FIRST
"""


def books_published_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books published after 2000 with their authors, sorted by descending price."""
    return books.books_published_after(*_tables(spark, data_dir))


BOOKS_PUBLISHED_AFTER_SQL = f"""
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, book_id, name NULLS LAST) AS slot, *
FROM ({BOOKS_WITH_AUTHORS_SQL}) WHERE year(publish_date) > 2000 ORDER BY slot
"""


def books_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the books report on CSV files and return the union of its sections."""
    workspace = Workspace(spark, "books-report")
    files = stage_csvs(workspace, data_dir, "books", "authors")
    report = reports.books_report(spark, *files, workspace.path("report"))
    sections = {
        "top_author": report["top_authors"].toDF("author_id", "label", "amount"),
        "author_mean": report["author_means"].toDF("author_id", "label", "amount"),
        "genre": report["genres"].toDF("label", "amount"),
    }
    return union_tables(sections, "section").withColumn(
        "amount", F.col("amount").cast("double")
    )


BOOKS_CATALOG_REPORT_SQL = f"""
SELECT 'top_author' AS section, author_id, name AS label, revenue::DOUBLE AS amount
FROM ({BOOKS_TOP_AUTHORS_SQL})
UNION ALL SELECT 'author_mean', * FROM ({BOOKS_AUTHOR_AVG_PRICE_SQL})
UNION ALL SELECT 'genre', NULL, * FROM ({BOOKS_PER_GENRE_SQL})
"""


def books_genre_decade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book and author counts and mean and median price per genre and decade."""
    return books.genre_decade_prices(*_tables(spark, data_dir))


BOOKS_GENRE_DECADE_PRICES_SQL = """
SELECT genre, (year(publish_date) // 10 * 10)::INT AS decade_start, count(*) AS book_count,
       count(DISTINCT author_id) AS author_count, avg(price) AS mean_price,
       median(price::DOUBLE) AS median_price
FROM books WHERE publish_date IS NOT NULL AND author_id IN (SELECT author_id FROM authors)
GROUP BY ALL
"""


def books_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every book with a model trained on 80% of the priced books."""
    output_dir = Workspace(spark, "book-prices").root
    outputs = estimates.estimate_book_prices(
        read_table(spark, data_dir, "books"), output_dir
    )
    return outputs["estimates"].select(
        "book_id", "subset_name", "price", "predicted_price"
    )
