"""Reports on ``books`` and their ``authors``.

Metrics follow inner join semantics on ``author_id``: books without a matching author are
excluded, and a duplicate author row counts that author's books twice. Only ``books_with_authors``
performs the row-level join; the aggregates all use one pre-aggregated table of totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import exact_mean
from tallymill.operators.joins import skew_safe_join, join_null_safe
from tallymill.operators.ranking import exact_medians, number_rows, top


def books_with_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Build the catalogue by joining books to authors, keeping one ``author_id`` column."""
    return skew_safe_join(books, authors, "author_id")


def books_top_authors(books: DataFrame, authors: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` author ids by total price, with one row per distinct id and name."""
    return top_authors(catalogue_totals(books, authors), authors, k)


def books_per_genre(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Count catalogue rows per genre."""
    return genre_counts(catalogue_totals(books, authors))


def books_author_avg_price(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Return each author id's mean price, highest first, with one row per distinct id and name."""
    return author_means(price_totals(books), authors)


def price_totals(books: DataFrame) -> DataFrame:
    """Count ``books`` and ``priced`` books, and sum their ``prices``, per author and genre."""
    counts = F.count("*").alias("books"), F.count("price").alias("priced")
    return books.groupBy("author_id", "genre").agg(
        *counts, F.sum("price").alias("prices")
    )


def catalogue_totals(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute the catalogue's ``price_totals`` without performing the row-level join."""
    author_counts = authors.groupBy("author_id").count()
    scaled = {
        name: F.col(name) * F.col("count") for name in ("books", "priced", "prices")
    }
    return (
        price_totals(books)
        .join(author_counts, "author_id")
        .withColumns(scaled)
        .drop("count")
    )


def top_authors(totals: DataFrame, authors: DataFrame, k: int = 5) -> DataFrame:
    """Compute ``books_top_authors`` from the catalogue's ``price_totals``."""
    revenues = totals.groupBy("author_id").agg(F.sum("prices").alias("revenue"))
    order = [F.desc_nulls_last("revenue"), "author_id"]
    joined = authors.join(F.broadcast(top(revenues, order, k)), "author_id")
    return (
        joined.select("author_id", "name", "revenue").distinct().orderBy(*order, "name")
    )


def genre_counts(totals: DataFrame) -> DataFrame:
    """Compute ``books_per_genre`` from the catalogue's ``price_totals``."""
    return totals.groupBy("genre").agg(F.sum("books").alias("num_books"))


def author_means(totals: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute ``books_author_avg_price`` from ``price_totals``."""
    mean = F.try_divide(F.sum("prices").cast("double"), F.sum("priced"))
    means = totals.groupBy("author_id").agg(mean.alias("avg_price"))
    joined = skew_safe_join(
        authors.select("author_id", "name").distinct(), means, "author_id"
    )
    return joined.orderBy(F.desc_nulls_last("avg_price"), "author_id", "name")


def books_published_after(
    books: DataFrame, authors: DataFrame, year: int = 2000
) -> DataFrame:
    """Return catalogue rows published after ``year``, ranked by descending price in ``slot``."""
    return rank_by_price_desc(
        books_with_authors(books.filter(is_published_after(year)), authors)
    )


def is_published_after(year: int) -> Column:
    """Build a date predicate that, unlike a filter on year(), is pushed down to the file scan."""
    return F.col("publish_date") >= date(year + 1, 1, 1)


def rank_by_price_desc(catalogue: DataFrame) -> DataFrame:
    """Add a ``slot`` row number to the catalogue, ordered by descending price."""
    order = [
        F.desc_nulls_last("price"),
        F.asc_nulls_last("book_id"),
        F.asc_nulls_last("name"),
    ]
    return number_rows(catalogue, order, "slot").select("slot", *catalogue.columns)


def genre_decade_prices(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute book and author counts and the exact mean and median price per genre and decade.

    Each book counts once here, even if its author has duplicate rows.
    """
    keys = ["genre", "decade_start"]
    year = F.year("publish_date")
    dated = books.filter(F.col("publish_date").isNotNull()).select(
        "author_id", "genre", (year - F.pmod(year, 10)).alias("decade_start"), "price"
    )
    matched = skew_safe_join(
        dated, authors.select("author_id").distinct(), "author_id", "semi"
    )
    summary = matched.groupBy(*keys).agg(
        F.count("*").alias("book_count"),
        F.count_distinct("author_id").alias("author_count"),
        exact_mean("price").alias("mean_price"),
    )
    medians = exact_medians(matched, keys, "price", "median_price")
    return join_null_safe(summary, medians, keys, "left")
