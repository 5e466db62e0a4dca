"""Report jobs. Each reads CSV files and publishes its sections as one edition of ``output``.

Large files are split across tasks. Setting ``single_line`` declares that no cell contains a line
break, which saves one pass over the input. No job caches its largest input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.numbers import sum_or_zero
from tallymill.operators import books, movies, sales, traffic, weather
from tallymill.operators.inspection import describe_schema, union_tables, view_preview
from tallymill.runtime.workspace import cached, materialize
from tallymill.sources.csv_files import csv_scan
from tallymill.sources.editions import Edition


def sales_report(
    spark: SparkSession, sales_csv: str, output: str, single_line: bool = False
) -> Edition:
    """Report revenue per product and per day, and the top product and day by revenue."""
    sales_df = csv_scan(spark, sales_csv, schemas.SALES, single_line)
    totals = materialize(sales.revenue_totals(sales_df))
    with Edition(spark, output) as report:
        report.write_all(
            products=totals.select("product_name", "revenue").dropna(),
            dates=totals.select("sale_date", "revenue").dropna().orderBy("sale_date"),
            best=sales.best_product_and_day(totals),
        )
    return report


def books_report(
    spark: SparkSession,
    books_csv: str,
    authors_csv: str,
    output: str,
    after_year: int = 2000,
    single_line: bool = False,
) -> Edition:
    """Join books to authors and report top authors, genre counts, mean prices and recent books."""
    books_df = csv_scan(spark, books_csv, schemas.BOOKS, single_line)
    with (
        cached(
            csv_scan(spark, authors_csv, schemas.AUTHORS, single_line)
        ) as authors_df,
        Edition(spark, output) as report,
    ):
        catalogue = report.write(
            "catalogue", books.books_with_authors(books_df, authors_df)
        )
        totals = materialize(books.price_totals(catalogue))
        report.write_all(
            schemas=_describe_schemas(books=books_df, authors=authors_df),
            top_authors=books.top_authors(totals, authors_df),
            genres=books.genre_counts(totals),
            author_means=books.author_means(totals, authors_df),
            recent_books=books.rank_by_price_desc(
                catalogue.filter(books.is_published_after(after_year))
            ),
        )
    return report


def movies_report(
    spark: SparkSession,
    movies_csv: str,
    actors_csv: str,
    roles_csv: str,
    output: str,
    single_line: bool = False,
) -> Edition:
    """Report genre counts, the most prolific actor, genre budgets and casts that share a country.

    Registers the inputs as the SQL views ``movies``, ``actors`` and ``movie_actors``, and their
    join as ``movie_cast``.
    """
    roles_df = csv_scan(spark, roles_csv, schemas.ROLES, single_line)
    with (
        cached(csv_scan(spark, movies_csv, schemas.MOVIES, single_line)) as movies_df,
        cached(csv_scan(spark, actors_csv, schemas.ACTORS, single_line)) as actors_df,
        Edition(spark, output) as report,
    ):
        cast_df = movies.movie_cast(movies_df, roles_df, actors_df)
        cast_df.createOrReplaceTempView("movie_cast")
        groupings = movies.BY_NAME, movies.BY_GENRE, movies.BY_TITLE
        totals = materialize(movies.cast_totals(cast_df, *groupings))
        report.write_all(
            movies_preview=view_preview(movies_df, "movies"),
            actors_preview=view_preview(actors_df, "actors"),
            movie_actors_preview=view_preview(roles_df, "movie_actors"),
            genre_counts=movies.movies_per_genre(movies_df),
            busiest_actor=movies.top_actor_names(totals),
            genre_budgets=movies.genre_budgets(totals),
            same_country=movies.shared_countries(totals),
        )
    return report


def weather_report(
    spark: SparkSession,
    readings_csv: str,
    output: str,
    start: date,
    end: date,
    single_line: bool = False,
) -> Edition:
    """Report the row count, hottest readings, wettest station in a date range and monthly means."""
    if start > end:
        raise ValueError(f"the date range starts on {start}, after its end on {end}")
    readings_df = csv_scan(spark, readings_csv, schemas.WEATHER, single_line)
    totals = materialize(weather.station_month_totals(readings_df, start, end))
    with Edition(spark, output) as report:
        report.write_all(
            schemas=_describe_schemas(readings=readings_df),
            rows=totals.agg(sum_or_zero("rows").alias("row_count")),
            hottest=weather.weather_hottest(readings_df),
            wettest=weather.wettest_stations(totals),
            months=weather.monthly_means(totals),
        )
    return report


def traffic_report(
    spark: SparkSession, traffic_csv: str, output: str, single_line: bool = False
) -> Edition:
    """Report the top IPs by request count, requests per method, 404 responses and bytes per day.

    All sections come from a single scan. Registers the requests as the SQL view ``traffic``.
    """
    requests_df = csv_scan(spark, traffic_csv, schemas.TRAFFIC, single_line)
    traffic.traffic_to_date(requests_df).createOrReplaceTempView("traffic")
    keys = ["ip", "method", "request_date"]
    totals = materialize(
        spark.table("traffic")
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
                "grouped_by"
            ),
            F.count("*").alias("rows"),
            F.count("url").alias("request_count"),
            F.count_if(traffic.has_status(traffic.NOT_FOUND)).alias("not_found"),
            F.sum("response_size").alias("total_response_size"),
        )
    )
    by_ip, by_method, by_day = (
        totals.filter(F.col("grouped_by") == key) for key in keys
    )
    method_count = F.when(F.isnull("method"), 0).otherwise(F.col("rows"))
    daily_bytes = by_day.select("request_date", "total_response_size")
    with Edition(spark, output) as report:
        report.write_all(
            schemas=_describe_schemas(traffic=requests_df),
            top_ips=traffic.busiest_ips(by_ip.select("ip", "request_count")),
            methods=by_method.select("method", method_count.alias("method_count")),
            not_found=by_day.agg(sum_or_zero("not_found").alias("response_count")),
            daily_bytes=daily_bytes.orderBy(F.asc_nulls_last("request_date")),
        )
    return report


def _describe_schemas(**tables: DataFrame) -> DataFrame:
    return union_tables(
        {name: describe_schema(table) for name, table in tables.items()}, "source"
    )
