"""Queries on ``movies``, ``actors`` and ``movie_actors``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import reports
from tallymill.operators import movies
from tallymill.operators.inspection import union_tables
from tallymill.plans.staging import stage_csvs
from tallymill.runtime.workspace import Workspace
from tallymill.schemas import conform_to_schema
from tallymill.sources.tables import read_table, read_tables

_REPORT = {
    "section": "string",
    "label": "string",
    "country": "string",
    "amount": "double",
}


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "movies", "movie_actors", "actors")


def _read_movie_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.movie_cast(*_tables(spark, data_dir))


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies with a non-null title per genre, sorted by count descending."""
    return movies.movies_per_genre(read_table(spark, data_dir, "movies"))


MOVIES_PER_GENRE_SQL = """
SELECT genre, count(title) AS num_movies FROM movies GROUP BY ALL ORDER BY num_movies DESC, genre
"""


def movie_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the denormalized cast table as the ``movie_cast`` temp view and return it."""
    movies.movie_cast(*_tables(spark, data_dir)).createOrReplaceTempView("movie_cast")
    return spark.table("movie_cast")


MOVIE_CAST_SQL = """
SELECT movie_id, title, genre, release_date, budget, actor_id, name, birth_date, country
FROM movie_actors JOIN movies USING (movie_id) JOIN actors USING (actor_id)
"""


def movies_busiest_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor name with the most roles."""
    return movies.movies_busiest_actor(_read_movie_cast(spark, data_dir))


MOVIES_BUSIEST_ACTOR_SQL = f"""
SELECT name, count(*) AS num_movies FROM ({MOVIE_CAST_SQL})
GROUP BY ALL ORDER BY num_movies DESC, name NULLS LAST LIMIT 1
"""


def movies_genre_avg_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average budget per genre, weighted by cast size."""
    return movies.movies_genre_avg_budget(_read_movie_cast(spark, data_dir))


MOVIES_GENRE_AVG_BUDGET_SQL = f"""
SELECT genre, avg(budget) AS avg_budget FROM ({MOVIE_CAST_SQL}) GROUP BY ALL
"""


def movies_same_country_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with more than one actor from the same country."""
    return movies.movies_same_country_cast(_read_movie_cast(spark, data_dir))


MOVIES_SAME_COUNTRY_CAST_SQL = f"""
SELECT title, country, count(*) AS cnt FROM ({MOVIE_CAST_SQL}) GROUP BY ALL HAVING cnt > 1
"""


def movies_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the movies report on staged CSV files and return the union of its sections."""
    workspace = Workspace(spark, "movies-report")
    csv_dirs = stage_csvs(workspace, data_dir, "movies", "actors", "movie_actors")
    report = reports.movies_report(spark, *csv_dirs, workspace.path("report"))
    sections = {
        "genre_count": report["genre_counts"].toDF("label", "amount"),
        "busiest_actor": report["busiest_actor"].toDF("label", "amount"),
        "genre_budget": report["genre_budgets"].toDF("label", "amount"),
        "same_country": report["same_country"].toDF("label", "country", "amount"),
    }
    return conform_to_schema(union_tables(sections, "section"), _REPORT)


MOVIES_CAST_REPORT_SQL = f"""
SELECT 'same_country' AS section, title AS label, country, cnt::DOUBLE AS amount
FROM ({MOVIES_SAME_COUNTRY_CAST_SQL})
UNION ALL SELECT 'genre_count', genre, NULL, num_movies FROM ({MOVIES_PER_GENRE_SQL})
UNION ALL SELECT 'busiest_actor', name, NULL, num_movies FROM ({MOVIES_BUSIEST_ACTOR_SQL})
UNION ALL SELECT 'genre_budget', genre, NULL, avg_budget FROM ({MOVIES_GENRE_AVG_BUDGET_SQL})
"""


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's movie count, first and last release dates and most frequent genre."""
    return movies.actor_careers(*_tables(spark, data_dir))


ACTOR_CAREERS_SQL = f"""
WITH films AS ({MOVIE_CAST_SQL}), main_genres AS (
    SELECT actor_id, genre AS main_genre FROM films WHERE genre IS NOT NULL GROUP BY actor_id, genre
    QUALIFY row_number() OVER (
        PARTITION BY actor_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1
)
SELECT actor_id, count(DISTINCT movie_id) AS movie_count, min(release_date) AS first_release,
       max(release_date) AS last_release, any_value(main_genre) AS main_genre
FROM films LEFT JOIN main_genres USING (actor_id) GROUP BY actor_id
"""
