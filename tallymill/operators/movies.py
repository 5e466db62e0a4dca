"""Reports on ``movies``, ``actors`` and the ``roles(movie_id, actor_id)`` that link them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import exact_mean
from tallymill.operators.joins import HotKeys, skew_safe_join
from tallymill.operators.ranking import top

BY_NAME = ["name"]
BY_GENRE = ["genre"]
BY_TITLE = ["title", "country"]


def movies_per_genre(movies: DataFrame, k: int | None = None) -> DataFrame:
    """Count movies with a non-null title per genre, descending; only the top ``k`` if given."""
    counts_df = movies.groupBy("genre").agg(F.count("title").alias("num_movies"))
    sort_cols = [F.desc("num_movies"), F.asc_nulls_last("genre")]
    return counts_df.orderBy(*sort_cols) if k is None else top(counts_df, sort_cols, k)


def movie_cast(movies: DataFrame, roles: DataFrame, actors: DataFrame) -> DataFrame:
    """Build the cast table by joining each role to its movie and actor. Duplicate keys fan out."""
    cast_df = roles
    for join_key, dimension_df in {"movie_id": movies, "actor_id": actors}.items():
        cast_df = HotKeys.for_join(roles, dimension_df, join_key).join(
            cast_df, dimension_df
        )
    return cast_df.select(*movies.columns, *actors.columns)


def movies_busiest_actor(cast_df: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` actor names by cast row count. Actors sharing a name count as one."""
    return top_actor_names(cast_totals(cast_df, BY_NAME), k)


def movies_genre_avg_budget(cast_df: DataFrame) -> DataFrame:
    """Return the mean budget per genre over cast rows. Pass ``movies`` for an unweighted mean."""
    return genre_budgets(cast_totals(cast_df, BY_GENRE))


def movies_same_country_cast(cast_df: DataFrame, more_than: int = 1) -> DataFrame:
    """Return the titles with more than ``more_than`` cast rows from the same country."""
    return shared_countries(cast_totals(cast_df, BY_TITLE), more_than)


def cast_totals(cast_df: DataFrame, *grouping_sets: Sequence[str]) -> DataFrame:
    """Aggregate ``roles`` and ``avg_budget`` per grouping set, labelled in ``grouped_by``."""
    keys = [key for grouping_set in grouping_sets for key in grouping_set]
    grouping_label = F.coalesce(
        *(
            F.when(F.grouping(first_key) == 0, first_key)
            for first_key, *_ in grouping_sets
        )
    )
    measures = F.count("*").alias("roles"), exact_mean("budget").alias("avg_budget")
    return cast_df.groupingSets(grouping_sets, *keys).agg(
        grouping_label.alias("grouped_by"), *measures
    )


def top_actor_names(totals_df: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` names from ``BY_NAME`` totals. Actors sharing a name count as one."""
    counts_df = _select_grouping_set(
        totals_df, BY_NAME, F.col("roles").alias("num_movies")
    )
    return top(counts_df, [F.desc("num_movies"), F.asc_nulls_last("name")], k)


def genre_budgets(totals_df: DataFrame) -> DataFrame:
    """Return the mean budget per genre from ``BY_GENRE`` totals, weighted by cast size."""
    return _select_grouping_set(totals_df, BY_GENRE, F.col("avg_budget"))


def shared_countries(totals_df: DataFrame, more_than: int = 1) -> DataFrame:
    """Filter ``BY_TITLE`` totals to titles with over ``more_than`` cast rows from one country."""
    return _select_grouping_set(
        totals_df, BY_TITLE, F.col("roles").alias("cnt")
    ).filter(F.col("cnt") > more_than)


def actor_careers(movies: DataFrame, roles: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each known actor's movie count, first and last release, and most frequent genre."""
    movie_genres_df = movies.groupBy("movie_id", "genre").agg(
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    # A movie may have several genres; flag one row per movie so that it is counted only once.
    lead_genres_df = movie_genres_df.groupBy("movie_id").agg(
        F.min("genre").alias("lead_genre")
    )
    flagged_genres_df = movie_genres_df.join(lead_genres_df, "movie_id").withColumn(
        "is_lead", F.col("genre").eqNullSafe(F.col("lead_genre"))
    )
    actor_movies_df = skew_safe_join(
        roles.select("movie_id", "actor_id").distinct(), flagged_genres_df, "movie_id"
    )
    release_aggs = [
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
    ]
    genre_sort_key = F.when(
        F.col("genre").isNotNull(), F.struct(-F.col("in_genre"), "genre")
    )
    return (
        actor_movies_df.groupBy("actor_id", "genre")
        .agg(
            F.count("*").alias("in_genre"),
            F.count_if("is_lead").alias("movies"),
            *release_aggs,
        )
        .groupBy("actor_id")
        .agg(
            F.sum("movies").alias("movie_count"),
            *release_aggs,
            F.min(genre_sort_key)["genre"].alias("main_genre"),
        )
        .join(actors.select("actor_id").distinct(), "actor_id", "semi")
    )


def _select_grouping_set(
    totals_df: DataFrame, keys: Sequence[str], measure: Column
) -> DataFrame:
    return totals_df.filter(F.col("grouped_by") == keys[0]).select(*keys, measure)
